"""Parsing of the feed's loosely typed JSON into flat, typed and validated events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.functions import times
from millrace.functions.columns import evaluate_once, quote
from millrace.functions.json import JsonDocument

UNDECODABLE = "undecodable"
NOT_AN_OBJECT = "not an object"
BAD_NESTING = "bad nesting"
MISSING_ID = "missing event_id"
INVALID_TIME = "missing/invalid event_time"
MISSING_WIKI = "missing wiki"

IS_VALID = "reason IS NULL"
IS_OBJECT = f"coalesce(reason NOT IN ('{UNDECODABLE}', '{NOT_AN_OBJECT}'), true)"

# The payload does not match the event structure, so its parsed event columns are meaningless.
IS_MALFORMED = (
    f"coalesce(reason IN ('{UNDECODABLE}', '{NOT_AN_OBJECT}', '{BAD_NESTING}'), false)"
)

_TEXT_FIELDS = (
    "meta.id",
    "id",
    "type",
    "wiki",
    "meta.domain",
    "server_name",
    "title",
    "user",
)
_TYPED_FIELDS = ("timestamp", "bot", "minor", "namespace", "length.old", "length.new")
_CHANGE_PAYLOAD = JsonDocument("payload", [*_TEXT_FIELDS, *_TYPED_FIELDS])


def enrich(records: DataFrame, *, accept_milliseconds: bool = False) -> DataFrame:
    """Parse each record's `payload` into event columns and set `reason` to the first failed validation rule.

    Invalid payloads never drop a row or fail the job. `epoch` holds the integer timestamp, even when
    it is out of range. With `accept_milliseconds`, a timestamp too large to be seconds is interpreted
    as milliseconds.
    """
    typed = evaluate_once(
        _CHANGE_PAYLOAD.parse(records),
        is_bot=_CHANGE_PAYLOAD.is_filled("bot"),
        is_minor=_CHANGE_PAYLOAD.is_filled("minor"),
        epoch=_CHANGE_PAYLOAD.integer("timestamp"),
        namespace=_CHANGE_PAYLOAD.integer("namespace"),
        length_old=_CHANGE_PAYLOAD.integer("length.old"),
        length_new=_CHANGE_PAYLOAD.integer("length.new"),
    )
    seconds = "epoch"
    if accept_milliseconds:
        seconds = f"if(epoch > {times.LATEST_SECOND}, epoch div 1000, epoch)"
    event_time = times.from_seconds(seconds)
    validated = evaluate_once(
        typed, event_time=event_time, reason=_first_failed_rule(event_time)
    )
    return evaluate_once(
        validated,
        event_id=_CHANGE_PAYLOAD.text_or("meta.id", _CHANGE_PAYLOAD.text("id")),
        event_type=_CHANGE_PAYLOAD.text("type"),
        wiki=_CHANGE_PAYLOAD.text_or("wiki", _CHANGE_PAYLOAD.text("meta.domain")),
        domain=_CHANGE_PAYLOAD.text_or(
            "meta.domain", _CHANGE_PAYLOAD.text("server_name")
        ),
        title=_CHANGE_PAYLOAD.text("title"),
        user=_CHANGE_PAYLOAD.text("user"),
        bytes_changed="try_subtract(length_new, length_old)",
    ).drop(*JsonDocument.COLUMNS)


def valid_events(records: DataFrame) -> DataFrame:
    """Enrich records and return those that pass all validation rules."""
    return enrich(records).filter(IS_VALID)


def _first_failed_rule(event_time: str) -> str:
    def bad_nesting_expr(path: str) -> str:
        return f"(NOT {_CHANGE_PAYLOAD.is_object(path)} AND {_CHANGE_PAYLOAD.is_filled(path)})"

    def both_empty_expr(path: str, fallback: str) -> str:
        return f"NOT ({_CHANGE_PAYLOAD.is_filled(path)} OR {_CHANGE_PAYLOAD.is_filled(fallback)})"

    rules = {
        UNDECODABLE: f"NOT {_CHANGE_PAYLOAD.is_json}",
        NOT_AN_OBJECT: f"NOT {_CHANGE_PAYLOAD.is_object()}",
        BAD_NESTING: f"{bad_nesting_expr('meta')} OR {bad_nesting_expr('length')}",
        MISSING_ID: both_empty_expr("meta.id", "id"),
        INVALID_TIME: f"{event_time} IS NULL",
        MISSING_WIKI: both_empty_expr("wiki", "meta.domain"),
    }
    branches = " ".join(
        f"WHEN {condition} THEN {quote(reason)}" for reason, condition in rules.items()
    )
    return f"CASE {branches} END"
