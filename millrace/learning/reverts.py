"""Revert risk prediction for edits, trained on historical reverts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.analytics.pages import IS_REVERT, build_edit_history
from millrace.functions import times
from millrace.functions.columns import named_columns, quote
from millrace.learning.holdout import TEST_HOURS, Tested, classify, is_test
from millrace.session import checkpoint

# Temporary account names start with a tilde, and anonymous editors are identified by IP address.
_UNREGISTERED_USER_PATTERN = quote(r"^(~|[0-9.]+$|[0-9A-Fa-f]*:[0-9A-Fa-f:]+$)")


def _null_unless_earlier(feature_expr: str) -> str:
    """Null out a feature unless the previous edit is strictly earlier, and thus known at scoring time."""
    return f"if(previous.event_time < event_time, {feature_expr}, NULL)"


_FEATURES = {
    "is_bot": "is_bot",
    "is_minor": "is_minor",
    "is_unregistered": f"user RLIKE {_UNREGISTERED_USER_PATTERN}",
    "namespace": "namespace",
    "bytes_added": "if(bytes_changed < 0, 0, bytes_changed)",
    "bytes_removed": "if(bytes_changed > 0, 0, -double(bytes_changed))",
    "length_ratio": "try_divide(length_new, length_old)",
    "is_a_revert": _null_unless_earlier(IS_REVERT),
    "continues_own_edit": _null_unless_earlier("previous.user = user"),
    "page_idle_seconds": _null_unless_earlier(
        times.seconds_between("previous.event_time", "event_time")
    ),
}


def score_edits(events: DataFrame, test_hours: int = TEST_HOURS) -> Tested:
    """Return a `risk` score and `reverted` label for each distinct edit in the last `test_hours` hours."""
    columns = ["is_bot", "is_minor", "namespace", "bytes_changed", "ingested_at"]
    edits = checkpoint(build_edit_history(events, *columns))
    reverted_edits = edits.filter(IS_REVERT).selectExpr(
        "previous.event_id", "true AS undone"
    )
    examples = edits.join(reverted_edits, "event_id", "left").select(
        "*",
        *named_columns(
            reverted="undone IS NOT NULL", is_test=is_test(events, test_hours)
        ),
    )
    predictions, metrics = classify(examples, ["event_id"], "reverted", _FEATURES)
    return Tested(predictions.withColumnRenamed("score", "risk"), metrics)
