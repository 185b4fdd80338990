"""Batch envelopes: arrays of base64-encoded JSON records, one per consumer invocation."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.columns import named_columns, quote
from millrace.functions.json import JsonDocument
from millrace.schemas import INPUT_TABLES, TIMESTAMP_TYPE, with_default_source
from millrace.sources.text_files import file_stem, read_lines

FILE_MINUTE_FORMAT = "yyyy-MM-dd'T'HHmm"

# List characters explicitly: regex character ranges are about eight times slower on the JVM.
_NON_BASE64_PATTERN = f"[^{string.ascii_letters}{string.digits}+/=]"


def read_json(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files containing one envelope per line. See `parse_envelope_lines`."""
    return parse_envelope_lines(read_lines(spark, path))


def parse_envelope_lines(lines: DataFrame) -> DataFrame:
    """Parse numbered `{"Records": [...]}` lines into envelopes keyed by `source` and line number.

    `processed_at` is parsed from the file name (e.g. `2025-06-02T1230.json`), falling back to the
    file modification time. Malformed envelopes have no records.
    """
    envelope_ddl = f"Records {INPUT_TABLES['batch_envelopes']['records']}"
    filename_ts_expr = (
        f"try_to_timestamp({file_stem('source')}, {quote(FILE_MINUTE_FORMAT)})"
    )
    return lines.selectExpr(
        "source",
        "number AS invocation_id",
        f"coalesce(cast({filename_ts_expr} AS {TIMESTAMP_TYPE}), written_at) AS processed_at",
        f"from_json(line, '{envelope_ddl}').Records AS records",
    )


def explode_records(envelopes: DataFrame) -> DataFrame:
    """Explode envelopes into consumer records; `payload` is null unless `data` is base64-encoded UTF-8.

    An empty envelope produces one row with a null `seq` so that it is still reported.
    """
    exploded_df = (
        with_default_source(envelopes)
        .selectExpr(
            "source",
            "invocation_id",
            "processed_at",
            "posexplode_outer(records.kinesis) AS (position, record)",
        )
        .selectExpr(
            "*", f"regexp_replace(record.data, '{_NON_BASE64_PATTERN}', '') AS symbols"
        )
    )
    decode_expr = (
        "try_to_binary(if(octet_length(symbols) % 4 = 0, symbols, NULL), 'base64')"
    )
    return exploded_df.select(
        "source",
        *named_columns(
            batch_no="invocation_id",
            seq="bigint(position)",
            arrival_ts="record.arrival_ts",
            processed_at="processed_at",
            data="record.data",
            payload=f"try_validate_utf8(cast({decode_expr} AS string))",
        ),
    )


def decode(envelopes: DataFrame) -> DataFrame:
    """Return each decoded payload that is valid JSON, with its index in the envelope."""
    return (
        JsonDocument("payload")
        .parse(explode_records(envelopes))
        .filter(JsonDocument.is_json)
        .selectExpr("batch_no AS invocation_id", "seq AS record_index", "payload")
    )
