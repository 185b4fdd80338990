"""Document keys, and helpers for joining per-document results back to the input rows.

Operators take a table with an integer `doc_id` and a `text`. Unless documented otherwise:

- A document is a distinct pair of id and text. Duplicate rows count as one document, and each of them
  gets its result. Different texts with the same id are different documents.
- Documents are ordered by id, null ids last, and then by a hash of the text. "First", "earlier"
  and "later" refer to this order, which does not depend on partitioning.
- A null text is treated as empty. Texts of any length are processed without truncation.
- Other columns pass through unchanged, regardless of their contents or names, except
  that an output column replaces an input column of the same name.
- An empty table gives an empty result with the usual schema.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["doc", "variant"]
KEY_SCHEMA = "doc long, variant long"

_MAX_DOC_ID = 2**63 - 1


def key_columns(also: Sequence[Column] = ()) -> list[Column]:
    """Return the two non-null columns that identify and order a document. `also` adds columns to the key hash."""
    doc_id = F.col("doc_id").cast("long")
    text = F.col("text").cast("string")
    variant = F.xxhash64(doc_id.isNull(), text.isNull(), text, *also)
    return [
        F.coalesce(doc_id, F.lit(_MAX_DOC_ID)).alias("doc"),
        variant.alias("variant"),
    ]


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def select_keyed_texts(docs: DataFrame, *also: Column) -> DataFrame:
    """Select the document key, `text` as bytes, and the `also` columns, which are included in the key."""
    return docs.select(*key_columns(also), to_utf8_bytes("text").alias("text"), *also)


def take_keys(block: pa.RecordBatch, indices: np.ndarray) -> dict[str, np.ndarray]:
    """Return the key columns of `block` at the given row indices."""
    return {name: block[name].to_numpy()[indices] for name in KEY}


def with_results(
    docs: DataFrame,
    results: DataFrame,
    build_outputs: Callable[[Column], dict[str, Column]] | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Left join `results`, which must have at most one row per key, onto `docs`.

    `build_outputs` derives the new columns from the result struct, which is null for documents
    without a result. If it is omitted, all non-key result columns are added.
    """
    doc_col, variant_col, result_col = (temp_column_name() for _ in range(3))
    result = F.col(result_col)
    keyed = docs.withColumns(
        dict(zip((doc_col, variant_col), key_columns(also), strict=True))
    )
    join_condition = (F.col(doc_col) == result["doc"]) & (
        F.col(variant_col) == result["variant"]
    )
    # Use a sort-merge join: results grow with the corpus, and their stored size is a poor estimate of memory use.
    joined = keyed.join(
        results.select(F.struct("*").alias(result_col)).hint("merge"),
        join_condition,
        "left",
    )
    output_cols = (
        build_outputs(result)
        if build_outputs
        else {name: result[name] for name in results.columns if name not in KEY}
    )
    return joined.withColumns(output_cols).drop(doc_col, variant_col, result_col)


def expand_struct(docs: DataFrame, struct_col: str) -> DataFrame:
    """Flatten the temporary column `struct_col` into top-level output columns."""
    return docs.withColumns(
        {
            name: F.col(struct_col)[name]
            for name in docs.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def filter_by_result(
    docs: DataFrame, results: DataFrame, condition: str, also: Sequence[Column] = ()
) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose result satisfies a SQL condition."""
    flag_col = temp_column_name()
    keep_flags = results.select(*KEY, F.expr(condition).alias("keep"))
    return (
        with_results(docs, keep_flags, lambda result: {flag_col: result["keep"]}, also)
        .filter(flag_col)
        .drop(flag_col)
    )


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"_{uuid.uuid4().hex}"
