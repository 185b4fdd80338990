"""Remove word spans from documents."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import named_columns
from millrace.llm.documents import KEY, temp_column_name, to_utf8_bytes, with_results
from millrace.llm.tasks import expose_library, store
from millrace.llm.words import Words

_RESULT = "text binary, n_words long, spans array<struct<start: int, end: int>>"


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove each span's zero-based word range [`start`, `end`) from `text`.

    `spans` must include the document key columns, and its ranges may overlap. The result adds the
    merged spans as `removed_spans`, along with `n_words_removed`. Texts without spans are unchanged.
    """
    expose_library(docs.sparkSession)
    spans_by_doc = store(
        spans.groupBy(*KEY).agg(
            *named_columns(spans="collect_set(struct(int(start), int(end)))")
        )
    )
    temp_col = temp_column_name()

    def apply_spans(doc_spans: Column) -> dict[str, Column]:
        return {
            temp_col: F.arrow_udf(_remove_spans_from_batch, _RESULT)(
                F.when(doc_spans.isNotNull(), to_utf8_bytes("text")), doc_spans["spans"]
            )
        }

    result = F.col(temp_col)
    outputs = {
        "text": F.coalesce(result["text"].cast("string"), "text"),
        "n_words_removed": result["n_words"],
        "removed_spans": result["spans"],
    }
    return (
        with_results(docs, spans_by_doc, apply_spans)
        .withColumns(outputs)
        .drop(temp_col)
    )


def merge(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort spans and merge overlapping or adjacent ones."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def cut(text: bytes, spans: Sequence[tuple[int, int]]) -> bytes:
    """Remove merged spans. Around an interior span, keep the whitespace from the side with more newlines."""
    words = Words([text])
    segments = []
    position = 1
    text_end = len(text) + 1
    for start, end in spans:
        left = words.ends[start - 1] if start else position
        right = words.starts[end] if end < len(words) else text_end
        segments.append(words.raw[position:left])
        if start and end < len(words):
            separators = (
                words.raw[left : words.starts[start]],
                words.raw[words.ends[end - 1] : right],
            )
            segments.append(
                max(separators, key=lambda separator: separator.count(b"\n"))
            )
        position = right
    return b"".join([*segments, words.raw[position:text_end]])


def _remove_spans_from_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    merged = [
        merge(tuple(span.values()) for span in doc_spans.as_py() or ())
        for doc_spans in spans
    ]
    return pa.StructArray.from_arrays(
        [
            pa.array(
                (
                    cut(text.as_py(), doc_spans) if doc_spans else None
                    for text, doc_spans in zip(texts, merged)
                ),
                pa.binary(),
            ),
            pa.array(
                [sum(end - start for start, end in doc_spans) for doc_spans in merged],
                pa.int64(),
            ),
            pa.array(
                merged, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
            ),
        ],
        ["text", "n_words", "spans"],
    )
