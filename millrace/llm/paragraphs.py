"""Remove near-duplicate paragraphs using MinHash LSH banding (Broder, 1997).

Identical paragraphs are first deduplicated into a single item. Only band keys are shuffled for all
items; shingles are recomputed in a second pass for the few items that collide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from millrace.functions.columns import named_columns
from millrace.llm.documents import KEY, KEY_SCHEMA, select_keyed_texts, take_keys
from millrace.llm.minhash import (
    TILE_SIZE,
    LshBanding,
    find_bucket_collisions,
    find_verified_edges,
)
from millrace.llm.spans import remove_spans
from millrace.llm.sparse_suffixes import find_repeated_spans
from millrace.llm.tasks import (
    Columns,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    store,
)
from millrace.llm.words import Words, compute_window_hashes
from millrace.operators.graph import connected_components
from millrace.operators.joins import skew_safe_join

_PLACE = "struct(doc, variant, start, end)"


def remove_similar_paragraphs(
    docs: DataFrame,
    min_words: int = 25,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    passage_words: int | None = 50,
) -> DataFrame:
    """Remove from `text` all but the first paragraph of each cluster found by `cluster_paragraphs`.

    Duplicate short lines are kept if none are adjacent and the document has no other duplicates.
    These are headings or boilerplate rather than evidence of copying.

    A passage pasted into a longer paragraph does not make that paragraph a near-duplicate, so an
    exact-match pass also removes later occurrences of any span of `passage_words` or more words,
    wherever it starts; pass None to disable this. `removed_spans` lists the removed spans as word
    offsets, and `n_words_removed` counts the removed words.

    Null and empty texts are unchanged, and a fully duplicated text becomes empty.
    See `documents` for document ordering, duplicate rows and other edge cases.
    """
    clusters_df = cluster_paragraphs(docs, min_words, shingle_words, threshold, recall)
    spans_df = clusters_df.filter("NOT is_first").select(
        *KEY, "start", "end", "is_fragment"
    )
    if passage_words is not None:
        spans_df = spans_df.union(
            find_repeated_spans(docs, passage_words).selectExpr(
                "*", "false AS is_fragment"
            )
        )
    return remove_spans(docs, _filter_spans_in_duplicating_docs(spans_df))


def cluster_paragraphs(
    docs: DataFrame,
    min_words: int = 25,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each paragraph's document key, `start` and `end` word offsets, `cluster` and `is_first` flag.

    Words are split on ASCII whitespace, and every non-blank line is a paragraph. A run of consecutive
    lines with fewer than `min_words` words each also forms a merged paragraph. These short lines are
    flagged `is_fragment` unless they make up the entire text.

    Two paragraphs share an edge if they are identical or the Jaccard similarity of their shingles is
    at least `threshold`, and clusters are the connected components. Every edge is verified exactly.
    A pair at the threshold is found with probability `recall`, and more similar pairs with higher
    probability. Identical paragraphs are always found.
    """
    if not 1 <= shingle_words <= min_words:
        raise ValueError("shingle_words must lie between 1 and min_words")
    texts_df = select_keyed_texts(docs)
    banding = LshBanding.tune(threshold, recall)
    signature_fn = partial(
        _compute_signatures,
        min_words=min_words,
        shingle_words=shingle_words,
        threshold=threshold,
        banding=banding,
    )
    signature_schema = f"{KEY_SCHEMA}, start int, end int, is_fragment boolean, item long, bands array<long>"
    paragraphs_df = store(map_texts(texts_df, signature_fn, signature_schema))
    items_df = paragraphs_df.select("item", "bands").distinct()
    candidates_df = find_bucket_collisions(
        items_df.selectExpr("explode(bands) AS bucket", "item")
    )

    candidate_spans_df = (
        paragraphs_df.join(candidates_df, "item", "semi")
        .groupBy("item")
        .agg(*named_columns(place=f"min({_PLACE})"))
        .groupBy("place.doc", "place.variant")
        .agg(
            *named_columns(wanted="collect_list(struct(item, place.start, place.end))")
        )
    )
    shingle_fn = partial(_build_shingle_sets, shingle_words=shingle_words)
    shingles_df = store(
        map_texts(
            texts_df.join(store(candidate_spans_df), KEY),
            shingle_fn,
            "item long, shingles array<long>",
        ).distinct()
    )
    components_df = connected_components(
        store(find_verified_edges(candidates_df, shingles_df, threshold, tile_size))
    )

    labelled_df = skew_safe_join(
        paragraphs_df, components_df.withColumnRenamed("node", "item"), ["item"], "left"
    )
    labelled_df = labelled_df.selectExpr(
        *KEY, "start", "end", "is_fragment", "coalesce(component, item) AS cluster"
    )
    labelled_df = store(labelled_df.distinct())
    earliest_df = labelled_df.groupBy("cluster").agg(
        *named_columns(earliest=f"min({_PLACE})")
    )
    # A merged paragraph can match one of its own lines; neither counts as a duplicate.
    is_first = (
        "doc = earliest.doc AND variant = earliest.variant AND start < earliest.end"
    )
    return skew_safe_join(labelled_df, earliest_df, ["cluster"]).selectExpr(
        *labelled_df.columns, f"{is_first} AS is_first"
    )


def _filter_spans_in_duplicating_docs(spans_df: DataFrame) -> DataFrame:
    """Return the spans of documents whose duplicates are not all isolated fragments."""
    partition_clause = f"PARTITION BY {', '.join(KEY)}"
    return (
        spans_df.selectExpr(
            "*",
            f"NOT is_fragment OR start <=> lag(end) OVER ({partition_clause} ORDER BY start) AS is_copy",
        )
        .selectExpr("*", f"any(is_copy) OVER ({partition_clause}) AS has_copy")
        .filter("has_copy")
        .select(*KEY, "start", "end")
    )


def _find_paragraph_bounds(
    words: Words, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and fragment flags of all lines, followed by all runs of short lines."""
    newline_offsets = np.flatnonzero(np.frombuffer(words.raw, np.uint8) == ord("\n"))
    bounds = np.unique(np.searchsorted(words.starts, newline_offsets))
    starts, ends = bounds[:-1], bounds[1:]
    text_indices = words.text_of[starts]
    is_short = ends - starts < min_words
    merges_with_next = (
        is_short[:-1] & is_short[1:] & (text_indices[:-1] == text_indices[1:])
    )
    first_lines, last_lines = (
        np.flatnonzero(np.diff(merges_with_next, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    is_fragment = np.append(
        is_short & (ends - starts < words.counts[text_indices]),
        np.zeros(len(first_lines), np.bool_),
    )
    return (
        np.append(starts, starts[first_lines]),
        np.append(ends, ends[last_lines]),
        is_fragment,
    )


def _compute_signatures(
    block: pa.RecordBatch,
    min_words: int,
    shingle_words: int,
    threshold: float,
    banding: LshBanding,
) -> Iterator[Columns]:
    words = Words(block["text"].to_pylist())
    starts, ends, is_fragment = _find_paragraph_bounds(words, min_words)
    shingle_counts = np.maximum(ends - starts - shingle_words + 1, 0)
    shingles = compute_window_hashes(words.hashes, shingle_words)[
        concat_ranges(starts, starts + shingle_counts)
    ]
    bands = banding.keys(
        shingles, lengths_to_offsets(shingle_counts[shingle_counts > 0])[:-1]
    )
    # If one extra shingle drops similarity below the threshold, only identical sets match, so one band suffices.
    # Paragraphs shorter than one shingle are matched by their item hash only.
    band_counts = np.where(
        shingle_counts / (shingle_counts + 1) >= threshold,
        banding.bands,
        np.minimum(shingle_counts, 1),
    )
    bands = bands[np.arange(banding.bands) < band_counts[shingle_counts > 0, None]]
    item_hashes = [
        xxhash.xxh3_64_intdigest(words.hashes[start:end])
        for start, end in zip(starts, ends, strict=True)
    ]
    text_indices = words.text_of[starts]
    yield take_keys(block, text_indices) | {
        "start": starts - words.first[text_indices],
        "end": ends - words.first[text_indices],
        "is_fragment": is_fragment,
        "item": np.array(item_hashes, np.uint64).view(np.int64),
        "bands": pa.ListArray.from_arrays(lengths_to_offsets(band_counts), bands),
    }


def _build_shingle_sets(block: pa.RecordBatch, shingle_words: int) -> Iterator[Columns]:
    words = Words(block["text"].to_pylist())
    shingles = compute_window_hashes(words.hashes, shingle_words).view(np.int64)
    item_hashes, starts, ends = (
        field.to_numpy() for field in block["wanted"].flatten().flatten()
    )
    text_offsets = words.first[block["wanted"].value_parent_indices().to_numpy()]
    spans = zip(
        text_offsets + starts, text_offsets + ends - shingle_words + 1, strict=True
    )
    yield {
        "item": item_hashes,
        "shingles": [np.unique(shingles[start:end]) for start, end in spans],
    }
