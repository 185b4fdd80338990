"""Detect benchmark contamination in training documents using suffix arrays over the training data.

Each task splits its documents into shards, builds a word-level suffix array per shard and looks up
every suffix of every benchmark item in it by binary search. The benchmark is broadcast in blocks of
bounded size, with one pass over the corpus per block. The first pass retains the input rows, so
they are only shuffled when matches from additional blocks have to be joined in.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import named_columns
from millrace.llm.documents import (
    KEY,
    key_columns,
    temp_column_name,
    to_utf8_bytes,
    expand_struct,
    with_results,
)
from millrace.llm.tasks import Columns, concat_ranges, find_run_bounds, with_text_result
from millrace.llm.words import ALPHANUMERIC, Words

SHARD_BYTES = 4 << 20

_MATCH_SCHEMA = (
    "struct<doc_start: long, length: long, item_id: string, item_start: long>"
)

# The token id for the end of a text and for any word outside the benchmark vocabulary. No match spans it.
_SEPARATOR_ID = 0


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate each document with its matches against the `text` of the benchmark items.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    A match is a maximal run of identical words that has at least `window` words or covers a
    whole item. The added columns are:

    - `n_words`, and `n_hit`, the number of words covered by any match;
    - `item_ids`, the distinct `item_id`s of the matches as sorted strings;
    - `longest_match` in words, and the `matches` with their zero-based word offsets;
    - `contaminated`: true if `n_hit` is positive and at least `min_percent` percent of `n_words`.

    Null and empty texts and items have no words and match nothing. An item with a null id counts
    towards `n_hit` but is omitted from `item_ids`, and duplicate items count once. See `documents`
    for other edge cases.
    """
    result_col = temp_column_name()
    return expand_struct(
        _with_contamination_results(
            docs, result_col, benchmark, window, min_percent, block_bytes
        ),
        result_col,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags, preserving the input schema."""
    result_col = temp_column_name()
    annotated = _with_contamination_results(
        docs, result_col, benchmark, window, min_percent, block_bytes
    )
    return annotated.filter(f"NOT {result_col}.contaminated").drop(result_col)


def get_longest_matches(results: DataFrame) -> DataFrame:
    """Return each item's longest match from the output of `find_contamination`. Ties go to the earliest match."""
    best_match = "min(struct(-length AS rank, doc_id IS NULL AS unknown, doc_id, doc_start, item_start, length))"
    per_item = (
        results.selectExpr("doc_id", "inline(matches)")
        .groupBy("item_id")
        .agg(*named_columns(best=best_match))
    )
    return per_item.select(
        "item_id", "best.length", "best.doc_id", "best.doc_start", "best.item_start"
    )


def _with_contamination_results(
    docs: DataFrame,
    result_col: str,
    benchmark: DataFrame,
    window: int,
    min_percent: int,
    block_bytes: int,
) -> DataFrame:
    """Add the outputs of `find_contamination` as a single struct column named `result_col`."""
    if window < 1:
        raise ValueError("window must be positive")
    matches = f"sort_array({result_col}.matches)"
    n_hit = f"""aggregate({matches}, struct(0L AS words, 0L AS reached), (seen, next) -> struct(
        seen.words + greatest(0, next.doc_start + next.length - greatest(next.doc_start, seen.reached)) AS words,
        greatest(seen.reached, next.doc_start + next.length) AS reached)).words"""
    result_fields = named_columns(
        n_words=f"{result_col}.n_words",
        n_hit=n_hit,
        item_ids=f"sort_array(array_distinct(array_compact({result_col}.matches.item_id)))",
        longest_match=f"coalesce(array_max({result_col}.matches.length), 0)",
        matches=matches,
    )
    contaminated = F.expr(
        f"{result_col}.n_hit > 0 AND 100 * {result_col}.n_hit >= {min_percent} * {result_col}.n_words"
    )
    return (
        _with_matches(docs, result_col, benchmark, window, block_bytes)
        .withColumn(result_col, F.struct(*result_fields))
        .withColumn(
            result_col, F.col(result_col).withField("contaminated", contaminated)
        )
    )


def _with_matches(
    docs: DataFrame,
    result_col: str,
    benchmark: DataFrame,
    window: int,
    block_bytes: int,
) -> DataFrame:
    """Add a struct column `result_col` with each row's `n_words` and its `matches` across all benchmark blocks."""

    def search_block(block: list[tuple[str | None, bytes]]) -> DataFrame:
        search = partial(
            _search_shards,
            block=docs.sparkSession.sparkContext.broadcast(block),
            window=window,
        )
        return with_text_result(
            docs,
            result_col,
            to_utf8_bytes("text"),
            search,
            f"n_words long, matches array<{_MATCH_SCHEMA}>",
            SHARD_BYTES,
        )

    def merge_matches(other_result: Column) -> dict[str, Column]:
        matches = F.concat(
            f"{result_col}.matches", F.coalesce(other_result["matches"], F.array())
        )
        return {result_col: F.col(result_col).withField("matches", matches)}

    first_pass, *other_passes = map(
        search_block, _iter_benchmark_blocks(benchmark, block_bytes)
    )
    if not other_passes:
        return first_pass
    other_matches = reduce(
        DataFrame.union,
        (df.select(*key_columns(), f"{result_col}.matches") for df in other_passes),
    )
    per_document = (
        other_matches.filter("size(matches) > 0")
        .groupBy(*KEY)
        .agg(*named_columns(matches="flatten(collect_set(matches))"))
    )
    return with_results(first_pass, per_document, merge_matches)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield the distinct items in one or more blocks. Only a single-item block can exceed `block_bytes`."""
    items = benchmark.select(
        *named_columns(item_id="string(item_id)"), to_utf8_bytes("text")
    ).distinct()
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        item_bytes = len(item_id or "") + len(text)
        if block and size + item_bytes > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, bytes(text)))
        size += item_bytes
    yield block


class _EncodedTexts:
    """Texts encoded as a single array of token ids, with a separator before and after each text.

    If `vocabulary` is omitted, it is built from the texts. Text i has `counts[i]` words starting at `starts[i]`.
    """

    def __init__(
        self, texts: Sequence[bytes], vocabulary: pa.Array | None = None
    ) -> None:
        words = Words([text.lower() for text in texts], ALPHANUMERIC)
        tokens = words.spellings()
        self.vocabulary = tokens.unique() if vocabulary is None else vocabulary
        self.counts = words.counts
        self.starts = words.first[:-1] + np.arange(1, len(texts) + 1)
        token_ids = pc.index_in(tokens, self.vocabulary).fill_null(-1).to_numpy() + 1
        self.values = np.insert(token_ids, words.first, _SEPARATOR_ID)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, side="right") - 1


def build_suffix_array(token_ids: np.ndarray) -> np.ndarray:
    """Return the positions of all words, sorted by their suffix up to the next separator.

    Uses prefix doubling (Manber and Myers, 1993). Each pass only re-sorts the suffixes that are
    still tied and have not reached a separator. `token_ids` must end with a separator.
    """
    suffixes = np.flatnonzero(token_ids != _SEPARATOR_ID)
    separators = np.flatnonzero(token_ids == _SEPARATOR_ID)
    next_separator = np.repeat(separators, np.diff(separators, prepend=-1))
    rank = np.zeros(len(token_ids), np.int64)
    tied = np.arange(len(suffixes))
    keys = token_ids[suffixes]
    length = 1
    while len(tied):
        order = np.argsort(keys)
        positions = suffixes[tied] = suffixes[tied[order]]
        bounds = find_run_bounds(keys[order])
        sizes = np.diff(bounds)
        rank[positions] = np.repeat(tied[bounds[:-1]] + 1, sizes)
        tied = tied[
            np.repeat(sizes > 1, sizes)
            & (positions + length <= next_separator[positions])
        ]
        keys = rank[suffixes[tied]] << 32 | rank[suffixes[tied] + length]
        length *= 2
    return suffixes


def _search_shards(
    shards: Iterator[list[bytes]], block: Broadcast, window: int
) -> Iterator[Columns]:
    item_ids = pa.array([item_id for item_id, _ in block.value], pa.string())
    items = _EncodedTexts([text for _, text in block.value])
    for texts in shards:
        shard = _EncodedTexts(texts, items.vocabulary)
        raw_matches = np.hstack(
            [
                np.empty((3, 0), np.int64),
                *_find_maximal_matches(shard.values, items, window),
            ]
        )
        doc_pos, item_pos, length = raw_matches[:, np.lexsort(raw_matches[::-1])]
        doc_idx = shard.text_at(doc_pos)
        item_idx = items.text_at(item_pos)
        matches = pa.StructArray.from_arrays(
            [
                doc_pos - shard.starts[doc_idx],
                length,
                item_ids.take(item_idx),
                item_pos - items.starts[item_idx],
            ],
            ["doc_start", "length", "item_id", "item_start"],
        )
        bounds = np.searchsorted(doc_idx, np.arange(len(texts) + 1))
        yield {
            "n_words": shard.counts,
            "matches": pa.ListArray.from_arrays(bounds, matches),
        }


def _find_maximal_matches(
    token_ids: np.ndarray, items: _EncodedTexts, window: int
) -> Iterator[np.ndarray]:
    """Yield maximal matches as three-row arrays: positions in `token_ids`, positions in `items`, and lengths.

    Each item suffix narrows its suffix array range one word at a time until the range is empty. Entries
    eliminated at a step have a match length equal to the number of preceding steps.
    """
    suffixes = build_suffix_array(token_ids)
    queries = np.flatnonzero(items.values != _SEPARATOR_ID)
    min_lengths = np.minimum(items.counts[items.text_at(queries)], window)
    low = np.zeros_like(queries)
    high = np.full_like(queries, len(suffixes))
    length = 0
    while len(queries):
        targets = items.values[queries + length]
        new_low = _bisect(token_ids[length:], suffixes, low, high, targets)
        new_high = np.where(
            targets == _SEPARATOR_ID,
            new_low,
            _bisect(token_ids[length:], suffixes, new_low, high, targets + 1),
        )
        long_enough = np.flatnonzero(min_lengths <= length)
        for starts, ends in ((low, new_low), (new_high, high)):
            starts = starts[long_enough]
            ends = ends[long_enough]
            doc_pos = suffixes[concat_ranges(starts, ends)]
            item_pos = np.repeat(queries[long_enough], ends - starts)
            prev_ids = items.values[item_pos - 1]
            is_maximal = (prev_ids == _SEPARATOR_ID) | (
                prev_ids != token_ids[doc_pos - 1]
            )
            yield np.stack((doc_pos, item_pos, np.full_like(doc_pos, length)))[
                :, is_maximal
            ]
        active = new_low < new_high
        queries, min_lengths, low, high = (
            values[active] for values in (queries, min_lengths, new_low, new_high)
        )
        length += 1


def _bisect(
    token_ids: np.ndarray,
    suffixes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Binary search each suffix array range for the first entry whose token id is at least the target."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        below = token_ids[suffixes[middle]] < targets[active]
        low[active[below]], high[active[~below]] = middle[below] + 1, middle[~below]
        active = active[low[active] < high[active]]
    return low
