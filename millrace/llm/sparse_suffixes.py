"""Exact substring deduplication using a word-level sparse suffix array over the whole corpus.

A seed is a short word n-gram. In every window of `min_words` words, the seed with the smallest hash
is the minimiser, and only suffixes that start at a minimiser are indexed. Sampling depends only on
content, so all copies of a window select the same suffix (Grabowski and Raniszewski, 2015).

The array is sorted in two stages. Suffixes are first sorted by seed, and those with a unique seed
are filtered out. Only the remaining candidates are joined back to their text and fully sorted, and
their matches with neighbouring suffixes are then extended in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from millrace.functions.columns import named_columns
from millrace.llm.documents import KEY, KEY_SCHEMA, select_keyed_texts, take_keys
from millrace.llm.neighbours import PIECE_ROWS, find_rows_with_duplicate_key
from millrace.llm.spans import remove_spans
from millrace.llm.tasks import (
    Columns,
    map_batches,
    map_texts,
    find_run_bounds,
    store,
    rebatch_by_group,
)
from millrace.llm.words import Words, mix64, compute_window_hashes
from millrace.operators.joins import skew_safe_join

_SUFFIX_SCHEMA = f"seed long, {KEY_SCHEMA}, position int"
_SUFFIXES_PER_BATCH = 8192


def remove_repeats(
    docs: DataFrame, min_words: int = 50, seed_words: int = 16
) -> DataFrame:
    """Remove from `text` every sequence of at least `min_words` words that also starts at an earlier position.

    An earlier position is in an earlier document or earlier in the same one. Words are split on ASCII
    whitespace and compared by hash, so matching ignores line breaks and spacing but is case-sensitive.
    `removed_spans` lists the removed word ranges and `n_words_removed` counts their words.
    `seed_words` only affects performance.

    Null, empty and short texts are unchanged, and a fully duplicated text becomes empty.
    See `documents` for document ordering, duplicate rows and other edge cases.
    """
    return remove_spans(docs, find_repeated_spans(docs, min_words, seed_words))


def find_repeated_spans(
    docs: DataFrame,
    min_words: int = 50,
    seed_words: int = 16,
    piece_rows: int = PIECE_ROWS,
) -> DataFrame:
    """Return the spans that `remove_repeats` removes, as document key, `start` and `end`. Spans may overlap.

    Suffixes with the same seed are compared in chunks of at most `piece_rows` rows. If a seed spans
    several chunks, the first occurrences from each chunk are deduplicated again by window hash.
    """
    matcher = _SuffixMatcher(min_words, min(seed_words, min_words))
    texts = select_keyed_texts(docs)
    candidates = find_rows_with_duplicate_key(
        store(map_texts(texts, matcher.suffixes, _SUFFIX_SCHEMA)), piece_rows
    )
    candidates_by_doc = store(
        candidates.groupBy(*KEY).agg(
            *named_columns(wanted="collect_set(struct(position, piece))")
        )
    )

    schema = f"{_SUFFIX_SCHEMA}, bucket long, is_cut boolean, least_left int, most_left int, context binary"
    contexts = map_texts(texts.join(candidates_by_doc, KEY), matcher.contexts, schema)
    sorted_contexts = contexts.repartition("bucket").sortWithinPartitions(
        "bucket", *KEY, "position"
    )
    windows = store(
        map_batches(
            sorted_contexts,
            matcher.extend,
            f"{KEY_SCHEMA}, start int, end int, seed long, content long",
        )
    )

    unresolved = windows.filter("content IS NOT NULL")
    join_keys = ["seed", "content"]
    sort_key = "struct(doc, variant, start)"
    first_occurrences = unresolved.groupBy(*join_keys).agg(
        *named_columns(earliest=f"min({sort_key})")
    )
    duplicates = skew_safe_join(unresolved, first_occurrences, join_keys).filter(
        f"{sort_key} > earliest"
    )
    return (
        windows.filter("content IS NULL")
        .select(*KEY, "start", "end")
        .union(duplicates.select(*KEY, "start", "end"))
    )


@dataclass(frozen=True)
class _SuffixMatcher:
    """Executor-side suffix matching for a given window length and seed length."""

    min_words: int
    seed_words: int

    def __post_init__(self) -> None:
        if self.seed_words < 1:
            raise ValueError("min_words and seed_words must be positive")

    @property
    def reach(self) -> int:
        """Maximum offset, in words, from the start of a window to its minimiser."""
        return self.min_words - self.seed_words

    def minimisers(self, words: Words) -> tuple[np.ndarray, ...]:
        """Return each minimiser's position, seed hash, and minimum and maximum offset within its windows."""
        seeds = compute_window_hashes(words.hashes, self.seed_words).view(np.int64)
        rolling_min = seeds >> 32 << 32 | np.arange(len(seeds))
        width = 1
        while width <= self.reach:
            step = min(width, self.reach + 1 - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width += step
        starts = words.window_starts(self.min_words)
        window_minimisers = rolling_min[starts] & 0xFFFFFFFF
        bounds = find_run_bounds(window_minimisers)
        positions = window_minimisers[bounds[:-1]]
        return (
            positions,
            seeds[positions],
            positions - starts[bounds[1:] - 1],
            positions - starts[bounds[:-1]],
        )

    def suffixes(self, block: pa.RecordBatch) -> Iterator[Columns]:
        words = Words(block["text"].to_pylist())
        block_positions, seeds, _, _ = self.minimisers(words)
        text_indices = words.text_of[block_positions]
        yield take_keys(block, text_indices) | {
            "seed": seeds,
            "position": block_positions - words.first[text_indices],
        }

    def contexts(self, block: pa.RecordBatch) -> Iterator[Columns]:
        """Yield the candidate suffixes with their surrounding word hashes, zeroed outside their windows."""
        words = Words(block["text"].to_pylist())
        block_positions, seeds, min_left, max_left = self.minimisers(words)
        padded = np.pad(words.hashes.astype(np.uint32), (self.reach, self.min_words))
        context_windows = sliding_window_view(padded, self.reach + self.min_words)
        offset = np.arange(-self.reach, self.min_words)
        candidates = block["wanted"].flatten()
        text_indices = block["wanted"].value_parent_indices().to_numpy()
        for batch_start in range(0, len(candidates), _SUFFIXES_PER_BATCH):
            batch_slice = slice(batch_start, batch_start + _SUFFIXES_PER_BATCH)
            position, chunk_id = (
                field.to_numpy() for field in candidates[batch_slice].flatten()
            )
            indices = np.searchsorted(
                block_positions, words.first[text_indices[batch_slice]] + position
            )
            in_window = (offset >= -max_left[indices, None]) & (
                offset < self.min_words - min_left[indices, None]
            )
            yield take_keys(block, text_indices[batch_slice]) | {
                "seed": seeds[indices],
                "position": position,
                "bucket": seeds[indices] ^ chunk_id,
                "is_cut": chunk_id != 0,
                "least_left": min_left[indices],
                "most_left": max_left[indices],
                "context": _as_binary(
                    context_windows[block_positions[indices]] * in_window
                ),
            }

    def extend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield spans that duplicate an earlier suffix in their chunk, and unresolved windows with a `content` hash."""
        for batch in rebatch_by_group(batches, "bucket"):
            contexts = np.frombuffer(
                b"".join(batch["context"].to_pylist()), np.uint32
            ).reshape(len(batch), -1)
            left_offsets = np.arange(self.reach + 1)
            min_left, max_left = (
                batch[name].to_numpy()[:, None] for name in ("least_left", "most_left")
            )
            is_candidate = (
                (min_left <= left_offsets)
                & (left_offsets <= max_left)
                & _is_first_occurrence(batch)[:, None]
            )
            is_duplicate = self._repeated_windows(
                contexts, is_candidate, batch["bucket"].to_numpy()
            )

            position = batch["position"].to_numpy()
            rows = np.flatnonzero(is_duplicate.any(axis=1))
            yield take_keys(batch, rows) | {
                "start": position[rows]
                - self.reach
                + is_duplicate[rows, ::-1].argmax(axis=1),
                "end": position[rows]
                + self.min_words
                - is_duplicate[rows].argmax(axis=1),
                "seed": pa.nulls(len(rows), pa.int64()),
                "content": pa.nulls(len(rows), pa.int64()),
            }

            rows, left = np.nonzero(
                is_candidate
                & ~is_duplicate
                & batch["is_cut"].to_numpy(zero_copy_only=False)[:, None]
            )
            content_hashes = np.zeros(len(rows), np.uint64)
            for word_offset in range(self.min_words):
                content_hashes = mix64(
                    content_hashes + contexts[rows, self.reach - left + word_offset]
                )
            yield take_keys(batch, rows) | {
                "start": position[rows] - left,
                "end": position[rows] - left + self.min_words,
                "seed": batch["seed"].to_numpy()[rows],
                "content": content_hashes.view(np.int64),
            }

    def _repeated_windows(
        self, contexts: np.ndarray, is_candidate: np.ndarray, buckets: np.ndarray
    ) -> np.ndarray:
        """Return a mask, by suffix and left extension, of windows that match an earlier one in their bucket.

        A match that extends `left` words to the left must cover the rest of the window to the right.
        """
        right_contexts = _SortedRows(contexts[:, self.reach :])
        bucket_ids = np.unique(buckets, return_inverse=True)[1].astype(np.uint32)
        left_contexts = _SortedRows(
            np.column_stack((bucket_ids, np.fliplr(contexts[:, : self.reach])))
        )
        is_duplicate = is_candidate.copy()
        for left in range(self.reach + 1):
            rows = np.flatnonzero(is_candidate[:, left])
            match_keys = right_contexts.classes(
                rows, self.min_words - left
            ) << 32 | left_contexts.classes(rows, left + 1)
            is_duplicate[rows[np.unique(match_keys, return_index=True)[1]], left] = (
                False
            )
        return is_duplicate


class _SortedRows:
    """Sort ranks and longest common prefix (LCP) array for rows of word hashes."""

    def __init__(self, rows: np.ndarray) -> None:
        rows = np.ascontiguousarray(rows)
        order = np.argsort(rows.view(f"S{rows.shape[1] * rows.itemsize}").ravel())
        mismatches = rows[order[1:]] != rows[order[:-1]]
        self._shared = np.append(
            0,
            np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1]),
        )
        self._rank = np.argsort(order)

    def classes(self, rows: np.ndarray, length: int) -> np.ndarray:
        """Return an equivalence class id for each of `rows`, grouping by the first `length` words."""
        return np.cumsum(self._shared < length)[self._rank[rows]]


def _is_first_occurrence(batch: pa.RecordBatch) -> np.ndarray:
    """Return a mask that is False for extra copies of a suffix caused by duplicate document rows."""
    columns = [batch[name].to_numpy() for name in (*KEY, "position")]
    return np.append(
        True, np.any([column[1:] != column[:-1] for column in columns], axis=0)
    )


def _as_binary(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1] * rows.itemsize
    return pa.Array.from_buffers(
        pa.binary(),
        len(rows),
        [None, pa.py_buffer(offsets), pa.py_buffer(rows.ravel())],
    )
