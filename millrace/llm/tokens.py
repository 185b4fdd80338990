"""Turning documents into pieces of token ids that each fit one training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm.documents import to_utf8_bytes
from millrace.llm.tasks import (
    Columns,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    iter_text_blocks,
)
from millrace.llm.words import Words

TOKEN_DTYPE = np.dtype("<u4")

# The tokenizer file is broadcast.
MAX_TOKENIZER_BYTES = 64 << 20

_WORD_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 1024
_WHITESPACE_TEST_TEXT = "It's  a\ttest,\r\n of 12 spaces\v\f. Ünd é \u0301x\n\n"


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each row's `text`, append `end_id`, and cut the ids after every `max_length`.

    A piece has its row's `doc_id` and `doc_tokens`, the number of ids before it as `start`, its
    `length`, and its `ids` as little-endian unsigned 32-bit integers. `tokenizer_file` is a JSON
    file of the `tokenizers` library and is only read where the job is started.

    A null or empty text gives one piece with the end id. Every row is tokenized, also a repeated
    one or one with a null id. Other columns are ignored.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive")
    if Path(tokenizer_file).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{tokenizer_file} is too large to broadcast")
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_bytes()
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = _get_cached_encoder(definition.value)
        for block in iter_text_blocks(batches):
            ids, bounds = encoder.encode(block["text"].to_pylist())
            yield _split_token_ids(
                block["doc_id"],
                np.insert(ids, bounds[1:], end_id),
                np.diff(bounds) + 1,
                max_length,
            )

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        to_utf8_bytes("text").alias("text"),
    )
    return map_batches(
        texts, cut, "doc_id long, start long, length long, ids binary, doc_tokens long"
    )


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: bytes) -> CachingEncoder:
    """A worker keeps its encoder, and so the words that it knows, from task to task."""
    return CachingEncoder(definition)


class CachingEncoder:
    """A tokenizer that remembers the ids of the first words it meets, if white space means nothing to it."""

    def __init__(self, definition: bytes) -> None:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        apart = [
            token for word in _WHITESPACE_TEST_TEXT.split() for token in self._ids(word)
        ]
        self._by_word = apart == self._ids(_WHITESPACE_TEST_TEXT)
        # The empty word, under the greatest hash, gives every search something to find.
        self._known_words = pa.array([b""], pa.large_binary())
        self._known_ids = pa.array([[]], pa.large_list(pa.uint32()))
        self._sorted_hashes = np.array([2**64 - 1], np.uint64)
        self._word_of_hash = np.zeros(1, np.int32)

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the bounds between the texts."""
        if not self._by_word:
            ids = [
                np.array(self._ids(text.decode(errors="replace")), TOKEN_DTYPE)
                for text in texts
            ]
            return np.concatenate(ids), lengths_to_offsets([len(own) for own in ids])
        words = Words(texts)
        by_word = self._look_up(words)
        return by_word.values.to_numpy(), by_word.offsets.to_numpy()[words.first]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _look_up(self, words: Words) -> pa.Array:
        """The ids of each word. A known word is found by its hash, and confirmed by its spelling."""
        numbered = pc.dictionary_encode(words.spellings())
        distinct = numbered.dictionary
        numbers = numbered.indices.to_numpy()
        hashes = np.empty(len(distinct), np.uint64)
        hashes[numbers] = words.hashes
        order = np.argsort(hashes)
        distinct = distinct.take(order)
        hashes = hashes[order]
        places = np.searchsorted(self._sorted_hashes, hashes)
        guesses = self._word_of_hash[places]
        is_new = pc.not_equal(self._known_words.take(guesses), distinct).to_numpy(
            zero_copy_only=False
        )

        new_words = distinct.filter(is_new)
        calls = range(0, len(new_words), _WORDS_PER_CALL)
        new_ids = [
            self._encode_words(new_words.slice(start, _WORDS_PER_CALL))
            for start in calls
        ]
        ids = pa.concat_arrays([self._known_ids.take(guesses[~is_new]), *new_ids])
        if (
            self._known_words.nbytes + self._known_ids.nbytes + new_words.nbytes
            < _WORD_CACHE_BYTES
        ):
            added = len(self._known_words) + np.arange(len(new_words))
            self._sorted_hashes = np.insert(
                self._sorted_hashes, places[is_new], hashes[is_new]
            )
            self._word_of_hash = np.insert(self._word_of_hash, places[is_new], added)
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        return ids.take(
            np.argsort(np.concatenate((order[~is_new], order[is_new])))[numbers]
        )

    def _encode_words(self, spellings: pa.Array) -> pa.Array:
        words = [word.decode(errors="replace") for word in spellings.to_pylist()]
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        bounds = np.searchsorted(encoded.word_ids, np.arange(len(words) + 1))
        return pa.LargeListArray.from_arrays(bounds, pa.array(encoded.ids, pa.uint32()))


def _split_token_ids(
    doc_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, max_length: int
) -> Columns:
    counts = -(-doc_tokens // max_length)
    row = np.repeat(np.arange(len(counts)), counts)
    start = concat_ranges(np.zeros_like(counts), counts) * max_length
    length = np.minimum(doc_tokens[row] - start, max_length)
    return {
        "doc_id": doc_ids.take(row),
        "start": start,
        "length": length,
        "ids": [
            piece.tobytes()
            for piece in np.split(
                ids.astype(TOKEN_DTYPE, copy=False), np.cumsum(length)[:-1]
            )
        ],
        "doc_tokens": doc_tokens[row],
    }
