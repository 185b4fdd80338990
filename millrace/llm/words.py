"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from millrace.llm.tasks import lengths_to_offsets

WHITESPACE = b" \t\n\v\f\r"

# Lookup tables marking which byte values are part of a word. Both include all non-ASCII bytes.
NON_WHITESPACE = bytes(byte not in WHITESPACE for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C15
_LONG_WORD_THRESHOLD = 32


class Words:
    """The words in a batch of UTF-8 texts, indexed consecutively across all texts.

    `starts` and `ends` are byte offsets into `raw`, the concatenated texts. Text i contains
    `counts[i]` words, starting at word index `first[i]`.
    """

    def __init__(
        self, texts: Sequence[bytes], word_bytes: bytes = NON_WHITESPACE
    ) -> None:
        # Pad the buffer so an eight-byte read from any offset in a word stays in bounds.
        self.raw = b"\n".join([b"", *texts, b"\n" * 8])
        self._inside = np.frombuffer(self.raw.translate(word_bytes), np.bool_)
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.first = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        uint64_view = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))
        lengths = self.ends - self.starts
        prefixes = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(prefixes + lengths.view(np.uint64) * np.uint64(_HASH_BASE))
        pending_indices = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_THRESHOLD, 8):
            remaining = lengths[pending_indices] - offset
            chunk = (
                uint64_view[self.starts[pending_indices] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending_indices] = mix64(hashes[pending_indices] ^ chunk)
            pending_indices = pending_indices[remaining > 8]
        for index in pending_indices:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.raw[self.starts[index] : self.ends[index]]
            )
        return hashes

    def spellings(self) -> pa.Array:
        """Return the bytes of each word as an Arrow binary array."""
        data = np.frombuffer(self.raw, np.uint8)[self._inside]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.ends - self.starts)),
            pa.py_buffer(data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each window of `width` words that fits within a single text."""
        end_text_indices = self.text_of[width - 1 :]
        return np.flatnonzero(self.text_of[: len(end_text_indices)] == end_text_indices)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(lengths_to_offsets(values)[self.first])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def compute_window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes. Doubling the window size takes O(log width) passes."""
    if len(hashes) < width:
        return hashes[:0]
    windows, size = hashes, 1
    for bit in f"{width:b}"[1:]:
        windows = (
            windows[:-size] * np.uint64(pow(_HASH_BASE, size, 1 << 64)) + windows[size:]
        )
        size *= 2
        if bit == "1":
            windows = windows[:-1] * np.uint64(_HASH_BASE) + hashes[size:]
            size += 1
    return mix64(windows)


def range_coverage_mask(
    length: int, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of size `length` marking the positions covered by any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0
