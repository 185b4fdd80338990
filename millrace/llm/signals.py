"""Text quality signals shared by the quality rules and the quality model."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from millrace.llm.words import (
    WHITESPACE,
    Words,
    range_coverage_mask,
    compute_window_hashes,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

SIGNALS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
]

# Every UTF-8 character has exactly one byte that is not a continuation byte.
_WORD_CHARACTER_STARTS = bytes(
    byte for byte in range(256) if byte not in WHITESPACE and byte >> 6 != 0b10
)


def count_bytes(texts: Sequence[bytes], target_bytes: bytes) -> np.ndarray:
    """Count the bytes in each text that appear in `target_bytes`."""
    return np.array(
        [len(text) - len(text.translate(None, target_bytes)) for text in texts],
        np.int64,
    )


def get_nonblank_lines(text: bytes) -> list[bytes]:
    """Return the lines that contain at least one word."""
    return [line for line in text.split(b"\n") if line and not line.isspace()]


def flag_repeated_words(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an 8-gram that occurs more than once in the same text."""
    starts = words.window_starts(REPEAT_WINDOW)
    window_hashes = compute_window_hashes(words.hashes, REPEAT_WINDOW)[
        starts
    ] + words.text_of[starts].view(np.uint64)
    order = np.argsort(window_hashes)
    duplicate_indices = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate((duplicate_indices, duplicate_indices + 1))]
    ]
    return range_coverage_mask(
        len(words), repeated_starts, repeated_starts + REPEAT_WINDOW
    )


def measure(texts: Sequence[bytes], words: Words) -> dict[str, np.ndarray]:
    """Compute the `SIGNALS` for each text.

    The signals count words, characters within words, `SYMBOLS`, duplicates of earlier lines, words
    marked by `flag_repeated_words`, and total lines. Blank lines are not counted.
    """
    lines_by_text = [get_nonblank_lines(text) for text in texts]
    return {
        "n_words": words.counts,
        "word_chars": count_bytes(texts, _WORD_CHARACTER_STARTS),
        "n_symbols": count_bytes(texts, SYMBOLS),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_by_text], np.int64
        ),
        "n_repeat_words": words.sum_by_text(flag_repeated_words(words)),
        "n_lines": np.array([len(lines) for lines in lines_by_text], np.int64),
    }
