"""The array code that runs inside tasks, against plain Python."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import decontamination, signals, simhash, spans
from millrace.llm.links import UnionFind
from millrace.llm.tasks import rebatch_by_group
from millrace.llm.words import Words, compute_window_hashes
from tests.llm import plain

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "é",
    "\0",
    "|",
    " ",
    " ",
    "\n",
    "\t\r",
    " ",
    "\x1c",
    "12345678",
    "x" * 31,
    "a b " * 5,
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)

no_deadline = settings(deadline=None)


@no_deadline
@given(st.lists(TEXT_STRATEGY, max_size=5), st.integers(1, 9))
def test_windows_have_equal_hashes_exactly_when_their_words_are_equal(texts, width):
    words = Words([text.encode() for text in texts])
    expected = [
        window
        for text in texts
        for window in plain.windows(plain.WORD.findall(text), width)
    ]
    hashes = compute_window_hashes(words.hashes, width)[words.window_starts(width)]
    assert (
        len(set(zip(hashes, expected, strict=True)))
        == len(set(hashes))
        == len(set(expected))
    )


@no_deadline
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_signals_are_counted_per_text(texts):
    encoded = [text.encode() for text in texts]
    measured = signals.measure(encoded, Words(encoded))
    for row, text in enumerate(texts):
        expected = plain.compute_quality_signals(text)
        assert all(
            values[row] == expected[name]
            for name, values in measured.items()
            if name in expected
        )


@no_deadline
@given(TEXT_STRATEGY)
def test_a_fingerprint_has_the_bits_of_the_majority(text):
    assert simhash.fingerprint(text.encode(), 3) % 2**64 == plain.simhash(text)


@no_deadline
@given(st.lists(st.integers(0, 3), max_size=60))
def test_suffixes_are_sorted_up_to_the_next_break(symbols):
    symbols = [*symbols, 0]
    order = decontamination.build_suffix_array(np.array(symbols))
    found = [symbols[start : symbols.index(0, start)] for start in order]
    assert found == sorted(found)
    assert sorted(order) == [place for place, symbol in enumerate(symbols) if symbol]


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11)), max_size=14))
def test_a_forest_ties_every_node_to_the_least_of_its_component(links):
    forest = UnionFind(np.arange(12))
    forest.link(*np.array(links, np.int64).reshape(-1, 2).T)
    roots = plain.components(range(12), lambda a, b: (a, b) in links or (b, a) in links)
    assert dict(zip(*forest.edges().values(), strict=True)) == {
        a: b for a, b in roots.items() if a != b
    }


def test_batches_are_cut_between_groups_only():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 3, 4], [4])]
    assert [batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")] == [
        [1],
        [2, 2, 2, 3],
        [4, 4],
    ]


def test_a_cut_keeps_the_stronger_of_its_two_gaps():
    text = b" a b\nc d  e\n"
    assert spans.cut(text, [(1, 2)]) == b" a\nc d  e\n"
    assert spans.cut(text, [(2, 3)]) == b" a b\nd  e\n"
    assert spans.cut(text, [(0, 1), (4, 5)]) == b"b\nc d"
    assert spans.cut(text, spans.merge([(2, 5), (0, 2), (1, 3)])) == b""
