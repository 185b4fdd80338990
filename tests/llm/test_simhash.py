"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

from random import Random

import pytest

from millrace.llm import simhash
from tests.llm import plain
from tests.llm.support import documents, words
from tests.support import frame, collect_tuples


def test_groups_documents_by_connected_components_of_fingerprints(spark):
    rng = Random(1)
    texts = [words(rng, 600) for _ in range(12)]
    for _ in range(60):
        variant = list(rng.choice(texts))
        variant[rng.randrange(600)] = "changed"
        texts.append(variant)
    docs = list(
        enumerate(
            [*map(" ".join, texts), "Two  Words", "two words", "ÉA", "éa", "", None]
        )
    )
    fingerprints = {doc_id: plain.simhash(text) for doc_id, text in docs}
    components = plain.components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    assert len(set(components.values())) < len(set(fingerprints.values()))

    docs_df = documents(spark, docs)
    actual = collect_tuples(
        simhash.group_near_duplicates(docs_df), "doc_id", "fingerprint", "component_id"
    )
    assert actual == [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id, _ in docs
    ]
    assert collect_tuples(simhash.drop_near_duplicates(docs_df), "doc_id") == [
        (n,) for n in sorted(set(components.values()))
    ]


@pytest.mark.parametrize(
    ("max_distance", "cell_size"), [(2, 4096), (2, 40), (3, 100), (0, 1)]
)
def test_splitting_oversized_cells_preserves_connected_components(
    spark, max_distance, cell_size
):
    rng = Random(cell_size)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    fingerprints = {
        rng.choice(centres)
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 4)))
        for _ in range(900)
    }
    fingerprints_df = frame(
        spark,
        "fingerprint long",
        ({"fingerprint": value - (value >> 63 << 64)} for value in fingerprints),
    )
    edges = collect_tuples(
        simhash.find_near_duplicate_edges(fingerprints_df, max_distance, cell_size)
    )
    undirected_edges = {frozenset(node % 2**64 for node in edge) for edge in edges}
    expected = plain.components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= max_distance
    )
    assert (
        plain.components(
            fingerprints, lambda a, b: frozenset((a, b)) in undirected_edges
        )
        == expected
    )
