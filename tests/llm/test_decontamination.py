"""Tests for benchmark decontamination, checked against a brute-force n-gram lookup."""

from __future__ import annotations

import hashlib
from random import Random

import pytest

from millrace.llm import decontamination, jobs
from tests.llm import plain
from tests.llm.support import (
    collect_by_doc_id,
    find_expensive_operators,
    documents,
    words,
)
from tests.support import frame, collect_tuples


def benchmark(spark, items):
    return frame(
        spark,
        "item_id long, text string",
        ({"item_id": i, "text": text} for i, text in items),
    )


@pytest.mark.parametrize(
    ("vocabulary", "block_bytes"), [(400, 1 << 20), (3, 1 << 20), (6, 1200)]
)
def test_finds_all_ngram_matches(spark, vocabulary, block_bytes):
    rng = Random(vocabulary)
    vocab_words = words(rng, vocabulary)
    item_words = [rng.choices(vocab_words, k=rng.randint(5, 40)) for _ in range(20)]
    items = [
        *enumerate(map(" ".join, item_words)),
        (3, " ".join(item_words[3])),
        (None, "no name"),
        (50, ""),
        (51, None),
    ]

    def generate_text() -> str:
        parts = [
            rng.choice(item_words)[rng.choice([0, 0, 3]) : rng.randint(8, 40)]
            for _ in range(3)
        ]
        parts += [
            rng.choices([*vocab_words, "No", "NAME", "Other"], k=rng.randint(0, 60))
            for _ in range(3)
        ]
        sampled_parts = rng.sample(parts, rng.randint(0, 6))
        return "".join(
            word + rng.choice([" ", ", ", "_", "\n"])
            for part in sampled_parts
            for word in part
        )

    docs = [(doc_id, generate_text()) for doc_id in range(80)]
    docs_df = documents(spark, docs)
    actual = collect_by_doc_id(
        decontamination.find_contamination(
            docs_df, benchmark(spark, items), block_bytes=block_bytes
        )
    )
    expected = plain.compute_contamination(docs, items)
    assert {
        i: (row["n_words"], row["n_hit"], row["item_ids"]) for i, row in actual.items()
    } == expected


def test_matches_are_maximal_and_never_cross_documents(spark):
    item = [f"w{n}" for n in range(30)]
    docs = [
        (1, " ".join(["x", *item[2:20], "y", *item[10:24]])),
        (2, " ".join(item[:7])),
        (3, " ".join(item[7:19])),
    ]
    items = benchmark(spark, [(9, " ".join(item))])
    result = decontamination.find_contamination(
        documents(spark, docs).coalesce(1), items
    )
    assert collect_tuples(result, "doc_id", "inline(matches)") == [
        (1, 1, 18, "9", 2),
        (1, 20, 14, "9", 10),
    ]
    assert collect_tuples(decontamination.get_longest_matches(result)) == [
        ("9", 18, 1, 1, 2)
    ]


def test_filters_documents_without_shuffle(spark):
    docs = documents(spark, [(1, "red herring")])
    items = benchmark(spark, [(9, "herring")])
    assert find_expensive_operators(decontamination.drop_contaminated(docs, items)) == [
        "ArrowEvalPython"
    ]
    assert find_expensive_operators(
        decontamination.find_contamination(docs, items).filter("contaminated")
    ) == ["ArrowEvalPython"]


def test_edge_case_matches_are_independent_of_block_size(spark):
    texts = [
        (1, "red fish"),
        (1, "red fish"),
        (1, "blue whale"),
        (None, "blue fish"),
        (2, None),
        (3, "none"),
    ]
    docs = documents(spark, texts)
    items = benchmark(spark, [(7, "red"), (8, "fish"), (None, "blue")])
    single_block, multi_block = (
        collect_tuples(
            decontamination.find_contamination(docs, items, block_bytes=size)
        )
        for size in (100, 1)
    )
    assert single_block == multi_block and len(multi_block) == len(texts)


def test_contamination_threshold_is_five_percent_of_words(spark, tmp_path):
    docs = documents(
        spark,
        [(1, "Red herring " + "x " * 38), (2, "red-herring " + "x " * 39), (3, None)],
    )
    items = benchmark(spark, [(10, "red herring"), (9, "HERRING")])
    assert collect_tuples(decontamination.drop_contaminated(docs, items), "doc_id") == [
        (2,),
        (3,),
    ]
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == 3

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    both_ids_digest, empty_digest = (
        hashlib.sha256(item_ids).hexdigest() for item_ids in (b"10,9", b"")
    )
    assert collect_tuples(jobs.check_contamination(spark, str(tmp_path))) == [
        (1, 40, 2, 2, both_ids_digest, True, 2),
        (2, 41, 2, 2, both_ids_digest, False, 2),
        (3, 0, 0, 0, empty_digest, False, 0),
    ]
