"""Tests for tokenization and sequence packing: token IDs, packing efficiency and round trips."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millrace.llm import jobs, packing, tokens
from tests.llm.support import documents, generate_prose
from tests.support import collect_dicts, frame, collect_tuples

EDGE_CASE_TEXTS = [
    "",
    None,
    "It's 12,5% ΟΔΟΣ é ́x\x1c\x00y",
    "a<|endoftext|>b 😀   　\r\n\v日本語",
]


def get_tokenizer_path(name=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), max_size=14), st.integers(0, 60))
def test_subset_sum_finds_optimal_subset(lengths, capacity):
    reachable_sums = {0}
    for length in lengths:
        reachable_sums |= {
            total + length for total in reachable_sums if total + length <= capacity
        }
    subset = packing.solve_subset_sum(sorted(set(lengths)), Counter(lengths), capacity)
    assert subset <= Counter(lengths)
    assert sum(subset.elements()) == max(reachable_sums)


def test_packing_patterns_fill_sequences_where_first_fit_leaves_gaps():
    patterns = list(
        packing.generate_packing_patterns({50: 100, 40: 100, 30: 200, 25: 200}, 100)
    )
    assert patterns == [({50: 2}, 50), ({40: 1, 30: 2}, 100), ({25: 4}, 50)]
    with pytest.raises(ValueError, match="between 1 and 100"):
        list(packing.generate_packing_patterns({101: 1}, 100))


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(spark, name):
    rng = Random(1)
    docs = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(
                    generate_prose(rng, rng.randint(1, 4), rng.randint(1, 9))
                    for _ in range(300)
                ),
            ]
        )
    )
    chunks_df = tokens.tokenize_and_split(
        documents(spark, docs), get_tokenizer_path(name), end_id=2, max_length=48
    )
    packed_df = packing.pack_sequences(chunks_df, 48, pool_pieces=250)
    sequences = {
        row["sequence_id"]: row
        for row in collect_dicts(packing.assemble_sequences(packed_df, 48, pad_id=0))
    }

    restored = defaultdict(list)
    token_counts = Counter()
    placements = collect_tuples(
        packed_df, "doc_id", "start", "sequence_id", "offset", "length"
    )
    for doc_id, start, sequence_id, offset, length in placements:
        assert start == len(restored[doc_id])
        restored[doc_id] += np.frombuffer(sequences[sequence_id]["ids"], "<u4")[
            offset : offset + length
        ].tolist()
        token_counts[sequence_id] += length
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    assert restored == {
        i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for i, text in docs
    }
    for sequence_id, row in sequences.items():
        assert row["n_tokens"] == token_counts[sequence_id] <= 48
        assert len(row["ids"]) == 4 * (
            row["n_tokens"] if row["n_tokens"].bit_count() == 1 else 48
        )
    assert token_counts.total() > 0.97 * 48 * len(sequences)


def test_packing_report_has_checksums_and_is_independent_of_partitioning(spark):
    rng = Random(2)
    docs = list(enumerate(generate_prose(rng, rng.randint(1, 90)) for _ in range(40)))
    report_a, report_b = (
        collect_tuples(
            jobs.build_packing_report(
                documents(spark, docs).repartition(num_partitions)
            )
        )
        for num_partitions in (1, 5)
    )
    assert report_a == report_b and len(report_a) > len(docs)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for doc_id, start, length, checksum, doc_tokens, _, _ in report_a:
        token_ids = np.array(
            [*tokenizer.encode(docs[doc_id][1], add_special_tokens=False).ids, 2], "<u4"
        )
        assert (checksum, doc_tokens) == (
            zlib.crc32(token_ids[start : start + length]),
            len(token_ids),
        )


def test_duplicate_chunks_are_distributed_across_pools(spark):
    chunks_df = frame(
        spark,
        "doc_id long, start long, length long",
        [{"start": 0, "length": 5}] * 1000,
    )
    pool_counts_df = (
        packing.pack_sequences(chunks_df, 10, pool_pieces=100)
        .selectExpr("sequence_id >> 32 AS pool")
        .groupBy("pool")
        .count()
    )
    sizes = [count for _, count in collect_tuples(pool_counts_df)]
    assert sum(sizes) == 1000 and max(sizes) < 150
