"""Tests for line, passage and paragraph deduplication against brute-force reference implementations."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from millrace.llm import line_runs, minhash, paragraphs, sparse_suffixes
from millrace.llm.words import mix64
from millrace.operators.graph import connected_components
from millrace.session import setting
from tests.llm import plain
from tests.llm.support import collect_by_doc_id, documents, generate_prose, words
from tests.support import frame, collect_tuples


def generate_overlapping_docs(
    rng: Random, parts: list[str], num_docs: int, separators: list[str]
) -> list[tuple[int, str]]:
    """Generate documents with varied overlaps by concatenating random slices of `parts`."""

    def generate_text() -> str:
        starts = [rng.randrange(len(parts)) for _ in range(rng.randint(0, 5))]
        sampled_parts = [
            part
            for start in starts
            for part in parts[start : start + rng.randint(1, 25)]
        ]
        return "".join(part + rng.choice(separators) for part in sampled_parts)

    return [
        (doc_id, generate_text()) for doc_id in rng.sample(range(-50, 1000), num_docs)
    ]


def assert_words_removed(result_df, docs, expected):
    actual = collect_by_doc_id(result_df)
    assert any(expected.values())
    for doc_id, text in docs:
        row = actual[doc_id]
        removed_indices = [
            index
            for span in row["removed_spans"]
            for index in range(span["start"], span["end"])
        ]
        assert (removed_indices, row["n_words_removed"]) == (
            sorted(expected[doc_id]),
            len(expected[doc_id]),
        )
        remaining_words = [
            word
            for index, word in enumerate(plain.WORD.findall(text))
            if index not in expected[doc_id]
        ]
        assert plain.WORD.findall(row["text"]) == remaining_words
        assert removed_indices or row["text"] == text


@pytest.mark.parametrize(("min_lines", "seed_lines"), [(3, 2), (1, 1), (6, 1)])
def test_removes_repeated_line_runs_after_first_occurrence(
    spark, min_lines, seed_lines
):
    rng = Random(min_lines)
    docs = generate_overlapping_docs(
        rng, rng.choices(words(rng, 12), k=300), 40, ["\n", "\n", "\r\n", "\n \n"]
    )
    actual = collect_by_doc_id(
        line_runs.remove_repeated_runs(documents(spark, docs), min_lines, seed_lines)
    )
    expected = plain.repeated_lines(docs, min_lines)
    assert any(expected.values())
    for doc_id, text in docs:
        remaining_lines = [
            line
            for index, line in enumerate(text.split("\n"))
            if index not in expected[doc_id]
        ]
        assert actual[doc_id]["removed_lines"] == sorted(expected[doc_id])
        assert actual[doc_id]["text"] == "\n".join(remaining_lines)


def test_removes_one_or_two_line_duplicates_only_if_long_or_entire_document(spark):
    rng = Random(8)
    long_line, shorter_line, line_a, line_b, tiny_line = (
        generate_prose(rng, 1, num_words) for num_words in (50, 49, 30, 21, 3)
    )
    cases = [
        (long_line, []),
        (f"a\n {long_line}\r\nb", [1]),
        (f"c\n{line_a}\n{line_b}\nd\n{shorter_line}", []),
        (f"{line_a}\n\n{line_b}\ne", [0, 1, 2]),
        (f"f\n{line_a}\ng\n{shorter_line}", []),
        (tiny_line, []),
        (tiny_line, [0]),
        (f"{tiny_line}\nh", []),
        (f"{tiny_line}\nh", [0, 1]),
    ]
    actual = collect_by_doc_id(
        line_runs.remove_repeated_runs(
            documents(spark, enumerate(text for text, _ in cases))
        )
    )
    assert [actual[n]["removed_lines"] for n in range(len(cases))] == [
        lines for _, lines in cases
    ]
    assert [actual[n]["text"] for n in (0, 1, 3, 6)] == [long_line, "a\nb", "e", ""]


@pytest.mark.parametrize(
    ("min_words", "seed_words", "vocabulary", "batch_rows"),
    [(12, 4, 300, 10_000), (10, 2, 3, 10_000), (7, 7, 4, 10_000), (12, 3, 5, 7)],
)
def test_removes_repeated_word_spans_after_first_occurrence(
    spark, min_words, seed_words, vocabulary, batch_rows
):
    rng = Random(vocabulary)
    docs = generate_overlapping_docs(
        rng, rng.choices(words(rng, vocabulary), k=500), 60, [" ", " ", "\n", "\t "]
    )
    docs += [(2000, "la " * 700), (2001, "la " * 20 + "end")]
    with setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows)
    ):
        result_df = sparse_suffixes.remove_repeats(
            documents(spark, docs), min_words, seed_words
        )
        assert_words_removed(
            result_df, docs, plain.find_repeated_words(docs, min_words)
        )


@pytest.mark.parametrize(
    "remove", [sparse_suffixes.remove_repeats, paragraphs.remove_similar_paragraphs]
)
def test_keeps_only_first_occurrence_of_passage_shared_by_many_paragraphs(
    spark, remove
):
    rng = Random(2)
    passage = words(rng, 51)
    texts = (
        [*words(rng, 40), *passage[: 51 if n % 3 else 45], *words(rng, 40)]
        for n in range(900)
    )
    docs = list(enumerate(map(" ".join, texts)))
    assert_words_removed(
        remove(documents(spark, docs)), docs, plain.find_repeated_words(docs, 50)
    )


def test_keeps_only_first_paragraph_per_cluster(spark):
    rng = Random(3)
    pool = [words(rng, rng.randint(20, 120)) for _ in range(25)]
    for _ in range(150):
        variant = list(rng.choice(pool))
        for _ in range(rng.randint(0, 2)):
            variant[rng.randrange(len(variant))] = words(rng, 1)[0]
        pool.append(variant)
    rng.shuffle(pool)
    docs = [(n, "\n".join(" ".join(line) for line in pool[n::60])) for n in range(60)]
    result_df = paragraphs.remove_similar_paragraphs(
        documents(spark, docs), passage_words=None
    )
    assert_words_removed(
        result_df, docs, plain.find_near_duplicate_paragraph_words(docs, 25)
    )


def test_removes_duplicate_short_line_blocks_and_keeps_isolated_boilerplate(spark):
    rng = Random(6)
    line_a, line_b, footer, tiny_line, body, unique_line = (
        generate_prose(rng, 1, num_words) for num_words in (21, 16, 8, 3, 30, 24)
    )
    short_lines = generate_prose(rng, 10, 6)
    near_duplicate = short_lines.replace(
        short_lines.split("\n")[5],
        "other " + short_lines.split("\n")[5].partition(" ")[2],
    )
    cases = [
        (f"{line_a}\n{line_b}", 0),
        (f"{line_a}\n\n{line_b}", 37),
        (
            f"{generate_prose(rng, 3, 9)}\n{line_a}\n{line_b}\n{generate_prose(rng, 3, 9)}",
            37,
        ),
        (tiny_line, 0),
        (tiny_line, 3),
        (short_lines, 0),
        (near_duplicate, 60),
        (f"{body}\n{footer}", 0),
        (f"{body}\n{generate_prose(rng, 1, 30)}\n{footer}", 38),
        (f"{generate_prose(rng, 1, 30)}\n{footer}", 0),
        (f"{generate_prose(rng, 3, 9)}\n{footer}", 0),
        (f"{unique_line}\nend", 0),
    ]
    docs_df = documents(spark, enumerate(text for text, _ in cases))
    result_df = paragraphs.remove_similar_paragraphs(docs_df)
    assert dict(collect_tuples(result_df, "doc_id", "n_words_removed")) == dict(
        enumerate(count for _, count in cases)
    )


def test_lines_of_any_length_are_clustered(spark):
    rng = Random(7)
    pool = [words(rng, rng.choice([1, 3, 5, 7, 8, 12, 24, 25, 40])) for _ in range(120)]
    pool += [line + words(rng, 1) for line in pool[:60]]
    docs = [
        (n, "\n".join(map(" ".join, rng.choices(pool, k=rng.randint(0, 4)))))
        for n in range(100)
    ]
    result_df = paragraphs.remove_similar_paragraphs(
        documents(spark, docs), passage_words=None
    )
    assert_words_removed(
        result_df, docs, plain.find_near_duplicate_paragraph_words(docs, 25)
    )


def test_tiling_oversized_bucket_preserves_connected_components(spark):
    rng = Random(4)
    shingle_sets = {
        item: set(range(start := rng.randrange(400), start + rng.randint(20, 30)))
        for item in range(150)
    }
    shingle_sets |= {item: {*range(1000, 1019), -item} for item in range(150, 200)}
    members_df = spark.range(len(shingle_sets)).selectExpr(
        "1L AS bucket", "id AS item", f"{len(shingle_sets)} AS size"
    )
    shingles_df = frame(
        spark,
        "item long, shingles array<long>",
        ({"item": i, "shingles": s} for i, s in shingle_sets.items()),
    )

    labels = dict(
        collect_tuples(
            connected_components(
                minhash.find_verified_edges(members_df, shingles_df, 0.8, tile_size=16)
            )
        )
    )
    expected = plain.components(
        shingle_sets,
        lambda a, b: len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        >= 0.8,
    )
    label_pairs = {
        (labels.get(item, item), expected_label)
        for item, expected_label in expected.items()
    }
    assert (
        len(label_pairs) == len(dict(label_pairs)) == len(set(expected.values())) < 120
    )


def test_tuned_lsh_banding_meets_target_recall_at_threshold():
    banding = minhash.LshBanding.tune(0.8, recall=0.999)
    assert banding.recall(0.8) >= 0.999 and banding.recall(0.2) < 0.03
    shingles = mix64(np.arange(5000 * 50, dtype=np.uint64)).reshape(-1, 50)
    left_keys, right_keys = (
        banding.keys(subset.ravel(), np.arange(5000) * 45)
        for subset in (shingles[:, :45], shingles[:, 5:])
    )
    assert (left_keys == right_keys).any(axis=1).mean() > 0.997
    assert (left_keys == right_keys).mean() == pytest.approx(
        0.8**banding.rows, abs=0.02
    )


def test_removes_near_duplicate_and_keeps_paragraph_below_similarity_threshold(spark):
    original = generate_prose(Random(5), lines=1, words_per_line=60).split()
    near_duplicate = list(original)
    below_threshold = list(original)
    near_duplicate[30] = below_threshold[20] = below_threshold[40] = "other"
    docs = list(
        enumerate(
            " ".join(text) for text in (original, near_duplicate, below_threshold)
        )
    )
    result_df = paragraphs.remove_similar_paragraphs(documents(spark, docs))
    assert collect_tuples(result_df, "doc_id", "n_words_removed") == [
        (0, 0),
        (1, 60),
        (2, 0),
    ]
