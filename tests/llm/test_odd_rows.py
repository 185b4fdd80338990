"""Test every operator and pipeline stage on nulls, duplicates, huge texts, unusual columns and empty input."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from millrace.llm import (
    decontamination,
    host_rules,
    line_runs,
    paragraphs,
    pseudonyms,
    quality_model,
    simhash,
    sparse_suffixes,
)
from tests.llm.support import documents, generate_prose
from tests.support import collect_dicts, frame

TWICE, SHARED, FIRST_UNDER_ID, SECOND_UNDER_ID, NAMELESS, QUOTED = (
    generate_prose(Random(seed)) for seed in range(6)
)
LONG_TEXT = generate_prose(Random(7), lines=6000)

ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\n"),
    (4, TWICE),
    (4, TWICE),
    (5, FIRST_UNDER_ID),
    (5, SECOND_UNDER_ID),
    (-(2**63), SHARED),
    (None, SHARED),
    (None, NAMELESS),
    (None, None),
    (6, LONG_TEXT),
    (7, "x" * 300_000),
    (8, "echo " * 20_000),
    (2**63 - 1, QUOTED),
]

# Names that the operators use internally for temporary columns and lambda variables.
CONFLICTING_COLUMNS = "doc variant start end row line value kind count place piece host_id digits keep a.b `".split()

OPERATORS = {
    "quality_model": lambda docs, _: quality_model.score(
        docs, quality_model.train(docs)
    ),
    "paragraphs": lambda docs, _: paragraphs.remove_similar_paragraphs(
        docs, min_words=20
    ),
    "host_rules": lambda docs, _: host_rules.evaluate_documents(docs),
    "line_runs": lambda docs, _: line_runs.remove_repeated_runs(docs),
    "pseudonyms": lambda docs, _: pseudonyms.pseudonymize(docs, "a made-up key"),
    "sparse_suffixes": lambda docs, _: sparse_suffixes.remove_repeats(docs),
    "decontamination": decontamination.find_contamination,
    "simhash": lambda docs, _: simhash.group_near_duplicates(docs),
}

# Per operator: an output column and its expected values for a null text, the duplicate row, and the null-id copy.
EXPECTED_OUTPUTS = {
    "quality_model": ("kept", False, True, True),
    "paragraphs": ("n_words_removed", 0, 0, 80),
    "host_rules": ("kept", False, True, True),
    "line_runs": ("n_lines_removed", 0, 0, 4),
    "pseudonyms": ("n_replaced", 0, 0, 0),
    "sparse_suffixes": ("n_words_removed", 0, 0, 80),
    "decontamination": ("n_words", 0, 80, 80),
    "simhash": ("component_id", 1, 4, -(2**63)),
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    docs = documents(
        spark,
        ROWS,
        source=lambda doc_id: None if doc_id in (None, 5) else f"site{doc_id}.example",
    )
    extra_cols = (F.lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS)
    return docs.select(
        "*",
        *extra_cols,
        F.create_map(F.lit("k"), F.lit(None).cast("int")).alias("settings"),
    )


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    items = [
        {"item_id": 1, "text": QUOTED},
        {"item_id": 2},
        {"item_id": 3, "text": "..."},
    ]
    frame(spark, "item_id long, text string", items).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_case_rows(spark, odd_docs, tables_dir, name):
    output_col, expected_null, expected_duplicate, expected_copy = EXPECTED_OUTPUTS[
        name
    ]
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    input_df = odd_docs.withColumns(
        {"original": F.col("text"), output_col.upper(): F.lit("to be replaced")}
    )
    result = OPERATORS[name](input_df, benchmark)
    rows = collect_dicts(result)

    assert Counter((row["doc_id"], row["original"]) for row in rows) == Counter(ROWS)
    assert all(
        row[col_name] == f"my {col_name}"
        for row in rows
        for col_name in CONFLICTING_COLUMNS
    )
    assert [col_name.lower() for col_name in result.columns].count(output_col) == 1
    output_counts = Counter(
        (row["doc_id"], row["original"], row[output_col]) for row in rows
    )
    assert (
        output_counts[1, None, expected_null]
        == output_counts[2, "", expected_null]
        == 1
    )
    assert (
        output_counts[4, TWICE, expected_duplicate],
        output_counts[None, SHARED, expected_copy],
    ) == (2, 1)
    assert all(
        row["text"] == row["original"] for row in rows if row["doc_id"] not in (None, 8)
    )

    empty_result = OPERATORS[name](input_df.limit(0), benchmark)
    assert (empty_result.dtypes, empty_result.collect()) == (result.dtypes, [])


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("quality_rules", [1, 2, 3, None, 7, 8]),
        ("line_dedup", [None]),
        ("simhash_near_dedup", [2, 3, 4, None, None]),
        ("benchmark_decontamination", [2**63 - 1]),
    ],
)
def test_stage_drops_expected_rows_and_preserves_schema(
    spark, odd_docs, tables_dir, stage, dropped
):
    run_stage = dict(corpus_pipeline.STAGES)[stage]
    result = run_stage(spark, odd_docs, tables_dir)
    assert result.dtypes == odd_docs.dtypes
    output_rows = collect_dicts(result)
    input_rows = collect_dicts(odd_docs)
    assert Counter(row["doc_id"] for row in output_rows) == Counter(
        doc_id for doc_id, _ in ROWS
    ) - Counter(dropped)
    assert all(row in input_rows for row in output_rows)
    assert run_stage(spark, odd_docs.limit(0), tables_dir).collect() == []


def test_pack_sequences_includes_every_row(spark, odd_docs, tables_dir):
    chunks = collect_dicts(corpus_pipeline.pack_sequences(spark, odd_docs, tables_dir))
    first_chunks = [chunk for chunk in chunks if chunk["start"] == 0]
    assert Counter(chunk["doc_id"] for chunk in first_chunks) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    assert sum(chunk["length"] for chunk in chunks) == sum(
        chunk["doc_tokens"] for chunk in first_chunks
    )
    assert {
        chunk["doc_tokens"] for chunk in chunks if chunk["doc_id"] in (1, 2, 3)
    } == {1}
    assert (
        corpus_pipeline.pack_sequences(spark, odd_docs.limit(0), tables_dir).collect()
        == []
    )
