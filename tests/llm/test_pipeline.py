"""End-to-end tests for the corpus pipeline, with one synthetic case per stage, and for the CLI."""

from __future__ import annotations

from random import Random

import corpus_pipeline
from millrace.llm import jobs
from millrace.llm.__main__ import main
from tests.llm.support import documents, generate_prose
from tests.support import frame, collect_tuples


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = Random(1)
    clean_text = generate_prose(rng)
    footer = generate_prose(rng, 3)
    unique_text = generate_prose(rng, 2)
    benchmark_text = generate_prose(rng, 1)
    docs = {
        1: f"{clean_text}\n{footer}",
        2: "too short",
        3: f"{unique_text}\n{footer}",
        4: f"{clean_text}\n{footer}",
        5: f"{clean_text} {footer}".replace("\n", " "),
        6: f"{generate_prose(rng)} {benchmark_text}",
        7: generate_prose(rng, 300),
    }
    docs_df = documents(spark, docs.items())
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = frame(
        spark, "item_id long, text string", [{"item_id": 1, "text": benchmark_text}]
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    expected_docs_df = documents(spark, [(1, docs[1]), (3, unique_text), (7, docs[7])])
    assert collect_tuples(corpus_pipeline.run(spark, str(tmp_path))) == collect_tuples(
        jobs.build_packing_report(expected_docs_df)
    )
    deduplicated_df = corpus_pipeline.remove_repeated_lines(
        spark, docs_df, str(tmp_path)
    ).filter("doc_id = 3")
    assert collect_tuples(deduplicated_df, "text", "n_chars") == [
        (unique_text, len(unique_text))
    ]


def test_job_runs_from_cli(spark, tmp_path):
    documents(spark, [(1, "a\nb\nc"), (2, "a\nb\nc\nd")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(["dedup_lines", str(tmp_path), str(tmp_path / "result")])
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "result")), "doc_id", "text"
    ) == [(1, "a\nb\nc"), (2, "d")]
