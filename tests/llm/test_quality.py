"""Tests for the quality rules and the weakly supervised quality model. Spam samples are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import host_rules, quality_model
from tests.llm import plain
from tests.llm.support import (
    collect_by_doc_id,
    find_expensive_operators,
    documents,
    generate_prose,
)
from tests.support import frame, collect_tuples


def test_low_quality_host_is_dropped_entirely_but_small_host_is_not(spark):
    rng = Random(1)
    counts_by_source = {
        "https://www.Spam.example/a": (60, 54),
        "tiny.example": (3, 2),
        None: (10, 9),
    }
    counts_by_source |= {f"site{n}.example": (30, n % 4) for n in range(30)}
    rows = [
        (source, "buy now" if n < num_failures else generate_prose(rng))
        for source, (num_docs, num_failures) in counts_by_source.items()
        for n in range(num_docs)
    ]
    docs_df = documents(
        spark,
        enumerate(text for _, text in rows),
        source=lambda doc_id: rows[doc_id][0],
    )
    evaluated_df = host_rules.evaluate_documents(docs_df)

    assert collect_tuples(
        evaluated_df.filter("host_rejected").select("host").distinct()
    ) == [("spam.example",)]
    kept_counts = dict(
        collect_tuples(evaluated_df.groupBy("host").agg(F.count_if("kept")))
    )
    assert (
        kept_counts["spam.example"],
        kept_counts["tiny.example"],
        kept_counts[None],
        kept_counts["site3.example"],
    ) == (0, 1, 1, 27)
    assert host_rules.drop_rejected(docs_df).count() == sum(kept_counts.values())


def test_quality_signals_match_reference_and_thresholds_are_inclusive(spark):
    phrase = "a b c d e f g h i "
    filler = [f"w{n}" for n in range(42)]
    texts = [
        " ".join(filler[:20]),
        " ".join(filler[:19]),
        phrase + " ".join(filler) + " " + phrase,
        phrase + " ".join(filler[1:]) + " " + phrase,
        " ".join(filler[:20]) + "##",
        " ".join(filler[:20]) + "#<>",
        "é\n \n \né\n" + " ".join(filler),
        "é\né\né\n" + " ".join(filler),
    ]
    actual = collect_by_doc_id(
        host_rules.evaluate_documents(
            documents(spark, enumerate(texts), source=lambda _: None)
        )
    )
    assert [actual[n]["kept"] for n in range(8)] == [True, False] * 4
    assert all(
        plain.compute_quality_signals(text).items() <= actual[n].items()
        for n, text in enumerate(texts)
    )


def test_fit_prior_recovers_parameters_with_skewed_host_sizes(spark):
    rng = np.random.default_rng(2)
    sizes = np.append(rng.integers(1, 60, 4000), 10**7)
    failures = rng.binomial(sizes, np.append(rng.beta(3, 12, 4000), 0.5))
    rows = (
        {"host_documents": n, "failures": f}
        for n, f in zip(sizes, failures, strict=True)
    )
    hosts_df = frame(spark, "host_documents long, failures long", rows)
    assert host_rules.fit_prior(hosts_df) == pytest.approx((3, 12), rel=0.15)
    assert (
        host_rules.fit_prior(hosts_df.limit(1))
        == host_rules.fit_prior(hosts_df.limit(0))
        == (1, 1)
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(3)
    accuracy_on_good = np.array([0.95, 0.9, 0.8, 0.99, 0.5])
    accuracy_on_bad = np.array([0.9, 0.6, 0.8, 0.7, 0.5])
    true_labels = np.where(rng.random((50_000, 1)) < 0.8, 1, -1)
    is_correct = rng.random((50_000, 5)) < np.where(
        true_labels == 1, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random((50_000, 5)) < 0.7
    )
    model = quality_model.fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.8, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


def test_predictions_match_labels_on_held_out_documents(spark, sample_dir):
    docs_df, labels_df = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = quality_model.train(docs_df.join(labels_df, "doc_id", "anti"))
    scored_df = quality_model.score(docs_df.join(labels_df, "doc_id"), model)
    keep_rates = dict(
        collect_tuples(scored_df.groupBy("quality").agg(F.expr("avg(int(kept))")))
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.1


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    rng = Random(4)
    docs_df = documents(
        spark,
        (
            (n, generate_prose(rng) if n % 4 else "WIN$$$ BIG!!! " * 40)
            for n in range(200)
        ),
    )
    model_a, model_b = (
        quality_model.train(docs_df.repartition(num_partitions), max_words=800)
        for num_partitions in (1, 5)
    )
    assert np.array_equal(model_a.weights, model_b.weights)
    assert 0 < np.count_nonzero(model_a.weights) < 800
    assert model_a.labels.good_share == pytest.approx(0.75, abs=0.01)


def test_documents_are_scored_once_without_shuffle(spark):
    label_model = quality_model.LabelModel(0.5, np.zeros(0), np.zeros(0))
    model = quality_model.QualityModel(
        label_model, np.ones(1 << quality_model.FEATURE_BITS, np.float32)
    )
    filtered_df = quality_model.score(
        documents(spark, [(1, "some words"), (2, None)]), model
    ).filter("kept")
    assert find_expensive_operators(filtered_df) == ["ArrowEvalPython"]
    assert collect_tuples(filtered_df, "doc_id", "text") == [(1, "some words")]
