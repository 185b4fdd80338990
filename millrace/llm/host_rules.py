"""Rule-based quality filtering at the document and host level.

When most documents from a host fail the rules, the ones that pass are usually low quality too.
Failure rates of small hosts are mostly noise, so each rate is shrunk towards a beta prior that is
estimated from all hosts (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import named_columns
from millrace.llm.documents import (
    KEY,
    KEY_SCHEMA,
    filter_by_result,
    select_keyed_texts,
    with_results,
)
from millrace.llm.signals import SIGNALS, measure
from millrace.llm.tasks import Columns, batch_to_columns, map_texts, store
from millrace.llm.words import Words
from millrace.operators.joins import skew_safe_join

# The prior is at least as strong as a uniform prior, and never outweighs a large host.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Per-document thresholds, and the smoothed failure rate above which a host is rejected.

    Percentages are of words, or of lines for duplicate lines. One duplicate line is always allowed.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    max_host_failure_rate: float = 0.5


class BetaPrior(NamedTuple):
    """Pseudo-counts of failed and passed documents added to every host."""

    failures: float
    passes: float


def extract_host(address: Column) -> Column:
    """Extract the lowercase host from a URL or bare hostname, without `www.`; null if there is none."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
    return F.nullif(
        F.regexp_extract(F.lower(F.trim(address.cast("string"))), pattern, 1), F.lit("")
    )


def evaluate_documents(
    docs: DataFrame, address: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add each document's `SIGNALS`, its document- and host-level rule results, and a `kept` flag.

    `base_failed` flags texts that are too short or repetitive, and `rule_failed` those that fail
    any rule. `host` is extracted from the `address` column and added along with `host_documents`, the
    smoothed `host_failure_rate` and `host_rejected`. A document is kept unless it fails a rule or
    its host is rejected.

    Null and empty texts have no words and fail. Only document-level rules apply when there is no host,
    and a value exactly at a threshold passes. Duplicate rows count once for their host. See `documents`
    for other edge cases.
    """
    host = extract_host(F.col(address)).alias("host")
    return with_results(docs, _evaluate_rules(docs, host, rules), also=[host])


def drop_rejected(
    docs: DataFrame, address: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Drop the rows that `evaluate_documents` rejects, preserving the input schema."""
    host = extract_host(F.col(address)).alias("host")
    return filter_by_result(
        docs, _evaluate_rules(docs, host, rules), "kept", also=[host]
    )


def fit_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit a beta distribution to the per-host `failures / host_documents` by the method of moments.

    Hosts are weighted equally, so that a very large one does not dominate the prior. Variance due
    to sampling noise is subtracted. Falls back to a uniform prior if no estimate is possible.
    """
    rate = "failures / host_documents"
    mean, variance, noise = host_stats.selectExpr(
        f"avg({rate})", f"var_samp({rate})", "avg(1 / host_documents)"
    ).first()
    if variance is None or mean in (0, 1) or noise == 1:
        return BetaPrior(1.0, 1.0)
    correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    strength = (
        min(max(1 / correlation - 1, min_strength), max_strength)
        if correlation > 0
        else max_strength
    )
    # Round off floating-point differences caused by the order in which partitions were summed.
    return BetaPrior(round(mean * strength, 6), round((1 - mean) * strength, 6))


def _evaluate_rules(docs: DataFrame, host: Column, rules: QualityRules) -> DataFrame:
    schema = ", ".join(
        [KEY_SCHEMA, "host string", *(f"{name} long" for name in SIGNALS)]
    )
    signals = store(
        map_texts(
            select_keyed_texts(docs, host), _compute_block_signals, schema
        ).distinct()
    )
    base_failed = f"""n_words < {rules.min_words}
        OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"""
    rule_failed = f"""{base_failed} OR 100 * n_symbols > {rules.max_symbol_percent} * n_words
        OR n_dup_lines > 1 AND 100 * n_dup_lines > {rules.max_dup_line_percent} * n_lines"""
    evaluated = signals.select(
        "*", *named_columns(base_failed=base_failed, rule_failed=rule_failed)
    )

    host_stats = store(
        evaluated.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            *named_columns(host_documents="count(*)", failures="count_if(rule_failed)")
        )
    )
    prior = fit_prior(host_stats)
    smoothed_rate = (F.col("failures") + prior.failures) / (
        F.col("host_documents") + sum(prior)
    )
    host_rates = host_stats.select(
        "host", "host_documents", smoothed_rate.alias("host_failure_rate")
    )
    host_rejected = (
        f"coalesce(host_failure_rate > {rules.max_host_failure_rate}, false)"
    )
    return skew_safe_join(evaluated, host_rates, ["host"], "left").select(
        *KEY,
        *SIGNALS,
        "base_failed",
        "rule_failed",
        *host_rates.columns,
        *named_columns(
            host_rejected=host_rejected, kept=f"NOT (rule_failed OR {host_rejected})"
        ),
    )


def _compute_block_signals(block: pa.RecordBatch) -> Iterator[Columns]:
    texts = block["text"].to_pylist()
    yield batch_to_columns(block) | measure(texts, Words(texts))
