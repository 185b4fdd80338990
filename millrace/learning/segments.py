"""Behavioural user segmentation with k-means clustering."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from millrace.functions.columns import named_columns
from millrace.learning.holdout import SEED, feature_vector
from millrace.session import checkpoint, run_concurrently

_FEATURES = {
    "event_rows": "log1p(event_rows)",
    "wikis": "log1p(wikis)",
    "bot_share": "bot_share",
    "minor_share": "minor_share",
    "mean_abs_bytes": "log1p(mean_abs_bytes)",
}


def segment_editors(
    events: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return each user's metrics and `segment`, from the lowest-cost k-means run on standardized features."""
    users = checkpoint(
        events.filter("user IS NOT NULL")
        .groupBy("user")
        .agg(
            *named_columns(
                event_rows="count(*)",
                wikis="count(DISTINCT wiki)",
                bot_share="avg(int(is_bot))",
                minor_share="avg(int(is_minor))",
                mean_abs_bytes="coalesce(avg(abs(double(bytes_changed))), 0)",
            )
        )
    )
    moments = {
        name: f"struct(avg({expr}) AS mean, stddev_pop({expr}) AS spread)"
        for name, expr in _FEATURES.items()
    }
    standardized = {
        name: f"({_FEATURES[name]} - {stats.mean!r}D) / {stats.spread!r}D"
        for name, stats in users.agg(*named_columns(**moments)).first().asDict().items()
        if stats.spread
    }
    if not standardized:
        return users.selectExpr("*", "0L AS segment")

    user_features = users.select("*", feature_vector(standardized))
    estimators = (
        KMeans(k=num_segments, seed=SEED + run, tol=0.01) for run in range(num_runs)
    )
    models = run_concurrently(
        events.sparkSession,
        *(partial(estimator.fit, user_features) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(user_features).selectExpr(
        *users.columns, "bigint(prediction) AS segment"
    )
