"""Time-based holdout evaluation: train on older data and test on the latest hours, as in production."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import times
from millrace.functions.columns import named_columns
from millrace.operators.ranking import latest
from millrace.session import checkpoint

TEST_HOURS = 3
SEED = 7


class Tested(NamedTuple):
    """A model's predictions and evaluation metrics on the holdout set."""

    rows: DataFrame
    quality: dict[str, float | None]


def is_test(events: DataFrame, test_hours: int = TEST_HOURS) -> str:
    """Build a predicate matching rows within `test_hours` hours of the latest `ingested_at`."""
    return f"ingested_at > {times.shift(times.literal(latest(events, 'ingested_at')), -test_hours * times.HOUR)}"


def feature_vector(features: Mapping[str, str], fill_value: float = 0.0) -> Column:
    """Assemble SQL expressions into a Spark ML `features` vector, replacing nulls with `fill_value`."""
    values = ", ".join(
        f"coalesce(double({sql}), {fill_value}D)" for sql in features.values()
    )
    return array_to_vector(F.expr(f"array({values})")).alias("features")


def classify(
    examples: DataFrame, keys: Sequence[str], label: str, features: Mapping[str, str]
) -> Tested:
    """Fit a random forest on rows where `is_test` is false, and return the test rows with a `score`.

    The forest is a regressor on a 0/1 label, so scores are probabilities. If the training set has
    only one class, every score is that class's label. If it is empty, every score is 0.
    """
    target = named_columns(label=f"double({label})")
    examples = checkpoint(
        examples.select(
            *keys, label, "is_test", *target, feature_vector(features, -1.0)
        )
    )
    train = examples.filter("NOT is_test")
    test = examples.filter("is_test")
    class_counts = examples.groupBy("is_test", "label").count().collect()
    train_class_counts = {
        row.label: row["count"] for row in class_counts if not row.is_test
    }
    test_class_counts = {row.label: row["count"] for row in class_counts if row.is_test}

    if len(train_class_counts) == 2:
        forest = RandomForestRegressor(
            predictionCol="score",
            numTrees=16,
            maxDepth=5,
            minInstancesPerNode=10,
            seed=SEED,
        )
        predictions = forest.fit(train).transform(test)
    else:
        predictions = test.withColumn(
            "score", F.lit(max(train_class_counts, default=0.0))
        )

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    metrics = {
        "training_rows": sum(train_class_counts.values()),
        "test_rows": sum(test_class_counts.values()),
        "area_under_roc": (
            evaluator.evaluate(predictions) if len(test_class_counts) == 2 else None
        ),
    }
    return Tested(predictions.select(*keys, label, "score"), metrics)
