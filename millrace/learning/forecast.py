"""One-hour-ahead forecasts of event volume per wiki."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from millrace.functions import times
from millrace.functions.columns import named_columns
from millrace.learning.holdout import TEST_HOURS, Tested
from millrace.operators.ranking import latest
from millrace.session import checkpoint

# Lookback windows used to compute a wiki's share of total traffic.
_LOOKBACK_HOURS = (3, 24)

# L2 penalty that shrinks toward the naive previous-hour forecast, with about the weight of one training row.
_RIDGE_PENALTY = 1.0


def forecast_volume(partials: DataFrame, test_hours: int = TEST_HOURS) -> Tested:
    """Forecast each of the last `test_hours` complete hours from the preceding volumes.

    A small wiki's hourly volume is mostly noise, but its share of total traffic is stable. The model
    starts from the previous hour's volume and learns how far to adjust toward the wiki's usual share
    of that hour's total, so it tracks overall trends as quickly as the naive previous-hour forecast.
    The `training_rows` metric counts training rows with a nonzero feature. If there are none, all
    coefficients are zero and the model reduces to the naive forecast.
    """
    current_hour = times.slot(
        times.literal(latest(partials, "processed_at")), times.HOUR
    )
    first_test_hour = f"{current_hour} - {test_hours}"
    features = {
        f"towards_{hours}": f"usual_{hours} - previous" for hours in _LOOKBACK_HOURS
    }
    examples = checkpoint(
        _build_lag_features(partials, first_test_hour, current_hour).select(
            "*",
            *named_columns(**features),
            # Downweight high-volume rows, since the variance of a count grows with its mean.
            *named_columns(
                label="double(actual - previous)",
                weight=f"1 / (1 + usual_{max(_LOOKBACK_HOURS)})",
            ),
        )
    )
    train = examples.filter(f"slot < {first_test_hour} AND all_1 > 0")
    test = examples.filter(f"slot >= {first_test_hour}")
    training_rows, coefficients = _fit_ridge(train, list(features))
    prediction = " + ".join(
        f"{coef!r}D * {name}" for name, coef in zip(features, coefficients, strict=True)
    )

    forecasts = test.select(
        "wiki",
        *named_columns(hour_start=times.slot_start("slot", times.HOUR)),
        "actual",
        "previous",
        *named_columns(forecast=f"greatest(previous + {prediction}, 0)"),
    )
    error_metrics = named_columns(
        absolute_error="sum(abs(forecast - actual))",
        error_of_repeating="sum(abs(previous - actual))",
    )
    return Tested(
        forecasts,
        forecasts.agg(*error_metrics).first().asDict()
        | {"training_rows": training_rows},
    )


def _fit_ridge(examples: DataFrame, features: list[str]) -> tuple[int, list[float]]:
    """Fit a weighted ridge regression by aggregating the normal equations in Spark.

    Return the number of rows with a nonzero feature, and the coefficients. The penalty keeps the
    system solvable for any number of rows, and its effect diminishes as the row count grows.
    """
    columns = [*features, "label"]
    sum_exprs = (
        f"coalesce(sum(weight * {feature} * {column}), 0)"
        for feature in features
        for column in columns
    )
    has_nonzero_feature = " OR ".join(f"{name} != 0" for name in features)
    row_count, *cross_products = examples.selectExpr(
        f"count_if({has_nonzero_feature})", *sum_exprs
    ).first()
    equations = np.reshape(cross_products, (len(features), len(columns)))
    return (
        row_count,
        np.linalg.solve(
            equations[:, :-1] + _RIDGE_PENALTY * np.eye(len(features)), equations[:, -1]
        ).tolist(),
    )


def _build_lag_features(
    partials: DataFrame, first_test_hour: str, current_hour: str
) -> DataFrame:
    """Compute the `actual` volume and lag features per wiki and hourly `slot`.

    `own_N` is the wiki's volume over the preceding N hours, and `all_N` is the total across wikis.
    `usual_N` is the wiki's share over those hours multiplied by the previous hour's total volume.
    """
    hour_index = times.slot("window_start", times.HOUR)
    volumes = partials.groupBy("wiki", *named_columns(slot=hour_index)).agg(
        *named_columns(volume="sum(event_count)")
    )
    lagged_volumes = volumes.selectExpr(
        "*", f"explode(sequence(0, {max(_LOOKBACK_HOURS)})) AS age"
    )
    test_hour_spine = (
        volumes.select("wiki")
        .distinct()
        .selectExpr(
            "wiki",
            f"explode(sequence({first_test_hour}, {current_hour} - 1))",
            "0L",
            "0",
        )
    )
    lookbacks = (1, *_LOOKBACK_HOURS)
    return (
        lagged_volumes.selectExpr("wiki", "slot + age AS slot", "volume", "age")
        .union(test_hour_spine)
        .filter(f"slot < {current_hour}")
        .groupBy("wiki", "slot")
        .agg(
            *named_columns(actual="sum(if(age = 0, volume, 0))"),
            *named_columns(
                **{
                    f"own_{n}": f"sum(if(age > 0 AND age <= {n}, volume, 0))"
                    for n in lookbacks
                }
            ),
        )
        .select(
            "*",
            *named_columns(
                **{
                    f"all_{n}": f"sum(own_{n}) OVER (PARTITION BY slot)"
                    for n in lookbacks
                }
            ),
        )
        .select(
            "*",
            *named_columns(previous="own_1"),
            *named_columns(
                **{
                    f"usual_{n}": f"coalesce(try_divide(own_{n}, all_{n}), 0) * all_1"
                    for n in _LOOKBACK_HOURS
                }
            ),
        )
    )
