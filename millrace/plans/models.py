"""Jobs that train models on lake data. Those evaluated on a holdout set log their metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from millrace.learning import anomalies, bots, forecast, reverts, segments
from millrace.learning.holdout import Tested
from millrace.sources.tables import read_table

log = logging.getLogger(__name__)


def learn_bot_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score events from the last three hours by their likelihood of being bot-generated."""
    return _report_evaluation(
        "bot scores", bots.score_events(read_table(spark, data_dir, "landed_events"))
    )


def learn_revert_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score edits from the last three hours by their risk of being reverted."""
    return _report_evaluation(
        "revert risk", reverts.score_edits(read_table(spark, data_dir, "landed_events"))
    )


def learn_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest one-hour-ahead forecasts of each wiki's volume on the last three complete hours."""
    return _report_evaluation(
        "volume forecast",
        forecast.forecast_volume(read_table(spark, data_dir, "agg_partials")),
    )


def learn_editor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all users into five segments by their editing patterns."""
    return segments.segment_editors(read_table(spark, data_dir, "landed_events"))


def learn_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each wiki's per-minute traffic against its time-of-day baseline, and flag outliers."""
    return anomalies.score_minutes(read_table(spark, data_dir, "agg_partials"))


def _report_evaluation(model_name: str, evaluation: Tested) -> DataFrame:
    log.info("%s on held-out rows: %s", model_name, evaluation.quality)
    return evaluation.rows
