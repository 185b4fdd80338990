"""Anomaly detection for per-minute wiki traffic, using time-of-day baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.functions import times
from millrace.functions.columns import floor_div, named_columns
from millrace.operators.joins import skew_safe_join
from millrace.operators.measures import roll_up
from millrace.operators.ranking import latest
from millrace.schemas import WINDOW
from millrace.session import materialize

# Maps each signal to its variance-stabilized expression and its sampling variance.
# The sampling variance prevents false positives in minutes with very few events.
_SIGNALS = {
    "volume": ("sqrt(event_count)", "0.25"),
    "bot_share": (
        "try_divide(bot_count, event_count)",
        "try_divide(0.25D, event_count)",
    ),
    "churn": (
        "log1p(try_divide(abs_bytes_changed, event_count))",
        "try_divide(4, event_count)",
    ),
}

# Weight of the wiki's all-day prior in each hourly baseline, in minutes of observations.
_PRIOR_MINUTES = 10

# The distance from the median to a quartile of a normal distribution, in standard deviations.
_NORMAL_QUARTILE_Z = 0.6745


def score_minutes(partials: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Compute z-scores for volume, bot share and byte churn per wiki and minute, including empty minutes.

    The baseline is the wiki's median and spread for that hour of day, shrunk toward its all-day
    values when the hour has few observations. Both are estimated from quartiles, so even a long
    outage is not absorbed into the baseline. `signal` names the score with the largest magnitude,
    and `is_anomaly` is true if that magnitude exceeds `threshold`. Minutes with no events have
    only a volume score and are returned only if anomalous.
    """
    active_minutes = roll_up(partials).filter("event_count > 0")
    gap_filled = active_minutes.join(
        _get_observed_minutes(partials), list(WINDOW), "full"
    ).fillna(0, ["event_count", "bot_count"])
    signal_exprs = {name: expr for name, (expr, _) in _SIGNALS.items()}
    minutes = materialize(
        gap_filled.select(
            "*", *named_columns(hour_of_day="hour(window_start)", **signal_exprs)
        )
    )

    z_scores = {
        f"{name}_score": f"({name} - {name}_usual) / sqrt(pow({name}_spread, 2) + {sampling_variance})"
        for name, (_, sampling_variance) in _SIGNALS.items()
    }
    deviations = ", ".join(
        f"struct(abs({name}_score) AS size, '{name}' AS signal)" for name in _SIGNALS
    )
    max_deviation = f"greatest({deviations})"
    output_columns = [
        "wiki",
        "window_start",
        "event_count",
        "bot_count",
        "abs_bytes_changed",
    ]
    return (
        skew_safe_join(minutes, _compute_baselines(minutes), ["wiki", "hour_of_day"])
        .select(
            *output_columns,
            *named_columns(usual_events="pow(volume_usual, 2)", **z_scores),
        )
        .select(
            "*",
            *named_columns(
                signal=f"{max_deviation}.signal",
                is_anomaly=f"{max_deviation}.size > {threshold}",
            ),
        )
        .filter("event_count > 0 OR is_anomaly")
    )


def _get_observed_minutes(partials: DataFrame) -> DataFrame:
    """Return the minutes in which ingestion was active, for each wiki from its first partial aggregate on.

    An hour is active if any partial was processed in it. Each run of consecutive active hours is
    trimmed to its first and last partial. Coverage is based on processing time, so event times far
    in the past or future do not extend it.
    """
    minute_index = times.slot("processed_at", times.MINUTE)
    active_hours = partials.groupBy(
        *named_columns(hour=times.slot("processed_at", times.HOUR))
    ).agg(*named_columns(first=f"min({minute_index})", last=f"max({minute_index})"))
    active_ranges = (
        active_hours.selectExpr(
            "hour AS own",
            "first",
            "last",
            "explode(sequence(hour - 1, hour + 1)) AS near",
        )
        .groupBy("near")
        .agg(
            *named_columns(
                first="greatest(min(first), 60 * near)",
                last="least(max(last), 60 * near + 59)",
            ),
            *named_columns(used="any(own = near)"),
        )
        .filter("used")
    )
    minute_spine = active_ranges.select(
        *named_columns(
            day=floor_div("near", 24), minute="explode(sequence(first, last))"
        )
    )
    last_day = times.slot(times.literal(latest(partials, "processed_at")), times.DAY)
    wikis = partials.groupBy("wiki").agg(*named_columns(since=f"min({minute_index})"))
    wiki_days = wikis.selectExpr(
        "*", f"explode(sequence({floor_div('since', 24 * 60)}, {last_day})) AS day"
    )
    observed = wiki_days.join(minute_spine, "day").filter("minute >= since")
    return observed.select(
        "wiki", *named_columns(window_start=times.slot_start("minute", times.MINUTE))
    )


def _compute_baselines(minutes: DataFrame) -> DataFrame:
    """Compute each signal's baseline median and spread per wiki and hour of day."""

    def compute_stats(period: str, *keys: str) -> DataFrame:
        agg_exprs = {}
        for name in _SIGNALS:
            q1, median, q3 = (
                f"percentile({name}, array(0.25, 0.5, 0.75))[{n}]" for n in range(3)
            )
            # An outage biases the lower quartile of volume downward, so use only the upper quartile.
            spread = f"{q3} - {median}" if name == "volume" else f"({q3} - {q1}) / 2"
            agg_exprs |= {
                f"{period}_{name}_minutes": f"count({name})",
                f"{period}_{name}_usual": median,
                f"{period}_{name}_spread": f"({spread}) / {_NORMAL_QUARTILE_Z}",
            }
        return minutes.groupBy(*keys).agg(*named_columns(**agg_exprs))

    baseline_exprs = {
        f"{name}_{stat}": f"""(coalesce(hour_{name}_minutes * hour_{name}_{stat}, 0)
            + {_PRIOR_MINUTES} * day_{name}_{stat}) / (hour_{name}_minutes + {_PRIOR_MINUTES})"""
        for name in _SIGNALS
        for stat in ("usual", "spread")
    }
    joined_stats = compute_stats("hour", "wiki", "hour_of_day").join(
        compute_stats("day", "wiki"), "wiki"
    )
    return joined_stats.select("wiki", "hour_of_day", *named_columns(**baseline_exprs))
