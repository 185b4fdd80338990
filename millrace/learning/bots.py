"""Bot detection for events, trained with the bot flag as the label."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.functions import times
from millrace.functions.columns import named_columns
from millrace.learning.holdout import TEST_HOURS, Tested, classify, is_test
from millrace.operators.dedup import deduplicate_events
from millrace.operators.joins import skew_safe_join
from millrace.session import checkpoint

# The username and all bot flags are excluded from the features.
_FEATURES = {
    "is_minor": "is_minor",
    "is_edit": "event_type = 'edit'",
    "is_new_page": "event_type = 'new'",
    "is_categorization": "event_type = 'categorize'",
    "namespace": "namespace",
    "size": "abs(double(bytes_changed))",
    "events": "events",
    "events_per_active_minute": "events / active_minutes",
    "busiest_minute": "busiest_minute",
    "seconds_between_events": "try_divide(seconds_active, events - active_minutes)",
    "wikis": "wikis",
    "minor_share": "minor_events / events",
    "typical_size": "try_divide(log_size, sized_events)",
}


def score_events(events: DataFrame, test_hours: int = TEST_HOURS) -> Tested:
    """Score deduplicated events from the last `test_hours` hours using event and user activity features.

    User features are aggregated over windows as long as the test period, so they are comparable
    between training and test rows, and no test data leaks into training.
    """
    columns = [
        "event_time",
        "event_type",
        "wiki",
        "user",
        "is_bot",
        "is_minor",
        "namespace",
        "bytes_changed",
    ]
    user_window_keys = ["user", "is_test", "stretch"]
    examples = checkpoint(
        deduplicate_events(events, *columns, "ingested_at")
        .select("*", *named_columns(is_test=is_test(events, test_hours)))
        .select(
            "*",
            *named_columns(
                stretch=f"if(is_test, 0, {times.slot('ingested_at', test_hours * times.HOUR)})"
            ),
        )
    )
    minute_aggs = {
        "events": "count(*)",
        "minor_events": "count_if(is_minor)",
        "sized_events": "count(bytes_changed)",
        "log_size": "sum(log1p(abs(double(bytes_changed))))",
        "seconds_active": times.exact_seconds_between(
            "min(event_time)", "max(event_time)"
        ),
    }
    user_features = (
        examples.filter("user IS NOT NULL")
        .groupBy(
            *user_window_keys,
            "wiki",
            *named_columns(minute=times.slot("event_time", times.MINUTE)),
        )
        .agg(*named_columns(**minute_aggs))
        .groupBy(*user_window_keys)
        .agg(
            *named_columns(**{name: f"sum({name})" for name in minute_aggs}),
            *named_columns(
                active_minutes="count(*)",
                busiest_minute="max(events)",
                wikis="count(DISTINCT wiki)",
            ),
        )
    )
    return classify(
        skew_safe_join(examples, user_features, user_window_keys, "left"),
        ["event_id"],
        "is_bot",
        _FEATURES,
    )
