"""Build the daily conflict fact table, which aggregates significant events into one row per day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, expr

from marketwake import config
from marketwake.functions.dates import date_sequence
from marketwake.functions.events import (
    category_key,
    category_prefix,
    is_significant,
    mentions_keyword,
)
from marketwake.operators.calendar import date_spine, broadcast_daily
from marketwake.periods import DateRange

# Per-category columns, in the column order used by the fact table and the marts.
CATEGORY_PREFIXES = ("sanctions", "military", "security", "nuclear", "diplomatic")
CATEGORY_COUNTS = [f"{prefix}_count" for prefix in CATEGORY_PREFIXES]
CATEGORY_SEVERITIES = [f"{prefix}_max_sev" for prefix in CATEGORY_PREFIXES]

# Default values for days with no significant events.
DEFAULT_MEASURES = {
    **dict.fromkeys(
        [
            "event_count",
            "max_severity",
            "avg_severity",
            *CATEGORY_COUNTS,
            *CATEGORY_SEVERITIES,
        ],
        0,
    ),
    "has_conflict": False,
    "hormuz_flag": False,
}
DEFAULT_TEXTS = {"top_event_summary": "", "top_event_category": ""}


def aggregate_daily_events(
    events: DataFrame, tiebreakers: Sequence[str] = ("event_id",)
) -> DataFrame:
    """Aggregate significant events by `file_date`, using the `tiebreakers` columns to break ties for the top event.

    Every measure supports partial aggregation, so skewed days are reduced map-side and `events` may be a stream.
    """
    measures = [
        "count(*) AS event_count",
        "max(severity) AS max_severity",
        "CAST(bround(CAST(sum(severity) AS decimal(20,0)) / count(*), 2) AS decimal(5,2)) AS avg_severity",
        f"min_by(struct(event_summary, event_category), struct(-severity, {', '.join(tiebreakers)})) AS top",
        "bool_or(at_chokepoint) AS hormuz_flag",
    ]
    for category in config.EVENT_CATEGORIES:
        prefix = category_prefix(category)
        matches = f"event_category = '{category}'"
        measures += [
            f"count_if({matches}) AS {prefix}_count",
            f"max(if({matches}, severity, 0y)) AS {prefix}_max_sev",
        ]
    return (
        events.filter(is_significant())
        .withColumn("at_chokepoint", mentions_keyword())
        .groupBy("file_date")
        .agg(*map(expr, measures))
        .withColumn("category_sk", category_key(col("top.event_category")))
        .selectExpr(
            "file_date AS event_date",
            "event_count",
            "max_severity",
            "avg_severity",
            "true AS has_conflict",
            "coalesce(top.event_summary, '') AS top_event_summary",
            "coalesce(top.event_category, '') AS top_event_category",
            "category_sk",
            "max_severity AS severity_sk",
            *CATEGORY_COUNTS,
            *CATEGORY_SEVERITIES,
            "hormuz_flag",
            # Approximate events are never significant. `daily_event_flags` counts them before this filter.
            "0L AS approximate_count",
        )
    )


def densify_days(daily_events: DataFrame, date_range: DateRange) -> DataFrame:
    """Return one row per day in the range. Missing days get zeros, false flags, empty strings and null keys."""
    spine = date_spine(daily_events.sparkSession, date_range, "event_date")
    joined = spine.join(
        broadcast_daily(daily_events.filter(date_range.covers("event_date"))),
        "event_date",
        "left",
    )
    return joined.fillna({**DEFAULT_MEASURES, **DEFAULT_TEXTS, "approximate_count": 0})


def conflict_daily(
    events: DataFrame, date_range: DateRange, tiebreakers: Sequence[str] = ("event_id",)
) -> DataFrame:
    return densify_days(aggregate_daily_events(events, tiebreakers), date_range)


def select_by_trade_date(conflict: DataFrame, *measures: str) -> DataFrame:
    """Select the daily `measures` for a broadcast join to price bars on `trade_date`."""
    return broadcast_daily(
        conflict.select(col("event_date").alias("trade_date"), *measures)
    )


def filter_severe_days(
    conflict: DataFrame, min_severity: int = config.SEVERE
) -> DataFrame:
    return conflict.filter(col("max_severity") >= min_severity)


def recent_severity(conflict: DataFrame, first: int, last: int) -> DataFrame:
    """Return the maximum severity from `first` to `last` calendar days before each `trade_date`."""
    window_date = explode(
        date_sequence(date_add("event_date", last), date_add("event_date", first))
    )
    exploded = conflict.select(window_date.alias("trade_date"), "max_severity")
    return broadcast_daily(
        exploded.groupBy("trade_date").agg(
            F.max("max_severity").alias("recent_severity")
        )
    )
