"""Streaming jobs for the event feeds."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    inline,
    lag,
    lit,
    struct,
    trunc,
    when,
)

from marketwake import config, schemas
from marketwake.functions.dates import week_start
from marketwake.functions.events import (
    fingerprint,
    max_severity_where,
    is_significant,
    normal_name,
)
from marketwake.operators.conflict import aggregate_daily_events
from marketwake.operators.series import expanding_window
from marketwake.plans.events import ingest_replies
from marketwake.storage.change_log import ChangeLog
from marketwake.storage.lake import Lake
from marketwake.storage.table import TableLayout
from marketwake.streaming.runner import run_stream, read_feed_stream

LIVE_CONFLICT_DAYS_LAYOUT = TableLayout(
    schemas.CONFLICT_DAILY, ("event_date",), "event_date", "year"
)

FINGERPRINTS = """
    url_hash string, report_count bigint, first_event_id bigint, first_landed_at timestamp, last_landed_at timestamp,
    max_severity tinyint"""

PLACE_DAYS_LAYOUT = TableLayout(
    "place string, file_date date, event_count bigint, max_severity tinyint",
    ("place", "file_date"),
    "file_date",
)

EPISODES_LAYOUT = TableLayout(
    "place string, first_date date, last_date date, event_count bigint, max_severity tinyint",
    ("place", "first_date"),
    "first_date",
)

TRAILING_COUNTS_LAYOUT = TableLayout(
    """window_start date, desk string, category string, window_end date, event_count bigint,
       significant_count bigint, max_severity tinyint""",
    ("window_start", "desk", "category"),
    "window_start",
)


def stream_event_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse, validate and ingest replies as they arrive. Return the events from the current daily documents."""
    lake = Lake(spark, output_dir)
    replies_df = read_feed_stream(lake, input_dir, "event_replies")
    run_stream(
        lake,
        "event_ingest",
        replies_df,
        lambda batch_df: ingest_replies(lake, batch_df),
    )
    documents_df = lake.bronze_events.read().withColumnRenamed(
        "event_date", "file_date"
    )
    return documents_df.select(
        "reply_id", "desk", "file_date", inline("events")
    ).select(
        "reply_id",
        "event_pos",
        "desk",
        "file_date",
        "event_category",
        "event_summary",
        "severity",
        "url_hash",
    )


def stream_conflict_daily(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain conflict metrics for each day with events, including late arrivals. State is one row per day."""
    lake = Lake(spark, output_dir)
    table = lake.table("live/conflict_daily", LIVE_CONFLICT_DAYS_LAYOUT)
    events_df = _read_event_stream(
        lake, input_dir, "event_id", "event_category", "event_summary", "location"
    )
    run_stream(lake, "conflict_daily", aggregate_daily_events(events_df), table.merge)
    return table.read()


def stream_repeated_events(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count reports per event fingerprint to detect duplicates.

    Fingerprints are spread across the whole table, so each batch appends its changes instead of rewriting partitions.
    """
    lake = Lake(spark, output_dir)
    table = ChangeLog(
        spark,
        f"{lake.root}/live/repeated_events",
        FINGERPRINTS,
        ["url_hash"],
        version="report_count",
    )
    columns = ["event_id", "landed_at", "event_date", "event_summary", "severity"]
    report_counts_df = (
        read_feed_stream(lake, input_dir, "news_events", columns)
        .groupBy(fingerprint(col("event_date"), col("event_summary")).alias("url_hash"))
        .agg(
            count("*").alias("report_count"),
            F.min(struct("landed_at", "event_id"))["event_id"].alias("first_event_id"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.max("severity").alias("max_severity"),
        )
    )
    run_stream(
        lake, "event_fingerprints", report_counts_df, table.append, large_state=True
    )
    return table.read()


def stream_location_episodes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_pause: int = 3,
) -> DataFrame:
    """Sessionize each location's significant events into episodes, merging episodes when a late event fills the gap.

    The stream maintains counts per location and day. Episodes are split at month boundaries on write and merged on
    read, so a batch only reads and rewrites the months its events fall in, regardless of episode length.
    """
    lake = Lake(spark, output_dir)
    daily_table = lake.table("live/place_days", PLACE_DAYS_LAYOUT)
    episodes_table = lake.table("live/monthly_episodes", EPISODES_LAYOUT)

    def process_batch(batch_df: DataFrame) -> None:
        affected_months_df = daily_table.merge(batch_df).withColumns(
            dict.fromkeys(["first_date", "last_date"], col("file_date"))
        )
        episodes_table.merge(
            _merge_date_intervals(
                affected_months_df, max_pause, trunc("first_date", "month")
            ),
            lambda _, source_df: source_df,
        )

    counts_df = (
        _read_event_stream(lake, input_dir, "location")
        .withColumn("place", normal_name(col("location")))
        .filter(is_significant() & col("place").isNotNull())
        .groupBy("place", "file_date")
        .agg(count("*").alias("event_count"), F.max("severity").alias("max_severity"))
    )
    run_stream(lake, "monthly_episodes", counts_df, process_batch, large_state=True)
    return _merge_date_intervals(episodes_table.read(), max_pause)


def stream_trailing_event_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count events by desk and category over the weekly refresh's 14-day sliding windows, which start each Monday."""
    lake = Lake(spark, output_dir)
    table = lake.table("live/trailing_event_counts", TRAILING_COUNTS_LAYOUT)
    monday = week_start("file_date")
    counts_df = (
        _read_event_stream(lake, input_dir, "desk", "event_category")
        .withColumn("window_start", explode(array(monday, monday - 7)))
        .groupBy(
            "window_start",
            "desk",
            coalesce("event_category", lit("")).alias("category"),
        )
        .agg(
            count("*").alias("event_count"),
            count_if(is_significant()).alias("significant_count"),
            max_severity_where(is_significant()).alias("max_severity"),
        )
        .withColumn(
            "window_end",
            date_add("window_start", config.EVENT_REFRESH_LOOKBACK_DAYS - 1),
        )
    )
    run_stream(lake, "trailing_event_counts", counts_df, table.merge, large_state=True)
    return table.read()


def _read_event_stream(lake: Lake, input_dir: str, *extra_columns: str) -> DataFrame:
    return read_feed_stream(
        lake,
        input_dir,
        "news_events",
        ["file_date", "severity", "date_confidence", *extra_columns],
    )


def _merge_date_intervals(
    intervals_df: DataFrame, max_gap_days: int, *partition_columns: Column
) -> DataFrame:
    """Merge each location's date intervals that are at most `max_gap_days` apart. Intervals must not overlap."""
    window_spec = Window.partitionBy("place", *partition_columns).orderBy("first_date")
    is_continuation = (
        datediff("first_date", lag("last_date").over(window_spec)) <= max_gap_days
    )
    return (
        intervals_df.withColumn(
            "start", when(is_continuation, None).otherwise(col("first_date"))
        )
        .withColumn("start", F.max("start").over(expanding_window(window_spec)))
        .groupBy("place", col("start").alias("first_date"))
        .agg(
            F.max("last_date").alias("last_date"),
            F.sum("event_count").alias("event_count"),
            F.max("max_severity").alias("max_severity"),
        )
    )
