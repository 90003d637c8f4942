"""Resolve the date ranges of logged job requests by applying the `marketwake.periods` rules to a DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    inline,
    lit,
    struct,
    when,
)

from marketwake import config
from marketwake.operators.calendar import day_periods, month_periods, week_periods

EVENT_STAGES = ("event_ingest", "event_transform", "event_load")


def with_run_window(requests: DataFrame) -> DataFrame:
    """Add each request's `mode` and its inclusive `first_date` and `last_date`. A null date means unbounded."""

    def build_window(
        mode: str, first_date: object = None, last_date: object = None
    ) -> Column:
        bounds = (
            lit(day).cast("date").alias(name)
            for day, name in ((first_date, "first_date"), (last_date, "last_date"))
        )
        return struct(lit(mode).alias("mode"), *bounds)

    stage = col("stage")
    today = col("run_date")
    is_backfill = col("backfill")
    trade_dates = col("trade_dates")
    trade_date = col("trade_date")
    yesterday = today - 1
    price_ingest_window = when(
        is_backfill, build_window("backfill", config.BACKFILL_START)
    ).otherwise(build_window("routine", today - config.PRICE_LOOKBACK_DAYS))
    price_load_window = (
        when(is_backfill, build_window("backfill"))
        .when(
            trade_dates.isNotNull(),
            build_window(
                "explicit-list", array_min(trade_dates), array_max(trade_dates)
            ),
        )
        .when(trade_date.isNotNull(), build_window("single", trade_date, trade_date))
        .otherwise(build_window("daily-yesterday", yesterday, yesterday))
    )
    event_backfill_window = build_window(
        "backfill",
        coalesce("start_date", lit(config.BACKFILL_START)),
        coalesce("end_date", today),
    )
    run_window = (
        when(stage == "price_ingest", price_ingest_window)
        .when(stage == "price_load", price_load_window)
        .when(~stage.isin(*EVENT_STAGES), build_window("unknown"))
        .when(is_backfill, event_backfill_window)
        .when(
            stage == "event_ingest",
            build_window(
                "routine", today - config.EVENT_INGEST_LOOKBACK_DAYS, yesterday
            ),
        )
        .otherwise(
            build_window(
                "routine", today - config.EVENT_REFRESH_LOOKBACK_DAYS, yesterday
            )
        )
    )
    return requests.withColumn("_window", run_window).select(
        *requests.columns, "_window.*"
    )


def split_event_requests(requests: DataFrame) -> DataFrame:
    """Split event requests into the weeks that an ingest queries and the months and days that a refresh rewrites."""
    stage = col("stage")
    first_date = col("first_date")
    last_date = col("last_date")
    periods = (
        when(stage == "event_ingest", week_periods(first_date, last_date))
        .when(
            stage == "event_transform",
            concat(
                month_periods(first_date, last_date), day_periods(first_date, last_date)
            ),
        )
        .otherwise(day_periods(first_date, last_date))
    )
    return with_run_window(requests.filter(stage.isin(*EVENT_STAGES))).select(
        "request_id", inline(periods)
    )
