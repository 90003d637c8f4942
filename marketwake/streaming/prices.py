"""Streaming jobs for the stock and oil price feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    datediff,
    expr,
    lit,
    log,
    max_by,
    min_by,
    sort_array,
    struct,
    try_divide,
)

from marketwake import config
from marketwake.functions.events import is_significant
from marketwake.operators.calendar import broadcast_daily
from marketwake.operators.oil import OBSERVATION_KEY, get_publication_order
from marketwake.periods import collect_distinct_days
from marketwake.plans.prices import (
    read_dim_ticker,
    load_fact,
    publish_gold,
    merge_price_documents,
)
from marketwake.sources.oil_responses import parse_oil_records
from marketwake.sources.price_files import parse_price_files
from marketwake.sources.vendor_bars import normalize_bars
from marketwake.storage.lake import Lake
from marketwake.storage.table import TableLayout
from marketwake.streaming.runner import run_stream, read_feed_stream
from marketwake.workspace import cached, checkpoint

OIL_QUOTES_LAYOUT = TableLayout(
    """product string, price_date date, first_price decimal(18,6), first_seen timestamp, latest_price decimal(18,6),
       last_seen timestamp, revised boolean""",
    ("product", "price_date"),
    "price_date",
    "year",
)

FEED_HEALTH_LAYOUT = TableLayout(
    "symbol string, run_days int, last_ingest_date date, longest_pause int, outage_count int",
    ("symbol",),
)

SIGNALS_LAYOUT = TableLayout(
    "trade_date date, is_bar boolean, symbol string, move double, severe_events bigint, max_severity tinyint",
    ("trade_date", "is_bar", "symbol"),
    "trade_date",
)

ALERTS_LAYOUT = TableLayout(
    "symbol string, trade_date date, move double, severe_events bigint, max_severity tinyint",
    ("trade_date", "symbol"),
    "trade_date",
)


def stream_price_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    today: date = config.DEFAULT_TODAY,
    keep_boundary_return: bool = True,
) -> DataFrame:
    """Merge incoming bronze price documents into the silver, gold and fact tables. Return the fact table."""
    lake = Lake(spark, output_dir)
    run_time = config.run_time(today, config.PRICE_RUN_HOUR)
    dim_ticker_df = read_dim_ticker(lake, input_dir)

    def process_batch(batch_df: DataFrame) -> None:
        with cached(parse_price_files(batch_df)) as documents_df:
            silver_df, _ = merge_price_documents(
                lake, documents_df, run_time, keep_boundary_return=keep_boundary_return
            )
        load_fact(
            lake, publish_gold(lake, silver_df, dim_ticker_df, run_time), dim_ticker_df
        )

    run_stream(
        lake,
        "price_refresh",
        read_feed_stream(lake, input_dir, "price_files"),
        process_batch,
    )
    return lake.price_fact.read().drop("ingest_timestamp", "source")


def stream_oil_quotes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the first and latest published price for each oil product and date."""
    lake = Lake(spark, output_dir)
    table = lake.table("live/oil_quotes", OIL_QUOTES_LAYOUT)
    quotes_df = (
        parse_oil_records(read_feed_stream(lake, input_dir, "oil_responses"))
        .dropna(subset=OBSERVATION_KEY)
        .groupBy(*OBSERVATION_KEY)
        .agg(
            min_by("price", struct("fetched_at", "response_id", "record_pos")).alias(
                "first_price"
            ),
            F.min("fetched_at").alias("first_seen"),
            max_by("price", struct(*get_publication_order())).alias("latest_price"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("revised", expr("NOT first_price <=> latest_price"))
    )
    run_stream(lake, "oil_quotes", quotes_df, table.merge, large_state=True)
    return table.read()


def stream_feed_outages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    today: date = config.DEFAULT_TODAY,
) -> DataFrame:
    """Detect symbols with ingestion gaps too long for the regular lookback window to backfill.

    The state for each symbol is its set of ingest dates, so it grows by at most one entry per calendar day.
    """
    lake = Lake(spark, output_dir)
    table = lake.table("live/feed_health", FEED_HEALTH_LAYOUT)
    health_df = (
        read_feed_stream(lake, input_dir, "price_bars", ["symbol", "ingest_date"])
        .groupBy("symbol")
        .agg(sort_array(collect_set("ingest_date")).alias("runs"))
        .withColumn(
            "pauses",
            expr(
                "transform(runs, (day, i) -> datediff(day, runs[greatest(i - 1, 0)]))"
            ),
        )
        .selectExpr(
            "symbol",
            "size(runs) AS run_days",
            "array_max(runs) AS last_ingest_date",
            "array_max(pauses) AS longest_pause",
            f"size(filter(pauses, pause -> pause > {config.PRICE_LOOKBACK_DAYS})) AS outage_count",
        )
    )
    run_stream(lake, "feed_outages", health_df, table.merge, large_state=True)
    days_since_ingest = datediff(lit(today), "last_ingest_date")
    return table.read().withColumn(
        "is_stale", days_since_ingest > config.PRICE_LOOKBACK_DAYS
    )


def stream_event_price_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    sharp_move: float = 0.03,
) -> DataFrame:
    """Emit an alert when a symbol has a large price move on a day with severe events, whichever feed arrives first.

    A stream-stream join would pair every fetch of a bar with every event on that date. Instead, a single aggregation
    keeps one row per large-move bar and one per day with severe events, and each batch rejoins the dates it changed.
    """
    lake = Lake(spark, output_dir)
    signals_table = lake.table("live/alert_signals", SIGNALS_LAYOUT)
    alerts_table = lake.table("live/alerts", ALERTS_LAYOUT)

    def process_batch(batch_df: DataFrame) -> None:
        updates_df = checkpoint(batch_df)
        signals_table.merge(updates_df, cache=False)
        affected_days = collect_distinct_days(updates_df, "trade_date")
        stored_signals_df = signals_table.read(affected_days)
        event_signals_df = stored_signals_df.filter("NOT is_bar").select(
            "trade_date", "severe_events", "max_severity"
        )
        price_signals_df = stored_signals_df.filter("is_bar").select(
            "symbol", "trade_date", "move"
        )
        alerts_table.replace_days(
            price_signals_df.join(broadcast_daily(event_signals_df), "trade_date"),
            affected_days,
        )

    intraday_return = log(try_divide("close", "open"))
    bar_columns = [
        "fetch_id",
        "row_pos",
        "symbol",
        "bar_date",
        "bar_datetime",
        "open",
        "close",
    ]
    large_moves_df = (
        normalize_bars(read_feed_stream(lake, input_dir, "price_bars", bar_columns))
        .filter(
            "trade_date IS NOT NULL AND least(open, close) > 0 AND greatest(open, close) < double('inf')"
        )
        .filter(F.abs(intraday_return) >= sharp_move)
        .select(
            "trade_date",
            "symbol",
            struct("fetch_id", "row_pos", intraday_return.alias("move")).alias("bar"),
        )
    )
    severe_events_df = (
        read_feed_stream(
            lake, input_dir, "news_events", ["file_date", "severity", "date_confidence"]
        )
        .filter(is_significant(config.SEVERE))
        .selectExpr("file_date AS trade_date", "'' AS symbol", "severity")
    )
    signals_df = (
        large_moves_df.unionByName(severe_events_df, allowMissingColumns=True)
        .groupBy("trade_date", col("bar").isNotNull().alias("is_bar"), "symbol")
        .agg(
            F.min("bar")["move"].alias("move"),
            count("severity").alias("severe_events"),
            F.max("severity").alias("max_severity"),
        )
    )
    run_stream(lake, "event_price_alerts", signals_df, process_batch, large_state=True)
    return alerts_table.read()
