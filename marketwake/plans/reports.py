"""Operational reports on run coverage, run outcomes and reconciliation between layers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    explode_outer,
    expr,
    lit,
    map_from_entries,
    max_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from marketwake import config
from marketwake.functions.dates import week_start, utc_timestamp
from marketwake.functions.events import (
    max_severity_where,
    is_approximate,
    is_significant,
    mentions_keyword,
)
from marketwake.operators.calendar import broadcast_daily
from marketwake.operators.events import monthly_layer_counts, validate_replies
from marketwake.operators.prices import SNAPSHOT_KEY
from marketwake.operators.run_windows import split_event_requests, with_run_window
from marketwake.periods import DateRange
from marketwake.sources.event_files import get_latest_event_documents, explode_events
from marketwake.sources.event_replies import parse_replies
from marketwake.sources.feeds import read_feed
from marketwake.warehouse import open_warehouse

MAX_MISSING_EXAMPLES = 10
UNIVERSE_SHARDS = 256


def resolve_run_windows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve the mode and inclusive date range of each job request."""
    resolved = with_run_window(read_feed(spark, input_dir, "run_requests"))
    return resolved.select("request_id", "stage", "mode", "first_date", "last_date")


def plan_event_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split each event request into the weeks, months and days that it must process."""
    return split_event_requests(read_feed(spark, input_dir, "run_requests"))


def gold_date_inventory(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every trade date in gold with its row count and calendar day type, to preview a backfill."""
    warehouse = open_warehouse(spark, input_dir)
    calendar = warehouse.dim_date().selectExpr(
        "full_date AS trade_date",
        "if(is_us_trading_day, 'trading_day', 'closed_day') AS day_kind",
    )
    return (
        warehouse.gold_prices()
        .groupBy("trade_date")
        .agg(
            count("*").alias("row_count"),
            F.max("ingest_date").alias("last_ingest_date"),
        )
        .join(broadcast_daily(calendar), "trade_date", "left")
        .fillna({"day_kind": "outside_calendar"})
        .orderBy("trade_date")
    )


def price_load_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the loaded and missing gold dates and the loaded row count for each price load request."""
    requests = with_run_window(
        read_feed(spark, input_dir, "run_requests").filter("stage = 'price_load'")
    )
    gold = open_warehouse(spark, input_dir).gold_prices()
    # The rollup's grand total row has a null date, and backfill requests join only to that row.
    gold_counts = (
        gold.groupBy("trade_date")
        .count()
        .rollup("trade_date")
        .agg(count("*").alias("dates"), F.sum("count").alias("rows"))
    )
    explicit_dates = array_distinct(array_compact("trade_dates"))
    dates = when(col("mode") == "explicit-list", explicit_dates).otherwise(
        array("first_date")
    )
    targets = requests.select(
        "request_id", "mode", explode_outer(dates).alias("target")
    )
    missing_date = when(col("dates").isNull(), col("target"))
    join_condition = expr(
        "target <=> trade_date AND (target IS NOT NULL OR mode = 'backfill')"
    )
    return (
        targets.join(broadcast_daily(gold_counts), join_condition, "left")
        .groupBy("request_id", "mode")
        .agg(
            coalesce(F.sum("dates"), lit(0)).alias("partitions_loaded"),
            count(missing_date).alias("partitions_missing"),
            coalesce(F.sum("rows"), lit(0)).alias("rows_loaded"),
            F.slice(
                sort_array(collect_set(missing_date)), 1, MAX_MISSING_EXAMPLES
            ).alias("missing_examples"),
        )
        .selectExpr(
            "request_id",
            "mode",
            "partitions_loaded + partitions_missing AS partitions_attempted",
            *(
                "partitions_loaded",
                "partitions_missing",
                "rows_loaded",
                "missing_examples",
            ),
        )
    )


def price_ingest_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which symbols were ingested and which returned no data for each price ingest request."""
    requests = read_feed(spark, input_dir, "run_requests").filter(
        "stage = 'price_ingest'"
    )
    requests = requests.select(
        "request_id", col("run_date").alias("ingest_date"), "tickers"
    )
    run_days = requests.select("ingest_date").distinct()
    snapshot_counts = (
        read_feed(spark, input_dir, "price_bars")
        .join(run_days, "ingest_date", "left_semi")
        .groupBy(*SNAPSHOT_KEY, "fetch_id")
        .agg(count_distinct("row_pos").alias("row_count"))
        .groupBy(*SNAPSHOT_KEY)
        .agg(max_by("row_count", "fetch_id").alias("row_count"))
    )
    has_tickers = coalesce(size("tickers") > 0, lit(False))
    universe = (
        read_feed(spark, input_dir, "dim_ticker")
        .select(col("ticker").alias("symbol"))
        .distinct()
    )
    universe_outcomes = _get_universe_outcomes(
        requests.filter(~has_tickers), universe, snapshot_counts
    )
    return (
        _get_listed_symbol_outcomes(requests.filter(has_tickers), snapshot_counts)
        .unionByName(universe_outcomes)
        .selectExpr(
            "request_id",
            "symbol",
            "if(row_count IS NULL, 'empty_response', 'ok') AS status",
            "coalesce(row_count, 0) AS row_count",
            "written_count",
            "failed_count",
        )
    )


def event_ingest_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the outcome of each requested event period and whether it needs a rerun."""
    replies = validate_replies(
        parse_replies(read_feed(spark, input_dir, "event_replies"))
    )
    outcome = expr(
        "struct(status, size(events) AS raw, size(array_compact(events.url_hash)) AS kept)"
    )
    return (
        replies.withColumn("outcome", outcome)
        .groupBy("desk", "period_start", "period_end")
        .agg(
            count("*").alias("attempts"),
            count_if(col("status") == "ok").alias("ok_count"),
            max_by("outcome", struct("fetched_at", "reply_id")).alias("last"),
        )
        .selectExpr(
            *(
                "desk",
                "period_start",
                "period_end",
                "attempts",
                "ok_count",
                "last.status",
            ),
            "bigint(last.kept) AS event_count",
            "bigint(last.raw - last.kept) AS rejected_count",
            "bigint(if(last.status = 'ok', greatest(datediff(period_end, period_start) + 1, 0), 0)) AS files_written",
            "ok_count = 0 AS needs_rerun",
        )
    )


def layer_reconciliation(
    spark: SparkSession, input_dir: str, *, today: date = config.DEFAULT_TODAY
) -> DataFrame:
    """Reconcile monthly event counts across bronze, silver and gold, and report unreadable files."""
    months = DateRange(config.BACKFILL_START, today).whole_months()
    documents = get_latest_event_documents(
        read_feed(spark, input_dir, "event_files"), months
    )
    return monthly_layer_counts(explode_events(documents, mark_unreadable=True), months)


def daily_event_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count approximate, significant and chokepoint events per desk and day, before the gold filter is applied."""
    return (
        read_feed(spark, input_dir, "news_events")
        .groupBy("desk", "file_date")
        .agg(
            count("*").alias("event_count"),
            count_if(is_approximate()).alias("approximate_count"),
            count_if(is_significant()).alias("significant_count"),
            count_if(mentions_keyword()).alias("keyword_count"),
        )
        .withColumn("hormuz_flag", col("keyword_count") > 0)
    )


def late_event_report(
    spark: SparkSession,
    input_dir: str,
    *,
    lookback_days: int = config.EVENT_REFRESH_LOOKBACK_DAYS
) -> DataFrame:
    """Report the days that need a backfill because events arrived after the last Monday refresh covering them."""
    last_refresh = week_start(date_add("file_date", lookback_days))
    late = col("landed_at") >= col("deadline")
    significant = is_significant()
    return (
        read_feed(spark, input_dir, "news_events")
        .withColumn("deadline", utc_timestamp(last_refresh, config.EVENT_REFRESH_HOUR))
        .groupBy("file_date", "deadline")
        .agg(
            count("*").alias("event_count"),
            count_if(late).alias("late_count"),
            count_if(late & significant).alias("late_significant_count"),
            max_severity_where(significant & ~late).alias("severity_on_time"),
            max_severity_where(significant).alias("severity_final"),
        )
        .filter(col("late_count") > 0)
    )


def _get_listed_symbol_outcomes(
    requests: DataFrame, snapshot_counts: DataFrame
) -> DataFrame:
    """Return per-symbol outcomes for requests with a ticker list, whose length bounds each window partition."""
    request_window = Window.partitionBy("request_id")
    return (
        requests.withColumn("symbol", explode(array_distinct(array_compact("tickers"))))
        .join(snapshot_counts, SNAPSHOT_KEY, "left")
        .select(
            *("request_id", "symbol", "row_count"),
            count("row_count").over(request_window).alias("written_count"),
            count_if(col("row_count").isNull())
            .over(request_window)
            .alias("failed_count"),
        )
    )


def _get_universe_outcomes(
    requests: DataFrame, universe: DataFrame, snapshot_counts: DataFrame
) -> DataFrame:
    """Return per-symbol outcomes for requests that cover the whole symbol universe.

    The salted cross join of requests and symbols runs last so that its rows are generated once and never shuffled.
    Daily totals and each symbol's map of row counts by date are aggregated first; the calendar bounds the map size.
    """
    universe_counts = universe.join(snapshot_counts, "symbol", "left")
    written_counts = universe_counts.groupBy("ingest_date").agg(
        count("row_count").alias("written_count")
    )
    count_entry = when(col("row_count").isNotNull(), struct("ingest_date", "row_count"))
    symbols = universe_counts.groupBy("symbol").agg(
        map_from_entries(collect_list(count_entry)).alias("landings")
    )
    return (
        requests.join(written_counts, "ingest_date", "left")
        .fillna({"written_count": 0})
        .withColumn(
            "failed_count", universe.agg(count("*")).scalar() - col("written_count")
        )
        .withColumn("shard", explode(sequence(lit(0), lit(UNIVERSE_SHARDS - 1))))
        .join(
            symbols.withColumn("shard", pmod(F.hash("symbol"), lit(UNIVERSE_SHARDS))),
            "shard",
        )
        .withColumn("row_count", try_element_at("landings", "ingest_date"))
        .select("request_id", "symbol", "row_count", "written_count", "failed_count")
    )
