"""Daily price pipeline, and reprocessing of bars that were quarantined for unknown symbols."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, from_json, lit, unix_date, when

from marketwake import config, schemas
from marketwake.operators import prices
from marketwake.operators.merge import insert_if_absent
from marketwake.operators.quality import (
    FailedSymbols,
    QualityError,
    raise_for_failed_symbols,
)
from marketwake.operators.sizing import broadcast_if_small
from marketwake.periods import CALENDAR, DateList, DateRange, collect_distinct_days
from marketwake.plans import prices as stages
from marketwake.plans.dimensions import (
    dimension_with_feed_changes,
    publish_ticker_changes,
)
from marketwake.sources.feeds import read_feed
from marketwake.sources.vendor_bars import read_bars
from marketwake.storage.lake import Lake
from marketwake.storage.table import TableLayout, Table
from marketwake.workspace import run_concurrently, materialize

log = logging.getLogger(__name__)

RUN_REPORTS_LAYOUT = TableLayout(
    """run_date date, symbol string, status string, snapshot_date date, fetch_id bigint, bars_merged bigint,
       loaded boolean, close decimal(18,6), log_return decimal(18,8), run_failed boolean""",
    ("run_date", "symbol"),
    "run_date",
    "day",
)


def run_price_day(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    today: date = config.DEFAULT_TODAY,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Ingest today's snapshots, merge the latest one per symbol, update gold and load yesterday's bars.

    Processes `tickers` (default: the whole dimension) and returns one report row per symbol. If a symbol was not
    ingested or has no bars, FailedSymbols is raised after the others are published and the report is written.
    """
    lake = Lake(spark, output_dir)
    symbols = stages.get_symbol_universe(lake, input_dir, tickers)
    dim_ticker = stages.read_dim_ticker(lake, input_dir)
    fetched_bars = read_bars(spark, input_dir).filter(col("ingest_date") == today)
    stages.write_bronze_snapshots(
        lake, materialize(fetched_bars.join(symbols, "symbol", "left_semi"))
    )
    snapshots = _merge_latest_snapshots(lake, input_dir, symbols, today)

    yesterday = DateList([today - timedelta(1)])
    ticker_keys = dim_ticker.select(col("ticker").alias("symbol"), "ticker_sk").join(
        symbols, "symbol", "left_semi"
    )
    bars_to_load = lake.gold_prices.read(yesterday).join(ticker_keys, "ticker_sk")
    stages.load_fact(lake, bars_to_load, dim_ticker, yesterday)

    landed_symbols = lake.bronze_prices.read(DateList([today])).selectExpr(
        "symbol", "true AS landed"
    )
    status = (
        when(col("landed").isNull(), "not_landed")
        .when(col("bars_merged") == 0, "no_bars")
        .otherwise("ok")
    )
    loaded_bars = bars_to_load.filter(CALENDAR.covers("trade_date")).selectExpr(
        "symbol", "true AS loaded", "close", "log_return"
    )
    symbol_results = materialize(
        symbols.join(snapshots, "symbol", "left")
        .join(landed_symbols, "symbol", "left")
        .join(loaded_bars, "symbol", "left")
        .fillna({"bars_merged": 0, "loaded": False})
        .withColumns({"status": status, "snapshot_date": col("ingest_date")})
    )
    failed_symbols = symbol_results.filter("status != 'ok'")
    report_rows = symbol_results.withColumns(
        {"run_date": lit(today), "run_failed": lit(not failed_symbols.isEmpty())}
    )
    report = _get_run_reports_table(lake).replace_days(report_rows, DateList([today]))
    raise_for_failed_symbols(failed_symbols)
    return report


def run_daily_prices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    today: date = config.DEFAULT_TODAY,
    initial_days: int = 4,
) -> DataFrame:
    """Catch up on daily price runs through `today`, continuing past failed symbols. Return all stored run reports.

    On the first run, history before the last `initial_days` days is backfilled. If the lake is already up to date,
    today's run is repeated.
    """
    lake = Lake(spark, output_dir)
    if last_report := lake.last_report("daily_prices"):
        start_date = min(
            date.fromisoformat(last_report["run_date"]) + timedelta(1), today
        )
    else:
        start_date = today - timedelta(initial_days - 1)
        _backfill(lake, input_dir, start_date - timedelta(1))
    for run_date in DateRange(start_date, today):
        try:
            run_price_day(spark, input_dir, lake.root, today=run_date)
        except FailedSymbols as error:
            log.warning("the run of %s failed: %s", run_date, error)
        lake.report("daily_prices", run_date=run_date)
    return _get_run_reports_table(lake).read().drop("fetch_id")


def admit_new_tickers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    today: date = config.DEFAULT_TODAY,
    strict: bool = False,
) -> DataFrame:
    """Apply the ticker feed and corporate actions, then load quarantined bars whose symbols now have a surrogate key.

    A dimension with duplicate keys or versions is rejected: the update is skipped, the report lists the keys, and
    QualityError is raised if `strict` is set. Existing price rows are never modified. Returns the price fact, with
    `is_released` set for tickers that are not in the feed.
    """
    lake = Lake(spark, output_dir)
    if not lake.price_fact.exists():
        stages.load_price_fact(spark, input_dir, lake.root, today=today)
    try:
        with dimension_with_feed_changes(lake, input_dir) as dim_ticker:
            publish_ticker_changes(
                lake, input_dir, dim_ticker, schemas.VERSIONED_TICKER_CONSTRAINTS
            )
    except QualityError as error:
        lake.report("ticker_admission", refused=str(error))
        if strict:
            raise
    else:
        _reprocess_quarantined_bars(lake, today)

    feed_tickers = (
        read_feed(spark, input_dir, "dim_ticker")
        .selectExpr("ticker", "false AS is_released")
        .distinct()
    )
    ticker_lookup = (
        stages.read_dim_ticker(lake, input_dir)
        .select("ticker_sk", "ticker")
        .join(feed_tickers, "ticker", "left")
    )
    return (
        lake.price_fact.read()
        .join(ticker_lookup.fillna({"is_released": True}), "ticker_sk")
        .select(
            *(
                "ticker",
                "trade_date",
                "price_sk",
                "ticker_sk",
                "date_sk",
                "open",
                "high",
                "low",
                "close",
                "adj_close",
            ),
            *("volume", "log_return", "ingest_timestamp", "is_released"),
        )
    )


def _get_run_reports_table(lake: Lake) -> Table:
    return lake.table("runs/daily_prices", RUN_REPORTS_LAYOUT)


def _backfill(lake: Lake, input_dir: str, end_date: date) -> None:
    bars = read_bars(lake.spark, input_dir).filter(col("ingest_date") <= end_date)

    def build_downstream_tables() -> None:
        stages.store_snapshots(lake, input_dir, bars, end_date)
        stages.build_gold_prices(lake.spark, input_dir, lake.root, today=end_date)
        stages.load_price_fact(lake.spark, input_dir, lake.root, today=end_date)

    run_concurrently(
        lake.spark,
        lambda: stages.write_bronze_snapshots(lake, bars),
        build_downstream_tables,
    )


def _merge_latest_snapshots(
    lake: Lake, input_dir: str, symbols: DataFrame, today: date
) -> DataFrame:
    """Merge each symbol's latest bronze snapshot into silver and gold, and return `bars_merged` per snapshot.

    Snapshots already merged by yesterday's run are skipped; otherwise a delisted symbol would cause old monthly
    partitions to be rewritten every day.
    """
    join_keys = [*prices.SNAPSHOT_KEY, "fetch_id"]
    latest_snapshots = (
        stages.get_latest_snapshots_table(lake)
        .read()
        .join(symbols, "symbol", "left_semi")
    )
    previous_report = _get_run_reports_table(lake).read(
        DateList([today - timedelta(1)])
    )
    already_merged = previous_report.withColumnRenamed(
        "snapshot_date", "ingest_date"
    ).join(latest_snapshots, join_keys, "left_semi")
    pending = materialize(latest_snapshots.join(already_merged, join_keys, "left_anti"))

    bronze_snapshots = lake.bronze_prices.read(
        collect_distinct_days(pending, "ingest_date")
    )
    bars = materialize(
        prices.extract_bronze_bars(
            bronze_snapshots.join(
                broadcast_if_small(pending), prices.SNAPSHOT_KEY, "left_semi"
            )
        )
    )
    stages.recompute_superseded_bars(
        lake,
        input_dir,
        pending,
        lambda: prices.extract_bronze_bars(lake.bronze_prices.read()),
        today,
    )
    stages.merge_bars(lake, bars, today)
    run_time = config.run_time(today, config.PRICE_RUN_HOUR)
    changed_bars = materialize(
        lake.silver_prices.read().filter(col("ingest_timestamp") == run_time)
    )
    stages.publish_gold(
        lake, changed_bars, stages.read_dim_ticker(lake, input_dir), run_time
    )

    bar_counts = bars.groupBy(*join_keys).agg(
        count_distinct("trade_date").alias("bars_merged")
    )
    return bar_counts.unionByName(already_merged.select(*bar_counts.columns))


def _reprocess_quarantined_bars(lake: Lake, today: date) -> None:
    """Load quarantined bars that now have a surrogate key into gold and the price fact.

    The rows are deleted from quarantine last, so an interrupted run reprocesses the same rows on retry.
    """
    quarantine = lake.quarantine("gold_prices")
    dim_ticker = lake.dim_ticker.read()
    quarantined = quarantine.read().select(
        "day", "record", from_json("record", schemas.SILVER_PRICES).alias("bar")
    )
    keyed_bars = prices.with_price_keys(
        quarantined.select("day", "record", "bar.*"),
        dim_ticker.select("ticker", "ticker_sk"),
    )
    resolved_bars = bars = materialize(keyed_bars.dropna(subset="price_sk"))
    resolved_tickers = broadcast_if_small(
        resolved_bars.select("symbol", "ticker_sk").distinct()
    )
    if lake.silver_prices.exists():
        # Prefer silver, which reflects revisions and deletions made since the bars were quarantined.
        silver_for_tickers = lake.silver_prices.read().join(
            resolved_tickers, "symbol", "left_semi"
        )
        silver_bars = silver_for_tickers.join(
            resolved_bars, prices.BAR_KEY, "left_semi"
        )
        bars = prices.with_price_keys(
            silver_bars, dim_ticker.select("ticker", "ticker_sk")
        )

    insert_latest = partial(
        insert_if_absent, keys=["price_sk"], order=[-unix_date("ingest_date")]
    )
    bars_with_metadata = prices.add_ingest_metadata(
        bars, config.run_time(today, config.ADMISSION_HOUR)
    )
    gold_bars = lake.gold_prices.merge(
        bars_with_metadata, insert_latest, amend=True
    ).join(resolved_tickers, "ticker_sk", "left_semi")
    loaded_bars = lake.price_fact.read().join(
        resolved_tickers, "ticker_sk", "left_semi"
    )
    bars_to_load = gold_bars.join(resolved_bars, "price_sk", "left_semi").join(
        loaded_bars, "price_sk", "left_anti"
    )
    stages.load_fact(lake, materialize(bars_to_load), dim_ticker)
    quarantine.merge(
        resolved_bars,
        lambda existing, to_delete: existing.join(
            to_delete, ["day", "record"], "left_anti"
        ),
        cache=False,
    )
    lake.report(
        "ticker_admission",
        rows_released=lake.last_report("price_fact")["rows_loaded"],
        rows_set_aside=quarantine.read().count()
        + lake.quarantine("price_fact").read().count(),
    )
