"""Resumable end-to-end rebuild from the three source feeds to the marts."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from marketwake import config
from marketwake.functions.dates import date_from_key
from marketwake.operators.quality import union_all
from marketwake.periods import get_event_history_range
from marketwake.plans import dimensions, events, marts, oil, prices
from marketwake.sources.vendor_bars import read_bars
from marketwake.storage.lake import Lake
from marketwake.workspace import run_concurrently

log = logging.getLogger(__name__)


def rebuild_warehouse(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    today: date = config.DEFAULT_TODAY,
) -> DataFrame:
    """Build the lake and warehouse from the feeds, compute the marts, and return a summary of each stage.

    A stage is marked complete once its tables are published. A rerun with the same input and date skips completed
    stages and retries the rest. Dimensions are published before the facts that reference them.
    """
    lake = Lake(spark, output_dir)
    run_params = {"input_dir": str(input_dir), "today": today.isoformat()}
    stages = _build_stage_actions(lake, input_dir, today)

    def run_stages(*names: str) -> None:
        for name in names:
            if (
                run_params.items()
                <= (lake.last_report(f"rebuild/{name}") or {}).items()
            ):
                log.info("%s is finished already", name)
            else:
                stages[name]()
                lake.report(f"rebuild/{name}", **run_params)

    run_concurrently(
        spark,
        lambda: run_stages("dim_date"),
        lambda: run_stages("dim_ticker"),
        lambda: run_stages("silver_prices"),
    )
    run_concurrently(
        spark,
        lambda: run_stages("gold_prices", "price_fact"),
        lambda: run_stages("oil_fact"),
        lambda: run_stages("conflict_fact"),
    )

    trade_date = col("trade_date")
    event_date = col("event_date")
    return union_all(
        [
            _summarize_stage("build_dim_date", lake.dim_date.read(), col("full_date")),
            _summarize_stage(
                "refresh_silver_prices", lake.silver_prices.read(), trade_date
            ),
            _summarize_stage("build_gold_prices", lake.gold_prices.read(), trade_date),
            _summarize_stage("load_price_fact", lake.price_fact.read(), trade_date),
            _summarize_stage(
                "build_oil_fact", lake.oil_fact.read(), date_from_key(col("date_sk"))
            ),
            _summarize_stage(
                "build_conflict_daily", lake.gold_conflict.read(), event_date
            ),
            _summarize_stage(
                "mart_daily_signals",
                marts.mart_daily_signals(spark, lake.root, today=today),
                trade_date,
            ),
            _summarize_stage(
                "mart_event_study", marts.mart_event_study(spark, lake.root), event_date
            ),
            _summarize_stage(
                "mart_category_impact",
                marts.mart_category_impact(spark, lake.root),
                lit(None).cast("date"),
            ),
        ]
    )


def _build_stage_actions(
    lake: Lake, input_dir: str, today: date
) -> dict[str, Callable[[], object]]:
    """Map each stage name to its callable. Each stage reads the persisted output of its upstream stages."""
    job_args = (lake.spark, input_dir, lake.root)

    def run_dim_date() -> None:
        dimensions.build_dim_date(*job_args)
        dimensions.load_dim_date(*job_args)

    def run_conflict_fact() -> None:
        events.build_conflict_daily(*job_args, today=today)
        events.load_conflict_days(
            lake,
            get_event_history_range(today),
            config.run_time(today, config.EVENT_LOAD_HOUR),
        )

    return {
        "dim_date": run_dim_date,
        "dim_ticker": lambda: dimensions.sync_ticker_feed(lake, input_dir),
        "silver_prices": lambda: prices.store_snapshots(
            lake, input_dir, read_bars(lake.spark, input_dir), today
        ),
        "gold_prices": lambda: prices.build_gold_prices(*job_args, today=today),
        "price_fact": lambda: prices.load_price_fact(*job_args, today=today),
        "oil_fact": lambda: oil.build_oil_fact(*job_args),
        "conflict_fact": run_conflict_fact,
    }


def _summarize_stage(stage: str, df: DataFrame, date_col: Column) -> DataFrame:
    return df.agg(
        lit(stage).alias("stage"),
        count("*").alias("row_count"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
    )
