"""Analyses of the stored price history: revisions, gaps, splits, ticker renames and monthly bars."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    trunc,
    try_sum,
    when,
)

from marketwake import config
from marketwake.operators.calendar import broadcast_daily, with_sessions
from marketwake.operators.graph import resolve_chains
from marketwake.operators.prices import BAR_KEY, to_silver_schema, snapshot_returns
from marketwake.operators.ranking import last_per_key
from marketwake.operators.series import expanding_window
from marketwake.operators.tickers import join_versions_as_of
from marketwake.sources.feeds import read_feed
from marketwake.sources.vendor_bars import read_bars
from marketwake.warehouse import open_warehouse


def price_revisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find bars that the vendor revised between successive snapshots containing the same trade date."""
    tracked_cols = ["close", "adj_close", "volume"]
    previous = lag(struct("ingest_date", *tracked_cols)).over(
        Window.partitionBy(*BAR_KEY).orderBy("ingest_date")
    )
    return (
        to_silver_schema(snapshot_returns(read_bars(spark, input_dir)))
        .withColumn("old", previous)
        .withColumn(
            "restated", expr("NOT (close <=> old.close AND volume <=> old.volume)")
        )
        .filter("old IS NOT NULL AND (restated OR NOT adj_close <=> old.adj_close)")
        .selectExpr(
            *BAR_KEY,
            "ingest_date",
            "old.ingest_date AS previous_ingest_date",
            "if(restated, 'restatement', 'adjustment') AS kind",
            *(
                column
                for name in tracked_cols
                for column in (f"old.{name} AS old_{name}", f"{name} AS new_{name}")
            ),
        )
    )


def missing_bar_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find ranges of missing trading days to backfill between each symbol's first and last bar."""
    warehouse = open_warehouse(spark, input_dir)
    sessions = with_sessions(
        warehouse.dim_date().select("full_date", "is_us_trading_day")
    ).filter("is_us_trading_day")
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    return (
        warehouse.silver_prices()
        .join(
            broadcast_daily(sessions.withColumnRenamed("full_date", "trade_date")),
            "trade_date",
        )
        .select(
            "symbol",
            lag("next_trading_day").over(symbol_window).alias("gap_start"),
            col("previous_trading_day").alias("gap_end"),
            (
                col("session_number") - lag("session_number").over(symbol_window) - 1
            ).alias("missing_days"),
        )
        .filter(col("missing_days") > 0)
    )


def prices_point_in_time(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each silver closing price to the ticker dimension version valid as of its trade date."""
    warehouse = open_warehouse(spark, input_dir)
    closes = warehouse.silver_prices().select(*BAR_KEY, "close")
    return join_versions_as_of(
        closes, warehouse.dim_ticker(), ["ticker_sk", "company_name", "subsector"]
    )


def restate_for_splits(
    spark: SparkSession, input_dir: str, *, today: date = config.DEFAULT_TODAY
) -> DataFrame:
    """Adjust closing prices and volumes for splits. Stored bars only reflect splits up to their ingest date."""
    is_split = (col("split_coefficient") > 0) & (col("trade_date") <= today)
    split = struct("trade_date", col("split_coefficient").cast("double").alias("ratio"))
    splits = sort_array(
        collect_list(when(is_split, split)).over(Window.partitionBy("symbol"))
    )
    unapplied_splits = F.filter(
        "splits", lambda x: x["trade_date"] > greatest("ingest_date", "trade_date")
    )
    return (
        open_warehouse(spark, input_dir)
        .silver_prices()
        .withColumn("splits", splits)
        .withColumn(
            "split_factor",
            aggregate(unapplied_splits, lit(1.0), lambda acc, x: acc * x["ratio"]),
        )
        .selectExpr(
            *BAR_KEY,
            "split_factor",
            "try_divide(double(close), split_factor) AS restated_close",
            "volume * split_factor AS restated_volume",
        )
    )


def monthly_bars(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up daily bars to monthly OHLCV bars with the monthly return and maximum drawdown."""
    month_to_date = expanding_window(
        Window.partitionBy("ticker", "month_start").orderBy("trade_date")
    )

    def date_if_not_null(price_col: str) -> Column:
        return when(col(price_col).isNotNull(), col("trade_date"))

    return (
        open_warehouse(spark, input_dir)
        .panel()
        .withColumn("month_start", trunc("trade_date", "month"))
        .withColumn(
            "level",
            coalesce(F.sum("log_return").over(month_to_date), lit(0)).cast(
                "decimal(18,8)"
            ),
        )
        .withColumn("peak", greatest(F.max("level").over(month_to_date), lit(0)))
        .groupBy("ticker", "month_start")
        .agg(
            count("*").cast("int").alias("bar_count"),
            min_by("open", date_if_not_null("open")).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", date_if_not_null("close")).alias("close"),
            try_sum("volume").alias("volume"),
            F.sum("log_return").cast("decimal(18,8)").alias("month_return"),
            F.max(col("peak") - col("level"))
            .cast("decimal(18,8)")
            .alias("max_drawdown"),
        )
    )


def ticker_lineage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each former ticker to its final symbol by following renames and mergers."""
    end_events = (
        read_feed(spark, input_dir, "ticker_changes")
        .filter("change_kind = 'end' AND ticker IS NOT NULL AND changed_at IS NOT NULL")
        .selectExpr("ticker AS node", "successor", "changed_at", "change_id")
    )
    return resolve_chains(
        last_per_key(end_events, ["node"], ["changed_at", "change_id"])
    ).selectExpr(
        "node AS ticker",
        "end AS final_ticker",
        "int(hops) AS hops",
        "CASE is_terminal WHEN true THEN 'delisted' WHEN false THEN 'active' ELSE 'cycle' END AS outcome",
    )
