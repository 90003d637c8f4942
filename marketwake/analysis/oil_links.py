"""Relationships between stock returns and oil prices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    last,
    lead,
    least,
    lit,
    row_number,
    sign,
    trunc,
    when,
)

from marketwake import config
from marketwake.functions.dates import date_sequence
from marketwake.operators.calendar import broadcast_daily
from marketwake.operators.conflict import select_by_trade_date
from marketwake.operators.oil import pivot_by_oil_type
from marketwake.operators.ranking import rank_by_size
from marketwake.operators.series import with_rolling_moments, expanding_window
from marketwake.warehouse import open_warehouse
from marketwake.workspace import materialize

TRADING_DAYS_PER_YEAR = 252


def stock_oil_divergence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each ticker's monthly return divergence from Brent and rank its magnitude within the month."""
    monthly_returns = (
        open_warehouse(spark, input_dir)
        .returns_with_brent()
        .groupBy("ticker", trunc("trade_date", "month").alias("month_start"))
        .agg(
            count("*").cast("int").alias("paired_days"),
            count_if(sign("log_return") * sign("brent_return") < 0)
            .cast("int")
            .alias("opposite_days"),
            F.sum("log_return").cast("decimal(18,8)").alias("stock_return"),
            F.sum("brent_return").cast("decimal(18,8)").alias("oil_return"),
        )
        .withColumn(
            "divergence", expr("CAST(stock_return - oil_return AS decimal(18,8))")
        )
    )
    ranked = rank_by_size(
        materialize(monthly_returns),
        ["month_start"],
        F.abs("divergence"),
        "divergence_rank",
    )
    return ranked.select(*monthly_returns.columns, col("divergence_rank").cast("int"))


def rolling_oil_beta(
    spark: SparkSession, input_dir: str, *, bars: int = 60
) -> DataFrame:
    """Compute each ticker's Brent beta, Brent correlation and annualized volatility over the trailing `bars` bars."""
    returns = open_warehouse(spark, input_dir).returns_with_brent()
    moments = with_rolling_moments(
        returns, "brent_return", "log_return", first=bars - 1, last=0
    )
    return moments.filter(col("n") == bars).selectExpr(
        "ticker",
        "trade_date",
        "try_divide(sxy, sxx) AS oil_beta",
        "try_divide(sxy, sqrt(sxx * syy)) AS correlation",
        f"sqrt(syy / (n - 1) * {TRADING_DAYS_PER_YEAR}) AS volatility",
    )


def market_timeline(
    spark: SparkSession, input_dir: str, *, today: date = config.DEFAULT_TODAY
) -> DataFrame:
    """Build a daily series per subsector with an equal-weighted index, forward-filled oil prices and event severity."""
    warehouse = open_warehouse(spark, input_dir, today)
    window = Window.partitionBy("subsector").orderBy("trade_date")
    # Fill date gaps by expanding each trade date up to the next one. The first also extends back to the calendar start.
    start_date = when(row_number().over(window) == 1, config.CALENDAR_START).otherwise(
        col("trade_date")
    )
    end_date = least(lead("trade_date").over(window) - 1, lit(today))
    daily_returns = (
        warehouse.panel()
        .groupBy("subsector", "trade_date")
        .agg(
            count("log_return").alias("tickers"),
            avg(col("log_return").cast("double")).alias("mean"),
        )
        .withColumns({"first": start_date, "last": end_date})
        .withColumn("day", explode(date_sequence(col("first"), col("last"))))
        .selectExpr(
            "subsector",
            "if(day = trade_date, tickers, 0) AS ticker_count",
            "if(day = trade_date AND tickers > 0, mean, 0) AS day_return",
            "day AS trade_date",
        )
    )
    return (
        daily_returns.join(
            broadcast_daily(pivot_by_oil_type(warehouse.oil_prices())),
            "trade_date",
            "left",
        )
        .join(
            select_by_trade_date(warehouse.conflict_days(), "max_severity"),
            "trade_date",
            "left",
        )
        .withColumns(
            {
                name: last(name, True).over(expanding_window(window))
                for name in ("brent_price", "wti_price")
            }
        )
        .select(
            "subsector",
            col("trade_date").alias("full_date"),
            "ticker_count",
            (100 * exp(F.sum("day_return").over(expanding_window(window)))).alias(
                "index_level"
            ),
            "brent_price",
            "wti_price",
            (col("brent_price") - col("wti_price")).alias("spread"),
            "max_severity",
        )
        .fillna({"max_severity": 0})
    )
