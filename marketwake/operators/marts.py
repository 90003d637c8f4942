"""Build the three data marts from the star schema.

`bars` is the price fact table joined to each instrument's `ticker` and `company_name`. The other inputs have one row
per day and are broadcast, so the fact table is shuffled only for windows or aggregations by ticker.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, stddev_samp

from marketwake import config
from marketwake.operators.calendar import broadcast_daily
from marketwake.operators.conflict import (
    CATEGORY_COUNTS,
    CATEGORY_SEVERITIES,
    DEFAULT_MEASURES,
    select_by_trade_date,
    filter_severe_days,
)
from marketwake.operators.oil import pivot_by_oil_type
from marketwake.operators.ranking import in_order
from marketwake.operators.series import (
    offset_column_name,
    with_percent_changes,
    with_offset_returns,
)
from marketwake.periods import DateRange

STOCK_OFFSETS = (-2, -1, 0, 1, 2)
OIL_OFFSETS = (-2, -1, 1, 2)


def join_ticker_dimension(price_fact: DataFrame, dim_ticker: DataFrame) -> DataFrame:
    """Join the ticker dimension on its surrogate key, regardless of the row's validity.

    The dimension grows over time, so the join strategy is left to Spark.
    """
    return price_fact.join(dim_ticker, "ticker_sk")


def build_daily_signals(
    bars: DataFrame,
    dim_date: DataFrame,
    conflict: DataFrame,
    oil: DataFrame,
    date_range: DateRange,
) -> DataFrame:
    """Enrich each price bar with its day's calendar attributes, conflict measures and oil prices.

    Days missing from the conflict fact table get zero measures but null text columns, which distinguishes them from
    days known to have no significant events.
    """
    calendar_columns = ["year", "month", "day_name", "is_weekend", "is_us_trading_day"]
    measures = [
        *(
            "event_count",
            "max_severity",
            "avg_severity",
            "has_conflict",
            "top_event_summary",
            "top_event_category",
        ),
        *CATEGORY_COUNTS,
        *CATEGORY_SEVERITIES,
        "hormuz_flag",
    ]
    return (
        bars.filter(date_range.covers("trade_date"))
        .join(
            broadcast_daily(
                dim_date.select(col("full_date").alias("trade_date"), *calendar_columns)
            ),
            "trade_date",
        )
        .join(select_by_trade_date(conflict, *measures), "trade_date", "left")
        .join(broadcast_daily(pivot_by_oil_type(oil)), "trade_date", "left")
        .select(
            "trade_date",
            *calendar_columns,
            "ticker",
            "company_name",
            *(
                col(name).alias(f"stock_{name}")
                for name in ("open", "close", "adj_close", "volume", "log_return")
            ),
            *measures,
            "brent_price",
            "wti_price",
        )
        .fillna(DEFAULT_MEASURES)
    )


def build_event_study(
    bars: DataFrame,
    conflict: DataFrame,
    oil: DataFrame,
    min_severity: int = config.SEVERE,
) -> DataFrame:
    """Compute stock returns and oil price changes around each severe day, for tickers with a bar on that day.

    Lags and leads are computed over the full series before filtering to severe days.
    """
    measures = [
        *(
            "max_severity",
            "top_event_summary",
            "top_event_category",
            "event_count",
            "hormuz_flag",
        ),
        *CATEGORY_COUNTS,
    ]
    oil_measures = [
        "price",
        *(offset_column_name("pct_change", offset) for offset in OIL_OFFSETS),
    ]
    oil_changes = pivot_by_oil_type(
        with_percent_changes(oil, "oil_type", OIL_OFFSETS), oil_measures
    )
    return (
        with_offset_returns(bars, STOCK_OFFSETS)
        .join(
            select_by_trade_date(filter_severe_days(conflict, min_severity), *measures),
            "trade_date",
        )
        .join(broadcast_daily(oil_changes), "trade_date", "left")
        .select(
            col("trade_date").alias("event_date"),
            *measures,
            "ticker",
            "company_name",
            col("close").alias("stock_close"),
            *(offset_column_name("stock_return", offset) for offset in STOCK_OFFSETS),
            *oil_changes.drop("trade_date").columns,
        )
        .transform(in_order, "event_date", "ticker")
    )


def build_category_returns(bars: DataFrame, conflict: DataFrame) -> DataFrame:
    """Return the price bars on conflict days, joined to the category of each day's top event."""
    conflict_days = conflict.filter("has_conflict AND top_event_category != ''")
    return bars.join(
        select_by_trade_date(
            conflict_days, "top_event_category", "max_severity", "hormuz_flag"
        ),
        "trade_date",
    )


def as_percent(log_return: Column) -> Column:
    return F.round(log_return * 100, 4).cast("decimal(18,4)")


def build_category_impact(
    bars: DataFrame, conflict: DataFrame, oil: DataFrame
) -> DataFrame:
    """Aggregate return statistics by event category and ticker. Each day counts only toward its top category."""
    return (
        build_category_returns(bars, conflict)
        .join(broadcast_daily(pivot_by_oil_type(oil)), "trade_date", "left")
        .groupBy("top_event_category", "ticker", "company_name")
        .agg(
            count("*").alias("event_days"),
            avg(col("max_severity").cast("decimal(18,6)"))
            .cast("decimal(5,2)")
            .alias("avg_severity"),
            as_percent(avg("log_return")).alias("avg_stock_return_pct"),
            as_percent(F.min("log_return")).alias("min_stock_return_pct"),
            as_percent(F.max("log_return")).alias("max_stock_return_pct"),
            as_percent(stddev_samp("log_return")).alias("stddev_stock_return_pct"),
            avg("brent_price").cast("decimal(18,2)").alias("avg_brent_price"),
            avg("wti_price").cast("decimal(18,2)").alias("avg_wti_price"),
            count_if("hormuz_flag").alias("hormuz_event_days"),
        )
        .transform(in_order, "top_event_category", "ticker")
    )
