"""Data marts, exposed as temp views over an existing lake or computed directly from the feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketwake import config
from marketwake.operators import marts
from marketwake.periods import DateRange
from marketwake.warehouse import open_warehouse


def mart_daily_signals(
    spark: SparkSession, input_dir: str, *, today: date = config.DEFAULT_TODAY
) -> DataFrame:
    """Return each ticker's bars up to `today`, joined with calendar attributes, conflict measures and oil prices."""
    warehouse = open_warehouse(spark, input_dir, today)
    signals = marts.build_daily_signals(
        warehouse.bars(),
        warehouse.dim_date(),
        warehouse.conflict_fact(),
        warehouse.oil_prices(),
        DateRange(config.CALENDAR_START, today),
    )
    return _publish_mart(signals, "mart_daily_signals")


def mart_event_study(
    spark: SparkSession,
    input_dir: str,
    *,
    min_severity: int = config.SEVERE,
    today: date = config.DEFAULT_TODAY
) -> DataFrame:
    """Return stock and oil price moves from two observations before to two after each high-severity day."""
    warehouse = open_warehouse(spark, input_dir, today)
    study = marts.build_event_study(
        warehouse.bars(),
        warehouse.conflict_fact(),
        warehouse.oil_prices(),
        min_severity,
    )
    return _publish_mart(study, "mart_event_study")


def mart_category_impact(
    spark: SparkSession, input_dir: str, *, today: date = config.DEFAULT_TODAY
) -> DataFrame:
    """Return the price impact of each event category on each ticker."""
    warehouse = open_warehouse(spark, input_dir, today)
    impact = marts.build_category_impact(
        warehouse.bars(), warehouse.conflict_fact(), warehouse.oil_prices()
    )
    return _publish_mart(impact, "mart_category_impact")


def daily_return_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the base panel for the analyses: each bar with its ticker attributes and benchmark and Brent returns."""
    return open_warehouse(spark, input_dir).panel(market=True, brent=True)


def _publish_mart(mart: DataFrame, view_name: str) -> DataFrame:
    mart.createOrReplaceTempView(view_name)
    return mart
