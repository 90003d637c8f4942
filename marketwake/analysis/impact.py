"""Return distributions by event category, severity and chokepoint flag."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    grouping,
    percentile_approx,
    row_number,
    stddev_samp,
    struct,
    try_divide,
    var_samp,
    when,
)

from marketwake import config
from marketwake.operators.conflict import select_by_trade_date
from marketwake.warehouse import open_warehouse

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def subsector_event_impact(
    spark: SparkSession, input_dir: str, *, today: date = config.DEFAULT_TODAY
) -> DataFrame:
    """Aggregate returns by each day's top event category at the subsector, sector and total levels."""
    warehouse = open_warehouse(spark, input_dir, today)
    days = warehouse.conflict_days().withColumn(
        "category", expr("if(has_conflict, top_event_category, 'quiet')")
    )
    # Each ticker belongs to one subsector, so counting its first bar per category avoids a second distinct aggregate.
    is_first = (
        row_number().over(
            Window.partitionBy("ticker", "category").orderBy("trade_date")
        )
        == 1
    )
    group_keys = ["category", "sector", "subsector"]
    rollup_level = when(grouping("sector") == 1, "total").when(
        grouping("subsector") == 1, "sector"
    )
    summary = (
        warehouse.panel()
        .dropna(subset="log_return")
        .join(select_by_trade_date(days, "category"), "trade_date")
        .withColumns(
            {"is_first": is_first, "percent": col("log_return").cast("double") * 100}
        )
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(
            rollup_level.otherwise("subsector").alias("level"),
            count("*").alias("observations"),
            count_if("is_first").alias("tickers"),
            count_distinct("trade_date").alias("event_days"),
            avg("percent").alias("mean_return_pct"),
            stddev_samp("percent").alias("stddev_return_pct"),
            avg((col("percent") > 0).cast("double")).alias("up_share"),
        )
    )
    return summary.select(
        "category", "level", *summary.drop("category", "level").columns
    ).fillna("")


def chokepoint_day_test(
    spark: SparkSession, input_dir: str, *, today: date = config.DEFAULT_TODAY
) -> DataFrame:
    """Run Welch's t-test per ticker, comparing returns on chokepoint days with those on other conflict days."""
    warehouse = open_warehouse(spark, input_dir, today)

    def summarize(condition: Column) -> Column:
        value = when(condition, col("log_return").cast("double"))
        variance = when(F.min(value) == F.max(value), 0.0).otherwise(var_samp(value))
        variance_of_mean = try_divide(variance, count(value))
        return struct(
            count(value).alias("days"),
            avg(value).alias("mean"),
            variance_of_mean.alias("noise"),
        )

    return (
        warehouse.panel()
        .join(
            select_by_trade_date(
                warehouse.conflict_days().filter("has_conflict"), "hormuz_flag"
            ),
            "trade_date",
        )
        .groupBy("ticker")
        .agg(
            summarize(col("hormuz_flag")).alias("flagged"),
            summarize(~col("hormuz_flag")).alias("other"),
        )
        .filter("flagged.days >= 2 AND other.days >= 2")
        .selectExpr(
            "ticker",
            *(
                f"{group}.{stat} AS {group}_{stat}"
                for stat in ("days", "mean")
                for group in ("flagged", "other")
            ),
            "try_divide(flagged.mean - other.mean, sqrt(flagged.noise + other.noise)) AS t_statistic",
            """try_divide(pow(flagged.noise + other.noise, 2),
                          pow(flagged.noise, 2) / (flagged.days - 1) + pow(other.noise, 2) / (other.days - 1))
               AS degrees_of_freedom""",
        )
    )


def approx_return_quantiles(
    spark: SparkSession,
    input_dir: str,
    *,
    accuracy: int = 5_000,
    today: date = config.DEFAULT_TODAY,
) -> DataFrame:
    """Estimate the tail quantiles and median of daily returns by subsector and severity.

    The relative rank error of each estimate is at most 1/`accuracy`.
    """
    warehouse = open_warehouse(spark, input_dir, today)
    return (
        warehouse.panel()
        .dropna(subset="log_return")
        .join(
            select_by_trade_date(warehouse.conflict_days(), "max_severity"),
            "trade_date",
            "left",
        )
        .fillna({"max_severity": 0})
        .groupBy("subsector", "max_severity")
        .agg(
            count("*").alias("observations"),
            percentile_approx("log_return", list(QUANTILES.values()), accuracy).alias(
                "estimates"
            ),
        )
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )
