"""Detect anomalous price bars and distinguish vendor errors from real market moves."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    dayofweek,
    expr,
    greatest,
    lag,
    lead,
    lit,
    log,
    median,
    struct,
    try_divide,
    when,
)

from marketwake import config
from marketwake.functions.numbers import log_ratio
from marketwake.operators.conflict import recent_severity
from marketwake.operators.series import ticker_window
from marketwake.warehouse import open_warehouse

# Lower bound on the spread of each metric, so that a ticker that never moves still has a nonzero scale.
MIN_SPREADS = {"return_z": 0.002, "range_z": 0.002, "volume_z": 0.1}
MAD_TO_STDDEV = 1.4826
# A move is negligible relative to a jump if it is smaller than this fraction of the jump.
SMALL_SHARE = 0.25
PRICE_TOLERANCE = 0.001
INVALID_BAR_SCORE = 100.0


def bar_anomaly_scores(
    spark: SparkSession,
    input_dir: str,
    *,
    threshold: float = 5.0,
    today: date = config.DEFAULT_TODAY
) -> DataFrame:
    """Score each bar against its ticker's typical return, range and volume, and classify outliers by likely cause."""
    warehouse = open_warehouse(spark, input_dir, today)
    return score_bars(
        warehouse.panel(market=True), warehouse.conflict_days(), threshold
    )


def score_bars(
    panel: DataFrame, conflict_days: DataFrame, threshold: float
) -> DataFrame:
    """Return each bar's robust z-scores, their largest magnitude as `anomaly_score`, and a `verdict` with `evidence`.

    A real move appears in the unadjusted close and persists. A vendor error fails the bar's consistency checks, appears
    only in the adjusted close, or is reversed by the next bar, whose own return is then excluded from its score.
    """
    window = ticker_window()
    abs_return_z = F.abs("return_z")
    negligible_move = SMALL_SHARE * F.abs("log_return")
    near_event = col("recent_severity") >= config.SEVERE
    is_reversed = F.abs(col("log_return") + col("next_return")) < negligible_move
    # Real reversals happen in a crisis, so near an event only flag reversed jumps that are far beyond the threshold.
    false_jump = (
        when(abs_return_z.isNull() | (abs_return_z < threshold), None)
        .when(
            F.abs(log_ratio("close", "previous_close")) < negligible_move,
            "jump_not_in_close",
        )
        .when(
            is_reversed & (~near_event | (abs_return_z >= 4 * threshold)), "jump_undone"
        )
    )
    score = greatest(
        when(~col("is_rebound"), abs_return_z),
        F.abs("range_z"),
        F.abs("volume_z"),
        when(col("flaw").isNotNull(), INVALID_BAR_SCORE).otherwise(0.0),
    )
    error_reason = coalesce("flaw", when(~col("is_rebound"), col("false_jump")))
    classification = (
        when(error_reason.isNotNull(), _verdict_struct("vendor_error", error_reason))
        .when(col("anomaly_score") < threshold, _verdict_struct("normal", None))
        .when(near_event, _verdict_struct("event_move", "severe_event"))
        .when(
            try_divide("market_return", "log_return") >= SMALL_SHARE,
            _verdict_struct("market_move", "benchmark_moved"),
        )
        .otherwise(_verdict_struct("unexplained", None))
    )
    return (
        _with_z_scores(
            panel.join(
                recent_severity(conflict_days, first=3, last=0), "trade_date", "left"
            )
        )
        .fillna({"recent_severity": 0})
        .withColumns(
            {
                "previous_close": lag("close").over(window),
                "next_return": lead("log_return").over(window),
            }
        )
        .withColumns({"flaw": _invalid_bar_reason(), "false_jump": false_jump})
        .withColumn(
            "is_rebound",
            lag(col("false_jump").isNotNull() & is_reversed)
            .over(window)
            .eqNullSafe(True),
        )
        .withColumn("anomaly_score", score)
        .withColumn("finding", classification)
        .select(
            "ticker",
            "trade_date",
            "log_return",
            "return_z",
            "range_z",
            "volume_z",
            "anomaly_score",
            "finding.*",
        )
    )


def _with_z_scores(bars: DataFrame) -> DataFrame:
    """Add per-ticker z-scores based on the median and MAD, so that outliers do not distort the baseline."""
    by_ticker = Window.partitionBy("ticker")
    metrics = {
        "return_z": col("log_return").cast("double"),
        "range_z": log_ratio("high", "low"),
        "volume_z": log("volume"),
    }
    spreads = {
        name: greatest(
            median(F.abs(name)).over(by_ticker) * MAD_TO_STDDEV, lit(min_spread)
        )
        for name, min_spread in MIN_SPREADS.items()
    }
    centred = bars.withColumns(
        {name: value - median(value).over(by_ticker) for name, value in metrics.items()}
    )
    return centred.withColumns(
        {name: col(name) / spread for name, spread in spreads.items()}
    )


def _invalid_bar_reason() -> Column:
    """Return the first validation check that the bar fails, or null if it is valid."""
    prices = array("open", "high", "low", "close")
    min_price = array_min(prices)
    max_price = array_max(prices)
    out_of_range = (max_price > col("high") * (1 + PRICE_TOLERANCE)) | (
        min_price < col("low") * (1 - PRICE_TOLERANCE)
    )
    return (
        when(
            expr("open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL"),
            "missing_price",
        )
        .when(min_price <= 0, "non_positive_price")
        .when(out_of_range, "outside_own_range")
        .when(col("volume") < 0, "negative_volume")
        .when(dayofweek("trade_date").isin(1, 7), "weekend_bar")
    )


def _verdict_struct(verdict: str, evidence: Column | str | None) -> Column:
    return struct(
        lit(verdict).alias("verdict"), lit(evidence).cast("string").alias("evidence")
    )
