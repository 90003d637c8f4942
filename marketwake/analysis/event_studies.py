"""Per-ticker event studies around severe event days."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    expr,
    inline,
    lag,
    row_number,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from marketwake import config
from marketwake.operators.calendar import broadcast_daily, with_sessions
from marketwake.operators.conflict import select_by_trade_date, filter_severe_days
from marketwake.operators.ranking import top_n_per_group
from marketwake.operators.series import (
    ticker_window,
    with_rolling_moments,
    expanding_window,
    with_episode_start,
)
from marketwake.warehouse import Warehouse, open_warehouse


def event_study_next_session(
    spark: SparkSession, input_dir: str, *, today: date = config.DEFAULT_TODAY
) -> DataFrame:
    """Compute returns after each severe day.

    Events on weekends and holidays, which the marts drop, are rolled forward to the next trading session.
    """
    warehouse = open_warehouse(spark, input_dir, today)
    calendar = with_sessions(
        warehouse.dim_date().select("full_date", "is_us_trading_day")
    )
    first_sessions = calendar.selectExpr(
        "full_date AS event_date",
        "if(is_us_trading_day, full_date, next_trading_day) AS trade_date",
    )
    event_sessions = filter_severe_days(warehouse.conflict_days()).join(
        broadcast_daily(first_sessions), "event_date"
    )
    sessions = calendar.filter("is_us_trading_day").selectExpr(
        "full_date AS trade_date", "session_number"
    )
    session_window = Window.partitionBy("ticker").orderBy("session_number")
    return (
        warehouse.panel()
        .join(broadcast_daily(sessions), "trade_date")
        .withColumns(
            {
                f"return_{n}d": F.max("log_return").over(
                    session_window.rangeBetween(n, n)
                )
                for n in (1, 2)
            }
        )
        .join(broadcast_daily(event_sessions), "trade_date")
        .selectExpr(
            "event_date",
            "ticker",
            "trade_date AS session_date",
            "datediff(trade_date, event_date) AS days_rolled",
            "max_severity",
            "top_event_category",
            "log_return AS return_0d",
            "return_1d",
            "return_2d",
            "CAST(log_return + return_1d + return_2d AS decimal(18,8)) AS cumulative_return",
        )
    )


def abnormal_returns(
    spark: SparkSession,
    input_dir: str,
    *,
    estimation: tuple[int, int] = (130, 11),
    min_days: int = 60,
    today: date = config.DEFAULT_TODAY,
) -> DataFrame:
    """Compute each stock's abnormal return relative to the benchmark around severe days.

    The market model is fitted on the `estimation` window, given in bars before the event. The window ends early enough
    to keep the pre-event run-up from leaking into the fit.
    """
    warehouse = open_warehouse(spark, input_dir, today)
    returns = (
        warehouse.panel(market=True)
        .filter("NOT is_benchmark")
        .dropna(subset=["log_return", "market_return"])
    )
    event_window = ticker_window().rowsBetween(-2, 2)
    totals = {
        "bars": F.count("*").over(event_window),
        "stock_total": F.sum(col("log_return").cast("double")).over(event_window),
        "market_total": F.sum(col("market_return").cast("double")).over(event_window),
    }
    return (
        with_rolling_moments(
            returns.withColumns(totals), "market_return", "log_return", *estimation
        )
        .join(_get_severe_trade_dates(warehouse), "trade_date")
        .filter((col("n") >= min_days) & (col("sxx") > 0))
        .withColumn("beta", expr("sxy / sxx"))
        .withColumn("alpha", expr("mean_y - beta * mean_x"))
        .selectExpr(
            "trade_date AS event_date",
            "ticker",
            "n AS estimation_days",
            "alpha",
            "beta",
            "log_return - alpha - beta * market_return AS abnormal_return",
            "if(bars = 5, stock_total - bars * alpha - beta * market_total, NULL) AS cumulative_abnormal_return",
        )
    )


def risk_around_events(
    spark: SparkSession,
    input_dir: str,
    *,
    bars: int = 10,
    today: date = config.DEFAULT_TODAY,
) -> DataFrame:
    """Compare each ticker's volatility and mean volume before and after each severe day.

    Each window spans `bars` bars. The event day belongs to the "after" window.
    """
    warehouse = open_warehouse(spark, input_dir, today)
    forward_window = ticker_window().rowsBetween(0, bars - 1)
    forward_stats = struct(
        F.count("*").over(forward_window).alias("bars"),
        stddev_samp(col("log_return").cast("double"))
        .over(forward_window)
        .alias("volatility"),
        avg(when(col("volume") >= 0, col("volume")))
        .over(forward_window)
        .alias("volume"),
    )
    return (
        warehouse.panel()
        .withColumn("after", forward_stats)
        .withColumn("before", lag("after", bars).over(ticker_window()))
        .filter(col("before").isNotNull() & (col("after.bars") == bars))
        .join(_get_severe_trade_dates(warehouse), "trade_date")
        .selectExpr(
            "trade_date AS event_date",
            "ticker",
            *(
                f"{side}.{stat} AS {stat}_{side}"
                for stat in ("volatility", "volume")
                for side in ("before", "after")
            ),
            "try_divide(after.volume, before.volume) AS volume_ratio",
        )
    )


def escalation_episodes(
    spark: SparkSession, input_dir: str, *, today: date = config.DEFAULT_TODAY
) -> DataFrame:
    """Compute each ticker's return over every episode of consecutive severe days."""
    warehouse = open_warehouse(spark, input_dir, today)
    episode_window = Window.partitionBy("episode_start")
    episode_stats = {
        "episode_end": F.max("event_date").over(episode_window),
        "peak_severity": F.max("max_severity").over(episode_window),
        "event_count": F.sum("event_count").over(episode_window),
    }
    days = with_episode_start(
        filter_severe_days(warehouse.conflict_days()),
        [],
        "event_date",
        1,
        "episode_start",
    )
    return (
        warehouse.panel()
        .join(
            select_by_trade_date(
                days.withColumns(episode_stats), "episode_start", *episode_stats
            ),
            "trade_date",
        )
        .groupBy("episode_start", "ticker", *episode_stats)
        .agg(
            F.count("*").alias("bar_count"),
            F.sum("log_return").cast("decimal(18,8)").alias("episode_return"),
            F.min("log_return").alias("worst_return"),
        )
    )


def top_movers_per_event(
    spark: SparkSession,
    input_dir: str,
    *,
    count: int = 10,
    today: date = config.DEFAULT_TODAY,
) -> DataFrame:
    """Return the top gaining and losing stocks on each severe day."""
    warehouse = open_warehouse(spark, input_dir, today)
    returns = (
        warehouse.panel()
        .filter("NOT is_benchmark AND log_return != 0")
        .join(_get_severe_trade_dates(warehouse), "trade_date")
        .withColumn("side", expr("if(log_return > 0, 'gainer', 'loser')"))
    )
    movers = top_n_per_group(
        returns,
        ["trade_date", "side"],
        [F.abs("log_return").desc(), "ticker"],
        count,
        "place",
    )
    return movers.selectExpr(
        "trade_date AS event_date", "side", "place", "ticker", "subsector", "log_return"
    )


def event_recovery_time(
    spark: SparkSession, input_dir: str, *, today: date = config.DEFAULT_TODAY
) -> DataFrame:
    """Compute the trough return and the number of bars to recovery for each price drop on a severe day.

    To avoid a self-join of the bars, the search scans one array per ticker, whose size is bounded by the calendar.
    """
    warehouse = open_warehouse(spark, input_dir, today)
    cumulative_return = F.sum(expr("bigint(log_return * 1e8bd)")).over(
        expanding_window(ticker_window())
    )
    is_event_drop = col("max_severity").isNotNull() & (col("log_return") < 0)
    price_paths = (
        warehouse.panel()
        .dropna(subset="log_return")
        .join(
            select_by_trade_date(
                filter_severe_days(warehouse.conflict_days()), "max_severity"
            ),
            "trade_date",
            "left",
        )
        .withColumns(
            {"level": cumulative_return, "bar": row_number().over(ticker_window())}
        )
        .groupBy("ticker")
        .agg(
            sort_array(collect_list(struct("trade_date", "level"))).alias("path"),
            collect_list(
                when(is_event_drop, struct("bar", "trade_date", "log_return", "level"))
            ).alias("falls"),
        )
        .selectExpr(
            "ticker", "path.trade_date AS dates", "path.level AS levels", "falls"
        )
    )

    def find_recovery(levels_sql: str) -> str:
        return f"array_position(transform({levels_sql}, it -> it >= target), true)"

    return (
        price_paths.select("ticker", "dates", "levels", inline("falls"))
        .selectExpr(
            "*",
            "slice(levels, bar, size(levels)) AS ahead",
            "level - bigint(log_return * 1e8bd) AS target",
        )
        .withColumn(
            "reached",
            expr(
                f"if(array_max(ahead) >= target, {find_recovery('slice(ahead, 1, 20)')}, NULL)"
            ),
        )
        # Most drops recover within a month, so only the rest need a scan of the full series.
        .withColumn(
            "bars_to_recover",
            expr(f"int(if(reached = 0, {find_recovery('ahead')}, reached) - 1)"),
        )
        .selectExpr(
            "trade_date AS event_date",
            "ticker",
            "log_return AS event_return",
            "element_at(dates, bar + bars_to_recover) AS recovery_date",
            "bars_to_recover",
            """CAST((array_min(slice(ahead, 1, coalesce(bars_to_recover, size(ahead)))) - target) * 1e-8bd
                    AS decimal(18,8)) AS trough_return""",
        )
    )


def _get_severe_trade_dates(warehouse: Warehouse) -> DataFrame:
    return select_by_trade_date(filter_severe_days(warehouse.conflict_days()))
