"""Lead/lag values and rolling statistics for daily time series.

A series has one row per day, so the calendar limits the size of every window partition. Offsets count rows, not days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lag, lead, lit, when

from marketwake.functions.numbers import percent_change


def ticker_window() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("trade_date")


def expanding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def offset_column_name(prefix: str, offset: int) -> str:
    return f"{prefix}_minus{-offset}d" if offset < 0 else f"{prefix}_{offset}d"


def with_offset_returns(
    bars: DataFrame, offsets: Sequence[int] = (-2, -1, 0, 1, 2)
) -> DataFrame:
    """Add `stock_return_<offset>`, the single-day log return of the bar at each offset."""
    window = ticker_window()
    return_cols = {
        offset_column_name("stock_return", offset): lead("log_return", offset).over(
            window
        )
        for offset in offsets
    }
    return bars.withColumns(return_cols)


def with_percent_changes(
    prices: DataFrame, key: str, offsets: Sequence[int] = (-2, -1, 1, 2)
) -> DataFrame:
    """Add `pct_change_<offset>`, the cumulative change in `price` since a negative offset or until a positive one."""
    window = Window.partitionBy(key).orderBy("price_date")
    price = col("price")
    output_cols = {
        offset: offset_column_name("pct_change", offset) for offset in offsets
    }
    shifted = prices.withColumns(
        {name: lead(price, offset).over(window) for offset, name in output_cols.items()}
    )
    return shifted.withColumns(
        {
            name: (
                percent_change(col(name), price)
                if offset < 0
                else percent_change(price, col(name))
            )
            for offset, name in output_cols.items()
        }
    )


def with_rolling_moments(
    returns: DataFrame, x_col: str, y_col: str, first: int, last: int
) -> DataFrame:
    """Compute rolling moments of two non-null return columns per ticker, from `first` to `last` rows before each row.

    Adds the row count `n`, `mean_x`, `mean_y` and the centred sums `sxx`, `sxy` and `syy`. They are differences of
    exact running sums, so the cost does not depend on the window length and a constant column gives exactly 0.
    """
    window = ticker_window()
    x, y = (col(name).cast("decimal(11,8)") for name in (x_col, y_col))
    terms = {"_n": lit(1), "_x": x, "_y": y, "_xx": x * x, "_xy": x * y, "_yy": y * y}
    sum_types = dict(
        zip(terms, ["decimal(6,0)", *["decimal(17,8)"] * 2, *["decimal(29,16)"] * 3])
    )
    running_sums = returns.withColumns(
        {
            name: F.sum(term).over(expanding_window(window)).cast(sum_types[name])
            for name, term in terms.items()
        }
    )

    def lag_or_zero(name: str, offset: int) -> Column:
        return coalesce(lag(name, offset).over(window), lit(0)) if offset else col(name)

    rolling_sums = running_sums.withColumns(
        {
            name: (lag_or_zero(name, last) - lag_or_zero(name, first + 1)).cast(
                sum_types[name]
            )
            for name in terms
        }
    )
    return rolling_sums.selectExpr(
        *returns.columns,
        "int(_n) AS n",
        *(f"try_divide(double(_{a}), double(_n)) AS mean_{a}" for a in "xy"),
        *(
            f"try_divide(double(_n * _{a}{b} - _{a} * _{b}), double(_n)) AS s{a}{b}"
            for a, b in ("xx", "xy", "yy")
        ),
    )


def with_episode_start(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    max_gap_days: int,
    output_col: str,
) -> DataFrame:
    """Sessionize rows into episodes and add each episode's start date. A gap over `max_gap_days` starts a new one."""
    window = Window.partitionBy(*keys).orderBy(date_col)
    is_same_episode = datediff(date_col, lag(date_col).over(window)) <= max_gap_days
    with_starts = df.withColumn(
        output_col, when(is_same_episode, None).otherwise(col(date_col))
    )
    return with_starts.withColumn(
        output_col, F.max(output_col).over(expanding_window(window))
    )
