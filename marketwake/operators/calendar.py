"""Day, week and month generators, the exchange calendar and the date dimension."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    dayofmonth,
    desc,
    expr,
    last_day,
    least,
    lit,
    struct,
    transform,
    when,
)

from marketwake.functions.dates import date_key, date_sequence, month_sequence
from marketwake.periods import CALENDAR, DateRange

# US holidays. Fixed-date holidays are MMdd; floating holidays are (weekday, earliest possible MMdd).
SHARED_FIXED_HOLIDAYS = ("0101", "0619", "0704", "1225")
SHARED_WEEKDAY_HOLIDAYS = (
    ("Mon", "0115"),
    ("Mon", "0215"),
    ("Mon", "0525"),
    ("Mon", "0901"),
    ("Thu", "1122"),
)
FEDERAL_ONLY_FIXED_HOLIDAYS = ("1111",)
FEDERAL_ONLY_WEEKDAY_HOLIDAYS = (("Mon", "1008"),)


def broadcast_daily(df: DataFrame) -> DataFrame:
    """Broadcast a table that has at most one row per calendar day.

    The calendar bounds its size regardless of data volume. Shuffling a fact table by date instead would send each
    day to a single task and cause skew, especially on crisis days.
    """
    return broadcast(df)


def date_spine(
    spark: SparkSession, date_range: DateRange, name: str = "full_date"
) -> DataFrame:
    """Return one row per day in the range."""
    offsets = spark.range(len(date_range), numPartitions=1)
    return offsets.select(
        date_add(lit(date_range.first), col("id").cast("int")).alias(name)
    )


def month_spine(
    spark: SparkSession, date_range: DateRange, name: str = "month_start"
) -> DataFrame:
    """Return the first day of every month that overlaps the range."""
    return date_spine(spark, date_range.whole_months(), name).filter(
        dayofmonth(name) == 1
    )


def date_keys(spark: SparkSession, date_range: DateRange = CALENDAR) -> DataFrame:
    """Return `full_date` and `date_sk` for every day, the only date dimension columns that fact tables need."""
    return date_spine(spark, date_range).withColumn("date_sk", date_key("full_date"))


def day_periods(first: Column, last: Column) -> Column:
    """Return an array of one-day periods covering the range, or null if `first` is after `last`."""
    return transform(
        date_sequence(first, last), lambda day: _period_struct("day", day, day)
    )


def week_periods(first: Column, last: Column) -> Column:
    """Return an array of seven-day periods starting at `first`, with the final period truncated at `last`."""
    week_starts = date_sequence(first, last, step=7)
    return transform(
        week_starts,
        lambda day: _period_struct("week", day, least(date_add(day, 6), last)),
    )


def month_periods(first: Column, last: Column) -> Column:
    """Return an array of the full calendar months that overlap the range."""
    return transform(
        month_sequence(first, last),
        lambda day: _period_struct("month", day, last_day(day)),
    )


def build_trading_calendar(
    spark: SparkSession, closures: DataFrame | None, date_range: DateRange = CALENDAR
) -> DataFrame:
    """Build holiday and trading day flags for every day from the holiday rules and the one-off `closures`.

    Both flags are true for a federal holiday on which the exchange is open.
    """
    spine = date_spine(spark, date_range)
    if closures is None:
        spine = spine.withColumn("one_off", lit(False))
    else:
        closure_dates = closures.filter(date_range.covers("closure_date")).selectExpr(
            "closure_date AS full_date", "true AS one_off"
        )
        spine = spine.join(
            broadcast_daily(closure_dates.distinct()), "full_date", "left"
        )
    rules = {
        "shared": _is_holiday(
            "full_date", SHARED_FIXED_HOLIDAYS, SHARED_WEEKDAY_HOLIDAYS
        ),
        "federal_only": _is_holiday(
            "full_date", FEDERAL_ONLY_FIXED_HOLIDAYS, FEDERAL_ONLY_WEEKDAY_HOLIDAYS
        ),
        "easter": _easter_sunday("year(full_date)"),
        "is_weekday": F.weekday("full_date") < 5,
    }
    # The exchange stays open on December 31 when New Year's Day falls on a Saturday.
    is_closed = expr(
        "(shared AND dayofyear(full_date + 1) != 1) OR full_date = easter - 2 OR one_off IS TRUE"
    )
    return (
        spine.withColumns(rules)
        .withColumn("closed", is_closed)
        .selectExpr(
            "full_date",
            "shared OR federal_only OR (is_weekday AND closed) AS is_us_holiday",
            "is_weekday AND NOT closed AS is_us_trading_day",
        )
    )


def build_date_dimension(calendar: DataFrame) -> DataFrame:
    """Build `dim_date` from the output of `build_trading_calendar`."""
    return calendar.withColumn("date_sk", date_key("full_date")).selectExpr(
        "date_sk",
        "full_date",
        "smallint(year(full_date)) AS year",
        "smallint(quarter(full_date)) AS quarter",
        "smallint(month(full_date)) AS month",
        "date_format(full_date, 'MMMM') AS month_name",
        "smallint(day(full_date)) AS day",
        "smallint(dayofweek(full_date) - 1) AS day_of_week",
        "date_format(full_date, 'EEEE') AS day_name",
        "smallint(weekofyear(full_date)) AS week_of_year",
        "dayofweek(full_date) IN (1, 7) AS is_weekend",
        "is_us_holiday",
        "is_us_trading_day",
        "smallint(year(full_date)) AS fiscal_year",
    )


def with_sessions(calendar: DataFrame) -> DataFrame:
    """Add the previous and next trading days and the running `session_number`.

    The unpartitioned windows are safe because the input has one row per day and does not grow with data volume.
    """
    is_open = col("is_us_trading_day")
    session_date = when(is_open, col("full_date"))
    preceding_window = Window.orderBy("full_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = Window.orderBy(desc("full_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return calendar.withColumns(
        {
            "previous_trading_day": F.max(session_date).over(preceding_window),
            "next_trading_day": F.min(session_date).over(following_window),
            "session_number": (
                count(session_date).over(preceding_window) + is_open.cast("int")
            ).cast("int"),
        }
    )


def _period_struct(unit: str, first: Column, last: Column) -> Column:
    return struct(
        lit(unit).alias("unit"), first.alias("unit_start"), last.alias("unit_end")
    )


def _is_holiday(
    date_col: str,
    fixed_holidays: Iterable[str],
    weekday_holidays: Iterable[tuple[str, str]],
) -> Column:
    """Check whether `date_col` is a holiday, or the Friday or Monday on which a weekend holiday is observed."""

    def mmdd_expr(offset: int) -> str:
        return f"month({date_col} + {offset}) * 100 + day({date_col} + {offset})"

    fixed_dates = ", ".join(fixed_holidays)
    weekday_rules = [
        ("Fri", f"{mmdd_expr(1)} IN ({fixed_dates})"),
        ("Mon", f"{mmdd_expr(-1)} IN ({fixed_dates})"),
    ]
    weekday_rules += [
        (weekday, f"{mmdd_expr(0)} - {earliest} BETWEEN 0 AND 6")
        for weekday, earliest in weekday_holidays
    ]
    conditions = [
        f"{mmdd_expr(0)} IN ({fixed_dates})",
        *(f"dayname({date_col}) = '{name}' AND {rule}" for name, rule in weekday_rules),
    ]
    return expr(" OR ".join(conditions))


def _easter_sunday(year: str) -> Column:
    """Compute Western Easter: the Sunday after the paschal full moon, which Gauss's algorithm counts from March 21."""
    century = f"({year} div 100)"
    metonic_year = f"({year} % 19)"
    offset = f"(19 * {metonic_year} + 15 + {century} - {century} div 4 - (8 * {century} + 13) div 25) % 30"
    correction = f"({offset} + {metonic_year} div 11) div 29"
    return expr(
        f"next_day(make_date({year}, 3, 21) + int({offset} - {correction}), 'Sunday')"
    )
