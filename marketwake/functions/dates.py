"""Date expressions that do not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    concat,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    expr,
    lit,
    lpad,
    make_date,
    month,
    pmod,
    regexp_replace,
    sequence,
    timestamp_seconds,
    transform,
    trunc,
    unix_date,
    unix_micros,
    weekday,
    when,
    year,
)

MICROS_PER_DAY = 86_400_000_000


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if invalid. A plain cast would also accept '2025-1-3'."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_iso_or_compact_date(text: Column) -> Column:
    """Parse a date like `parse_iso_date`, but also accept yyyyMMdd."""
    return parse_iso_date(regexp_replace(text, r"\A(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3"))


def date_key(date_col: str) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return expr(f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})")


def date_from_key(key: Column) -> Column:
    return make_date(
        (key / 10_000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def month_label(date_col: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return concat(
        lpad(year(date_col).cast("string"), 4, "0"), lit("-"), two_digit_month(date_col)
    )


def two_digit_month(date_col: Column | str) -> Column:
    return lpad(month(date_col).cast("string"), 2, "0")


def week_start(date_col: Column | str) -> Column:
    return date_sub(date_col, weekday(date_col))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return _micros_to_date(unix_micros(timestamp))


def ceil_to_utc_date(timestamp: Column | str) -> Column:
    """Return the earliest date whose 00:00 UTC is at or after `timestamp`."""
    return _micros_to_date(unix_micros(timestamp) + (MICROS_PER_DAY - 1))


def utc_timestamp(date_col: Column | str, hour: int = 0) -> Column:
    return timestamp_seconds(unix_date(date_col).cast("long") * 86_400 + hour * 3_600)


def date_sequence(start: Column, end: Column, step: int = 1) -> Column:
    """Return an array of dates from `start` to `end`, `step` days apart, or null if `start` > `end`."""
    offsets = sequence(lit(0), datediff(end, start), lit(step))
    return when(
        start <= end, transform(offsets, lambda offset: date_add(start, offset))
    )


def month_sequence(start: Column, end: Column) -> Column:
    """Return an array with the first day of each month from `start` to `end`, or null if `start` > `end`."""
    month_diff = (year(end) - year(start)) * 12 + month(end) - month(start)
    offsets = sequence(lit(0), month_diff)
    return when(
        start <= end,
        transform(offsets, lambda offset: add_months(trunc(start, "month"), offset)),
    )


def _micros_to_date(micros: Column) -> Column:
    epoch_days = call_function(
        "div", micros - pmod(micros, lit(MICROS_PER_DAY)), lit(MICROS_PER_DAY)
    )
    return date_from_unix_date(epoch_days.cast("int"))
