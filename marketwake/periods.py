"""Date ranges and date lists that define which days a run processes."""

import calendar
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from marketwake import config

Mode = Literal["routine", "backfill"]


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of dates from `first` to `last`. Empty if `first` is after `last`."""

    first: date
    last: date

    def __len__(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(offset) for offset in range(len(self)))

    def covers(self, column: str) -> Column:
        return expr(
            f"`{column}` >= DATE '{self.first}' AND `{column}` <= DATE '{self.last}'"
        )

    def whole_months(self) -> "DateRange":
        """Return the range expanded to full calendar months."""
        if not self:
            return self
        _, days_in_month = calendar.monthrange(self.last.year, self.last.month)
        return DateRange(
            self.first.replace(day=1), self.last.replace(day=days_in_month)
        )


class DateList(tuple[date, ...]):
    """A sorted, deduplicated sequence of dates."""

    def __new__(cls, days: Iterable[date | None]) -> "DateList":
        return super().__new__(cls, sorted(set(days) - {None}))

    def covers(self, column: str) -> Column:
        literals = ", ".join(f"DATE '{day}'" for day in self)
        return expr(f"`{column}` IN ({literals})" if self else "false")


Days = DateRange | DateList

CALENDAR = DateRange(config.CALENDAR_START, config.CALENDAR_END)


def collect_distinct_days(df: DataFrame, column: str) -> DateList:
    """Collect the distinct values of a date column to the driver. The result size is bounded by the calendar."""
    return DateList(row[0] for row in df.select(column).distinct().collect())


def is_backfill(mode: Mode) -> bool:
    if mode not in ("routine", "backfill"):
        raise ValueError(f"mode must be 'routine' or 'backfill', not {mode!r}")
    return mode == "backfill"


def get_trailing_days(today: date, num_days: int) -> DateRange:
    """Return the range of `num_days` days ending yesterday."""
    return DateRange(today - timedelta(num_days), today - timedelta(1))


def get_event_history_range(today: date) -> DateRange:
    """Return the range from the start of the event feed through yesterday."""
    return DateRange(config.EVENT_FEED_START, today - timedelta(1))


def resolve_event_window(
    mode: Mode,
    today: date,
    start: date | None = None,
    end: date | None = None,
    lookback_days: int = config.EVENT_REFRESH_LOOKBACK_DAYS,
) -> DateRange:
    """Return the lookback window for a routine event run, or the requested range for a backfill."""
    if is_backfill(mode):
        return DateRange(start or config.BACKFILL_START, end or today)
    return get_trailing_days(today, lookback_days)


def resolve_price_load_days(
    today: date,
    backfill: bool = False,
    trade_dates: Iterable[date] | None = None,
    trade_date: date | None = None,
) -> DateList | None:
    """Return the dates to load, by precedence: None (all) for a backfill, `trade_dates`, `trade_date`, yesterday."""
    if backfill:
        return None
    if trade_dates is not None:
        return DateList(trade_dates)
    return DateList([trade_date or today - timedelta(1)])
