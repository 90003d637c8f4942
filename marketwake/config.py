"""Warehouse constants and default settings."""

from datetime import UTC, date, datetime, time

# Default business date for jobs. The CLI always passes an explicit date instead.
DEFAULT_TODAY = date(2026, 7, 6)

# Range of the date dimension and the expected bounds on its trading day count.
CALENDAR_START = date(2025, 1, 1)
CALENDAR_END = date(2030, 12, 31)
TRADING_DAY_BOUNDS = (1500, 1525)

# Backfills begin at the calendar start. The event feed starts earlier, and the gold layer retains those dates too.
BACKFILL_START = CALENDAR_START
EVENT_FEED_START = date(2024, 12, 16)

# Lookback windows for incremental runs, in days.
PRICE_LOOKBACK_DAYS = 7
EVENT_INGEST_LOOKBACK_DAYS = 7
EVENT_REFRESH_LOOKBACK_DAYS = 14

# UTC hours at which the scheduled jobs start.
EVENT_REFRESH_HOUR = 8
EVENT_LOAD_HOUR = 10
PRICE_RUN_HOUR = 12
ADMISSION_HOUR = 18

PRICE_SOURCE = "yfinance"
MARKET_BENCHMARK = "ZMKT"

# Maps spot-price API product codes to the names used in the marts.
OIL_TYPES = {"EPCBRENT": "Brent", "EPCWTI": "WTI"}
BRENT_PRODUCT = "EPCBRENT"

# Event categories in surrogate key order, starting at category_sk 1.
EVENT_CATEGORIES = (
    "military_conflict",
    "sanctions",
    "security_incidents",
    "nuclear_diplomacy",
    "diplomatic_shifts",
)

# Severity ranges from ROUTINE to EXTREME. A day is severe if any of its events is rated SEVERE or higher.
ROUTINE = 1
SEVERE = 3
EXTREME = 5

# Keywords that identify events at a shipping chokepoint.
CHOKEPOINT_KEYWORDS = ("hormuz", "strait", "persian gulf", "red sea")


def run_time(day: date, hour: int) -> datetime:
    """Return the start time of a job scheduled for `hour` UTC on `day`."""
    return datetime.combine(day, time(hour), UTC)
