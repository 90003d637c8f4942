"""Schemas and constraints for the bronze, silver, gold and warehouse tables."""

from dataclasses import replace

from marketwake import config
from marketwake.operators.quality import Constraints

BRONZE_PRICES = """
    symbol string, ingest_date date, fetch_id bigint,
    meta struct<symbol string, ingest_date date, start_date date, source string, row_count bigint>,
    rows array<struct<date string, open double, high double, low double, close double, adj_close double,
                      volume bigint, dividends double, stock_splits double>>"""

# `records` holds the response's data array as a JSON string.
BRONZE_OIL = "desk string, ingest_date date, response_id bigint, fetched_micros bigint, records string"

BRONZE_EVENTS = """
    desk string, event_date date, reply_id bigint, fetched_micros bigint, event_count bigint,
    events array<struct<event_pos int, event_date string, event_category string, event_summary string,
                        severity tinyint, date_confidence string, actors array<string>, location string,
                        description string, source_hint string, url_hash string, ingest_period string,
                        other_fields map<string, string>>>"""

# ingest_date and fetch_id identify the bar's source snapshot. Its log return may come from a different snapshot.
SILVER_PRICES = """
    symbol string, trade_date date, open decimal(18,6), high decimal(18,6), low decimal(18,6), close decimal(18,6),
    adj_close decimal(18,6), volume bigint, dividend_amount decimal(18,6), split_coefficient decimal(18,6),
    log_return decimal(18,8), ingest_date date, fetch_id bigint, return_ingest_date date, return_fetch_id bigint,
    ingest_timestamp timestamp, source string"""

SILVER_EVENTS = """
    desk string, file_date date, event_pos int, year int, month string, event_date date, event_category string,
    event_summary string, severity tinyint, date_confidence string, actors string, location string,
    description string, source_hint string, url_hash string, ingest_period string"""

PRICE_FACT = """
    price_sk bigint, ticker_sk bigint, date_sk int, trade_date date, open decimal(18,6), high decimal(18,6),
    low decimal(18,6), close decimal(18,6), adj_close decimal(18,6), volume bigint, log_return decimal(18,8),
    ingest_date date, ingest_timestamp timestamp, source string"""

CONFLICT_DAILY = """
    event_date date, event_count bigint, max_severity tinyint, avg_severity decimal(5,2), has_conflict boolean,
    top_event_summary string, top_event_category string, category_sk tinyint, severity_sk tinyint,
    sanctions_count bigint, military_count bigint, security_count bigint, nuclear_count bigint,
    diplomatic_count bigint, sanctions_max_sev tinyint, military_max_sev tinyint, security_max_sev tinyint,
    nuclear_max_sev tinyint, diplomatic_max_sev tinyint, hormuz_flag boolean, approximate_count bigint"""

CONFLICT_FACT = f"date_sk int, {CONFLICT_DAILY}, ingest_timestamp timestamp"

EVENT_FACT = """
    event_sk bigint, date_sk int, event_date date, event_summary string, event_category string, category_sk tinyint,
    severity tinyint, date_confidence string, location string, report_count bigint, desk_count bigint"""

# The columns after `price` are lineage columns that identify the source record.
OIL_FACT = """
    date_sk int, oil_type string, price decimal(18,6), desk string, fetched_at timestamp, response_id bigint,
    record_pos int"""

BRENT_PRICES = "price_date date, price decimal(18,6), response_id bigint"

DIM_DATE = """
    date_sk int, full_date date, year smallint, quarter smallint, month smallint, month_name string, day smallint,
    day_of_week smallint, day_name string, week_of_year smallint, is_weekend boolean, is_us_holiday boolean,
    is_us_trading_day boolean, fiscal_year smallint"""

DIM_TICKER = """
    ticker_sk bigint, ticker string, company_name string, sector string, subsector string, country string,
    exchange string, is_benchmark boolean, valid_from timestamp, valid_to timestamp"""

# `day` is the date the rejected record belongs to; `record` is the record serialized as JSON.
QUARANTINE = "day date, reason string, record string"

PRICE_FACT_CONSTRAINTS = Constraints(
    # The two checks tie price_sk to (ticker_sk, trade_date), so one shuffle validates uniqueness of both keys.
    unique=[["price_sk"]],
    required=[
        "price_sk",
        "ticker_sk",
        "date_sk",
        "trade_date",
        "ingest_timestamp",
        "source",
    ],
    checks=[
        "price_sk = try_add(try_multiply(ticker_sk, 1000000000), date_sk)",
        "date_sk = year(trade_date) * 10000 + month(trade_date) * 100 + day(trade_date)",
    ],
    defaults={"source": config.PRICE_SOURCE},
)

CONFLICT_DAILY_CONSTRAINTS = Constraints(
    unique=[["event_date"]],
    required=[
        "event_date",
        "event_count",
        "max_severity",
        "has_conflict",
        "hormuz_flag",
    ],
)

EVENT_FACT_CONSTRAINTS = Constraints(
    unique=[["event_sk"], ["event_date", "event_summary"]],
    required=["event_sk", "date_sk", "event_date", "event_summary"],
)

OIL_FACT_CONSTRAINTS = Constraints(
    unique=[["date_sk", "oil_type"]], required=["date_sk", "oil_type"]
)

DIM_DATE_CONSTRAINTS = Constraints(
    unique=[["date_sk"], ["full_date"]],
    required=[column.split()[0] for column in DIM_DATE.split(",")],
    checks=[
        "quarter BETWEEN 1 AND 4",
        "month BETWEEN 1 AND 12",
        "day BETWEEN 1 AND 31",
        "day_of_week BETWEEN 0 AND 6",
        "week_of_year BETWEEN 1 AND 53",
    ],
)

DIM_TICKER_CONSTRAINTS = Constraints(
    unique=[["ticker_sk"]],
    required=["ticker_sk", "ticker", "is_benchmark", "valid_from"],
    defaults={"is_benchmark": False},
)

# Duplicate versions in the manually maintained ticker list are only reported, but fact builds require unique versions.
TICKER_VERSION_KEY = ["ticker", "valid_from"]
VERSIONED_TICKER_CONSTRAINTS = replace(
    DIM_TICKER_CONSTRAINTS, unique=[["ticker_sk"], TICKER_VERSION_KEY]
)
