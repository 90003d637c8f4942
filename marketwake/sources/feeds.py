"""Schemas and readers for the raw input tables at `<input_dir>/<name>.parquet`, each a file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from marketwake import schemas

FEED_SCHEMAS = {
    "price_bars": """
        fetch_id bigint, row_pos int, symbol string, ingest_date date, start_date date, bar_date string,
        bar_datetime string, open double, high double, low double, close double, adj_close double, volume bigint,
        dividends double, stock_splits double""",
    "price_files": "file_id bigint, symbol string, ingest_date date, body string",
    "oil_responses": "response_id bigint, desk string, fetched_at timestamp, http_status int, body string",
    "event_replies": """
        reply_id bigint, desk string, period_start date, period_end date, fetched_at timestamp, http_status int,
        body string""",
    "event_files": "file_id bigint, desk string, file_date date, written_at timestamp, body string",
    "news_events": """
        event_id bigint, desk string, file_date date, landed_at timestamp, event_date string, event_category string,
        event_summary string, severity tinyint, date_confidence string, actors array<string>, location string,
        description string, source_hint string""",
    "dim_ticker": schemas.DIM_TICKER,
    "ticker_listings": f"line_id bigint, {schemas.DIM_TICKER}",
    "ticker_changes": """
        change_id bigint, ticker string, change_kind string, changed_at timestamp, received_at timestamp,
        successor string, company_name string, sector string, subsector string, country string, exchange string,
        is_benchmark boolean""",
    "run_requests": """
        request_id bigint, stage string, run_date date, backfill boolean, start_date date, end_date date,
        tickers array<string>, trade_dates array<date>, trade_date date""",
    "market_closures": "closure_date date, reason string",
}


def feed_path(input_dir: str, name: str) -> str:
    return f"{input_dir}/{name}.parquet"


def read_feed(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(feed_path(input_dir, name))


def read_documents(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a feed of JSON bodies for parsing.

    Parsing costs far more than the compressed size suggests, so a feed with fewer files than cores is repartitioned.
    """
    df = read_feed(spark, input_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return df.repartition(parallelism) if len(df.inputFiles()) < parallelism else df
