"""Read and normalize daily bars from the market-data vendor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, substring

from marketwake.functions.dates import parse_iso_date
from marketwake.sources.feeds import read_feed

# Maps vendor column names to feed column names.
VENDOR_COLUMN_MAPPING = {
    "Date": "bar_date",
    "Datetime": "bar_datetime",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Adj Close": "adj_close",
    "Volume": "volume",
    "Dividends": "dividends",
    "Stock Splits": "stock_splits",
}


def normalize_bars(raw_df: DataFrame) -> DataFrame:
    """Rename the vendor columns and add the bar's date as `date_text` and as `trade_date` (null if invalid).

    The date is extracted as a substring to stay in exchange time. Converting to UTC would shift evening bars to the
    next day.
    """
    bars_df = raw_df.withColumnsRenamed(VENDOR_COLUMN_MAPPING)
    date_cols = [
        col(name).cast("string")
        for name in ("bar_date", "bar_datetime")
        if name in bars_df.columns
    ]
    with_date_df = bars_df.withColumn(
        "date_text", substring(coalesce(*date_cols), 1, 10)
    )
    return with_date_df.withColumn("trade_date", parse_iso_date(col("date_text")))


def read_bars(spark: SparkSession, input_dir: str) -> DataFrame:
    return normalize_bars(read_feed(spark, input_dir, "price_bars"))
