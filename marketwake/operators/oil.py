"""Build oil price series by deduplicating records from overlapping API responses."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, create_map, desc, expr, lag, lit

from marketwake import config
from marketwake.functions.numbers import log_ratio
from marketwake.operators.ranking import last_per_key, top_n_per_group
from marketwake.periods import CALENDAR, DateRange

OBSERVATION_KEY = ["product", "price_date"]


def get_publication_order() -> list[Column]:
    """Return sort keys that put a day's effective record last: the first record of the latest response."""
    return [col("fetched_at"), col("response_id"), -col("record_pos")]


def filter_series(
    records: DataFrame, products: Iterable[str], date_range: DateRange | None = None
) -> DataFrame:
    """Filter to records for `products` with a non-null `price_date`, optionally within `date_range`."""
    date_filter = (
        col("price_date").isNotNull()
        if date_range is None
        else date_range.covers("price_date")
    )
    return records.filter(col("product").isin(*products) & date_filter)


def get_latest_prices(
    records: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the latest published price for each product and day, even if null, with its record's `extra_columns`."""
    valid_records = records.dropna(subset=OBSERVATION_KEY).drop("period")
    return last_per_key(valid_records, OBSERVATION_KEY, get_publication_order()).select(
        *OBSERVATION_KEY, "price", *extra_columns
    )


def get_crude_prices(
    records: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return Brent and WTI prices within the calendar range, keyed by `price_date` and `oil_type`."""
    oil_type_map = create_map(
        *(lit(text) for pair in config.OIL_TYPES.items() for text in pair)
    )
    prices = get_latest_prices(
        filter_series(records, config.OIL_TYPES, CALENDAR), extra_columns
    )
    return prices.select(
        "price_date",
        oil_type_map[col("product")].alias("oil_type"),
        "price",
        *extra_columns,
    )


def get_latest_observations(prices: DataFrame, limit: int = 100) -> DataFrame:
    """Return the latest `limit` daily observations for each product, with their rank in `recency`."""
    return top_n_per_group(prices, ["product"], [desc("price_date")], limit, "recency")


def get_latest_brent_records(records: DataFrame, limit: int = 100) -> DataFrame:
    """Return the latest `limit` Brent records from each response."""
    brent = filter_series(records, [config.BRENT_PRODUCT])
    return top_n_per_group(
        brent, ["response_id"], [desc("price_date"), "record_pos"], limit, "recency"
    )


def pivot_by_oil_type(
    oil: DataFrame, measures: Sequence[str] = ("price",)
) -> DataFrame:
    """Pivot to one row per `trade_date` with `brent_<measure>` and `wti_<measure>` columns, so one join adds both."""
    columns = [
        expr(
            f"max(if(oil_type = '{oil_type}', {measure}, NULL)) AS {oil_type.lower()}_{measure}"
        )
        for oil_type in config.OIL_TYPES.values()
        for measure in measures
    ]
    return oil.groupBy(col("price_date").alias("trade_date")).agg(*columns)


def compute_brent_log_returns(oil: DataFrame) -> DataFrame:
    """Compute the unrounded Brent log return for each `trade_date`, skipping days without a positive price."""
    previous_price = lag("price").over(
        Window.partitionBy("oil_type").orderBy("price_date")
    )
    brent = oil.filter("oil_type = 'Brent' AND price > 0").withColumn(
        "previous", previous_price
    )
    return brent.select("price_date", log_ratio("price", "previous")).toDF(
        "trade_date", "brent_return"
    )
