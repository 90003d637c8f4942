"""The star schema as DataFrames, read from a built lake or derived from the raw feeds on the fly."""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketwake import config
from marketwake.functions.dates import date_from_key
from marketwake.functions.numbers import to_fixed_point
from marketwake.operators import calendar, conflict, marts, oil, prices
from marketwake.periods import CALENDAR, get_event_history_range
from marketwake.sources.feeds import read_feed
from marketwake.sources.oil_responses import read_oil_records
from marketwake.sources.vendor_bars import read_bars
from marketwake.storage.journal import glob
from marketwake.storage.lake import Lake
from marketwake.storage.table import Table


class Warehouse(ABC):
    """Read interface for the marts and analyses. Both implementations return the same rows."""

    @abstractmethod
    def dim_date(self) -> DataFrame: ...

    @abstractmethod
    def dim_ticker(self) -> DataFrame: ...

    @abstractmethod
    def silver_prices(self) -> DataFrame: ...

    @abstractmethod
    def gold_prices(self) -> DataFrame: ...

    @abstractmethod
    def bars(self) -> DataFrame:
        """Return the price fact table joined with the ticker dimension."""

    @abstractmethod
    def oil_prices(self) -> DataFrame:
        """Return the oil fact table by `price_date`."""

    @abstractmethod
    def conflict_days(self) -> DataFrame:
        """Return conflict metrics for every day of the event feed, including days before the calendar starts."""

    def conflict_fact(self) -> DataFrame:
        """Return the daily conflict metrics for dates that have a key in the date dimension."""
        return self.conflict_days().filter(CALENDAR.covers("event_date"))

    def panel(self, market: bool = False, brent: bool = False) -> DataFrame:
        """Return daily returns by ticker, optionally joined with the benchmark's `market_return` and `brent_return`."""
        panel_df = self.bars().selectExpr(
            "ticker",
            "trade_date",
            *(
                f"coalesce({name}, 'unknown') AS {name}"
                for name in ("sector", "subsector")
            ),
            *("is_benchmark", "open", "high", "low", "close", "volume", "log_return"),
        )
        if market:
            benchmark_df = panel_df.filter(col("ticker") == config.MARKET_BENCHMARK)
            market_returns_df = benchmark_df.select(
                "trade_date", col("log_return").alias("market_return")
            )
            panel_df = panel_df.join(
                calendar.broadcast_daily(market_returns_df), "trade_date", "left"
            )
        if brent:
            brent_returns_df = oil.compute_brent_log_returns(
                self.oil_prices()
            ).withColumn("brent_return", to_fixed_point("brent_return", 8))
            panel_df = panel_df.join(
                calendar.broadcast_daily(brent_returns_df), "trade_date", "left"
            )
        return panel_df.selectExpr("ticker", *panel_df.drop("ticker").columns)

    def returns_with_brent(self) -> DataFrame:
        """Return the panel rows where both the ticker and Brent returns are non-null."""
        return self.panel(brent=True).dropna(subset=["log_return", "brent_return"])


class StoredWarehouse(Warehouse):
    """Reads from a built lake. A missing table raises an error, since joining it as empty would give wrong results."""

    def __init__(self, lake: Lake):
        self.lake = lake

    def dim_date(self) -> DataFrame:
        return self._read(self.lake.dim_date)

    def dim_ticker(self) -> DataFrame:
        return self._read(self.lake.dim_ticker)

    def silver_prices(self) -> DataFrame:
        return self._read(self.lake.silver_prices)

    def gold_prices(self) -> DataFrame:
        return self._read(self.lake.gold_prices)

    def bars(self) -> DataFrame:
        return marts.join_ticker_dimension(
            self._read(self.lake.price_fact), self.dim_ticker()
        )

    def oil_prices(self) -> DataFrame:
        price_date = date_from_key(col("date_sk")).alias("price_date")
        return self._read(self.lake.oil_fact).select(price_date, "oil_type", "price")

    def conflict_days(self) -> DataFrame:
        return self._read(self.lake.gold_conflict)

    def conflict_fact(self) -> DataFrame:
        return self._read(self.lake.conflict_fact)

    @staticmethod
    def _read(table: Table) -> DataFrame:
        if not table.exists():
            raise FileNotFoundError(
                f"{table.path} has not been built; run rebuild_warehouse on this lake"
            )
        return table.read()


class DerivedWarehouse(Warehouse):
    """Derives tables from the raw feeds without writing anything.

    Bars stay partitioned by symbol once the silver history is built, so per-ticker operations need no further shuffle.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, today: date = config.DEFAULT_TODAY
    ):
        self.spark = spark
        self.input_dir = input_dir
        self.today = today

    def dim_date(self) -> DataFrame:
        return calendar.build_date_dimension(
            calendar.build_trading_calendar(self.spark, self._feed("market_closures"))
        )

    def dim_ticker(self) -> DataFrame:
        return self._feed("dim_ticker")

    def silver_prices(self) -> DataFrame:
        return prices.build_silver_history(read_bars(self.spark, self.input_dir))

    def gold_prices(self) -> DataFrame:
        return prices.with_price_keys(self.silver_prices(), self.dim_ticker()).dropna(
            subset="price_sk"
        )

    def bars(self) -> DataFrame:
        return (
            self.gold_prices()
            .filter(CALENDAR.covers("trade_date"))
            .withColumnRenamed("symbol", "ticker")
        )

    def oil_prices(self) -> DataFrame:
        return oil.get_crude_prices(read_oil_records(self.spark, self.input_dir))

    def conflict_days(self) -> DataFrame:
        return conflict.conflict_daily(
            self._feed("news_events"), get_event_history_range(self.today)
        )

    def _feed(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.input_dir, name)


def open_warehouse(
    spark: SparkSession, path: str, today: date = config.DEFAULT_TODAY
) -> Warehouse:
    """Return the stored warehouse if `path` is a built lake; otherwise derive one from its raw feeds as of `today`."""
    if glob(spark, f"{path}/warehouse/price_fact"):
        return StoredWarehouse(Lake(spark, path))
    return DerivedWarehouse(spark, path, today)
