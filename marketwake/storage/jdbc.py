"""JDBC reads and upserts for a relational warehouse that supports standard MERGE, such as PostgreSQL 15."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession


class JdbcWarehouse:
    """JDBC warehouse client. Table and column names are not escaped: take them from code or config, never from data."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self._spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._connections = connections

    def read(self, table: str, partition_col: str) -> DataFrame:
        """Read a table over parallel connections, range-partitioned on the integer column `partition_col`."""
        bounds_query = f"(SELECT min({partition_col}) AS lowest, max({partition_col}) AS highest FROM {table}) extent"
        min_key, max_key = self._spark.read.jdbc(
            self._url, bounds_query, properties=self._properties
        ).first()
        df = self._spark.read.option("fetchsize", 10_000).jdbc(
            self._url,
            table,
            partition_col,
            min_key or 0,
            max_key or 0,
            self._connections,
            properties=self._properties,
        )
        return df.toDF(*(name.lower() for name in df.columns))

    def upsert(
        self,
        df: DataFrame,
        table: str,
        keys: Sequence[str],
        preserve: Sequence[str] = (),
    ) -> None:
        """Atomically insert new rows and update existing ones, leaving their `preserve` columns unchanged.

        Executors write to a staging table, then a single MERGE applies it, subject to the target table's constraints.
        """
        columns = ", ".join(df.columns)
        merge_condition = " AND ".join(f"t.{key} = s.{key}" for key in keys)
        updates = ", ".join(
            f"{name} = s.{name}"
            for name in df.columns
            if name not in {*keys, *preserve}
        )
        matched_clause = f"WHEN MATCHED THEN UPDATE SET {updates}" if updates else ""
        values = ", ".join(f"s.{name}" for name in df.columns)
        with (
            closing(self._connect(table)) as connection,
            closing(connection.createStatement()) as statement,
            _staging_table(statement, table, columns) as raw_table,
            _staging_table(statement, table, columns) as deduped_table,
        ):
            writer = df.write.option("numPartitions", self._connections).option(
                "batchsize", 10_000
            )
            writer.jdbc(self._url, raw_table, "append", self._properties)
            # Deduplicate first: a task that is retried after committing writes its rows twice.
            statement.execute(
                f"INSERT INTO {deduped_table} SELECT DISTINCT {columns} FROM {raw_table}"
            )
            statement.execute(
                f"MERGE INTO {table} t USING {deduped_table} s ON {merge_condition} {matched_clause} "
                f"WHEN NOT MATCHED THEN INSERT ({columns}) VALUES ({values})"
            )

    def insert_if_absent(self, df: DataFrame, table: str, keys: Sequence[str]) -> None:
        self.upsert(df, table, keys, preserve=df.columns)

    def _connect(self, table: str) -> Any:
        # Resolving the table fails fast if it is missing and makes Spark load the JDBC driver.
        self._spark.read.jdbc(self._url, table, properties=self._properties)
        java = self._spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._properties)
        return java.sql.DriverManager.getConnection(self._url, properties)


@contextmanager
def _staging_table(statement: Any, target: str, columns: str) -> Iterator[str]:
    name = f"{target}_stage_{uuid.uuid4().hex[:12]}"
    statement.execute(
        f"CREATE TABLE {name} AS SELECT {columns} FROM {target} WITH NO DATA"
    )
    try:
        yield name
    finally:
        statement.execute(f"DROP TABLE {name}")
