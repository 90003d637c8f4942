"""Atomic updates of date-partitioned Parquet or JSON tables using the write-audit-publish pattern.

Overwriting partitions in place is not atomic, loses existing rows if a merge fails during commit, and cannot empty a
partition. Instead, Spark writes the changed partitions to a new directory, and a small journal record then maps each
partition to its directory. Until that record is committed, readers see the previous version of the table.

Small changes can skip the partition rewrite. They are stored as amendments (merge-on-read delta files), which take
precedence over the base rows at read time.
"""

import uuid
from collections.abc import Callable, Collection, Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, concat, concat_ws, lit, year
from pyspark.sql.types import StructType

from marketwake.functions.dates import two_digit_month
from marketwake.operators.merge import upsert
from marketwake.operators.quality import conform_to_schema, union_all
from marketwake.operators.ranking import in_order
from marketwake.operators.sizing import MAX_BROADCAST_KEYS, group_parts_into_scans
from marketwake.periods import Days
from marketwake.storage.journal import Journal, glob
from marketwake.workspace import cached

Grain = Literal["year", "month", "day"]
MergeFn = Callable[[DataFrame, DataFrame], DataFrame]
AuditFn = Callable[[DataFrame], None]

COMPRESSION = {"parquet": "zstd", "json": "gzip"}

# Rewrite a partition once its amendments would exceed this fraction of its rows.
MAX_AMENDED_SHARE = 0.1


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, keys and file layout. The keys must uniquely determine `date_column`."""

    schema: str
    keys: tuple[str, ...]
    date_column: str | None = None
    grain: Grain = "month"
    order_by: tuple[str, ...] = ()
    file_format: str = "parquet"


class Table:
    """A stored table that supports a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.path = path
        self.layout = layout

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.layout.schema)

    @cached_property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.path}/_published")

    def exists(self) -> bool:
        return self._journal.latest() is not None

    def partitions(self) -> dict[str, str]:
        """Map each partition, in ascending order, to its data directory, excluding amendments."""
        return {
            name: self._folder(write_id, name)
            for name, write_id in sorted(
                _get_partition_writes(self._journal.latest()).items()
            )
        }

    def folders(self) -> list[str]:
        """Return every directory that contains published rows, including amendments."""
        version = self._journal.latest()
        active_writes = [
            *_get_partition_writes(version).items(),
            *_get_partition_amendments(version).items(),
        ]
        return sorted(self._folder(write_id, name) for name, write_id in active_writes)

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the published rows, optionally filtered to `days`. Missing days or a missing table yield no rows."""
        version = self._journal.latest()
        if days is None:
            return self._load(version, _get_partition_writes(version))
        return self._load(version, self._partitions_of_days(version, days)).filter(
            days.covers(self.layout.date_column)
        )

    def read_in_small_tasks(self) -> DataFrame:
        """Read a whole partitioned table in small tasks, for jobs that sort rows within the scan stage.

        Spark packs a scan's files into tasks by compressed size, which can put millions of rows in one task.
        To avoid that, partitions are grouped by row count into separate scans of a few partitions each.
        """
        version = self._journal.latest()
        writes = _get_partition_writes(version)
        row_counts = self._rows_by_partition(version, self._files(writes, writes))
        scans = group_parts_into_scans(
            self.spark, {name: row_counts.get(name, 0) for name in sorted(writes)}
        )
        return union_all(
            [self._load(version, partition_names) for partition_names in scans]
        )

    def overwrite(self, df: DataFrame, audit: AuditFn | None = None) -> DataFrame:
        """Overwrite the table. Like every write, this returns the written rows, and `audit` can raise to abort it."""
        version = self._journal.latest()
        return self._publish(version, df, _get_partition_writes(version), audit)

    def replace_days(
        self, df: DataFrame, days: Days, audit: AuditFn | None = None
    ) -> DataFrame:
        """Overwrite `days` with the matching rows of `df`. Days with no rows in `df` are left empty."""
        version = self._journal.latest()
        affected_partitions = self._partitions_of_days(version, days)
        date_filter = days.covers(self.layout.date_column)
        retained_df = self._load(version, affected_partitions).filter(~date_filter)
        return self._publish(
            version,
            retained_df.unionByName(
                conform_to_schema(df, self.schema).filter(date_filter)
            ),
            affected_partitions,
            audit,
        )

    def merge(
        self,
        source_df: DataFrame,
        merge_fn: MergeFn | None = None,
        audit: AuditFn | None = None,
        cache: bool = True,
        *,
        amend: bool = False,
        arranged: bool = False,
    ) -> DataFrame:
        """Rewrite the partitions affected by `source_df` as `merge_fn(target_df, source_df)`, by default an upsert.

        `source_df` is evaluated several times. Disable `cache` if it is read directly from files.

        With `amend`, partitions with few changes get amendments instead of a rewrite. `merge_fn` must then process
        each key independently and never delete one. Set `arranged` if each task of `source_df` already holds only a
        few table partitions, so that the initial load can skip the shuffle.
        """
        merge_fn = merge_fn or self._upsert
        version = self._journal.latest()
        if not _get_partition_writes(version):
            return self._publish(
                version,
                merge_fn(self._load(version, ()), source_df),
                (),
                audit,
                arranged=arranged,
            )
        with cached(source_df) if cache else nullcontext():
            change_counts = (
                self._rows_by_partition(version, source_df)
                if self.layout.date_column
                else {"": 0}
            )
            if (
                amend
                and self.layout.date_column
                and (
                    partitions_to_amend := self._barely_changed(version, change_counts)
                )
            ):
                return self._amend(
                    version,
                    source_df,
                    merge_fn,
                    partitions_to_amend,
                    change_counts.keys() - partitions_to_amend,
                    audit,
                )
            return self._publish(
                version,
                merge_fn(self._load(version, change_counts), source_df),
                change_counts,
                audit,
            )

    def _barely_changed(
        self, version: dict[str, Any], change_counts: Mapping[str, int]
    ) -> set[str]:
        """Select the partitions to amend. Readers broadcast all amendment keys, so the total is also capped."""
        amendments = _get_partition_amendments(version)
        base_counts = self._rows_by_partition(
            version, self._files(_get_partition_writes(version), change_counts)
        )
        amendment_counts = (
            self._rows_by_partition(version, self._files(amendments, amendments))
            if amendments
            else {}
        )
        selected = set()
        remaining_capacity = MAX_BROADCAST_KEYS - sum(amendment_counts.values())
        for row_count, name in sorted(
            (row_count, name) for name, row_count in change_counts.items()
        ):
            if row_count <= remaining_capacity and row_count + amendment_counts.get(
                name, 0
            ) <= MAX_AMENDED_SHARE * base_counts.get(name, 0):
                selected.add(name)
                remaining_capacity -= row_count
        return selected

    def _amend(
        self,
        version: dict[str, Any],
        source_df: DataFrame,
        merge_fn: MergeFn,
        partitions_to_amend: Collection[str],
        partitions_to_rewrite: Collection[str],
        audit: AuditFn | None,
    ) -> DataFrame:
        keys = list(self.layout.keys)
        is_amended = self._partition_name(version).isin(sorted(partitions_to_amend))
        updates_df = source_df.filter(is_amended)
        # An upsert replaces whole rows, so only custom merge functions need to look up the existing ones.
        if merge_fn != self._upsert:
            updates_df = merge_fn(
                self._load(version, partitions_to_amend).join(
                    broadcast(updates_df.select(keys)), keys, "left_semi"
                ),
                updates_df,
            )
        amendments_df = self._upsert(
            self._files(_get_partition_amendments(version), partitions_to_amend),
            updates_df,
        )
        rewritten_df = merge_fn(
            self._load(version, partitions_to_rewrite), source_df.filter(~is_amended)
        )
        return self._publish(
            version, rewritten_df, partitions_to_rewrite, audit, amendments_df
        )

    def _upsert(self, target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        return upsert(
            target_df, conform_to_schema(source_df, self.schema), self.layout.keys
        )

    def _publish(
        self,
        version: dict[str, Any] | None,
        df: DataFrame,
        replaced_partitions: Collection[str],
        audit: AuditFn | None,
        amendments_df: DataFrame | None = None,
        arranged: bool = False,
    ) -> DataFrame:
        grain = self._grain(version)
        new_writes = self._write(df, grain, arranged)
        amendment_writes = (
            {} if amendments_df is None else self._write(amendments_df, grain)
        )

        def get_retained_writes(writes: Mapping[str, str]) -> dict[str, str]:
            return {
                name: write_id
                for name, write_id in writes.items()
                if name not in replaced_partitions and name not in new_writes
            }

        record = {
            "grain": grain,
            "partitions": get_retained_writes(_get_partition_writes(version))
            | new_writes,
            "amendments": get_retained_writes(_get_partition_amendments(version))
            | amendment_writes,
        }
        written_df = self._load(record, new_writes | amendment_writes)
        if audit:
            audit(written_df)
        self._journal.append(record, after=version)
        return written_df

    def _write(
        self, df: DataFrame, grain: Grain, arranged: bool = False
    ) -> dict[str, str]:
        """Write `df` to a new directory and return a mapping from each written partition to the write ID."""
        df = conform_to_schema(df, self.schema)
        write_id = f"w{uuid.uuid4().hex}"
        partition_columns = self._folder_columns(grain)
        sort_columns = self.layout.order_by or self.layout.keys
        if partition_columns:
            df = df.withColumns(partition_columns)
            # Rebalancing coalesces small partitions into a few files and splits large ones across tasks.
            df = (
                df if arranged else df.hint("rebalance", *partition_columns)
            ).sortWithinPartitions(*partition_columns, *sort_columns)
        else:
            df = in_order(df, *sort_columns)
        writer = df.write.format(self.layout.file_format).option(
            "compression", COMPRESSION[self.layout.file_format]
        )
        writer.partitionBy(*partition_columns).save(self._folder(write_id, ""))
        if not partition_columns:
            return {"": write_id}
        partition_paths = glob(
            self.spark,
            self._folder(write_id, "/".join(f"{name}=*" for name in partition_columns)),
        )
        return {
            "/".join(path.split("/")[-len(partition_columns) :]): write_id
            for path in partition_paths
        }

    def _load(
        self, version: dict[str, Any] | None, partition_names: Collection[str]
    ) -> DataFrame:
        base_df = self._files(_get_partition_writes(version), partition_names)
        if _get_partition_amendments(version).keys().isdisjoint(partition_names):
            return base_df
        keys = list(self.layout.keys)
        amendments_df = self._files(_get_partition_amendments(version), partition_names)
        return amendments_df.unionByName(
            base_df.join(broadcast(amendments_df.select(keys)), keys, "left_anti")
        )

    def _files(
        self, writes: Mapping[str, str], partition_names: Collection[str]
    ) -> DataFrame:
        paths = [
            self._folder(write_id, name)
            for name, write_id in writes.items()
            if name in partition_names
        ]
        if not paths:
            return self.spark.sql(
                f"SELECT it.* FROM (SELECT CAST(NULL AS struct<{self.layout.schema}>) AS it) LIMIT 0"
            )
        reader = self.spark.read.format(self.layout.file_format).schema(
            self.layout.schema
        )
        return reader.load(paths, basePath=self.path, mode="FAILFAST").selectExpr(
            *self.schema.names
        )

    def _folder(self, write_id: str, partition: str) -> str:
        return f"{self.path}/write={write_id}/{partition}"

    def _grain(self, version: dict[str, Any] | None) -> Grain:
        """Return the partition grain, which is fixed by the table's first write."""
        return version["grain"] if version else self.layout.grain

    def _folder_columns(self, grain: Grain) -> dict[str, Column]:
        date_column = self.layout.date_column
        if not date_column:
            return {}
        if grain == "day":
            return {date_column: col(date_column)}
        return (
            {"year": year(date_column)}
            if grain == "year"
            else {"year": year(date_column), "month": two_digit_month(date_column)}
        )

    def _partition_name(self, version: dict[str, Any] | None) -> Column:
        partition_columns = self._folder_columns(self._grain(version))
        return concat_ws(
            "/",
            *(
                concat(lit(f"{name}="), column.cast("string"))
                for name, column in partition_columns.items()
            ),
        )

    def _rows_by_partition(
        self, version: dict[str, Any] | None, df: DataFrame
    ) -> dict[str, int]:
        daily_counts_df = df.groupBy(self.layout.date_column).count()
        return dict(
            daily_counts_df.groupBy(self._partition_name(version))
            .sum("count")
            .collect()
        )

    def _partitions_of_days(
        self, version: dict[str, Any] | None, days: Days
    ) -> set[str]:
        grain = self._grain(version)

        def format_partition_name(day: date) -> str:
            if grain == "day":
                return f"{self.layout.date_column}={day}"
            return (
                f"year={day.year}"
                if grain == "year"
                else f"year={day.year}/month={day.month:02d}"
            )

        return {format_partition_name(day) for day in days}


def _get_partition_writes(version: dict[str, Any] | None) -> dict[str, str]:
    """Map each partition to its write ID. An unpartitioned table has a single partition named ''."""
    return version["partitions"] if version else {}


def _get_partition_amendments(version: dict[str, Any] | None) -> dict[str, str]:
    """Map each amended partition to the write ID of its amendments."""
    return version.get("amendments", {}) if version else {}
