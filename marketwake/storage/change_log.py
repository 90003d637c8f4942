"""A merge-on-read keyed table for updates spread across all partitions, which would otherwise force a full rewrite."""

import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from marketwake.operators.ranking import last_per_key
from marketwake.storage.journal import Journal


class ChangeLog:
    """Stores changes as segments; reads return the row with the highest `version` per key. Appends are idempotent.

    Compaction is size-tiered: only segments of similar size are merged. This keeps the segment count logarithmic
    and avoids rewriting large, older segments for a small change.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        version: str,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = keys
        self._version = version
        self._journal = Journal(spark, f"{path}/_published")

    def segments(self) -> list[dict[str, Any]]:
        """Return the `name` and row count (`rows`) of each committed segment, oldest first."""
        return (self._journal.latest() or {}).get("segments", [])

    def read(self) -> DataFrame:
        return self._newest_rows(self.segments())

    def append(self, changes_df: DataFrame) -> None:
        """Append `changes_df`, which must have at most one row per key."""
        last_commit = self._journal.latest()
        old_segments, new_segments = (
            list(last_commit["segments"]) if last_commit else []
        ), [self._write(changes_df)]
        while old_segments and old_segments[-1]["rows"] <= 2 * sum(
            segment["rows"] for segment in new_segments
        ):
            new_segments.append(old_segments.pop())
        if len(new_segments) > 1:
            new_segments = [self._write(self._newest_rows(new_segments))]
        self._journal.append(
            {"segments": old_segments + new_segments}, after=last_commit
        )

    def _write(self, df: DataFrame) -> dict[str, Any]:
        name = f"segment-{uuid.uuid4().hex}"
        df.write.parquet(f"{self._path}/{name}")
        return {"name": name, "rows": self._load([name]).count()}

    def _newest_rows(self, segments: Sequence[dict[str, Any]]) -> DataFrame:
        df = self._load([segment["name"] for segment in segments])
        return (
            last_per_key(df, self._keys, [self._version]) if len(segments) > 1 else df
        )

    def _load(self, segment_names: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self._path}/{name}" for name in segment_names)
        )
