"""Helpers for reading feeds as streams and running streaming queries that write to the lake."""

import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marketwake.operators.quality import QualityError
from marketwake.sources.feeds import feed_path, read_feed
from marketwake.storage.journal import get_file_version
from marketwake.storage.lake import Lake

BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
BYTES_PER_TASK = 1 << 20

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed_stream(
    lake: Lake, input_dir: str, feed_name: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Stream a feed's columns, splitting the backlog into micro-batches so that an interruption loses little work.

    A directory is streamed in place. Spark cannot stream a single file, so its rows are staged in the lake as
    multiple files. If the source file is later rewritten, its new rows are staged too.
    """
    backlog_df = read_feed(lake.spark, input_dir, feed_name).selectExpr(*columns)
    source_path = feed_path(input_dir, feed_name)
    if version := get_file_version(lake.spark, source_path):
        source_path = _stage_new_rows(lake, feed_name, backlog_df, version)
        backlog_df = lake.spark.read.schema(backlog_df.schema).parquet(source_path)
    files_per_batch = min(
        max(math.ceil(len(backlog_df.inputFiles()) / BACKLOG_BATCHES), 1),
        MAX_FILES_PER_BATCH,
    )
    return (
        lake.spark.readStream.schema(backlog_df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_path)
    )


def run_stream(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    large_state: bool = False,
) -> None:
    """Pass the new or updated rows of each available micro-batch to `process_batch`, which must be idempotent.

    Set `large_state` if the number of state keys grows with the input, to keep the state off-heap in RocksDB.
    """
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{lake.root}/checkpoints/{name}")
        .trigger(availableNow=True)
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
    )
    with _apply_default_settings(
        lake.spark, ROCKSDB_STATE_SETTINGS if large_state else {}
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` the user has not set. A streaming query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _stage_new_rows(
    lake: Lake, feed_name: str, df: DataFrame, version: dict[str, int]
) -> str:
    """Stage new rows and return the staging path. Diffing against the staged files makes a partial run safe to retry."""
    staging_prefix = f"landing/{feed_name}/{'-'.join(df.columns)}"
    last_report = lake.last_report(staging_prefix)
    folder = (
        last_report["folder"] if last_report else f"{staging_prefix}/{uuid.uuid4().hex}"
    )
    path = f"{lake.root}/{folder}"
    if last_report and version.items() <= last_report.items():
        return path
    if last_report:
        staged_df = lake.spark.read.schema(df.schema).parquet(path)
        if not staged_df.exceptAll(df).isEmpty():
            raise QualityError(
                f"{feed_name} has lost or changed rows that were streamed already; start a new lake"
            )
        df = df.exceptAll(staged_df)
    num_tasks = min(
        math.ceil(version["size"] / BYTES_PER_TASK),
        lake.spark.sparkContext.defaultParallelism,
    )
    records_per_file = math.ceil(df.count() / (BACKLOG_BATCHES * num_tasks))
    df.write.option("maxRecordsPerFile", records_per_file).parquet(path, mode="append")
    lake.report(staging_prefix, folder=folder, **version)
    return path
