"""An append-only journal of small JSON records, and path helpers, for any Hadoop-compatible file system."""

import json
import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified path, including its scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def get_file_version(spark: SparkSession, location: str) -> dict[str, int] | None:
    """Return the file's `size` in bytes and last `modified` time, or None for a directory."""
    file_system, path = _resolve_hadoop_path(spark, location)
    status = file_system.getFileStatus(path)
    return (
        None
        if status.isDirectory()
        else {"size": status.getLen(), "modified": status.getModificationTime()}
    )


class Journal:
    """A directory of sequentially numbered JSON records. Records are written atomically and are immutable."""

    def __init__(self, spark: SparkSession, folder: str):
        self._file_system, self._folder = _resolve_hadoop_path(spark, folder)
        self._seen = 0

    def latest(self) -> dict[str, Any] | None:
        """Return the latest record, with its sequence number under 'entry', or None if the journal is empty.

        Sequence numbers are contiguous, so an exponential search avoids listing an ever-growing directory.
        """
        latest_seq, step = self._seen, 1
        while step:
            if self._file_system.exists(self._path(latest_seq + step)):
                latest_seq, step = latest_seq + step, 2 * step
            else:
                step //= 2
        if not latest_seq:
            return None
        self._seen = latest_seq
        with closing(self._file_system.open(self._path(latest_seq))) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def append(self, record: dict[str, Any], after: dict[str, Any] | None) -> None:
        """Append `record` as the entry following `after`. Raise FileExistsError on a concurrent write conflict."""
        seq = after["entry"] + 1 if after else 1
        temp_path = self._folder.suffix(f"/_draft-{uuid.uuid4().hex}")
        final_path = self._path(seq)
        with closing(self._file_system.create(temp_path, False)) as stream:
            stream.write(
                json.dumps({**record, "entry": seq}, indent=1, default=str).encode()
            )
        if self._file_system.exists(final_path) or not self._file_system.rename(
            temp_path, final_path
        ):
            raise FileExistsError(
                f"another writer added {final_path.toString()}; run the job again"
            )

    def _path(self, seq: int) -> Any:
        return self._folder.suffix(f"/{seq:010d}.json")


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
