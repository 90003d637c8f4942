"""Incremental line-level deduplication across documents, using only DataFrame functions.

The hashes of all lines seen so far are stored in sorted runs, as in an LSM tree. Each batch is anti-joined against the
runs with a sort-merge join, and its previously unseen hashes are written as a new run. Once a level has enough runs,
they are compacted into one run on the next level, so a batch is joined with a logarithmic number of runs. All runs
share the same bucketing, so only the batch is shuffled for the join.
"""

import uuid
from functools import reduce
from itertools import chain, pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    inline,
    length,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from marketwake.llm.frames import document_key, with_document_key, lower_ascii
from marketwake.storage.journal import Journal, qualify_path
from marketwake.workspace import materialize, new_temp_path

MIN_LINE_LENGTH = 10
WHITESPACE = " \t\n\x0b\x0c\r"

# A 128-bit hash stored as two 64-bit halves: 64 bits alone would collide in a corpus with billions of lines.
LINE_HASH_COLUMNS = ["high", "low"]
RUN_SCHEMA = "high long, low long, doc_id long"


class LineIndex:
    """An index of the lines seen so far, persisted in `folder` so a later session can resume. Assumes a single writer.

    `buckets` is fixed by the first batch and defaults to the session's shuffle partitions. A level is compacted when
    it has `fanout` runs. Compacted runs stay on disk for replays until a retention policy removes them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        buckets: int | None = None,
        fanout: int = 3,
    ):
        if fanout < 2:
            raise ValueError("a compaction needs at least two runs")
        self._spark, self._fanout = spark, fanout
        # Qualify the path, since the catalog would resolve a relative path against its warehouse directory.
        self._folder = qualify_path(spark, folder or new_temp_path(spark, "line-index"))
        self._journal = Journal(spark, f"{self._folder}/_published")
        self._published = self._journal.latest()
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._state = self._published or {
            "buckets": buckets,
            "levels": [[]],
            "batches": {},
        }

    @property
    def levels(self) -> list[list[str]]:
        """The names of the active runs, grouped by level."""
        return self._state["levels"]

    def deduplicate(
        self, documents: DataFrame, batch_id: str, min_length: int = MIN_LINE_LENGTH
    ) -> DataFrame:
        """Deduplicate one incoming batch like `deduplicate_lines`, also dropping lines seen in earlier batches."""
        lines = materialize(hash_lines(documents, min_length))
        return _remove_duplicate_lines(documents, lines, self.admit(lines, batch_id))

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return the hashes from `hash_lines` that are not yet indexed, each with its smallest `doc_id`."""
        new_hashes = lines.groupBy(*LINE_HASH_COLUMNS).agg(
            F.min("key.doc_id").cast("long").alias("doc_id")
        )
        for run in chain.from_iterable(self.levels):
            new_hashes = new_hashes.join(
                self._bucketed(run).hint("merge"), LINE_HASH_COLUMNS, "left_anti"
            )
        return new_hashes

    def admit(self, lines: DataFrame, batch_id: str) -> DataFrame:
        """Write the `unseen` line hashes as a new run and return them.

        Idempotent per `batch_id`: replaying a batch returns its original result, so an interrupted job can be rerun.
        """
        if batch_id not in self._state["batches"]:
            run = self._write(self.unseen(lines))
            levels = [[*self.levels[0], run], *self.levels[1:]]
            self._publish(
                levels=levels, batches=self._state["batches"] | {batch_id: run}
            )
        self._compact()
        return self._plain(self._state["batches"][batch_id])

    def _compact(self) -> None:
        while full_levels := [
            level for level, runs in enumerate(self.levels) if len(runs) >= self._fanout
        ]:
            lower_levels, (runs, next_level, *higher_levels) = self.levels[
                : full_levels[0]
            ], [*self.levels[full_levels[0] :], []]
            merged_run = self._write(self._plain(*runs))
            self._publish(
                levels=[
                    *lower_levels,
                    [],
                    [*next_level, merged_run],
                    *higher_levels[:-1],
                ]
            )

    def _publish(self, **changes: Any) -> None:
        self._journal.append(self._state | changes, self._published)
        self._state = self._published = self._journal.latest()

    def _write(self, hashes: DataFrame) -> str:
        """Write `hashes` as a bucketed, sorted run and return its name.

        Spark supports bucketing only through the catalog, so a run is temporarily registered to write or open it.
        """
        run = f"line_run_{uuid.uuid4().hex}"
        buckets = self._state["buckets"]
        writer = (
            hashes.repartition(buckets, *LINE_HASH_COLUMNS)
            .write.bucketBy(buckets, *LINE_HASH_COLUMNS)
            .sortBy(*LINE_HASH_COLUMNS)
        )
        writer.saveAsTable(run, format="parquet", path=f"{self._folder}/{run}")
        self._spark.sql(f"DROP TABLE {run}")
        return run

    def _bucketed(self, run: str) -> DataFrame:
        columns = ", ".join(LINE_HASH_COLUMNS)
        location = f"{self._folder}/{run}".replace("'", r"\'")
        self._spark.sql(f"""CREATE TABLE {run} ({RUN_SCHEMA}) USING parquet
            CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {self._state["buckets"]} BUCKETS
            LOCATION '{location}'""")
        hashes = self._spark.table(run).select(*LINE_HASH_COLUMNS)
        self._spark.sql(f"DROP TABLE {run}")
        return hashes

    def _plain(self, *runs: str) -> DataFrame:
        return self._spark.read.schema(RUN_SCHEMA).parquet(
            *(f"{self._folder}/{run}" for run in runs)
        )


def deduplicate_lines(
    documents: DataFrame, min_length: int = MIN_LINE_LENGTH, batches: int = 4
) -> DataFrame:
    """Drop every line that also appears in a document with a smaller `doc_id`.

    Lines are compared after trimming whitespace and lowercasing A-Z. Lines shorter than `min_length` code points are
    always kept, as are repeats within the first document that contains a line. The table is processed through a new
    index in `batches` id ranges; the number of batches bounds the run size and does not affect the result.

    Returns each input row as the struct `document`, with the remaining `text`, `n_lines` and `n_dropped`. A null text
    counts as one empty line. Rows that share an id are not deduplicated against each other, and rows with a null id
    are excluded from deduplication.
    """
    index = LineIndex(documents.sparkSession)
    lines = materialize(hash_lines(documents, min_length))
    doc_id = col("key.doc_id")
    boundaries = (
        lines.agg(
            percentile_approx(doc_id, [i / batches for i in range(batches)])
        ).first()[0]
        or []
    )
    first_occurrences = []
    for lower, upper in pairwise([None, *sorted(set(boundaries))[1:], None]):
        batch = lines.filter(
            (lit(lower).isNull() | (doc_id >= lower))
            & (lit(upper).isNull() | (doc_id < upper))
        )
        first_occurrences.append(index.admit(batch, f"from {lower}"))
    return _remove_duplicate_lines(
        documents, lines, reduce(DataFrame.union, first_occurrences)
    )


def apply_deduplicated_text(deduplicated: DataFrame) -> DataFrame:
    """Restore the original schema, updating `text` and `n_chars` (if present) for documents with dropped lines."""
    schema = deduplicated.schema["document"].dataType
    updated = col("document").withField("text", col("text"))
    if "n_chars" in schema.names:
        updated = updated.withField(
            "n_chars", length("text").cast(schema["n_chars"].dataType)
        )
    document = when(col("n_dropped") > 0, updated).otherwise(col("document"))
    return deduplicated.select(inline(array(document)))


def hash_lines(documents: DataFrame, min_length: int = MIN_LINE_LENGTH) -> DataFrame:
    """The document's `key`, the `place` and the hash of every line that is long enough to count."""
    # Compute the key first: in the same select as the explode, it would rehash the full text for every line.
    keyed = documents.filter("doc_id IS NOT NULL").select(
        document_key().alias("key"), "text"
    )
    return (
        keyed.select("key", posexplode(split("text", "\n")).alias("place", "line"))
        .withColumn("line", btrim("line", lit(WHITESPACE)))
        .filter(length("line") >= min_length)
        .withColumn("line", lower_ascii(col("line")))
        .select(
            "key",
            "place",
            *(xxhash64(lit(name), "line").alias(name) for name in LINE_HASH_COLUMNS),
        )
    )


def _remove_duplicate_lines(
    documents: DataFrame, lines: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Remove the lines that do not match `first_occurrences` from each document.

    `doc_id` is part of the join key, so a line that appears in most documents does not cause skew.
    """
    duplicates = lines.withColumn("doc_id", col("key.doc_id")).join(
        first_occurrences, [*LINE_HASH_COLUMNS, "doc_id"], "left_anti"
    )
    dropped_positions = duplicates.groupBy("key").agg(
        collect_set("place").alias("dropped")
    )
    kept_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    kept_lines = transform(kept_positions, lambda position: col("lines")[position])
    return (
        with_document_key(documents)
        .join(dropped_positions.hint("shuffle_hash"), "key", "left")
        .withColumn("lines", split(coalesce("document.text", lit("")), "\n"))
        .select(
            "document",
            array_join(coalesce(kept_lines, "lines"), "\n").alias("text"),
            size("lines").cast("long").alias("n_lines"),
            coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
        )
    )
