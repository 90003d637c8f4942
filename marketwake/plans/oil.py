"""Oil jobs: ingest raw records, load first-published Brent prices, and build the oil fact table for the marts."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, timestamp_micros, unix_micros, when

from marketwake import config, schemas
from marketwake.functions.dates import date_key, utc_date
from marketwake.functions.documents import parse_document
from marketwake.operators import oil
from marketwake.operators.merge import insert_if_absent, keep_newest
from marketwake.operators.quality import make_row_count_audit, enforce, union_all
from marketwake.operators.ranking import last_per_key
from marketwake.operators.series import with_percent_changes
from marketwake.periods import DateList
from marketwake.sources.feeds import read_documents, read_feed
from marketwake.sources.oil_responses import (
    OIL_RECORDS_SCHEMA,
    parse_oil_records,
    parse_responses,
    read_oil_records,
    extract_response_data,
    explode_typed_records,
)
from marketwake.storage.journal import Journal
from marketwake.storage.lake import Lake, to_quarantine_records
from marketwake.storage.table import TableLayout, Table
from marketwake.workspace import cached, run_concurrently, materialize

PROCESSED_RESPONSES_LAYOUT = TableLayout(
    "response_id bigint, ingest_date date", ("response_id",), "ingest_date", "year"
)
SNAPSHOT_KEY = ["desk", "ingest_date"]
SNAPSHOT_VERSION_COLUMNS = ["fetched_micros", "response_id"]
FACT_KEY = ["date_sk", "oil_type"]
RESPONSE_LINEAGE_COLUMNS = ["desk", "fetched_at", "response_id"]


def parse_oil_responses(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode the raw responses into typed records, and quarantine and report invalid responses."""
    lake = Lake(spark, output_dir)
    parsed = materialize(
        parse_responses(
            read_feed(spark, input_dir, "oil_responses").dropDuplicates(["response_id"])
        )
    )
    lake.report(
        "oil_responses",
        set_aside=lake.set_aside("oil_responses", _build_response_rejects(parsed)),
    )
    return explode_typed_records(parsed).select(
        "response_id",
        "record_pos",
        "fetched_at",
        "period",
        "product",
        "price_date",
        "price",
    )


def oil_price_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute trailing and forward percentage changes for each product's price series."""
    return with_percent_changes(
        oil.get_latest_prices(read_oil_records(spark, input_dir)), "product"
    )


def latest_oil_observations(
    spark: SparkSession, input_dir: str, *, count: int = 100
) -> DataFrame:
    """Return the latest `count` observations for each product, ranked by recency."""
    prices = oil.get_latest_prices(read_oil_records(spark, input_dir))
    return oil.get_latest_observations(prices, count).select(
        "product", "price_date", "recency", "price"
    )


def ingest_oil_snapshots(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest valid response per desk and UTC day to bronze, preserving its raw records.

    Only unprocessed responses are parsed. Returns the bronze table with one row per record.
    """
    lake = Lake(spark, output_dir)
    ingest_responses(lake, read_feed(spark, input_dir, "oil_responses"))
    return _parse_bronze_records(lake.bronze_oil.read(), SNAPSHOT_KEY).drop(
        "price_date"
    )


def load_brent_prices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    today: date = config.DEFAULT_TODAY,
) -> DataFrame:
    """Insert the first Brent price received for each date, ignoring later revisions.

    Loads every unprocessed response regardless of age. A late-arriving response only adds missing dates.
    """
    lake = Lake(spark, output_dir)
    for responses in _split_into_runs(
        read_feed(spark, input_dir, "oil_responses"), lake.brent_prices, today
    ):
        _insert_brent_prices(lake, responses, today)
    return lake.brent_prices.read()


def build_oil_fact(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the daily Brent and WTI fact table from all responses, keeping the latest fetched price per key."""
    records = explode_typed_records(
        parse_responses(read_documents(spark, input_dir, "oil_responses")),
        RESPONSE_LINEAGE_COLUMNS,
    )
    with cached(_build_fact_rows(records)) as prices:
        return _publish_fact(Lake(spark, output_dir), prices).select(*FACT_KEY, "price")


def refresh_oil_fact(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    today: date = config.DEFAULT_TODAY,
) -> DataFrame:
    """Run the daily oil pipeline: ingest new responses into bronze and update the fact from changed snapshots.

    Unlike `build_oil_fact`, this ignores responses superseded by a same-day rerun. Returns the fact table with the
    source snapshot of each price.
    """
    lake = Lake(spark, output_dir)
    for responses in _split_into_runs(
        read_feed(spark, input_dir, "oil_responses"), lake.bronze_oil, today
    ):
        ingest_responses(lake, responses)
        update_fact_from_bronze(lake)
    return lake.oil_fact.read().select(
        *FACT_KEY, "price", "desk", utc_date("fetched_at").alias("ingest_date")
    )


def ingest_responses(lake: Lake, responses: DataFrame) -> None:
    """Merge new responses into bronze, keeping the latest fetch per snapshot key regardless of arrival order."""
    with (
        _track_new_responses(lake, "bronze_oil", responses) as new_responses,
        cached(
            parse_responses(
                new_responses.withColumn("text", extract_response_data("string"))
            )
        ) as parsed,
    ):
        valid_responses = parsed.filter(col("records").isNotNull()).select(
            "desk",
            utc_date("fetched_at").alias("ingest_date"),
            "response_id",
            unix_micros("fetched_at").alias("fetched_micros"),
            size("records").alias("record_count"),
            col("text").alias("records"),
        )
        snapshots = last_per_key(
            valid_responses, SNAPSHOT_KEY, SNAPSHOT_VERSION_COLUMNS
        )
        merge_fn = partial(
            keep_newest, keys=SNAPSHOT_KEY, version=SNAPSHOT_VERSION_COLUMNS
        )
        saved_count, quarantine_counts, _ = run_concurrently(
            lake.spark,
            lambda: snapshots.agg(F.sum("record_count")).first()[0] or 0,
            lambda: lake.set_aside(
                "bronze_oil", _build_response_rejects(parsed.drop("text"))
            ),
            lambda: lake.bronze_oil.merge(snapshots.drop("record_count"), merge_fn),
        )
        lake.report(
            "bronze_oil", records_saved=saved_count, set_aside=quarantine_counts
        )


def update_fact_from_bronze(lake: Lake) -> None:
    """Update the fact from the bronze partitions rewritten since the last update.

    All partitions are applied if another job has written the fact. Otherwise, unchanged partitions are read only if a
    replaced snapshot leaves a stale price that no later record supersedes.
    """
    bronze_partitions = lake.bronze_oil.partitions()
    journal = Journal(lake.spark, f"{lake.root}/ledgers/oil_fact")
    last_entry = journal.latest()
    is_fact_unchanged = (
        last_entry and last_entry.get("fact_folders") == lake.oil_fact.partitions()
    )
    changed_partitions = (
        bronze_partitions.items()
        - (last_entry["bronze_folders"] if is_fact_unchanged else {}).items()
    )
    changed_days = DateList(
        date.fromisoformat(name.partition("=")[2]) for name, _ in changed_partitions
    )
    existing = lake.oil_fact.read()
    snapshots = lake.bronze_oil.read(changed_days)

    def select_latest(*candidates: DataFrame) -> DataFrame:
        order = [*oil.get_publication_order(), "is_current"]
        return materialize(last_per_key(union_all(candidates), FACT_KEY, order))

    def build_candidates(bronze: DataFrame) -> DataFrame:
        return _build_fact_rows(
            _parse_bronze_records(bronze, RESPONSE_LINEAGE_COLUMNS)
        ).withColumn("is_current", lit(True))

    # An existing price from a rewritten partition is stale unless bronze still contains it.
    dated = existing.withColumn("ingest_date", utc_date("fetched_at"))
    prices = select_latest(
        dated.withColumn("is_current", ~changed_days.covers("ingest_date")).drop(
            "ingest_date"
        ),
        build_candidates(snapshots),
    )
    if not prices.filter("NOT is_current").isEmpty():
        prices = select_latest(build_candidates(lake.bronze_oil.read()))
    _publish_fact(lake, prices)
    journal.append(
        {
            "bronze_folders": bronze_partitions,
            "fact_folders": lake.oil_fact.partitions(),
        },
        after=last_entry,
    )
    lake.report("oil_refresh", days_applied=len(changed_days))


def _split_into_runs(
    responses: DataFrame, target: Table, today: date
) -> list[DataFrame]:
    """Return the batches to load, starting with a backfill for a new table so that an interruption loses less work."""
    is_historical = col("fetched_at") < config.run_time(
        today - timedelta(config.PRICE_LOOKBACK_DAYS), 0
    )
    return (
        [responses] if target.exists() else [responses.filter(is_historical), responses]
    )


@contextmanager
def _track_new_responses(
    lake: Lake, stage: str, responses: DataFrame
) -> Iterator[DataFrame]:
    """Yield the stage's unprocessed responses, deduplicated, and mark them as processed if the block succeeds."""
    ledger = lake.ledger(stage, PROCESSED_RESPONSES_LAYOUT)
    response_keys = responses.select(
        "response_id", utc_date("fetched_at").alias("ingest_date")
    ).distinct()
    new_keys = materialize(
        response_keys.join(ledger.read(), "response_id", "left_anti")
    )
    # The lower bound lets the scan skip files that contain only older responses.
    min_ingest_date = new_keys.agg(F.min("ingest_date")).first()[0] or date.max
    recent = responses.filter(col("fetched_at") >= config.run_time(min_ingest_date, 0))
    yield recent.join(new_keys, "response_id", "left_semi").dropDuplicates(
        ["response_id"]
    )
    ledger.merge(new_keys, cache=False)


def _insert_brent_prices(lake: Lake, responses: DataFrame, today: date) -> None:
    merge_fn = partial(
        insert_if_absent,
        keys=["price_date"],
        order=["fetched_at", "response_id", "record_pos"],
    )
    existing_count = lake.brent_prices.read().count()
    with (
        _track_new_responses(lake, "brent_prices", responses) as new_responses,
        cached(
            oil.get_latest_brent_records(parse_oil_records(new_responses)).drop(
                "period", "product"
            )
        ) as candidates,
    ):
        inserted_count = (
            lake.brent_prices.merge(candidates, merge_fn).count() - existing_count
        )
        lake.report(
            "brent_prices",
            today=today,
            rows_offered=candidates.count(),
            rows_inserted=inserted_count,
        )


def _parse_bronze_records(
    snapshots: DataFrame, passthrough_columns: list[str]
) -> DataFrame:
    records = parse_document(col("records"), OIL_RECORDS_SCHEMA)
    fetched_at = timestamp_micros("fetched_micros")
    return explode_typed_records(
        snapshots.withColumns({"records": records, "fetched_at": fetched_at}),
        passthrough_columns,
    )


def _build_fact_rows(records: DataFrame) -> DataFrame:
    prices = oil.get_crude_prices(records, [*RESPONSE_LINEAGE_COLUMNS, "record_pos"])
    return prices.withColumn("date_sk", date_key("price_date")).drop("price_date")


def _publish_fact(lake: Lake, prices: DataFrame) -> DataFrame:
    enforce(prices, schemas.OIL_FACT_CONSTRAINTS)
    return lake.oil_fact.overwrite(prices, make_row_count_audit(prices.count()))


def _build_response_rejects(parsed: DataFrame) -> DataFrame:
    failed = (
        parsed.filter(col("records").isNull())
        .drop("records")
        .withColumn("ingest_date", utc_date("fetched_at"))
    )
    reason = when(col("http_status") == 200, "unreadable_body").otherwise("failed_call")
    return to_quarantine_records(failed, reason, "ingest_date")
