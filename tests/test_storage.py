from contextlib import closing
from dataclasses import replace
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, raise_error, when

from marketwake.operators.quality import QualityError, require_count_in_range
from marketwake.periods import DateList, DateRange
from marketwake.plans.database import sync_warehouse_to_database
from marketwake.storage.jdbc import JdbcWarehouse
from marketwake.storage.journal import Journal
from marketwake.storage.lake import to_quarantine_records
from marketwake.storage.table import TableLayout
from marketwake.workspace import cached, materialize, get_shared_folder
from tests.builders import day, make_df, collect_tuples

LAYOUT = TableLayout("id int, on_day date, value string", ("id",), "on_day")
JANUARY = day("2025-01-05")
LATE_JANUARY = day("2025-01-20")
FEBRUARY = day("2025-02-05")
STORED_ROWS = [(1, JANUARY, "a"), (2, LATE_JANUARY, "b"), (3, FEBRUARY, "c")]


@pytest.fixture
def table(spark, lake):
    table = lake.table("sample", LAYOUT)
    table.overwrite(make_df(spark, LAYOUT.schema, STORED_ROWS))
    return table


def test_missing_table_reads_as_empty_with_declared_schema(lake):
    table = lake.table("sample", LAYOUT)
    assert not table.exists()
    assert table.read().dtypes == [
        ("id", "int"),
        ("on_day", "date"),
        ("value", "string"),
    ]
    assert table.read(DateList([JANUARY])).isEmpty()


def test_merge_rewrites_only_affected_partitions(spark, table):
    before = table.partitions()
    for _ in range(2):
        table.merge(
            make_df(spark, LAYOUT.schema, [(1, JANUARY, None), (4, JANUARY, "d")])
        )
    after = table.partitions()
    assert list(after) == ["year=2025/month=01", "year=2025/month=02"]
    assert [name for name in after if after[name] != before[name]] == [
        "year=2025/month=01"
    ]
    assert collect_tuples(table.read(), "id", "value") == [
        (1, None),
        (2, "b"),
        (3, "c"),
        (4, "d"),
    ]


def test_amendments_are_merged_on_read_and_compacted_past_threshold(spark, table):
    expected = {key: (key, JANUARY, "old") for key in range(30)}
    table.overwrite(make_df(spark, LAYOUT.schema, list(expected.values())))
    [(january_partition, base_folder)] = table.partitions().items()

    def merge_keeps_base_folder(*rows):
        table.merge(make_df(spark, LAYOUT.schema, rows), amend=True)
        expected.update({row[0]: row for row in rows})
        assert collect_tuples(table.read()) == sorted(expected.values())
        scanned_folders = {
            path.removeprefix("file://").rpartition("/")[0]
            for path in table.read().inputFiles()
        }
        assert sorted(scanned_folders) == table.folders()
        return table.partitions()[january_partition] == base_folder

    assert merge_keeps_base_folder(
        (1, JANUARY, "new"), (40, JANUARY, "added"), (41, FEBRUARY, "added")
    )
    assert merge_keeps_base_folder((1, JANUARY, None))
    assert not merge_keeps_base_folder((1, JANUARY, "newest"), (2, JANUARY, "new"))


def test_amendments_respect_audit_broadcast_limit_and_replace_days(
    spark, table, monkeypatch
):
    monkeypatch.setattr("marketwake.storage.table.MAX_BROADCAST_KEYS", 1)
    table.overwrite(
        make_df(
            spark,
            LAYOUT.schema,
            [(key, (JANUARY, FEBRUARY)[key % 2], "old") for key in range(40)],
        )
    )
    before = table.partitions()
    updates_df = make_df(
        spark, LAYOUT.schema, [(0, JANUARY, "new"), (1, FEBRUARY, "new")]
    )
    with pytest.raises(QualityError, match="found 40 rows"):
        table.merge(
            updates_df,
            audit=lambda written_df: require_count_in_range(
                "rows", written_df.count(), 0, 1
            ),
            amend=True,
        )
    assert table.read().filter("value = 'new'").isEmpty()
    table.merge(updates_df, amend=True)
    assert len(table.partitions().items() & before.items()) == 1
    table.replace_days(make_df(spark, LAYOUT.schema, []), DateList([JANUARY]))
    assert collect_tuples(table.read().filter("id < 2")) == [(1, FEBRUARY, "new")]


@pytest.mark.parametrize("grain", ["year", "month", "day"])
def test_replace_days_clears_dates_without_new_rows(spark, lake, grain):
    lake.table("sample", replace(LAYOUT, grain=grain)).overwrite(
        make_df(spark, LAYOUT.schema, STORED_ROWS)
    )
    table = lake.table("sample", LAYOUT)
    table.replace_days(
        make_df(spark, LAYOUT.schema, [(5, LATE_JANUARY, "e")]),
        DateRange(LATE_JANUARY, FEBRUARY),
    )
    table.merge(make_df(spark, LAYOUT.schema, [(1, JANUARY, "z")]))
    assert collect_tuples(table.read()) == [(1, JANUARY, "z"), (5, LATE_JANUARY, "e")]


def test_read_by_date_prunes_partitions(table):
    df = table.read(DateList([FEBRUARY, day("2025-07-01")]))
    assert collect_tuples(df, "id") == [(3,)]
    assert all("month=02" in path for path in df.inputFiles())


def test_failed_write_or_audit_leaves_table_unchanged(spark, table):
    updates_df = make_df(spark, LAYOUT.schema, [(1, JANUARY, "x"), (3, FEBRUARY, "y")])
    with pytest.raises(QualityError):
        table.merge(
            updates_df,
            audit=lambda written_df: require_count_in_range(
                "rows", written_df.count(), 0, 1
            ),
        )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(
            updates_df.withColumn(
                "value", when(col("id") == 3, raise_error("lost")).otherwise("x")
            )
        )
    assert collect_tuples(table.read()) == STORED_ROWS


def test_read_snapshot_is_isolated_from_later_overwrite(spark, table):
    snapshot_df = table.read()
    table.overwrite(make_df(spark, LAYOUT.schema, []))
    assert collect_tuples(snapshot_df) == STORED_ROWS and table.read().isEmpty()


def test_concurrent_write_raises_commit_conflict(spark, table):
    updates_df, concurrent_df = (
        make_df(spark, LAYOUT.schema, [(key, JANUARY, "x")]) for key in (7, 8)
    )
    with pytest.raises(FileExistsError):
        table.merge(updates_df, audit=lambda _: table.merge(concurrent_df))
    assert collect_tuples(table.read(), "id") == [(1,), (2,), (3,), (8,)]


def test_quarantine_deduplicates_records(spark, lake):
    duplicates_df = make_df(spark, LAYOUT.schema, STORED_ROWS[:1] * 2)
    assert [
        lake.set_aside("stage", to_quarantine_records(duplicates_df, "odd", "on_day"))
        for _ in range(2)
    ] == [{"odd": 1}] * 2
    assert collect_tuples(lake.quarantine("stage").read()) == [
        (JANUARY, "odd", '{"id":1,"on_day":"2025-01-05","value":"a"}')
    ]


def test_materialize_truncates_lineage_via_shared_folder(spark):
    df = materialize(spark.range(3))
    assert collect_tuples(df) == [(0,), (1,), (2,)]
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )


def test_nested_cached_block_does_not_unpersist_outer_cache(spark):
    with cached(spark.range(3)) as df:
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def embedded_database(spark, tmp_dir, table_ddl):
    """Create an in-memory Derby database with one table and return a JdbcWarehouse for it.

    Derby ships with Spark and runs inside the driver JVM, so it needs no server or port.
    """
    java = spark._jvm.java
    java.lang.System.setProperty("derby.stream.error.file", str(tmp_dir / "derby.log"))
    url = f"jdbc:derby:memory:{tmp_dir.name};create=true"
    with closing(java.sql.DriverManager.getConnection(url)) as connection:
        connection.createStatement().execute(f"CREATE TABLE {table_ddl}")
    return JdbcWarehouse(spark, url, connections=2)


def test_syncs_existing_warehouse_tables_to_database(spark, lake, tmp_path):
    database = embedded_database(
        spark,
        tmp_path,
        "oil_fact (date_sk INT, oil_type VARCHAR(9), price DECIMAL(18, 6))",
    )
    prices = [(20250102, "Brent", Decimal("75.5")), (20250102, "WTI", None)]
    lake.oil_fact.overwrite(make_df(spark, lake.oil_fact.layout.schema, prices))
    assert sync_warehouse_to_database(lake, database) == ["oil_fact"]
    assert collect_tuples(database.read("oil_fact", "date_sk")) == prices


def test_jdbc_loads_are_atomic(spark, tmp_path):
    warehouse = embedded_database(
        spark,
        tmp_path,
        "fact (id INT PRIMARY KEY, price INT CHECK (price > 0), since INT)",
    )

    def make_fact_df(*rows):
        return make_df(spark, "id int, price int, since int", rows)

    warehouse.upsert(make_fact_df((1, 10, 1), (1, 10, 1), (2, 20, 1)), "fact", ["id"])
    warehouse.upsert(
        make_fact_df((2, None, 2), (3, 30, 2)), "fact", ["id"], preserve=["since"]
    )
    warehouse.insert_if_absent(make_fact_df((3, 99, 3), (4, 40, 3)), "fact", ["id"])
    with pytest.raises(Py4JJavaError, match="check constraint"):
        warehouse.upsert(make_fact_df((1, 11, 4), (5, -1, 4)), "fact", ["id"])
    assert collect_tuples(warehouse.read("fact", "id")) == [
        (1, 10, 1),
        (2, None, 1),
        (3, 30, 2),
        (4, 40, 3),
    ]


def test_journal_returns_latest_record_at_any_length(spark, tmp_path):
    writer = Journal(spark, str(tmp_path))
    for number in range(1, 20):
        writer.append({"number": number}, after=writer.latest())
        assert Journal(spark, str(tmp_path)).latest() == {
            "number": number,
            "entry": number,
        }
