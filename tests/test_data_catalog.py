import math

import pytest

from marketwake.operators.profile import compute_column_statistics
from marketwake.plans.data_catalog import TABLE_CATALOG_LAYOUT, catalog_lake_tables
from tests.builders import day, make_df, collect_tuples

JOB_BY_TABLE = {
    "bronze_prices": "ingest_price_snapshots",
    "silver_prices": "refresh_silver_prices",
    "gold_prices": "build_gold_prices",
    "oil_fact": "build_oil_fact",
    "conflict_daily": "build_conflict_daily",
    "dim_date": "build_dim_date",
}


def test_statistics_count_nan_and_empty_string_as_non_null_and_min_max_skip_non_finite(
    spark,
):
    sample_date = day("2025-01-02")
    rows = [
        (math.nan, "", sample_date),
        (math.nan, None, None),
        (math.inf, "a", sample_date),
        (-2.5, "A", sample_date),
    ]
    df = make_df(spark, "number double, text string, when date", rows)
    assert collect_tuples(compute_column_statistics(df)) == [
        ("number", "double", 4, 0, 3, -2.5, -2.5, None, None),
        ("text", "string", 4, 1, 3, None, None, None, None),
        ("when", "date", 4, 1, 1, None, None, sample_date, sample_date),
    ]
    assert (
        collect_tuples(
            compute_column_statistics(df.limit(0)),
            "row_count",
            "null_count",
            "distinct_count",
        )
        == [(0, 0, 0)] * 3
    )


def test_catalog_profiles_stored_tables_and_rerun_does_not_rewrite_them(
    spark, sample, lake
):
    session = spark.newSession()
    catalog_rows = catalog_lake_tables(session, sample.dir, lake.root).collect()
    expected_tables = {
        name: sample.twin(job).to_arrow_table() for name, job in JOB_BY_TABLE.items()
    }
    expected_tables["dim_ticker"] = sample.query("FROM dim_ticker").to_arrow_table()
    expected_columns = [
        (name, column)
        for name, table in expected_tables.items()
        for column in table.column_names
    ]
    assert sorted(row[:2] for row in catalog_rows) == sorted(expected_columns)
    for row in catalog_rows:
        values = expected_tables[row.table_name][row.column_name]
        assert row.description and (row.row_count, row.null_count) == (
            len(values),
            values.null_count,
        )
        assert row.distinct_count == pytest.approx(
            len(values.drop_null().unique()), rel=0.05, abs=3
        )
    assert session.table("oil_fact").count() == len(expected_tables["oil_fact"])

    partitions_before = lake.gold_prices.partitions()
    assert catalog_lake_tables(
        session, sample.dir, lake.root, owner="desk"
    ).count() == len(catalog_rows)
    assert lake.gold_prices.partitions() == partitions_before
    entries_df = (
        lake.table("catalog/tables", TABLE_CATALOG_LAYOUT)
        .read()
        .filter("table_name = 'gold_prices'")
    )
    assert collect_tuples(entries_df, "location", "owner", "tags") == [
        (lake.gold_prices.path, "desk", ["gold", "parquet"])
    ]
