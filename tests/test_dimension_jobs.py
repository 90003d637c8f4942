import random
from collections import defaultdict
from dataclasses import replace
from datetime import timedelta

import pytest

from marketwake.operators.quality import QualityError
from marketwake.operators.tickers import ATTRIBUTE_COLUMNS, join_versions_as_of
from marketwake.plans import dimensions
from tests.builders import utc_timestamp, day, make_df, make_instrument, collect_tuples


def apply_changes_sequentially(versions, changes):
    """Apply changes one at a time as a reference implementation of the SCD Type 2 rules."""
    history = defaultdict(list)
    for version in sorted(versions, key=lambda row: row["valid_from"]):
        history[version["ticker"]].append({**version, "is_new": False})
    validity_boundaries = defaultdict(list)
    for version in versions:
        validity_boundaries[version["ticker"]] += filter(
            None, [version["valid_from"], version["valid_to"]]
        )
    valid_changes = {
        (change["changed_at"], change["ticker"]): {
            **change,
            "is_benchmark": bool(change["is_benchmark"]),
        }
        for change in sorted(changes, key=lambda row: row["change_id"])
        if change["change_kind"] in ("set", "end")
        and None not in (change["ticker"], change["changed_at"])
    }
    for (changed_at, ticker), change in sorted(valid_changes.items()):
        if any(boundary >= changed_at for boundary in validity_boundaries[ticker]):
            continue
        current_versions = [row for row in history[ticker] if row["valid_to"] is None]
        if change["change_kind"] == "set":
            if current_versions and all(
                current_versions[-1][name] == change[name] for name in ATTRIBUTE_COLUMNS
            ):
                continue
            history[ticker].append(
                {**change, "valid_from": changed_at, "valid_to": None, "is_new": True}
            )
        for version in current_versions:
            version["valid_to"] = changed_at
    return [version for rows in history.values() for version in rows]


def generate_changes():
    """Generate out-of-order change records with no-op updates, tied timestamps, late arrivals, nulls and duplicates."""
    rng = random.Random(12)
    choices_by_column = {
        "ticker": ["AAA", "AAA", "AAA", "TWICE", "ENDED", "NEW", None],
        "change_kind": ["set", "set", "set", "end", "SET", None],
        "changed_at": [
            None,
            *(
                utc_timestamp("2025-01-01") + timedelta(seconds=20 * n)
                for n in range(-3, 60)
            ),
        ],
        "company_name": ["AAA Corp", "AAA Corp", None],
        "is_benchmark": [False, None],
    }
    random_rows = (
        {name: rng.choice(values) for name, values in choices_by_column.items()}
        for _ in range(300)
    )
    changes = [
        {
            **dict.fromkeys(ATTRIBUTE_COLUMNS),
            "subsector": "major",
            "change_id": n,
            **row,
        }
        for n, row in enumerate(random_rows)
    ]
    return changes + changes[:40]


def test_scd2_history_matches_sequential_reference_and_is_idempotent(
    spark, feeds, lake
):
    later_timestamp = utc_timestamp("2025-01-01 00:05")
    existing_rows = [
        make_instrument(1, "AAA"),
        make_instrument(2, "TWICE"),
        make_instrument(9, "TWICE", valid_from=later_timestamp),
    ]
    existing_rows += [
        make_instrument(4, "ENDED", valid_to=later_timestamp),
        make_instrument(5, "QUIET"),
    ]
    versions = [
        {**dict.fromkeys([*ATTRIBUTE_COLUMNS, "valid_to"]), **row}
        for row in existing_rows
    ]
    changes = generate_changes()
    feeds.deliver("dim_ticker", versions)
    feeds.deliver("ticker_changes", changes)
    columns = ["ticker", "valid_from", "valid_to", *ATTRIBUTE_COLUMNS, "is_new"]
    expected = sorted(
        tuple(version[name] for name in columns)
        for version in apply_changes_sequentially(versions, changes)
    )
    history_df = dimensions.apply_ticker_changes(spark, feeds.dir, lake.root)
    assert collect_tuples(history_df, *columns) == expected
    assert collect_tuples(history_df.filter("NOT is_new"), "ticker_sk") == sorted(
        (row["ticker_sk"],) for row in versions
    )

    rerun_df = dimensions.apply_ticker_changes(spark, feeds.dir, lake.root)
    assert collect_tuples(rerun_df.drop("is_new")) == collect_tuples(
        history_df.drop("is_new")
    )


def test_as_of_join_matches_versions_valid_at_midnight(spark):
    versions = [
        make_instrument(
            1,
            "AAA",
            valid_from=utc_timestamp("2025-01-02"),
            valid_to=utc_timestamp("2025-01-04"),
        ),
        make_instrument(
            2,
            "AAA",
            valid_from=utc_timestamp("2025-01-02 00:01"),
            valid_to=utc_timestamp("2025-01-04 00:01"),
        ),
        make_instrument(
            3,
            "AAA",
            valid_from=utc_timestamp("2025-01-04 09:00"),
            valid_to=utc_timestamp("2025-01-04 17:00"),
        ),
    ]
    bars_df = make_df(
        spark,
        "symbol string, trade_date date",
        [("AAA", day(f"2025-01-0{n}")) for n in range(1, 6)],
    )
    joined_df = join_versions_as_of(
        bars_df, make_df(spark, "dim_ticker", versions), ["ticker_sk"]
    )
    assert [row[2:] for row in collect_tuples(joined_df)] == [
        (None, 0),
        (1, 1),
        (2, 2),
        (2, 1),
        (None, 0),
    ]


def test_upsert_updates_attributes_but_not_validity_period(spark, feeds, lake):
    feeds.deliver("dim_ticker", [make_instrument(1, "AAA")])
    listings = [
        make_instrument(1, "AAA", company_name="Earlier line"),
        make_instrument(
            1,
            "AAA",
            company_name=None,
            is_benchmark=None,
            valid_to=utc_timestamp("2026-01-01"),
        ),
        make_instrument(1, None),
        make_instrument(2, "AAA"),
    ]
    feeds.deliver(
        "ticker_listings",
        [{"line_id": n, **listing} for n, listing in enumerate(listings)],
    )
    dim_ticker_df = dimensions.upsert_dim_ticker(spark, feeds.dir, lake.root)
    actual = collect_tuples(
        dim_ticker_df, "ticker_sk", "company_name", "is_benchmark", "valid_to"
    )
    assert actual == [(1, None, False, None), (2, "AAA Corp", False, None)]
    assert lake.last_report("ticker_listings")["set_aside"] == {
        "incomplete_line": 1,
        "repeated_version": 1,
    }


def test_export_with_unexpected_row_count_keeps_previous_snapshot(spark, feeds, lake):
    feeds.deliver("dim_ticker", [make_instrument(2, "BBB"), make_instrument(1, "AAA")])
    dimensions.export_dim_ticker(spark, feeds.dir, lake.root, expected_rows=2)
    feeds.deliver("dim_ticker", [make_instrument(3, "CCC")])
    with pytest.raises(QualityError, match="found 3"):
        dimensions.export_dim_ticker(spark, feeds.dir, lake.root, expected_rows=2)
    assert [row.ticker_sk for row in lake.gold_dim_ticker.read().collect()] == [1, 2]


def test_calendar_reload_updates_only_changed_dates(spark, feeds, lake):
    dimensions.load_dim_date(spark, feeds.dir, lake.root)
    feeds.deliver("market_closures", [(day("2025-01-09"), "mourning")])
    dimensions.build_dim_date(spark, feeds.dir, lake.root)
    loaded_df = dimensions.load_dim_date(spark, feeds.dir, lake.root)
    assert collect_tuples(
        loaded_df.filter("load_action != 'same'"), "date_sk", "load_action"
    ) == [(20250109, "changed")]


def test_rejects_calendar_with_out_of_bounds_trading_day_count_or_missing_columns(
    spark, feeds, lake
):
    with pytest.raises(QualityError, match="1506 trading days"):
        dimensions.build_dim_date(
            spark, feeds.dir, lake.root, trading_day_bounds=(1500, 1505)
        )
    assert not lake.gold_dim_date.exists()

    key_only_layout = replace(lake.gold_dim_date.layout, schema="date_sk int")
    lake.table("gold/dim_date", key_only_layout).overwrite(
        make_df(spark, "date_sk int", [(20250101,)])
    )
    with pytest.raises(QualityError, match="missing: full_date"):
        dimensions.load_dim_date(spark, feeds.dir, lake.root)
    assert not lake.dim_date.exists()
