import math
from functools import partial

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from marketwake.operators import merge, quality
from tests.builders import utc_timestamp, make_df, collect_tuples

SCHEMA = "id int, value string, version int"
TARGET_ROWS = [(1, "kept", 5), (2, "old", None), (3, "old", 5)]
SOURCE_ROWS = [(2, None, 4), (3, "new", 4), (4, "new", 4)]

MERGE_POLICIES = {
    "upsert": (merge.upsert, SOURCE_ROWS),
    "attributes": (
        partial(merge.upsert_attributes, preserve=["version"]),
        [(2, None, None), (3, "new", 5), SOURCE_ROWS[2]],
    ),
    "newest": (
        partial(merge.keep_newest, version=["version"]),
        [SOURCE_ROWS[0], TARGET_ROWS[2], SOURCE_ROWS[2]],
    ),
    "absent": (
        partial(merge.insert_if_absent, order=["version"]),
        [*TARGET_ROWS[1:], SOURCE_ROWS[2]],
    ),
}


@pytest.mark.parametrize("name", MERGE_POLICIES)
def test_merge_policy_is_idempotent(spark, name):
    policy, expected = MERGE_POLICIES[name]
    source_df = make_df(spark, SCHEMA, SOURCE_ROWS)
    merged_df = policy(make_df(spark, SCHEMA, TARGET_ROWS), source_df, ["id"])
    assert (
        collect_tuples(merged_df)
        == collect_tuples(policy(merged_df, source_df, ["id"]))
        == [TARGET_ROWS[0], *expected]
    )


def test_insert_if_absent_keeps_first_row_per_key_in_batch(spark):
    source_df = make_df(spark, SCHEMA, [(1, "second", 2), (1, None, 1)])
    assert collect_tuples(
        merge.insert_if_absent(source_df.limit(0), source_df, ["id"], ["version"])
    ) == [(1, None, 1)]


def test_audit_timestamp_is_set_only_on_upserted_rows(spark):
    before = utc_timestamp("2025-01-01")
    now = utc_timestamp("2025-02-01")
    target_df = make_df(
        spark, "id int, ingest_timestamp timestamp", [(1, before), (2, before)]
    )
    merged_df = merge.upsert_with_audit(
        target_df, make_df(spark, "id int", [(2,), (3,)]), ["id"], now
    )
    assert collect_tuples(merged_df) == [(1, before), (2, now), (3, now)]


def test_upsert_actions_use_null_safe_comparison(spark):
    source_df = make_df(spark, SCHEMA, [TARGET_ROWS[1], (3, None, 5), (4, "new", 4)])
    actions_df = merge.classify_upsert_actions(
        make_df(spark, SCHEMA, TARGET_ROWS), source_df, ["id"]
    )
    assert collect_tuples(actions_df) == [(2, "same"), (3, "changed"), (4, "inserted")]


def test_conform_reorders_casts_and_fills_columns(spark):
    target_schema = StructType.fromDDL(
        "id bigint, price double, source string, note string"
    )
    df = make_df(
        spark, "price double, note string, id int, extra int", [(math.nan, None, 1, 0)]
    )
    conformed_df = quality.conform_for_load(
        df, target_schema, {"source": "vendor", "note": ""}
    )
    assert conformed_df.schema.simpleString() == target_schema.simpleString()
    assert collect_tuples(conformed_df) == [(1, None, "vendor", "")]
    with pytest.raises(quality.QualityError, match="missing: id, source"):
        quality.conform_to_schema(df.drop("id"), target_schema)


def test_duplicate_and_orphan_checks_ignore_null_keys(spark):
    df = make_df(spark, "id int", [(1,), (1,), (2,), (None,), (None,)])
    assert collect_tuples(quality.find_duplicate_keys(df, ["id"])) == [(1, 2)]
    assert collect_tuples(
        quality.find_orphan_keys(
            df, "id", make_df(spark, "id int", [(2,), (2,), (None,)])
        )
    ) == [(1, 2)]


def test_rule_violation_counts_handle_empty_tables_and_nulls(spark):
    rules = {"positive": col("id") > 0}
    assert collect_tuples(
        quality.count_rule_violations(make_df(spark, "id int", []), rules)
    ) == [("positive", 0, 0, True)]
    with_null_df = make_df(spark, "id int", [(1,), (None,)])
    assert collect_tuples(quality.count_rule_violations(with_null_df, rules)) == [
        ("positive", 2, 1, False)
    ]


def test_enforce_reports_every_violated_constraint(spark):
    constraints = quality.Constraints(
        unique=[["id"]], required=["value"], checks=["version < 5"]
    )
    parent_tables = {"id": make_df(spark, "id int", [(1,)])}
    quality.enforce(make_df(spark, SCHEMA, [(1, "a", 1)]), constraints, parent_tables)
    with pytest.raises(quality.QualityError) as exc_info:
        quality.enforce(
            make_df(spark, SCHEMA, [(1, "a", 1), (1, None, 1), (2, "b", 9)]),
            constraints,
            parent_tables,
        )
    for rule in ("UNIQUE (id)", "FOREIGN KEY (id)", "value IS NOT NULL", "version < 5"):
        assert rule in str(exc_info.value)
