"""Merge strategies for combining stored and incoming rows. All are idempotent and never delete a key."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from marketwake.operators.ranking import first_per_key, last_per_key


def upsert(stored: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert new rows and overwrite all columns of matching rows, even with nulls. Source keys must be unique."""
    return stored.join(source.select(*keys), list(keys), "left_anti").unionByName(
        source
    )


def upsert_with_audit(
    stored: DataFrame, source: DataFrame, keys: Sequence[str], load_time: datetime
) -> DataFrame:
    """Upsert rows, setting `ingest_timestamp` only on those that are inserted or overwritten."""
    return upsert(stored, source.withColumn("ingest_timestamp", lit(load_time)), keys)


def upsert_attributes(
    stored: DataFrame, source: DataFrame, keys: Sequence[str], preserve: Sequence[str]
) -> DataFrame:
    """Upsert rows, keeping the stored values of the `preserve` columns even if they are null."""
    preserved = stored.select(*keys, struct(*preserve).alias("_kept"))
    merged_values = coalesce("_kept", struct(*preserve))
    updates = source.join(preserved, list(keys), "left").withColumns(
        {name: merged_values[name] for name in preserve}
    )
    return upsert(stored, updates.drop("_kept"), keys)


def keep_newest(
    stored: DataFrame, source: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest `version` for each key, regardless of arrival order."""
    return last_per_key(stored.unionByName(source), keys, version)


def insert_if_absent(
    stored: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Insert the first source row by `order` for each new key, leaving stored rows unchanged."""
    new_rows = first_per_key(source, keys, order).join(
        stored.select(*keys), list(keys), "left_anti"
    )
    return stored.unionByName(new_rows.select(*stored.columns))


def classify_upsert_actions(
    stored: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `load_action` an upsert would apply to each source key: 'inserted', 'changed' or 'same'."""
    values = struct(*stored.columns)
    existing = col("_before")
    action = (
        when(existing.isNull(), "inserted")
        .when(existing.eqNullSafe(values), "same")
        .otherwise("changed")
    )
    joined = source.join(
        stored.select(*keys, values.alias("_before")), list(keys), "left"
    )
    return joined.select(*keys, action.alias("load_action"))
