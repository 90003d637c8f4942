"""Key, not-null and range constraints implemented as queries, since Parquet tables cannot enforce them."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    count_if,
    expr,
    inline,
    isnan,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

MAX_KEYS_IN_ERROR = 20


class QualityError(ValueError):
    """Raised when a data quality check fails. Nothing is published."""


class FailedSymbols(RuntimeError):
    """Raised when some symbols failed, after the run has published the rest and stored its report."""


@dataclass(frozen=True)
class Constraints:
    """Constraints that a table's rows must satisfy. `checks` are SQL predicates."""

    unique: Sequence[Sequence[str]] = ()
    required: Sequence[str] = ()
    checks: Sequence[str] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)

    @property
    def row_rules(self) -> list[str]:
        return [*(f"{name} IS NOT NULL" for name in self.required), *self.checks]


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema`. Raise QualityError if any are missing."""
    missing_cols = [name for name in schema.names if name not in rows.columns]
    if missing_cols:
        raise QualityError(f"required columns are missing: {', '.join(missing_cols)}")
    return rows.selectExpr(
        *(
            f"CAST(`{col.name}` AS {col.dataType.simpleString()}) AS `{col.name}`"
            for col in schema
        )
    )


def conform_for_load(
    rows: DataFrame, schema: StructType, defaults: Mapping[str, object]
) -> DataFrame:
    """Replace NaN with null, fill missing columns and nulls from `defaults`, then apply `conform_to_schema`."""
    float_cols = [
        name for name, data_type in rows.dtypes if data_type in ("float", "double")
    ]
    cleaned = rows.withColumns(
        {name: when(~isnan(name), F.col(name)) for name in float_cols}
    )
    default_exprs = {
        name: coalesce(name, lit(value)) if name in rows.columns else lit(value)
        for name, value in defaults.items()
    }
    return conform_to_schema(cleaned.withColumns(default_exprs), schema)


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `row_count`. As with SQL UNIQUE, keys containing a null are ignored."""
    return _count_by_keys(rows, keys).filter(F.col("row_count") > 1)


def find_orphan_keys(
    rows: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None
) -> DataFrame:
    """Return the non-null values of `key` that are missing from `parent`, with their `row_count`."""
    return _count_by_keys(rows, [key]).join(
        parent.select(F.col(parent_key or key).alias(key)), key, "left_anti"
    )


def count_rule_violations(rows: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count violations per rule in a single scan. A row violates a rule if the predicate is false or null."""
    pass_counts = array(
        *(
            struct(lit(name).alias("rule"), count_if(predicate).alias("kept"))
            for name, predicate in rules.items()
        )
    )
    return (
        rows.agg(F.count("*").alias("checked"), pass_counts.alias("rules"))
        .select("checked", inline("rules"))
        .selectExpr(
            "rule",
            "checked",
            "checked - kept AS violations",
            "checked = kept AS passed",
        )
    )


def enforce(
    rows: DataFrame,
    constraints: Constraints,
    parents: Mapping[str, DataFrame] | None = None,
) -> None:
    """Raise QualityError if `rows` violate `constraints` or have a foreign key missing from its table in `parents`."""
    invalid_keys = {
        f"UNIQUE ({', '.join(keys)})": find_duplicate_keys(rows, keys)
        for keys in constraints.unique
    }
    invalid_keys |= {
        f"FOREIGN KEY ({key})": find_orphan_keys(rows, key, parent)
        for key, parent in (parents or {}).items()
    }
    violation_count = F.sum("row_count").alias("violations")
    results = [
        keys.agg(lit(rule).alias("rule"), violation_count)
        for rule, keys in invalid_keys.items()
    ]
    if rules := constraints.row_rules:
        results.append(
            count_rule_violations(rows, {rule: expr(rule) for rule in rules}).select(
                "rule", "violations"
            )
        )

    def format_failure(rule: str, count: int) -> str:
        key_sample = (
            f": {format_key_sample(invalid_keys[rule].drop('row_count'))}"
            if rule in invalid_keys
            else ""
        )
        return f"{count} rows break {rule}{key_sample}"

    if failures := union_all(results).filter(F.col("violations") > 0).collect():
        raise QualityError("; ".join(format_failure(*failure) for failure in failures))


def validate_and_count_by_day(
    rows: DataFrame, rules: Sequence[str], date_col: str
) -> dict[date, int]:
    """Count rows per day and validate the SQL `rules` in the same scan. Raise QualityError on any violation."""
    daily_counts = (
        rows.groupBy(date_col)
        .agg(F.count("*"), *(count_if(expr(rule)) for rule in rules))
        .collect()
    )
    violations = {
        rule: sum(count - passed[i] for _, count, *passed in daily_counts)
        for i, rule in enumerate(rules)
    }
    if any(violations.values()):
        raise QualityError(
            "; ".join(
                f"{count} rows break {rule}"
                for rule, count in violations.items()
                if count
            )
        )
    return {row[0]: row[1] for row in daily_counts}


def make_row_count_audit(
    source_rows: int, stored_rows: int = 0
) -> Callable[[DataFrame], None]:
    """Return a check that the written row count is between `source_rows` and `source_rows + stored_rows`, inclusive."""
    return lambda written: require_count_in_range(
        "written rows", written.count(), source_rows, source_rows + stored_rows
    )


def raise_for_failed_symbols(failures: DataFrame) -> None:
    """Raise FailedSymbols if `failures` has any rows, so the scheduler does not mark the run as successful."""
    if symbol_sample := format_key_sample(failures.select("symbol").distinct()):
        raise FailedSymbols(f"these symbols failed: {symbol_sample}")


def format_key_sample(keys: DataFrame) -> str:
    """Format the first keys for an error message, with a count of the rest. Return "" if there are no keys."""
    sample = (
        keys.orderBy(*keys.columns)
        .select(concat_ws(" ", *keys.columns))
        .take(MAX_KEYS_IN_ERROR + 1)
    )
    text = ", ".join(row[0] for row in sample[:MAX_KEYS_IN_ERROR])
    return (
        text
        if len(sample) <= MAX_KEYS_IN_ERROR
        else f"{text} and {keys.count() - MAX_KEYS_IN_ERROR} more"
    )


def require_count_in_range(
    label: str, count: int, min_count: int, max_count: int
) -> None:
    """Raise QualityError unless `count` is within the inclusive bounds."""
    if not min_count <= count <= max_count:
        expected = (
            min_count if min_count == max_count else f"{min_count} to {max_count}"
        )
        raise QualityError(f"found {count} {label}, expected {expected}")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _count_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        rows.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
    )
