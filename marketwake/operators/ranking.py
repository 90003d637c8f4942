"""Ranking and ordering within groups of any size, without sorting a whole group in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    floor,
    lag,
    lit,
    log2,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

NUMBERING_BLOCKS = 4096
RANK_BLOCKS_PER_DOUBLING = 256


def in_order(rows: DataFrame, *columns: str) -> DataFrame:
    """Sort globally. The sort samples its input first, so rebalancing beforehand avoids computing the input twice."""
    return rows.hint("rebalance", *columns).orderBy(*columns)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by `order`. Partial aggregation reduces hot keys before the shuffle."""
    return _select_one_per_key(rows, keys, order, max_by)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by `order`."""
    return _select_one_per_key(rows, keys, order, min_by)


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1.

    Spark also applies the limit in every map task, so each task shuffles at most `n` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(output_col, row_number).filter(col(output_col) <= n)


def rank_by_size(
    rows: DataFrame, keys: Sequence[str], size: Column, output_col: str
) -> DataFrame:
    """Rank rows within each group by a non-negative `size`, descending. Ties share a rank and leave a gap."""
    sized_rows = rows.withColumn("_size", size)
    block = -floor(
        log2(col("_size").cast("double") + 1e-300) * RANK_BLOCKS_PER_DOUBLING
    )
    size_counts = (
        sized_rows.groupBy(*keys, "_size")
        .agg(count("*").alias("_weight"))
        .withColumn("_block", block)
    )
    ranks = _with_preceding_weight_sum(size_counts, keys, [desc("_size")])
    return sized_rows.join(
        ranks.select(*keys, "_size", (col("_before") + 1).alias(output_col)),
        [*keys, "_size"],
    ).drop("_size")


def add_row_numbers(
    rows: DataFrame, unique_key: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Number rows consecutively from `start`. Numbers derive from `unique_key`, so they are stable across retries."""
    block_rows = rows.withColumns(
        {
            "_block": pmod(xxhash64(*unique_key), lit(NUMBERING_BLOCKS)),
            "_weight": lit(1),
        }
    )
    return _with_preceding_weight_sum(block_rows, [], unique_key).select(
        *rows.columns, (col("_before") + start).alias(output_col)
    )


def with_lag(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    block_widths: Sequence[int],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Compute lag(value_col) ordered by a unique integer `position`, for series that are too long for one task.

    Each series is split into blocks of width `block_widths[0]`, and only a block's last value is carried to the next
    block. Those last values form a shorter series, which is processed recursively with the remaining widths.
    """
    if not block_widths:
        return rows.withColumn(
            output_col, lag(value_col).over(Window.partitionBy(*keys).orderBy(position))
        )
    block_col, last_col, carry_col = (
        f"_{prefix}{len(block_widths)}" for prefix in ("block", "last", "carried")
    )
    block_rows = rows.withColumn(block_col, floor(position / block_widths[0]))
    last_values = block_rows.groupBy(*keys, block_col).agg(
        max_by(value_col, position).alias(last_col)
    )
    carried_values = with_lag(
        last_values, keys, col(block_col), block_widths[1:], last_col, carry_col
    )
    block_window = Window.partitionBy(*keys, block_col).orderBy(position)
    lag_value = when(F.row_number().over(block_window) == 1, col(carry_col)).otherwise(
        lag(value_col).over(block_window)
    )
    return block_rows.join(carried_values, [*keys, block_col]).select(
        *rows.columns, lag_value.alias(output_col)
    )


def _select_one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable,
) -> DataFrame:
    """Select one row per key. Spark cannot prune the row struct, so callers should pass only the columns they need."""
    row_struct = expr(f"struct(* EXCEPT ({', '.join(keys)}))")
    return (
        rows.groupBy(*keys)
        .agg(agg_func(row_struct, struct(*order)).alias("_row"))
        .selectExpr(*keys, "_row.*")
    )


def _with_preceding_weight_sum(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add `_before`, the sum of `_weight` over the group's preceding blocks and the preceding rows of this `_block`."""
    group_window = Window.partitionBy(*keys).orderBy("_block")
    offsets = (
        rows.groupBy(*keys, "_block")
        .agg(F.sum("_weight").alias("_total"))
        .select(
            *keys,
            "_block",
            (F.sum("_total").over(group_window) - col("_total")).alias("_offset"),
        )
    )
    block_prefix_sum = F.sum("_weight").over(
        Window.partitionBy(*keys, "_block").orderBy(*order)
    ) - col("_weight")
    return rows.join(offsets, [*keys, "_block"]).withColumn(
        "_before", col("_offset") + block_prefix_sum
    )
