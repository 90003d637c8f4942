"""Explode an array column of parsed documents into one row per element."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def unnest(
    df: DataFrame,
    array_col: str,
    pos_col: str,
    keep_cols: Sequence[str],
    keep_null: bool = False,
) -> DataFrame:
    """Return one row per array element, with `keep_cols`, the zero-based index `pos_col` and the element's fields.

    With `keep_null`, a null array produces one row. Plain posexplode is avoided because it makes Spark infer a
    non-empty filter, which would parse every document twice.
    """
    flagged_df = df.withColumn("_kept", col(array_col).isNull() & keep_null)
    exploded_df = flagged_df.selectExpr(
        *keep_cols, "_kept", f"posexplode_outer({array_col}) AS ({pos_col}, _element)"
    )
    return exploded_df.filter(f"{pos_col} IS NOT NULL OR _kept").selectExpr(
        *keep_cols, pos_col, "_element.*"
    )
