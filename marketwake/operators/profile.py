"""Profile every column of a table in a single scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import DateType, NumericType, StructField

# 2^14 HyperLogLog registers estimate a distinct count with a standard error under 1%.
SKETCH_BITS = 14


def compute_column_statistics(df: DataFrame) -> DataFrame:
    """Return one row per column, even for an empty table, with its type, counts and numeric or date range."""
    return df.agg(
        array(*map(_build_statistics_struct, df.schema)).alias("columns")
    ).select(inline("columns"))


def _build_statistics_struct(field: StructField) -> Column:
    quoted_name = f"`{field.name}`"
    is_numeric = isinstance(field.dataType, NumericType)
    is_date = isinstance(field.dataType, DateType)
    finite_expr = (
        f"if(abs(double({quoted_name})) < double('inf'), double({quoted_name}), NULL)"
    )
    hash_expr = f"if({quoted_name} IS NULL, NULL, xxhash64({quoted_name}))"
    metrics = {
        "row_count": "count(*)",
        "null_count": f"count(*) - count({quoted_name})",
        "distinct_count": f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {SKETCH_BITS}))",
        **{
            f"{agg}_value": f"{agg}({finite_expr})" if is_numeric else "double(NULL)"
            for agg in ("min", "max")
        },
        **{
            f"{agg}_date": f"{agg}({quoted_name})" if is_date else "date(NULL)"
            for agg in ("min", "max")
        },
    }
    return struct(
        lit(field.name).alias("column_name"),
        lit(field.dataType.simpleString()).alias("data_type"),
        *(F.expr(expr).alias(name) for name, expr in metrics.items()),
    )
