"""Rounding and ratio expressions that follow the warehouse's exact tie-breaking rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide, try_mod


def to_fixed_point(column: str, scale: int) -> Column:
    """Convert a double to decimal(18, scale) by rounding its shortest decimal representation half-even.

    Returns null for NaN or on overflow. Rounding via the string representation is slow and only matters near a tie, so
    other values are rounded in floating point.
    """
    scaled = f"`{column}` * 1e{scale}"
    precision = 17 - scale
    return expr(f"""
        if(abs(`{column}`) < 9e{precision - scale - 1} AND abs({scaled} - rint({scaled})) < 0.499d,
           try_cast(bigint(rint({scaled})) AS decimal({precision}, 0)) * 1e-{scale}bd,
           try_cast(bround(`{column}`, {scale}) AS decimal(18, {scale})))""")


def log_ratio(current: str, previous: str) -> Column:
    """Compute ln(current / previous), returning null unless the ratio is finite and positive.

    Spark orders NaN above infinity, so the infinity check also excludes NaN.
    """
    ratio = f"try_divide(double({current}), double({previous}))"
    return expr(f"if({ratio} < double('inf'), ln({ratio}), NULL)")


def percent_change(old: Column, new: Column) -> Column:
    """Compute 100 * (new - old) / old for decimal prices, rounded half away from zero to 4 decimal places.

    Returns null if `old` is 0. The quotient is first truncated exactly to 5 places to avoid the double rounding that
    plain decimal division would cause.
    """
    numerator = (new - old) * 100
    remainder = try_mod(numerator, old * expr("0.00001"))
    return F.round(try_divide(numerator - remainder, old), 4).cast("decimal(28,4)")
