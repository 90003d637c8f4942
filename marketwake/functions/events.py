"""Column expressions for event significance, location matching and deduplication."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    md5,
    transform,
    trim,
    when,
)

from marketwake import config


def is_approximate() -> Column:
    return col("date_confidence").eqNullSafe("approximate")


def is_significant(min_severity: int = config.ROUTINE + 1) -> Column:
    """Check that an event meets `min_severity` and its date is not approximate. A null confidence counts as exact."""
    return (col("severity") >= min_severity) & ~is_approximate()


def is_known_category(category: Column) -> Column:
    return category.isin(*config.EVENT_CATEGORIES)


def is_known_severity(severity: Column) -> Column:
    return severity.between(config.ROUTINE, config.EXTREME)


def category_key(category: Column) -> Column:
    """Return the category's 1-based surrogate key, or null for an unknown category."""
    position = array_position(lit(list(config.EVENT_CATEGORIES)), category)
    return when(position > 0, position).cast("tinyint")


def category_prefix(category: str) -> str:
    """Return the column name prefix for the category."""
    return category.partition("_")[0]


def max_severity_where(condition: Column) -> Column:
    """Aggregate the maximum severity of events matching `condition`, defaulting to 0."""
    return coalesce(F.max(when(condition, col("severity"))), lit(0)).cast("tinyint")


def mentions_keyword(
    columns: Sequence[str] = ("location", "event_summary"),
    keywords: Sequence[str] = config.CHOKEPOINT_KEYWORDS,
) -> Column:
    """Check whether any of the lowercased columns contains any of the keywords. Never returns null."""
    text = lower(concat_ws("\n", *columns))
    return reduce(operator.or_, map(text.contains, keywords))


def fingerprint_text(event_date: Column, summary: Column) -> Column:
    return concat(coalesce(event_date, lit("")), lit("-"), coalesce(summary, lit("")))


def fingerprint(event_date: Column, summary: Column) -> Column:
    """Compute `url_hash`, the deduplication key shared by reports of the same event."""
    return md5(fingerprint_text(event_date, summary))


def normal_name(name: Column) -> Column:
    """Trim and lowercase an actor or location name, returning null if it is blank."""
    trimmed = trim(name)
    return when(trimmed != "", lower(trimmed))


def distinct_actors() -> Column:
    """Return the event's distinct normalized actor names."""
    return array_distinct(
        F.filter(transform("actors", normal_name), lambda name: name.isNotNull())
    )
