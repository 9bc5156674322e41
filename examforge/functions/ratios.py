"""Conditional values, safe means and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def value_when(cond: Column, value: Column | str) -> Column:
    """``CASE WHEN cond THEN value END``: NULL when the condition is false or unknown."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(cond, value)


def percentage(part: Column, total: Column) -> Column:
    """100 * part / total in double precision; NULL when total is 0 or NULL."""
    return F.try_divide(part.cast("double"), total.cast("double")) * F.lit(100.0)


def safe_mean(c: Column | str) -> Column:
    """Aggregate mean as a double: exact decimal sum, then one division.

    Values count to six decimals, so neither the order of the rows nor their partitions
    change the mean, and equal scores rank equally. Empty input gives NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(c.cast("decimal(18,6)")).cast("double"), F.count(c).cast("double"))
