"""Aggregations: counts, global and grouped means, conditional means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examforge.functions.ratios import percentage, safe_mean


def count_rows() -> Column:
    """``count(*)`` as a bigint."""
    return F.count(F.lit(1))


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true (false and NULL do not count)."""
    return F.count(F.when(cond, F.lit(1)))


def mean_columns(df: DataFrame, cols: Sequence[tuple[str, str]]) -> DataFrame:
    """One row of means, ``[(column, alias), ...]``, in a single pass."""
    return df.agg(*[safe_mean(c).alias(a) for c, a in cols])


def mean_where(df: DataFrame, specs: Sequence[tuple[str, Column, str]]) -> DataFrame:
    """One row of means that each have their own row filter: ``[(column, cond, alias)]``."""
    return df.agg(*[safe_mean(F.when(cond, F.col(c))).alias(a) for c, cond, a in specs])


def mean_by(df: DataFrame, keys: Sequence[str], col: str, out: str) -> DataFrame:
    """Grouped mean; NULL keys form their own group. Partial then final hash aggregate."""
    return df.groupBy(*keys).agg(safe_mean(col).alias(out))


def absence_percentage(flag: str = "Flag_Falta") -> Column:
    """Share of rows whose flag is true, in percent of all rows (NULL flags count below)."""
    return percentage(count_where(F.col(flag)), count_rows())
