"""Projections, renames and NULL filling."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns a job requires."""


def require_columns(df: DataFrame, cols: Iterable[str], what: str = "input") -> DataFrame:
    """Fail fast, before any data is read, when required columns are missing."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    require_columns(df, cols)
    return df.select(*cols)


def select_renamed(df: DataFrame, mapping: Sequence[tuple[str | Column, str]]) -> DataFrame:
    """Project expressions or columns under new names: ``[(source, target), ...]``."""
    return df.select(*[(F.col(s) if isinstance(s, str) else s).alias(t) for s, t in mapping])


def fill_columns(df: DataFrame, cols: Sequence[str], value) -> DataFrame:
    """Replace NULL with ``value`` in the named columns, whatever their type.

    ``DataFrame.fillna`` silently skips columns whose type differs from the value's; a
    ``coalesce`` with a literal cast to the column's own type does not.
    """
    types = dict(df.dtypes)
    out = []
    for c in df.columns:
        if c in cols:
            out.append(F.coalesce(F.col(c), F.lit(value).cast(types[c])).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def fill_all_strings(df: DataFrame, value: str = "") -> DataFrame:
    """Replace NULL with ``value`` in every string column."""
    return fill_columns(df, [c for c, t in df.dtypes if t == "string"], value)


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Name the first ``len(names)`` columns by position; the rest keep their names."""
    return df.toDF(*names, *df.columns[len(names):])


def cast_all_string(df: DataFrame) -> DataFrame:
    """Every column as text, in one projection."""
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` (a filter Spark pushes down to the scan)."""
    return df.where(F.col(col) == F.lit(value))


def filter_in(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Rows whose ``col`` is one of ``values``."""
    return df.where(F.col(col).isin(*list(values)))
