"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing space characters only; tabs and line feeds stay."""
    return F.trim(_col(c))


def remove_newlines(c: Column | str) -> Column:
    """Delete every line feed, with no replacement (a character mapping, no regex)."""
    return F.translate(_col(c), "\n", "")


def sentinel_to_null(c: Column | str, token: str = "nan") -> Column:
    """Turn a value that is exactly ``token`` into NULL."""
    c = _col(c)
    return F.when(c == F.lit(token), F.lit(None).cast("string")).otherwise(c)


def null_to_blank(c: Column | str) -> Column:
    """NULL becomes '' so that NULL and '' are one key value."""
    return F.coalesce(_col(c), F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    """'' becomes NULL."""
    return F.nullif(_col(c), F.lit(""))
