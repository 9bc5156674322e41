"""Expressions over coded (categorical) text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_code(c: Column | str, type_name: str = "smallint") -> Column:
    """A code as an integer; NULL when the text is not an integer of that type."""
    return _col(c).try_cast(type_name)


def code_compare(c: Column | str, code: int) -> Column:
    """True when the code, read as an integer, equals ``code``; NULL when it is not an integer."""
    return to_code(c, "int") == F.lit(code)


def any_flag(*conds: Column) -> Column:
    """OR that skips unknowns: true if any is true, false if none is true and one is false,
    NULL only when every condition is NULL (``greatest`` ignores NULL arguments)."""
    if len(conds) == 1:
        return conds[0]
    return F.greatest(*conds)
