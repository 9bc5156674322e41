"""Expressions over score columns delivered as text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _dot_decimal(c: Column | str) -> Column:
    # Some senders use a comma as the decimal mark.
    return F.replace(_col(c), F.lit(","), F.lit("."))


def parse_score_double(c: Column | str) -> Column:
    """A score as a double, ',' accepted as decimal mark; NULL when it does not read as a number.

    A cast to double alone would also read words such as NaN and a number with a type letter
    (500d); a cast to decimal takes digits only.
    """
    text = _dot_decimal(c)
    return F.when(text.try_cast("decimal(38,10)").isNotNull(), text.try_cast("double"))


def parse_score_decimal(c: Column | str, precision: int = 5, scale: int = 1) -> Column:
    """A score as an exact decimal, ',' accepted as decimal mark; NULL when unreadable."""
    return _dot_decimal(c).try_cast(f"decimal({precision},{scale})")


def row_mean(cols: list[Column]) -> Column:
    """Row-wise mean over a fixed column count, adding left to right in double precision.

    Any NULL term makes the mean NULL; callers zero-fill missing scores first.
    """
    total = reduce(lambda acc, c: acc + c, [c.cast("double") for c in cols])
    return total / F.lit(float(len(cols)))
