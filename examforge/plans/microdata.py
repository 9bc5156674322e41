"""Cleaning of raw registration lines: the 23 warehouse columns, absence flag and mean score.

A pure projection: every expression is a built-in Column function, so the whole job runs
as one whole-stage-codegen scan -> project -> write with no exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examforge import spec
from examforge.functions.codes import any_flag, code_compare
from examforge.functions.scores import parse_score_double, row_mean
from examforge.operators.projection import require_columns


def absence_flag() -> Column:
    """True when any test's attendance code is 0 or the essay status is 4.

    A NULL or non-integer code is an unknown comparison; unknowns are skipped, so the
    flag is NULL only when all five comparisons are unknown.
    """
    conds = [code_compare(c, spec.ABSENT_ATTENDANCE_CODE) for c in spec.ATTENDANCE_COLUMNS]
    conds.append(code_compare(spec.ESSAY_STATUS, spec.ABSENT_ESSAY_STATUS))
    return any_flag(*conds)


def zero_filled_score(c: str) -> Column:
    """The score text with NULL replaced by '0'."""
    return F.coalesce(F.col(c), F.lit("0"))


def mean_score() -> Column:
    """(CN + CH + LC + MT + essay) / 5 over zero-filled scores, added in that order in doubles.

    A score that does not read as a number (',' is accepted as decimal mark) makes the
    mean NULL.
    """
    return row_mean([parse_score_double(zero_filled_score(c)) for c in spec.SCORE_COLUMNS])


def clean_microdata(raw: DataFrame) -> DataFrame:
    """One cleaned row per raw line, repeats included.

    Keeps the 23 warehouse columns and ``source_file``, zero-fills the five scores as
    text and adds ``Flag_Falta`` and ``Nota_Media``. Fails if a required column is missing.
    """
    require_columns(raw, spec.CLEAN_COLUMNS, "raw microdata")
    keep = spec.CLEAN_COLUMNS + ([spec.SOURCE_FILE] if spec.SOURCE_FILE in raw.columns else [])
    cols = [zero_filled_score(c).alias(c) if c in spec.SCORE_COLUMNS else F.col(c) for c in keep]
    return raw.select(*cols, absence_flag().alias("Flag_Falta"), mean_score().alias("Nota_Media"))
