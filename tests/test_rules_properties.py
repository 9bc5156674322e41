"""The absence flag and mean score over random, awkward text, against the rules restated
in plain Python. All values are made up for the test."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from examforge import spec
from examforge.plans.microdata import clean_microdata

CODES = ["0", "1", "2", "4", "9", "00", " 0", "0 ", "a", "", "0.0", "-0", "+4", None]
SCORES = ["500", "500.5", "500,5", "abc", None, "", " 7", "1e3", "0", "999.9"]


def as_int(text):
    try:
        return int(text)
    except (TypeError, ValueError):
        return None


def as_float(text):
    try:
        return float(text.replace(",", "."))
    except (AttributeError, ValueError):
        return None


def expected(codes, scores):
    comparisons = [None if as_int(c) is None else as_int(c) == 0 for c in codes[:4]]
    comparisons.append(None if as_int(codes[4]) is None else as_int(codes[4]) == 4)
    if any(c is True for c in comparisons):
        flag = True
    elif any(c is False for c in comparisons):
        flag = False
    else:
        flag = None
    values = [as_float("0" if s is None else s) for s in scores]
    if any(v is None for v in values):
        return flag, None
    total = values[0]
    for v in values[1:]:
        total = total + v
    return flag, total / 5.0


row = st.tuples(st.lists(st.sampled_from(CODES), min_size=5, max_size=5),
                st.lists(st.sampled_from(SCORES), min_size=5, max_size=5))


@settings(max_examples=3, deadline=None)
@given(st.lists(row, min_size=1, max_size=60))
def test_flag_and_mean_follow_the_rules(spark, rows):
    records = []
    for i, (codes, scores) in enumerate(rows):
        rec = dict.fromkeys(spec.RAW_WITH_SOURCE)
        rec.update(NU_INSCRICAO=str(i), NU_ANO="2020", TP_ESCOLA="1")
        rec.update(dict(zip(spec.ATTENDANCE_COLUMNS + [spec.ESSAY_STATUS], codes)))
        rec.update(dict(zip(spec.SCORE_COLUMNS, scores)))
        records.append(tuple(rec[c] for c in spec.RAW_WITH_SOURCE))
    raw = spark.createDataFrame(records, ", ".join(f"{c} string" for c in spec.RAW_WITH_SOURCE))
    got = {r["NU_INSCRICAO"]: (r["Flag_Falta"], r["Nota_Media"]) for r in clean_microdata(raw).collect()}
    for i, (codes, scores) in enumerate(rows):
        assert got[str(i)] == expected(codes, scores), (codes, scores)
