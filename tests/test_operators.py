"""Generic operators against brute-force answers computed in plain Python."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from examforge.functions.codes import any_flag
from examforge.operators.joins import join_on_key_map
from examforge.operators.ordering import dense_key, forward_fill
from examforge.operators.versions import repeated_keys, split_repeated


def test_dense_key_orders_by_code_point_and_is_dense(spark):
    values = ["b", "a", "", "ã", "A", "a ", "z", "Z", "ab"]
    df = spark.createDataFrame([(v, str(i % 3)) for i, v in enumerate(values)], "k1 string, k2 string")
    got = {(r["k1"], r["k2"]): r["id"] for r in dense_key(df, ["k1", "k2"], "id", partitions=3).collect()}
    expected = sorted(got, key=lambda t: (t[0].encode("utf-8"), t[1].encode("utf-8")))
    assert [got[k] for k in expected] == list(range(1, len(values) + 1))


@settings(max_examples=5, deadline=None)
@given(st.sets(st.text(alphabet="abcXY é", max_size=4), min_size=1, max_size=40),
       st.integers(min_value=1, max_value=7))
def test_dense_key_ignores_partitioning(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(parts)
    got = dense_key(df, ["k"], "id", partitions=parts).collect()
    ordered = sorted(keys, key=lambda s: s.encode("utf-8"))
    assert sorted((r["id"], r["k"]) for r in got) == list(enumerate(ordered, start=1))


def test_forward_fill_is_idempotent_and_keeps_leading_nulls(spark):
    rows = [("w", 1, None), ("w", 2, "A"), ("w", 3, None), ("w", 4, "B"), ("w", 5, None),
            ("v", 1, "C"), ("v", 2, None)]
    df = spark.createDataFrame(rows, "w string, n int, name string")
    once = forward_fill(df, ["name"], ["n"], ["w"])
    twice = forward_fill(once, ["name"], ["n"], ["w"])
    got = sorted(tuple(r) for r in once.collect())
    assert got == sorted([("w", 1, None), ("w", 2, "A"), ("w", 3, "A"), ("w", 4, "B"),
                          ("w", 5, "B"), ("v", 1, "C"), ("v", 2, "C")])
    assert sorted(tuple(r) for r in twice.collect()) == got


def test_any_flag_skips_unknowns(spark):
    df = spark.createDataFrame([(None, None), (False, None), (True, None), (False, False)],
                               "a boolean, b boolean")
    got = [r[0] for r in df.select(any_flag(F.col("a"), F.col("b"))).collect()]
    assert got == [None, False, True, False]


def test_key_map_join_treats_null_and_blank_alike_and_salts(spark):
    rows = spark.createDataFrame([("1", None), ("1", ""), ("2", "x"), ("1", None)], "a string, b string")
    key_map = spark.createDataFrame([("1", "", 10), ("2", "x", 20)], "a string, b string, id int")
    for bound in (10, 0):  # broadcast, then the shuffle path
        got = sorted(r["id"] for r in join_on_key_map(rows, key_map, ["a", "b"], "id",
                                                      max_broadcast_rows=bound).collect())
        assert got == [10, 10, 10, 20]


def test_large_key_map_is_exchanged_once_and_without_its_values(spark, capsys):
    rows = spark.createDataFrame([("x", ""), (None, "x"), ("x", None), ("", "")], "a string, b string")
    key_map = spark.createDataFrame([("x", "", 1), ("", "x", 2), ("", "", 3)], "a string, b string, id int")
    joined = join_on_key_map(rows, key_map, ["a", "b"], "id", max_broadcast_rows=0).select("id")
    joined.explain()
    plan = capsys.readouterr().out
    assert sorted(r["id"] for r in joined.collect()) == [1, 1, 2, 3]
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2 and "explode" not in plan
    assert not any(f"{c}#" in line for line in exchanges for c in ("_k0", "_k1"))


def test_frequent_keys_of_a_large_key_map_are_broadcast(spark, capsys):
    values = ["often"] * 5 + [None, ""] * 2 + ["once", "twice", "twice"]
    rows = spark.createDataFrame([(n, v) for n, v in enumerate(values)], "n int, a string")
    key_map = spark.createDataFrame([("often", 1), ("", 2), ("twice", 3), ("once", 4), ("unused", 5)], "a string, id int")
    ids = {"often": 1, None: 2, "": 2, "twice": 3, "once": 4}
    for bound in (1, 2, 3, 4):
        joined = join_on_key_map(rows, key_map, ["a"], "id", max_broadcast_rows=bound)
        assert sorted(tuple(r) for r in joined.select("n", "id").collect()) == [(n, ids[v]) for n, v in enumerate(values)]
        assert joined.columns == ["n", "a", "id"]
    joined.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def _rows(seed=3, n=400):
    rnd = random.Random(seed)
    return [(rnd.choice(["g1", "g2", "g3", None]), rnd.choice([None] + [x / 2 for x in range(30)]),
             f"k{i}") for i in range(n)]


def test_projection_helpers(spark):
    from examforge.operators.projection import (MissingColumnsError, cast_all_string, fill_columns,
                                                filter_equals, filter_in, rename_positional,
                                                require_columns, select_renamed)
    df = spark.createDataFrame([(1, None, "x"), (2, 2.5, None)], "a int, b double, c string")
    assert rename_positional(df, ["p", "q"]).columns == ["p", "q", "c"]
    assert dict(cast_all_string(df).dtypes) == {"a": "string", "b": "string", "c": "string"}
    filled = fill_columns(df, ["b", "c"], 0).collect()
    assert [(r["b"], r["c"]) for r in filled] == [(0.0, "x"), (2.5, "0")]
    assert filter_equals(df, "a", 2).count() == 1 and filter_in(df, "a", [1, 2]).count() == 2
    assert select_renamed(df, [("a", "A"), (F.col("c"), "C")]).columns == ["A", "C"]
    with pytest.raises(MissingColumnsError):
        require_columns(df, ["a", "zz"])


def test_dimension_join_salted_path_matches_broadcast(spark):
    import examforge.operators.joins as joins
    # A made-up fact where one key holds most rows.
    fact = spark.createDataFrame([(1 if i % 3 else 2, i) for i in range(300)] + [(None, 999), (7, 1000)],
                                 "fk int, v int")
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "pk int, label string")
    def rows(df):
        return sorted((r["v"], r["fk"], r["label"]) for r in df.collect())

    broadcast = rows(joins.join_dimension(fact, dim, "fk", "pk", ["label"]))
    original = joins.is_small
    joins.is_small = lambda df, *a, **k: False
    try:
        salted = rows(joins.join_dimension(fact, dim, "fk", "pk", ["label"]))
    finally:
        joins.is_small = original
    assert salted == broadcast and len(salted) == 302


def test_only_repeated_keys_are_compared(spark):
    rows = [(i, "a", 0) for i in range(1000)] + [(7, "a", 1), (None, "a", 0), (None, "a", 1), (8, None, 0)]
    df = spark.createDataFrame(rows, "id int, part string, version int")
    known = repeated_keys(df, ["id", "part"]).localCheckpoint()
    once, repeated = split_repeated(df, ["id", "part"], known)
    assert sorted((r.id or -1, r.version) for r in repeated.collect()) == [(-1, 0), (-1, 1), (7, 0), (7, 1)]
    assert once.count() == 1000
