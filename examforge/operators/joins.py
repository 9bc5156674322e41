"""Joins: size-checked broadcasts, code decoding, key-map lookups and scalar-subquery filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examforge.functions.text import null_to_blank
from examforge.sources.storage import checkpointed

# Largest side that may be broadcast to every executor, in rows and in bytes of data.
# Lookup tables (codebook slices, dimensions, the delivery manifest) are far below it;
# anything above it is shuffled.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def _value_bytes(df: DataFrame):
    """An upper bound of each row's data size: text and binary lengths, 8 bytes otherwise."""
    sizes = []
    for name, dtype in df.dtypes:
        c = F.col(f"`{name}`")
        if dtype in ("string", "binary"):
            sizes.append(F.coalesce(F.octet_length(c), F.lit(0)))
        else:
            sizes.append(F.lit(8))
    return sum(sizes[1:], sizes[0]) if sizes else F.lit(0)


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
             max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows holding at most ``max_bytes`` of data.

    One aggregate, in which every task sends a single row. It computes ``df``, so give it
    written or checkpointed data.
    """
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(_value_bytes(df)).alias("b")).first()
    return row["n"] <= max_rows and (row["b"] or 0) <= max_bytes


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                      max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast only when the size is proven to be within the bounds."""
    return F.broadcast(df) if is_small(df, max_rows, max_bytes) else df


def decode_column(df: DataFrame, labels: DataFrame, code_col: str, out: str,
                  code_key: str = "Valor", label_key: str = "Desc_Valor") -> DataFrame:
    """Left-join a code column to its label; an unknown or NULL code gets ''.

    ``labels`` must hold one row per code (see ``plans.codebook.latest_labels``), so
    the join never multiplies rows. It is broadcast when its size is proven small,
    so ``df`` is not shuffled.
    """
    lookup = labels.select(F.col(code_key).alias("_code"), F.col(label_key).alias(out))
    joined = df.join(bounded_broadcast(lookup), F.col(code_col) == F.col("_code"), "left")
    return joined.drop("_code").withColumn(out, F.coalesce(F.col(out), F.lit("")))


def decode_columns(df: DataFrame, labels: DataFrame, mapping: Sequence[tuple[str, str]],
                   var_key: str = "Nome_Var", code_key: str = "Valor",
                   label_key: str = "Desc_Valor") -> DataFrame:
    """Decode several code columns, ``[(code column, label column), ...]``, from one labels
    table holding one row per (variable, code), the variable named like the code column.

    The table's size is checked once; every lookup is then a broadcast hash join, so
    ``df`` is not shuffled. Unknown or NULL codes get ''.
    """
    small = is_small(labels)
    for code_col, out in mapping:
        lookup = labels.where(F.col(var_key) == code_col).select(
            F.col(code_key).alias("_code"), F.col(label_key).alias(out))
        df = df.join(F.broadcast(lookup) if small else lookup, F.col(code_col) == F.col("_code"), "left")
        df = df.drop("_code").withColumn(out, F.coalesce(F.col(out), F.lit("")))
    return df


def join_on_key_map(df: DataFrame, key_map: DataFrame, cols: Sequence[str], key: str,
                    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Attach ``key`` from ``key_map`` by equality on ``cols``, NULL and '' being one value.

    ``key_map`` holds the blank-filled natural key and must be distinct on it. When it
    is proven small it is broadcast, so a hot natural key (for example the one shared
    by every registration without a school) costs nothing extra. Otherwise its most frequent
    keys are broadcast, ``max_broadcast_rows`` at most, and only the rows of the others are
    exchanged, once, by a 128-bit hash in place of the values themselves.
    """
    right = key_map.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(cols)], F.col(key))
    if is_small(right, max_broadcast_rows):
        left = df.select("*", *[null_to_blank(c).alias(f"_k{i}") for i, c in enumerate(cols)])
        on = [f"_k{i}" for i in range(len(cols))]
        return left.join(F.broadcast(right), on, "inner").drop(*on)
    on = ["_h0", "_h1"]
    left = df.select("*", *_hashes([null_to_blank(c) for c in cols]))
    hashed = right.select(*_hashes([F.col(f"_k{i}") for i in range(len(cols))]), key)
    if max_broadcast_rows < 1:
        return left.join(hashed.hint("merge"), on, "inner").drop(*on)
    used = checkpointed(hashed.join(left.groupBy(*on).agg(F.count(F.lit(1)).alias("_uses")).hint("merge"), on))
    often = F.col("_uses") >= _least_uses(used, max_broadcast_rows)
    marked = left.join(F.broadcast(used.where(often).select(*on, key)), on, "left")
    rest = (marked.where(F.col(key).isNull()).drop(key)
            .join(used.where(~often).select(*on, key).hint("merge"), on, "inner"))
    return marked.where(F.col(key).isNotNull()).drop(*on).unionByName(rest.drop(*on))


def _least_uses(used: DataFrame, most: int) -> int:
    """The least number of ``_uses`` that at most ``most`` rows of ``used`` have or exceed.

    Numbers over 10,000 count as one, so only a short list of counts is collected.
    """
    top = 10_001
    counts = dict(used.groupBy(F.least("_uses", F.lit(top)).alias("_n")).agg(F.count(F.lit(1))).collect())
    least, rows = top + 1, 0
    for uses in sorted(counts, reverse=True):
        rows += counts[uses]
        if rows > most:
            break
        least = uses
    return least


def _hashes(values: Sequence[Column]) -> list[Column]:
    """Two independent 64-bit hashes of ``values``, as ``_h0`` and ``_h1``."""
    return [F.xxhash64(F.lit(seed), *values).alias(f"_h{seed}") for seed in (0, 1)]


def join_dimension(fact: DataFrame, dim: DataFrame, fk: str, pk: str,
                   cols: Sequence[str], how: str = "left") -> DataFrame:
    """Attach dimension columns to the fact by ``fact[fk] == dim[pk]``.

    Dimensions are small and their size is checked before the broadcast hint; unmatched
    facts keep NULL dimension columns. A dimension too large to broadcast is exchanged once,
    as is the fact; Spark's adaptive execution splits the partition of a key shared by a
    large share of the fact (one school combination, one code) among tasks.
    """
    right = dim.select(F.col(pk).alias("_pk"), *cols)
    right = F.broadcast(right) if is_small(right) else right.hint("merge")
    return fact.join(right, F.col(fk) == F.col("_pk"), how).drop("_pk")


def rows_at_max(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` equals the global maximum; ties kept, NULL never qualifies.

    The maximum is an uncorrelated scalar subquery: a partial/final aggregate whose one
    value is then used as a filter, so no row is shuffled.
    """
    top = df.agg(F.max(col).alias("_max"))
    return df.join(F.broadcast(top), F.col(col) == F.col("_max"), "inner").drop("_max")
