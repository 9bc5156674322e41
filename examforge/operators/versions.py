"""Choosing one current version per key among repeated and re-sent records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examforge.llm import bloom

# Blocks of the filter of repeated keys: 16 MB at most.
FILTER = 1 << 20


def latest_version(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per ``key``: the first in ``order`` (which must make the choice total).

    One hash exchange on the key and a sort within partitions. Spark plans the
    ``row_number() = 1`` filter with a partial group limit before the exchange, so exact
    repeats are dropped map-side. Keys are registrations, a handful of rows each, so no
    window partition grows with the data.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return (df.withColumn("_version_rank", F.row_number().over(w))
            .where(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """A filter of fixed size that holds every ``key`` of more than one row.

    Only 64-bit hashes of the keys are shuffled to find them.
    """
    repeated = (df.groupBy(F.xxhash64(*key).alias("_key_hash")).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1))
    return bloom.build(repeated, "_key_hash", FILTER)


def split_repeated(df: DataFrame, key: Sequence[str], known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose ``key`` no other row has, all other rows), by the written ``repeated_keys`` of ``df``.

    A few rows that are alone may come with the others; never the reverse.
    """
    marked = bloom.possible(df.withColumn("_key_hash", F.xxhash64(*key)), "_key_hash", known, FILTER)
    hit = F.col("bloom_hit")
    return marked.where(~hit).select(*df.columns), marked.where(hit).select(*df.columns)
