"""Helpers shared by the text operators: safe checkpoints, hashing of n-grams, components."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examforge.sources.storage import checkpoint_root

#: The characters that separate words: the space and tab to carriage return.
WORD_BREAKS = b" \t\n\v\f\r"

#: A learned model may look at this many labelled or sampled rows at most.
TRAINING_ROWS = 6000


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table of ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labels table of ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/labels.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, with its lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def texts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list]]:
    """Each pandas batch with its ``text`` column as a list of str or None."""
    for batch in batches:
        yield batch, [t if isinstance(t, str) else None for t in batch["text"]]


def sample_bound(df: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """At most about ``rows`` rows of ``df``, the ones whose hashed ``key`` is smallest.

    Only hashes travel to find the bound, so long texts are never gathered. Rows that
    share a key are taken or left together.
    """
    spot = F.xxhash64(F.col(key))
    bound = df.select(spot.alias("h")).orderBy("h").limit(rows).agg(F.max("h")).first()[0]
    return df.where(spot <= F.lit(bound)) if bound is not None else df.limit(0)


def gram_counts(data: bytes, buckets: int, piece: int = 1 << 22) -> np.ndarray:
    """How many three-byte strings of ``data`` hash to each bucket; memory stays bounded."""
    total = np.zeros(buckets, dtype=np.int64)
    for start in range(0, max(1, len(data) - 2), piece):
        part = np.frombuffer(data[start:start + piece + 2], dtype=np.uint8).astype(np.uint32)
        if len(part) > 2:
            grams = (part[:-2] << np.uint32(16)) | (part[1:-1] << np.uint32(8)) | part[2:]
            total += np.bincount(((grams * np.uint32(2654435761)) >> np.uint32(12)) % np.uint32(buckets),
                                 minlength=buckets)
    return total


def logistic(x: np.ndarray, targets: np.ndarray, rounds: int = 300, ridge: float = 1e-4) -> np.ndarray:
    """Weights of a logistic scorer (the last is the constant), by accelerated descent."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=np.float32)]).astype(np.float32)
    w = np.zeros(x.shape[1], dtype=np.float32)
    ahead, step = w, 4 / max(1.0, float((x * x).sum(axis=1).max(initial=1.0)))
    for k in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        after = ahead - step * (x.T @ (p - targets) / max(1, len(x)) + ridge * ahead)
        ahead, w = after + (k / (k + 3)) * (after - w), after
    return w.astype(np.float32)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit integers scrambled so that near values land far apart (in place if uint64)."""
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _fingerprint(edges: DataFrame) -> tuple:
    """Number and order-free checksum of edges: equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


#: Edges that one task can hold: about 16 MB. Only beyond them can a single node be too much.
TASK_EDGES = 1_000_000


def _with_least(edges: DataFrame, count: int) -> DataFrame:
    """``edges`` (a, b) with ``m``, the smallest b of each a.

    A node with very many edges would put them all into one task. The smallest neighbours of
    such nodes are broadcast instead, at most 100,000 rows, and their edges stay spread.
    """
    low = edges.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
    if count <= TASK_EDGES:
        return edges.join(low.select("a", "m"), "a")
    busy = low.where(F.col("n") > max(1000, count // 100_000)).select("a", F.col("m").alias("top"))
    spread = (edges.join(F.broadcast(busy), "a", "left").withColumn("open", F.col("top").isNull())
              .withColumn("spot", F.when(F.col("open"), F.col("a")).otherwise(F.xxhash64("b"))))
    rest = low.select(F.col("a").alias("spot"), F.lit(True).alias("open"), "m")
    return spread.join(rest, ["spot", "open"], "left").select("a", "b", F.coalesce("top", "m").alias("m"))


def components(edges: DataFrame, rounds: int = 60) -> DataFrame:
    """Connected components: (node, component), the component being its smallest node.

    ``edges`` holds (a, b) pairs of long ids in any direction. Each round every node links
    its neighbours to the smallest one it sees, which shortens paths quickly; degrees stay
    small because links are moved, never multiplied. Nodes without an edge have no row.
    """
    now = checkpointed(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .where("a > b").distinct())
    state = _fingerprint(now)
    for _ in range(rounds):
        # Larger neighbours move to the smallest neighbour (large star).
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_with_least(both, 2 * state[0]).where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        # Smaller neighbours, and the node itself, move to the smallest one (small star).
        small = (_with_least(large, 2 * state[0])
                 .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                 .select("e.a", "e.b").where("a > b").distinct())
        now = checkpointed(small)
        was, state = state, _fingerprint(now)
        if state == was:
            break
    else:
        raise RuntimeError(f"components did not settle in {rounds} rounds")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def membership_bits(ids: DataFrame, key: str = "doc_id", log2_bits: int = 23) -> np.ndarray:
    """A bit array of fixed size that holds every id; it may also hold others.

    Used to skip rows early that an exact join would drop later. Its size never grows with
    the ids: when it fills up, it merely skips less.
    """
    spot = F.expr(f"pmod(xxhash64({key}), {1 << log2_bits})")
    words = (ids.select(spot.alias("p"))
             .groupBy(F.expr("p div 63").alias("w"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(p % 63 as int)))").alias("m")).toPandas())
    bits = np.zeros((1 << log2_bits) // 63 + 1, dtype=np.int64)
    bits[words["w"].to_numpy(np.int64)] = words["m"].to_numpy(np.int64)
    return bits


def maybe_member(key: str = "doc_id", log2_bits: int = 23):
    """The column to compare with ``membership_bits``: a key's position among the bits."""
    return F.expr(f"pmod(xxhash64({key}), {1 << log2_bits})")


#: An odd multiplier and its inverse, for hashes of byte strings by their place in a text.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


@functools.lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, size: int) -> np.ndarray:
    """``base`` to the power of 0, 1, ... in 64 bits."""
    return _powers(base, 1 << max(12, int(size).bit_length()))[:size]


def prefix_hashes(data: bytes) -> np.ndarray:
    """For every n up to the length, a sum over the first n bytes; differences hash the parts."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=out[1:])
    return out


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of every word of ``data``, in order."""
    if not data:
        return np.zeros(0, dtype=np.uint64)
    letter = np.frombuffer(data.translate(IN_WORD), dtype=np.int8)
    edges = np.flatnonzero(np.diff(letter, prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    sums = prefix_hashes(data)
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts])


#: 0 for bytes that separate words, 1 for all others.
IN_WORD = bytes(int(i not in WORD_BREAKS) for i in range(256))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words, A-Z in lower case.

    A shorter text has one, its whole sequence of words; a text without words has none.
    """
    found = word_hashes((text or "").encode("utf-8", "surrogatepass").lower())
    if not len(found):
        return found
    size = min(words, len(found))
    total = np.full(len(found) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + found[k:len(found) - size + 1 + k]
    return np.unique(mixed(total))


#: Rows of ids that may be broadcast: about 16 MB.
BROADCAST_IDS = 1_000_000


def with_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """``docs`` with (left_semi) or without (left_anti) the doc_ids of the checkpointed ``ids``.

    Few ids are broadcast. Otherwise they are the hashed side of a shuffled join, and texts
    are never sorted.
    """
    few = ids.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(ids) if few else ids.hint("shuffle_hash"), "doc_id", how)
