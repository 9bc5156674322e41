"""Near-duplicate documents by MinHash, with sequential Bayesian verification.

1. Each document's set of word n-grams gets a signature of ``BANDS * ROWS`` hashes. Documents
   whose hashes agree in a whole band are candidates: at the asked similarity, a pair misses all
   bands about once in a million times. Equal sets are one document from here on.
2. Signatures are compared batch by batch. After each batch, the matches so far give a
   posterior of the similarity, and a pair leaves once the asked one is less likely than
   ``MISS``. What is left joins documents to clusters.
3. Within a cluster the full sets decide. Documents already linked through others need no
   comparison, so a large group of copies takes about one comparison for each.

Clusters of more than ``TILE`` documents are dealt to blocks that share one document. Only
documents outside of a cluster's main group are then compared across blocks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examforge.llm.common import (BASE, checkpointed, components, documents, maybe_member, membership_bits, mixed, powers,
                                  shingle_set, texts)
from examforge.operators.joins import bounded_broadcast

#: Hashes in a band, and bands.
ROWS, BANDS = 5, 36
HASHES = ROWS * BANDS
#: Hashes that are compared before the posterior is looked at, the last ones with the full sets at hand.
BATCHES, LAST = (32, 64), HASHES
#: The chance at which a pair of the asked similarity is given up.
MISS = 1e-6
#: Documents of a bucket that are compared with each other. All documents of a larger one are a cluster.
BUCKET = 4000
#: Documents whose full sets are compared in one block.
TILE = 500
#: Copies of each linked class when classes are joined back, so that a very common one is spread.
SPREAD = 8

_DRAW = np.random.default_rng(13)
_TURN, _TIMES = _DRAW.integers(0, 1 << 63, (2, HASHES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of 64-bit hashes."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 2048):
        np.minimum(least, ((shingles[None, start:start + 2048] ^ _TURN) * _TIMES).min(axis=1), out=least)
    return least


def short(signatures: np.ndarray) -> np.ndarray:
    """One byte of each hash: unequal ones rarely look equal, and never the other way round."""
    return (mixed(signatures.copy()) & np.uint64(255)).astype(np.uint8)


def bands(signatures: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each band of each signature."""
    rows = signatures.reshape(-1, BANDS, ROWS)
    return mixed((mixed(rows.copy()) * powers(BASE, ROWS)).sum(axis=2) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def least_matches(hashes: int, percent: int, miss: float = MISS) -> int:
    """Matches among ``hashes`` below which a similarity of ``percent`` or more is less likely than ``miss``.

    With a uniform prior the posterior is a beta distribution, whose tail is a binomial sum.
    """
    p, below = percent / 100, 0.0
    for k in range(hashes + 1):
        below += math.comb(hashes + 1, k) * p ** k * (1 - p) ** (hashes + 1 - k)
        if below >= miss:
            return k
    return hashes


def profiles(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, a digest of the set, its bands and the first bytes of its signature."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, values in texts(batches):
            for start in range(0, len(batch), 1000):
                sets = [shingle_set(t, words) for t in values[start:start + 1000]]
                found = np.array([signature(s) for s in sets])
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].to_numpy()[start:start + 1000],
                    "n_shingles": [len(s) for s in sets],
                    "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                    "bands": list(bands(found)),
                    "signature": [s.tobytes() for s in short(found[:, :BATCHES[-1]])]})

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_shingles long, digest binary, bands array<long>, signature binary")


def _groups(compare: Callable[[pd.DataFrame], pd.DataFrame], keys: list[str]):
    """Calls ``compare`` with rows of whole groups; rows must come sorted by ``keys``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: pd.DataFrame | None = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if not len(rows):
                continue
            last = (rows[keys] != rows[keys].iloc[-1]).any(axis=1).to_numpy()
            cut = int(np.flatnonzero(last)[-1]) + 1 if last.any() else 0  # the last group may go on
            if cut:
                yield compare(rows.iloc[:cut])
            held = rows.iloc[cut:].reset_index(drop=True)
        if held is not None:
            yield compare(held)

    return run


def _join(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[int]:
    """Unites the groups of each pair; returns the places of the pairs that were needed for it."""
    used = []
    for k, (x, y) in enumerate(zip(a.tolist(), b.tolist(), strict=True)):
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        while parent[y] != y:
            parent[y] = y = parent[parent[y]]
        if x != y:
            parent[max(x, y)] = min(x, y)
            used.append(k)
    while (parent[parent] != parent).any():
        parent[:] = parent[parent]
    return used


def bucket_links(ids: np.ndarray, buckets: np.ndarray, signatures: np.ndarray, percent: int) -> list[tuple]:
    """Pairs (ids) that tie all candidates of the sorted ``buckets`` that pass the batches of hashes."""
    heads = np.append(0, np.flatnonzero(buckets[1:] != buckets[:-1]) + 1)
    end = np.repeat(np.append(heads[1:], len(ids)), np.diff(np.append(heads, len(ids))))
    live, parent, found, step = np.arange(len(ids)), np.arange(len(ids)), [], 1
    while len(live := live[live + step < end[live]]):
        a = live[parent[live] != parent[live + step]]
        done = 0
        for batch in BATCHES:
            matches = np.count_nonzero(signatures[a, done:batch] == signatures[a + step, done:batch], axis=1)
            total = matches if not done else total + matches
            a, total, done = a[total >= least_matches(batch, percent)], total[total >= least_matches(batch, percent)], batch
        if len(a):
            found += [(ids[k], ids[k + step]) for k in a[_join(parent, a, a + step)]]
        if step & (step - 1) == 0:  # buckets that are tied as a whole are done
            first = np.repeat(heads, np.diff(np.append(heads, len(ids))))
            open_ = np.logical_or.reduceat(parent != parent[first], heads)
            live = live[np.repeat(open_, np.diff(np.append(heads, len(ids))))[live]]
        step += 1
    return found


def candidate_clusters(sets: DataFrame, percent: int) -> DataFrame:
    """(node, component): documents that may link are in one component."""
    entries = sets.select("doc_id", "signature", F.explode("bands").alias("bucket"))
    sizes = checkpointed(entries.groupBy("bucket").agg(F.count("*").alias("n"), F.min("doc_id").alias("hub")).where("n > 1"))
    shared = entries.join(sizes, "bucket")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        signatures = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(len(rows), -1)
        return pd.DataFrame(bucket_links(rows["doc_id"].to_numpy(), rows["bucket"].to_numpy(), signatures, percent),
                            columns=["a", "b"], dtype="int64")

    near = (shared.where(f"n <= {BUCKET}").select("bucket", "doc_id", "signature").repartition("bucket")
            .sortWithinPartitions("bucket", "doc_id").mapInPandas(_groups(compare, ["bucket"]), "a long, b long"))
    large = shared.where(f"n > {BUCKET} and doc_id != hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    return components(near.union(large))


def set_links(ids: np.ndarray, groups: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple]:
    """Linked pairs (ids) that join the ``groups`` as far as links between them go."""
    _, parent = np.unique(groups, return_inverse=True)
    first = np.full(len(ids), len(ids))
    np.minimum.at(first, parent, np.arange(len(ids)))
    parent, found = first[parent], []
    sizes = np.array([len(s) for s in sets])
    signatures = short(np.array([signature(s) for s in sets])) if len(ids) > 2 else None
    for i in range(len(ids) - 1):
        rest = np.arange(i + 1, len(ids))
        rest = rest[(parent[rest] != parent[i]) & (100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i]))]
        if signatures is not None and len(rest):
            rest = rest[np.count_nonzero(signatures[rest] == signatures[i], axis=1) >= least_matches(LAST, percent)]
        if len(rest):
            there = np.concatenate([sets[j] for j in rest])
            same = sets[i][np.minimum(np.searchsorted(sets[i], there), sizes[i] - 1)] == there
            overlap = np.add.reduceat(same.astype(np.int64), np.cumsum(sizes[rest]) - sizes[rest])
            linked = rest[100 * overlap >= percent * (sizes[i] + sizes[rest] - overlap)]
            found += [(ids[i], ids[j]) for j in linked[_join(parent, np.full(len(linked), i), linked)]]
    return found


def exact_links(dealt: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) within each block of ``dealt`` (node, component, i, j, known) by the full sets.

    Nodes with equal ``known`` groups need no link between them.
    """
    bits = membership_bits(dealt.select("node").distinct(), "node")

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spot = batch["spot"].to_numpy()
            batch = batch[(bits[spot // 63] >> (spot % 63)) & 1 == 1]
            yield pd.DataFrame({"node": batch["doc_id"], "grams": [shingle_set(t, words).tobytes() for t in batch["text"]]})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, block in rows.groupby(["component", "i", "j"], sort=False):
            found += set_links(block["node"].to_numpy(), block["known"].to_numpy(),
                               [np.frombuffer(g, np.uint64) for g in block["grams"]], percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    read = (docs.where("doc_id is not null and text is not null").select("doc_id", "text", maybe_member().alias("spot"))
            .mapInPandas(sets, "node long, grams binary"))
    keys = ["component", "i", "j"]
    return checkpointed(read.join(dealt.hint("shuffle_hash"), "node").repartition(*keys).sortWithinPartitions(*keys, "node")
                        .mapInPandas(_groups(compare, keys), "a long, b long"))


def cluster_links(clusters: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, component): the groups that links form within the candidate ``clusters``."""
    tiles = checkpointed(clusters.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
                         .where("tiles > 1"))
    dealt = checkpointed(clusters.join(bounded_broadcast(tiles), "component", "left")
                         .withColumn("tiles", F.coalesce("tiles", F.lit(1)))
                         .withColumn("i", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")))
    # The first document of a cluster is in all of its blocks and ties them together.
    everywhere = F.when(F.col("node") == F.col("component"), F.expr("sequence(0, tiles - 1)")).otherwise(F.array("i"))
    blocks = dealt.select("node", "component", F.explode(everywhere).alias("i"), F.lit(0).alias("j"), F.col("node").alias("known"))
    links = exact_links(blocks, docs, words, percent)
    groups = components(links)
    large = dealt.where("tiles > 1")
    if large.isEmpty():
        return groups
    # What is not in the main group of a large cluster meets all of its other blocks.
    known = checkpointed(large.join(groups.withColumnRenamed("component", "known"), "node", "left")
                         .withColumn("known", F.coalesce("known", "node")))
    main = checkpointed(known.groupBy("component", "known").count().groupBy("component")
            .agg(F.max_by("known", F.struct("count", "known")).alias("main"), F.sum("count").alias("n"), F.max("count").alias("most"))
            .where("most < n").withColumn("strays", F.ceil((F.col("n") - F.col("most")) / TILE).cast("int")))
    open_ = known.join(bounded_broadcast(main), "component")
    j = F.pmod(F.xxhash64("node", F.lit(1)), F.col("strays")).cast("int")
    members = open_.select("node", "component", "i", F.explode(F.expr("sequence(0, strays - 1)")).alias("j"), "known")
    strays = open_.where("known != main").select("node", "component", F.explode(F.expr("sequence(0, tiles - 1)")).alias("i"),
                                                 j.alias("j"), "known")
    across = checkpointed(members.union(strays).distinct())
    return groups if across.isEmpty() else components(links.union(exact_links(across, docs, words, percent)))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    Documents link if their sets of ``words``-word n-grams have a Jaccard similarity of ``percent``
    or more. ``component_id`` is the smallest doc_id that links lead to, the document itself
    included, and that document alone is ``kept``.

    Null texts and texts without a word have an empty set and no links; a text of fewer than
    ``words`` words is one n-gram. Rows that repeat a doc_id are texts of one document; rows
    without a doc_id link with nothing and are kept.
    """
    found = checkpointed(profiles(docs, words))
    classes = checkpointed(found.where("doc_id is not null and n_shingles > 0").groupBy("digest")
                           .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")))
    single = found.join(classes.select("doc_id", "digest").hint("shuffle_hash"), ["doc_id", "digest"])
    clusters = checkpointed(candidate_clusters(single.dropDuplicates(["doc_id", "digest"]), percent))
    linked = cluster_links(clusters, docs, words, percent).withColumnRenamed("node", "doc_id")
    # Only classes that have copies or links change anything for their documents.
    known = (classes.join(linked, "doc_id", "left").where("copies > 1 or component is not null")
             .select("digest", F.coalesce("component", "doc_id").alias("component"),
                     F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("salt")))
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (found.select("doc_id", "n_shingles", "digest", salt.alias("salt")).join(known, ["digest", "salt"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of all documents that share 80 % of their four-word n-grams, and the one of each that stays."""
    return near_duplicates(documents(spark, tables_dir), words=4, percent=80)
