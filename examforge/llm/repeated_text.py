"""Repeated passages by longest-previous-factor arrays, whatever the size of the corpus.

In suffix order, the neighbours of a position tell the longest string that also starts at
an earlier (or a later) position. Only passages of a given length or more matter, so:

1. Every window of that length is known by the smallest hash among its short grams, and
   neighbouring windows with the same one form a stretch. Equal windows have equal hashes,
   so they can only be in stretches with the same hash: its bucket.
2. Stretches that are alone in their bucket repeat nothing. Stretches that occur as a whole
   more than once repeat everywhere. Counting decides both.
3. What is left are the edges of repeated passages. Their bytes meet by bucket, are put in
   suffix order, and the arrays give the windows that occur earlier or later.
4. A passage that very many documents hold would fill one bucket with its edges. There the
   windows are counted by their hashes instead, which takes time in proportion to the edges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examforge.llm.common import (INVERSE, checkpointed, documents, maybe_member, membership_bits, mixed, powers,
                                  prefix_hashes)
from examforge.operators.joins import bounded_broadcast

#: Bytes of the grams whose smallest hash names a window.
GRAM = 64
#: Windows in one stretch at most; longer ones are cut.
STRETCH = 4096
#: Stretches of one bucket that are put in suffix order together; those of larger ones are counted by window.
TILE = 2000
#: Bytes that are put in suffix order together.
BLOCK = 1_000_000


def stretches(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Start, size in bytes, bucket and content hash of each stretch, and whether it may repeat within itself."""
    sums = prefix_hashes(data)
    back = powers(INVERSE, len(data) + 1)
    grams = mixed((sums[GRAM:] - sums[:-GRAM]) * back[:len(data) - GRAM + 1])
    least, reach, width = grams, 1, length - GRAM + 1
    while reach < width:  # the smallest of ever more grams from each position on
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    ends = np.append(starts[1:], len(least))
    if (ends - starts).max() > STRETCH:
        starts = np.unique(np.concatenate([np.arange(a, b, STRETCH) for a, b in zip(starts, ends, strict=True)]))
        ends = np.append(starts[1:], len(least))
    sizes = ends - starts + length - 1
    bucket = least[starts]
    inner = np.array([np.count_nonzero(grams[a:b + width - 1] == h) > 1
                      for a, b, h in zip(starts.tolist(), ends.tolist(), bucket, strict=True)])
    whole = mixed((sums[starts + sizes] - sums[starts]) * back[starts] + sizes.astype(np.uint64))
    return starts, sizes, bucket.view(np.int64), whole.view(np.int64), inner


def factor_arrays(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each start, whether its ``length`` bytes also start at an earlier, and at a later one.

    Ranks in suffix order come from doubling: the rank of 2n bytes from those of their halves.
    Starts that share ``length`` bytes are neighbours in that order, sorted by position, so the
    previous smaller position is the one before and the next larger one the one after.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    keys = np.zeros(len(data), dtype=np.uint64)
    for k in range(8):
        keys = (keys << np.uint64(8)) | padded[k:len(data) + k]
    depth = 8
    while True:
        order = np.argsort(keys)
        ranks = np.zeros(len(keys), dtype=np.uint64)
        ranks[order[1:]] = np.cumsum(keys[order[1:]] != keys[order[:-1]], dtype=np.uint64)
        if 2 * depth >= length:
            break
        ahead = np.zeros_like(ranks)
        ahead[:-depth] = ranks[depth:]
        keys, depth = (ranks << np.uint64(32)) | ahead, 2 * depth
    last = (ranks[starts] << np.uint64(32)) | ranks[starts + length - depth]
    order = np.argsort(last, kind="stable")
    same = last[order[1:]] == last[order[:-1]]
    earlier, later = np.zeros(len(starts), dtype=bool), np.zeros(len(starts), dtype=bool)
    earlier[order[1:]], later[order[:-1]] = same, same
    return earlier, later


def _edges(length: int):
    """Compares the stretches of whole buckets and yields the repeated spans of the single ones."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows["bytes"].str.len().to_numpy()
        data = np.frombuffer(b"".join(rows["bytes"]), dtype=np.uint8)
        first = np.cumsum(sizes) - sizes
        windows = sizes - length + 1
        owner = np.repeat(np.arange(len(rows)), windows)
        inside = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        earlier, later = factor_arrays(data, first[owner] + inside, length)
        hit = np.flatnonzero((earlier | later) & rows["single"].to_numpy()[owner])
        cut = np.flatnonzero((np.diff(hit) != 1) | (np.diff(owner[hit]) != 0)) + 1 if len(hit) else hit
        a, b = hit[np.concatenate([[0], cut])] if len(hit) else hit, hit[np.append(cut - 1, -1)] if len(hit) else hit
        at = rows["start"].to_numpy()[owner[a]]
        return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[owner[a]], "start": at + inside[a],
                             "end": at + inside[b] + length})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: pd.DataFrame | None = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            keys = rows["bucket"].to_numpy()
            heads = np.append(0, np.flatnonzero(keys[1:] != keys[:-1]) + 1)  # where a bucket starts
            size, begin = np.append(0, rows["bytes"].str.len().cumsum()), 0
            for head, after in zip(heads, heads[1:], strict=False):
                if size[after] - size[begin] > BLOCK and head > begin:
                    yield compare(rows.iloc[begin:head].reset_index(drop=True))
                    begin = head
            if len(rows) and heads[-1] > begin:
                yield compare(rows.iloc[begin:heads[-1]].reset_index(drop=True))
            held = rows.iloc[heads[-1]:] if len(rows) else None  # the last bucket may go on
        if held is not None:
            yield compare(held.reset_index(drop=True))

    return run


def _counted(parts: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, end) of the repeated spans in the single ones of ``parts``, by the hashes of their windows."""
    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                sums = prefix_hashes(row.bytes)
                found = mixed((sums[length:] - sums[:-length]) * powers(INVERSE, len(row.bytes))[:len(sums) - length])
                yield pd.DataFrame({"doc_id": row.doc_id, "stretch": row.start, "single": row.single,
                                    "at": row.start + np.arange(len(found)), "h": found.view(np.int64)})

    windows = checkpointed(parts.select("doc_id", "start", "single", "bytes").mapInPandas(
        hashes, "doc_id long, stretch int, single boolean, at int, h long"))
    often = checkpointed(windows.groupBy("h").count().where("count > 1").select("h"))
    # Neighbouring windows differ from their place in the order by the same number.
    order = Window.partitionBy("doc_id", "stretch").orderBy("at")
    return (windows.where("single").join(bounded_broadcast(often), "h").withColumn("run", F.col("at") - F.row_number().over(order))
            .groupBy("doc_id", "stretch", "run").agg(F.min("at").alias("start"), (F.max("at") + length).alias("end"))
            .select("doc_id", "start", "end"))


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """(doc_id, start, end): bytes of ``docs`` (doc_id, text) in a string of ``length`` that also
    starts elsewhere. Spans of one document may touch or overlap."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), 500):
                parts = []
                for doc_id, text in zip(batch["doc_id"][begin:begin + 500], batch["text"][begin:begin + 500], strict=True):
                    data = text.encode("utf-8", "surrogatepass")
                    if len(data) >= length:
                        start, size, bucket, whole, inner = stretches(data, length)
                        parts.append(pd.DataFrame({"doc_id": doc_id, "start": start, "size": size, "bucket": bucket,
                                                   "whole": whole, "inner": inner}, copy=False))
                if parts:
                    yield pd.concat(parts, ignore_index=True)

    texts = docs.where(f"doc_id is not null and octet_length(text) >= {length}").select("doc_id", "text")
    found = checkpointed(texts.mapInPandas(
        cut, "doc_id long, start int, size int, bucket long, whole long, inner boolean"))

    # Buckets with anything to compare, and how often each stretch occurs as a whole.
    shared = found.groupBy("bucket").agg(F.count("*").alias("n"), F.max("inner").alias("inner")).where("n > 1 or inner")
    contents = checkpointed(found.join(shared.select("bucket"), "bucket").groupBy("bucket", "whole").agg(
        F.count("*").alias("n"), F.max("inner").alias("inner"), F.min(F.struct("doc_id", "start", "size")).alias("one")))
    copies = contents.where("n > 1").select("bucket", "whole")
    complete = found.join(copies, ["bucket", "whole"]).select("doc_id", "start", (F.col("start") + F.col("size")).alias("end"))

    # Single stretches in company, or repeating within themselves, are compared by their bytes.
    company = (contents.groupBy("bucket").agg(F.count("*").alias("stretches"), F.min("n").alias("least"),
                                              F.max("inner").alias("inner"))
               .where("least = 1 and (stretches > 1 or inner)")
               .select("bucket", (F.col("stretches") > TILE).alias("large")))
    wanted = checkpointed(contents.join(company, "bucket").select(
        "one.*", "bucket", "large", (F.col("n") == 1).alias("single")))
    bits = membership_bits(wanted)

    def likely(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spot = batch["spot"].to_numpy()
            yield batch.loc[(bits[spot // 63] >> (spot % 63)) & 1 == 1, ["doc_id", "text"]].astype({"text": object})

    def read(some: DataFrame) -> DataFrame:
        lists = some.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size", "bucket", "single")).alias("parts"))
        return (texts.withColumn("spot", maybe_member()).mapInPandas(likely, "doc_id long, text string")
                .join(lists.hint("shuffle_hash"), "doc_id")
                .select("doc_id", F.encode("text", "UTF-8").alias("data"), F.explode("parts").alias("p"))
                .select("doc_id", "p.*", F.expr("substring(data, p.start + 1, p.size)").alias("bytes")))

    edges = (read(wanted.where("not large")).select("doc_id", "start", "bucket", "single", "bytes")
             .repartition("bucket").sortWithinPartitions("bucket").mapInPandas(_edges(length), "doc_id long, start int, end int"))
    large = wanted.where("large")
    if not large.isEmpty():
        edges = edges.union(_counted(read(large), length))
    return complete.union(edges)


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 for every row of ``docs`` (doc_id, text).

    Every byte in a string of ``length`` bytes that also starts elsewhere goes. Null texts
    count as empty. Rows that repeat a document repeat its text, which then goes altogether;
    rows without a doc_id are left as they are.
    """
    spans = checkpointed(repeated_spans(docs, length).groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")))
    bits = membership_bits(spans)

    def likely(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spot = batch["spot"].to_numpy()
            yield batch.loc[(bits[spot // 63] >> (spot % 63)) & 1 == 1, ["doc_id", "text"]].astype({"text": object})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, found in zip(batch["text"], batch["spans"], strict=True):
                data, kept, at, runs = text.encode("utf-8", "surrogatepass"), [], 0, 0
                for span in found:
                    if span["start"] > at or not runs:
                        kept.append(data[at:span["start"]])
                        runs += 1
                    at = max(at, span["end"])
                left = b"".join([*kept, data[at:]])
                rows.append((len(data) - len(left), runs, hashlib.sha256(left).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_removed", "n_spans", "sha"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    read = (docs.where("doc_id is not null and text is not null").select("doc_id", "text", maybe_member().alias("spot"))
            .mapInPandas(likely, "doc_id long, text string"))
    changed = (read.join(spans.hint("shuffle_hash"), "doc_id")
               .mapInPandas(cut, "doc_id long, n_removed long, n_spans long, sha string").dropDuplicates(["doc_id"]))
    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("own"))
            .join(changed, "doc_id", "left")
            .select("doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
                    F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("sha", "own").alias("kept_sha256")))


def run_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages of 400 bytes that also stand elsewhere, and whether they had any."""
    return remove_repeats(documents(spark, tables_dir)).withColumn("has_repeats", F.col("n_removed") > 0)
