"""Ranked lexical search for a set of queries, straight from the texts, without an index.

An Aho-Corasick automaton holds every term of the queries, guarded by a blank on both sides,
so it finds whole terms only. Each task gets the automaton and reads its documents twice:

1. for the statistics of the corpus: documents, terms, and the documents that hold a term;
2. for the scores: the automaton's hits are counted and mapped to the queries that hold the
   term, and each task keeps the best documents of each query.

Only a few rows per task and query leave the tasks. Queries come in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examforge.llm.common import checkpointed, documents, texts

#: A-Z in lower case; what is no letter or digit is a blank, and bytes of non-ASCII characters stay.
TERMS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
IN_TERM = bytes(int(b != 32) for b in TERMS)
#: Bytes of query text in one block, and bytes of documents and scores that a task holds at once.
BLOCK, CHUNK, SCORES = 1 << 18, 1 << 20, 1 << 21
#: Parts in which a query's best documents are first compared.
SPREAD = 64


def term_text(text: str | None) -> bytes:
    """The terms of a text, each between two blanks."""
    return b" " + (text or "").encode("utf-8", "surrogatepass").translate(TERMS) + b" "


class Queries:
    """A block of queries: the automaton of their terms, and each term's queries."""

    def __init__(self, queries: dict[int, Counter]):
        self.ids = np.array(sorted(queries), dtype=np.int64)
        terms = sorted({term for counts in queries.values() for term in counts})
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, term in enumerate(terms):
            self.automaton.add_word(f" {term.decode('latin-1')} ", number)
        self.automaton.make_automaton()
        entries = sorted((number[term], row, often) for number in [{t: i for i, t in enumerate(terms)}]
                         for row, query in enumerate(self.ids) for term, often in queries[query].items())
        term, self.query, self.often = np.array(entries, dtype=np.int64).reshape(-1, 3).T
        self.first = np.searchsorted(term, np.arange(len(terms) + 1))

    def __len__(self) -> int:
        return len(self.first) - 1

    def hits(self, batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, ...]]:
        """For some documents at a time: ids, number of terms, and (document, term, tf) of all hits."""
        for batch, values in texts(batches):
            ids, begin, rows = batch["doc_id"].to_numpy(), 0, max(1, SCORES // max(1, len(self.ids)))
            while begin < len(values):
                parts, size = [], 0
                while begin + len(parts) < len(values) and len(parts) < rows and size < CHUNK:
                    parts.append(term_text(values[begin + len(parts)]))
                    size += len(parts[-1])
                n = np.array([p.translate(IN_TERM).count(b"\0\1") for p in parts], dtype=np.int64)
                ends = np.cumsum([len(p) for p in parts])
                found = self.automaton.iter(b"".join(parts).decode("latin-1")) if len(self) else ()
                at, term = np.fromiter((x for hit in found for x in hit), dtype=np.int64).reshape(-1, 2).T
                pairs, tf = np.unique(np.searchsorted(ends, at, side="right") * len(self) + term, return_counts=True)
                yield ids[begin:begin + len(parts)], n, *np.divmod(pairs, max(1, len(self))), tf
                begin += len(parts)

    def scores(self, documents: int, doc: np.ndarray, term: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The sum of the values of each query's terms, a row for each document."""
        sizes = self.first[term + 1] - self.first[term]
        hit = np.repeat(np.arange(len(term)), sizes)
        entry = np.arange(len(hit)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + self.first[term][hit]
        total = np.zeros((documents, len(self.ids)), dtype=np.int64)
        np.add.at(total, (doc[hit], self.query[entry]), value[hit] * self.often[entry])
        return total


def _statistics(docs: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and for each query term the documents that hold it."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(queries) + 2, dtype=np.int64)
        for _, n, _, term, _ in queries.hits(batches):
            total[:-2] += np.bincount(term, minlength=len(queries))
            total[-2:] += np.count_nonzero(n), n.sum()
        some = np.flatnonzero(total)
        yield pd.DataFrame({"place": some, "total": total[some]})

    rows = docs.mapInPandas(count, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toPandas()
    total = np.zeros(len(queries) + 2, dtype=np.int64)
    total[rows["place"]] = rows["total"]
    return int(total[-2]), int(total[-1]), total[:-2]


def _best(rows: pd.DataFrame, top: int) -> pd.DataFrame:
    """The ``top`` rows of each query: highest score first, then the smallest doc_id."""
    rows = rows.sort_values(["item_id", "score", "doc_id"], ascending=[True, False, True])
    return rows[rows.groupby("item_id").cumcount() < top]


def _search(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    """The best documents of each part of ``docs``, for every query of the block."""
    n_docs, n_terms, df = _statistics(docs, queries)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(d) + 1))) for d in df], dtype=np.int64)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = pd.DataFrame({"item_id": queries.ids[:0], "doc_id": queries.ids[:0], "score": queries.ids[:0]})
        least = np.ones(len(queries.ids), dtype=np.int64)  # what a document must reach
        for ids, n, doc, term, tf in queries.hits(batches):
            length = 75 + (25 * n * n_docs) // max(1, n_terms)
            total = queries.scores(len(ids), doc, term, weight[term] * ((10 ** 9 * tf) // (1000 * tf + 12 * length[doc])))
            if len(ids) > top:
                least = np.maximum(least, np.partition(total, len(ids) - top, axis=0)[len(ids) - top])
            row, query = np.nonzero(total >= least)
            if len(row):
                best = _best(pd.concat([best, pd.DataFrame({
                    "item_id": queries.ids[query], "doc_id": ids[row], "score": total[row, query]})]), top)
                full = best.groupby("item_id")["score"].agg(["size", "min"])
                full = full[full["size"] == top]
                at = np.searchsorted(queries.ids, full.index)
                least[at] = np.maximum(least[at], full["min"])
        yield best

    return docs.mapInPandas(score, "item_id long, doc_id long, score long")


def _blocks(items: DataFrame) -> Iterator[Queries]:
    """The queries in blocks of about ``BLOCK`` bytes; the driver holds one block at a time."""
    held: dict[int, Counter] = {}
    size = 0
    for row in items.orderBy("item_id").toLocalIterator():
        if size > BLOCK and row.item_id not in held:
            yield Queries(held)
            held, size = {}, 0
        held.setdefault(row.item_id, Counter()).update(term_text(row.text).split())
        size += len(row.text or "")
    if held:
        yield Queries(held)


def search(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """item_id, rank, doc_id and score of the ``top`` documents of ``docs`` for each of ``items``.

    ``docs`` has doc_id and text, ``items`` has item_id and text. A term is a run of letters,
    digits and non-ASCII characters, in lower case as to A-Z. Rare terms weigh more, repeats
    of a term count ever less, and long documents need more of them. Documents without a term
    of the item have no row. Equal scores rank by doc_id.

    Null texts have no terms. Repeated items count once; rows of one item_id with different
    texts are one item with all their terms. Each row of ``docs`` is a document, so a repeated
    doc_id may rank more than once. Rows without an id are left out. All arithmetic is in
    64-bit integers, except for the logarithm.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    items = checkpointed(items.where("item_id is not null").select("item_id", "text").distinct())
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for queries in _blocks(items):
        found = found.union(_search(docs, queries, top))
    # Each task sends its best rows; they are thinned out before one task sees all of an item's.
    order = [F.desc("score"), F.asc("doc_id")]
    part = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD))).orderBy(*order)
    some = found.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    return (some.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
            .where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score"))


def run_lexical_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return search(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
