"""Language identification by the nearest of several centroids per language.

A text is a unit vector of hashed three-byte strings weighted by TF-IDF. Each language
has a few centroids, found by clustering its training texts, so that a language written
in several registers is not averaged into one point. The nearest centroid by cosine
gives the language; a text far from every centroid is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examforge.llm.common import documents, gram_counts, texts

BUCKETS = 4096
UNKNOWN = "und"
#: Everything but letters becomes a space: ASCII signs here, other signs stay.
LETTERS = bytes(i if i >= 128 or chr(i).isalpha() else 32 for i in range(256))


@dataclass(frozen=True)
class Centroids:
    """Unit centroids (one per row) with their languages, IDF weights, rejection bound."""

    languages: tuple[str, ...]
    points: np.ndarray
    idf: np.ndarray
    least_cosine: float


def gram_vector(text: str) -> np.ndarray:
    """Damped counts of the hashed three-byte strings of the lower-cased text."""
    data = text.lower().encode("utf-8", "surrogatepass").translate(LETTERS)
    return np.sqrt(gram_counts(b" " + data + b" ", BUCKETS)).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-9)


def cluster(rows: np.ndarray, clusters: int, rounds: int = 20) -> np.ndarray:
    """Unit centroids of unit ``rows``: k-means by cosine from well-spread starting rows."""
    points = [unit(rows.mean(axis=0))]
    for _ in range(1, min(clusters, len(rows))):
        points.append(rows[np.argmin(np.max(rows @ np.array(points).T, axis=1))])
    points = np.array(points)
    for _ in range(rounds):
        near = np.argmax(rows @ points.T, axis=1)
        after = np.array([unit(rows[near == k].sum(axis=0)) if (near == k).any() else points[k]
                          for k in range(len(points))])
        if np.allclose(after, points, atol=1e-5):
            break
        points = after
    return points


def fit_centroids(training: DataFrame, clusters: int = 3, rows_per_language: int = 800,
                  rejected_share: float = 0.002) -> Centroids:
    """Learn from ``training`` (doc_id, text, lang); rows without text or lang are skipped.

    Document frequencies cover all training rows. Centroids are clustered from at most
    about ``rows_per_language`` rows of each language, those with the smallest hashed
    doc_id, so rare languages are represented too.
    """
    training = training.select("doc_id", "text", "lang").where("text is not null and lang is not null")

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        df, n = np.zeros(BUCKETS, dtype=np.int64), 0
        for _, values in texts(batches):
            for text in values:
                df += gram_vector(text) > 0
                n += 1
        yield pd.DataFrame({"bucket": np.arange(BUCKETS + 1), "n": np.append(df, n)})

    counted = (training.select("text").mapInPandas(frequencies, "bucket long, n long")
               .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas().sort_values("bucket")["n"].to_numpy())
    if not len(counted) or not counted[-1]:
        return Centroids((), np.zeros((0, BUCKETS), np.float32), np.ones(BUCKETS, np.float32), 0.0)
    idf = (np.log((1 + counted[-1]) / (1 + counted[:-1])) + 0.1).astype(np.float32)

    spot = F.xxhash64("doc_id")
    first = Window.partitionBy("lang").orderBy("h")
    bounds = (training.select("lang", spot.alias("h")).withColumn("n", F.row_number().over(first))
              .where(F.col("n") <= rows_per_language).groupBy("lang").agg(F.max("h").alias("bound")))

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, values in texts(batches):
            yield pd.DataFrame({"lang": batch["lang"], "doc_id": batch["doc_id"],
                                "x": [gram_vector(t).astype(np.float16).tobytes() for t in values]})

    kind = training.schema["doc_id"].dataType.simpleString()
    rows = (training.join(F.broadcast(bounds), "lang").where(spot <= F.col("bound")).select("lang", "doc_id", "text")
            .mapInPandas(vectors, f"lang string, doc_id {kind}, x binary").toPandas().sort_values(["lang", "doc_id"]))
    languages, points, nearest = [], [], []
    for lang, own in rows.groupby("lang"):
        x = unit(np.frombuffer(b"".join(map(bytes, own["x"])), np.float16).reshape(-1, BUCKETS).astype(np.float32) * idf)
        found = cluster(x, clusters)
        languages += [lang] * len(found)
        points.append(found)
        nearest.append(np.max(x @ found.T, axis=1))
    return Centroids(tuple(languages), np.vstack(points).astype(np.float32), idf,
                     float(np.quantile(np.concatenate(nearest), rejected_share)))


def identify(docs: DataFrame, model: Centroids) -> DataFrame:
    """doc_id, lang_pred, score (cosine to the nearest centroid, 0 to 1) and rejected.

    Texts that are null or hold no letter get ``und`` and score 0. ``rejected`` marks texts
    further from every centroid than nearly all training texts; they keep the nearest
    language as a guess. Without any training rows all texts get ``und``.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, values in texts(batches):
            for start in range(0, len(batch), 256):
                part = values[start:start + 256]
                known = [bool(model.languages) and t is not None and any(map(str.isalpha, t)) for t in part]
                x = unit(np.stack([gram_vector(t if k else "") for t, k in zip(part, known, strict=True)]) * model.idf)
                cosines = x @ model.points.T if model.languages else np.zeros((len(part), 1))
                best = cosines.argmax(axis=1)
                score = np.clip(cosines.max(axis=1), 0, 1).astype(float) * np.array(known)
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].to_numpy()[start:start + 256],
                    "lang_pred": [model.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)],
                    "score": score, "rejected": score < model.least_cosine})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of all documents, learned from three quarters of them.

    Rows with held_out (by a checksum of doc_id) never take part in the training.
    """
    docs = documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify(docs, fit_centroids(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
