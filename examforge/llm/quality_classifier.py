"""Quality classifier: a hashed linear scorer trained on the label model's posteriors.

Heuristic labellers overlap and disagree; a label model weighs them, and its posteriors
are the training targets of a linear scorer over hashed text features. The scorer
generalises beyond the labellers, because it sees the shape of the text and not their
thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examforge.llm import label_model
from examforge.llm.common import (TRAINING_ROWS, checkpointed, documents, gram_counts, logistic,
                                  sample_bound, texts)
from examforge.llm.quality_rules import RULES, count_texts, votes

#: The labellers: all rules but the one on length, since a short text may still be good.
LABELLERS = tuple(rule for rule in RULES if rule != "length")
#: Hashed features; the last few buckets hold how varied and how long the text is.
BUCKETS, SPARE = 2048, 24


def _shapes() -> bytes:
    """Character classes: small letters, capitals, digits, breaks; other signs stay apart."""
    table = bytearray(range(256))
    for i in range(256):
        c = chr(i)
        table[i] = (1 if i >= 128 or "a" <= c <= "z" else 2 if "A" <= c <= "Z" else 3 if c.isdigit()
                    else 4 if i <= 32 else i)
    return bytes(table)


SHAPES = _shapes()


def features(text: str | None) -> np.ndarray:
    """Hashed shares of three-character shapes, word variety and length, as one unit vector."""
    out = np.zeros(BUCKETS, dtype=np.float32)
    if not text:
        return out
    data = text.encode("utf-8", "surrogatepass")
    counts = gram_counts(data.translate(SHAPES), BUCKETS - SPARE)
    out[:BUCKETS - SPARE] = np.sqrt(counts / max(1, counts.sum()))
    words = data.split()
    pairs = set(zip(words, words[1:], strict=False))
    out[BUCKETS - SPARE + min(11, int(12 * len(pairs) / max(1, len(words) - 1)))] = 0.7
    out[BUCKETS - 12 + min(11, len(words).bit_length())] = 0.35
    return out


def fit_scorer(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Fit the label model on all texts and the scorer on at most ``training_rows`` of them."""
    voted = checkpointed(votes(count_texts(docs)).select("doc_id", *LABELLERS))
    posterior = label_model.fit(voted, LABELLERS).probability()

    def sampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, values in texts(batches):
            rows = [features(t) for t in values]
            used = [np.flatnonzero(x) for x in rows]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spots": [u.astype(np.uint16).tobytes() for u in used],
                                "x": [x[u].tobytes() for x, u in zip(rows, used, strict=True)]})

    targets = sample_bound(voted, training_rows).select("doc_id", posterior.alias("p")).dropDuplicates(["doc_id"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = (sample_bound(docs.select("doc_id", "text"), training_rows)
            .mapInPandas(sampled, f"doc_id {kind}, spots binary, x binary").join(targets, "doc_id")
            .orderBy("doc_id").select("spots", "x", "p").limit(2 * training_rows).toPandas())
    weights = np.zeros(BUCKETS + 1, dtype=np.float32)
    if rows.empty:
        return weights
    # Few features occur in a text, and many in none: only those that do are sent and trained.
    used, column = np.unique(np.frombuffer(b"".join(map(bytes, rows["spots"])), np.uint16), return_inverse=True)
    x = np.zeros((len(rows), len(used)), dtype=np.float32)
    x[np.repeat(np.arange(len(rows)), rows["spots"].map(len) // 2), column] = np.frombuffer(
        b"".join(map(bytes, rows["x"])), np.float32)
    weights[np.append(used, BUCKETS)] = logistic(x, rows["p"].to_numpy(np.float32))
    return weights


def classify(docs: DataFrame, threshold: float = 0.5, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` with score (probability of quality, 0 to 1) and kept (at least ``threshold``).

    All columns of ``docs`` stay, except that columns named score and kept are replaced.
    Null texts and texts without a word score 0 and are not kept. Repeated rows get equal
    scores; an empty table gives an empty result.
    """
    weights = fit_scorer(docs, training_rows)
    rest = docs.drop("score", "kept")

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        out = []
        for t in column:
            logit = float(features(t) @ weights[:-1] + weights[-1]) if isinstance(t, str) and t.strip() else -np.inf
            out.append(1 / (1 + np.exp(-logit)) if logit > -700 else 0.0)
        return pd.Series(out, dtype="float64")

    return rest.withColumn("score", score("text")).withColumn("kept", F.col("score") >= threshold)


def run_quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of all documents."""
    return classify(documents(spark, tables_dir).select("doc_id", "text")).drop("text")
