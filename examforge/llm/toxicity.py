"""Toxicity by a weighted finite-state grammar over clauses.

Words are read as classes: insult, threat, target, negation, speech (someone is quoted)
or other. Small transducers rewrite the classes, composed into one machine that reads a
clause from the left and one that reads it from the right, since a target or a mark of
reported speech may stand on either side. An insult aimed at a target weighs differently
from a bare, a denied or a quoted one. The lexicon of insults
is learned as word stems from labelled texts, so inflected forms count, and so are the
weights of the findings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examforge.llm.common import documents, labels, logistic, sample_bound, texts

#: Least and most letters of a stem: words with the same first letters share an entry.
#: Shorter words are entries of their own.
SHORTEST, LONGEST = 4, 9
#: Labelled rows that the lexicon and the weights are learned from, at most.
LABELLED_ROWS = 20_000
#: Words of classes that carry grammar rather than abuse, in the corpus's languages.
GRAMMAR = {
    "threat": "kill hurt destroy punch töten tuer matar golpear",
    "target": "you your yourself they them he she du dich dein sie ihr tu toi vous votre tú usted eres ustedes",
    "negation": "not never no nobody nicht kein keine nie pas jamais ni nunca jamás",
    "speech": "said says wrote quoted claimed called sagte schrieb dit écrit dijo escribió",
}
FINDINGS = ("insult", "aimed_insult", "threat", "aimed_threat", "denied", "quoted", "slight", "several")
WORD = re.compile(r"[^\W\d_]+")
CLAUSE = re.compile(r"[.!?;\n]+")

#: A transducer: state -> class read -> (next state, class written). Classes without an
#: entry are written as they are; "*" gives their next state.
Transducer = Mapping[int, Mapping[str, tuple[int, str]]]


def soon_after(mark: str, insult: str, threat: str, reach: int = 3) -> Transducer:
    """Rewrites an insult or threat that comes within ``reach`` words after a ``mark``."""
    table = {0: {mark: (reach, "other"), "*": (0, "")}}
    for left in range(1, reach + 1):
        table[left] = {"insult": (0, insult), "threat": (0, threat), mark: (reach, "other"), "*": (left - 1, "")}
    return table


NEGATED = soon_after("negation", "denied", "denied")
AIMED_BEFORE = soon_after("target", "aimed_insult", "aimed_threat")
REPORTED: Transducer = {
    0: {"speech": (1, "other"), "*": (0, "")},
    1: {"insult": (1, "quoted"), "threat": (1, "quoted"), "speech": (1, "other"), "*": (1, "")},
}
AIMED: Transducer = {
    0: {"target": (1, "other"), "*": (0, "")},
    1: {"insult": (1, "aimed_insult"), "threat": (1, "aimed_threat"), "target": (1, "other"), "*": (1, "")},
}
CLASSES = ("insult", "slight", "threat", "target", "negation", "speech", "denied", "quoted", "other")


def composed(*machines: Transducer) -> dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], str]]:
    """One table that sends every class through all machines, each reading the last one's output."""
    table, open_states = {}, [(0,) * len(machines)]
    while open_states:
        state = open_states.pop()
        if (state, "other") in table:
            continue
        for start in CLASSES:
            written, after = start, []
            for machine, at in zip(machines, state, strict=True):
                step = machine[at].get(written)
                after.append((step or machine[at]["*"])[0])
                written = step[1] if step else written
            table[state, start] = (tuple(after), written)
            open_states.append(tuple(after))
    return table


FROM_LEFT, FROM_RIGHT = composed(REPORTED, NEGATED, AIMED), composed(REPORTED, AIMED_BEFORE)
#: What counts if the two directions differ: the first of these.
STRONGEST = ("quoted", "denied", "aimed_insult", "aimed_threat", "insult", "threat", "slight", "target", "negation", "speech", "other")


def written(table: Mapping, classes: list[str]) -> list[str]:
    """What a composed machine writes for the classes of a clause."""
    state, out = min(table)[0], []
    for start in classes:
        state, after = table[state, start]
        out.append(after)
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """Learned stems with their class (insult or slight), and the weight of each finding
    (the last one is the constant)."""

    stems: Mapping[str, str]
    weights: np.ndarray


def word_classes() -> dict[str, str]:
    return {word: kind for kind, words in GRAMMAR.items() for word in words.split()}


def stems_of(text: str | None) -> set[str]:
    """Every possible stem of the words of a text."""
    return {w[:n] for w in set(WORD.findall((text or "").lower()))
            for n in range(min(len(w), SHORTEST), min(len(w), LONGEST) + 1)}


class Grammar:
    """Finds the weighted patterns of a text with the composed machine."""

    def __init__(self, stems: Mapping[str, str]):
        self.stems, self.classes = stems, word_classes()
        self.heads = frozenset(s[:SHORTEST] for s in stems)
        self.threats = frozenset(GRAMMAR["threat"].split())

    def _stem(self, word: str) -> str | None:
        lengths = range(min(len(word), SHORTEST), min(len(word), LONGEST) + 1)
        return next((word[:n] for n in lengths if word[:n] in self.stems), None)

    def findings(self, text: str | None) -> np.ndarray:
        """Which ``FINDINGS`` a text has (1 or 0 each)."""
        out = np.zeros(len(FINDINGS), dtype=np.float32)
        if not text:
            return out
        lower = text.lower()
        words = set(WORD.findall(lower))
        abusive = {w: self.stems[stem] for w in words if w[:SHORTEST] in self.heads and (stem := self._stem(w))}
        if not abusive and self.threats.isdisjoint(words):  # nothing that the grammar could find
            return out
        for clause in CLAUSE.split(lower):
            classes = [abusive.get(word) or self.classes.get(word, "other") for word in WORD.findall(clause)]
            if any(c in ("insult", "threat", "slight") for c in classes):
                both = zip(written(FROM_LEFT, classes), written(FROM_RIGHT, classes[::-1])[::-1], strict=True)
                for found in {min(pair, key=STRONGEST.index) for pair in both}.intersection(FINDINGS):
                    out[FINDINGS.index(found)] = 1
        out[FINDINGS.index("several")] = len(abusive) > 1
        return out


def learn_stems(sample: DataFrame, least_texts: int = 4) -> dict[str, str]:
    """Stems that tell toxic texts apart: insults are 40 times as common there, slights 8 times."""
    def of_toxic(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, values in texts(batches):
            found = Counter(stem for text in values for stem in stems_of(text))
            yield pd.DataFrame({"stem": pd.Series(list(found), dtype=object), "n": list(found.values())})

    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic = {r.stem: r.n for r in sample.where("toxic = 1").select("text").mapInPandas(of_toxic, "stem string, n long")
             .groupBy("stem").agg(F.sum("n").alias("n")).where(F.col("n") >= least_texts).collect()}

    def of_clean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, values in texts(batches):
            found = Counter(stem for text in values for stem in stems_of(text) if stem in toxic)
            yield pd.DataFrame({"stem": pd.Series(list(found), dtype=object), "n": list(found.values())})

    clean = {r.stem: r.n for r in sample.where("toxic = 0").select("text").mapInPandas(of_clean, "stem string, n long")
             .groupBy("stem").agg(F.sum("n").alias("n")).collect()}
    out: dict[str, str] = {}
    for stem in sorted(toxic, key=len):
        ratio = (toxic[stem] / (totals.get(1, 0) + 1)) / ((clean.get(stem, 0) + 0.5) / (totals.get(0, 0) + 1))
        if ratio >= 8 and not any(out.get(stem[:n]) == "insult" for n in range(SHORTEST, len(stem))):
            out[stem] = "insult" if ratio >= 40 else "slight"
    return out


def learn(training: DataFrame) -> ToxicityModel:
    """Learn from ``training`` (doc_id, text, toxic 0 or 1); rows without a label are skipped.

    The caller bounds the rows (see ``LABELLED_ROWS``). Without toxic rows the lexicon is
    empty and every score is low.
    """
    sample = training.select("doc_id", "text", "toxic").where("toxic is not null")
    stems = learn_stems(sample)
    grammar = Grammar(stems)

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, values in texts(batches):
            x = np.array([grammar.findings(t) for t in values], dtype=int).reshape(-1, len(FINDINGS))
            yield pd.DataFrame(x, columns=list(FINDINGS)).assign(toxic=batch["toxic"].to_numpy())

    fields = ", ".join(f"{f} int" for f in FINDINGS)
    seen = (sample.select("text", "toxic").mapInPandas(found, f"{fields}, toxic int")
            .groupBy(*FINDINGS).agg(F.avg("toxic").alias("p"), F.count("*").alias("n")).orderBy(*FINDINGS).toPandas())
    if seen.empty:
        return ToxicityModel(stems, np.append(np.zeros(len(FINDINGS), np.float32), np.float32(-4)))
    repeats = np.maximum(1, (2000 * seen["n"] / seen["n"].sum()).round().astype(int))
    rows = seen.loc[seen.index.repeat(repeats)]
    return ToxicityModel(stems, logistic(rows[list(FINDINGS)].to_numpy(np.float32), rows["p"].to_numpy(np.float32),
                                         rounds=2000))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1), predicted (1 from a score of 0.5) and the findings' names.

    Null and empty texts have no findings and get the score of such texts; repeated rows
    get equal scores.
    """
    grammar = Grammar(model.stems)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, values in texts(batches):
            x = np.array([grammar.findings(t) for t in values]).reshape(-1, len(FINDINGS))
            score = 1 / (1 + np.exp(-(x @ model.weights[:-1] + model.weights[-1]).astype(float)))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].to_numpy(), "score": score, "predicted": (score >= 0.5).astype("int32"),
                "findings": [[f for f, on in zip(FINDINGS, row, strict=True) if on] for row in x]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {kind}, score double, predicted int, findings array<string>")


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from labelled ones that are not held out."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    known = sample_bound(labels(spark, tables_dir).where(~held_out & F.col("toxic").isNotNull()), LABELLED_ROWS)
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = learn(docs.join(F.broadcast(known), "doc_id"))  # at most LABELLED_ROWS ids and labels
    return (score_toxicity(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score", "predicted", "findings"))
