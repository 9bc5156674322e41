"""Quality filter by weak supervision: rules vote or abstain, and a label model decides.

No single rule can reject a text alone (apart from the two base conditions below); each
rule counts as much as its estimated accuracy.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examforge.llm import label_model
from examforge.llm.common import WORD_BREAKS, checkpointed, documents, texts

SYMBOLS = b"#*$%&|<>"
SIGNS = bytes(i for i in range(33, 127) if not chr(i).isalnum())
ODD_END = re.compile(rb"[!-/:-@\[-`{-~][!#$%&*+|<>=@^~\-/][ \t-\r]")
#: A word without any letter or digit, such as what separates the entries of a menu.
BARE_SIGNS = re.compile(rb"(?<![!-~\x80-\xff])[!-/:-@\[-`{-~]+(?![!-~\x80-\xff])")
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
RULES = ("prose", "length", "symbols", "letters", "bare_signs", "sign_ends", "repeated_lines", "repeated_words", "variety", "capitals")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
          "n_distinct_words", "n_letters", "n_sign_ends", "n_bare_signs")


def repeated_lines(data: bytes) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = data.split(b"\n")
    if len(set(lines)) == len(lines):
        return 0
    return sum(n - 1 for line, n in Counter(lines).items() if n > 1 and line.strip(WORD_BREAKS))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    often = Counter(windows)
    total, free = 0, 0  # free: the first word that is not counted yet
    for i, window in enumerate(windows):
        if often[window] > 1:
            total += i + 3 - max(i, free)
            free = i + 3
    return total


def sign_ends(data: bytes) -> int:
    """Words that end in a sign which is no plain punctuation, or in two signs."""
    return len(ODD_END.findall(data))


def text_counts(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one text; a null text has none of anything."""
    if not text:
        return (0,) * len(COUNTS)
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()

    def count(signs: bytes) -> int:
        return len(data) - len(data.translate(None, signs))

    return (len(words), len(text) - count(WORD_BREAKS), count(SYMBOLS), repeated_lines(data),
            repeated_words(words), data.count(b"\n") + 1, count(CAPITALS), len(set(words)),
            len(text) - count(WORD_BREAKS) - count(SIGNS), sign_ends(data), len(BARE_SIGNS.findall(data)))


def count_texts(docs: DataFrame) -> DataFrame:
    """doc_id and the ``COUNTS`` of every whole text; one row for each row of ``docs``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, values in texts(batches):
            out = pd.DataFrame([text_counts(t) for t in values], columns=list(COUNTS), dtype="int64")
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS))


def votes(counts: DataFrame) -> DataFrame:
    """``counts`` with a vote (1 good, -1 bad, 0 abstain) for each of the ``RULES``.

    Most rules recognise one kind of bad text and abstain otherwise; several look at each
    kind in different ways, so that the label model can see them agree.
    """
    def per_word(count):
        return F.col(count) / F.greatest(F.col("n_words"), F.lit(1))

    def bad(condition):
        return F.when(condition, -1).otherwise(0)

    letters = F.col("n_letters") / F.greatest(F.col("word_chars"), F.lit(1))
    size = per_word("word_chars")
    some_words = F.least(F.col("n_words"), F.lit(1000))
    return counts.withColumns({
        "prose": F.when((letters > 0.9) & (F.col("n_words") >= 50) & size.between(2.5, 14)
                        & (per_word("n_repeat_words") < 0.15) & (F.col("n_capitals") < 0.15 * F.col("word_chars")), 1)
        .when((letters < 0.8) | ~size.between(2, 20), -1).otherwise(0),
        "length": bad(F.col("n_words") < 20),
        "symbols": bad(per_word("n_symbols") > 0.1),
        "letters": bad(letters < 0.85),
        "bare_signs": bad(per_word("n_bare_signs") > 0.1),
        "sign_ends": bad(per_word("n_sign_ends") > 0.15),
        "repeated_lines": bad((F.col("n_dup_lines") > 2) & (F.col("n_dup_lines") > 0.3 * F.col("n_lines"))),
        "repeated_words": bad(per_word("n_repeat_words") > 0.3),
        "variety": bad(F.col("n_distinct_words") < 0.25 * some_words),
        "capitals": bad(F.col("n_capitals") > 0.4 * F.col("word_chars")),
    })


def quality_verdicts(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Judge every text: the counts, base_failed, the probability of quality, and kept.

    ``base_failed``: fewer than 50 words, or over half of the words in repeated windows.
    ``kept``: not base_failed, and a probability of at least ``threshold``. Null and empty
    texts fail; repeated rows each get a row; an empty table gives an empty result.
    """
    counted = checkpointed(votes(count_texts(docs)))
    model = label_model.fit(counted, RULES)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (counted.withColumn("base_failed", failed).withColumn("p_quality", model.probability())
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_quality") >= threshold))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "p_quality"))


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts of all documents."""
    return quality_verdicts(documents(spark, tables_dir))
