"""Benchmark decontamination by question templates.

Numbers, names and units become typed placeholders, so a benchmark question that was
copied with other numbers or names has the same template. Documents and benchmark items
are joined on hashed five-word template windows. A pair counts if the windows cover
enough of the item and its slots are filled consistently: one value of the item always
stands for one value of the document.

The plain lower-cased words are joined in the same way. They find copies whose letter case
hides the names, and a long unbroken quote counts even if it is a small part of the item.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examforge.llm import bloom
from examforge.llm.common import checkpointed, documents

#: Words in a window, and the share of an item's words that windows must cover.
WINDOW, COVERED = 5, 0.8
#: Words of an item in an unbroken run that count whatever share of the item they are.
QUOTE = 13
#: Rows of a side that may be broadcast: 16 to 24 bytes each.
BROADCAST_ROWS = 1_000_000
NAME, NUMBER, UNIT = "\u0002", "\u0003", "\u0004"
NUMBERS = r"\d+(?:[.,]\d+)*"
#: A capitalised word in the middle of a sentence, whatever capitals follow.
NAMES = r"\p{Lu}(?<=[\p{L}\d,;] .)\p{Lu}*\p{Ll}\p{L}*"
UNITS = ("km|kg|mg|cm|mm|ml|m|g|l|s|h|min|hours?|minutes?|seconds?|days?|weeks?|years?|miles?|feet|inch(?:es)?|pounds?|"
         "meters?|metres?|litres?|liters?|grams?|dollars?|euros?|cents?|percent")


def template(text: Column) -> Column:
    """The words of a text, lower-cased, with typed placeholders for names, numbers and units."""
    marked = F.regexp_replace(F.regexp_replace(F.coalesce(text, F.lit("")), NAMES, NAME), NUMBERS, NUMBER)
    marked = F.when(F.contains(marked, F.lit(NUMBER)),
                    F.regexp_replace(marked, rf"(?<={NUMBER}| )(?<={NUMBER} ?)(?:{UNITS})(?!\p{{L}})", UNIT)).otherwise(marked)
    return F.regexp_extract_all(F.lower(marked), F.lit(rf"\p{{L}}+|[{NAME}{NUMBER}{UNIT}]"), F.lit(0))


def values(text: Column) -> Column:
    """The words and numbers that the entries of ``template`` stand for, in the same order."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(rf"{NUMBERS}|\p{{L}}+"), F.lit(0))


def windows(words: Column, size: int = WINDOW) -> Column:
    """A hash of every run of ``size`` words; none for shorter texts."""
    starts = F.sequence(F.lit(1), F.size(words) - (size - 1))
    return F.when(F.size(words) >= size, F.transform(
        starts, lambda i: F.xxhash64(*[F.element_at(words, i + k) for k in range(size)]))).otherwise(
        F.array().cast("array<long>"))


def _short_windows(rows: DataFrame, key: str, at: str, sizes: Sequence[int], whole: bool) -> DataFrame:
    """As ``_all_windows``, for items of fewer than ``WINDOW`` plain words: they are one window each."""
    words = rows.select(key, values(F.lower("text")).alias("words"))
    found = words.select(key, F.size("words").alias("n_words"), F.lit(0).alias(at), F.lit(0).cast("long").alias("h"),
                         F.lit(True).alias("plain")).limit(0)
    for size in sizes:
        some = words.where(F.size("words") == size) if whole else words
        each = some.select(key, F.size("words").alias("n_words"), F.posexplode(windows(F.col("words"), size)).alias(at, "h"))
        found = found.union(each.withColumns({"h": F.bitwise_not("h"), "plain": F.lit(True)}))
    return found


def _all_windows(rows: DataFrame, key: str, at: str) -> DataFrame:
    """``key``, n_words, ``at``, h and plain: the windows of the templates, and those of the plain words."""
    found = []
    for plain, words in ((False, template(F.col("text"))), (True, values(F.lower("text")))):
        # The words are a column of their own: an expression inside a lambda runs for every word.
        each = rows.select(key, words.alias("words")).select(
            key, F.size("words").alias("n_words"), F.posexplode(windows(F.col("words"))).alias(at, "h"))
        # Turned bits keep plain windows from meeting templates.
        found.append(each.withColumns({"h": F.bitwise_not("h") if plain else F.col("h"), "plain": F.lit(plain)}))
    return found[0].union(found[1])


def _quoted() -> Column:
    """Whether the sorted ``places`` (shift, at) hold ``QUOTE`` words in a row at one shift."""
    places, more = F.col("places"), QUOTE - WINDOW
    return F.exists(F.transform(places, lambda p, i: F.coalesce(
        (F.get(places, i + more)["shift"] == p["shift"]) & (F.get(places, i + more)["at"] == p["at"] + more),
        F.lit(False))), lambda found: found)


def _small(df: DataFrame) -> bool:
    """Whether a checkpointed table has few enough rows to be broadcast."""
    return df.count() <= BROADCAST_ROWS


def find_leaks(docs: DataFrame, benchmark: DataFrame, covered: float = COVERED) -> DataFrame:
    """doc_id, item_id and coverage of every benchmark item (item_id, text) found in a document.

    A verbatim quote of ``QUOTE`` words is enough, also with a coverage under ``covered``.
    An item of fewer than five words counts only if a document has these very words in a row;
    null texts and texts without a word match nothing. Rows that repeat a document or an item
    give one row per pair of ids. Rows without an id are skipped.
    """
    benchmark = benchmark.where("item_id is not null").select("item_id", "text")
    items = benchmark.select("item_id", template(F.col("text")).alias("item_words"), values(F.col("text")).alias("item_values"))
    n_words = F.size(values(F.lower("text")))
    short = sorted(r[0] for r in benchmark.select(n_words).where(n_words.between(1, WINDOW - 1)).distinct().collect())
    item_windows = checkpointed(_all_windows(benchmark, "item_id", "at")
                                .union(_short_windows(benchmark, "item_id", "at", short, whole=True)))
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    hashes = _all_windows(docs, "doc_id", "there")
    if short:
        hashes = hashes.union(_short_windows(docs, "doc_id", "there", short, whole=False))
    hashes = hashes.select("doc_id", "there", "h")
    if _small(item_windows):
        hits = hashes.join(F.broadcast(item_windows), "h")
    else:  # drop nearly all windows without a shuffle, then join the rest
        passed = bloom.possible(hashes, "h", bloom.build(item_windows, "h")).where("bloom_hit").drop("bloom_hit")
        hits = passed.join(item_windows, "h")
    words_hit = F.size(F.array_distinct(F.flatten(F.transform(
        F.collect_set("at"), lambda at: F.sequence(at, at + (WINDOW - 1))))))
    matches = checkpointed(
        hits.groupBy("doc_id", "item_id", "plain").agg(
            F.least(F.lit(1.0), words_hit / F.max("n_words")).alias("coverage"),
            F.sort_array(F.collect_set(F.struct((F.col("there") - F.col("at")).alias("shift"), "at"))).alias("places"))
        .where((F.col("coverage") >= covered) | (F.col("plain") & _quoted()))
        .select("doc_id", "item_id", "plain", "coverage", F.array_distinct("places.shift").alias("shifts")))
    verbatim = matches.where("plain").select("doc_id", "item_id", "coverage")
    pairs = matches.where("not plain").drop("plain")

    # Only documents with a pair of templates are read again, to compare what fills the slots.
    named = pairs.join(items.dropDuplicates(["item_id"]), "item_id")
    suspects = docs.join(F.broadcast(pairs.select("doc_id").distinct()), "doc_id", "left_semi") if _small(pairs) \
        else docs.join(pairs.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_semi")
    read = suspects.dropDuplicates(["doc_id", "text"]).select(
        "doc_id", template(F.col("text")).alias("words"), values(F.col("text")).alias("values"))
    return (read.join(named, "doc_id").where(slots_agree()).select("doc_id", "item_id", "coverage")
            .union(verbatim).groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage")))


def slots_agree() -> Column:
    """Whether the item fits ``words`` at one of its ``shifts`` with equal slots filled equally.

    Slots outside the words that fit are not compared.
    """
    item, doc = F.col("item_words"), F.col("words")

    def consistent(shift):
        pairs = F.filter(F.transform(item, lambda w, i: F.struct(
            w.alias("slot"), F.get(doc, i + shift).alias("there"), F.get(F.col("item_values"), i).alias("mine"),
            F.get(F.col("values"), i + shift).alias("theirs"))),
            lambda p: p["slot"].isin(NAME, NUMBER, UNIT) & (p["slot"] == p["there"]))
        filled = F.array_distinct(F.transform(pairs, lambda p: F.struct(p["slot"], p["mine"], p["theirs"])))
        return F.size(filled) == F.size(F.array_distinct(F.transform(pairs, lambda p: F.struct(p["slot"], p["mine"]))))

    slots = F.exists(item, lambda w: w.isin(NAME, NUMBER, UNIT))
    return F.when(~slots, F.lit(True)).otherwise(F.exists("shifts", consistent))


def run_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_leaks(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
