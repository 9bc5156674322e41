"""Secret scan with a ledger of blobs, so that no text is scanned twice by the same rules.

Every version of a text is a blob, addressed by the SHA-256 of its content. The ledger
records which blobs the current rules have seen and what they found. A scan reads only
blobs that are new to the ledger and joins the findings back to every place (doc_id)
that holds the blob.
"""

from __future__ import annotations

import hashlib
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examforge.llm.common import documents
from examforge.sources.storage import checkpoint_root

#: Copies of each finding when findings meet the places that hold them: one blob may be
#: at a third of all places.
SPREAD = 16
#: Findings that may be broadcast: about 12 bytes each, and 64 for each blob.
BROADCAST_SPANS = 200_000


class Pattern(NamedTuple):
    """Leftmost matches of ``regex`` count if their group 1 (if any) has ``least`` characters."""

    kind: str
    regex: str
    least: int = 0


#: In the order in which findings at the same place are listed.
BASE = (
    Pattern("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    # A run of these characters that is long enough: shorter ones need not be matched first.
    Pattern("access", r"AKIA[A-Z0-9]{14,}"),
    Pattern("hex", r"[0-9a-f]{16,}"),
)
MORE = (
    Pattern("key_block", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Pattern("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Pattern("service_token", r"(?:ghp|gho|ghs|xox[abp]|sk_live|rk_live)[_-][A-Za-z0-9-]{16,}"),
)
PATTERNS = BASE + MORE
RULE_VERSION = hashlib.sha256(repr(PATTERNS).encode()).hexdigest()[:16]
SPANS = "array<struct<start:int,rank:int,end:int>>"


def spans(text: Column, pattern: Pattern, rank: int) -> Column:
    """Places of the pattern in ``text``: start and end (exclusive) in code points.

    The text between matches and the matches alternate, so their lengths give the places.
    """
    regex = F.lit(pattern.regex)
    between = F.split(text, pattern.regex, -1)
    hits = F.regexp_extract_all(text, regex, F.lit(0))
    values = F.regexp_extract_all(text, regex, F.lit(1)) if pattern.least else hits
    pieces = F.zip_with(F.slice(between, 1, F.size(hits)), F.arrays_zip(hits.alias("hit"), values.alias("value")),
                        lambda gap, m: F.struct(F.length(gap).alias("gap"), F.length(m["hit"]).alias("size"),
                                                F.length(m["value"]).alias("value")))
    none = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def add(done, piece):
        start = done["at"] + piece["gap"]
        end = start + piece["size"]
        one = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece["value"] >= pattern.least, F.concat(done["found"], one))
                        .otherwise(done["found"]).alias("found"))

    found = F.aggregate(pieces, none, add, lambda done: done["found"])
    return F.when(text.rlike(pattern.regex), found).otherwise(F.array().cast(SPANS))


def find_secrets(text: Column) -> Column:
    """All spans in ``text``, by start and then in the order of ``PATTERNS``."""
    return F.array_sort(F.concat(*[spans(text, p, i) for i, p in enumerate(PATTERNS)]))


def findings(docs: DataFrame, ledger: str, rule_version: str = RULE_VERSION) -> DataFrame:
    """(blob, spans) of the blobs in ``ledger`` with secrets, once it has seen all of ``docs``.

    ``ledger`` is a folder that all executors share; the first scan creates it. Blobs that it
    holds for ``rule_version`` are not scanned again.
    """
    spark = docs.sparkSession
    places = with_blob(docs).select("doc_id", "text", "blob")
    path = f"{ledger.rstrip('/')}/rules={rule_version}"
    schema = f"blob string, spans {SPANS}"
    fresh = places.groupBy("blob").agg(F.min("doc_id").alias("first"))
    known = _read(spark, path, schema)
    if known is not None:
        fresh = fresh.join(known.select("blob"), "blob", "left_anti")
    # One place of each new blob is read; ids are few bytes, so they are the side that is hashed.
    unseen = places.alias("p").join(fresh.alias("f").hint("shuffle_hash"),
                                    F.col("p.doc_id").eqNullSafe(F.col("f.first")) & (F.col("p.blob") == F.col("f.blob")))
    (unseen.select(F.col("p.blob").alias("blob"), find_secrets(F.coalesce("p.text", F.lit(""))).alias("spans"))
     .write.mode("append").parquet(path))
    return spark.read.schema(schema).parquet(path).where(F.size("spans") > 0).dropDuplicates(["blob"])


def with_blob(docs: DataFrame) -> DataFrame:
    """``docs`` with the SHA-256 of each text; a null text counts as an empty one."""
    return docs.withColumn("blob", F.sha2(F.coalesce("text", F.lit("")), 256))


def at_places(places: DataFrame, found: DataFrame) -> DataFrame:
    """``places`` (with a blob) and the spans found in it, or an empty array."""
    total = found.agg(F.sum(F.size("spans"))).first()[0] or 0
    if total <= BROADCAST_SPANS:
        out = places.join(F.broadcast(found), "blob", "left")
    else:
        spread = found.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        salt = F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int")
        out = places.withColumn("salt", salt).join(spread, ["blob", "salt"], "left").drop("salt")
    return out.withColumn("spans", F.coalesce("spans", F.array().cast(SPANS)))


def scan(docs: DataFrame, ledger: str) -> DataFrame:
    """doc_id, blob and spans for every row of ``docs`` (doc_id, text); see ``findings``.

    A null text counts as an empty one. Repeated rows each get a row.
    """
    docs = docs.select("doc_id", "text")
    return at_places(with_blob(docs).drop("text"), findings(docs, ledger)).select("doc_id", "blob", "spans")


def redact(docs: DataFrame, ledger: str, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; all columns and rows stay."""
    known = at_places(with_blob(docs.select("doc_id", "text", F.struct("*").alias("row"))),
                      findings(docs.select("doc_id", "text"), ledger))
    text = F.col("text")

    def cut(done, span):
        before = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= done["at"], F.concat(done["out"], before, F.lit(mask)))
                        .otherwise(done["out"]).alias("out"))

    clean = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return known.select(*[F.when(F.size("spans") > 0, clean).otherwise(text).alias("text") if c == "text"
                          else F.col("row").getField(c).alias(c) for c in docs.columns])


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The ledger's rows, or None if nothing has been written yet."""
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    if not place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place):
        return None
    return spark.read.schema(schema).parquet(path)


def listing(found: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*[F.lit(p.kind) for p in PATTERNS])
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def count_of(rank: int) -> Column:
    """How many of the found spans are of the pattern at ``rank``."""
    return F.size(F.filter("spans", lambda span: span["rank"] == rank)).cast("long")


def new_ledger(spark: SparkSession) -> str:
    """A folder for a ledger of this run, beside the session's checkpoints."""
    return f"{checkpoint_root(spark).rstrip('/')}/secret-ledger-{uuid.uuid4().hex}"


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: how many of each basic kind, their digest, and all spans."""
    found = scan(documents(spark, tables_dir), new_ledger(spark))
    base = F.filter("spans", lambda s: s["rank"] < len(BASE))
    counts = [count_of(i).alias(f"n_{p.kind}") for i, p in enumerate(BASE)]
    return found.select("doc_id", *counts, F.sha2(listing(base), 256).alias("base_sha256"),
                        listing(F.col("spans")).alias("spans"))
