"""Merkle manifest of a dataset: one root that commits to every row, and a proof for each.

Rows are leaves. The leaves of a language, in order of doc_id, are hashed in runs of
``FAN`` until one node remains, the language's subroot; the subroots give the root in the
same way. Siblings have fixed distances within a level, so ``lag`` and ``lead`` columns
fetch them: masked by a node's slot in its run and by the run's length, they are the proof,
and the rows of first children hash the parents.

Nodes are placed by range partitions and offsets, and each window holds the leaves of one
subtree of ``LEVELS`` levels. So no task holds a whole language, and each round of
windows leaves one row for every ``FAN ** LEVELS``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examforge.llm.common import checkpointed, documents
from examforge.operators.joins import bounded_broadcast

#: Children of a node, and levels that one round of windows climbs.
FAN, LEVELS = 8, 3
SUBTREE = FAN ** LEVELS
#: Columns that a leaf commits to, in this order.
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined parts, as lower-case hex text."""
    return F.sha2(F.concat(*parts), 256)


def leaf(values: Sequence[Column]) -> Column:
    """The leaf of a row: each value with its length in bytes before it, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length(text) == F.length(text)  # then the much faster function does the same
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, capitals, capitals.lower()))


def placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with ``pos``, counted from 0 within ``tree`` in the given order, and ``n``, the tree's nodes.

    One range partitioning: a tree may fill many partitions, and a partition may hold many trees.
    """
    ranged = checkpointed(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                          .withColumn("spot", F.monotonically_increasing_id()))
    part = F.shiftright("spot", 33)
    runs = ranged.groupBy("tree", part.alias("part")).agg(F.min("spot").alias("first"), F.count("*").alias("size"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = checkpointed(runs.select(
        "tree", "part", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("size").over(Window.partitionBy("tree")).alias("n")))
    return (ranged.withColumn("part", part).join(bounded_broadcast(offsets), ["tree", "part"])
            .withColumn("pos", F.col("spot") + F.col("shift")).drop("spot", "part", "shift"))


def _climb(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, block, pos, n, node) with ``steps``, their siblings on each level of their subtree, and ``top``.

    A step is a struct of the joined siblings to the left and to the right. ``top`` is the
    root of the subtree, and only its first row has it. Trees that end early have fewer steps.
    """
    order = Window.partitionBy("tree", "block").orderBy("pos")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    nodes = nodes.withColumn("top", F.col("node"))
    for level in range(LEVELS):
        size = FAN ** level
        count, place = F.expr(f"(n + {size - 1}) div {size}"), F.expr(f"pos div {size}")
        slot = place % FAN
        length = F.least(F.lit(FAN), count - place + slot)
        left = [F.when(slot >= k, F.lag("top", k * size).over(order)) for k in range(FAN - 1, 0, -1)]
        right = [F.when(slot + k < length, F.lead("top", k * size).over(order)) for k in range(1, FAN)]
        # Only the first leaf below a node has the node; its step then goes to the leaves after it.
        head = (F.col("pos") % size == 0) & (count > 1)
        nodes = nodes.withColumn("step", F.when(head, F.struct(
            F.concat_ws("", *left).alias("left"), F.concat_ws("", *right).alias("right"))))
        nodes = nodes.withColumn(f"step{level}", F.last("step", ignorenulls=True).over(upto) if level else F.col("step"))
        nodes = nodes.withColumn("top", F.when(~head, F.col("top")).when(
            slot == 0, digest(F.col("top"), F.col("step.right")))).drop("step")
    return nodes.withColumn("steps", F.filter(F.array(*[f"step{k}" for k in range(LEVELS)]), lambda s: s.isNotNull())) \
        .drop(*[f"step{k}" for k in range(LEVELS)])


def _with_proofs(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, pos, n, node, ...) with ``steps`` to the root of their tree, and that root as ``root``."""
    if (nodes.agg(F.max("n")).first()[0] or 0) <= 1:
        return nodes.withColumn("steps", F.array().cast("array<struct<left:string,right:string>>")) \
            .withColumn("root", F.col("node"))
    nodes = nodes.withColumn("block", F.expr(f"pos div {SUBTREE}"))
    roots = _climb(nodes.select("tree", "block", "pos", "n", "node")).where(F.col("pos") % SUBTREE == 0)
    above = _with_proofs(checkpointed(roots.select(
        "tree", F.col("block").alias("pos"), F.expr(f"(n + {SUBTREE - 1}) div {SUBTREE}").alias("n"),
        F.col("top").alias("node")))).select(
        "tree", F.col("pos").alias("block"), F.col("steps").alias("later"), "root")
    joined = nodes.join(above.hint("shuffle_hash"), ["tree", "block"])
    return _climb(joined).withColumn("steps", F.concat("steps", "later")).drop("top", "block", "later")


def folded(start: Column, steps: Column) -> Column:
    """The root that a leaf and its siblings give."""
    return F.aggregate(steps, start, lambda node, step: digest(step["left"], node, step["right"]))


def manifest(docs: DataFrame, tampered: Column | None = None) -> DataFrame:
    """doc_id, leaf, subroot, root, proof, proof_sha256, folded_root and verified of every row of ``docs``.

    ``docs`` has the ``COLUMNS``. ``proof`` lists the siblings' digests on the way to the root,
    a struct of those to the left and to the right for each level. ``tampered`` is the text as
    found at verification, by default the text itself: ``folded_root`` is the root that it and
    the proof give, and ``verified`` tells whether that is the manifest's root.

    Rows without a language form a group of their own, before all others. Rows that repeat a
    doc_id, or have none, are leaves like all others, ordered by their digest. An empty table
    has no root and no rows.
    """
    found = F.col("text") if tampered is None else tampered
    values = [F.col(c) for c in COLUMNS]
    leaves = checkpointed(docs.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), leaf(values).alias("node"),
        leaf([found if c == "text" else F.col(c) for c in COLUMNS]).alias("seen")))
    trees = _with_proofs(placed(leaves, ["doc_id", "node"])).withColumnRenamed("root", "subroot")
    languages = checkpointed(trees.where("pos = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"),
                                                           F.col("subroot").alias("node")))
    roots = _with_proofs(placed(languages, ["name"])).select(
        F.col("name").alias("tree"), F.col("steps").alias("last_steps"), "root")
    # A row holds at most some 4 KB of digests, so this is at most 200 MB.
    proofs = trees.join(bounded_broadcast(checkpointed(roots), max_rows=50_000), "tree").withColumn("proof", F.concat("steps", "last_steps"))
    flat = F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), "")
    return (proofs.select("doc_id", F.col("node").alias("leaf"), "subroot", "root", "proof",
                          F.sha2(flat, 256).alias("proof_sha256"), folded(F.col("seen"), F.col("proof")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def run_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, verified after a third of them lost its capital letters."""
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    text = F.when(changed, lower_ascii(F.col("text"))).otherwise(F.col("text"))
    return manifest(documents(spark, tables_dir), text).drop("proof")
