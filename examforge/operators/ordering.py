"""Order-dependent operators: forward fill, row positions and dense surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def forward_fill(df: DataFrame, cols: Sequence[str], order: Sequence[str],
                 partition: Sequence[str]) -> DataFrame:
    """Carry the last non-NULL value of each column down, in ``order`` within ``partition``.

    Leading NULLs stay NULL. This undoes merged spreadsheet cells. The window is
    partitioned by file and sheet, so each task holds one worksheet.
    """
    w = (Window.partitionBy(*partition).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.select(*[
        F.last(F.col(c), ignorenulls=True).over(w).alias(c) if c in cols else F.col(c)
        for c in df.columns
    ])


def row_index(df: DataFrame, order: Sequence[str], partition: Sequence[str],
              out: str = "row_idx") -> DataFrame:
    """0-based position of each row in ``order`` within ``partition``."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w) - 1)


def dense_key(df: DataFrame, order_cols: Sequence[str], out: str,
              partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` 1..N in ascending order of ``order_cols``.

    ``df`` must already be distinct on ``order_cols`` so the order is total and the
    numbering is repeatable. A global ``row_number()`` window would pull every row into a
    single task; instead the rows are range-partitioned on the key and the result is
    fixed by a reliable checkpoint (one pass over the input; the sampled bounds cannot
    move afterwards). Each partition is then numbered locally and per-partition offsets
    (one row per partition) are added with a broadcast join.
    """
    ranged = (df.repartitionByRange(partitions, *order_cols) if partitions
              else df.repartitionByRange(*order_cols))
    ranged = ranged.withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, ["_offset"])
    local = ranged.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols)))
    numbered = local.join(F.broadcast(offsets), "_part")
    return numbered.select(
        *[c for c in df.columns],
        (F.col("_offset") + F.col("_pos")).cast("int").alias(out),
    )
