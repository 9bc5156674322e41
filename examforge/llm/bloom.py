"""A blocked Bloom filter of 64-bit hashes, built and asked with DataFrame functions.

Each hash belongs to one block of 64 bits and sets four of them. The number of blocks is
fixed, so the filter has a proven size whatever it holds: 16 bytes for each block.
A fuller filter only lets more rows through, which an exact join then drops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 1 << 16


def _block(h: Column, blocks: int) -> Column:
    return F.pmod(h, F.lit(blocks)).cast("int")


def _mask(h: Column) -> Column:
    """Four of the 64 bits, chosen by parts of the hash that the block does not use."""
    mask = F.lit(0).cast("long")
    for shift in (20, 27, 34, 41):
        bit = F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return mask


def build(listed: DataFrame, h: str, blocks: int = BLOCKS) -> DataFrame:
    """The filter of the hashes in column ``h``: a row (block, mask) for each block in use.

    ``blocks`` is a power of two, 2**20 at most, and must be the same when the filter is asked.
    """
    return (listed.where(F.col(h).isNotNull()).groupBy(_block(F.col(h), blocks).alias("bloom_block"))
            .agg(F.bit_or(_mask(F.col(h))).alias("bloom_mask")))


def possible(rows: DataFrame, h: str, bloom: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """``rows`` with ``bloom_hit``: false only if the hash in ``h`` is certainly not listed."""
    mask = _mask(F.col(h))
    return (rows.join(F.broadcast(bloom), _block(F.col(h), blocks) == F.col("bloom_block"), "left")
            .withColumn("bloom_hit", F.coalesce(F.col("bloom_mask").bitwiseAND(mask) == mask, F.lit(False)))
            .drop("bloom_block", "bloom_mask"))
