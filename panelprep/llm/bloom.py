"""A blocked Bloom filter built and probed with column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 4  # 64-bit words in a block; a key sets one bit in each of them


def _bit(key: Column, word: int) -> Column:
    """The bit a key sets in one word of its block."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.call_function("shiftrightunsigned", F.xxhash64(key, F.lit("bit")), F.lit(6 * word)).bitwiseAND(F.lit(63)).cast("int"))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def build(keys: DataFrame, key: str, blocks: int = 1 << 13) -> Column:
    """Filter of all values of ``key`` as a constant array column. It has
    ``WORDS * blocks`` numbers (256 KB by default) however many keys there are;
    more keys only let more others pass."""
    k = F.col(key)
    filled = (keys.where(k.isNotNull()).groupBy(_block(k, blocks).alias("block"))
              .agg(*(F.bit_or(_bit(k, w)).alias(f"w{w}") for w in range(WORDS))))
    every = keys.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block"))
    rows = every.join(filled, "block", "left").select("block", F.array(*(F.coalesce(f"w{w}", F.lit(0).cast("long")) for w in range(WORDS))).alias("words"))
    return rows.agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("block", "words"))), lambda r: r.words)).alias("bits")).scalar()


def may_contain(bits: Column, key: Column, blocks: int = 1 << 13) -> Column:
    """False only for keys that are not in the filter."""
    test = F.lit(True)
    for w in range(WORDS):
        bit = _bit(key, w)
        test = test & (F.get(bits, _block(key, blocks) * WORDS + w).bitwiseAND(bit) != 0)
    return test
