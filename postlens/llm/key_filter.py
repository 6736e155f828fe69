"""A fixed-size bit set of hashed keys that every task can test, built and read by Spark alone.

Rows whose key is not in the set are certainly without a partner, so they can
stay out of a later shuffle.  A set bit may be another key's, so what passes is
still joined on the key itself.  The set has the same size however many keys
go in; when it fills up, more rows pass and results stay the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_BITS = 1 << 23


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(N_BITS))


def key_bits(keys: DataFrame, key: str) -> Column:
    """The bit set of ``keys[key]`` as a scalar subquery: an array of 64-bit words."""
    words = (keys.select(_slot(F.col(key)).alias("slot"))
             .select(F.expr("slot div 64").alias("word"), F.expr("shiftleft(1L, cast(slot % 64 as int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")))
    every = keys.sparkSession.range(N_BITS // 64).withColumnRenamed("id", "word")
    dense = (every.join(words, "word", "left")
             .agg(F.sort_array(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("all")))
    return dense.select(F.col("all.bits")).scalar()


def may_contain(bits: Column, key: Column) -> Column:
    """False only if ``key`` is certainly not in the set."""
    slot = _slot(key)
    word = F.get(bits, F.floor(slot / 64).cast("int"))
    return F.getbit(word, F.pmod(slot, F.lit(64)).cast("int")) == 1
