"""Leaving out rows that surely have no partner, before they are shuffled for a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the sieve; its 2**20 words of 64 bits are what every task receives, however many keys there are.
BITS = 26


def sifted(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """``rows`` with a boolean ``likely``: false only where ``keys`` surely lacks the ``column``'s hash.

    Both hold 64-bit hashes in ``column``.  A few rows without a partner pass, more of them the fuller
    the sieve is, so a join must follow; it finds the same as without the sieve.
    """
    place = F.pmod(column, F.lit(1 << BITS))
    word, bit = F.shiftright(place, 6), place.bitwiseAND(F.lit(63)).cast("int")
    one = F.lit(1).cast("long")
    words = keys.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", one, bit)).alias("_bits"))
    hit = F.coalesce(F.call_function("shiftright", F.col("_bits"), bit).bitwiseAND(one) == 1, F.lit(False))
    return rows.withColumn("_word", word).join(F.broadcast(words), "_word", "left").withColumn("likely", hit).drop("_word", "_bits")
