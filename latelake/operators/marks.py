"""Parting the rows of a wide table by a set of keys, without shuffling the table.

The keys are marked in a bitmap by their hash. It has a fixed size, so it can be sent to every
executor however many keys there are. A row whose place is not marked has none of the
keys. The others are compared exactly, and only they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The bitmap has two to this power places, in words of 64.
MARK_BITS = 27


def _place(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - MARK_BITS)


def part_by_hash(table: DataFrame, hashed: Column, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``table`` whose hash may be in ``hashes`` (one column), and those whose hash is not.

    The table is read once for each of the two.
    """
    bit = F.expr("shiftleft(1L, CAST(_place & 63 AS INT))")
    words = (hashes.toDF("_hash").select(_place(F.col("_hash")).alias("_place"))
             .groupBy(F.shiftright("_place", 6).alias("_word")).agg(F.bit_or(bit).alias("_marks")))
    placed = table.withColumn("_place", _place(hashed))
    found = placed.join(F.broadcast(words), F.shiftright("_place", 6) == F.col("_word"), "left")
    marked = F.coalesce(F.col("_marks").bitwiseAND(bit) != 0, F.lit(False))
    return found.where(marked).select(*table.columns), found.where(~marked).select(*table.columns)


def rows_with(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``table`` whose ``key`` is in ``keys``; NULL is in none."""
    near, _ = part_by_hash(table, F.xxhash64(key), keys.select(F.xxhash64(key)))
    return near.join(keys.select(key), key, "left_semi").select(*table.columns)


def rows_without(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``table`` whose ``key`` is not in ``keys``; NULL is in none."""
    near, rest = part_by_hash(table, F.xxhash64(key), keys.select(F.xxhash64(key)))
    return rest.union(near.join(keys.select(key), key, "left_anti").select(*table.columns))
