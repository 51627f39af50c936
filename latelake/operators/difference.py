"""Rows that differ between two copies of a table, found through checksums.

Both tables are summed up per cell of hashed keys. The checksums do not depend on the order
of rows, so equal cells cancel out wherever their rows are stored. Cells that differ are
cut into finer ones, and only rows of those that still differ are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelake.operators.marks import part_by_hash

#: Bits of the key's hash that number a coarse cell, and a fine one.
COARSE_BITS, FINE_BITS = 16, 32


def _checksum(columns: list[str], seed: int) -> Column:
    """A hash of a whole row. Spark's hash passes over NULLs, so their places are hashed, too."""
    return F.xxhash64(F.lit(seed), *columns, *[F.col(c).isNull() for c in columns])


def _cell(bits: int) -> Column:
    return F.shiftrightunsigned("place", 64 - bits)


def _unequal_cells(rows: DataFrame, bits: int) -> DataFrame:
    """Cells whose rows do not cancel out: original rows count as +1, copied ones as -1."""
    halves = [half for c in ("first_sum", "second_sum")
              for half in (F.shiftrightunsigned(c, 32), F.col(c).bitwiseAND(F.lit(0xFFFFFFFF)))]
    sums = rows.groupBy(_cell(bits).alias("cell")).agg(
        F.sum("sign").alias("rows"), *[F.sum(F.col("sign") * half).alias(f"part{i}") for i, half in enumerate(halves)])
    return sums.where(" OR ".join(f"{c} != 0" for c in sums.columns[1:])).select("cell")


def table_difference(original: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` whose rows are not the same, equally often, in both tables.

    Returns the key, ``original_rows`` and ``copy_rows``, its rows in each table; 1 and 1
    mean that values differ. All columns are compared by name and take part in the result:
    NULL equals NULL, text is compared exactly. A NULL key is a key like others. Equal or
    empty tables give no rows. Tables with different columns are an error.
    """
    columns = original.columns
    if sorted(columns) != sorted(copy.columns):
        raise ValueError(f"the tables have different columns: {sorted(set(columns) ^ set(copy.columns))}")

    def side(table: DataFrame, sign: int) -> DataFrame:
        return table.select(
            F.lit(sign).cast("long").alias("sign"), F.col(key).alias("key"), F.struct(*columns).alias("values"),
            F.xxhash64(key).alias("place"), _checksum(columns, 1).alias("first_sum"), _checksum(columns, 2).alias("second_sum"))

    rows = side(original, 1).union(side(copy, -1))
    rows = rows.join(F.broadcast(_unequal_cells(rows, COARSE_BITS)), _cell(COARSE_BITS) == F.col("cell"), "left_semi")
    # There may be any number of fine cells. A few equal ones may stay in; their rows cancel out below.
    fine = F.xxhash64(_cell(FINE_BITS))
    rows, _ = part_by_hash(rows, fine, _unequal_cells(rows, FINE_BITS).select(F.xxhash64("cell")))
    versions = rows.groupBy("key", "values").agg(
        F.count_if(F.col("sign") > 0).alias("in_original"), F.count_if(F.col("sign") < 0).alias("in_copy"))
    found = versions.groupBy("key").agg(
        F.sum("in_original").alias("original_rows"), F.sum("in_copy").alias("copy_rows"),
        F.bool_or(F.col("in_original") != F.col("in_copy")).alias("differs"))
    return found.where("differs").select(F.col("key").alias(key), "original_rows", "copy_rows")
