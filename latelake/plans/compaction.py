"""Compaction: rewrite a partitioned table as about one sorted file per partition.

The new copy is written to a fresh staging folder beside the table and its
per-partition row counts are checked against the old copy before anything
is moved.  Then the old folder is moved aside and the staging folder moved
into place (two renames; readers that list the table in between see no
table, and object stores without atomic rename are not supported).  If
anything fails before the swap, the old table is untouched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latelake.session import ensure_checkpoint_dir
from latelake.sources import files

# Rows per output file; a partition with more rows is split evenly.
MAX_ROWS_PER_FILE = 2_000_000
# Share of the limit that the groups of a split partition have on average, so that none spills over.
FILL = 0.9


def _file_counts(spark: SparkSession, root: str, key: str) -> DataFrame:
    return files.list_data_files(spark, root).groupBy(key).agg(F.count(F.lit(1)).cast("long").alias("files"))


def gather_partitions(table: DataFrame, counts: DataFrame, key: str, sort_by: tuple[str, ...], max_rows: int) -> DataFrame:
    """Bring the rows of each partition together, in even groups by ``_salt`` if there are more than ``max_rows``.

    ``counts`` has one row per partition and is sent to all tasks, so the table is shuffled once."""
    groups = F.greatest(F.lit(1), F.when(F.col("rows") > max_rows, F.ceil(F.col("rows") / F.lit(FILL * max_rows))).otherwise(1)).cast("int")
    return (table.join(F.broadcast(counts.select(key, groups.alias("_groups"))), key, "inner")
            .withColumn("_salt", F.pmod(F.xxhash64(*sort_by), F.col("_groups")))
            .drop("_groups").repartition(key, "_salt"))


def compact_partitions(spark: SparkSession, root: str, key: str = "event_date",
                       sort_by: tuple[str, ...] = ("timestamp", "event_id"),
                       max_rows_per_file: int = MAX_ROWS_PER_FILE,
                       drop_replaced: bool = False) -> DataFrame:
    """Compact ``root``; returns (key, rows, files_before, files_after).

    Each partition is written by one task as one file, unless it has more
    than ``max_rows_per_file`` rows: then its rows are salted into
    ``ceil(rows / max_rows_per_file)`` even groups, so a heavy partition is
    spread over several tasks instead of one.  Files are sorted by
    ``sort_by``.  The replaced copy is kept at ``<root>.replaced-<id>``
    unless ``drop_replaced`` is set, which deletes it after the swap; set it
    only when the table was written by the same run.
    """
    run = uuid.uuid4().hex[:12]
    staging, aside = f"{root}.staging-{run}", f"{root}.replaced-{run}"
    table = spark.read.parquet(root)
    rows = table.groupBy(key).agg(F.count(F.lit(1)).cast("long").alias("rows"))
    before = rows.join(_file_counts(spark, root, key).withColumnRenamed("files", "files_before"), key, "full")
    # Pin the old counts (one row per partition) before the old folder moves.
    ensure_checkpoint_dir(spark)
    before = before.checkpoint(eager=True)

    (gather_partitions(table, before, key, sort_by, max_rows_per_file)
     .sortWithinPartitions(key, *sort_by)
     .drop("_salt")
     .write.mode("errorifexists").option("compression", "zstd")
     .option("maxRecordsPerFile", max_rows_per_file)
     .partitionBy(key).parquet(staging))

    written = spark.read.parquet(staging).groupBy(key).agg(F.count(F.lit(1)).cast("long").alias("_rows_new"))
    mismatches = (before.join(written, key, "full")
                  .where(~F.col("rows").eqNullSafe(F.col("_rows_new"))).count())
    if mismatches:
        raise RuntimeError(f"compaction of {root} changed the row counts of {mismatches} "
                           f"partitions; the table was left unchanged and the copy is at {staging}")

    files.rename(spark, root, aside)
    files.rename(spark, staging, root)
    if drop_replaced:
        files.remove_tree(spark, aside)

    after = _file_counts(spark, root, key).withColumnRenamed("files", "files_after")
    return (before.join(after, key, "left")
            .select(key, "rows", F.coalesce("files_before", F.lit(0)).cast("long").alias("files_before"),
                    F.coalesce("files_after", F.lit(0)).cast("long").alias("files_after")))
