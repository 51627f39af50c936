"""Silver: one row per event, re-filed by event date.

A full build deduplicates all of Bronze at once; a merge folds a batch of new
deliveries into only the event dates it touches.  Both keep the earliest
delivery of each event, so reruns, replays and compaction never double rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latelake.operators.dedup import earliest_by_ingest, keep_first_of_few
from latelake.operators.marks import part_by_hash, rows_without
from latelake.schemas import SILVER_COLUMNS
from latelake.sources import files, id_filters, lake


#: Ids of a batch with up to this many rows are sent to all tasks as they are.
FEW_ROWS = 100_000


def bronze_with_lineage(bronze: DataFrame) -> DataFrame:
    """Bronze rows with ``source_file``: the stored queue file name when the
    table has one, else the Bronze data file the row was read from."""
    if "source_file" in bronze.columns:
        return bronze
    return bronze.withColumn("source_file", F.col("_metadata.file_name"))


def silver_rows(bronze: DataFrame) -> DataFrame:
    """Dedup Bronze by ``event_id`` (earliest ingest time, then smallest
    source file) and add ``event_date``, the date of the event time."""
    kept = keep_first_of_few(bronze.select(
        "event_id", "trip_id", "event_type", "timestamp", "payload",
        "ingest_timestamp", "ingest_date", "source_file"),
        ["event_id"], [F.col("ingest_timestamp").asc_nulls_last(), F.col("source_file").asc_nulls_last()], near="ingest_date")
    return kept.withColumn("event_date", F.to_date("timestamp")).select(*SILVER_COLUMNS)


def write_by_event_date(silver: DataFrame, root: str, mode: str = "overwrite",
                        dynamic: bool = False) -> None:
    """Write Silver partitioned by ``event_date``, each file sorted by event
    time then id.  The rebalance hint lets adaptive execution split a heavy
    date instead of sending it to one task.  ``dynamic`` replaces only the
    dates present in ``silver`` and leaves the other folders alone."""
    _write_sorted(silver.hint("rebalance", "event_date"), root, mode, dynamic)


def _write_sorted(silver: DataFrame, root: str, mode: str = "overwrite", dynamic: bool = False) -> None:
    writer = (silver.sortWithinPartitions("event_date", "timestamp", "event_id")
              .write.mode(mode).option("compression", "zstd"))
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("event_date").parquet(root)


def build_silver(spark: SparkSession, bronze_root: str, silver_root: str) -> None:
    """Bronze -> Silver in one plan: read with lineage, dedup across all
    files, re-file by event date.

    Bronze is stored by ingest date, and most events arrive on their own date or
    soon after.  So each task files the rows it has read, without a shuffle: a
    date gets a few files, one for each task that read some of its events.
    Compaction makes them one."""
    bronze = bronze_with_lineage(spark.read.parquet(bronze_root))
    _write_sorted(silver_rows(bronze), silver_root)


def rows_by_date(batch: DataFrame) -> dict:
    """Rows of a batch for each of its event dates (one value per partition folder)."""
    return {r[0]: r[1] for r in batch.groupBy(F.to_date("timestamp")).count().collect()}


def undo_interrupted_swap(spark: SparkSession, root: str, key: str = "event_date") -> None:
    """Put back the dates that a job had moved aside when it stopped, and take
    out those that it had added.  May itself be stopped and run again."""
    for aside in files.folders(spark, f"{root}.aside-*"):
        undone = aside.replace(".aside-", ".undone-")
        for folder in files.folders(spark, f"{aside}/{key}=*"):
            name = folder.rpartition("/")[2]
            if files.exists(spark, f"{root}/{name}"):
                files.rename(spark, f"{root}/{name}", f"{undone}/{name}")
            if files.folders(spark, f"{folder}/*"):
                files.rename(spark, folder, f"{root}/{name}")
        files.rename(spark, aside, f"{undone}/aside")


def swap_dates(spark: SparkSession, root: str, run: str, dates: list, key: str = "event_date") -> None:
    """Replace whole dates of the table at ``root`` by those in ``<root>.next-<run>``; a date that is not there goes."""
    staging, aside, replaced = (f"{root}.{step}-{run}" for step in ("next", "aside", "replaced"))
    for name in (lake.partition_folder(key, d) for d in dates):
        if files.exists(spark, f"{root}/{name}"):
            files.rename(spark, f"{root}/{name}", f"{aside}/{name}")
        else:
            files.make_folder(spark, f"{aside}/{name}")  # An empty folder tells that the date is new.
        if files.exists(spark, f"{staging}/{name}"):
            files.rename(spark, f"{staging}/{name}", f"{root}/{name}")
    # From here on the swap is complete, and nothing may be put back.
    files.rename(spark, aside, replaced)
    files.remove_tree(spark, replaced)
    files.remove_tree(spark, staging)


def rows_to_compare(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of a merge whose event has copies that differ, and those that are alone.

    ``rows`` are those of the batch, marked ``new``, and filed ones.  Events that the batch
    brings just as they are filed are in neither.  Only hashes are shuffled to tell them apart, so
    a few other rows may be among those to compare.
    """
    event = F.xxhash64("event_id")
    copies = (rows.select(event.alias("_event"), F.xxhash64(*[c for c in rows.columns if c not in ("filed", "new")]).alias("_row"), "new")
              .groupBy("_event").agg(F.count(F.lit(1)).alias("_rows"), F.max("new").alias("_new"), F.min("new").alias("_all_new"),
                                     F.min("_row").alias("_least"), F.max("_row").alias("_most")).where("_new"))
    # An event that is filed just so has several rows, so ``differ`` changes neither condition. But
    # both name the same columns this way, and the hashes are shuffled once for the two.
    differ = "(_all_new OR _least != _most)"
    changing, _ = part_by_hash(rows, event, copies.where(f"_rows = 1 OR {differ}").select("_event"))
    return part_by_hash(changing, event, copies.where(f"_rows > 1 OR NOT {differ}").select("_event"))


def merge_into_silver(spark: SparkSession, batch: DataFrame, silver_root: str) -> list:
    """Fold Bronze-shaped ``batch`` rows into Silver at ``silver_root``.

    Events that Silver has already are found through its id filters, which name
    the few files to read; files without one are read, too.  Of an event's copies the earliest delivery wins.
    Only dates that gain an event or lose one to another date are rewritten, so a
    batch that is merged again changes nothing.

    The new dates are written beside Silver first.  Then each old date is moved
    aside and its new copy into place, and the old copies are deleted last.  A
    merge that stops before that is undone by the next one; run it again with
    the same batch.  One merge may run at a time.  Returns the dates that the
    batch names or changes.
    """
    undo_interrupted_swap(spark, silver_root)
    named = rows_by_date(batch)
    rows = sum(named.values())
    few = rows <= FEW_ROWS
    columns = ["event_id", "trip_id", "event_type", "timestamp", "payload",
               "ingest_timestamp", "ingest_date", "source_file"]
    incoming = batch.select(*columns, F.lit(None).cast("date").alias("filed"), F.lit(True).alias("new"))
    if files.exists(spark, silver_root):
        near = id_filters.read_files(spark, silver_root, id_filters.files_with_ids(spark, silver_root, batch, "event_id", rows))
        filed = near.join(F.broadcast(batch.select("event_id")), "event_id", "left_semi") if few else near.where(F.col("event_id").isNotNull())
        incoming = incoming.union(filed.select(*columns, F.col("event_date").alias("filed"), F.lit(False).alias("new")))
    incoming, alone = (incoming, None) if few else rows_to_compare(incoming)
    # Where an event's date may be NULL, a flag tells whether it was filed at all.
    copies = Window.partitionBy("event_id")
    incoming = (incoming.withColumn("was_filed", F.max(~F.col("new")).over(copies))
                .withColumn("filed", F.max("filed").over(copies)))
    run = uuid.uuid4().hex[:12]
    won = earliest_by_ingest(incoming, last=["new"])
    if alone is not None:
        won = won.union(alone.withColumn("was_filed", ~F.col("new")).select(*won.columns))
    won = won.where("new").withColumn("event_date", F.to_date("timestamp"))
    won.write.option("compression", "zstd").parquet(f"{silver_root}.won-{run}")
    won = spark.read.schema(won.schema).parquet(f"{silver_root}.won-{run}")

    moves = won.select("event_date", F.when(F.col("was_filed"), F.col("filed")).otherwise(F.col("event_date")).alias("filed")).distinct().collect()
    changed = sorted({d for row in moves for d in row}, key=str)
    if changed:
        rows = won.select(*SILVER_COLUMNS)
        existing = lake.read_partitions(spark, silver_root, "event_date", changed)
        if existing is not None:
            existing = existing.select(*SILVER_COLUMNS)
            rows = rows.union(existing.join(F.broadcast(won.select("event_id")), "event_id", "left_anti") if few
                              else rows_without(existing, won, "event_id"))
        write_by_event_date(rows, f"{silver_root}.next-{run}")
        swap_dates(spark, silver_root, run, changed)
        rewritten = lake.read_partitions(spark, silver_root, "event_date", changed)
        if rewritten is not None:
            id_filters.write_filters(spark, silver_root, rewritten)
    files.remove_tree(spark, f"{silver_root}.won-{run}")
    return sorted({*named, *changed}, key=str)
