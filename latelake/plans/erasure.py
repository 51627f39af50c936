"""Erasing the trips of drivers who ask for it, from every layer of the lake."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latelake.functions import payload_text
from latelake.operators.marks import rows_without
from latelake.plans.bronze import by_ingest_date, write_by_ingest_date
from latelake.plans.gold import build_facts, gold_paths
from latelake.plans.silver import swap_dates, undo_interrupted_swap, write_by_event_date
from latelake.sources import files, id_filters, lake

REPORT = "table_name string, partition_date date, rows_before long, rows_after long"


def events_of_drivers(bronze: DataFrame, drivers: DataFrame) -> DataFrame:
    """Distinct ids of the events to erase for the ``driver_id`` values of ``drivers``.

    These are the events with a delivery that names one of the drivers, whatever its
    type, or that belongs to the trip of such a delivery. NULL ids match nothing.
    """
    named = (bronze.select("event_id", "trip_id", payload_text(F.col("payload"), "driver_id").alias("driver_id"))
             .join(drivers.select("driver_id"), "driver_id", "left_semi"))
    of_trips = bronze.select("event_id", "trip_id").join(named.select("trip_id").distinct(), "trip_id", "left_semi")
    return named.select("event_id").union(of_trips.select("event_id")).where("event_id IS NOT NULL").distinct()


def _refuse_old_copies(spark: SparkSession, root: str) -> None:
    old = [path for step in ("replaced", "undone", "next", "won") for path in files.folders(spark, f"{root}.{step}-*")]
    if old:
        raise ValueError(f"earlier jobs left copies that may hold events to erase; delete them first: {', '.join(old)}")


def _erase(spark: SparkSession, root: str, key: str, ids: DataFrame) -> list[tuple]:
    """Rewrite the dates of a table that hold one of ``ids``; returns each with its rows before and after."""
    marked = spark.read.schema(f"event_id string, {key} date").parquet(root).join(ids.withColumn("erased", F.lit(1)), "event_id", "left")
    counts = marked.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), F.count("erased").alias("erased")).where("erased > 0").collect()
    if not counts:
        return []
    dates, run = [r[key] for r in counts], uuid.uuid4().hex[:12]
    rest = rows_without(lake.read_partitions(spark, root, key, dates), ids, "event_id")
    if key == "event_date":
        write_by_event_date(rest, f"{root}.next-{run}")
    else:
        write_by_ingest_date(by_ingest_date(rest), f"{root}.next-{run}")
    swap_dates(spark, root, run, dates, key)
    return [(r[key], r.rows, r.rows - r.erased) for r in counts]


def erase_drivers(spark: SparkSession, drivers: DataFrame, bronze_root: str, silver_root: str, gold_root: str) -> DataFrame:
    """Erase all events of the trips of ``drivers`` from Bronze, Silver and the trip facts.

    An event goes with all its deliveries, retries included. Only dates that hold one are
    rewritten, and their old files are deleted. The daily metrics name nobody and stay.
    Returns table_name, partition_date (NULL for the facts), rows_before and rows_after
    of every part whose row count changed.

    Bronze tells which events are concerned, so it comes last: an erasure that stops can
    be run again with the same drivers, and one that is repeated changes nothing. Copies that
    other stopped jobs left beside the tables are not this job's to delete; it refuses to start
    while there are any. No other job may write to the lake meanwhile.
    """
    for root, key in ((silver_root, "event_date"), (bronze_root, "ingest_date")):
        undo_interrupted_swap(spark, root, key)
        _refuse_old_copies(spark, root)
    path = f"{bronze_root}.erasing-{uuid.uuid4().hex[:12]}"
    bronze = spark.read.schema("event_id string, trip_id string, payload string").parquet(bronze_root)
    events_of_drivers(bronze, drivers).write.parquet(path)
    ids = spark.read.schema("event_id string").parquet(path)
    report = []
    if not ids.isEmpty():
        facts = gold_paths(gold_root)[1]
        before = spark.read.parquet(facts).count()
        report += [("silver", *r) for r in _erase(spark, silver_root, "event_date", ids)]
        if files.exists(spark, f"{silver_root}.ids") and report:
            rewritten = lake.read_partitions(spark, silver_root, "event_date", [r[1] for r in report])
            if rewritten is not None:
                id_filters.write_filters(spark, silver_root, rewritten)
        build_facts(spark, silver_root, gold_root)
        after = spark.read.parquet(facts).count()
        report += [("fact_trips", None, before, after)] if before != after else []
        report += [("bronze", *r) for r in _erase(spark, bronze_root, "ingest_date", ids)]
    files.remove_tree(spark, path)
    return spark.createDataFrame(report, REPORT)
