"""Gold: the daily metrics table and the trip fact table, built from Silver."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from latelake.operators.facts import fact_trips
from latelake.operators.metrics import daily_metrics
from latelake.sources import files, lake

DAILY_TABLE = "agg_daily_metrics"
FACT_TABLE = "fact_trips"


def gold_paths(gold_root: str) -> tuple[str, str]:
    return f"{gold_root}/{DAILY_TABLE}", f"{gold_root}/{FACT_TABLE}"


def build_gold(spark: SparkSession, silver_root: str, gold_root: str) -> None:
    """Rebuild both Gold tables from Silver, replacing earlier versions whole
    as unpartitioned Parquet.  The daily table has one row per date, so it is
    written as one file; the fact table grows with the trips and keeps one
    file per task."""
    silver = spark.read.parquet(silver_root)
    daily_path, _ = gold_paths(gold_root)
    (daily_metrics(silver.select("event_type", "timestamp", "payload"))
     .orderBy("event_date").coalesce(1)
     .write.mode("overwrite").parquet(daily_path))
    build_facts(spark, silver_root, gold_root)


def build_facts(spark: SparkSession, silver_root: str, gold_root: str) -> None:
    """Rebuild only the trip facts; Silver may have no files left."""
    silver = spark.read.schema("trip_id string, event_type string, timestamp timestamp_ntz, payload string").parquet(silver_root)
    fact_trips(silver.select("trip_id", "event_type", "timestamp", "payload")
               ).write.mode("overwrite").option("compression", "zstd").parquet(gold_paths(gold_root)[1])


def read_gold(spark: SparkSession, gold_root: str) -> tuple[DataFrame, DataFrame]:
    daily_path, fact_path = gold_paths(gold_root)
    return spark.read.parquet(daily_path), spark.read.parquet(fact_path)


def refresh_daily_metrics(spark: SparkSession, silver_root: str, daily_root: str,
                          dates: list) -> None:
    """Recompute the daily metrics of ``dates`` over all Silver rows of those
    dates and rewrite only their folders of the date-partitioned daily table
    at ``daily_root``; other dates are left as they were.  The row of a date
    that has no events any more is moved out of the table."""
    touched = lake.read_partitions(spark, silver_root, "event_date", dates)
    if touched is not None:
        metrics = daily_metrics(touched.select("event_date", "event_type", "timestamp", "payload"))
        (metrics.repartition("event_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_date").parquet(daily_root))
    for name in (lake.partition_folder("event_date", d) for d in dates):
        if not files.exists(spark, f"{silver_root}/{name}") and files.exists(spark, f"{daily_root}/{name}"):
            files.rename(spark, f"{daily_root}/{name}", f"{daily_root}.emptied-{uuid.uuid4().hex[:12]}/{name}")


def read_daily_by_date(spark: SparkSession, daily_root: str) -> DataFrame:
    """The date-partitioned daily table as (event_date, total_trips, total_revenue)."""
    return spark.read.parquet(daily_root).select("event_date", "total_trips", "total_revenue")
