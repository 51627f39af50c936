"""Queries that build the lake's layers on disk and read them back.

Each run writes into its own fresh folder below the shared root named by
``spark.checkpoint.dir``, so concurrent runs never collide and every
executor can read what another wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latelake.operators import quality
from latelake.plans.bronze import bronze_from_deliveries, land_arrivals
from latelake.plans.compaction import compact_partitions
from latelake.plans.gold import build_gold, read_daily_by_date, read_gold, refresh_daily_metrics
from latelake.plans.silver import build_silver, merge_into_silver
from latelake.schemas import BRONZE_COLUMNS, SILVER_COLUMNS
from latelake.session import work_dir
from latelake.sources import footers, lake
from latelake.sources.tables import ride_events
from latelake.plans.expected_sql import CLEAN_EVENTS, DAILY_SELECT

AUDIT_DATE = "2024-01-16"
MERGE_CUTOFF = "2024-03-01 00:00:00"


class Lake:
    """Folder layout of one run: ``bronze``, ``silver`` and ``gold``."""

    def __init__(self, spark: SparkSession, label: str, root: str | None = None):
        self.spark = spark
        self.root = root or work_dir(spark, label)
        self.bronze = f"{self.root}/bronze"
        self.silver = f"{self.root}/silver"
        self.gold = f"{self.root}/gold"
        self.daily_by_date = f"{self.root}/gold/daily_by_date"

    def land(self, deliveries: DataFrame) -> "Lake":
        land_arrivals(deliveries, self.bronze)
        return self

    def refile(self) -> "Lake":
        build_silver(self.spark, self.bronze, self.silver)
        return self

    def compact(self) -> DataFrame:
        # The Silver copy being replaced was written by this run.
        return compact_partitions(self.spark, self.silver, drop_replaced=True)

    def model(self) -> "Lake":
        build_gold(self.spark, self.silver, self.gold)
        return self

    def silver_table(self) -> DataFrame:
        return self.spark.read.parquet(self.silver).select(*SILVER_COLUMNS)


def _arrivals_lake(spark: SparkSession, tables_dir: str, label: str) -> Lake:
    return Lake(spark, label).land(ride_events(spark, tables_dir)).refile()


def bronze_land_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze as landed from the queue, partitioned by ingest date."""
    run = Lake(spark, "bronze").land(ride_events(spark, tables_dir))
    return spark.read.parquet(run.bronze).select(*BRONZE_COLUMNS)


def read_with_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows with the ingest date from their folder and their data file."""
    run = Lake(spark, "lineage").land(ride_events(spark, tables_dir))
    return lake.read_with_lineage(spark, run.bronze).select(
        "event_id", "trip_id", "event_type", "timestamp", "payload",
        "ingest_timestamp", "ingest_date", "source_file", "file_path")


def silver_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver built from Bronze: one row per event, filed by event date."""
    return _arrivals_lake(spark, tables_dir, "silver").silver_table()


def single_date_read(spark: SparkSession, tables_dir: str, day: str = AUDIT_DATE) -> DataFrame:
    """All Silver events of one event date, reading only that folder."""
    run = _arrivals_lake(spark, tables_dir, "single-date")
    return lake.read_partition(spark, run.silver, "event_date",
                               dt.date.fromisoformat(day)).select(*SILVER_COLUMNS)


def gold_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both Gold tables rebuilt from Silver; returns the daily metrics."""
    run = _arrivals_lake(spark, tables_dir, "gold").model()
    daily, _ = read_gold(spark, run.gold)
    return daily


def silver_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date: rows, and data files before and after compaction."""
    return _arrivals_lake(spark, tables_dir, "compaction").compact()


def small_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File count, mean size and small files of freshly built Silver."""
    run = _arrivals_lake(spark, tables_dir, "small-files")
    return quality.small_files(spark, run.silver)


def partition_consistency_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows filed under a date other than their event date."""
    run = _arrivals_lake(spark, tables_dir, "consistency")
    return quality.partition_consistency(spark.read.parquet(run.silver))


def pruning_audit(spark: SparkSession, tables_dir: str, day: str = AUDIT_DATE) -> DataFrame:
    """Files a one-date query reads from compacted Silver, against all files."""
    run = _arrivals_lake(spark, tables_dir, "pruning")
    run.compact().collect()
    return quality.pruning(spark, run.silver, day)


def parquet_footer_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per column chunk of Silver's data files, from their footers."""
    run = _arrivals_lake(spark, tables_dir, "footers")
    return footers.parquet_footers(spark, run.silver)


def layout_audit(spark: SparkSession, tables_dir: str, day: str = AUDIT_DATE) -> DataFrame:
    """Partition consistency, small files and pruning of Silver, one row each."""
    run = _arrivals_lake(spark, tables_dir, "layout")
    return quality.layout_audit(spark, run.silver, day)


def arrivals_end_to_end(spark: SparkSession, tables_dir: str, run: Lake | None = None) -> DataFrame:
    """Land, refile, compact, model and audit the real arrivals; returns the
    Gold daily metrics.  The audit verdicts are stored beside Gold."""
    run = run or Lake(spark, "arrivals")
    run.land(ride_events(spark, tables_dir)).refile()
    run.compact().collect()
    run.model()
    (quality.layout_audit(spark, run.silver, AUDIT_DATE)
     .coalesce(1).write.mode("overwrite").parquet(f"{run.root}/audit"))
    daily, _ = read_gold(spark, run.gold)
    return daily


def _split_by_arrival(spark: SparkSession, tables_dir: str, cutoff: str):
    deliveries = ride_events(spark, tables_dir)
    limit = F.lit(cutoff).cast("timestamp_ntz")
    return deliveries.where(F.col("received_at") < limit), deliveries.where(F.col("received_at") >= limit)


def late_event_merge(spark: SparkSession, tables_dir: str, cutoff: str = MERGE_CUTOFF) -> DataFrame:
    """Silver of the deliveries before ``cutoff``, then the later ones merged
    in by event key; equals Silver built from everything."""
    early, late = _split_by_arrival(spark, tables_dir, cutoff)
    run = Lake(spark, "late-merge").land(early).refile()
    merge_into_silver(spark, bronze_from_deliveries(late), run.silver)
    return run.silver_table()


def incremental_daily_refresh(spark: SparkSession, tables_dir: str, cutoff: str = MERGE_CUTOFF) -> DataFrame:
    """Daily metrics refreshed for only the dates a late batch touches;
    returns the refreshed rows."""
    early, late = _split_by_arrival(spark, tables_dir, cutoff)
    run = Lake(spark, "refresh").land(early).refile()
    existing = [r[0] for r in spark.read.parquet(run.silver).select("event_date").distinct().collect()]
    refresh_daily_metrics(spark, run.silver, run.daily_by_date, existing)
    touched = merge_into_silver(spark, bronze_from_deliveries(late), run.silver)
    refresh_daily_metrics(spark, run.silver, run.daily_by_date, touched)
    return read_daily_by_date(spark, run.daily_by_date).where(F.col("event_date").isin(*touched))


# Expected results stated as SQL (DuckDB, input tables as views under their names).

BRONZE_LAND_ARRIVALS_SQL = """
SELECT event_id, trip_id, event_type, CAST(replace(timestamp, ' ', 'T') AS TIMESTAMP) AS timestamp,
       payload, received_at AS ingest_timestamp, CAST(received_at AS DATE) AS ingest_date,
       queue_file AS source_file,
       epoch(received_at - CAST(replace(timestamp, ' ', 'T') AS TIMESTAMP)) AS delay_seconds
FROM ride_events"""

SILVER_BUILD_SQL = CLEAN_EVENTS + """
SELECT event_id, trip_id, event_type, ts AS timestamp, payload, received_at AS ingest_timestamp,
       CAST(received_at AS DATE) AS ingest_date, queue_file AS source_file,
       CAST(ts AS DATE) AS event_date
FROM ev"""

SINGLE_DATE_READ_SQL = f"SELECT * FROM ({SILVER_BUILD_SQL}) WHERE event_date = DATE '{AUDIT_DATE}'"

LATE_EVENT_MERGE_SQL = SILVER_BUILD_SQL

GOLD_BUILD_SQL = CLEAN_EVENTS + DAILY_SELECT

ARRIVALS_END_TO_END_SQL = GOLD_BUILD_SQL

INCREMENTAL_DAILY_REFRESH_SQL = CLEAN_EVENTS + ", d AS (" + DAILY_SELECT + f"""),
touched AS (
  SELECT DISTINCT CAST(CAST(replace(timestamp, ' ', 'T') AS TIMESTAMP) AS DATE) AS event_date
  FROM ride_events WHERE received_at >= TIMESTAMP '{MERGE_CUTOFF}')
SELECT d.* FROM d JOIN touched USING (event_date)"""

PARTITION_CONSISTENCY_AUDIT_SQL = """
SELECT CAST(0 AS BIGINT) AS mismatched_rows,
       CAST(count(*) FILTER (WHERE timestamp IS NULL) AS BIGINT) AS null_rows,
       count(*) FILTER (WHERE timestamp IS NULL) = 0 AS passed
FROM ride_events"""
