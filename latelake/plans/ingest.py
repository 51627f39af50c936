"""Queries over the queue's file formats: manifest round trip and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latelake.operators import metrics
from latelake.plans.events import clean_events
from latelake.plans.trips import trips_of_year
from latelake.session import work_dir
from latelake.sources import manifest, queue
from latelake.plans.expected_sql import TRIPS_2024


def manifest_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Control totals of the 2024 trips, stored as a manifest and read back;
    writing twice still leaves one manifest."""
    path = work_dir(spark, "manifest") + "/manifest"
    totals = metrics.control_totals(trips_of_year(spark, tables_dir))
    manifest.write_manifest(totals, path)
    manifest.write_manifest(totals, path)
    return manifest.read_manifest(spark, path)


def export_event_jsonl(spark: SparkSession, tables_dir: str, max_rows: int = 50_000) -> DataFrame:
    """The clean events exported as bounded JSON-lines files; one row per
    file with its line count."""
    root = work_dir(spark, "export") + "/queue"
    events = clean_events(spark, tables_dir).select("event_id", "trip_id", "event_type", "timestamp", "payload")
    queue.export_event_jsonl(events, root, max_rows)
    return queue.queue_file_counts(spark, root)


# Expected results stated as SQL (DuckDB, input tables as views under their names).

MANIFEST_ROUNDTRIP_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_trips,
       CAST(coalesce(sum(CAST(total_amount AS DECIMAL(18,2))), 0) AS DOUBLE) AS total_revenue
FROM ({TRIPS_2024})"""
