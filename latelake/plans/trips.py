"""Queries over the raw trip files (``trip_records``): the year filter,
control totals, the per-month sample and the expansion into an event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latelake.operators import eventlog, filters, metrics, sampling
from latelake.operators.facts import fact_trips
from latelake.sources.tables import trip_records
from latelake.plans.expected_sql import TRIPS_2024, hash60_sql

SAMPLE_PER_MONTH = 70_000
SAMPLE_SEED = 2024


def trips_of_year(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    """Trip records picked up in ``year``; every other row passes unchanged."""
    return filters.filter_year(trip_records(spark, tables_dir), "tpep_pickup_datetime", year)


def filter_trip_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All columns of the trips picked up in 2024."""
    return trips_of_year(spark, tables_dir)


def control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(total_trips, total_revenue) of the 2024 trips."""
    return metrics.control_totals(trips_of_year(spark, tables_dir))


def month_sample(trips: DataFrame, n: int = SAMPLE_PER_MONTH, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly ``min(n, rows)`` trips of every source month, repeatably."""
    return sampling.sample_per_stratum(trips, "source_month", "record_id", n, seed)


def stratified_month_sample(spark: SparkSession, tables_dir: str, n: int = SAMPLE_PER_MONTH,
                            seed: int = SAMPLE_SEED) -> DataFrame:
    """(record_id, source_month) of the per-month sample of 2024 trips."""
    return month_sample(trips_of_year(spark, tables_dir), n, seed).select("record_id", "source_month")


def _trips_with_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eventlog.with_trip_id(trips_of_year(spark, tables_dir))


def trip_milestone_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five typed lifecycle events per 2024 trip."""
    return eventlog.milestone_events(_trips_with_ids(spark, tables_dir))


def gps_ping_expansion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One GPS ping per minute of meter time of each 2024 trip."""
    return eventlog.gps_pings(_trips_with_ids(spark, tables_dir))


def trips_to_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full event log (milestones and pings, JSON payloads) of 2024 trips."""
    return eventlog.trips_to_event_log(_trips_with_ids(spark, tables_dir))


def fact_trips_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip facts pivoted from the generated event log; they reproduce the
    source trips, so the pivot undoes the expansion."""
    return fact_trips(trips_to_event_log(spark, tables_dir))


# Expected results stated as SQL (DuckDB, input tables as views under their names).

FILTER_TRIP_YEAR_SQL = TRIPS_2024

CONTROL_TOTALS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_trips,
       CAST(coalesce(sum(CAST(total_amount AS DECIMAL(18,2))), 0) AS DOUBLE) AS total_revenue
FROM ({TRIPS_2024})"""

STRATIFIED_MONTH_SAMPLE_SQL = f"""
SELECT record_id, source_month FROM (
  SELECT record_id, source_month,
         row_number() OVER (PARTITION BY source_month
                            ORDER BY {hash60_sql('record_id', SAMPLE_SEED)}, record_id) AS rn
  FROM ({TRIPS_2024}))
WHERE rn <= {SAMPLE_PER_MONTH}"""

GPS_PING_EXPANSION_SQL = f"""
WITH t AS (
  SELECT 'T' || CAST(record_id AS VARCHAR) AS trip_id, tpep_pickup_datetime AS p,
         CAST(round_even(epoch(tpep_dropoff_datetime - tpep_pickup_datetime), 0) AS BIGINT) AS d
  FROM ({TRIPS_2024}))
SELECT trip_id || ':GPS_PING:' || CAST(o AS VARCHAR) AS event_id, trip_id, 'GPS_PING' AS event_type,
       p + to_seconds(o) AS timestamp, CAST(o AS BIGINT) AS offset_seconds,
       40.7589::DOUBLE AS lat, -73.9851::DOUBLE AS lon
FROM t, LATERAL (SELECT unnest(range(0, t.d, 60)) AS o)
WHERE t.d > 0"""

FACT_TRIPS_ROUNDTRIP_SQL = f"""
SELECT 'T' || CAST(record_id AS VARCHAR) AS trip_id,
       tpep_pickup_datetime - INTERVAL 30 SECOND AS request_time,
       tpep_pickup_datetime AS start_time,
       CAST(hour(tpep_pickup_datetime) AS BIGINT) AS start_hour,
       PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
       trip_distance, total_amount
FROM ({TRIPS_2024})"""
