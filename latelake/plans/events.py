"""Queries over the delivered event queue (``ride_events``): dedup, samples,
hash buckets, payload fields, replay steps and the lateness profile.

Deduplication needs one shuffle by event id.  Each query first narrows rows
to the columns it needs (for example the payment amount instead of the whole
payload, which can hold a long GPS trace) so that shuffle stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latelake.functions import parse_event_time, payload_number, strict_cast
from latelake.operators import dedup, filters, quality, replay
from latelake.operators.metrics import PAID, daily_metrics
from latelake.schemas import PAYLOAD_TEXT
from latelake.sources.tables import ride_events
from latelake.plans.expected_sql import CLEAN_EVENTS, DAILY_SELECT, hash60_sql, lateness_sql

RAW_COLUMNS = ["event_id", "trip_id", "event_type", "timestamp", "payload", "received_at", "queue_file"]


def clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event (earliest delivery) with the event time parsed."""
    return dedup.clean_events(ride_events(spark, tables_dir).select(*RAW_COLUMNS))


def dedup_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event id: the delivery with the smallest received_at, then
    the smallest queue file; all columns unchanged."""
    return dedup.earliest_deliveries(ride_events(spark, tables_dir).select(*RAW_COLUMNS))


def filter_fact_event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated events of the four types the trip fact uses."""
    return filters.filter_event_types(dedup_events(spark, tables_dir))


def hash_sample_percent(spark: SparkSession, tables_dir: str, seed: int = 99,
                        modulus: int = 100) -> DataFrame:
    """Deduplicated events whose id hash (seed 99) is 0 modulo 100."""
    return filters.hash_sample(dedup_events(spark, tables_dir), "event_id", seed, modulus)


def hash_bucket(spark: SparkSession, tables_dir: str, seed: int = 42,
                buckets: int = replay.ROLL_BUCKETS) -> DataFrame:
    """(event_id, bucket, roll) for every event; bucket in 0..99999."""
    arrivals = ride_events(spark, tables_dir).select("event_id", "received_at", "queue_file")
    ids = dedup.earliest_deliveries(arrivals).select("event_id")
    return replay.with_hash_bucket(ids, "event_id", buckets, seed).select("event_id", "bucket", "roll")


def payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed payload keys of every event; the payload is parsed once per row.
    A value present but not a number fails the query."""
    events = dedup_events(spark, tables_dir)
    parsed = events.select(
        "event_id", "event_type",
        F.from_json(F.col("payload"), PAYLOAD_TEXT, {"mode": "FAILFAST"}).alias("_p"))

    def typed(key: str, dtype: str):
        return strict_cast(F.col(f"_p.{key}"), dtype, key).alias(key)

    return parsed.select(
        "event_id", "event_type",
        typed("pickup_location_id", "int"),
        F.col("_p.driver_id").alias("driver_id"),
        typed("lat", "double"), typed("lon", "double"),
        typed("trip_distance", "double"),
        typed("dropoff_location_id", "int"),
        typed("total_amount", "double"))


def _clean_five(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_events(spark, tables_dir).select("event_id", "trip_id", "event_type", "timestamp", "payload")


def tiered_delay(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Per event: hash bucket, roll, tiered delay and the implied ingest time."""
    ids = dedup.earliest_deliveries(dedup.with_payload_digest(ride_events(spark, tables_dir)).select(
        "event_id", "event_type", "timestamp", "trip_id", "received_at", "queue_file", dedup.PAYLOAD_DIGEST))
    timed = ids.select("event_id", parse_event_time(F.col("timestamp")).alias("timestamp"))
    return replay.tiered_delay(timed, seed=seed).select(
        "event_id", "bucket", "roll", "delay_seconds", "ingest_timestamp", "ingest_date")


def replay_duplicates(spark: SparkSession, tables_dir: str, seed: int = 99) -> DataFrame:
    """Every clean event once, plus an exact copy of the 1% hash sample."""
    return replay.replay_duplicates(_clean_five(spark, tables_dir), "event_id", seed)


def shuffle_rows(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """The clean events in a repeatable order set by the seed and event id."""
    return replay.shuffle_rows(_clean_five(spark, tables_dir), "event_id", seed)


def daily_metrics_of_deliveries(deliveries: DataFrame) -> DataFrame:
    """Daily metrics of a delivery log, each event counted once (earliest
    delivery).  Only the columns the metrics need cross the dedup shuffle."""
    narrow = deliveries.select(
        "event_id", "received_at", "queue_file", "event_type", "timestamp", "trip_id",
        F.md5(F.col("payload")).alias(dedup.PAYLOAD_DIGEST),
        F.when(F.col("event_type") == PAID, payload_number(F.col("payload"), "total_amount")).alias("paid_amount"))
    kept = dedup.earliest_deliveries(narrow)
    return daily_metrics(kept.withColumn("timestamp", parse_event_time(F.col("timestamp"))))


def daily_metrics_under_retries(spark: SparkSession, tables_dir: str, seed: int = 99) -> DataFrame:
    """Daily metrics of the queue after replaying 1% more exact retries;
    equal to the daily metrics of the queue itself."""
    deliveries = replay.replay_duplicates(ride_events(spark, tables_dir).select(*RAW_COLUMNS), "event_id", seed)
    return daily_metrics_of_deliveries(deliveries)


def lateness_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per lateness bucket (clock hours from event to arrival)."""
    kept = dedup.earliest_deliveries(dedup.with_payload_digest(ride_events(spark, tables_dir)).select(
        "event_id", "event_type", "timestamp", "trip_id", "received_at", "queue_file", dedup.PAYLOAD_DIGEST))
    timed = kept.select(parse_event_time(F.col("timestamp")).alias("timestamp"), "received_at")
    return quality.lateness_histogram(timed, "timestamp", "received_at")


# Expected results stated as SQL (DuckDB, input tables as views under their names).

_RAW = "event_id, trip_id, event_type, timestamp, payload, received_at, queue_file"

DEDUP_EVENTS_SQL = CLEAN_EVENTS + f"\nSELECT {_RAW} FROM ev"

FILTER_FACT_EVENT_TYPES_SQL = CLEAN_EVENTS + f"""
SELECT {_RAW} FROM ev
WHERE event_type IN ('TRIP_REQUESTED', 'TRIP_STARTED', 'TRIP_COMPLETED', 'PAYMENT_COMPLETED')"""

HASH_SAMPLE_PERCENT_SQL = CLEAN_EVENTS + f"""
SELECT {_RAW} FROM ev WHERE {hash60_sql('event_id', 99)} % 100 = 0"""

HASH_BUCKET_SQL = CLEAN_EVENTS + f"""
SELECT event_id, {hash60_sql('event_id', 42)} % 100000 AS bucket,
       CAST({hash60_sql('event_id', 42)} % 100000 AS DOUBLE) / 100000 AS roll
FROM ev"""

PAYLOAD_FIELDS_SQL = CLEAN_EVENTS + """
SELECT event_id, event_type,
       CAST(json_extract_string(payload, '$.pickup_location_id') AS INTEGER) AS pickup_location_id,
       json_extract_string(payload, '$.driver_id') AS driver_id,
       CAST(json_extract_string(payload, '$.lat') AS DOUBLE) AS lat,
       CAST(json_extract_string(payload, '$.lon') AS DOUBLE) AS lon,
       CAST(json_extract_string(payload, '$.trip_distance') AS DOUBLE) AS trip_distance,
       CAST(json_extract_string(payload, '$.dropoff_location_id') AS INTEGER) AS dropoff_location_id,
       CAST(json_extract_string(payload, '$.total_amount') AS DOUBLE) AS total_amount
FROM ev"""

TIERED_DELAY_SQL = CLEAN_EVENTS + f"""
, b AS (SELECT event_id, ts, {hash60_sql('event_id', 42)} % 100000 AS bucket FROM ev),
m AS (SELECT *, CASE WHEN bucket < 95000 THEN bucket * 600
                     WHEN bucket < 99000 THEN 3600000000 + bucket * 180000
                     ELSE 43200000000 + bucket * 1296000 END AS micros FROM b)
SELECT event_id, bucket, CAST(bucket AS DOUBLE) / 100000 AS roll,
       CAST(micros AS DOUBLE) / 1000000 AS delay_seconds,
       ts + to_microseconds(micros) AS ingest_timestamp,
       CAST(ts + to_microseconds(micros) AS DATE) AS ingest_date
FROM m"""

CLEAN_FIVE_SQL = CLEAN_EVENTS + "\nSELECT event_id, trip_id, event_type, ts AS timestamp, payload FROM ev"

REPLAY_DUPLICATES_SQL = CLEAN_EVENTS + f"""
SELECT event_id, trip_id, event_type, ts AS timestamp, payload FROM ev
UNION ALL
SELECT event_id, trip_id, event_type, ts AS timestamp, payload FROM ev
WHERE {hash60_sql('event_id', 99)} % 100 = 0"""

SHUFFLE_ROWS_SQL = CLEAN_FIVE_SQL

DAILY_METRICS_SQL = CLEAN_EVENTS + DAILY_SELECT

DAILY_METRICS_UNDER_RETRIES_SQL = DAILY_METRICS_SQL

LATENESS_HISTOGRAM_SQL = CLEAN_EVENTS + lateness_sql("ts", "received_at", "ev")
