"""Queries about when trips ran and who drove them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latelake.functions import parse_event_time, payload_text
from latelake.operators import dedup, intervals, metrics, statements
from latelake.plans.expected_sql import CLEAN_EVENTS, FACTS_SELECT
from latelake.plans.reports import fact_events
from latelake.session import work_dir
from latelake.sources.tables import ride_events, taxi_zones


def driven_trips(deliveries: DataFrame) -> DataFrame:
    """Driven trips of a delivery log; payloads are cut down to the driver before the dedup."""
    narrow = dedup.with_payload_digest(deliveries.select("event_id", "received_at", "queue_file", "trip_id", "event_type", "timestamp", "payload"))
    driver = F.when(F.col("event_type") == "DRIVER_ASSIGNED", payload_text(F.col("payload"), "driver_id"))
    kept = dedup.earliest_deliveries(narrow.withColumn("driver_id", driver).drop("payload"))
    return intervals.driven_trips(kept.withColumn("timestamp", parse_event_time(F.col("timestamp"))))


def driver_double_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose driver was on another trip at the same time."""
    return intervals.double_bookings(driven_trips(ride_events(spark, tables_dir)))


def driver_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's shifts, with driving time and longest break."""
    return intervals.shifts(driven_trips(ride_events(spark, tables_dir)))


def trips_in_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running trips per pickup zone at every minute."""
    return intervals.running_trips(fact_events(ride_events(spark, tables_dir)), taxi_zones(spark, tables_dir))


def driver_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trips, distance, charges and refunds of every driver, checked against the lake's totals."""
    narrow = statements.statement_inputs(dedup.with_payload_digest(ride_events(spark, tables_dir).select(
        "event_id", "received_at", "queue_file", "trip_id", "event_type", "timestamp", "payload")))
    kept = dedup.earliest_deliveries(narrow).withColumn("timestamp", parse_event_time(F.col("timestamp")))
    root = work_dir(spark, "statements")
    kept.drop("event_id", "received_at", "queue_file").write.parquet(f"{root}/events")
    events = spark.read.parquet(f"{root}/events")
    statements.driver_statements(events).write.parquet(f"{root}/statements")
    found = spark.read.parquet(f"{root}/statements")
    statements.check_statements(found, metrics.headline_totals(metrics.daily_metrics(events)))
    return found


# Expected results stated as SQL (DuckDB, input tables as views under their names).

_DRIVEN_TRIPS = CLEAN_EVENTS + """
, t AS (
  SELECT trip_id, max(ts) FILTER (WHERE event_type = 'TRIP_STARTED') AS s, max(ts) FILTER (WHERE event_type = 'TRIP_COMPLETED') AS e,
         (max({'ts': ts, 'd': payload->>'driver_id'}) FILTER (WHERE event_type = 'DRIVER_ASSIGNED' AND payload->>'driver_id' IS NOT NULL)).d AS driver_id
  FROM ev WHERE trip_id IS NOT NULL GROUP BY trip_id),
d AS (SELECT * FROM t WHERE driver_id IS NOT NULL AND s < e)"""

# Every stretch between two neighbouring times of a driver is shared by a trip or it is not.
DRIVER_DOUBLE_BOOKINGS_SQL = _DRIVEN_TRIPS + """
, o AS (SELECT a.trip_id, count(*) AS n FROM d a JOIN d b ON a.driver_id = b.driver_id AND a.trip_id <> b.trip_id AND a.s < b.e AND b.s < a.e GROUP BY 1),
times AS (SELECT driver_id, s AS moment FROM d UNION SELECT driver_id, e FROM d),
stretches AS (SELECT driver_id, moment, lead(moment) OVER (PARTITION BY driver_id ORDER BY moment) AS until FROM times),
shared AS (
  SELECT a.trip_id, sum(epoch_us(x.until) - epoch_us(x.moment)) / 1e6 AS seconds
  FROM d a JOIN stretches x ON x.driver_id = a.driver_id AND x.moment >= a.s AND x.until <= a.e
  WHERE EXISTS (SELECT 1 FROM d b WHERE b.driver_id = a.driver_id AND b.trip_id <> a.trip_id AND b.s <= x.moment AND b.e >= x.until)
  GROUP BY 1)
SELECT d.trip_id, d.driver_id, d.s AS start_time, d.e AS end_time, o.n AS other_trips, shared.seconds AS overlap_seconds
FROM d JOIN o USING (trip_id) JOIN shared USING (trip_id)"""

TRIPS_IN_PROGRESS_SQL = CLEAN_EVENTS + ", f AS (" + FACTS_SELECT + """),
e AS (SELECT trip_id, max(ts) AS e FROM ev WHERE event_type = 'TRIP_COMPLETED' GROUP BY trip_id),
m AS (
  SELECT z.Zone AS pickup_zone, e.e, unnest(generate_series(date_trunc('minute', f.start_time), e.e, INTERVAL 1 MINUTE)) AS minute, f.start_time AS s
  FROM f JOIN e USING (trip_id) JOIN taxi_zones z ON f.pickup_location_id = z.LocationID)
SELECT pickup_zone, minute, count(*) AS trips FROM m WHERE s <= minute AND minute < e GROUP BY ALL"""

DRIVER_STATEMENTS_SQL = CLEAN_EVENTS + """
, d AS (
  SELECT trip_id, json_extract_string(payload, '$.driver_id') AS driver_id
  FROM ev WHERE event_type = 'DRIVER_ASSIGNED' AND trip_id IS NOT NULL AND json_extract_string(payload, '$.driver_id') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ts DESC, driver_id DESC) = 1),
e AS (
  SELECT driver_id, CAST(date_trunc('month', ts) AS DATE) AS month, event_type = 'TRIP_COMPLETED' AS done,
         CASE WHEN done THEN CAST(json_extract_string(payload, '$.trip_distance') AS DOUBLE) END AS km,
         CASE WHEN NOT done THEN CAST(json_extract_string(payload, '$.total_amount') AS DECIMAL(18,2)) END AS amount
  FROM ev LEFT JOIN d USING (trip_id) WHERE event_type IN ('TRIP_COMPLETED', 'PAYMENT_COMPLETED'))
SELECT driver_id, month, count(*) FILTER (WHERE done) AS trips, coalesce(sum(km), 0) AS distance,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DOUBLE) AS charged_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DOUBLE) AS refunded_amount
FROM e GROUP BY ALL"""
