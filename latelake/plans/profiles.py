"""Data-quality profiles of the delivered queue: how complete each trip's
lifecycle is, how often the collector retried, and how late each event date
kept receiving events.  All are map-side-combined aggregates, so a hot trip
or file costs one partial row per task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latelake.functions import parse_event_time
from latelake.operators import dedup
from latelake.plans.expected_sql import CLEAN_EVENTS
from latelake.sources.tables import ride_events

LIFECYCLE = {
    "requested": "TRIP_REQUESTED",
    "assigned": "DRIVER_ASSIGNED",
    "started": "TRIP_STARTED",
    "completed": "TRIP_COMPLETED",
    "cancelled": "TRIP_CANCELLED",
}


def lifecycle_status() -> F.Column:
    """Label of a trip from its lifecycle counts, most telling first."""
    return (F.when(F.col("cancelled") > 0, "cancelled")
            .when(F.col("payments") > 1, "paid_twice")
            .when(F.col("requested") == 0, "no_request")
            .when((F.col("completed") > 0) & (F.col("payments") == 1), "completed_paid")
            .when(F.col("completed") > 0, "unpaid")
            .otherwise("open"))


def trip_lifecycle_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trip id (NULL its own group) with the count of each
    lifecycle event type among its deduplicated events (exact type match),
    the number of payments, and a status label."""
    kept = dedup.earliest_deliveries(dedup.with_payload_digest(ride_events(spark, tables_dir)).select(
        "event_id", "trip_id", "event_type", "timestamp", "received_at", "queue_file", dedup.PAYLOAD_DIGEST))
    counts = kept.groupBy("trip_id").agg(
        *[F.count_if(F.col("event_type") == t).cast("long").alias(name) for name, t in LIFECYCLE.items()],
        F.count_if(F.col("event_type") == "PAYMENT_COMPLETED").cast("long").alias("payments"))
    return counts.withColumn("status", lifecycle_status())


def queue_retry_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per queue file: deliveries, distinct events, repeats inside the file,
    exact double writes (rows equal in every column), and events whose
    earliest delivery came in another file (retries)."""
    raw = ride_events(spark, tables_dir)
    digest = F.md5(F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000"))
                                          for c in raw.columns]))
    rows = raw.where(F.col("event_id").isNotNull()).select("event_id", "queue_file", digest.alias("_row"),
                                                           F.struct("received_at", "queue_file").alias("_arrival"))
    # Ids repeat a few times only; dealt by id once, every step below stays in place.
    copies = (rows.repartition("event_id").groupBy("event_id", "queue_file", "_row")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_arrival").alias("_arrival")))
    per_file = (copies.groupBy("event_id", "queue_file")
                .agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_distinct_rows"), F.min("_arrival").alias("_arrival")))
    first_file = F.min("_arrival").over(Window.partitionBy("event_id"))["queue_file"]
    return per_file.withColumn("_first_file", first_file).groupBy("queue_file").agg(
        F.sum("_n").cast("long").alias("deliveries"),
        F.count(F.lit(1)).cast("long").alias("distinct_events"),
        F.sum(F.col("_n") - 1).cast("long").alias("repeats_in_file"),
        F.sum(F.col("_n") - F.col("_distinct_rows")).cast("long").alias("exact_double_writes"),
        F.count_if(F.col("_first_file") != F.col("queue_file")).cast("long").alias("retried_from_other_files"))


def late_arrival_by_event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date: events (earliest delivery each), those that arrived on
    a later calendar day, those more than 48 hours after the event, and the
    largest arrival delay in hours."""
    kept = dedup.earliest_deliveries(dedup.with_payload_digest(ride_events(spark, tables_dir)).select(
        "event_id", "trip_id", "event_type", "timestamp", "received_at", "queue_file", dedup.PAYLOAD_DIGEST))
    timed = kept.select(parse_event_time(F.col("timestamp")).alias("ts"), "received_at")
    delay = (F.col("received_at") - F.col("ts")).cast("decimal(18,6)")
    return (timed.groupBy(F.to_date("ts").alias("event_date"))
            .agg(F.count(F.lit(1)).cast("long").alias("events"),
                 F.count_if(F.to_date("received_at") > F.to_date("ts")).cast("long").alias("arrived_later_day"),
                 F.count_if(delay > F.lit(48 * 3600)).cast("long").alias("over_48_hours"),
                 (F.max(delay) / F.lit(3600)).cast("double").alias("max_delay_hours")))


# Expected results stated as SQL (DuckDB, input tables as views under their names).

TRIP_LIFECYCLE_COMPLETENESS_SQL = CLEAN_EVENTS + """
, c AS (
  SELECT trip_id,
         CAST(count(*) FILTER (WHERE event_type = 'TRIP_REQUESTED') AS BIGINT) AS requested,
         CAST(count(*) FILTER (WHERE event_type = 'DRIVER_ASSIGNED') AS BIGINT) AS assigned,
         CAST(count(*) FILTER (WHERE event_type = 'TRIP_STARTED') AS BIGINT) AS started,
         CAST(count(*) FILTER (WHERE event_type = 'TRIP_COMPLETED') AS BIGINT) AS completed,
         CAST(count(*) FILTER (WHERE event_type = 'TRIP_CANCELLED') AS BIGINT) AS cancelled,
         CAST(count(*) FILTER (WHERE event_type = 'PAYMENT_COMPLETED') AS BIGINT) AS payments
  FROM ev GROUP BY trip_id)
SELECT *, CASE WHEN cancelled > 0 THEN 'cancelled'
               WHEN payments > 1 THEN 'paid_twice'
               WHEN requested = 0 THEN 'no_request'
               WHEN completed > 0 AND payments = 1 THEN 'completed_paid'
               WHEN completed > 0 THEN 'unpaid'
               ELSE 'open' END AS status
FROM c"""

QUEUE_RETRY_PROFILE_SQL = """
WITH first_file AS (
  SELECT event_id, arg_min(queue_file, (received_at, queue_file)) AS first_file
  FROM ride_events GROUP BY event_id),
per_event AS (
  SELECT queue_file, event_id, count(*) AS n,
         count(DISTINCT (event_id, trip_id, event_type, timestamp, payload, received_at, queue_file)) AS d
  FROM ride_events GROUP BY queue_file, event_id)
SELECT queue_file, CAST(sum(n) AS BIGINT) AS deliveries, CAST(count(*) AS BIGINT) AS distinct_events,
       CAST(sum(n - 1) AS BIGINT) AS repeats_in_file, CAST(sum(n - d) AS BIGINT) AS exact_double_writes,
       CAST(count(*) FILTER (WHERE first_file <> queue_file) AS BIGINT) AS retried_from_other_files
FROM per_event JOIN first_file USING (event_id)
GROUP BY queue_file"""

LATE_ARRIVAL_BY_EVENT_DATE_SQL = CLEAN_EVENTS + """
SELECT CAST(ts AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE CAST(received_at AS DATE) > CAST(ts AS DATE)) AS BIGINT) AS arrived_later_day,
       CAST(count(*) FILTER (WHERE epoch(received_at - ts) > 48 * 3600) AS BIGINT) AS over_48_hours,
       max(epoch(received_at - ts)) / 3600 AS max_delay_hours
FROM ev GROUP BY 1"""


def driver_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver id of the assignment events: trips assigned, and how many
    of those trips completed or were cancelled.  One group per trip holds its
    outcome and its drivers."""
    kept = dedup.earliest_deliveries(dedup.with_payload_digest(ride_events(spark, tables_dir)).select(
        "event_id", "trip_id", "event_type", "timestamp", "received_at", "queue_file", dedup.PAYLOAD_DIGEST,
        F.when(F.col("event_type") == "DRIVER_ASSIGNED",
               F.get_json_object("payload", "$.driver_id")).alias("driver_id")))
    # A struct keeps an assignment whose driver is NULL, which a set of plain ids would lose.
    drivers = F.collect_set(F.when(F.col("event_type") == "DRIVER_ASSIGNED", F.struct("driver_id")))
    trips = (kept.where(F.col("trip_id").isNotNull()).groupBy("trip_id")
             .agg((F.count_if(F.col("event_type") == "TRIP_COMPLETED") > 0).alias("_done"),
                  (F.count_if(F.col("event_type") == "TRIP_CANCELLED") > 0).alias("_cancelled"),
                  drivers.alias("_drivers")))
    return (trips.select("_done", "_cancelled", F.inline("_drivers")).groupBy("driver_id")
            .agg(F.count(F.lit(1)).cast("long").alias("trips_assigned"),
                 F.count_if("_done").cast("long").alias("trips_completed"),
                 F.count_if("_cancelled").cast("long").alias("trips_cancelled")))


DRIVER_ACTIVITY_SQL = CLEAN_EVENTS + """
, outcome AS (
  SELECT trip_id, count(*) FILTER (WHERE event_type = 'TRIP_COMPLETED') > 0 AS done,
         count(*) FILTER (WHERE event_type = 'TRIP_CANCELLED') > 0 AS cancelled
  FROM ev WHERE trip_id IS NOT NULL GROUP BY trip_id),
assigned AS (
  SELECT DISTINCT trip_id, json_extract_string(payload, '$.driver_id') AS driver_id
  FROM ev WHERE event_type = 'DRIVER_ASSIGNED' AND trip_id IS NOT NULL)
SELECT driver_id, CAST(count(*) AS BIGINT) AS trips_assigned,
       CAST(count(*) FILTER (WHERE done) AS BIGINT) AS trips_completed,
       CAST(count(*) FILTER (WHERE cancelled) AS BIGINT) AS trips_cancelled
FROM assigned JOIN outcome USING (trip_id) GROUP BY driver_id"""
