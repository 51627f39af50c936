"""The trip fact table: one row per trip from its lifecycle events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelake.functions import payload_number
from latelake.operators.filters import FACT_EVENT_TYPES

FACT_VALUE_COLUMNS = ["pickup_location_id", "dropoff_location_id", "trip_distance", "total_amount"]


def fact_inputs(events: DataFrame, payload: str = "payload") -> DataFrame:
    """Replace ``payload`` by the four typed values the fact needs, each read
    only from the event type that carries it.  Narrow rows like these are
    what a dedup shuffle should move, instead of whole payloads."""
    t, p = F.col("event_type"), F.col(payload)
    return (events
            .withColumn("pickup_location_id",
                        F.when(t == "TRIP_STARTED", payload_number(p, "pickup_location_id", "int")))
            .withColumn("dropoff_location_id",
                        F.when(t == "TRIP_COMPLETED", payload_number(p, "dropoff_location_id", "int")))
            .withColumn("trip_distance",
                        F.when(t == "TRIP_COMPLETED", payload_number(p, "trip_distance")))
            .withColumn("total_amount",
                        F.when(t == "PAYMENT_COMPLETED", payload_number(p, "total_amount")))
            .drop(payload))


def fact_trips(events: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Pivot each trip's request, start, completion and payment events into
    one row by conditional maxima; each column takes its own maximum.

    ``events`` hold one row per event with ``trip_id``, ``event_type``, event
    time and either ``payload`` or the columns of :func:`fact_inputs`.  Only
    the four fact types take part (exact match); trips with none of them have
    no row, and a NULL trip id is a group of its own.  All aggregate buffers
    are fixed width, so Spark combines them map-side before the shuffle by
    trip id; a trip with very many events costs one row per task.
    """
    if "payload" in events.columns:
        events = fact_inputs(events)
    e = events.where(F.col("event_type").isin(*FACT_EVENT_TYPES))
    t = F.col("event_type")

    def latest(kind: str, column: str):
        return F.max(F.when(t == kind, F.col(column)))

    pivot = e.groupBy("trip_id").agg(
        latest("TRIP_REQUESTED", ts).alias("request_time"),
        latest("TRIP_STARTED", ts).alias("start_time"),
        latest("TRIP_STARTED", "pickup_location_id").alias("pickup_location_id"),
        latest("TRIP_COMPLETED", "dropoff_location_id").alias("dropoff_location_id"),
        latest("TRIP_COMPLETED", "trip_distance").alias("trip_distance"),
        latest("PAYMENT_COMPLETED", "total_amount").alias("total_amount"),
    )
    return pivot.select(
        "trip_id", "request_time", "start_time",
        F.hour("start_time").cast("long").alias("start_hour"),
        "pickup_location_id", "dropoff_location_id", "trip_distance", "total_amount")
