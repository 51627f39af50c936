"""Declared schemas of every stored dataset."""

from pyspark.sql import types as T

# One delivery of the event queue, as the collector stores it.
DELIVERY = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("queue_file", T.StringType()),
])

# One line of a queue file: the event itself, payload kept as JSON text.
QUEUE_LINE = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("payload", T.StringType()),
])

# Every key any payload carries, as text; typed at each use.
PAYLOAD_TEXT = T.StructType([
    T.StructField("pickup_location_id", T.StringType()),
    T.StructField("driver_id", T.StringType()),
    T.StructField("lat", T.StringType()),
    T.StructField("lon", T.StringType()),
    T.StructField("trip_distance", T.StringType()),
    T.StructField("dropoff_location_id", T.StringType()),
    T.StructField("total_amount", T.StringType()),
])

ZONES = T.StructType([
    T.StructField("LocationID", T.IntegerType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

MANIFEST = T.StructType([
    T.StructField("total_trips", T.LongType()),
    T.StructField("total_revenue", T.DoubleType()),
])

EVENT_COLUMNS = ["event_id", "trip_id", "event_type", "timestamp", "payload"]

BRONZE_COLUMNS = EVENT_COLUMNS + [
    "ingest_timestamp", "ingest_date", "source_file", "delay_seconds",
]

SILVER_COLUMNS = EVENT_COLUMNS + [
    "ingest_timestamp", "ingest_date", "source_file", "event_date",
]

DAILY_COLUMNS = ["event_date", "total_trips", "total_revenue"]

FACT_COLUMNS = [
    "trip_id", "request_time", "start_time", "start_hour",
    "pickup_location_id", "dropoff_location_id", "trip_distance", "total_amount",
]
