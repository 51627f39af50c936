"""Expand finished trips into their event log.

Each trip gives five milestone events at fixed offsets from its pickup and
dropoff, plus one GPS ping per minute of meter time.  Ids are built from the
trip key, so the log is the same on every run:
``<trip_id>:<event_type>:<offset seconds>`` (offset 0 for milestones).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelake.functions import add_seconds, hash_bucket, seconds_between

# Coordinates every simulated ping reports (a fixed point in Midtown).
PING_LAT = 40.7589
PING_LON = -73.9851

PING_STEP_SECONDS = 60
# Pings generated per intermediate row; bounds the size of any one array.
PINGS_PER_CHUNK = 1440
DRIVER_POOL = 5000
DRIVER_SEED = 5

MILESTONE_COLUMNS = [
    "event_id", "trip_id", "event_type", "timestamp", "pickup_location_id",
    "driver_id", "trip_distance", "dropoff_location_id", "total_amount",
]


def with_trip_id(trips: DataFrame, key: str = "record_id") -> DataFrame:
    """Add ``trip_id = 'T' || key``."""
    return trips.withColumn("trip_id", F.concat(F.lit("T"), F.col(key).cast("string")))


def _event_id(trip_id: Column, event_type: Column, offset: Column) -> Column:
    return F.concat_ws(":", trip_id, event_type, offset.cast("string"))


def _milestone(event_type: str, ts: Column, pickup=None, driver=None,
               distance=None, dropoff=None, amount=None) -> Column:
    def typed(value, dtype):
        return (value if value is not None else F.lit(None)).cast(dtype)
    return F.struct(
        F.lit(event_type).alias("event_type"),
        ts.alias("timestamp"),
        typed(pickup, "int").alias("pickup_location_id"),
        typed(driver, "string").alias("driver_id"),
        typed(distance, "double").alias("trip_distance"),
        typed(dropoff, "int").alias("dropoff_location_id"),
        typed(amount, "double").alias("total_amount"),
    )


def _milestones(pickup: str = "tpep_pickup_datetime", dropoff: str = "tpep_dropoff_datetime",
                pickup_zone: str = "PULocationID", dropoff_zone: str = "DOLocationID",
                distance: str = "trip_distance", amount: str = "total_amount",
                driver_pool: int = DRIVER_POOL, driver_seed: int = DRIVER_SEED) -> Column:
    """The array of a trip's five milestones."""
    p, d = F.col(pickup), F.col(dropoff)
    driver = F.concat(F.lit("driver-"), F.lpad(
        hash_bucket(F.col("trip_id"), driver_pool, driver_seed).cast("string"), 4, "0"))
    return F.array(
        _milestone("TRIP_REQUESTED", add_seconds(p, -30), pickup=F.col(pickup_zone)),
        _milestone("DRIVER_ASSIGNED", add_seconds(p, -15), pickup=F.col(pickup_zone), driver=driver),
        _milestone("TRIP_STARTED", p, pickup=F.col(pickup_zone)),
        _milestone("TRIP_COMPLETED", d, distance=F.col(distance), dropoff=F.col(dropoff_zone)),
        _milestone("PAYMENT_COMPLETED", add_seconds(d, 10), amount=F.col(amount)),
    )


def milestone_events(trips: DataFrame, **columns) -> DataFrame:
    """Five typed events per trip (needs ``trip_id``): requested at pickup - 30 s,
    assigned at pickup - 15 s (with a driver from a fixed pool, chosen by a
    hash of the trip id), started at pickup, completed at dropoff, paid at
    dropoff + 10 s.  Value columns a type does not carry are NULL."""
    exploded = trips.select("trip_id", F.inline(_milestones(**columns)))
    return exploded.select(
        _event_id(F.col("trip_id"), F.col("event_type"), F.lit(0)).alias("event_id"),
        *[c for c in MILESTONE_COLUMNS if c != "event_id"])


def rounded_duration_seconds(pickup: Column, dropoff: Column) -> Column:
    """Meter duration in whole seconds, rounded half to even."""
    return F.bround(seconds_between(pickup, dropoff), 0).cast("long")


def _ping_count(pickup: Column, dropoff: Column, step_seconds: int) -> Column:
    d = rounded_duration_seconds(pickup, dropoff)
    return F.when(d > 0, F.ceil(d / F.lit(step_seconds))).otherwise(0).cast("long")


def _chunks(first: Column, pings: Column, pings_per_chunk: int) -> Column:
    """Chunk numbers from ``first`` on; -1 alone where there are no pings."""
    last = F.ceil(pings / F.lit(pings_per_chunk)).cast("long") - 1
    return F.sequence(F.least(first.cast("long"), last), last)


def _offsets(chunk: Column, pings: Column, step_seconds: int, pings_per_chunk: int) -> Column:
    """Seconds from pickup of the pings in a chunk."""
    first = chunk * F.lit(step_seconds * pings_per_chunk)
    last = F.least(first + F.lit(step_seconds * (pings_per_chunk - 1)), (pings - 1) * F.lit(step_seconds))
    return F.sequence(first, last, F.lit(step_seconds).cast("long"))


def gps_pings(trips: DataFrame, pickup: str = "tpep_pickup_datetime",
              dropoff: str = "tpep_dropoff_datetime",
              step_seconds: int = PING_STEP_SECONDS,
              pings_per_chunk: int = PINGS_PER_CHUNK) -> DataFrame:
    """One ping per ``step_seconds`` from pickup while the offset is below the
    rounded duration ``d``: ``ceil(d / step)`` pings when ``d > 0``, none
    otherwise.  Nothing is capped.

    Offsets are generated in two steps, chunks first and then pings inside a
    chunk, so a meter left running for days never builds one huge array.
    """
    count = _ping_count(F.col(pickup), F.col(dropoff), step_seconds)
    chunks = trips.select("trip_id", F.col(pickup).alias("_pickup"), count.alias("_pings"),
                          F.explode(_chunks(F.lit(0), count, pings_per_chunk)).alias("_chunk")).where(F.col("_chunk") >= 0)
    pings = chunks.select("trip_id", "_pickup", F.explode(
        _offsets(F.col("_chunk"), F.col("_pings"), step_seconds, pings_per_chunk)).alias("offset_seconds"))
    return pings.select(
        _event_id(F.col("trip_id"), F.lit("GPS_PING"), F.col("offset_seconds")).alias("event_id"),
        "trip_id",
        F.lit("GPS_PING").alias("event_type"),
        add_seconds(F.col("_pickup"), F.col("offset_seconds")).alias("timestamp"),
        F.col("offset_seconds").cast("long"),
        F.lit(PING_LAT).alias("lat"),
        F.lit(PING_LON).alias("lon"),
    )


def trips_to_event_log(trips: DataFrame, pickup: str = "tpep_pickup_datetime",
                       dropoff: str = "tpep_dropoff_datetime", **columns) -> DataFrame:
    """The full log (needs ``trip_id``): milestones and pings as ``event_id,
    trip_id, event_type, timestamp, payload``, with the payload as JSON text of
    the type's keys (NULL values left out).  Trips are read once: each expands
    into a chunk of milestones, numbered -1, and its chunks of pings."""
    count = _ping_count(F.col(pickup), F.col(dropoff), PING_STEP_SECONDS)
    chunks = (trips.withColumn("_pings", count)
              .withColumn("_chunk", F.explode(_chunks(F.lit(-1), F.col("_pings"), PINGS_PER_CHUNK))))
    values = ("pickup_location_id", "driver_id", "trip_distance", "dropoff_location_id", "total_amount")
    milestones = F.transform(_milestones(pickup=pickup, dropoff=dropoff, **columns), lambda e: F.struct(
        e["event_type"].alias("event_type"), F.lit(0).cast("long").alias("offset"), e["timestamp"].alias("timestamp"),
        F.to_json(F.struct(*[e[v].alias(v) for v in values])).alias("payload")))
    place = F.to_json(F.struct(F.lit(PING_LAT).alias("lat"), F.lit(PING_LON).alias("lon")))
    pings = F.transform(_offsets(F.col("_chunk"), F.col("_pings"), PING_STEP_SECONDS, PINGS_PER_CHUNK), lambda o: F.struct(
        F.lit("GPS_PING").alias("event_type"), o.alias("offset"), add_seconds(F.col(pickup), o).alias("timestamp"), place.alias("payload")))
    log = chunks.select("trip_id", F.inline(F.when(F.col("_chunk") < 0, milestones).otherwise(pings)))
    return log.select(_event_id(F.col("trip_id"), F.col("event_type"), F.col("offset")).alias("event_id"),
                      "trip_id", "event_type", "timestamp", "payload")
