"""Audits of what enters the lake: malformed deliveries, restated days,
GPS tracks and the monthly trip files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latelake.functions import CENTS, parse_event_time, payload_text
from latelake.functions.times import ntz, seconds_between
from latelake.operators import dedup, metrics
from latelake.plans.bronze import bronze_from_deliveries
from latelake.plans.silver import silver_rows, write_by_event_date
from latelake.session import work_dir
from latelake.sources.tables import ride_events, trip_records

#: Payload keys that each event type needs; all but the driver's id are numbers.
NEEDED_KEYS = {
    "TRIP_REQUESTED": ["pickup_location_id"],
    "DRIVER_ASSIGNED": ["driver_id", "pickup_location_id"],
    "TRIP_STARTED": ["pickup_location_id"],
    "GPS_PING": ["lat", "lon"],
    "TRIP_COMPLETED": ["trip_distance", "dropoff_location_id"],
    "PAYMENT_COMPLETED": ["total_amount"],
    "TRIP_CANCELLED": [],
}
LOCAL_TIME = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?$"


def _sound_payload() -> Column:
    """Whether the payload is a JSON object with the values that its event type needs."""
    payload = F.col("payload")
    sound = F.schema_of_variant(F.try_parse_json(payload)).startswith("OBJECT")
    for kind, keys in NEEDED_KEYS.items():
        for key in keys:
            value = payload_text(payload, key)
            present = value if key == "driver_id" else value.try_cast("decimal(38,10)")
            sound = sound & ((F.col("event_type") != kind) | present.isNotNull())
    return F.coalesce(sound, F.lit(False))


def delivery_faults() -> Column:
    """The reasons why a delivery is malformed, as an array; empty if it is sound."""
    time = F.col("timestamp")
    faults = {
        "no_trip": F.col("trip_id").isNull(),
        "unknown_type": ~F.coalesce(F.col("event_type").isin(*NEEDED_KEYS), F.lit(False)),
        "bad_time": ~F.coalesce(time.rlike(LOCAL_TIME) & time.try_cast("timestamp_ntz").isNotNull(), F.lit(False)),
        "bad_payload": ~_sound_payload(),
    }
    return F.array_compact(F.array(*[F.when(found, F.lit(reason)) for reason, found in faults.items()]))


def set_malformed_aside(deliveries: DataFrame, silver_root: str, quarantine_root: str) -> DataFrame:
    """Write Silver from the sound deliveries, and the others whole, with their
    ``reasons``, to a quarantine table.

    Returns event_id, reason, the deliveries with that fault, and whether the
    event is in Silver all the same, thanks to another delivery.
    """
    spark = deliveries.sparkSession
    checked = deliveries.withColumn("reasons", delivery_faults())
    checked.where(F.size("reasons") > 0).write.mode("overwrite").parquet(quarantine_root)
    # The strict parser wants all six digits of a fraction.
    time = F.when(F.length("timestamp") > 19, F.rpad("timestamp", 26, "0")).otherwise(F.col("timestamp"))
    sound = checked.where(F.size("reasons") == 0).drop("reasons").withColumn("timestamp", time)
    write_by_event_date(silver_rows(bronze_from_deliveries(sound)), silver_root)

    faults = (spark.read.parquet(quarantine_root).select("event_id", F.explode("reasons").alias("reason"))
              .groupBy("event_id", "reason").agg(F.count(F.lit(1)).alias("deliveries")))
    filed = spark.read.parquet(silver_root).select("event_id", F.lit(True).alias("_filed"))
    return faults.join(filed, "event_id", "left").select(
        "event_id", "reason", "deliveries", F.coalesce("_filed", F.lit(False)).alias("recovered"))


def silver_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed deliveries by event and reason; Silver holds the sound ones."""
    root = work_dir(spark, "quarantine")
    return set_malformed_aside(ride_events(spark, tables_dir), f"{root}/silver", f"{root}/quarantine")


def restatements(deliveries: DataFrame) -> DataFrame:
    """Each day's trips and revenue as known at the end of every date on which
    completions or payments of that day arrived."""
    narrow = metrics.with_paid_amount(dedup.with_payload_digest(deliveries.select(
        "event_id", "event_type", "timestamp", "trip_id", "payload", "received_at", "queue_file"))).drop("payload")
    events = dedup.earliest_deliveries(narrow).where(F.col("event_type").isin(metrics.COMPLETED, metrics.PAID))
    added = (events.groupBy(F.to_date(parse_event_time(F.col("timestamp"))).alias("event_date"),
                            F.to_date("received_at").alias("as_of_date"))
             .agg(F.count_if(F.col("event_type") == metrics.COMPLETED).alias("trips"),
                  F.coalesce(F.sum(F.col("paid_amount").cast(CENTS)), F.lit(0)).alias("revenue")))
    so_far = Window.partitionBy("event_date").orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, 0)
    return added.select("event_date", "as_of_date", F.sum("trips").over(so_far).alias("total_trips"),
                        F.sum("revenue").over(so_far).cast("double").alias("total_revenue"))


def metrics_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each day's figures grew as late events arrived."""
    return restatements(ride_events(spark, tables_dir))


def gps_traces(events: DataFrame) -> DataFrame:
    """Expected, received and stray pings of each trip, and its longest silence.

    ``events`` hold each event once, with trip_id, event_type and an event time
    (``TIMESTAMP_NTZ``). Pings are first counted by second and gathered by
    hour, at most 3,600 entries, so a device that never stops pinging costs a
    trip no more than one row an hour.
    """
    timed = events.where(F.col("trip_id").isNotNull()).select(
        "trip_id", "event_type", F.floor(seconds_between(ntz("1970-01-01 00:00:00"), F.col("timestamp"))).cast("long").alias("second"))
    bounds = (timed.where(F.col("event_type").isin("TRIP_STARTED", "TRIP_COMPLETED")).groupBy("trip_id")
              .agg(F.max(F.when(F.col("event_type") == "TRIP_STARTED", F.col("second"))).alias("start"),
                   F.max(F.when(F.col("event_type") == "TRIP_COMPLETED", F.col("second"))).alias("end")))
    seconds = timed.where("event_type = 'GPS_PING'").groupBy("trip_id", "second").agg(F.count(F.lit(1)).alias("n"))
    hours = (seconds.groupBy("trip_id", F.floor(F.col("second") / 3600).alias("hour"))
             .agg(F.sort_array(F.collect_list(F.struct("second", "n"))).alias("pings")))
    before = F.lag(F.element_at("pings", -1)["second"]).over(Window.partitionBy("trip_id").orderBy("hour"))
    hours = hours.withColumn("before", before).join(bounds, "trip_id", "full")
    per_hour = hours.select(
        "trip_id", "start", "end",
        F.expr("aggregate(pings, 0L, (total, p) -> total + p.n)").alias("received"),
        F.expr("aggregate(filter(pings, p -> coalesce(p.second < start, false) OR coalesce(p.second > end, false)), 0L, (total, p) -> total + p.n)").alias("stray"),
        F.expr("""aggregate(pings, struct(coalesce(before, pings[0].second) AS last, 0L AS gap),
                  (x, p) -> struct(p.second AS last, greatest(x.gap, p.second - x.last) AS gap), x -> x.gap)""").alias("gap"))
    trips = per_hour.groupBy("trip_id").agg(
        F.max("start").alias("start"), F.max("end").alias("end"), F.coalesce(F.sum("received"), F.lit(0)).alias("received_pings"),
        F.coalesce(F.sum("stray"), F.lit(0)).alias("stray_pings"), F.max("gap").alias("gap"))
    whole = F.col("start").isNotNull() & F.col("end").isNotNull()
    return trips.where((F.col("received_pings") > 0) | whole).select(
        "trip_id", F.when(whole, F.greatest(F.lit(0), F.ceil((F.col("end") - F.col("start")) / 60))).cast("long").alias("expected_pings"),
        "received_pings", "stray_pings", F.when(F.col("received_pings") > 1, F.col("gap")).alias("longest_gap_seconds"))


def gps_trace_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lost, stray and stalled pings of every trip."""
    narrow = dedup.with_payload_digest(ride_events(spark, tables_dir)).select(
        "event_id", "trip_id", "event_type", "timestamp", "received_at", "queue_file", dedup.PAYLOAD_DIGEST)
    return gps_traces(dedup.earliest_deliveries(narrow).withColumn("timestamp", parse_event_time(F.col("timestamp"))))


def trip_files(trips: DataFrame) -> DataFrame:
    """Per monthly file: rows and money, pickups of other months, trips that
    are recorded repeatedly, impossible durations and refunds.

    Rows equal in all but ``record_id`` form one group, so repeats and all
    other figures come from a single shuffle of the rows.
    """
    groups = trips.groupBy(*[c for c in trips.columns if c != "record_id"]).agg(F.count(F.lit(1)).alias("_n"))
    n, cents = F.col("_n"), F.col("total_amount").cast(CENTS)

    def rows(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, n)), F.lit(0)).cast("long")

    def money(times: Column) -> Column:
        return F.coalesce(F.sum(cents * times.cast("decimal(12,0)")), F.lit(0)).cast("double")

    month = F.substring(F.to_date("tpep_pickup_datetime").cast("string"), 1, 7)
    refund = F.col("total_amount") < 0
    return groups.groupBy("source_month").agg(
        F.sum(n).alias("trips"), money(n).alias("total_revenue"),
        rows(month != F.col("source_month")).alias("outside_month"),
        F.sum(n - 1).alias("repeated_trips"), money(n - 1).alias("repeated_revenue"),
        rows(F.col("tpep_dropoff_datetime") <= F.col("tpep_pickup_datetime")).alias("nonpositive_durations"),
        rows(refund).alias("refunds"), money(F.when(refund, n)).alias("refunded_revenue"))


def trip_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of each monthly trip file before it is loaded."""
    return trip_files(trip_records(spark, tables_dir))
