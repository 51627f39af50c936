"""Trips as intervals of time: double bookings, shifts and running trips.

Overlaps are found by going through starts and ends in order of time and
keeping running totals, so no pairs of trips are ever joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latelake.functions import add_seconds, seconds_between
from latelake.operators.reports import join_zones

#: Longest break within a shift.
SHIFT_BREAK_SECONDS = 3 * 3600


def _latest(kind: str, column: str) -> Column:
    return F.max(F.when(F.col("event_type") == kind, F.col(column)))


def driven_trips(events: DataFrame) -> DataFrame:
    """(trip_id, driver_id, start_time, end_time) of the trips that have all four.

    ``events`` hold one row per event with ``driver_id``, which is read from assignments
    only.  A trip runs from its latest start to its latest completion, which
    must lie after it, and belongs to the driver of the latest assignment that names one.
    """
    assigned = F.when((F.col("event_type") == "DRIVER_ASSIGNED") & F.col("driver_id").isNotNull(), F.struct("timestamp", "driver_id"))
    trips = events.where("trip_id IS NOT NULL").groupBy("trip_id").agg(
        F.max(assigned)["driver_id"].alias("driver_id"),
        _latest("TRIP_STARTED", "timestamp").alias("start_time"), _latest("TRIP_COMPLETED", "timestamp").alias("end_time"))
    return trips.where("driver_id IS NOT NULL AND start_time < end_time")


def double_bookings(trips: DataFrame) -> DataFrame:
    """Trips that overlap another trip of their driver.

    Returns the trip's columns, other_trips (how many it overlaps) and
    overlap_seconds, the time within it that was shared with any other trip,
    counted once.  Trips that only touch do not overlap.
    """
    # At equal times ends come first, so a start finds all ends up to it and an end all starts before it.
    points = trips.select("driver_id", "trip_id", F.explode(F.array(
        F.struct(F.col("start_time").alias("at"), F.lit(1).alias("start")), F.struct(F.col("end_time").alias("at"), F.lit(0).alias("start")))).alias("point"))
    points = points.select("driver_id", "trip_id", "point.*")
    order = Window.partitionBy("driver_id").orderBy("at", "start", "trip_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    swept = points.withColumn("starts", F.sum("start").over(so_far)).withColumn("ends", F.sum(1 - F.col("start")).over(so_far))
    # The time since the last point was shared if two trips or more were running.
    since = seconds_between(F.lag("at").over(order), F.col("at"))
    swept = swept.withColumn("shared", F.when(F.lag(F.col("starts") - F.col("ends")).over(order) > 1, since).otherwise(0))
    swept = swept.withColumn("shared", F.sum("shared").over(so_far))
    found = swept.groupBy("driver_id", "trip_id").agg(
        F.min("at").alias("start_time"), F.max("at").alias("end_time"),
        (F.max(F.when(F.col("start") == 0, F.col("starts"))) - F.max(F.when(F.col("start") == 1, F.col("ends"))) - 1).alias("other_trips"),
        (F.max("shared") - F.min("shared")).cast("double").alias("overlap_seconds"))
    return found.where("other_trips > 0").select("trip_id", "driver_id", "start_time", "end_time", "other_trips", "overlap_seconds")


def shifts(trips: DataFrame, longest_break: int = SHIFT_BREAK_SECONDS) -> DataFrame:
    """Each driver's trips joined to shifts, with driving time and longest break.

    A trip belongs to the driver's last shift if it starts at most
    ``longest_break`` seconds after the latest end so far.  Overlapping trips count once as driving time.
    """
    order = Window.partitionBy("driver_id").orderBy("start_time", "end_time", "trip_id")
    trips = trips.withColumn("until", F.max("end_time").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    opens = F.col("until").isNull() | (F.col("start_time") > add_seconds(F.col("until"), longest_break))
    trips = trips.withColumn("shift", F.sum(opens.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    pause = F.when(~opens, seconds_between(F.col("until"), F.col("start_time"))).otherwise(0)
    driven = seconds_between(F.greatest("start_time", "until"), F.col("end_time"))
    return trips.withColumn("pause", pause).withColumn("driven", driven).groupBy("driver_id", "shift").agg(
        F.min("start_time").alias("shift_start"), F.max("end_time").alias("shift_end"), F.count(F.lit(1)).alias("trips"),
        F.sum(F.greatest("driven", F.lit(0))).cast("double").alias("driving_seconds"),
        F.greatest(F.max("pause"), F.lit(0)).cast("double").alias("longest_break_seconds")).drop("shift")


def _next_minute(at: str) -> Column:
    """The first full minute at or after a time."""
    minute = F.date_trunc("minute", at).cast("timestamp_ntz")
    return F.when(minute == F.col(at), minute).otherwise(add_seconds(minute, 60))


def running_trips(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips in progress per pickup zone name at every full minute that has any.

    ``events`` hold one row per event with ``pickup_location_id``.  A trip counts from
    its latest start until before its latest completion.  Changes are added up within each
    day, and days within each zone, so no task sees a zone's whole series.
    """
    trips = events.where("trip_id IS NOT NULL").groupBy("trip_id").agg(
        _latest("TRIP_STARTED", "timestamp").alias("start_time"), _latest("TRIP_COMPLETED", "timestamp").alias("end_time"),
        _latest("TRIP_STARTED", "pickup_location_id").alias("pickup_location_id"))
    trips = join_zones(trips.where("start_time < end_time"), zones, "pickup_location_id", "pickup_zone")
    steps = F.array(F.struct(_next_minute("start_time").alias("minute"), F.lit(1).alias("step")), F.struct(_next_minute("end_time").alias("minute"), F.lit(-1).alias("step")))
    changes = (trips.select("pickup_zone", F.inline(steps)).groupBy("pickup_zone", F.to_date("minute").alias("day"), "minute")
               .agg(F.sum("step").alias("step")).where("step != 0"))

    days = changes.groupBy("pickup_zone", "day").agg(F.sum("step").alias("total"), F.min("minute").alias("first"))
    by_day = Window.partitionBy("pickup_zone").orderBy("day")
    days = days.select("pickup_zone", "day", F.coalesce(F.sum("total").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
                       F.lead("first").over(by_day).alias("next_day"))
    within = Window.partitionBy("pickup_zone", "day").orderBy("minute")
    spans = changes.join(days, ["pickup_zone", "day"]).select(
        "pickup_zone", "minute", (F.col("before") + F.sum("step").over(within.rowsBetween(Window.unboundedPreceding, 0))).alias("trips"),
        F.coalesce(F.lead("minute").over(within), "next_day").alias("until"))
    minutes = F.sequence("minute", add_seconds(F.col("until"), -60), F.expr("INTERVAL '1' MINUTE"))
    return spans.where("trips > 0").select("pickup_zone", F.explode(minutes).alias("minute"), "trips")
