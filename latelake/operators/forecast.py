"""Forecasts of next week's trips per pickup zone and hour.

A forecast blends two means over the last weeks: the zone's own in the same hour of the
week, which rests on few trips, and the zone's share of all trips in that hour, which is
steadier. How much each counts is learned: the last known week is forecast from those
before it, and the weight with the least squared error is taken.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latelake.functions import add_seconds, seconds_between

#: Weeks of history that a forecast rests on.
WEEKS = 8
_HOURS = 7 * 24


def hourly_trips(facts: DataFrame) -> DataFrame:
    """Trips per pickup zone id and clock hour of the start; facts that lack either drop out."""
    hour = add_seconds(F.to_date("start_time").cast("timestamp_ntz"), F.hour("start_time") * 3600)
    return (facts.where("start_time IS NOT NULL AND pickup_location_id IS NOT NULL")
            .groupBy(F.col("pickup_location_id").alias("LocationID"), hour.alias("hour")).agg(F.count(F.lit(1)).alias("trips")))


def _with_means(weeks: DataFrame, first: int, last: int) -> DataFrame:
    """Add both means over the weeks ``first`` to ``last``, counted back from 0, as ``own`` and ``shared``."""
    zone, place, count = Window.partitionBy("LocationID"), Window.partitionBy("place"), last - first + 1
    sums = weeks.withColumn("own", sum(F.col(f"week{n}") for n in range(first, last + 1)))
    sums = sums.withColumn("of_zone", F.sum("own").over(zone)).withColumn("of_place", F.sum("own").over(place))
    total = F.sum("of_place").over(zone)  # Every zone has a row for each hour of the week.
    return (sums.withColumn("total", total).withColumn("own", F.col("own") / count)
            .withColumn("shared", F.when(F.col("total") > 0, F.col("of_zone") * F.col("of_place") / F.col("total") / count).otherwise(0.0)))


def demand_forecast(hourly: DataFrame, zones: DataFrame, week: dt.datetime) -> DataFrame:
    """Forecast the trips of every zone in each hour of the seven days from ``week`` on.

    ``hourly`` are the rows of :func:`hourly_trips`; only those of the ``WEEKS`` before
    ``week`` are used, and hours without trips count as 0. Returns LocationID, hour,
    last_week (the trips seven days earlier) and forecast.
    """
    start = F.lit(week).cast("timestamp_ntz")
    begin = F.lit(week - dt.timedelta(weeks=WEEKS)).cast("timestamp_ntz")
    past = hourly.where((F.col("hour") >= begin) & (F.col("hour") < start))
    since = F.floor(seconds_between(begin, F.col("hour")) / 3600).cast("int")
    past = past.select("LocationID", (since % _HOURS).alias("place"), (WEEKS - 1 - F.floor(since / _HOURS)).alias("ago"), "trips")
    past = past.groupBy("LocationID", "place").agg(*(F.sum(F.when(F.col("ago") == n, F.col("trips"))).alias(f"week{n}") for n in range(WEEKS)))
    places = zones.select("LocationID", F.explode(F.sequence(F.lit(0), F.lit(_HOURS - 1))).alias("place"))
    weeks = places.join(past, ["LocationID", "place"], "left").fillna(0)

    tried = _with_means(weeks, 1, WEEKS - 1)
    gap = F.col("own") - F.col("shared")
    fit = tried.agg(F.sum(gap * (F.col("week0") - F.col("shared"))).alias("along"), F.sum(gap * gap).alias("size")).first()
    # Rounded, since the order in which sums are added up may change their last digits.
    weight = round(min(1.0, max(0.0, fit.along / fit.size)), 3) if fit.size else 0.0
    return _with_means(weeks, 0, WEEKS - 1).select(
        "LocationID", add_seconds(start, F.col("place") * 3600).alias("hour"), F.col("week0").alias("last_week"),
        (F.lit(weight) * F.col("own") + F.lit(1 - weight) * F.col("shared")).alias("forecast"))
