"""Dashboard reports over the trip facts and daily metrics.

Zones are a small lookup, which Spark broadcasts by its file size; every
report is a group-by whose partial aggregates are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latelake.functions import CENTS, exact_sum, ratio_half_away, seconds_between


def join_zones(facts: DataFrame, zones: DataFrame, id_column: str,
               zone_name: str | None = None, borough_name: str | None = None) -> DataFrame:
    """Inner join of ``facts[id_column]`` to ``zones.LocationID``; NULL and
    unknown ids drop out.  Adds the zone's ``Zone`` and ``Borough`` under the
    given names."""
    lookup = zones.select(
        F.col("LocationID").alias("_zone_id"),
        F.col("Zone").alias(zone_name or "Zone"),
        F.col("Borough").alias(borough_name or "Borough"))
    joined = facts.join(lookup, facts[id_column] == F.col("_zone_id"), "inner")
    return joined.drop("_zone_id")


def top_zones(facts: DataFrame, zones: DataFrame, role: str = "pickup", k: int = 10) -> DataFrame:
    """The ``k`` zone names with most trips for the pickup or dropoff id.

    Grouped by zone name as written, so ids sharing a name merge; ties are
    broken by name.  Sorted by trips descending, then name."""
    name = f"{role}_zone"
    joined = join_zones(facts.select(f"{role}_location_id"), zones, f"{role}_location_id",
                        zone_name=name, borough_name="_borough")
    counts = joined.groupBy(name).agg(F.count(F.lit(1)).cast("long").alias("total_trips"))
    return counts.orderBy(F.col("total_trips").desc(), F.col(name).asc_nulls_last()).limit(k)


def peak_hours(facts: DataFrame) -> DataFrame:
    """Trips per start hour, ascending, the NULL hour last; empty hours absent."""
    return (facts.groupBy("start_hour").agg(F.count(F.lit(1)).cast("long").alias("total_trips"))
            .orderBy(F.col("start_hour").asc_nulls_last()))


def _borough_cents(facts: DataFrame, zones: DataFrame) -> DataFrame:
    joined = join_zones(facts.select("pickup_location_id", "total_amount"), zones,
                        "pickup_location_id", zone_name="_zone")
    return joined.groupBy("Borough").agg(exact_sum(F.col("total_amount")).alias("_cents"))


def revenue_by_borough(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Revenue per pickup borough (NULL borough its own group), largest first,
    NULL revenue last."""
    grouped = _borough_cents(facts, zones)
    return (grouped.select("Borough", F.col("_cents").cast("double").alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("Borough").asc_nulls_last()))


def share_of_total(grouped: DataFrame, measure: str, scale_to_units: int = 1,
                   name: str = "percentage") -> DataFrame:
    """Add each group's percent of the grand total, rounded half away from
    zero to two places, on exact integers.  ``grouped`` must already be
    aggregated (one row per group): the empty window gathers only those rows.

    ``scale_to_units`` turns the measure into whole numbers (100 for cents).
    """
    units = (F.col(measure) * F.lit(scale_to_units)).cast("decimal(38,0)")
    total = F.sum(units).over(Window.partitionBy())
    return grouped.withColumn(name, ratio_half_away(units * F.lit(100), total, 2))


def revenue_share_by_borough(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Revenue per pickup borough and its percent of total revenue."""
    grouped = _borough_cents(facts, zones)
    shared = share_of_total(grouped, "_cents", scale_to_units=100)
    return (shared.select("Borough", F.col("_cents").cast("double").alias("revenue"), "percentage")
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("Borough").asc_nulls_last()))


def operational_kpis(facts: DataFrame) -> DataFrame:
    """Mean wait (start - request) in minutes over facts with both times, and
    mean trip distance; each mean skips its own NULLs."""
    both = F.col("request_time").isNotNull() & F.col("start_time").isNotNull()
    wait = F.when(both, seconds_between(F.col("request_time"), F.col("start_time")))
    return facts.agg(
        (F.avg(wait) / F.lit(60)).cast("double").alias("avg_wait_minutes"),
        F.avg(F.col("trip_distance").cast("decimal(28,8)")).cast("double").alias("avg_distance"))


def wait_times(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Waits from request to start, in minutes, per pickup zone name and start
    hour: trips, mean and exact 90th percentile (interpolated linearly).
    Facts need a trip id and both times; ids without a zone drop out."""
    both = facts.where("trip_id IS NOT NULL AND request_time IS NOT NULL AND start_time IS NOT NULL")
    wait = seconds_between(F.col("request_time"), F.col("start_time")).cast("double") / F.lit(60)
    named = join_zones(both, zones, "pickup_location_id", "pickup_zone").withColumn("_wait", wait)
    return named.groupBy("pickup_zone", "start_hour").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("_wait").alias("avg_wait_minutes"),
        F.percentile("_wait", F.lit(0.9)).alias("p90_wait_minutes"))


def zone_enrichment(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Facts whose pickup and dropoff ids both name a zone, with both zones'
    names and boroughs."""
    picked = join_zones(facts.select("trip_id", "pickup_location_id", "dropoff_location_id"),
                        zones, "pickup_location_id", "pickup_zone", "pickup_borough")
    both = join_zones(picked, zones, "dropoff_location_id", "dropoff_zone", "dropoff_borough")
    return both.select("trip_id", "pickup_location_id", "pickup_zone", "pickup_borough",
                       "dropoff_location_id", "dropoff_zone", "dropoff_borough")


__all__ = [
    "CENTS", "join_zones", "top_zones", "peak_hours", "revenue_by_borough",
    "share_of_total", "revenue_share_by_borough", "operational_kpis", "wait_times", "zone_enrichment",
]
