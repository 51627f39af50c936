"""Wait percentiles from stored daily summaries.

A day's waits per borough are kept as a quantile sketch of a few kilobytes. Sketches
merge, so a month needs its days' summaries alone and never the trips again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelake.functions import seconds_between
from latelake.operators.reports import join_zones

#: Size of a sketch. At 2000 a quantile's rank is off by about 0.25% of the waits, merged or not.
SKETCH_SIZE = 2000


def daily_waits(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """(Borough, day, trips, waits) with a sketch of the waits in minutes, by the date of the start.

    Trips need an id, a request and a start, and a pickup zone in ``zones``.
    Negative waits count as they are; a NULL borough is a group.
    """
    timed = facts.where("trip_id IS NOT NULL AND request_time IS NOT NULL AND start_time IS NOT NULL")
    wait = seconds_between(F.col("request_time"), F.col("start_time")).cast("double") / 60
    return (join_zones(timed, zones, "pickup_location_id")
            .groupBy("Borough", F.to_date("start_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("trips"), F.kll_sketch_agg_double(wait, F.lit(SKETCH_SIZE)).alias("waits")))


def wait_percentiles(daily: DataFrame) -> DataFrame:
    """Trips with median and 90th-percentile wait per borough, for each day and each month of ``daily``."""
    days = daily.select("Borough", F.lit("day").alias("period"), F.col("day").alias("period_start"), "trips", "waits")
    months = daily.groupBy("Borough", F.trunc("day", "month").alias("period_start")).agg(
        F.sum("trips").alias("trips"), F.kll_merge_agg_double("waits", F.lit(SKETCH_SIZE)).alias("waits"))
    periods = days.union(months.select("Borough", F.lit("month"), "period_start", "trips", "waits"))
    return periods.select("Borough", "period", "period_start", "trips", *[
        F.kll_sketch_get_quantile_double("waits", F.lit(share)).alias(name)
        for share, name in ((0.5, "p50_wait_minutes"), (0.9, "p90_wait_minutes"))])
