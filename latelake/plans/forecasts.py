"""Forecasts from the trip history, set against what came."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latelake.operators import forecast
from latelake.operators.facts import fact_trips
from latelake.plans.reports import fact_events
from latelake.session import work_dir
from latelake.sources.tables import ride_events, taxi_zones

FORECAST_WEEK = dt.datetime(2024, 3, 25)


def demand_forecast(spark: SparkSession, tables_dir: str, week: dt.datetime = FORECAST_WEEK) -> DataFrame:
    """Trips per zone and hour of a week: the true number, that of the week before, and the forecast.

    The forecast knows only what was received before the week began. An event's earliest
    delivery counts, so one deduplication serves both the history and the true numbers.
    """
    root, start = work_dir(spark, "forecast"), F.lit(week).cast("timestamp_ntz")
    fact_events(ride_events(spark, tables_dir)).write.parquet(f"{root}/events")
    events, zones = spark.read.parquet(f"{root}/events"), taxi_zones(spark, tables_dir)
    forecast.hourly_trips(fact_trips(events.where(F.col("received_at") < start))).write.parquet(f"{root}/history")
    found = forecast.demand_forecast(spark.read.parquet(f"{root}/history"), zones, week)
    came = forecast.hourly_trips(fact_trips(events))
    return found.join(came, ["LocationID", "hour"], "left").select(
        "LocationID", "hour", F.coalesce("trips", F.lit(0)).cast("long").alias("trips"), F.col("last_week").cast("long").alias("last_week"), "forecast")
