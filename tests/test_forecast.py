"""Demand forecasts, on made-up counts and on the test tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from latelake.operators.forecast import WEEKS, demand_forecast
from latelake.plans import forecasts

MONDAY = dt.datetime(2024, 3, 25)


def test_a_steady_pattern_is_forecast_exactly(spark):
    zones = spark.createDataFrame([(1,), (2,), (3,)], "LocationID int")
    rows = [(zone, MONDAY - dt.timedelta(weeks=n) + dt.timedelta(hours=h), zone * 2) for n in range(1, WEEKS + 1) for zone in (1, 2) for h in (0, 30, 167)]
    rows += [(1, MONDAY, 99), (9, MONDAY - dt.timedelta(hours=1), 99), (1, MONDAY - dt.timedelta(weeks=WEEKS, hours=1), 99)]  # The coming week, no zone, too old
    found = demand_forecast(spark.createDataFrame(rows, "LocationID int, hour timestamp_ntz, trips long"), zones, MONDAY).collect()
    assert len(found) == 3 * 168
    assert {(r.LocationID, r.hour, r.last_week, round(r.forecast, 9)) for r in found if r.forecast or r.last_week} == {
        (zone, MONDAY + dt.timedelta(hours=h), zone * 2, zone * 2) for zone in (1, 2) for h in (0, 30, 167)}


def test_no_history_forecasts_nothing(spark):
    zones = spark.createDataFrame([(1,)], "LocationID int")
    found = demand_forecast(spark.createDataFrame([], "LocationID int, hour timestamp_ntz, trips long"), zones, MONDAY)
    assert [tuple(r) for r in found.select("last_week", "forecast").distinct().collect()] == [(0, 0.0)]


@pytest.mark.parametrize("folder", ["small_tables", "tables", "odd_tables"])
def test_the_forecast_beats_last_week(spark, folder, request):
    found = forecasts.demand_forecast(spark, request.getfixturevalue(folder))
    error = found.agg(F.sum((F.col("forecast") - F.col("trips")) ** 2).alias("ours"), F.sum((F.col("last_week") - F.col("trips")) ** 2).alias("last"),
                      F.min("forecast").alias("least"), F.count("forecast").alias("rows"), F.sum("trips").alias("trips")).first()
    assert error.ours < error.last and error.least >= 0 and error.rows == 265 * 168
