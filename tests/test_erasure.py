"""Erasing the trips of made-up drivers from a small lake."""

from __future__ import annotations

import datetime as dt

import pytest

from latelake.plans.erasure import erase_drivers
from latelake.plans.layers import Lake
from latelake.schemas import DELIVERY

DAY = dt.datetime(2024, 1, 1, 10)


def lake_of(spark, root):
    rows = [("a1", "a", "DRIVER_ASSIGNED", 0, 0, '{"driver_id":"gone"}'), ("a2", "a", "TRIP_STARTED", 0, 1, "{}"), ("a3", "a", "TRIP_COMPLETED", 1, 1, None),
            ("a2", "other", "TRIP_STARTED", 0, 3, "{}"),  # A retry that names another trip goes, too.
            ("b1", "b", "DRIVER_ASSIGNED", 0, 0, '{"driver_id":"stays"}'), ("b2", "b", "TRIP_STARTED", 0, 0, "{}"),
            ("n1", None, "GPS_PING", 2, 2, '{"driver_id":"gone"}'), ("n2", None, "TRIP_STARTED", 2, 2, "{}")]
    return Lake(spark, "", root).land(spark.createDataFrame(
        [(i, trip, kind, (DAY + dt.timedelta(at)).isoformat(), payload, DAY + dt.timedelta(came), "f") for i, trip, kind, at, came, payload in rows],
        DELIVERY)).refile().model()


def test_trips_of_a_driver_leave_every_layer(spark, scratch):
    run = lake_of(spark, f"{scratch}/lake")
    days = [dt.date(2024, 1, 1 + n) for n in range(4)]
    daily = spark.read.parquet(f"{run.gold}/agg_daily_metrics").collect()

    def erase(*drivers):
        names = spark.createDataFrame([(d,) for d in drivers], "driver_id string")
        return {tuple(r) for r in erase_drivers(spark, names, run.bronze, run.silver, run.gold).collect()}

    assert erase("nobody", None) == set()
    assert erase("gone") == {("bronze", days[0], 3, 2), ("bronze", days[1], 2, 0), ("bronze", days[2], 2, 1), ("bronze", days[3], 1, 0),
                             ("silver", days[0], 4, 2), ("silver", days[1], 1, 0), ("silver", days[2], 2, 1), ("fact_trips", None, 3, 2)}
    assert erase("gone") == set()
    # Whatever lies in the folder, no file names an erased event.
    everything = spark.read.option("recursiveFileLookup", True).schema("event_id string, trip_id string").parquet(scratch)
    assert {r.event_id for r in everything.collect()} == {"b1", "b2", "n2", None}
    assert not everything.where("trip_id IN ('a', 'other')").count()
    assert spark.read.parquet(f"{run.gold}/agg_daily_metrics").collect() == daily


def test_a_lake_may_be_left_empty(spark, scratch):
    run = lake_of(spark, f"{scratch}/lake")
    spark.read.parquet(run.silver).where("event_id = 'b1'").write.parquet(f"{run.silver}.undone-x")
    names = spark.createDataFrame([("gone",), ("stays",)], "driver_id string")
    with pytest.raises(ValueError, match="undone-x"):
        erase_drivers(spark, names, run.bronze, run.silver, run.gold)
    run = lake_of(spark, f"{scratch}/second")
    first = erase_drivers(spark, names, run.bronze, run.silver, run.gold)
    assert first.where("table_name = 'bronze'").agg({"rows_after": "sum"}).first()[0] == 1
    assert erase_drivers(spark, names, run.bronze, run.silver, run.gold).count() == 0
