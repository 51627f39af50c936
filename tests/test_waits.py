"""Wait percentiles of days and months lie within the stated rank of the exact ones."""

from __future__ import annotations

import datetime as dt
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

from latelake.operators.waits import daily_waits, wait_percentiles
from latelake.plans import reports


def assert_ranks(found, waits):
    assert len(found) == len(waits)
    for row in found:
        exact = sorted(waits[row.Borough, row.period, row.period_start])
        assert row.trips == len(exact)
        for share, value in ((0.5, row.p50_wait_minutes), (0.9, row.p90_wait_minutes)):
            assert bisect_left(exact, value) / len(exact) <= share + 0.01
            assert bisect_right(exact, value) / len(exact) >= share - 0.01


def exact_waits(facts, boroughs):
    waits = defaultdict(list)
    for f in facts:
        if f.trip_id is None or f.request_time is None or f.start_time is None or f.pickup_location_id not in boroughs:
            continue
        day, minutes = f.start_time.date(), (f.start_time - f.request_time).total_seconds() / 60
        for period, start in (("day", day), ("month", day.replace(day=1))):
            waits[boroughs[f.pickup_location_id], period, start].append(minutes)
    return waits


def test_months_come_from_merged_days(spark):
    rng, start = random.Random(5), dt.datetime(2024, 1, 30)
    rows = []
    for i in range(60_000):
        at = start + dt.timedelta(days=rng.choice([0, 1, 1, 1, 2, 3]), seconds=rng.randrange(86_400))
        rows.append((f"t{i}", at - dt.timedelta(seconds=rng.expovariate(1 / 300) - 20), at, rng.choice([1, 1, 2, 3, 9])))
    rows += [(None, start, start, 1), ("x", None, start, 1), ("y", start, None, 1), ("z", start, start, None)]
    facts = spark.createDataFrame(rows, "trip_id string, request_time timestamp_ntz, start_time timestamp_ntz, pickup_location_id int")
    zones = spark.createDataFrame([(1, "One", "A"), (2, "Two", "A"), (3, "Three", None)], "LocationID int, Zone string, Borough string")
    found = wait_percentiles(daily_waits(facts, zones)).collect()
    assert_ranks(found, exact_waits(facts.collect(), {1: "A", 2: "A", 3: None}))


def test_rollup_of_the_arrival_log(spark, odd_tables):
    zones = {}
    for z in spark.read.parquet(f"{odd_tables}/taxi_zones.parquet").collect():
        zones[z.LocationID] = z.Borough
    found = reports.wait_percentile_rollup(spark, odd_tables).collect()
    assert_ranks(found, exact_waits(reports.fact_trips(spark, odd_tables).collect(), zones))
