"""Silver by zone and date: every row once, and filters that skip most files."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from latelake.plans import zone_layout
from latelake.plans.zone_layout import DATE, ZONE, files_by_filter, write_by_zone_and_date


def made_up_events(spark, n):
    """A third of all rows are of one zone, and a tenth have none."""
    rng, first = random.Random(3), dt.datetime(2023, 12, 30)
    rows = []
    for i in range(n):
        zone = rng.choices([1, rng.randrange(2, 80), None], [0.34, 0.56, 0.1])[0]
        at = first + dt.timedelta(days=rng.randrange(60), seconds=i)
        rows.append((f"e{i}", at, at.date(), zone))
    return spark.createDataFrame(rows, f"event_id string, timestamp timestamp_ntz, {DATE} date, {ZONE} int")


def test_empty_table_and_no_zones(spark, scratch):
    events = made_up_events(spark, 200)
    write_by_zone_and_date(events.limit(0), f"{scratch}/none")
    assert files_by_filter(spark, f"{scratch}/none").isEmpty()
    write_by_zone_and_date(events.where(f"{ZONE} IS NULL"), f"{scratch}/unzoned")
    assert {r[0] for r in files_by_filter(spark, f"{scratch}/unzoned").collect()} == {"date"}


@pytest.mark.parametrize("name", ["tables", "odd_tables"])
def test_silver_of_the_arrival_log(spark, request, name):
    folder = request.getfixturevalue(name)
    found = zone_layout.silver_by_zone_and_time(spark, folder).collect()
    events = spark.read.parquet(f"{folder}/ride_events.parquet").select("event_id").distinct().count()
    assert sum(r.rows for r in found if r.filter == "date") == events
    for kind in ("zone", "date"):
        reads = [r.files_read / r.files_total for r in found if r.filter == kind]
        print(name, kind, len(reads), sum(reads) / len(reads), found[0].files_total)
        assert sum(reads) / len(reads) <= 0.5 and found[0].files_total >= 16
