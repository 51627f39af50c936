"""Hand-worked trips of made-up drivers: overlaps, shifts and running trips."""

from __future__ import annotations

import datetime as dt

from latelake.operators import intervals


def at(text):
    return dt.datetime.fromisoformat(f"2024-01-{text}")


def trips_of(spark, *rows):
    return spark.createDataFrame([(f"t{i}", d, at(s), at(e)) for i, (d, s, e) in enumerate(rows)],
                                 "trip_id string, driver_id string, start_time timestamp_ntz, end_time timestamp_ntz")


def test_overlaps_count_shared_time_once(spark):
    trips = trips_of(spark, ("a", "01 10:00", "01 11:00"), ("a", "01 10:30", "01 10:50"), ("a", "01 10:40", "01 12:00"),
                     ("a", "01 12:00", "01 13:00"), ("b", "01 10:00", "01 11:00"), ("b", "01 10:00", "01 11:00"))
    found = {r.trip_id: (r.other_trips, r.overlap_seconds) for r in intervals.double_bookings(trips).collect()}
    assert found == {"t0": (2, 1800.0), "t1": (2, 1200.0), "t2": (2, 1200.0), "t4": (1, 3600.0), "t5": (1, 3600.0)}


def test_shifts_end_after_a_long_break(spark):
    trips = trips_of(spark, ("a", "01 20:00", "01 23:00"), ("a", "01 21:00", "01 22:00"), ("a", "02 02:00", "02 02:00:00.5"),
                     ("a", "02 05:00:01", "02 06:00"), ("a", "02 06:10", "02 07:00"), ("b", "01 20:00", "01 21:00"))
    found = sorted(tuple(r) for r in intervals.shifts(trips).collect())
    assert found == [("a", at("01 20:00"), at("02 02:00:00.500"), 3, 10800.5, 10800.0),
                     ("a", at("02 05:00:01"), at("02 07:00"), 2, 6599.0, 600.0),
                     ("b", at("01 20:00"), at("01 21:00"), 1, 3600.0, 0.0)]


def test_trips_run_over_whole_days(spark):
    rows = [("x", "TRIP_STARTED", at("01 23:58:30"), 1), ("x", "TRIP_COMPLETED", at("04 00:01"), None),
            ("y", "TRIP_STARTED", at("02 10:00"), 1), ("y", "TRIP_COMPLETED", at("02 10:00:59"), None),
            ("z", "TRIP_STARTED", at("02 10:00:01"), 1), ("z", "TRIP_COMPLETED", at("02 10:00:59"), None), ("w", "TRIP_STARTED", at("02 10:00"), 1)]
    events = spark.createDataFrame(rows, "trip_id string, event_type string, timestamp timestamp_ntz, pickup_location_id int")
    zones = spark.createDataFrame([(1, "One", "B")], "LocationID int, Zone string, Borough string")
    found = {r.minute: r.trips for r in intervals.running_trips(events, zones).collect()}
    assert min(found) == at("01 23:59") and max(found) == at("04 00:00") and len(found) == 2 * 1440 + 2
    assert {minute for minute, n in found.items() if n > 1} == {at("02 10:00")}
