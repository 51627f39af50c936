"""Audits of deliveries and trip files, on small rows worked out by hand."""

import datetime as dt

from latelake.plans import audits
from latelake.schemas import DELIVERY

STARTED, COMPLETED, PAID = "TRIP_STARTED", "TRIP_COMPLETED", "PAYMENT_COMPLETED"


def day(n, hour=0):
    return dt.datetime(2024, 1, n, hour)


def deliveries(spark, rows):
    return spark.createDataFrame([(*row, "events_0.jsonl") for row in rows], DELIVERY)


def test_malformed_deliveries_are_set_aside(spark, tmp_path):
    # Deliberately malformed rows, made up for this test.
    at, place = "2024-01-01T10:00:00", '{"pickup_location_id": "7"}'
    rows = deliveries(spark, [
        ("sound", "t", STARTED, "2024-01-01 10:00:00.5", place, day(1)),
        ("mended", None, STARTED, at, place, day(1)),
        ("mended", None, STARTED, at, place, day(1)),
        ("mended", "t", STARTED, at, place, day(2)),
        ("lower", "t", "trip_started", at, "{}", day(1)),
        ("late", "t", "TRIP_CANCELLED", "yesterday", "[]", day(1)),
        ("day", "t", "TRIP_CANCELLED", "2024-02-30T10:00:00", "{}", day(1)),
        ("empty", "t", PAID, at, '{"total_amount": null}', day(1)),
        ("text", "t", PAID, at, '{"total_amount": "much"}', day(1)),
        ("none", "t", "GPS_PING", at, None, day(1)),
    ])
    silver, aside = str(tmp_path / "silver"), str(tmp_path / "aside")
    found = {tuple(r) for r in audits.set_malformed_aside(rows, silver, aside).collect()}
    assert found == {
        ("mended", "no_trip", 2, True), ("lower", "unknown_type", 1, False), ("late", "bad_time", 1, False),
        ("late", "bad_payload", 1, False), ("day", "bad_time", 1, False), ("empty", "bad_payload", 1, False),
        ("text", "bad_payload", 1, False), ("none", "bad_payload", 1, False)}
    assert {r.event_id: r.timestamp for r in spark.read.parquet(silver).collect()} == {
        "sound": dt.datetime(2024, 1, 1, 10, 0, 0, 500000), "mended": day(1, 10)}
    assert spark.read.parquet(aside).count() == 8


def test_restatements_run_up_to_the_last_arrival(spark):
    rows = deliveries(spark, [
        ("a", "t", COMPLETED, "2024-01-01T10:00:00", "{}", day(1, 11)),
        ("b", "t", PAID, "2024-01-01T10:01:00", '{"total_amount": "12.50"}', day(1, 12)),
        ("b", "t", PAID, "2024-01-01T10:01:00", '{"total_amount": "12.50"}', day(2)),  # a retry changes nothing
        ("c", "u", PAID, "2024-01-01T10:01:00", '{"total_amount": -2.25}', day(3)),
        ("d", "u", "GPS_PING", "2024-01-01T10:01:00", "{}", day(4)),
    ])
    found = sorted(tuple(r) for r in audits.restatements(rows).collect())
    first = dt.date(2024, 1, 1)
    assert found == [(first, first, 1, 12.5), (first, dt.date(2024, 1, 3), 1, 10.25)]


def test_gps_traces(spark):
    def at(hour, minute, second=0):
        return dt.datetime(2024, 1, 1, hour, minute, second)

    events = [
        # Pings on both sides of an hour; one before the start.
        ("a", STARTED, at(9, 58)), ("a", COMPLETED, at(10, 1, 1)), ("a", "GPS_PING", at(9, 57)), ("a", "GPS_PING", at(9, 58)), ("a", "GPS_PING", at(10, 1)),
        ("silent", STARTED, at(9, 0)), ("silent", COMPLETED, at(8, 0)),
        ("stuck", "GPS_PING", at(9, 0)), ("stuck", "GPS_PING", at(9, 0)),
        ("single", STARTED, at(9, 0)), ("single", "GPS_PING", at(8, 0)),
        ("open", STARTED, at(9, 0)), (None, "GPS_PING", at(9, 0)),
    ]
    found = {r[0]: tuple(r)[1:] for r in audits.gps_traces(spark.createDataFrame(events, "trip_id string, event_type string, timestamp timestamp_ntz")).collect()}
    assert found == {"a": (4, 3, 1, 180), "silent": (0, 0, 0, None), "stuck": (None, 2, 0, 0), "single": (None, 1, 1, None)}


def test_trip_files(spark):
    schema = ("record_id long, source_month string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
              "passenger_count double, total_amount double")
    rows = [(i, "2024-01", day(1, 1), day(1, 2), None, 0.1) for i in range(3)] + [
        (3, "2024-01", day(1, 2), day(1, 2), 1.0, -5.0),
        (4, "2024-02", day(1, 1), day(1, 2), None, 0.1)]
    found = sorted(tuple(r) for r in audits.trip_files(spark.createDataFrame(rows, schema)).collect())
    assert found == [("2024-01", 4, -4.7, 0, 2, 0.2, 1, 1, -5.0), ("2024-02", 1, 0.1, 1, 0, 0.0, 0, 0, 0.0)]
