"""Streams of made-up deliveries: one row per event, and alarms raised once."""

from __future__ import annotations

import datetime as dt

from latelake.schemas import DELIVERY
from latelake.sources import files
from latelake.streaming import overdue

START = dt.datetime(2024, 1, 1, 12)


def hours(n):
    return START + dt.timedelta(hours=n)


def deliveries(spark, *rows):
    """Rows of id, trip, type, hour of the event and hour of its arrival."""
    return spark.createDataFrame([(i, trip, kind, hours(at).isoformat(), None, hours(came), "f") for i, trip, kind, at, came in rows], DELIVERY)


def alarms(spark, scratch, decide, span, *batches):
    """Run the stream once for each batch, as if it had been stopped in between."""
    for rows in batches:
        deliveries(spark, *rows).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        overdue.run_alarms(spark, f"{scratch}/in", f"{scratch}/events", f"{scratch}/alarms", f"{scratch}/ck", decide, span)
    return sorted(tuple(r)[:-1] for r in spark.read.parquet(f"{scratch}/alarms").collect())


def test_unpaid_trips_are_named_once(spark, scratch):
    found = alarms(
        spark, scratch, overdue.unpaid_trips, overdue.PAYMENT_SPAN,
        [("c1", "paid late", "TRIP_COMPLETED", 0, 0), ("c2", "unpaid", "TRIP_COMPLETED", 0, 0), ("p3", "paid first", "PAYMENT_COMPLETED", 0.5, 0),
         ("c4", None, "TRIP_COMPLETED", 0, 0), ("c5", "too late", "TRIP_COMPLETED", 0, 0)],
        [("p1", "paid late", "PAYMENT_COMPLETED", 1, 40), ("c3", "paid first", "TRIP_COMPLETED", 1.5, 40)],
        [("p5", "too late", "PAYMENT_COMPLETED", 1.01, 50), ("x", "other", "GPS_PING", 51, 51), ("c7", "edge", "TRIP_COMPLETED", 1.5, 51)],
        [("c8", "open", "TRIP_COMPLETED", 51.5, 52)], [("z", "other", "GPS_PING", 51.6, 99)], [("c2", "unpaid", "TRIP_COMPLETED", 0, 99)])
    # The watermark ends at hour 2.6: the completion at hour 1.5 is decided, the one at hour 51.5 is not.
    assert found == [("c2", "unpaid", hours(0)), ("c5", "too late", hours(0)), ("c7", "edge", hours(1.5))]


def test_stuck_trips_show_their_last_ping(spark, scratch):
    found = alarms(
        spark, scratch, overdue.stuck_trips, overdue.TRIP_SPAN,
        [("s1", "ends late", "TRIP_STARTED", 0, 0), ("s2", "stuck", "TRIP_STARTED", 0, 0), ("g1", "stuck", "GPS_PING", 2, 2), ("g0", "stuck", "GPS_PING", -1, 0),
         ("s3", "silent", "TRIP_STARTED", 1, 1)],
        [("e1", "ends late", "TRIP_CANCELLED", 6, 50), ("g2", "stuck", "GPS_PING", 6, 50), ("g3", "stuck", "GPS_PING", 6.1, 50)],
        [("x", "other", "GPS_PING", 56, 56)], [("y", "other", "GPS_PING", 200, 200)])
    assert found == [("s2", "stuck", hours(0), hours(6)), ("s3", "silent", hours(1), None)]


def test_alarms_of_many_batches_are_decided_together(spark, scratch):
    for rows in ([("c1", "a", "TRIP_COMPLETED", 0, 0)], [("c2", "b", "TRIP_COMPLETED", 30, 30)], [("x", "c", "GPS_PING", 90, 90)]):
        deliveries(spark, *rows).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    for _ in range(2):  # The second run finds nothing new, as after a stop.
        overdue.run_alarms(spark, f"{scratch}/in", f"{scratch}/events", f"{scratch}/alarms", f"{scratch}/ck", overdue.unpaid_trips, overdue.PAYMENT_SPAN, files_per_batch=1)
        assert sorted((r.event_id, r.batch) for r in spark.read.parquet(f"{scratch}/alarms").collect()) == [("c1", 0), ("c2", 0)]
