"""Small hand-built inputs that pin down the semantics of each step."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from latelake.functions import parse_event_time, payload_number
from latelake.operators import eventlog, facts, metrics, quality, replay, reports
from latelake.operators.dedup import earliest_deliveries

D = dt.datetime
DELIVERY = ("event_id string, trip_id string, event_type string, timestamp string, payload string, "
            "received_at timestamp_ntz, queue_file string")
EVENT = "event_id string, trip_id string, event_type string, timestamp timestamp_ntz, payload string"


def trips_df(spark, rows):
    schema = ("record_id long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
              "PULocationID int, DOLocationID int, trip_distance double, total_amount double")
    return eventlog.with_trip_id(spark.createDataFrame(rows, schema))


def test_midnight_trip_pays_next_day(spark):
    trips = trips_df(spark, [(1, D(2024, 1, 15, 23, 57, 50), D(2024, 1, 15, 23, 59, 55), 1, 2, 1.5, 20.50)])
    log = eventlog.trips_to_event_log(trips)
    assert log.count() == 8
    assert log.where("event_type = 'GPS_PING'").count() == 3
    daily = {r.event_date: (r.total_trips, r.total_revenue) for r in metrics.daily_metrics(log).collect()}
    assert daily == {dt.date(2024, 1, 15): (1, 0.0), dt.date(2024, 1, 16): (0, 20.5)}


def test_ping_counts_follow_rounded_duration(spark):
    start = D(2024, 1, 10, 8, 0, 0)
    durations = [-5, 0, 0.5, 1, 60, 60.5, 61, 120]
    rows = [(i, start, start + dt.timedelta(seconds=d), 1, 1, 1.0, 1.0) for i, d in enumerate(durations)]
    pings = eventlog.gps_pings(trips_df(spark, rows)).groupBy("trip_id").count().collect()
    counts = {r.trip_id: r["count"] for r in pings}
    assert [counts.get(f"T{i}", 0) for i in range(len(durations))] == [0, 0, 0, 1, 1, 1, 2, 2]


def test_long_meter_is_expanded_whole(spark):
    start = D(2024, 2, 1, 0, 0, 0)
    trips = trips_df(spark, [(7, start, start + dt.timedelta(days=3, seconds=30), 1, 1, 1.0, 1.0)])
    pings = eventlog.gps_pings(trips, pings_per_chunk=100)
    expected = (3 * 86400 + 30 + 59) // 60
    assert pings.count() == expected
    assert pings.select("offset_seconds").distinct().count() == expected
    assert pings.agg(F.max("offset_seconds")).first()[0] == (expected - 1) * 60


def test_tier_edges(spark):
    buckets = [0, 94_999, 95_000, 98_999, 99_000, 99_999]
    df = spark.createDataFrame([(b,) for b in buckets], "bucket long")
    got = [r[0] for r in df.select((replay.tier_delay_micros(F.col("bucket")) / 1e6).alias("d")).collect()]
    assert got == pytest.approx([0, 56.9994, 20700, 21419.82, 171504, 172798.704], abs=1e-9)


def test_lateness_buckets(spark):
    base = D(2024, 1, 5, 10, 0, 0)
    pairs = [(base, D(2024, 1, 5, 10, 59, 59)), (D(2024, 1, 5, 10, 59, 50), D(2024, 1, 5, 11, 0, 10))]
    pairs += [(base, base + dt.timedelta(hours=h)) for h in (6, 7, 11, 12, 48, 49, -1)]
    pairs.append((base, None))
    df = spark.createDataFrame(pairs, "e timestamp_ntz, i timestamp_ntz")
    got = [r[0][0] for r in df.select(quality.delay_bucket(F.col("e"), F.col("i"))).collect()]
    assert got == ["0", "1", "1", "3", "3", "2", "2", "3", "3", "3"]


def test_retries_keep_earliest_arrival(spark):
    rows = [
        ("a", "t", "GPS_PING", "2024-01-01T00:00:00", "{}", D(2024, 1, 1, 0, 0, 9), "events_1.jsonl"),
        ("a", "t", "GPS_PING", "2024-01-01T00:00:00", "{}", D(2024, 1, 1, 0, 0, 5), "events_1.jsonl"),
        ("b", "t", "GPS_PING", "2024-01-01T00:00:00", "{}", D(2024, 1, 2, 3, 0, 0), "events_2.jsonl"),
        ("b", "t", "GPS_PING", "2024-01-01T00:00:00", "{}", D(2024, 1, 1, 0, 0, 1), "events_3.jsonl"),
        ("c", None, "GPS_PING", "2024-01-01 00:00:00", None, D(2024, 1, 1, 0, 0, 1), "events_3.jsonl"),
    ]
    kept = {r.event_id: r.received_at for r in earliest_deliveries(spark.createDataFrame(rows, DELIVERY)).collect()}
    assert kept == {"a": D(2024, 1, 1, 0, 0, 5), "b": D(2024, 1, 1, 0, 0, 1), "c": D(2024, 1, 1, 0, 0, 1)}


def _events(spark, rows):
    return spark.createDataFrame(rows, EVENT)


def test_partial_trips(spark):
    t0 = D(2024, 1, 7, 9, 0, 0)
    rows = [
        ("a1", "a", "TRIP_REQUESTED", t0, '{"pickup_location_id": 3}'),
        ("a2", "a", "TRIP_STARTED", t0 + dt.timedelta(seconds=60), '{"pickup_location_id": 3}'),
        ("a3", "a", "PAYMENT_COMPLETED", t0 + dt.timedelta(seconds=900), '{"total_amount": 12}'),
        ("a4", "a", "PAYMENT_COMPLETED", t0 + dt.timedelta(seconds=990), '{"total_amount": "10.00"}'),
        ("b1", "b", "TRIP_REQUESTED", t0, '{"pickup_location_id": 4}'),
        ("b2", "b", "TRIP_STARTED", t0 + dt.timedelta(seconds=180), '{"pickup_location_id": 4}'),
        ("c1", "c", "GPS_PING", t0, '{"lat": 1, "lon": 2}'),
        ("d1", "d", "PAYMENT_COMPLETED", t0, '{"total_amount": 5.5}'),
        ("e1", None, "TRIP_STARTED", t0, '{"pickup_location_id": 9}'),
        ("f1", "f", "trip_started", t0, '{"pickup_location_id": 9}'),
    ]
    out = {r.trip_id: r for r in facts.fact_trips(_events(spark, rows)).collect()}
    assert set(out) == {"a", "b", "d", None}
    assert out["a"].total_amount == 12.0 and out["a"].start_hour == 9
    assert out["b"].total_amount is None
    assert out["d"].request_time is None and out["d"].start_time is None
    kpis = reports.operational_kpis(facts.fact_trips(_events(spark, rows))).first()
    assert kpis.avg_wait_minutes == pytest.approx(2.0)


def test_zone_names_merge(spark):
    zones = spark.createDataFrame(
        [(1, "A", "Twin", "Core Zone"), (2, "A", "Twin", "Core Zone"), (3, "N/A", "N/A", "N/A"),
         (4, "B", "Oakport", None), (5, "B", "Oakport ", None)],
        "LocationID int, Borough string, Zone string, service_zone string")
    fact_rows = [(f"t{i}", pid) for i, pid in enumerate([1, 2, 3, 99, None, 4, 5])]
    fact = spark.createDataFrame(fact_rows, "trip_id string, pickup_location_id int")
    got = {r.pickup_zone: r.total_trips for r in reports.top_zones(fact, zones, "pickup").collect()}
    assert got == {"Twin": 2, "N/A": 1, "Oakport": 1, "Oakport ": 1}


@pytest.mark.parametrize("actual_revenue, actual_trips, passed, trip_drift", [
    (100.00, 10, True, 0), (99.99, 10, False, 0), (100.01, 10, False, 0), (100.00, 11, False, -1)])
def test_reconciliation_drift(spark, actual_revenue, actual_trips, passed, trip_drift):
    expected = spark.createDataFrame([(10, 100.00)], "expected_trips long, expected_revenue double")
    actual = spark.createDataFrame([(actual_trips, actual_revenue)], "actual_trips long, actual_revenue double")
    row = quality.reconcile(expected, actual).first()
    assert row.passed is passed and row.trip_drift == trip_drift


def test_reconciliation_counts_missing_totals_as_zero(spark):
    expected = spark.createDataFrame([(None, None)], "expected_trips long, expected_revenue double")
    actual = spark.createDataFrame([(0, 0.0)], "actual_trips long, actual_revenue double")
    row = quality.reconcile(expected, actual).first()
    assert row.expected_trips == 0 and row.passed is True


def test_misfiled_row_is_counted(spark, scratch):
    root = f"{scratch}/silver"
    good = _events(spark, [("x", "t", "GPS_PING", D(2024, 1, 16, 8, 0, 0), None)])
    good.write.parquet(f"{root}/event_date=2024-01-16")
    stray = _events(spark, [("y", "t", "GPS_PING", D(2024, 1, 17, 8, 0, 0), None)])
    stray.write.mode("append").parquet(f"{root}/event_date=2024-01-16")
    row = quality.partition_consistency(spark.read.parquet(root)).first()
    assert (row.mismatched_rows, row.null_rows, row.passed) == (1, 0, False)


def _files(folder, sizes):
    os.makedirs(folder, exist_ok=True)
    for i, size in enumerate(sizes):
        with open(os.path.join(folder, f"part-{i}.parquet"), "wb") as fh:
            fh.write(b"\0" * size)


@pytest.mark.parametrize("sizes, status", [
    ([2 << 20, 2 << 20, 10, 10], "PASS"), ([2 << 20, 10, 10, 10], "WARN"), ([], "WARN")])
def test_small_files(spark, scratch, sizes, status):
    _files(f"{scratch}/t", sizes)
    row = quality.small_files(spark, f"{scratch}/t").first()
    assert row.status == status and row.total_files == len(sizes)
    if not sizes:
        assert row.avg_size_mb is None


def test_pruning_reads_one_date(spark, scratch):
    root = f"{scratch}/silver"
    rows = [(f"e{i}", "t", "GPS_PING", D(2024, 1, 15 + i, 8), None) for i in range(3)]
    df = _events(spark, rows).withColumn("event_date", F.to_date("timestamp"))
    df.repartition(1).write.partitionBy("event_date").parquet(root)
    row = quality.pruning(spark, root, "2024-01-16").first()
    assert (row.files_scanned, row.files_total, row.files_skipped, row.passed) == (1, 3, 2, True)
    only = f"{scratch}/one"
    df.where("event_date = '2024-01-16'").repartition(1).write.partitionBy("event_date").parquet(only)
    row = quality.pruning(spark, only, "2024-01-16").first()
    assert (row.files_scanned, row.files_total, row.passed) == (1, 1, False)


def test_bad_event_time_fails(spark):
    df = spark.createDataFrame([("2024-01-01T00:00:00",), ("not a time",)], "t string")
    with pytest.raises(Exception):
        df.select(parse_event_time(F.col("t"))).collect()


def test_event_time_forms(spark):
    df = spark.createDataFrame([("2024-01-01T01:02:03",), ("2024-01-01 01:02:03.000042",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_event_time(F.col("t"))).collect()]
    assert got == [D(2024, 1, 1, 1, 2, 3), D(2024, 1, 1, 1, 2, 3, 42), None]


def test_non_numeric_amount_fails(spark):
    df = spark.createDataFrame([('{"total_amount": "abc"}',)], "payload string")
    with pytest.raises(Exception):
        df.select(payload_number(F.col("payload"), "total_amount")).collect()


def test_amount_forms(spark):
    df = spark.createDataFrame([('{"total_amount": "12.50"}',), ('{"total_amount": -3}',),
                                ('{"total_amount": null}',), ('{}',), (None,)], "payload string")
    got = [r[0] for r in df.select(payload_number(F.col("payload"), "total_amount")).collect()]
    assert got == [12.5, -3.0, None, None, None]


def test_exact_money_sum(spark):
    df = spark.createDataFrame([(0.1,)] * 10 + [(0.2,)] * 5, "total_amount double")
    assert metrics.control_totals(df).first().total_revenue == 2.0


def test_share_rounds_half_away_from_zero(spark):
    grouped = spark.createDataFrame([("a", 1), ("b", 1), ("c", 6)], "k string, n long")
    got = {r.k: r.percentage for r in reports.share_of_total(grouped, "n").collect()}
    assert got == {"a": 12.5, "b": 12.5, "c": 75.0}
    grouped = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    got = {r.k: r.percentage for r in reports.share_of_total(grouped, "n").collect()}
    assert got == {"a": 33.33, "b": 66.67}


def test_schema_types(spark):
    trips = trips_df(spark, [(1, D(2024, 1, 1, 1), D(2024, 1, 1, 1, 5), 1, 2, 1.0, 1.0)])
    fact = facts.fact_trips(eventlog.trips_to_event_log(trips))
    types = {f.name: f.dataType for f in fact.schema.fields}
    assert types["start_hour"] == T.LongType() and types["pickup_location_id"] == T.IntegerType()
    assert types["request_time"] == T.TimestampNTZType()


def test_payment_anomalies(spark):
    """Made-up payments: each trip shows one kind of oddity, t5 and t6 none."""
    rows = [("a", "t1", "TRIP_COMPLETED", None), ("b", "t1", "PAYMENT_COMPLETED", 5.0), ("c", "t1", "PAYMENT_COMPLETED", 5.0),
            ("d", "t2", "PAYMENT_COMPLETED", 7.25), ("e", "t3", "TRIP_COMPLETED", None), ("f", "t3", "PAYMENT_COMPLETED", -3.5),
            ("g", "t4", "PAYMENT_COMPLETED", None), ("h", "t5", "TRIP_COMPLETED", None), ("i", "t5", "PAYMENT_COMPLETED", 1.0),
            ("j", "t6", "TRIP_CANCELLED", None), ("k", None, "PAYMENT_COMPLETED", -1.0)]
    events = spark.createDataFrame(rows, "event_id string, trip_id string, event_type string, paid_amount double")
    found = {r.trip_id: tuple(r)[1:] for r in metrics.payment_anomalies(events).collect()}
    assert found == {"t1": (True, False, False, 2, 10.0, 0.0), "t2": (False, True, False, 1, 7.25, 0.0),
                     "t3": (False, False, True, 0, 0.0, -3.5), "t4": (False, True, False, 1, 0.0, 0.0)}


def test_wait_times(spark):
    start = D(2024, 1, 1, 8)
    rows = [("t1", start, start + dt.timedelta(minutes=m), 8, 1) for m in (1, 2, 4)] + [("t2", start, start, 8, 99), ("t3", None, start, 8, 1)]
    facts_ = spark.createDataFrame(rows, "trip_id string, request_time timestamp_ntz, start_time timestamp_ntz, start_hour long, pickup_location_id int")
    zones = spark.createDataFrame([(1, "Dock", "B")], "LocationID int, Zone string, Borough string")
    row = reports.wait_times(facts_, zones).collect()
    assert len(row) == 1 and row[0].pickup_zone == "Dock" and row[0].trips == 3
    assert row[0].avg_wait_minutes == pytest.approx(7 / 3) and row[0].p90_wait_minutes == pytest.approx(3.6)


def test_event_log_reads_trips_once_and_starts_no_job(spark, scratch):
    trips_df(spark, [(1, D(2024, 1, 15, 9), D(2024, 1, 15, 9, 5), 1, 2, 1.5, 20.50)]).write.parquet(f"{scratch}/trips")
    trips = spark.read.parquet(f"{scratch}/trips")
    spark.sparkContext.setJobGroup("plan", "building the event log")
    log = eventlog.trips_to_event_log(trips)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("plan")
    plan = log._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and log.count() == 10


def test_quoted_empty_zone_label_is_text(spark, scratch):
    from latelake.sources.zones import read_zone_csv

    os.makedirs(scratch, exist_ok=True)
    with open(f"{scratch}/zones.csv", "w") as file:
        file.write('LocationID,Borough,Zone,service_zone\n1,"","A b",\n')
    assert [tuple(r) for r in read_zone_csv(spark, f"{scratch}/zones.csv").collect()] == [(1, "", "A b", None)]
