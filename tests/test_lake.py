"""Writes and reads of the lake: round trips, merges, compaction, order,
plans and streaming restarts, on small tables built here."""

from __future__ import annotations

import datetime as dt
import json
import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from latelake.operators import marks, sampling
from latelake.operators.replay import shuffle_rows
from latelake.plans import layers, reports, silver, trips
from latelake.plans.bronze import bronze_from_deliveries, land_arrivals
from latelake.plans.compaction import compact_partitions, gather_partitions
from latelake.plans.gold import refresh_daily_metrics
from latelake.plans.silver import build_silver, merge_into_silver
from latelake.sources import files, footers, manifest, queue, zones
from latelake.streaming.ingest import run_bronze_ingest

D = dt.datetime
DELIVERY = ("event_id string, trip_id string, event_type string, timestamp string, payload string, "
            "received_at timestamp_ntz, queue_file string")


def deliveries(spark, n_days=3, per_day=6, late=0):
    rows = []
    for d in range(n_days):
        for i in range(per_day):
            ts = D(2024, 1, 15 + d, 10, i, 0)
            rows.append((f"e{d}-{i}", f"t{i % 2}", "GPS_PING" if i % 3 else "TRIP_COMPLETED",
                         ts.isoformat(), '{"lat": 1.5, "lon": 2}', ts + dt.timedelta(seconds=5),
                         f"events_{d}.jsonl"))
    return spark.createDataFrame(rows, DELIVERY)


def test_export_round_trip(spark, scratch):
    events = spark.createDataFrame([
        ("a", "t1", "GPS_PING", D(2024, 1, 2, 3, 4, 5, 123456), '{"lat": 40.5, "lon": -73.9, "trace": "x y"}'),
        ("b", None, "PAYMENT_COMPLETED", D(2024, 1, 2, 3, 4, 6), '{"total_amount": "12.50"}'),
        ("c", "t1", "TRIP_CANCELLED", D(2024, 1, 2, 3, 4, 7), None),
    ], "event_id string, trip_id string, event_type string, timestamp timestamp_ntz, payload string")
    root = f"{scratch}/queue"
    queue.export_event_jsonl(events.repartition(3), root, max_rows=1)
    counts = queue.queue_file_counts(spark, root).collect()
    assert sorted(r.rows for r in counts) == [1, 1, 1]
    back = {r.event_id: r for r in queue.read_event_queue(spark, root).collect()}
    assert back["a"].timestamp == D(2024, 1, 2, 3, 4, 5, 123456)
    assert json.loads(back["a"].payload) == {"lat": 40.5, "lon": -73.9, "trace": "x y"}
    assert json.loads(back["b"].payload) == {"total_amount": "12.50"} and back["b"].trip_id is None
    assert back["c"].payload is None
    line = open([os.path.join(root, f) for f in os.listdir(root) if f.endswith(".json")][0]).readline()
    assert '"payload":{' in line or '"payload":null' in line


def test_malformed_queue_line_fails(spark, scratch):
    os.makedirs(f"{scratch}/q/2024-01")
    with open(f"{scratch}/q/2024-01/events_1.jsonl", "w") as fh:
        # A deliberately broken line, made up for this test.
        fh.write('{"event_id": "a", "event_type": "GPS_PING", "timestamp": "2024-01-01T00:00:00"}\n{oops\n')
    with pytest.raises(Exception):
        queue.read_event_queue(spark, f"{scratch}/q").collect()


def test_zone_csv(spark, scratch):
    path = f"{scratch}/zones.csv"
    with open(path, "wb") as fh:
        fh.write(b'"LocationID","Borough","Zone","service_zone"\r\n'
                 b'"1","EWR","Newark Airport","EWR"\r\n"2","Queens","Oakport ",\r\n'
                 b'"3",,"UPPER","N/A"\r\n"264","Unknown","Unknown",\r\n')
    rows = zones.read_zone_csv(spark, path).orderBy("LocationID").collect()
    assert [tuple(r) for r in rows] == [(1, "EWR", "Newark Airport", "EWR"), (2, "Queens", "Oakport ", None),
                                        (3, None, "UPPER", "N/A"), (264, "Unknown", "Unknown", None)]


def test_manifest_round_trip_and_missing(spark, scratch):
    totals = spark.createDataFrame([(3, 30.25)], "total_trips long, total_revenue double")
    manifest.write_manifest(totals, f"{scratch}/m")
    manifest.write_manifest(totals, f"{scratch}/m")
    assert [tuple(r) for r in manifest.read_manifest(spark, f"{scratch}/m").collect()] == [(3, 30.25)]
    with pytest.raises(Exception):
        manifest.read_manifest(spark, f"{scratch}/absent").collect()
    os.makedirs(f"{scratch}/empty")
    with pytest.raises(Exception):
        manifest.read_manifest(spark, f"{scratch}/empty").collect()


def _sorted_within_files(spark, root):
    rows = (spark.read.parquet(root).select(F.col("_metadata.file_path").alias("f"), "timestamp", "event_id")
            .collect())
    by_file = {}
    for r in rows:
        by_file.setdefault(r.f, []).append((r.timestamp, r.event_id))
    return all(v == sorted(v) for v in by_file.values()), len(by_file)


def test_compaction_keeps_rows_and_sorts(spark, scratch):
    bronze, silver = f"{scratch}/bronze", f"{scratch}/silver"
    land_arrivals(deliveries(spark).repartition(4), bronze)
    build_silver(spark, bronze, silver)
    before = sorted(tuple(r) for r in spark.read.parquet(silver).collect())
    report = {r.event_date: r for r in compact_partitions(spark, silver, drop_replaced=True).collect()}
    after = sorted(tuple(r) for r in spark.read.parquet(silver).collect())
    assert before == after
    assert all(r.files_after == 1 and r.rows == 6 for r in report.values())
    ok, _ = _sorted_within_files(spark, silver)
    assert ok
    assert sorted(os.listdir(scratch)) == ["bronze", "silver"]


def test_compaction_splits_heavy_partitions(spark, scratch):
    silver = f"{scratch}/silver"
    land_arrivals(deliveries(spark, n_days=1, per_day=40), f"{scratch}/bronze")
    build_silver(spark, f"{scratch}/bronze", silver)
    report = compact_partitions(spark, silver, max_rows_per_file=10).first()
    assert report.rows == 40 and report.files_after >= 4
    assert spark.read.parquet(silver).count() == 40
    assert any(name.startswith("silver.replaced-") for name in os.listdir(scratch))


def test_late_row_after_compaction_adds_exactly_one(spark, scratch):
    silver = f"{scratch}/silver"
    base = deliveries(spark)
    land_arrivals(base, f"{scratch}/bronze")
    build_silver(spark, f"{scratch}/bronze", silver)
    compact_partitions(spark, silver, drop_replaced=True).collect()
    late = spark.createDataFrame([("late-1", "t0", "GPS_PING", "2024-01-16T12:00:00", None,
                                   D(2024, 1, 18, 11, 0, 0), "events_9.jsonl")], DELIVERY)
    merge_into_silver(spark, bronze_from_deliveries(late), silver)
    merge_into_silver(spark, bronze_from_deliveries(base.unionByName(late)), silver)
    counts = {r.event_date: r["count"] for r in spark.read.parquet(silver).groupBy("event_date").count().collect()}
    assert counts == {dt.date(2024, 1, 15): 6, dt.date(2024, 1, 16): 7, dt.date(2024, 1, 17): 6}


def test_merge_keeps_earlier_copy_and_untouched_files(spark, scratch):
    silver = f"{scratch}/silver"
    land_arrivals(deliveries(spark), f"{scratch}/bronze")
    build_silver(spark, f"{scratch}/bronze", silver)
    untouched = sorted(os.listdir(f"{silver}/event_date=2024-01-15"))
    retry = spark.createDataFrame([("e1-0", "t0", "TRIP_COMPLETED", "2024-01-16T10:00:00", '{"lat": 1.5, "lon": 2}',
                                    D(2024, 1, 20), "events_7.jsonl")], DELIVERY)
    merge_into_silver(spark, bronze_from_deliveries(retry), silver)
    row = spark.read.parquet(silver).where("event_id = 'e1-0'").collect()
    assert len(row) == 1 and row[0].source_file == "events_1.jsonl"
    assert sorted(os.listdir(f"{silver}/event_date=2024-01-15")) == untouched


def test_sample_is_exact_and_matches_brute_force(spark):
    rows = [("big", i) for i in range(500)] + [("small", 1000 + i) for i in range(3)] + [("mid", 2000 + i) for i in range(40)]
    df = spark.createDataFrame(rows, "month string, record_id long")
    got = sorted(tuple(r) for r in sampling.sample_per_stratum(df, "month", "record_id", 25, 11).collect())
    from latelake.functions import hash60
    rank = Window.partitionBy("month").orderBy(hash60(F.col("record_id"), 11), "record_id")
    brute = sorted(tuple(r) for r in df.withColumn("r", F.row_number().over(rank)).where("r <= 25").drop("r").collect())
    assert got == brute
    sizes = {}
    for m, _ in got:
        sizes[m] = sizes.get(m, 0) + 1
    assert sizes == {"big": 25, "small": 3, "mid": 25}
    again = sorted(tuple(r) for r in sampling.sample_per_stratum(df.repartition(7), "month", "record_id", 25, 11).collect())
    assert again == got


def test_shuffle_order_is_repeatable(spark):
    df = spark.createDataFrame([(f"e{i:03d}", D(2024, 1, 1) + dt.timedelta(minutes=i)) for i in range(200)],
                               "event_id string, timestamp timestamp_ntz")
    first = [r.event_id for r in shuffle_rows(df, seed=3).collect()]
    second = [r.event_id for r in shuffle_rows(df.repartition(5), seed=3).collect()]
    assert first == second and sorted(first) == [f"e{i:03d}" for i in range(200)]
    assert first != sorted(first)


def test_silver_files_are_sorted(spark, small_tables):
    silver = layers.silver_build(spark, small_tables)
    root = silver.inputFiles()[0].rsplit("/event_date=", 1)[0]
    ok, files = _sorted_within_files(spark, root)
    assert ok and files > 1


def test_daily_trend_is_in_date_order(spark, small_tables):
    dates = [r.event_date for r in reports.daily_trend(spark, small_tables).collect()]
    assert dates == sorted(dates) and len(dates) == len(set(dates))


def test_footers_cover_every_chunk(spark, scratch):
    df = spark.range(1000).select(F.col("id"), (F.col("id") % 7).alias("k"), F.lit("x").alias("s"))
    df.repartition(3).write.parquet(f"{scratch}/t")
    chunks = footers.parquet_footers(spark, f"{scratch}/t")
    per_file = chunks.groupBy("file", "column").agg(F.sum("num_rows").alias("n")).collect()
    assert {r.column for r in per_file} == {"id", "k", "s"}
    assert sum(r.n for r in per_file if r.column == "id") == 1000
    assert all(r.compressed_bytes > 0 for r in chunks.collect())


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_single_date_read_prunes_partitions(spark, small_tables):
    plan = _plan(layers.single_date_read(spark, small_tables))
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_year_filter_is_pushed_to_the_scan(spark, small_tables):
    plan = _plan(trips.filter_trip_year(spark, small_tables))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in plan


def test_zone_join_is_broadcast_and_no_python_udf(spark, small_tables):
    plan = _plan(reports.top_pickup_zones(spark, small_tables))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    fact_plan = _plan(reports.fact_trips(spark, small_tables))
    assert "PythonUDF" not in fact_plan and "EvalPython" not in fact_plan


def _release(spark, frame, folder, name, mtime):
    path = f"{folder}/{name}"
    frame.coalesce(1).write.parquet(path + ".tmp")
    part = [f for f in os.listdir(path + ".tmp") if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.rename(f"{path}.tmp/{part}", path)
    os.utime(path, (mtime, mtime))


def test_stream_ingest_lands_each_delivery_once_across_restarts(spark, scratch):
    incoming, bronze, ck = f"{scratch}/in", f"{scratch}/bronze", f"{scratch}/ck"
    data = deliveries(spark, n_days=3)
    days = [data.where(F.col("queue_file") == f"events_{d}.jsonl") for d in range(3)]
    now = int(dt.datetime.now().timestamp())
    _release(spark, days[0], incoming, "d0.parquet", now - 30)
    run_bronze_ingest(spark, incoming, bronze, ck)
    run_bronze_ingest(spark, incoming, bronze, ck)
    _release(spark, days[1], incoming, "d1.parquet", now - 20)
    _release(spark, days[2], incoming, "d2.parquet", now - 10)
    run_bronze_ingest(spark, incoming, bronze, ck)
    landed = spark.read.parquet(bronze)
    assert landed.count() == 18 and landed.select("event_id").distinct().count() == 18


def test_silver_is_filed_without_shuffling_whole_rows(spark, scratch, monkeypatch):
    """Only events with several deliveries are shuffled; the others are written by the tasks that read them."""
    rows, t = [], dt.datetime(2024, 1, 1)
    for i in range(50):
        at = t + dt.timedelta(hours=i)
        rows += [(f"e{i}", "t", "GPS_PING", at, None, at + dt.timedelta(hours=late), (at + dt.timedelta(hours=late)).date(), "f") for late in ((1, 30) if i % 10 == 0 else (i % 40,))]
    spark.createDataFrame(rows, "event_id string, trip_id string, event_type string, timestamp timestamp_ntz, payload string, "
                          "ingest_timestamp timestamp_ntz, ingest_date date, source_file string").write.partitionBy("ingest_date").parquet(f"{scratch}/bronze")
    monkeypatch.setattr(silver, "write_by_event_date", lambda *args, **more: pytest.fail("every row is shuffled"))
    silver.build_silver(spark, f"{scratch}/bronze", f"{scratch}/silver")
    built = spark.read.parquet(f"{scratch}/silver").collect()
    assert sorted(r.event_id for r in built) == sorted(f"e{i}" for i in range(50))
    assert all(r.event_date == r.timestamp.date() for r in built)
    assert {(r.ingest_timestamp - r.timestamp).seconds for r in built if r.event_id in ("e0", "e10")} == {3600}


def _bronze_row(event_id, event_time, arrival, file="f1"):
    return (event_id, "t1", "GPS_PING", event_time, None, arrival, arrival.date(), file)


def _merge(spark, root, *rows):
    schema = ("event_id string, trip_id string, event_type string, timestamp timestamp_ntz, payload string, "
              "ingest_timestamp timestamp_ntz, ingest_date date, source_file string")
    return merge_into_silver(spark, spark.createDataFrame(list(rows), schema), root)


def test_retry_with_another_event_date_stays_one_row(spark, scratch):
    """A made-up retry that carries another event time than the first delivery."""
    root, day = f"{scratch}/silver", dt.datetime
    _merge(spark, root, _bronze_row("e1", day(2024, 1, 2), day(2024, 1, 2, 5)), _bronze_row("e2", day(2024, 1, 2), day(2024, 1, 2, 5)))
    _merge(spark, root, _bronze_row("e1", day(2024, 1, 9), day(2024, 1, 9, 5)))
    _merge(spark, root, _bronze_row("e2", day(2024, 1, 1), day(2024, 1, 1, 5)))
    assert {(r.event_id, str(r.event_date)) for r in spark.read.parquet(root).collect()} == {("e1", "2024-01-02"), ("e2", "2024-01-01")}
    assert spark.read.parquet(root).count() == 2


def test_rows_without_event_time_survive_the_next_merge(spark, scratch):
    root, day = f"{scratch}/silver", dt.datetime
    _merge(spark, root, _bronze_row("e0", day(2024, 1, 1), day(2024, 1, 1)), _bronze_row("e1", None, day(2024, 1, 2)))
    _merge(spark, root, _bronze_row("e2", None, day(2024, 1, 3)))
    assert sorted(r.event_id for r in spark.read.parquet(root).collect()) == ["e0", "e1", "e2"]


def test_merge_stopped_while_dates_are_swapped_loses_nothing(spark, scratch, monkeypatch):
    root, day = f"{scratch}/silver", dt.datetime
    _merge(spark, root, _bronze_row("e1", day(2024, 1, 1), day(2024, 1, 1)), _bronze_row("e2", day(2024, 1, 2), day(2024, 1, 2)))
    move, moves = files.rename, []

    def stop_after_three(session, src, dst):
        if len(moves) == 3:
            raise OSError("stopped")
        moves.append(src)
        move(session, src, dst)

    late = _bronze_row("e3", day(2024, 1, 1), day(2024, 1, 3)), _bronze_row("e4", day(2024, 1, 2), day(2024, 1, 3))
    monkeypatch.setattr(files, "rename", stop_after_three)
    with pytest.raises(OSError):
        _merge(spark, root, *late)
    monkeypatch.setattr(files, "rename", move)
    _merge(spark, root, *late)
    assert sorted(r.event_id for r in spark.read.parquet(root).collect()) == ["e1", "e2", "e3", "e4"]


@pytest.mark.parametrize("step", ["rename", "remove_tree"])
def test_merge_stopped_at_any_step_loses_nothing(spark, scratch, monkeypatch, step):
    """Each call is stopped once; a deletion is stopped after it took one file."""
    day, real = dt.datetime, getattr(files, step)
    late = [_bronze_row("e3", day(2024, 1, 1), day(2024, 1, 3)), _bronze_row("e4", day(2024, 1, 2), day(2024, 1, 3)),
            _bronze_row("e1", day(2024, 1, 5), day(2023, 12, 1))]  # The last one takes e1 to another date.
    for stop in range(12):
        root, calls = f"{scratch}/{stop}/silver", []
        _merge(spark, root, *(_bronze_row(f"e{i}", day(2024, 1, i), day(2024, 1, i)) for i in (1, 2)))

        def stopping(session, *args):
            calls.append(args)
            if len(calls) == stop + 1:
                if step == "remove_tree":
                    for file in [*Path(args[0].removeprefix("file:")).rglob("*.parquet")][:1]:
                        file.unlink()
                raise OSError("stopped")
            real(session, *args)

        monkeypatch.setattr(files, step, stopping)
        try:
            _merge(spark, root, *late)
        except OSError:
            pass
        monkeypatch.setattr(files, step, real)
        _merge(spark, root, *late)
        found = sorted((r.event_id, r.event_date.day) for r in spark.read.parquet(root).collect())
        assert found == [("e1", 5), ("e2", 2), ("e3", 1), ("e4", 2)]
        if len(calls) <= stop:
            break
    assert 3 <= stop < 11


def _files(root):
    return {str(p): p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet")}


def test_a_date_that_loses_its_events_loses_its_metrics(spark, scratch):
    root, daily, day = f"{scratch}/silver", f"{scratch}/daily", dt.datetime
    refresh_daily_metrics(spark, root, daily, _merge(spark, root, *(_bronze_row(f"e{i}", day(2024, 1, i), day(2024, 1, 9)) for i in (1, 2))))
    refresh_daily_metrics(spark, root, daily, _merge(spark, root, _bronze_row("e1", day(2024, 1, 3), day(2024, 1, 8))))
    assert sorted(r.event_date.day for r in spark.read.parquet(daily).collect()) == [2, 3]


def test_large_merge_compares_only_events_with_other_copies(spark, scratch, monkeypatch):
    monkeypatch.setattr(silver, "FEW_ROWS", 0)
    monkeypatch.setattr(marks, "MARK_BITS", 9)  # So few places that many ids are marked by chance.
    start = D(2024, 1, 1)
    # Every seventh event comes again later, every eleventh is written twice.
    rows = [(f"e{n}", f"t{n % 5}", "GPS_PING", start + dt.timedelta(hours=n % 60), f"p{n}", start + dt.timedelta(hours=n % 90 + late), (start + dt.timedelta(hours=n % 90 + late)).date(), "f")
            for n in range(400) for late in [0, *[50] * (n % 7 == 0), *[0] * (n % 11 == 0)]]
    schema = "event_id string, trip_id string, event_type string, timestamp timestamp_ntz, payload string, ingest_timestamp timestamp_ntz, ingest_date date, source_file string"
    everything, root = spark.createDataFrame(rows, schema), f"{scratch}/silver"
    expected = sorted(map(tuple, silver.silver_rows(everything).collect()))
    for batch in (everything.where("ingest_timestamp < '2024-01-03'"), everything.where("ingest_timestamp >= '2024-01-03'"), everything):
        merge_into_silver(spark, batch, root)
    assert sorted(map(tuple, spark.read.parquet(root).select(*silver.SILVER_COLUMNS).collect())) == expected

    monkeypatch.setattr(marks, "MARK_BITS", 27)
    again = spark.createDataFrame([rows[3], ("new", *rows[3][1:]), ("e2", "other trip", *rows[2][2:])], schema).withColumn("new", F.lit(True))
    compared, alone = silver.rows_to_compare(again.union(everything.withColumn("new", F.lit(False))))
    assert ({r.event_id for r in compared.collect()}, {r.event_id for r in alone.where("new").collect()}) == ({"e2"}, {"new"})


def test_compaction_shuffles_the_table_once(spark, scratch):
    spark.range(1000).selectExpr("id", "id % 7 AS day").write.parquet(f"{scratch}/table")
    table = spark.read.parquet(f"{scratch}/table")
    counts = table.groupBy("day").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    gathered = gather_partitions(table, counts, "day", ("id",), 100)
    assert gathered._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert gathered.count() == 1000 and gathered.select("day", "_salt").distinct().count() == 14
