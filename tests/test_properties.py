"""Properties over generated inputs: retries, delays, order and batch splits
never change Silver or Gold, and the trip pivot undoes the expansion."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from latelake.operators import eventlog, facts
from latelake.operators.metrics import daily_metrics
from latelake.plans.bronze import bronze_from_deliveries
from latelake.plans.events import daily_metrics_of_deliveries
from latelake.plans.silver import merge_into_silver, silver_rows

DELIVERY = ("event_id string, trip_id string, event_type string, timestamp string, payload string, "
            "received_at timestamp_ntz, queue_file string")
BASE = dt.datetime(2024, 1, 10, 23, 0, 0)
TYPES = ["TRIP_COMPLETED", "PAYMENT_COMPLETED", "GPS_PING", "trip_completed", "PAYMENT_COMPLETED "]

event = st.tuples(
    st.sampled_from(TYPES),
    st.integers(min_value=0, max_value=3 * 86400),      # event time offset, seconds
    st.one_of(st.none(), st.integers(min_value=-500, max_value=5000)),  # amount in cents
    st.lists(st.integers(min_value=0, max_value=4 * 86400), min_size=1, max_size=3),  # arrival lags
    st.booleans(),                                        # blank instead of 'T'
)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _deliveries(spark, spec):
    rows, clean = [], []
    for i, (kind, offset, cents, lags, blank) in enumerate(spec):
        ts = BASE + dt.timedelta(seconds=offset)
        text = ts.isoformat(sep=" " if blank else "T")
        payload = None if cents is None else f'{{"total_amount": "{cents / 100:.2f}"}}'
        clean.append((f"e{i}", f"t{i % 4}", kind, ts, payload))
        for j, lag in enumerate(lags):
            rows.append((f"e{i}", f"t{i % 4}", kind, text, payload,
                         ts + dt.timedelta(seconds=lag), f"events_{(i + j) % 3}.jsonl"))
    return rows, clean


def _sorted(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


@SETTINGS
@given(spec=st.lists(event, min_size=1, max_size=25), seed=st.randoms(use_true_random=False))
def test_gold_ignores_retries_delay_and_order(spark, spec, seed):
    rows, clean = _deliveries(spark, spec)
    seed.shuffle(rows)
    delivered = daily_metrics_of_deliveries(spark.createDataFrame(rows, DELIVERY))
    expected = daily_metrics(spark.createDataFrame(clean, "event_id string, trip_id string, event_type string, "
                                                          "timestamp timestamp_ntz, payload string"))
    assert _sorted(delivered) == _sorted(expected)


@SETTINGS
@given(spec=st.lists(event, min_size=1, max_size=20), cuts=st.lists(st.integers(0, 60), max_size=3))
def test_merging_in_batches_equals_one_build(spark, tmp_path_factory, spec, cuts):
    rows, _ = _deliveries(spark, spec)
    rows.sort(key=lambda r: r[5])
    silver = str(tmp_path_factory.mktemp("silver"))
    bounds = sorted({min(c, len(rows)) for c in cuts} | {0, len(rows)})
    for lo, hi in zip(bounds, bounds[1:]):
        batch = spark.createDataFrame(rows[lo:hi], DELIVERY)
        merge_into_silver(spark, bronze_from_deliveries(batch), f"{silver}/t")
    merged = spark.read.parquet(f"{silver}/t").select(
        "event_id", "trip_id", "event_type", "timestamp", "payload",
        "ingest_timestamp", "ingest_date", "source_file", "event_date")
    whole = silver_rows(bronze_from_deliveries(spark.createDataFrame(rows, DELIVERY)))
    assert _sorted(merged) == _sorted(whole)


trip = st.tuples(st.integers(0, 80 * 86400), st.integers(-120, 3 * 3600),
                 st.integers(1, 265), st.integers(1, 265), st.integers(-2000, 90000))


@SETTINGS
@given(trips=st.lists(trip, min_size=1, max_size=15))
def test_pivot_undoes_expansion(spark, trips):
    start = dt.datetime(2024, 1, 1)
    rows = [(i, start + dt.timedelta(seconds=p), start + dt.timedelta(seconds=p + d), pu, do, d / 1000, c / 100)
            for i, (p, d, pu, do, c) in enumerate(trips)]
    schema = ("record_id long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
              "PULocationID int, DOLocationID int, trip_distance double, total_amount double")
    source = eventlog.with_trip_id(spark.createDataFrame(rows, schema))
    pivot = facts.fact_trips(eventlog.trips_to_event_log(source))
    got = {r.trip_id: r for r in pivot.collect()}
    assert len(got) == len(rows)
    for i, pickup, dropoff, pu, do, dist, amount in rows:
        r = got[f"T{i}"]
        assert r.start_time == pickup and r.request_time == pickup - dt.timedelta(seconds=30)
        assert (r.pickup_location_id, r.dropoff_location_id) == (pu, do)
        assert r.trip_distance == dist and r.total_amount == amount and r.start_hour == pickup.hour
