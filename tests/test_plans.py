"""Physical plans have the shape that keeps them cheap at scale."""

from __future__ import annotations

import pytest

from latelake.plans import events, profiles, reports, trips


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


READING = [
    events.dedup_events, events.daily_metrics_under_retries, events.lateness_histogram,
    events.payload_fields, events.tiered_delay, reports.daily_metrics, reports.fact_trips,
    reports.top_pickup_zones, reports.revenue_share_by_borough, reports.zone_enrichment,
    reports.operational_kpis, trips.stratified_month_sample, trips.trips_to_event_log,
    profiles.queue_retry_profile, profiles.trip_lifecycle_completeness,
]


@pytest.mark.parametrize("job", READING, ids=lambda j: j.__name__)
def test_no_pairs_and_no_python_rows(spark, small_tables, job):
    plan = _plan(job(spark, small_tables))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dedup_limits_before_the_shuffle(spark, small_tables):
    plan = _plan(events.dedup_events(spark, small_tables))
    assert plan.count("WindowGroupLimit") >= 1


def test_fact_pivot_combines_map_side(spark, small_tables):
    plan = _plan(reports.fact_trips(spark, small_tables))
    assert "partial_max" in plan


def _formatted(spark, df) -> str:
    return spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_metrics_do_not_shuffle_payloads(spark, small_tables):
    text = _formatted(spark, reports.daily_metrics(spark, small_tables))
    blocks = [b for b in text.split("\n\n") if "Exchange" in b and "hashpartitioning(event_id" in b]
    assert blocks
    for block in blocks:
        inputs = next(line for line in block.splitlines() if line.startswith("Input"))
        assert "payload#" not in inputs and "_payload_md5" in inputs


@pytest.mark.parametrize("job", [profiles.queue_retry_profile, profiles.driver_activity], ids=lambda j: j.__name__)
def test_profiles_read_the_queue_once(spark, small_tables, job):
    assert _plan(job(spark, small_tables)).count("FileScan") == 1
