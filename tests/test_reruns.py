"""Reruns and replays leave the same tables."""

from __future__ import annotations

from latelake.operators.facts import fact_trips
from latelake.plans import layers
from latelake.plans.bronze import land_arrivals
from latelake.plans.layers import Lake
from latelake.sources.tables import ride_events


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_landing_twice_replaces(spark, small_tables, scratch):
    root = f"{scratch}/bronze"
    land_arrivals(ride_events(spark, small_tables), root)
    first = _rows(spark.read.parquet(root))
    land_arrivals(ride_events(spark, small_tables), root)
    assert _rows(spark.read.parquet(root)) == first
    assert len(first) == ride_events(spark, small_tables).count()


def test_arrivals_pipeline_rerun_is_stable(spark, small_tables, scratch):
    run = Lake(spark, "rerun", root=f"{scratch}/lake")
    first = _rows(layers.arrivals_end_to_end(spark, small_tables, run))
    silver = _rows(spark.read.parquet(run.silver))
    second = _rows(layers.arrivals_end_to_end(spark, small_tables, run))
    assert first == second and _rows(spark.read.parquet(run.silver)) == silver
    audit = {r.check: r.passed for r in spark.read.parquet(f"{run.root}/audit").collect()}
    assert audit["partition_consistency"] and audit["pruning"]
