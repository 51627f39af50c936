"""Parting wide tables by keys gives the same rows as plain joins and windows."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from latelake.operators.dedup import keep_first, keep_first_of_few
from latelake.operators.marks import rows_with, rows_without


def test_rows_with_and_without_keys(spark):
    table = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3), (None, 4), ("", 5)], "id string, n int")
    keys = spark.createDataFrame([("b",), ("b",), (None,), ("z",)], "id string")
    assert sorted(r.n for r in rows_with(table, keys, "id").collect()) == [2, 3]
    assert sorted(r.n for r in rows_without(table, keys, "id").collect()) == [1, 4, 5]


def test_dedup_shuffles_only_rows_that_may_repeat(spark):
    rows = spark.range(300).select((F.col("id") % 200).cast("string").alias("event_id"), F.col("id").alias("n"))
    rows = rows.union(spark.sql("SELECT NULL, 900L UNION ALL SELECT NULL, 901L"))
    found = keep_first_of_few(rows, ["event_id"], ["n"])
    assert sorted(map(str, found.collect())) == sorted(map(str, keep_first(rows, ["event_id"], ["n"]).collect()))
    # The window over copies comes after the join with the marks of repeated ids.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Window .*BroadcastHashJoin", plan, re.DOTALL)
