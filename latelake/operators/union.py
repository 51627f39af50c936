"""Stacking tables whose column types drifted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_relaxed(*frames: DataFrame) -> DataFrame:
    """``UNION ALL`` by column name, repeats kept.  Spark widens differing
    column types to a common one (int -> bigint, float -> double, exactly);
    columns missing from a table are NULL.  Read drifting files separately
    and pass each as its own DataFrame."""
    if not frames:
        raise ValueError("union_relaxed needs at least one table")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
