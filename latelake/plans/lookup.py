"""Fetching single events from Silver by their ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latelake.sources import id_filters


def find_events(spark: SparkSession, silver_root: str, ids: DataFrame) -> DataFrame:
    """One row for each distinct ``event_id`` of ``ids``: whether Silver has the
    event and, if so, its trip, type, time, payload and event date.

    Reads only the data files whose id filters may hold one of the ids.  Filters
    that are missing are made first.
    """
    id_filters.write_missing_filters(spark, silver_root)
    stored = id_filters.read_files(spark, silver_root, id_filters.files_with_ids(spark, silver_root, ids))
    events = stored.select("event_id", F.lit(True).alias("found"), "trip_id", "event_type", "timestamp", "payload", "event_date")
    return (ids.select("event_id").distinct().join(events, "event_id", "left")
            .withColumn("found", F.coalesce("found", F.lit(False))))
