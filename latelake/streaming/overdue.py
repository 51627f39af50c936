"""Alarms for trips that miss something, raised once and never withdrawn.

An event may be answered within a time span around it, and late deliveries may
bring the answer until the watermark has passed the end of the span.  From then on the events of that
span are final, and they alone decide the case.  Once all arrived deliveries are
added, the cases that the watermark has closed since the last time are decided together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latelake.functions import add_seconds, ntz
from latelake.sources import files
from latelake.streaming.dedup import DEDUP_HORIZON, EVENTS, last_batch, later_than, run_stream_dedup, watermark_after

PAYMENT_SPAN = dt.timedelta(hours=1)
TRIP_SPAN = dt.timedelta(hours=6)


def _within(time: str, other: str, span: dt.timedelta) -> Column:
    """Whether ``other`` lies at most ``span`` before or after ``time``."""
    seconds = int(span.total_seconds())
    return F.col(other).between(add_seconds(F.col(time), -seconds), add_seconds(F.col(time), seconds))


def _unanswered(opened: DataFrame, events: DataFrame, answers: tuple[str, ...], time: str, span: dt.timedelta) -> DataFrame:
    found = events.where(F.col("event_type").isin(*answers)).select(F.col("trip_id").alias("answered"), F.col("timestamp").alias("answered_at"))
    return opened.join(found, (F.col("trip_id") == F.col("answered")) & _within(time, "answered_at", span), "left_anti")


def unpaid_trips(opened: DataFrame, events: DataFrame, span: dt.timedelta = PAYMENT_SPAN) -> DataFrame:
    """Completions among ``opened`` without a payment of their trip within ``span``."""
    completed = opened.where("event_type = 'TRIP_COMPLETED'").select("event_id", "trip_id", F.col("timestamp").alias("completed_at"))
    return _unanswered(completed, events, ("PAYMENT_COMPLETED",), "completed_at", span)


def stuck_trips(opened: DataFrame, events: DataFrame, span: dt.timedelta = TRIP_SPAN) -> DataFrame:
    """Starts among ``opened`` whose trip did not end within ``span``, with its last ping in that time."""
    started = opened.where("event_type = 'TRIP_STARTED'").select("event_id", "trip_id", F.col("timestamp").alias("started_at"))
    stuck = _unanswered(started, events, ("TRIP_COMPLETED", "TRIP_CANCELLED"), "started_at", span)
    pings = events.where("event_type = 'GPS_PING'").select(F.col("trip_id").alias("pinged"), F.col("timestamp").alias("ping_at"))
    heard = (F.col("trip_id") == F.col("pinged")) & _within("started_at", "ping_at", span) & (F.col("ping_at") >= F.col("started_at"))
    return stuck.join(pings, heard, "left").groupBy("event_id", "trip_id", "started_at").agg(F.max("ping_at").alias("last_ping_at"))


def run_alarms(spark: SparkSession, incoming: str, events_root: str, alarms_root: str, checkpoint: str,
               decide: Callable[[DataFrame, DataFrame, dt.timedelta], DataFrame], span: dt.timedelta,
               horizon: dt.timedelta = DEDUP_HORIZON, files_per_batch: int | None = None) -> None:
    """Dedup the arriving deliveries and add the alarms that ``decide`` finds to the table at ``alarms_root``.

    Each event is decided in the run whose watermark reaches the end of its span.  Only events
    within two spans of the watermark's step are read.  Alarms are filed under the first ``batch`` that
    they follow, and a run that was stopped before it had noted them as decided replaces them.
    """
    run_stream_dedup(spark, incoming, events_root, checkpoint, horizon, files_per_batch=files_per_batch)
    last, noted = last_batch(spark, events_root), f"{alarms_root}.decided"
    decided = max((int(path.rpartition("=")[2]) for path in files.folders(spark, f"{noted}/batch=*")), default=-1)
    after = None if last is None or last == decided else watermark_after(spark, events_root, last, horizon)
    if after is None:
        return
    before = watermark_after(spark, events_root, decided, horizon)
    first = before and before - span
    events = spark.read.schema(EVENTS).parquet(events_root)
    events = events.where(F.col("trip_id").isNotNull() & later_than("timestamp", first and first - span) & (F.col("timestamp") <= ntz(str(after))))
    opened = events.where(later_than("timestamp", first) & (F.col("timestamp") <= ntz(str(after - span))))
    decide(opened, events, span).write.mode("overwrite").parquet(f"{alarms_root}/batch={decided + 1}")
    files.make_folder(spark, f"{noted}/batch={last}")
