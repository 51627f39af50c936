"""Deduplication of retried deliveries.

The kept delivery of an event is the earliest to arrive, then the one from
the smallest file.  Copies that tie on both are put in a fixed order by
``event_type``, event time, ``trip_id`` and the MD5 of the payload (NULLs
last), so every run, task retry and projection keeps the same copy.  A
projection that drops the payload before the shuffle carries its MD5 in
``_payload_md5`` instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latelake.functions import parse_event_time
from latelake.operators.marks import part_by_hash

PAYLOAD_DIGEST = "_payload_md5"


def with_payload_digest(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``_payload_md5`` so the payload can be dropped before a dedup."""
    return df.withColumn(PAYLOAD_DIGEST, F.md5(F.col(payload)))


def _tie_breaks(df: DataFrame) -> list[Column]:
    order = [F.col(c).asc_nulls_last() for c in ("event_type", "timestamp", "trip_id") if c in df.columns]
    if PAYLOAD_DIGEST in df.columns:
        order.append(F.col(PAYLOAD_DIGEST).asc_nulls_last())
    elif "payload" in df.columns:
        order.append(F.md5(F.col("payload")).asc_nulls_last())
    return order


def keep_first(df: DataFrame, key: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep one row per ``key``: the first by ``order``, then the tie-breaks.

    Spark plans the rank filter as a group limit on both sides of one shuffle
    by key, so at most one row per key and map task is shuffled.  Keys repeat
    only a few times, so no group is large.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    window = Window.partitionBy(*key).orderBy(*order, *_tie_breaks(df))
    return (df.withColumn("_first", F.row_number().over(window))
            .where(F.col("_first") == 1)
            .drop("_first", PAYLOAD_DIGEST))


def keep_first_of_few(df: DataFrame, key: Sequence[str], order: Sequence[Column | str], near: str | None = None) -> DataFrame:
    """As :func:`keep_first`, for a stored table of wide rows of which few have copies.

    A first pass shuffles only hashes of the keys, to find those that repeat. Rows
    whose key may repeat are then compared; the others stay where they are.  With
    ``near``, the compared rows that are kept come together again by that column.
    """
    hashed = F.xxhash64(*key)
    repeated = df.groupBy(hashed.alias("_hash")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("_hash")
    several, single = part_by_hash(df, hashed, repeated)
    first = keep_first(several, key, order)
    return single.drop(PAYLOAD_DIGEST).union(first.hint("rebalance", near) if near else first)


def earliest_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per ``event_id``: the delivery with the smallest ``received_at``,
    then the smallest ``queue_file``.  Columns are returned unchanged."""
    return keep_first(deliveries, ["event_id"], [
        F.col("received_at").asc_nulls_last(), F.col("queue_file").asc_nulls_last()])


def clean_events(deliveries: DataFrame) -> DataFrame:
    """Deduplicated deliveries with the event time parsed (``TIMESTAMP_NTZ``).

    Keeps ``received_at`` and ``queue_file`` of the kept delivery."""
    kept = keep_first_of_few(deliveries, ["event_id"], [
        F.col("received_at").asc_nulls_last(), F.col("queue_file").asc_nulls_last()])
    return kept.withColumn("timestamp", parse_event_time(F.col("timestamp")))


def earliest_by_ingest(bronze: DataFrame, last: Sequence[Column | str] = ()) -> DataFrame:
    """One row per ``event_id`` of Bronze rows: earliest ``ingest_timestamp``,
    then smallest ``source_file``.  ``last`` orders rows that are equal in all else."""
    return keep_first(bronze, ["event_id"], [
        F.col("ingest_timestamp").asc_nulls_last(), F.col("source_file").asc_nulls_last(), *_tie_breaks(bronze), *last])
