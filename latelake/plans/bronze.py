"""Bronze: every delivery, landed by arrival (ingest) date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelake.functions import parse_event_time, seconds_between
from latelake.operators.replay import chaos_deliveries, shuffle_key
from latelake.schemas import BRONZE_COLUMNS


def bronze_from_deliveries(deliveries: DataFrame) -> DataFrame:
    """Queue deliveries -> Bronze rows, one for one.

    Event fields are copied unchanged, the event time is parsed strictly,
    ``ingest_timestamp`` is ``received_at`` and ``ingest_date`` its date,
    ``source_file`` is the queue file and ``delay_seconds`` the arrival lag
    (negative for device clock skew).  Nothing is dropped for lateness.
    """
    return _with_delay(_parsed(deliveries))


def _parsed(deliveries: DataFrame) -> DataFrame:
    return deliveries.select(
        "event_id", "trip_id", "event_type", parse_event_time(F.col("timestamp")).alias("timestamp"), "payload",
        F.col("received_at").alias("ingest_timestamp"),
        F.to_date("received_at").alias("ingest_date"),
        F.col("queue_file").alias("source_file"))


def _with_delay(parsed: DataFrame) -> DataFrame:
    delay = seconds_between(F.col("timestamp"), F.col("ingest_timestamp")).cast("double")
    return parsed.withColumn("delay_seconds", delay).select(*BRONZE_COLUMNS)


def by_ingest_date(rows: DataFrame) -> DataFrame:
    """Shuffle by ingest date. The rebalance hint lets adaptive execution split
    a heavy day and merge light ones, so files stay few and even.  Columns that
    follow from others are best added afterwards."""
    return rows.hint("rebalance", "ingest_date")


def write_by_ingest_date(spread: DataFrame, root: str, mode: str = "overwrite",
                         order_seed: int | None = None) -> None:
    """Write Bronze, spread :func:`by_ingest_date`, partitioned by that date.

    ``mode="overwrite"`` makes a rerun replace the table instead of adding
    to it.  With ``order_seed`` rows are written in a repeatable shuffled
    order within each file (simulated out-of-order arrival); else the events of
    a trip stand together, which compresses better here and in later shuffles.
    """
    if order_seed is None:
        spread = spread.sortWithinPartitions("ingest_date", "trip_id", "timestamp")
    else:
        spread = spread.sortWithinPartitions("ingest_date", shuffle_key("event_id", order_seed))
    spread.write.mode(mode).option("compression", "zstd").partitionBy("ingest_date").parquet(root)


def land_arrivals(deliveries: DataFrame, root: str) -> None:
    """Land real queue deliveries in Bronze; a rerun replaces the table."""
    write_by_ingest_date(_with_delay(by_ingest_date(_parsed(deliveries))), root, mode="overwrite")


CHAOS_COLUMNS = ["event_id", "trip_id", "event_type", "timestamp", "payload",
                 "roll", "delay_seconds", "ingest_timestamp", "ingest_date"]


def land_chaos_replay(events: DataFrame, root: str, delay_seed: int = 42,
                      duplicate_seed: int = 99, order_seed: int = 7) -> None:
    """Land a clean event log as a simulated delivery stream: tiered hashed
    delays, 1% hashed exact retries and a shuffled row order, partitioned
    by the simulated ingest date."""
    replayed = chaos_deliveries(events.select("event_id", "trip_id", "event_type", "timestamp", "payload"),
                                delay_seed=delay_seed, duplicate_seed=duplicate_seed, spread=by_ingest_date)
    write_by_ingest_date(replayed.select(*CHAOS_COLUMNS), root, mode="overwrite",
                         order_seed=order_seed)
