"""Replay a clean event log as a late, duplicated, unordered delivery stream.

Everything is derived from seeded hashes of the event id, so the same input
and seeds give the same rows on every run and after any task retry.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelake.functions import add_micros, hash60, hash_bucket

ROLL_BUCKETS = 100_000


def with_hash_bucket(df: DataFrame, key: str = "event_id", buckets: int = ROLL_BUCKETS,
                     seed: int = 42) -> DataFrame:
    """Add ``bucket = hash60(key, seed) mod buckets`` and ``roll = bucket / buckets``."""
    bucket = hash_bucket(F.col(key), buckets, seed)
    return df.withColumn("bucket", bucket).withColumn(
        "roll", F.col("bucket").cast("double") / F.lit(float(buckets)))


def tier_delay_micros(bucket: Column) -> Column:
    """Delay in whole microseconds for a roll bucket of 100,000.

    With ``roll = bucket / 100000``: ``60 roll`` seconds when roll < 0.95,
    ``3600 + 18000 roll`` when roll < 0.99, else ``43200 + 129600 roll``;
    in microseconds each is an exact integer.
    """
    return (F.when(bucket < 95_000, bucket * F.lit(600))
            .when(bucket < 99_000, F.lit(3_600_000_000) + bucket * F.lit(180_000))
            .otherwise(F.lit(43_200_000_000) + bucket * F.lit(1_296_000))).cast("long")


def tiered_delay(events: DataFrame, key: str = "event_id", ts: str = "timestamp",
                 seed: int = 42) -> DataFrame:
    """Add ``bucket``, ``roll``, ``delay_seconds``, ``ingest_timestamp`` and
    ``ingest_date``: the event time plus its tiered delay, exact to the
    microsecond."""
    return bucket_delay(with_hash_bucket(events, key, ROLL_BUCKETS, seed), ts)


def bucket_delay(with_bucket: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add the columns of :func:`tiered_delay` that follow from ``bucket``."""
    micros = tier_delay_micros(F.col("bucket"))
    return (with_bucket
            .withColumn("roll", F.col("bucket").cast("double") / F.lit(float(ROLL_BUCKETS)))
            .withColumn("delay_seconds", micros.cast("double") / F.lit(1_000_000.0))
            .withColumn("ingest_timestamp", add_micros(F.col(ts), micros))
            .withColumn("ingest_date", F.to_date("ingest_timestamp")))


def replay_duplicates(df: DataFrame, key: str = "event_id", seed: int = 99,
                      modulus: int = 100) -> DataFrame:
    """Every row once, plus an identical copy of each row whose key hash is 0
    modulo ``modulus``.  One scan: each row is exploded into one or two."""
    copies = F.when(F.pmod(hash60(F.col(key), seed), F.lit(modulus)) == 0, 2).otherwise(1)
    return (df.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies)))
            .drop("_copy"))


def shuffle_key(key: str = "event_id", seed: int = 7) -> Column:
    """Seeded 64-bit hash of the key that sets the shuffled order.  Order
    needs no particular bit pattern, so the cheaper xxhash64 is used."""
    return F.xxhash64(F.lit(seed), F.col(key))


def shuffle_rows(df: DataFrame, key: str = "event_id", seed: int = 7) -> DataFrame:
    """The same rows in a repeatable pseudo-random order that depends only on
    the seed and each row's key (a range-partitioned sort, no single task)."""
    return df.orderBy(shuffle_key(key, seed), F.col(key))


def chaos_deliveries(events: DataFrame, delay_seed: int = 42, duplicate_seed: int = 99,
                     duplicate_modulus: int = 100, spread: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Clean events -> simulated deliveries: tiered delays and hashed exact
    retries.  The row order is set when the result is written.

    ``spread`` may shuffle the events by their ``ingest_date``.  It gets only the
    columns from which the others follow, and each event once.
    """
    delayed = tiered_delay(events, seed=delay_seed)
    if spread is not None:
        delayed = bucket_delay(spread(delayed.select(*events.columns, "bucket", "ingest_date")).drop("ingest_date"))
    return replay_duplicates(delayed.drop("bucket"), seed=duplicate_seed, modulus=duplicate_modulus)
