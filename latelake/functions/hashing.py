"""Seeded, repeatable hashing of keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash60(key: Column, seed: int) -> Column:
    """Non-negative 60-bit integer of a key: the first 15 hex digits of
    ``md5('<seed>:<key>')``, read as a number.

    It depends only on the key text and the seed, so it is the same on every
    run, task retry, partition count and row order.  NULL keys give NULL.
    """
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def hash_bucket(key: Column, buckets: int, seed: int) -> Column:
    """Bucket 0 .. buckets-1 of a key, spread evenly by :func:`hash60`."""
    return F.pmod(hash60(key, seed), F.lit(buckets)).cast("long")
