"""Row filters: calendar year, event types, hash samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelake.functions import hash60, ntz

FACT_EVENT_TYPES = ("TRIP_REQUESTED", "TRIP_STARTED", "TRIP_COMPLETED", "PAYMENT_COMPLETED")


def filter_year(df: DataFrame, ts: str = "tpep_pickup_datetime", year: int = 2024) -> DataFrame:
    """Rows whose ``ts`` falls in ``year``, written as a half-open range of
    constants so the Parquet scan can skip row groups by min/max."""
    start, end = ntz(f"{year:04d}-01-01 00:00:00"), ntz(f"{year + 1:04d}-01-01 00:00:00")
    return df.where((F.col(ts) >= start) & (F.col(ts) < end))


def filter_event_types(events: DataFrame, types=FACT_EVENT_TYPES, column: str = "event_type") -> DataFrame:
    """Rows whose type is exactly one of ``types`` (case and blanks count)."""
    return events.where(F.col(column).isin(*types))


def hash_sample(df: DataFrame, key: str = "event_id", seed: int = 99, modulus: int = 100) -> DataFrame:
    """The repeatable ``1/modulus`` sample whose key hash is 0 modulo ``modulus``."""
    return df.where(F.pmod(hash60(F.col(key), seed), F.lit(modulus)) == 0)
