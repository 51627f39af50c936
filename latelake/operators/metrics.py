"""Daily metrics and control totals.

A trip counts on the date of its ``TRIP_COMPLETED`` event and its money on the
date of its ``PAYMENT_COMPLETED`` event; types match exactly.  Money is summed
on exact cents and returned as a double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelake.functions import CENTS, exact_sum, payload_number, payload_text

COMPLETED = "TRIP_COMPLETED"
PAID = "PAYMENT_COMPLETED"


def paid_amount_text(event_type: Column, payload: Column) -> Column:
    """Payload ``total_amount`` text of payment events, NULL for other types.
    Only payment payloads are parsed."""
    return F.when(event_type == PAID, payload_text(payload, "total_amount"))


def _paid_amount(events: DataFrame) -> Column:
    if "paid_amount" in events.columns:
        return F.col("paid_amount")
    return F.when(F.col("event_type") == PAID, payload_number(F.col("payload"), "total_amount"))


def with_paid_amount(events: DataFrame) -> DataFrame:
    """Add ``paid_amount`` (double) from the payload of payment events."""
    return events.withColumn("paid_amount", _paid_amount(events))


def daily_metrics(events: DataFrame, ts: str = "timestamp") -> DataFrame:
    """(event_date, total_trips, total_revenue) for every date among the events.

    ``events`` hold one row per event with ``event_type``, a ``TIMESTAMP_NTZ``
    event time and either ``payload`` or a ``paid_amount``.  A date with only
    other events gets 0 and 0.  Partial aggregates are combined map-side, so
    only one small row per date and task is shuffled.
    """
    amount = _paid_amount(events)
    return (events.select(
                F.to_date(F.col(ts)).alias("event_date"),
                (F.col("event_type") == COMPLETED).alias("_done"),
                amount.cast(CENTS).alias("_amount"))
            .groupBy("event_date")
            .agg(F.count_if(F.col("_done")).cast("long").alias("total_trips"),
                 F.coalesce(F.sum("_amount"), F.lit(0).cast(CENTS)).cast("double").alias("total_revenue")))


def event_totals(events: DataFrame, trips_name: str = "silver_trips",
                 revenue_name: str = "silver_revenue") -> DataFrame:
    """One row: completions counted and payments summed over all events."""
    amount = _paid_amount(events)
    return events.agg(
        F.count_if(F.col("event_type") == COMPLETED).cast("long").alias(trips_name),
        F.coalesce(exact_sum(amount), F.lit(0).cast(CENTS)).cast("double").alias(revenue_name))


def control_totals(trips: DataFrame, amount: str = "total_amount") -> DataFrame:
    """One row: ``total_trips`` (row count) and ``total_revenue`` (exact sum)."""
    return trips.agg(
        F.count(F.lit(1)).cast("long").alias("total_trips"),
        F.coalesce(exact_sum(F.col(amount)), F.lit(0).cast(CENTS)).cast("double").alias("total_revenue"))


def headline_totals(daily: DataFrame) -> DataFrame:
    """One row rolled up from daily metrics: ``total_revenue``, ``total_trips``."""
    return daily.agg(
        F.coalesce(exact_sum(F.col("total_revenue")), F.lit(0).cast(CENTS)).cast("double").alias("total_revenue"),
        F.coalesce(F.sum("total_trips"), F.lit(0)).cast("long").alias("total_trips"))


def daily_trend(daily: DataFrame) -> DataFrame:
    """The daily series in ascending date order (no gaps filled)."""
    return daily.select("event_date", "total_trips", "total_revenue").orderBy(F.col("event_date").asc_nulls_last())


def payment_anomalies(events: DataFrame) -> DataFrame:
    """Trips with something odd about their payments, one row per trip id.

    ``events`` hold each event once, with ``paid_amount`` on payments.  A
    negative amount is a refund; any other payment is a charge, also without
    an amount.  A trip is listed if it has two charges or more
    (``paid_twice``), a charge but no completion (``not_completed``) or a
    refund (``refunded``).
    """
    paid, amount = F.col("event_type") == PAID, F.col("paid_amount")
    refund = paid & F.coalesce(amount < 0, F.lit(False))

    def total(which):
        return F.coalesce(exact_sum(F.when(which, amount)), F.lit(0)).cast("double")

    trips = events.where(F.col("trip_id").isNotNull()).groupBy("trip_id").agg(
        F.count_if(paid & ~refund).alias("charges"), F.count_if(refund).alias("refunds"),
        F.count_if(F.col("event_type") == COMPLETED).alias("completions"),
        total(paid & ~refund).alias("charged_amount"), total(refund).alias("refunded_amount"))
    return trips.select(
        "trip_id", (F.col("charges") > 1).alias("paid_twice"),
        ((F.col("charges") > 0) & (F.col("completions") == 0)).alias("not_completed"),
        (F.col("refunds") > 0).alias("refunded"), "charges", "charged_amount", "refunded_amount",
    ).where("paid_twice OR not_completed OR refunded")
