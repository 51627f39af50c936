"""Monthly statements of drivers, which together account for all revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latelake.functions import CENTS, exact_sum, payload_number, payload_text
from latelake.operators.metrics import COMPLETED, PAID

ASSIGNED = "DRIVER_ASSIGNED"


def statement_inputs(events: DataFrame) -> DataFrame:
    """Replace ``payload`` by the driver of assignments, the distance of completions and the amount of payments."""
    kind, payload = F.col("event_type"), F.col("payload")
    return (events.withColumn("driver_id", F.when(kind == ASSIGNED, payload_text(payload, "driver_id")))
            .withColumn("trip_distance", F.when(kind == COMPLETED, payload_number(payload, "trip_distance")))
            .withColumn("paid_amount", F.when(kind == PAID, payload_number(payload, "total_amount")))
            .drop("payload"))


def driver_statements(events: DataFrame) -> DataFrame:
    """One row per driver and month with a completed trip or a payment.

    ``events`` hold each event once, with the columns of :func:`statement_inputs` and
    the event time. A trip belongs to the driver of its latest assignment that names one;
    of equal times, to the largest id. Events without a trip, or whose trip has no driver,
    go to a NULL driver. Each event counts in its own month. Charges are positive
    amounts and refunds negative ones, summed on exact cents.

    Trips are first summed up per month. So a driver is looked up among a few
    rows, also where countless events lack a trip id.
    """
    kind, amount = F.col("event_type"), F.col("paid_amount").cast(CENTS)
    named = F.when(F.col("driver_id").isNotNull(), F.struct("timestamp", "driver_id"))
    monthly = events.where(kind.isin(ASSIGNED, COMPLETED, PAID)).groupBy(
        "trip_id", F.trunc(F.to_date("timestamp"), "month").alias("month")).agg(
        F.max(named).alias("latest"), F.count_if(kind != ASSIGNED).alias("entries"), F.count_if(kind == COMPLETED).alias("trips"),
        F.sum("trip_distance").alias("distance"),
        F.sum(F.when(amount > 0, amount)).alias("charged"), F.sum(F.when(amount < 0, amount)).alias("refunded"))
    driver = F.max("latest").over(Window.partitionBy("trip_id"))["driver_id"]

    def total(column: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast("double")

    return (monthly.withColumn("driver_id", F.when(F.col("trip_id").isNotNull(), driver)).where("entries > 0")
            .groupBy("driver_id", "month").agg(
                F.sum("trips").alias("trips"), total("distance").alias("distance"),
                total("charged").alias("charged_amount"), total("refunded").alias("refunded_amount")))


def check_statements(statements: DataFrame, headline: DataFrame) -> None:
    """Raise ValueError unless the statements add up to the trips and revenue of ``headline``."""
    found = statements.agg(
        F.coalesce(F.sum("trips"), F.lit(0)).alias("trips"),
        F.coalesce(exact_sum(F.col("charged_amount")) + exact_sum(F.col("refunded_amount")), F.lit(0)).alias("revenue")).first()
    known = headline.select("total_trips", F.col("total_revenue").cast(CENTS).alias("total_revenue")).first()
    if (found.trips, found.revenue) != (known.total_trips, known.total_revenue):
        raise ValueError(f"the statements hold {found.trips} trips and {found.revenue}, "
                         f"but the lake {known.total_trips} and {known.total_revenue}")
