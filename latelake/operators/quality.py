"""Self-checks of the lake: lateness profile, reconciliation and layout audits.

Every check returns its verdict as rows; a failed check is a row with
``passed`` false, not an exception.  Only aggregates reach the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latelake.functions import hour_boundaries_crossed
from latelake.operators.reports import share_of_total
from latelake.sources.files import list_data_files

# Lateness bucket labels, in report order.
INSTANT = "0. Instant (< 1 hr)"
LATE = "1. Late (1-6 hrs)"
VERY_LATE = "2. Very Late (12-48 hrs)"
UNEXPECTED = "3. Unexpected Delay"

SMALL_FILE_BYTES = 1_048_576
REVENUE_TOLERANCE = 0.01


def delay_bucket(event_time: Column, ingest_time: Column) -> Column:
    """Lateness bucket from the clock-hour boundaries crossed between event and
    ingest time: 0 instant, 1-6 late, 12-48 very late, anything else (7-11,
    negative, over 48 or NULL) unexpected."""
    h = hour_boundaries_crossed(event_time, ingest_time)
    return (F.when(h == 0, INSTANT)
            .when(h.between(1, 6), LATE)
            .when(h.between(12, 48), VERY_LATE)
            .otherwise(UNEXPECTED))


def lateness_histogram(events: DataFrame, event_time: str = "timestamp",
                       ingest_time: str = "ingest_timestamp") -> DataFrame:
    """(delay_bucket, event_count, percentage) over one row per event, in
    bucket order; percentages are rounded half up to two places."""
    grouped = (events.select(delay_bucket(F.col(event_time), F.col(ingest_time)).alias("delay_bucket"))
               .groupBy("delay_bucket").agg(F.count(F.lit(1)).cast("long").alias("event_count")))
    return share_of_total(grouped, "event_count").orderBy("delay_bucket")


def one_row(*parts: DataFrame) -> DataFrame:
    """Combine one-row results that share no columns into one row, without a
    cross join: stack them with NULLs for the others, then take each column's
    only value."""
    columns = [c for p in parts for c in p.columns]
    stacked = None
    for p in parts:
        padded = p.select(*[F.col(c) if c in p.columns else F.lit(None).cast(_type_of(parts, c)).alias(c)
                            for c in columns])
        stacked = padded if stacked is None else stacked.unionByName(padded)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def _type_of(parts, column):
    for p in parts:
        if column in p.columns:
            return p.schema[column].dataType
    raise KeyError(column)


def reconcile(expected: DataFrame, actual: DataFrame, tolerance: float = REVENUE_TOLERANCE) -> DataFrame:
    """Drift between source control totals and lake totals.

    ``expected`` has (expected_trips, expected_revenue) and ``actual`` has
    (actual_trips, actual_revenue), one row each.  Drift is expected minus
    actual, NULL totals count as 0, and the check passes when trip drift is 0
    and absolute revenue drift is strictly below ``tolerance``.  Revenue drift
    is computed on exact cents.
    """
    both = one_row(expected, actual)
    et = F.coalesce(F.col("expected_trips"), F.lit(0)).cast("long")
    at = F.coalesce(F.col("actual_trips"), F.lit(0)).cast("long")
    er = F.coalesce(F.col("expected_revenue"), F.lit(0.0)).cast("decimal(20,2)")
    ar = F.coalesce(F.col("actual_revenue"), F.lit(0.0)).cast("decimal(20,2)")
    drift = (er - ar)
    return both.select(
        et.alias("expected_trips"), er.cast("double").alias("expected_revenue"),
        at.alias("actual_trips"), ar.cast("double").alias("actual_revenue"),
        (et - at).alias("trip_drift"), drift.cast("double").alias("revenue_drift"),
        ((et - at == 0) & (F.abs(drift) < F.lit(tolerance))).alias("passed"))


def partition_consistency(table: DataFrame, partition: str = "event_date",
                          ts: str = "timestamp") -> DataFrame:
    """(mismatched_rows, null_rows, passed): rows whose folder date differs
    from their event time's date; rows with either side NULL are counted
    apart and are not mismatches."""
    folder, own = F.col(partition), F.to_date(F.col(ts))
    return (table.agg(
                F.count_if(folder.isNotNull() & own.isNotNull() & (folder != own)).cast("long").alias("mismatched_rows"),
                F.count_if(folder.isNull() | own.isNull()).cast("long").alias("null_rows"))
            .withColumn("passed", F.col("mismatched_rows") == 0))


def small_files(spark: SparkSession, root: str, small_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """(total_files, avg_size_mb, files_under_1mb, status) over the Parquet
    data files of ``root``: status PASS when there is a file and at most half
    are small, else WARN.  Sizes come from the listing, not from the data."""
    files = list_data_files(spark, root)
    summary = files.agg(
        F.count(F.lit(1)).cast("long").alias("total_files"),
        F.sum("length").alias("_bytes"),
        F.count_if(F.col("length") < small_bytes).cast("long").alias("files_under_1mb"))
    mean_mb = F.round(F.col("_bytes").cast("decimal(38,0)")
                      / (F.col("total_files").cast("decimal(38,0)") * F.lit(1_048_576)), 3)
    passed = (F.col("total_files") > 0) & (F.col("files_under_1mb") * 2 <= F.col("total_files"))
    return summary.select(
        "total_files",
        F.when(F.col("total_files") > 0, mean_mb.cast("double")).alias("avg_size_mb"),
        "files_under_1mb",
        F.when(passed, "PASS").otherwise("WARN").alias("status"))


def files_read_for_date(spark: SparkSession, root: str, day: str,
                        partition: str = "event_date") -> DataFrame:
    """One row, ``files_scanned``: the distinct data files a query on
    ``partition = day`` reads.  The filter is a partition filter, so only
    that folder is listed and scanned."""
    rows = spark.read.parquet(root).where(F.col(partition) == F.to_date(F.lit(day)))
    return rows.agg(F.count_distinct(F.col("_metadata.file_path")).cast("long").alias("files_scanned"))


def pruning(spark: SparkSession, root: str, day: str, partition: str = "event_date") -> DataFrame:
    """(files_scanned, files_total, files_skipped, passed): passes when a
    one-date query reads fewer data files than the table has."""
    scanned = files_read_for_date(spark, root, day, partition)
    total = list_data_files(spark, root).agg(F.count(F.lit(1)).cast("long").alias("files_total"))
    both = one_row(scanned, total)
    return both.select(
        "files_scanned", "files_total",
        (F.col("files_total") - F.col("files_scanned")).alias("files_skipped"),
        (F.col("files_scanned") < F.col("files_total")).alias("passed"))


def layout_audit(spark: SparkSession, root: str, day: str, partition: str = "event_date") -> DataFrame:
    """Three verdict rows (check, value, passed): partition consistency,
    small files and pruning for ``day``."""
    consistency = partition_consistency(spark.read.parquet(root), partition).select(
        F.lit("partition_consistency").alias("check"),
        F.col("mismatched_rows").alias("value"), "passed")
    sizes = small_files(spark, root).select(
        F.lit("small_files").alias("check"),
        F.col("files_under_1mb").alias("value"),
        (F.col("status") == "PASS").alias("passed"))
    pruned = pruning(spark, root, day, partition).select(
        F.lit("pruning").alias("check"),
        F.col("files_scanned").alias("value"), "passed")
    return consistency.unionByName(sizes).unionByName(pruned)
