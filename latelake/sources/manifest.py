"""The control-total manifest: one JSON object written beside the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latelake.schemas import MANIFEST


def write_manifest(totals: DataFrame, path: str) -> None:
    """Replace the manifest at ``path`` with the one-row ``totals``."""
    (totals.select(F.col("total_trips").cast("long"), F.col("total_revenue").cast("double"))
     .coalesce(1).write.mode("overwrite").json(path))


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The manifest at ``path`` as one row; fails when it is missing or does
    not hold exactly one record."""
    stored = spark.read.schema(MANIFEST).option("mode", "FAILFAST").json(path)
    summary = stored.agg(
        F.count(F.lit(1)).alias("records"),
        F.max("total_trips").alias("total_trips"),
        F.max("total_revenue").alias("total_revenue"),
    )
    guard = F.when(F.col("records") != 1, F.raise_error(
        F.concat(F.lit(f"manifest at {path} must hold one record, found "),
                 F.col("records").cast("string"))))
    return summary.select(
        F.coalesce(guard.cast("long"), F.col("total_trips")).alias("total_trips"),
        F.col("total_revenue"),
    )
