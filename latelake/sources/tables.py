"""The three input tables of the lake, read from a folder of Parquet files."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a DataFrame (column pruning and
    filter pushdown reach the Parquet scan)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def ride_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event queue as delivered: one row per delivery, retries included."""
    return read_table(spark, tables_dir, "ride_events")


def trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw monthly trip records, one row per recorded trip."""
    return read_table(spark, tables_dir, "trip_records")


def taxi_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed zone lookup (LocationID, Borough, Zone, service_zone)."""
    return read_table(spark, tables_dir, "taxi_zones")
