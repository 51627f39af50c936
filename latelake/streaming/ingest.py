"""Continuous Bronze landing: each delivery file lands exactly once."""

from __future__ import annotations

from pyspark.sql import SparkSession

from latelake.plans.bronze import bronze_from_deliveries
from latelake.streaming.source import delivery_stream


def run_bronze_ingest(spark: SparkSession, incoming: str, bronze_root: str, checkpoint: str,
                      source_format: str = "parquet", files_per_batch: int | None = None) -> None:
    """Land every delivery that has arrived in ``incoming`` into Bronze,
    partitioned by ingest date, then stop.

    The Parquet file sink commits each micro-batch in its metadata log
    together with the checkpointed source offsets, so after a stop or crash
    a restart neither skips nor repeats a delivery.  Nothing is dropped for
    lateness.  Read the result with ``spark.read.parquet(bronze_root)``,
    which honours the sink's log.
    """
    bronze = bronze_from_deliveries(delivery_stream(spark, incoming, source_format, files_per_batch))
    query = (bronze.writeStream.format("parquet")
             .option("path", bronze_root)
             .option("checkpointLocation", checkpoint)
             .partitionBy("ingest_date")
             .outputMode("append")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
