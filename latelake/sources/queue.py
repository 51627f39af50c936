"""The event queue as JSON-lines files: reading it back and exporting to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latelake.functions import parse_event_time
from latelake.schemas import QUEUE_LINE

# Microsecond ISO text for event times written to the queue.
QUEUE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def read_event_queue(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every ``*.jsonl`` / ``*.json`` file below ``root``.

    The declared schema keeps ``payload`` as the JSON text of the nested
    object, malformed lines fail the job (``FAILFAST``), event time is parsed
    strictly, and ``source_file`` names the file each line came from.  Keep
    manifests and other JSON outside ``root``.
    """
    lines = (spark.read.schema(QUEUE_LINE)
             .option("mode", "FAILFAST")
             .option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.{json,jsonl}")
             .json(root))
    return lines.select(
        "event_id", "trip_id", "event_type",
        parse_event_time(F.col("timestamp")).alias("timestamp"),
        "payload",
        F.col("_metadata.file_name").alias("source_file"),
    )


def export_event_jsonl(events: DataFrame, root: str, max_rows: int = 50_000) -> None:
    """Write events as JSON lines, at most ``max_rows`` lines per file.

    ``payload`` text becomes a nested JSON object (``null`` when NULL),
    ``timestamp`` is written with six fraction digits, and NULL fields are
    written as ``null`` instead of being left out.  Each task writes its own
    files, so the export runs in parallel and no file exceeds the bound.
    """
    lines = events.select(
        "event_id", "trip_id", "event_type", "timestamp",
        F.parse_json(F.col("payload")).alias("payload"),
    )
    (lines.write.mode("overwrite")
     .option("maxRecordsPerFile", max_rows)
     .option("timestampNTZFormat", QUEUE_TIME_FORMAT)
     .option("ignoreNullFields", "false")
     .json(root))


def queue_file_counts(spark: SparkSession, root: str) -> DataFrame:
    """(file, rows): the line count of every queue file under ``root``."""
    text = (spark.read.format("text")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.{json,jsonl}")
            .load(root))
    return (text.groupBy(F.col("_metadata.file_name").alias("file"))
            .agg(F.count(F.lit(1)).alias("rows")))
