"""The zone lookup as a quoted CSV file with a header."""

from pyspark.sql import DataFrame, SparkSession

from latelake.schemas import ZONES


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed zones from a CSV with a header row.

    Quoted labels keep their blanks and case, ``N/A`` and ``Unknown`` stay
    text, an empty unquoted field is NULL and a quoted one empty text, and CRLF line ends leave no
    carriage return behind.  Malformed lines fail the job.
    """
    return (spark.read.schema(ZONES)
            .option("header", "true")
            .option("mode", "FAILFAST")
            .option("nullValue", "\0")
            .option("quote", '"')
            .csv(path))
