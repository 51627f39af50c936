"""Working tables of one run, in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from latelake.session import work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table below ``spark.checkpoint.dir`` and read it back.

    What follows starts from the table, so a lost executor costs only the
    tasks that it ran, and a result that is used twice is made once.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
