"""Exact, repeatable sampling of ``n`` rows per stratum."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latelake.functions import hash60

# Hash prefix bits used to histogram each stratum (2^16 buckets).
_BUCKET_SHIFT = 44


def sample_per_stratum(df: DataFrame, stratum: str, key: str, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, size)`` rows of every stratum, without replacement.

    The sample is the ``n`` rows with the smallest ``hash60(key, seed)`` (ties
    by key), so it depends only on the data and the seed.  It is found
    without sorting a whole stratum in one task: a histogram of hash
    prefixes per stratum (a partial aggregate) locates the bucket where the
    ``n``-th row falls.  Buckets below it are taken whole and only the rows
    of that bucket are cut by rank.  The cut-offs, one row per stratum, are
    broadcast, so only rows of the sample and its last buckets are shuffled.
    """
    hashed = (df.withColumn("_h", hash60(F.col(key), seed))
              .withColumn("_b", F.shiftright(F.col("_h"), _BUCKET_SHIFT)))
    counts = hashed.groupBy(stratum, "_b").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(stratum).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = (counts.withColumn("_cum", F.sum("_n").over(upto))
                  .withColumn("_before", F.col("_cum") - F.col("_n")))
    cut = (cumulative.where(F.col("_before") < F.lit(n)).groupBy(F.col(stratum).alias("_stratum"))
           .agg(F.max("_b").alias("_last"), F.max("_before").alias("_before")))
    candidates = (hashed.join(F.broadcast(cut), F.col(stratum).eqNullSafe(F.col("_stratum")))
                  .where(F.col("_b") <= F.col("_last")))
    rank = Window.partitionBy(stratum, "_b").orderBy("_h", key)
    kept = (candidates.withColumn("_rank", F.row_number().over(rank))
            .where((F.col("_b") < F.col("_last")) | (F.col("_rank") <= F.lit(n) - F.col("_before"))))
    return kept.drop("_h", "_b", "_before", "_stratum", "_last", "_rank")
