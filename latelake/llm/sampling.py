"""Bounded samples of labelled texts, for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sampled_texts(texts: DataFrame, label: str, most: int, text: str = "text",
                  labels: DataFrame | None = None, key: str = "doc_id") -> DataFrame:
    """Up to ``most`` distinct texts of each label, the same ones on every run.

    The label is a column of ``texts``, or of ``labels``, which then shares
    ``key`` with it. The texts drawn are those with the smallest hashes, and
    only hashes are shuffled to find them. Null labels and texts are left out,
    and so are further copies of a text. Returns label and text.
    """
    place = (F.xxhash64(text) / F.lit(2.0 ** 64) + 0.5).alias("place")
    if labels is None:
        rows = texts.where(F.col(text).isNotNull()).select(F.col(label).alias("label"), place)
    else:
        rows = (texts.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), place)
                .join(labels.select(F.col(key).alias("key"), F.col(label).alias("label")), "key"))
    distinct = rows.where("label IS NOT NULL").select("label", "place").distinct()
    counts = distinct.groupBy("label").agg(F.count(F.lit(1)).alias("texts"))
    # Twice the wanted share, and some, so that chance leaves enough.
    near = distinct.join(F.broadcast(counts), "label").where(F.col("place") <= (2.0 * most + 50) / F.col("texts")).select("label", "place")
    order = Window.partitionBy("label").orderBy("place")
    drawn = near.withColumn("n", F.row_number().over(order)).where(F.col("n") <= most).select("label", "place")
    # At most ``most`` rows of two numbers for each label.
    found = texts.select(F.col(text).alias("text"), place).join(F.broadcast(drawn), "place")
    return found.groupBy("label", "place").agg(F.first("text").alias("text")).select("label", "text")
