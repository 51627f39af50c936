"""Applying a function of many texts to a DataFrame, in blocks of Arrow data.

Blocks are bounded by bytes, so long texts do not add up in a worker's
memory. Only the columns that are asked for leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from latelake.llm.words import blocks

#: Takes texts and returns the new columns, one value for each text.
Measure = Callable[[pa.Array], list[pa.Array]]


def measured(docs: DataFrame, key: str, text: str, measure: Measure, fields: str) -> DataFrame:
    """One row for each row of ``docs``: its key, then what ``measure`` finds in its text.

    ``fields`` names and types the new columns, as in ``"n long, ok boolean"``.
    Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), *T._parse_datatype_string(fields).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                yield pa.RecordBatch.from_arrays([block.column("key"), *measure(block.column("text"))], names=schema.names)

    return rows.mapInArrow(run, schema)


def kept(docs: DataFrame, text: str, test: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """The rows of ``docs``, all columns, whose text passes ``test`` (a boolean for each text).

    Python reads the texts and returns the booleans; the rows stay in the JVM.
    """

    @F.arrow_udf("boolean")
    def passes(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        return pa.concat_arrays([pa.array([], pa.bool_()), *(test(block.column("text")) for block in blocks(batch, "text"))])

    return docs.where(passes(F.col(text).cast("string")))


def strings(texts: pa.Array) -> list[str]:
    """The texts as Python strings; null is empty."""
    return pc.fill_null(texts, "").to_pylist()
