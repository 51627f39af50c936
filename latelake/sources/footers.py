"""Parquet footers as a table: one row per column chunk.

The file listing is a Spark DataFrame; each executor opens its files and
reads only the footer (the tail of the file), never the data pages.
"""

from __future__ import annotations

import sys
from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from latelake.sources.files import list_data_files

# Ship this module's functions to the Python workers by value, so executors
# need pyarrow but not this package on their path.
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOOTER_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("row_group", T.LongType()),
    T.StructField("column", T.StringType()),
    T.StructField("num_rows", T.LongType()),
    T.StructField("compressed_bytes", T.LongType()),
])


def _open(path: str):
    from pyarrow import fs as pafs

    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return pafs.LocalFileSystem().open_input_file(local)
    filesystem, inner = pafs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


def _footer_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import pyarrow.parquet as pq

    for batch in batches:
        files, groups, columns, rows, sizes = [], [], [], [], []
        for path in batch.column("path").to_pylist():
            with _open(path) as handle:
                meta = pq.ParquetFile(handle).metadata
            for g in range(meta.num_row_groups):
                group = meta.row_group(g)
                for c in range(group.num_columns):
                    chunk = group.column(c)
                    files.append(path)
                    groups.append(g)
                    columns.append(chunk.path_in_schema)
                    rows.append(group.num_rows)
                    sizes.append(chunk.total_compressed_size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(files, pa.string()), pa.array(groups, pa.int64()),
             pa.array(columns, pa.string()), pa.array(rows, pa.int64()),
             pa.array(sizes, pa.int64())],
            names=[f.name for f in FOOTER_SCHEMA.fields])


def parquet_footers(spark: SparkSession, root: str) -> DataFrame:
    """(file, row_group, column, num_rows, compressed_bytes) for every column
    chunk of every Parquet data file under ``root``."""
    paths = list_data_files(spark, root).select("path")
    return paths.mapInArrow(_footer_rows, FOOTER_SCHEMA)


def column_ranges(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """(file, column, least, most) for each data file under ``root`` and each of the integer or date ``columns``.

    The bounds come from the footers; dates are days since 1970. They are NULL for a
    file that has only NULLs there. A row group that states no bounds, although it has values,
    is an error.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import datetime as dt

        import pyarrow.parquet as pq

        def number(value) -> int:
            return (value - dt.date(1970, 1, 1)).days if isinstance(value, dt.date) else value

        for batch in batches:
            rows = []
            for path in batch.column("path").to_pylist():
                with _open(path) as handle:
                    meta = pq.ParquetFile(handle).metadata
                found = {name: [] for name in columns}
                for g in range(meta.num_row_groups):
                    for c in range(meta.num_columns):
                        chunk = meta.row_group(g).column(c)
                        if chunk.path_in_schema in found:
                            stated = chunk.statistics
                            if stated is not None and stated.has_min_max:
                                found[chunk.path_in_schema] += [number(stated.min), number(stated.max)]
                            elif stated is None or stated.null_count != chunk.num_values:
                                raise ValueError(f"{path} states no bounds of {chunk.path_in_schema}")
                rows += [(path, name, min(bounds, default=None), max(bounds, default=None)) for name, bounds in found.items()]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows), (pa.string(), pa.string(), pa.int64(), pa.int64()))],
                    names=["file", "column", "least", "most"])

    return list_data_files(spark, root).select("path").mapInArrow(run, "file string, column string, least long, most long")
