"""File-level access: listings through Spark, and folder moves through Hadoop.

Listings use the ``binaryFile`` source with only ``path`` and ``length``
selected, so file contents are never read; partition folders still appear as
columns and partition filters still prune them.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_data_files(spark: SparkSession, root: str, pattern: str = "*.parquet") -> DataFrame:
    """One row per data file under ``root``: ``path``, ``length`` and any
    partition columns.  Hidden entries (``_SUCCESS``, ``_spark_metadata``,
    ``.crc`` checksums) are skipped by Spark's listing and by the pattern."""
    listing = (spark.read.format("binaryFile")
               .option("pathGlobFilter", pattern)
               .load(root))
    keep = [c for c in listing.columns if c not in ("content", "modificationTime")]
    return listing.select(*keep)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, in order."""
    fs, hpattern = _hadoop_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(hpattern) or [])


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file or folder; fails if the target exists or the move fails."""
    fs, hsrc = _hadoop_path(spark, src)
    _, hdst = _hadoop_path(spark, dst)
    if fs.exists(hdst):
        raise FileExistsError(dst)
    parent = hdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(hsrc, hdst):
        raise OSError(f"could not move {src} to {dst}")


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hpath = _hadoop_path(spark, path)
    fs.mkdirs(hpath)


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created itself in this run."""
    fs, hpath = _hadoop_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text, replacing the file if it exists."""
    fs, hpath = _hadoop_path(spark, path)
    stream = fs.create(hpath, True)
    stream.writeUTF(text)
    stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """A text written by :func:`write_text`."""
    fs, hpath = _hadoop_path(spark, path)
    stream = fs.open(hpath)
    text = stream.readUTF()
    stream.close()
    return text


def write_lines(spark: SparkSession, path: str, lines: list[str]) -> None:
    """Write any number of lines, replacing the file if it exists."""
    fs, hpath = _hadoop_path(spark, path)
    stream = fs.create(hpath, True)
    stream.write("\n".join(lines).encode())
    stream.close()


def read_lines(spark: SparkSession, path: str) -> list[str]:
    """Lines written by :func:`write_lines`."""
    fs, hpath = _hadoop_path(spark, path)
    stream = fs.open(hpath)
    text = bytes(stream.readAllBytes()).decode()
    stream.close()
    return text.split("\n") if text else []


def plain_path(uri: str) -> str:
    """The path to read a file by that Spark names as ``uri``: without URL escapes, and not taken for a pattern."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", unquote(uri))


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    fs, hpath = _hadoop_path(spark, path)
    fs.setTimes(hpath, millis, -1)


def file_name(path_col: str = "path"):
    """Base name of a path column."""
    return F.regexp_extract(F.col(path_col), r"([^/]+)$", 1)
