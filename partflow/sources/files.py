"""Listings of files written by earlier steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def has_subfolder(spark: SparkSession, root: str, files_count: bool = False) -> bool:
    """True when ``root`` exists and holds at least one folder (or, with
    ``files_count``, any visible file).  Stops at the first match, so it
    costs one listing call whatever the tree size."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return False
    entries = fs.listStatusIterator(path)
    while entries.hasNext():
        entry = entries.next()
        if entry.isDirectory():
            return True
        if files_count and not entry.getPath().getName().startswith((".", "_")):
            return True
    return False


def list_staged_files(spark: SparkSession, root: str, partition_columns: list[str]) -> DataFrame:
    """Files below a ``name=value`` partitioned folder, with byte lengths.

    Columns: the partition columns (always read as strings, so a value such
    as ``007`` is listed under its own spelling and escaped names come back
    unescaped), ``path`` and ``length``.  File contents are never read: the
    binary-file source only opens a file when its ``content`` is selected.
    """
    schema = T.StructType(
        [T.StructField("path", T.StringType(), False),
         T.StructField("modificationTime", T.TimestampType(), False),
         T.StructField("length", T.LongType(), False),
         T.StructField("content", T.BinaryType())]
        + [T.StructField(c, T.StringType()) for c in partition_columns])
    columns = [*partition_columns, "path", "length"]
    if not has_subfolder(spark, root):
        empty = ", ".join([f"`{c}` string" for c in partition_columns] + ["path string", "length bigint"])
        return spark.createDataFrame([], empty)
    listing = spark.read.format("binaryFile").schema(schema).load(root)
    return listing.select(*columns)
