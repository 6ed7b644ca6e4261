"""Text sources: plain line files and folder trees of line files."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from partflow.functions.paths import decode_file_uri, folder_of_path


#: Only a line feed ends a line; a carriage return belongs to the text.
LINE_END = "\n"


def _line_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", "true").option("lineSep", LINE_END)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``value``), empty lines and an unterminated
    last line included.  Files below ``path`` are read however deep."""
    return _line_reader(spark).text(path)


def read_folder_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file below ``root``, tagged with the name of the
    file's immediate parent folder exactly as on disk.

    Columns ``folder string, line string``.  Files are found recursively and
    partition discovery is off, so folder names are never reinterpreted
    (``type=007`` and ``type=7`` stay apart, names with ``,``, ``+``, blanks or
    non-ASCII characters work).  Hidden and marker files (``_SUCCESS``,
    ``.crc``) are skipped.  The tag comes from each row's file metadata, so the
    scan stays a plain, splittable text scan.
    """
    scan = _line_reader(spark).text(root)
    return scan.select(
        folder_of_path(decode_file_uri(F.col("_metadata.file_path"))).alias("folder"),
        F.col("value").alias("line"))


def read_file_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines per file below ``root``: ``path`` (on-disk spelling), ``folder``
    (its immediate parent) and ``n``.

    Lines are counted per file inside each task first, so path decoding and
    folder extraction run once per file rather than once per line."""
    scan = _line_reader(spark).text(root)
    per_file = scan.groupBy(F.col("_metadata.file_path").alias("_uri")).agg(
        F.count(F.lit(1)).alias("n"))
    path = decode_file_uri(F.col("_uri"))
    return per_file.select(path.alias("path"), folder_of_path(path).alias("folder"), "n")
