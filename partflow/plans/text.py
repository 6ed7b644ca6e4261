"""Line statistics over prose: how many lines contain given terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partflow.operators.basic import count_matching
from partflow.sources.text import read_text_lines
from partflow.tables import read_table

#: terms counted by default; each is a literal substring
DEFAULT_TERMS = ["a", "b", "the", "data", ".*"]


def text_lines(text: Column) -> Column:
    """Lines of a text: the pieces between LF characters, without the empty
    piece after a final LF; an empty text has no lines."""
    pieces = F.split(text, "\n", -1)
    return (F.when(text == "", F.array().cast("array<string>"))
            .when(text.endswith("\n"), F.slice(pieces, 1, F.size(pieces) - 1))
            .otherwise(pieces))


def line_match_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row: all lines, lines containing ``a`` and lines containing ``b``
    (case-sensitive, once per line), from one aggregate."""
    text = F.col(column)
    return lines.agg(F.count(F.lit(1)).alias("lines"),
                     F.count_if(text.contains("a")).alias("lines_a"),
                     F.count_if(text.contains("b")).alias("lines_b"))


def run_line_match_report(spark: SparkSession, path: str) -> DataFrame:
    """Line counts of the text files below ``path``, empty lines and an
    unterminated last line included."""
    return line_match_counts(read_text_lines(spark, path))


def term_line_counts(spark: SparkSession, tables_dir: str,
                     terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """For each distinct term, the lines of all documents containing it, in
    one pass over the text."""
    docs = read_table(spark, tables_dir, "documents", "text")
    lines = docs.select(F.explode(text_lines(F.col("text"))).alias("line"))
    return count_matching(lines, "line", terms)
