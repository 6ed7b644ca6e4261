"""Filters, counts, grouping and distribution.

These are thin on purpose: each is one declarative DataFrame step that
Catalyst can push into scans and fuse with neighbours.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def filter_contains(df: DataFrame, column: Column | str, needle: str) -> DataFrame:
    """Rows whose text contains ``needle`` as a literal, case-sensitive substring."""
    return df.where(_col(column).contains(F.lit(needle)))


def filter_keys(df: DataFrame, column: Column | str, keys: Iterable[str]) -> DataFrame:
    """Rows whose key is in the allow-list; an empty list keeps nothing.

    ``isin`` on a scan column reaches the scan's pushed filters.
    """
    keys = list(keys)
    if not keys:
        return df.where(F.lit(False))
    return df.where(_col(column).isin(keys))


def filter_not_null(df: DataFrame, column: Column | str) -> DataFrame:
    """Rows whose column is present and not NULL."""
    return df.where(_col(column).isNotNull())


def count_matching(df: DataFrame, column: Column | str, terms: Sequence[str]) -> DataFrame:
    """For each distinct term, the number of rows containing it as a literal
    substring (rows, not occurrences).

    All terms are counted by one aggregate over one scan: each task keeps one
    counter per term and only those counters are shuffled.
    Columns ``term string, lines bigint``.
    """
    terms = list(dict.fromkeys(terms))
    if any(t == "" for t in terms):
        raise ValueError("search terms must be non-empty")
    text = _col(column)
    counts = df.agg(*[F.count_if(text.contains(F.lit(t))).alias(f"c{i}")
                      for i, t in enumerate(terms)]) if terms else None
    if counts is None:
        return df.sparkSession.createDataFrame([], "term string, lines bigint")
    pairs = F.array(*[F.struct(F.lit(t).alias("term"), F.col(f"c{i}").alias("lines"))
                      for i, t in enumerate(terms)])
    return counts.select(F.inline(pairs))


def count_by_key(df: DataFrame, key: Column | str, name: str = "n") -> DataFrame:
    """Rows per key, NULL key included (partial then final aggregation, so a
    hot key is reduced inside each task before the shuffle)."""
    key = _col(key)
    return df.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias(name))


def group_concat(df: DataFrame, key: Column | str, value: Column | str,
                 sep: str = ",") -> DataFrame:
    """Per key value, the non-NULL values joined by ``sep`` in ascending byte
    order (duplicates kept) and the number of rows ``n``.  A NULL key forms one
    group.  Each group's values end up in one string, so groups must stay of a
    size one row can hold."""
    key, value = _col(key), _col(value)
    return df.groupBy(key.alias("key")).agg(
        F.array_join(F.sort_array(F.collect_list(value)), sep).alias("ids"),
        F.count(F.lit(1)).alias("n"))


def preview(df: DataFrame, n: int = 20, order: Sequence[Column | str] = ()) -> DataFrame:
    """The first ``n`` rows; with ``order`` they are the first in that order
    (a top-n sort that keeps only ``n`` rows per task), otherwise any ``n``."""
    if order:
        df = df.orderBy(*[_col(o) for o in order])
    return df.limit(n)
