"""Newest row per key, and keyed tables maintained by merging batches.

The newest row is found with ``max_by`` over an ordering struct.  That is an
aggregate, so every task reduces its own rows per key before the shuffle; a
key holding a third of all rows costs no more than any other key.  Because the
ordering is total and ``max`` is associative, merging a batch twice, or
batches in any order, yields the same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def newest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   payload: Sequence[str]) -> DataFrame:
    """One row per key: the ``payload`` columns of the row with the greatest
    ``order`` (compared left to right, NULL lowest).  ``order`` must make rows
    of one key distinct for the result to be deterministic."""
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ordering = F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order_cols)])
    winner = F.max_by(F.struct(*[F.col(p) for p in payload]), ordering)
    return (df.groupBy(*keys).agg(winner.alias("_w"))
              .select(*keys, *[F.col(f"_w.{p}").alias(p) for p in payload]))


def _file_system(spark: SparkSession, path: str):
    """Hadoop's path object and its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class Snapshots:
    """Whole copies of a small set of tables below ``root``, the newest of which counts.

    A copy is written under another name and moved into place when it is complete, so readers never see a part of
    it and a job that dies on the way changes nothing.  Of the copies that this object wrote, the last two are kept."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self._own: list[str] = []

    def newest(self) -> int:
        """Number of the newest copy; 0 before the first."""
        folder, fs = _file_system(self.spark, self.root)
        names = [x.getPath().getName() for x in fs.listStatus(folder)] if fs.exists(folder) else []
        return max([int(name.removeprefix("snapshot-")) for name in names if name.startswith("snapshot-")], default=0)

    def read(self, name: str) -> DataFrame | None:
        """One table of the newest copy, or None before the first."""
        number = self.newest()
        return self.spark.read.parquet(f"{self.root}/snapshot-{number}/{name}") if number else None

    def write(self, tables: dict[str, DataFrame]) -> None:
        """Write a new copy.  The tables may be computed from those of the newest one."""
        written = f"{self.root}/writing-{uuid.uuid4().hex}"
        for name, table in tables.items():
            table.write.parquet(f"{written}/{name}")
        path = f"{self.root}/snapshot-{self.newest() + 1}"
        source, fs = _file_system(self.spark, written)
        if not fs.rename(source, _file_system(self.spark, path)[0]):
            raise RuntimeError(f"could not move {written} to {path}")
        self._own.append(path)
        if len(self._own) > 2:
            fs.delete(_file_system(self.spark, self._own.pop(0))[0], True)


class KeyedTable:
    """A table with one row per key, the newest, into which batches are merged.

    Each merge writes the merged table anew.  Because the newest row per key is an associative, idempotent choice,
    merging a batch twice, or batches in any order, leaves the same table."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], order: Sequence[str], payload: Sequence[str]):
        self.snapshots = Snapshots(spark, root)
        self.keys, self.order = list(keys), list(order)
        self.columns = list(dict.fromkeys([*keys, *order, *payload]))

    def read(self) -> DataFrame | None:
        """The current table, or None before the first merge."""
        return self.snapshots.read("rows")

    def merge(self, batch: DataFrame) -> DataFrame:
        """Merge a batch (columns: keys, order, payload) and return the table."""
        rows, current = batch.select(*self.columns), self.read()
        if current is not None:
            rows = current.unionByName(rows)
        self.snapshots.write({"rows": newest_per_key(rows, self.keys, self.order, self.columns[len(self.keys):])})
        return self.read()
