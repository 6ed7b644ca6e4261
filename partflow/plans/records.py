"""Keyed user records: per-key volume, latest state and per-key files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partflow.operators.latest import KeyedTable
from partflow.session import new_run_dir
from partflow.tables import read_table


def keyed_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per routing key (NULL and empty keys included): records, distinct users
    and distinct segment names.  One aggregate over the exploded lists; the
    first element of each list (or the lone row of an empty one) counts the
    record."""
    records = read_table(spark, tables_dir, "keyed_records", "key", "record")
    exploded = records.select("key", F.col("record.uid").alias("uid"),
                              F.posexplode_outer("record.sids").alias("pos", "sid"))
    return exploded.groupBy("key").agg(
        F.count_if(F.coalesce(F.col("pos") == 0, F.lit(True))).alias("records"),
        F.count_distinct("uid").alias("users"),
        F.count_distinct("sid").alias("sids"))


def record_table(spark: SparkSession, root: str) -> KeyedTable:
    """Latest segment names per (key, uid): greatest update time, then record id."""
    return KeyedTable(spark, root, ["key", "uid"], ["updated_at", "record_id"], ["sids"])


def record_updates(records: DataFrame) -> DataFrame:
    """Keyed records in the shape the record table merges."""
    return (records.where(F.col("key").isNotNull() & F.col("record").isNotNull()
                          & F.col("record.uid").isNotNull())
            .select("key", F.col("record.uid").alias("uid"), F.col("record.sids").alias("sids"),
                    "updated_at", "record_id"))


def keyed_record_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the keyed record feed into a fresh record table."""
    records = read_table(spark, tables_dir, "keyed_records")
    table = record_table(spark, new_run_dir(spark, "records"))
    return table.merge(record_updates(records)).select("key", "uid", "sids", "updated_at",
                                                        "record_id")
