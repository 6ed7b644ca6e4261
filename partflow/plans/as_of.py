"""Segment records with the profile that was known when each arrived.

Records and profiles of a user are put in one order of arrival, and the best profile so far is carried along.
Days of arrival are handled on their own, each starting with the best profile of the days before, so
a user id that stands in a large part of all records is still shared by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partflow.sources.json import parse_profile_lines, parse_segment_lines
from partflow.tables import read_table


def profiles_as_of(records: DataFrame, profiles: DataFrame) -> DataFrame:
    """``line_id, profile_line_id, attributes`` for every row of ``records`` (``line_id, user_id, arrived_at``).

    ``profiles`` are parsed profile lines with ``id, created, arrived_at, path, line_no, line_id, attributes``.  Of the profiles
    with the record's user that had arrived by then, the one with the greatest ``created`` counts (NULL lowest), then
    the last by ``arrived_at, path, line_no, line_id``.  Without any, both columns are NULL."""
    version = F.struct("created", "arrived_at", "path", "line_no", "line_id", "attributes")
    known = profiles.where("id IS NOT NULL").select("id", "arrived_at", version.alias("version"), F.lit(None).cast("bigint").alias("record"))
    asking = records.select(F.col("user_id").alias("id"), "arrived_at", F.lit(None).cast(known.schema["version"].dataType).alias("version"),
                            F.col("line_id").alias("record"))
    events = known.unionByName(asking).withColumn("day", F.to_date("arrived_at"))
    earlier = Window.partitionBy("id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (events.groupBy("id", "day").agg(F.max("version").alias("best"))
            .select(F.col("id").alias("of"), F.col("day").alias("on"), F.max("best").over(earlier).alias("before")).where("before IS NOT NULL"))
    so_far = Window.partitionBy("id", "day").orderBy("arrived_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    current = events.withColumn("now", F.max("version").over(so_far)).where("record IS NOT NULL")
    return (current.join(days, (F.col("id") == F.col("of")) & (F.col("day") == F.col("on")), "left")
            .withColumn("profile", F.greatest("now", "before"))
            .select(F.col("record").alias("line_id"), F.col("profile.line_id").alias("profile_line_id"), "profile.attributes"))


def profile_as_of_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile that was current for each segment record when it arrived."""
    records = parse_segment_lines(read_table(spark, tables_dir, "segment_lines", "line_id", "line", "arrived_at"))
    profiles = parse_profile_lines(read_table(spark, tables_dir, "profile_lines"))
    return profiles_as_of(records.where("is_object AND user_id IS NOT NULL"), profiles.where("is_object"))
