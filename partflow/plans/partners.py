"""How well the data partners deliver: complete, on time and readable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partflow.functions.paths import dt_of_path
from partflow.sources.json import parse_profile_lines, parse_segment_lines
from partflow.tables import read_table


def delivered_files(parsed: DataFrame, feed: str) -> DataFrame:
    """One row per file of a feed's parsed lines (``path, arrived_at, blank, is_object``): ``feed, path, lines, malformed, is_late``.

    A file is late if one of its lines arrived two days after the file's data day or later."""
    due = (F.date_add(dt_of_path("path"), 2)).cast("timestamp")
    return (parsed.groupBy("path").agg(F.count("*").alias("lines"), F.count_if(~F.col("is_object") & ~F.col("blank")).alias("malformed"),
                                       F.max("arrived_at").alias("arrived_at"))
            .select(F.lit(feed).alias("feed"), "path", "lines", "malformed", F.coalesce(F.col("arrived_at") >= due, F.lit(False)).alias("is_late")))


def delivery_report(files: DataFrame, notices: DataFrame) -> DataFrame:
    """Per partner, NULL for files without one: ``files, missing, late, lines, malformed``.

    ``files`` comes from :func:`delivered_files`.  ``notices`` (``notice_id, partner_id, feed, path, sent_at``) announces files; the
    last notice of a file names its partner, and an announced file without a line is missing."""
    announced = notices.groupBy("feed", "path").agg(F.max_by("partner_id", F.struct("sent_at", "notice_id")).alias("partner_id"))
    return (files.join(announced, ["feed", "path"], "full").groupBy("partner_id")
            .agg(F.count("*").alias("files"), F.count_if(F.col("lines").isNull()).alias("missing"), F.count_if("is_late").alias("late"),
                 F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"), F.coalesce(F.sum("malformed"), F.lit(0)).alias("malformed")))


def partner_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of both feeds per data partner: how many are missing, late or hold malformed lines."""
    segments = parse_segment_lines(read_table(spark, tables_dir, "segment_lines", "path", "line", "arrived_at"))
    profiles = parse_profile_lines(read_table(spark, tables_dir, "profile_lines", "path", "line", "arrived_at"))
    files = delivered_files(segments, "segment").unionByName(delivered_files(profiles, "profile"))
    return delivery_report(files, read_table(spark, tables_dir, "partner_files", "notice_id", "partner_id", "feed", "path", "sent_at"))
