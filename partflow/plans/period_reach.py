"""Reach of segments over any span of days, from stored daily summaries.

A summary is a theta sketch: a bounded sample of a day's distinct users, chosen by hash, so sketches of several
days or segments can be merged and intersected afterwards.  Summaries are kept by day.  A file that
arrives late adds its own summaries to its day's folder; as users that are already
counted change nothing, it doesn't matter if a file is added twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partflow.session import new_run_dir
from partflow.sources.json import parse_segment_lines
from partflow.tables import read_table

#: A sketch holds up to 2**13 users, which gives a standard error of about 1.1 %.
SKETCH_BITS = 13
SUMMARIES = "customer_id string, segment string, sketch binary, dt date"

Question = tuple[dt.date | str, dt.date | str, str, str]
QUESTIONS: Sequence[Question] = (("2026-03-01", "2026-03-07", "100", "200"), ("2026-03-05", "2026-03-20", "200", "300"),
                                 ("2026-03-01", "2026-03-30", "100", "600000"))


def add_daily_summaries(lines: DataFrame, table_dir: str) -> None:
    """Add the users in ``lines`` (``path, line``) to the daily summaries in ``table_dir``, touching only the lines' days."""
    members = (parse_segment_lines(lines).where("is_object AND customer_id IS NOT NULL AND user_id IS NOT NULL AND dt IS NOT NULL")
               .select("dt", "customer_id", "user_id", F.explode(F.array_distinct("segments")).alias("segment")).where("segment IS NOT NULL"))
    (members.groupBy("dt", "customer_id", "segment").agg(F.theta_sketch_agg("user_id", SKETCH_BITS).alias("sketch"))
     .repartition("dt", F.pmod(F.xxhash64("customer_id"), F.lit(16)))
     .write.mode("append").partitionBy("dt").parquet(table_dir))


def period_reach(spark: SparkSession, table_dir: str, questions: Sequence[Question] = QUESTIONS) -> DataFrame:
    """Answer ``questions`` (first day, last day, segment a, segment b) from the daily summaries alone.

    One row per customer with a user in either segment within the days: ``customer_id, first_dt, last_dt, segment_a, segment_b`` and
    estimates of the distinct users in a, in b, in at least one, and in both, ``users_a, users_b, users_any, users_both``."""
    asked = spark.createDataFrame([(str(a), str(b), x, y) for a, b, x, y in dict.fromkeys(map(tuple, questions))],
                                  "first string, last string, segment_a string, segment_b string")
    asked = asked.select(F.to_date("first").alias("first_dt"), F.to_date("last").alias("last_dt"), "segment_a", "segment_b")
    keys = ["first_dt", "last_dt", "segment_a", "segment_b"]
    sides = asked.select(*keys, F.explode(F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"segment_{s}").alias("wanted")) for s in "ab"])).alias("s"))
    # the literal conditions let the scan skip other days and segments
    wanted = sorted({s for q in questions for s in q[2:]})
    summaries = spark.read.schema(SUMMARIES).parquet(table_dir).where(
        F.col("segment").isin(wanted) & F.col("dt").between(*[F.lit(str(f(q[i] for q in questions))).cast("date") for i, f in ((0, min), (1, max))]))
    merged = (summaries.join(F.broadcast(sides.select(*keys, "s.*")), (F.col("segment") == F.col("wanted")) & F.col("dt").between(F.col("first_dt"), F.col("last_dt")))
              .groupBy("customer_id", *keys, "side").agg(F.theta_union_agg("sketch", SKETCH_BITS).alias("sketch"))
              .groupBy("customer_id", *keys).agg(*[F.max(F.when(F.col("side") == s, F.col("sketch"))).alias(s) for s in "ab"]))
    both = F.col("a").isNotNull() & F.col("b").isNotNull()

    def users(sketch: F.Column) -> F.Column:
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")

    return merged.select("customer_id", *keys, users(F.col("a")).alias("users_a"), users(F.col("b")).alias("users_b"),
                         F.when(both, users(F.theta_union("a", "b", SKETCH_BITS))).otherwise(users(F.coalesce("a", "b"))).alias("users_any"),
                         F.when(both, users(F.theta_intersection("a", "b"))).otherwise(0).cast("bigint").alias("users_both"))


def segment_reach_any_period(spark: SparkSession, tables_dir: str, questions: Sequence[Question] = QUESTIONS) -> DataFrame:
    """Summarise the segment feed by day and answer the questions from the summaries."""
    table_dir = f"{new_run_dir(spark, 'daily-reach')}/summaries"
    add_daily_summaries(read_table(spark, tables_dir, "segment_lines", "path", "line"), table_dir)
    return period_reach(spark, table_dir, questions)
