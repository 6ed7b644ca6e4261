"""Segment memberships over a user's days, and the segments that reach most users together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partflow.plans.segments import memberships, segment_objects
from partflow.session import new_run_dir
from partflow.tables import read_table

#: Feed lines whose users one task sorts.
LINES_PER_TASK = 50_000


def membership_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every uninterrupted run of a user's data days in a segment: ``customer_id, user_id, segment, first_dt, last_dt,
    n_days, ended_dt``.

    A user's days are numbered; a segment's spell goes on as long as the numbers do.  ``ended_dt`` is the user's next
    day, on which the segment was missing, or NULL.  Days without any record of the user don't interrupt a spell."""
    objects = segment_objects(spark, tables_dir).where("customer_id IS NOT NULL AND user_id IS NOT NULL AND dt IS NOT NULL")
    held = F.filter(F.coalesce("segments", F.array().cast("array<string>")), lambda s: s.isNotNull())
    # tasks sort a user's days with each of their segments, so their number grows with the feed
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                read_table(spark, tables_dir, "segment_lines").count() // LINES_PER_TASK)
    objects = objects.repartition(tasks, "customer_id", "user_id")
    by_user = Window.partitionBy("customer_id", "user_id").orderBy("dt")
    days = (objects.groupBy("customer_id", "user_id", "dt").agg(F.array_distinct(F.flatten(F.collect_list(held))).alias("held"))
            .withColumn("day", F.row_number().over(by_user)).withColumn("next_dt", F.lead("dt").over(by_user)))
    each = days.select("customer_id", "user_id", "dt", "day", "next_dt", F.explode("held").alias("segment"))
    nth = F.row_number().over(Window.partitionBy("customer_id", "user_id", "segment").orderBy("day"))
    return (each.withColumn("spell", F.col("day") - nth).groupBy("customer_id", "user_id", "segment", "spell")
            .agg(F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"), F.count("*").alias("n_days"),
                 F.max_by("next_dt", "dt").alias("ended_dt")).drop("spell"))


def audience_plan(members: DataFrame, work_dir: str, k: int = 10) -> DataFrame:
    """Greedy choice of up to ``k`` segments per customer that reach the most users: ``customer_id, rank, segment, added, reached``.

    ``members`` has one row per ``customer_id, segment, user_id``.  Each step takes the segment that adds the most users, the first in
    byte order among equals, and goes on with the users who aren't reached yet, kept in ``work_dir``."""
    spark, chosen = members.sparkSession, []
    members.select("customer_id", "segment", "user_id").write.parquet(f"{work_dir}/open-0")
    for rank in range(1, k + 1):
        left = spark.read.parquet(f"{work_dir}/open-{rank - 1}")
        sizes = left.groupBy("customer_id", "segment").agg(F.count("*").alias("added"))
        # the least segment among those with the greatest count
        best = sizes.groupBy("customer_id").agg(F.min(F.struct((-F.col("added")).alias("order"), "segment")).alias("best"))
        best.select("customer_id", F.lit(rank).alias("rank"), "best.segment", (-F.col("best.order")).alias("added")).write.parquet(f"{work_dir}/choice-{rank}")
        choice = spark.read.parquet(f"{work_dir}/choice-{rank}")
        if choice.isEmpty():
            break
        chosen.append(choice)
        if rank < k:
            reached = left.join(choice.select("customer_id", "segment"), ["customer_id", "segment"], "left_semi").select("customer_id", "user_id")
            left.join(reached, ["customer_id", "user_id"], "left_anti").write.parquet(f"{work_dir}/open-{rank}")
    if not chosen:
        return spark.createDataFrame([], "customer_id string, rank int, segment string, added bigint, reached bigint")
    plan = chosen[0]
    for choice in chosen[1:]:
        plan = plan.unionByName(choice)
    so_far = Window.partitionBy("customer_id").orderBy("rank")
    return plan.withColumn("reached", F.sum("added").over(so_far))


def segment_audience_plan(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The few segments of each customer that together reach the most users."""
    members = memberships(segment_objects(spark, tables_dir)).select("customer_id", "segment", "user_id").distinct()
    return audience_plan(members, new_run_dir(spark, "audience-plan"), k)
