"""Segments that many users hold together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partflow.plans.segments import memberships, segment_objects
from partflow.session import new_run_dir


def frequent_combinations(members: DataFrame, work_dir: str, min_share: float = 0.01, min_users: int = 20) -> DataFrame:
    """Every set of two or more segments that enough of a customer's users hold in full: ``customer_id, segments, users, share``.

    ``members`` has one row per ``customer_id, user_id, segment``.  A set needs ``min_users`` users and ``min_share`` of the customer's
    users.  Users with the same frequent segments are counted as one basket.  Sets grow by one segment at a time, in byte
    order: behind each frequent set stands what its baskets hold after its last segment, and baskets that
    agree in that are merged again.  Each length is a table in ``work_dir``."""
    spark = members.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work_dir}/{name}")

    def enough(counts: DataFrame) -> DataFrame:
        shared = counts.join(audiences, "customer_id").withColumn("share", F.col("users") / F.col("audience"))
        return shared.where((F.col("users") >= min_users) & (F.col("share") >= min_share)).drop("audience")

    audiences = kept(members.groupBy("customer_id").agg(F.count_distinct("user_id").alias("audience")), "audiences")
    single = enough(members.groupBy("customer_id", "segment").agg(F.count("*").alias("users"))).select("customer_id", "segment")
    baskets = (members.join(single, ["customer_id", "segment"], "left_semi").groupBy("customer_id", "user_id")
               .agg(F.sort_array(F.collect_list("segment")).alias("rest")).where(F.size("rest") > 1)
               .groupBy("customer_id", "rest").agg(F.count("*").alias("users")))
    open_sets = kept(baskets.select("customer_id", F.array().cast("array<string>").alias("segments"), "rest", "users"), "baskets-0")
    found, length = None, 0
    while not open_sets.isEmpty():
        length += 1
        longer = open_sets.select("customer_id", "segments", "rest", "users", F.posexplode("rest").alias("place", "segment"))
        longer = (longer.select("customer_id", F.array_append("segments", F.col("segment")).alias("segments"), "users",
                                F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"))
                  .groupBy("customer_id", "segments", "rest").agg(F.sum("users").alias("users")))
        longer = kept(longer, f"longer-{length}")
        frequent = kept(enough(longer.groupBy("customer_id", "segments").agg(F.sum("users").alias("users"))), f"sets-{length}")
        if length > 1:
            found = frequent if found is None else found.unionByName(frequent)
        open_sets = kept(longer.where(F.size("rest") > 0).join(frequent.select("customer_id", "segments"), ["customer_id", "segments"], "left_semi"),
                         f"baskets-{length}")
    if found is None:
        return spark.createDataFrame([], "customer_id string, segments array<string>, users bigint, share double")
    return found.select("customer_id", "segments", "users", "share")


def segment_combinations(spark: SparkSession, tables_dir: str, min_share: float = 0.01, min_users: int = 20) -> DataFrame:
    """The combinations of segments that many users of a customer hold together, over the whole feed."""
    members = memberships(segment_objects(spark, tables_dir)).select("customer_id", "user_id", "segment").distinct()
    return frequent_combinations(members, new_run_dir(spark, "combinations"), min_share, min_users)
