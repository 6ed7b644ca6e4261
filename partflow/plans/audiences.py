"""Jobs that bring the segment feed together with profiles, id lists and accounts."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partflow.functions.lines import segment_line
from partflow.functions.paths import folder_of_path, partition_value
from partflow.operators.latest import newest_per_key
from partflow.plans.exports import customer_of_file_key, file_key, stage_and_publish
from partflow.plans.profiles import profile_objects
from partflow.plans.segments import segment_objects
from partflow.session import new_run_dir
from partflow.sinks.files import read_pieces
from partflow.sources.json import parse_profile_lines, parse_segment_lines
from partflow.tables import read_table


# --- match report of id lists ---------------------------------------------------

def match_rates(ids: DataFrame, users: DataFrame, profiles: DataFrame) -> DataFrame:
    """How many distinct ids of each key are known as users, as profiles, as both or not at all.

    ``ids`` has ``key, id``, the others ``id``.  A NULL id is none, but its key is still reported.  Both
    sides are reduced to distinct ids before they meet, so an id's repeats never multiply."""
    known = (users.select("id", F.lit(True).alias("user"), F.lit(False).alias("profile"))
             .unionByName(profiles.select("id", F.lit(False).alias("user"), F.lit(True).alias("profile")))
             .where(F.col("id").isNotNull())
             .groupBy("id").agg(F.bool_or("user").alias("user"), F.bool_or("profile").alias("profile")))
    return (ids.select("key", "id").distinct().join(known, on="id", how="left")
            .groupBy("key").agg(
                F.count("id").alias("n_ids"),
                F.count_if("user").alias("in_segments"),
                F.count_if("profile").alias("in_profiles"),
                F.count_if(F.col("user") & F.col("profile")).alias("in_both"),
                F.count_if(F.col("id").isNotNull() & F.col("user").isNull()).alias("unmatched")))


def id_list_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match report of the delivered id lists, per partition value of their folder."""
    lines = read_table(spark, tables_dir, "id_files", "path", "line")
    ids = lines.select(partition_value(folder_of_path("path")).alias("key"),
                       F.when(F.col("line") != "", F.col("line")).alias("id"))
    return match_rates(ids, segment_objects(spark, tables_dir).select(F.col("user_id").alias("id")),
                       profile_objects(spark, tables_dir).select("id"))


# --- attributes of segments -------------------------------------------------------

def _each_and_all(values: Column, type_name: str) -> Column:
    """One row per distinct element of a list and one with NULL, which stands for all; none without elements."""
    listed = F.array_distinct(F.array_compact(values))
    return F.explode(F.when(F.size(listed) > 0, F.concat(listed, F.array(F.lit(None).cast(type_name)))))


def attribute_lift(objects: DataFrame, profiles: DataFrame) -> DataFrame:
    """How frequent each attribute is among a segment's users, and how much more so than in the
    customer's whole audience: ``customer_id, segment, attribute, users, share, lift``.

    Only users with an attribute count.  Every user is also counted under a NULL segment (the audience) and
    a NULL attribute (any), so one join and one count give all the numbers; what follows works on counts."""
    members = (objects.where(F.col("customer_id").isNotNull() & F.col("user_id").isNotNull())
               .select("customer_id", "user_id", _each_and_all(F.col("segments"), "string").alias("segment"))
               .distinct())
    described = (profiles.where(F.col("id").isNotNull())
                 .select(F.col("id").alias("user_id"), _each_and_all(F.col("attributes"), "bigint").alias("attribute"))
                 .distinct())
    counts = (members.join(described, on="user_id")
              .groupBy("customer_id", "segment", "attribute").agg(F.count("*").alias("users")))
    shares = counts.withColumn("share", F.expr(
        "users / max(IF(attribute IS NULL, users, NULL)) OVER (PARTITION BY customer_id, segment)"))
    lifts = shares.withColumn("lift", F.expr(
        "share / max(IF(segment IS NULL, share, NULL)) OVER (PARTITION BY customer_id, attribute)"))
    return lifts.where("segment IS NOT NULL AND attribute IS NOT NULL").select(
        "customer_id", "segment", "attribute", "users", "share", "lift")


def segment_attribute_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer segment by the profile attributes of its users."""
    return attribute_lift(segment_objects(spark, tables_dir), profile_objects(spark, tables_dir))


# --- audience files --------------------------------------------------------------------

def audience_lines(segment_lines: DataFrame, profile_lines: DataFrame) -> DataFrame:
    """``customer_id, user_id, data``: every user of a customer with their current segments and attributes.

    Both inputs have ``path, position, line, arrived_at`` (see ``read_placed_feed_files``).  The newest record
    of a user and the newest profile of an id count, whatever the order of the files."""
    placed = ["arrived_at", "path", "position"]
    records = newest_per_key(
        parse_segment_lines(segment_lines).where("customer_id IS NOT NULL AND user_id IS NOT NULL AND segments IS NOT NULL"),
        ["customer_id", "user_id"], ["dt", *placed], ["segments"])
    profiles = newest_per_key(parse_profile_lines(profile_lines).where("id IS NOT NULL"), ["id"], ["created", *placed],
                              ["attributes"])
    attributes = F.array_join(F.col("attributes").cast("array<string>"), ",", "null")
    return (records.join(profiles, F.col("user_id") == F.col("id"), "left")
            .select("customer_id", "user_id", F.concat(segment_line("user_id", "segments"), F.lit("\t"),
                                                       F.coalesce(attributes, F.lit(""))).alias("data")))


def run_audience_export(spark: SparkSession, segment_lines: DataFrame, profile_lines: DataFrame,
                        staging_root: str, dest_root: str) -> DataFrame:
    """Deliver each customer's current audience as one sorted file ``<dest_root>/<customer>.tsv.gz``; see
    :func:`audience_lines` for the inputs and lines.  Returns the status per file."""
    rows = audience_lines(segment_lines, profile_lines).withColumn("customer_id", file_key(F.col("customer_id")))
    status = stage_and_publish(spark, rows, ["customer_id"], dest_root, f"{staging_root.rstrip('/')}/run-{uuid.uuid4().hex}",
                               target=F.concat("customer_id", F.lit(".tsv.gz")))
    return status.withColumn("customer_id", customer_of_file_key(F.col("customer_id")))


def read_audience_files(spark: SparkSession, dest_root: str, status: DataFrame) -> DataFrame:
    """The delivered lines as ``customer_id, user_id, data``; the last two fields of a line are lists without tabs."""
    return (read_pieces(status, dest_root, "customer_id")
            .select("customer_id", F.regexp_replace("data", r"\t[^\t]*\t[^\t]*\z", "").alias("user_id"), "data"))


# --- removal of closed accounts -----------------------------------------------------

#: the customer that a row of each feed belongs to
FEED_OWNERS = {
    "segment_lines": lambda feed: parse_segment_lines(feed).select(*feed.columns, F.col("customer_id").alias("_owner")),
    "profile_lines": lambda feed: parse_profile_lines(feed).select(*feed.columns, F.col("owner").alias("_owner")),
    "keyed_records": lambda feed: feed.withColumn("_owner", F.col("key")),
}


def purge_customers(feeds: dict[str, DataFrame], customers: DataFrame, dest_root: str) -> DataFrame:
    """Write every feed without the rows of ``customers`` (``customer_id``) to ``<dest_root>/<feed>.parquet``.

    ``feeds`` maps names in ``FEED_OWNERS`` to their tables.  All other rows stay as they are, among them those that
    belong to nobody.  Returns ``customer_id, feed, n_removed`` for every customer and feed, 0 included."""
    customers = customers.select("customer_id").distinct()
    report = None
    for name, feed in feeds.items():
        owned = FEED_OWNERS[name](feed)
        gone = owned.groupBy(F.col("_owner").alias("customer_id")).agg(F.count("*").alias("n"))
        (owned.join(customers, F.col("_owner") == F.col("customer_id"), "left_anti").select(*feed.columns)
         .write.mode("errorifexists").parquet(f"{dest_root.rstrip('/')}/{name}.parquet"))
        removed = customers.join(gone, on="customer_id", how="left").select(
            "customer_id", F.lit(name).alias("feed"), F.coalesce("n", F.lit(0)).alias("n_removed"))
        report = removed if report is None else report.unionByName(removed)
    return report


def closed_account_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feeds without the data of closed accounts and report what was removed."""
    closed = read_table(spark, tables_dir, "accounts", "customer_id", "status").where("status = 'closed'")
    return purge_customers({name: read_table(spark, tables_dir, name) for name in FEED_OWNERS}, closed,
                           new_run_dir(spark, "purge"))
