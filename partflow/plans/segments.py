"""Audience analytics over the segment feed.

Partners send JSON lines ``{"customerId", "userId", "segments": [...]}`` in
daily ``dt=yyyy-MM-dd/`` folders.  Every job starts from one parse of the line
table (declared schema, corrupt-record flag), so blank and truncated lines are
told apart from valid objects without a second pass.  Segment ids are compared
as decimal text, so ``300`` and ``"300"`` are one segment.

Distinct counts are planned by Spark as two-level aggregations: the first
shuffle is on (group, value), which spreads a customer holding a large share
of the feed over all tasks; only per-group partial counts meet in the second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from partflow.llm.storage import saved
from partflow.operators.latest import KeyedTable
from partflow.operators.pairs import pair_overlap
from partflow.operators.similarity import minhash_signatures, similar_pairs
from partflow.session import new_run_dir
from partflow.sources.json import parse_segment_lines
from partflow.tables import read_table

#: relative standard deviation of the HyperLogLog++ estimates
APPROX_RSD = 0.01


def segment_order(segment: Column) -> Column:
    """Sort key of a segment id: its integer value, then its text."""
    return F.struct(segment.try_cast("decimal(38,0)").alias("n"), segment.alias("s"))


def sort_segments(segments: Column) -> Column:
    """Segment ids sorted by integer value."""
    keyed = F.transform(segments, lambda s: F.struct(segment_order(s).alias("k"), s.alias("v")))
    return F.transform(F.array_sort(keyed), lambda x: x["v"])


def parsed_lines(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    """Every segment-feed line with its parse (see ``parse_segment_lines``)."""
    lines = read_table(spark, tables_dir, "segment_lines", "line_id", "path", "line", *extra)
    return parse_segment_lines(lines)


def segment_objects(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    """Lines that are JSON objects, with ``customer_id, user_id, segments, dt``."""
    return parsed_lines(spark, tables_dir, *extra).where("is_object AND line IS NOT NULL")


def memberships(objects: DataFrame) -> DataFrame:
    """One row per (customer, user, segment, day) listing: objects with a
    customer and a user, each non-NULL element of their segment list."""
    return (objects.where(F.col("customer_id").isNotNull() & F.col("user_id").isNotNull())
            .select("customer_id", "user_id", "dt", F.explode("segments").alias("segment"))
            .where(F.col("segment").isNotNull()))


# --- volume --------------------------------------------------------------------

def segment_lines_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: objects, distinct users, days with data and objects
    without a segment list."""
    objects = segment_objects(spark, tables_dir).where(F.col("customer_id").isNotNull())
    return objects.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("dt").alias("n_days"),
        F.count_if(F.col("segments").isNull()).alias("n_no_segments"))


def customer_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per data day and customer: objects, distinct users and segment entries."""
    objects = segment_objects(spark, tables_dir).where(F.col("customer_id").isNotNull())
    entries = F.coalesce(F.size(F.filter("segments", lambda s: s.isNotNull())), F.lit(0))
    return objects.groupBy("dt", "customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("user_id").alias("users"),
        F.sum(entries.cast("bigint")).alias("entries"))


def segment_line_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: objects, distinct line texts, and distinct records after
    parsing (day, user, ordered segment list), so formatting differences and
    number-versus-string ids do not make records differ."""
    objects = segment_objects(spark, tables_dir).where(F.col("customer_id").isNotNull())
    return objects.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("line").alias("n_texts"),
        F.count_distinct(F.struct("dt", "user_id", "segments")).alias("n_records"))


def _per_customer_activity(objects: DataFrame) -> DataFrame:
    return objects.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("dt").alias("n_days"),
        F.max("dt").alias("last_dt"),
        F.count_distinct("user_id").alias("n_users"))


def segment_unknown_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids of the feed that the registry does not know, compared
    exactly, with their objects and distinct users.

    The feed is reduced to one row per customer before it meets the registry,
    so the join is between two customer-sized tables."""
    activity = _per_customer_activity(segment_objects(spark, tables_dir))
    accounts = read_table(spark, tables_dir, "accounts", "customer_id")
    return (activity.join(accounts, on="customer_id", how="left_anti")
            .select("customer_id", F.col("lines").alias("n_lines"),
                    F.col("n_users")))


def account_feed_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registered customer with its status and feed activity."""
    activity = _per_customer_activity(segment_objects(spark, tables_dir))
    accounts = read_table(spark, tables_dir, "accounts", "customer_id", "status")
    return (accounts.join(activity, on="customer_id", how="left")
            .select("customer_id", "status",
                    F.coalesce("lines", F.lit(0)).alias("lines"),
                    F.coalesce("n_days", F.lit(0)).alias("n_days"), "last_dt"))


# --- reach -----------------------------------------------------------------------

def segment_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users of every customer segment over the whole feed."""
    m = memberships(segment_objects(spark, tables_dir))
    return m.groupBy("customer_id", "segment").agg(F.count_distinct("user_id").alias("users"))


def segment_reach_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per data day, customer and segment."""
    m = memberships(segment_objects(spark, tables_dir))
    return m.groupBy("dt", "customer_id", "segment").agg(
        F.count_distinct("user_id").alias("users"))


def top_segments_per_customer(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest segments of each customer by distinct users; ties go
    to the smaller segment id."""
    reach = segment_reach(spark, tables_dir)
    w = Window.partitionBy("customer_id").orderBy(
        F.col("users").desc(), segment_order(F.col("segment")))
    return (reach.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("customer_id", F.col("rank").cast("int").alias("rank"), "segment", "users"))


def segment_pair_overlap(spark: SparkSession, tables_dir: str, min_users: int = 20) -> DataFrame:
    """Pairs of segments of one customer sharing at least ``min_users`` users."""
    m = memberships(segment_objects(spark, tables_dir))
    pairs = pair_overlap(m, ["customer_id"], item="segment", member="user_id",
                         sort_key=segment_order, min_shared=min_users)
    return pairs.select("customer_id", F.col("item_a").alias("segment_a"),
                        F.col("item_b").alias("segment_b"), "shared",
                        F.col("members_a").alias("users_a"), F.col("members_b").alias("users_b"))


def segment_similarity_approx(spark: SparkSession, tables_dir: str, threshold: float = 0.5,
                              num_hashes: int = 126, bands: int = 42) -> DataFrame:
    """Pairs of segments of one customer whose audiences are near-duplicates: Jaccard
    index of their user sets at least ``threshold``.

    Segments with equal user sets form a group.  Each is returned next to the group's smallest
    segment with index 1, and only those smallest segments are compared with others, so equal
    sets don't multiply into all pairs.  LSH bands of three MinHash minimums find
    candidates (99.6 % of the pairs at an index of 0.5); their index is then counted exactly."""
    # read by several branches below: the feed is parsed once
    m = saved(memberships(segment_objects(spark, tables_dir)).select(
        "customer_id", "segment", "user_id").distinct(), "segment-users")
    sets = m.groupBy("customer_id", "segment").agg(
        F.count("user_id").alias("users"), F.bit_xor(F.xxhash64("user_id")).alias("_a"),
        F.bit_xor(F.xxhash64(F.lit(1), "user_id")).alias("_b"))
    groups = sets.groupBy("customer_id", "users", "_a", "_b").agg(
        F.min_by("segment", segment_order(F.col("segment"))).alias("first"),
        F.collect_list("segment").alias("equal"))
    equal = (groups.select("customer_id", F.col("first").alias("segment_a"), F.explode("equal").alias("segment_b"))
             .where("segment_a <> segment_b").withColumn("jaccard", F.lit(1.0)))
    firsts = groups.select("customer_id", F.col("first").alias("segment"), "users")
    users = m.join(firsts.drop("users"), ["customer_id", "segment"], "left_semi")
    found = similar_pairs(minhash_signatures(users, ["customer_id"], "segment", "user_id", num_hashes),
                          ["customer_id"], "segment", bands=bands, threshold=None, sort_key=segment_order)
    of_a = users.select("customer_id", F.col("segment").alias("item_a"), "user_id")
    of_b = users.select("customer_id", F.col("segment").alias("item_b"), "user_id")
    shared = (found.join(of_a, ["customer_id", "item_a"])
              .join(of_b, ["customer_id", "item_b", "user_id"])
              .groupBy("customer_id", "item_a", "item_b").agg(F.count("*").alias("shared")))
    sizes_a = firsts.select("customer_id", F.col("segment").alias("item_a"), F.col("users").alias("users_a"))
    sizes_b = firsts.select("customer_id", F.col("segment").alias("item_b"), F.col("users").alias("users_b"))
    index = F.col("shared") / (F.col("users_a") + F.col("users_b") - F.col("shared"))
    return (shared.join(sizes_a, ["customer_id", "item_a"]).join(sizes_b, ["customer_id", "item_b"])
            .select("customer_id", F.col("item_a").alias("segment_a"), F.col("item_b").alias("segment_b"), index.alias("jaccard"))
            .where(F.col("jaccard") >= threshold).unionByName(equal))


def customer_pair_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of customers with the users both have in the feed."""
    objects = segment_objects(spark, tables_dir)
    pairs = pair_overlap(objects, [], item="customer_id", member="user_id")
    return pairs.select(F.col("item_a").alias("customer_a"), F.col("item_b").alias("customer_b"),
                        "shared", F.col("members_a").alias("users_a"),
                        F.col("members_b").alias("users_b"))


# --- parsing and validation ------------------------------------------------------

def segment_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed segment records with their source line id and day."""
    return segment_objects(spark, tables_dir).select(
        "line_id", "dt", "customer_id", "user_id", "segments")


def segment_fault(parsed: DataFrame) -> Column:
    """First fault of a non-blank line, NULL when it is exportable."""
    return (F.when(~F.col("is_object"), "malformed")
            .when(F.col("customer_id").isNull(), "no_customer")
            .when(F.col("user_id").isNull(), "no_user")
            .when(F.col("segments").isNull(), "no_segments"))


def run_segment_validation(parsed: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Split parsed non-blank lines into accepted records and quarantined lines.

    Both land in one table partitioned by outcome, written in a single pass,
    so a line is in exactly one of them.  Returns (accepted, quarantine):
    accepted has ``line_id, dt, customer_id, user_id, segments``; quarantine
    has ``line_id, path, line_no, line, reason``.
    """
    spark = parsed.sparkSession
    classified = (parsed.where(~F.col("blank"))
                  .withColumn("reason", segment_fault(parsed))
                  .withColumn("outcome", F.when(F.col("reason").isNull(), "accepted")
                              .otherwise("quarantined")))
    classified.write.mode("overwrite").partitionBy("outcome").parquet(root)
    table = spark.read.parquet(root)
    accepted = table.where(F.col("outcome") == "accepted").select(
        "line_id", "dt", "customer_id", "user_id", "segments")
    quarantine = table.where(F.col("outcome") == "quarantined").select(
        "line_id", "path", "line_no", "line", "reason")
    return accepted, quarantine


def segment_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that cannot be exported, with the first reason that applies."""
    parsed = parsed_lines(spark, tables_dir, "line_no")
    _, quarantine = run_segment_validation(parsed, new_run_dir(spark, "segment-validation"))
    return quarantine.select("line_id", "reason")


# --- membership over time ----------------------------------------------------------

MEMBERSHIP_ORDER = ["dt", "arrived_at", "path", "line_no"]


def membership_records(objects: DataFrame) -> DataFrame:
    """Objects with customer, user and segment list all present."""
    return objects.where(F.col("customer_id").isNotNull() & F.col("user_id").isNotNull()
                         & F.col("segments").isNotNull())


def membership_table(spark: SparkSession, root: str) -> KeyedTable:
    """Current segment list per (customer, user); the newest record wins:
    greatest day, then arrival, then path, then line number."""
    return KeyedTable(spark, root, ["customer_id", "user_id"], MEMBERSHIP_ORDER, ["segments"])


def segment_membership_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the whole feed into a fresh membership table."""
    objects = segment_objects(spark, tables_dir, "line_no", "arrived_at")
    table = membership_table(spark, new_run_dir(spark, "membership"))
    merged = table.merge(membership_records(objects))
    return merged.select("customer_id", "user_id", "dt", "segments")


def segment_membership_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, user and segment: first and last day held, and days held."""
    m = memberships(segment_objects(spark, tables_dir))
    return m.groupBy("customer_id", "user_id", "segment").agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"),
        F.count_distinct("dt").alias("n_days"))


def segment_membership_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments added and removed per user since the user's previous data day."""
    objects = segment_objects(spark, tables_dir).where(
        F.col("customer_id").isNotNull() & F.col("user_id").isNotNull())
    present = F.filter(F.coalesce("segments", F.array().cast("array<string>")),
                       lambda s: s.isNotNull())
    daily = objects.groupBy("customer_id", "user_id", "dt").agg(
        F.array_distinct(F.flatten(F.collect_list(present))).alias("cur"))
    w = Window.partitionBy("customer_id", "user_id").orderBy("dt")
    prev = F.coalesce(F.lag("cur").over(w), F.array().cast("array<string>"))
    changes = daily.withColumn("prev", prev).select(
        "customer_id", "user_id", "dt",
        sort_segments(F.array_except("cur", "prev")).alias("added"),
        sort_segments(F.array_except("prev", "cur")).alias("removed"))
    return changes.where((F.size("added") > 0) | (F.size("removed") > 0))


# --- approximate and sampled views ------------------------------------------------

def segment_reach_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of every customer segment's distinct users.

    Tasks fold users into one sketch per segment, so the shuffle carries
    sketches, not user ids."""
    m = memberships(segment_objects(spark, tables_dir))
    return m.groupBy("customer_id", "segment").agg(
        F.approx_count_distinct("user_id", APPROX_RSD).alias("users"))


def customer_reach_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per customer and day, plus an all-days row
    (``dt`` NULL) per customer, from one rollup."""
    objects = segment_objects(spark, tables_dir).where(
        F.col("customer_id").isNotNull() & F.col("user_id").isNotNull())
    rolled = objects.rollup("customer_id", "dt").agg(
        F.approx_count_distinct("user_id", APPROX_RSD).alias("users"),
        F.grouping_id().alias("_level"))
    return rolled.where(F.col("_level") < 3).select("customer_id", "dt", "users")


def segments_per_record_quantiles_approx(spark: SparkSession, tables_dir: str,
                                         accuracy: int = 1000) -> DataFrame:
    """Per customer: records, largest record and approximate 50/90/99th
    percentiles of segments per record (rank error about 1/accuracy)."""
    records = segment_objects(spark, tables_dir).where(
        F.col("customer_id").isNotNull() & F.col("segments").isNotNull())
    size = F.size(F.filter("segments", lambda s: s.isNotNull())).cast("bigint")
    q = F.percentile_approx(size, [0.5, 0.9, 0.99], accuracy)
    return records.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(size).alias("max_size"), q.alias("_q")).select(
        "customer_id", "n", "max_size", F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def top_segments_approx(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Segments present in at least ``min_share`` of a customer's records.

    Shares are counted exactly: per (customer, segment) each task keeps one
    counter, so state grows with distinct segments, not records."""
    records = segment_objects(spark, tables_dir).where(
        F.col("customer_id").isNotNull() & F.col("segments").isNotNull())
    totals = records.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    listed = records.select("customer_id", F.explode(F.array_distinct(
        F.filter("segments", lambda s: s.isNotNull()))).alias("segment"))
    counts = listed.groupBy("customer_id", "segment").agg(F.count(F.lit(1)).alias("_c"))
    return (counts.join(totals, on="customer_id")
            .select("customer_id", "segment", (F.col("_c") / F.col("_n")).alias("share"))
            .where(F.col("share") >= min_share))


def sample_pairs(pairs: DataFrame, fraction: float, seed: int, *keys: str) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a hash of its
    keys and ``seed`` alone, so the sample is the same for any order or split."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    u = (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)
    return pairs.where(u < F.lit(fraction))


def segment_user_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                        seed: int = 17) -> DataFrame:
    """A uniform ``fraction`` sample of each customer's distinct users."""
    objects = segment_objects(spark, tables_dir).where(
        F.col("customer_id").isNotNull() & F.col("user_id").isNotNull())
    kept = sample_pairs(objects.select("customer_id", "user_id"), fraction, seed,
                        "customer_id", "user_id")
    return kept.distinct()


# --- arrival ----------------------------------------------------------------------

def late_files(lines: DataFrame, feed: str) -> DataFrame:
    """Files of a line table that arrived at or after midnight two days after
    their data day."""
    files = lines.groupBy("path").agg(F.max("arrived_at").alias("arrived_at"),
                                      F.count(F.lit(1)).alias("n_lines"))
    day = F.regexp_extract("path", r"^dt=(\d{4}-\d{2}-\d{2})/", 1)
    files = files.withColumn("dt", F.try_to_date(F.nullif(day, F.lit("")), "yyyy-MM-dd"))
    start = F.col("dt").cast("timestamp_ntz")
    delay = F.timestamp_diff("MICROSECOND", start, F.col("arrived_at").cast("timestamp_ntz"))
    return (files.where(F.col("arrived_at").cast("timestamp_ntz")
                        >= F.date_add("dt", 2).cast("timestamp_ntz"))
            .select(F.lit(feed).alias("feed"), "path", "dt", "arrived_at",
                    (delay / F.lit(3.6e9)).alias("delay_hours"), "n_lines"))


def segment_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every partner file of the segment feed: its day, arrival and
    delay, and how many of its lines are blank, malformed, valid objects, or
    objects missing the customer, the user or the segment list."""
    parsed = parsed_lines(spark, tables_dir, "arrived_at")
    obj = F.col("is_object")
    files = parsed.groupBy("path").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("blank")).alias("blank"),
        F.count_if(~F.col("blank") & ~obj).alias("malformed"),
        F.count_if(obj).alias("objects"),
        F.count_if(obj & F.col("customer_id").isNull()).alias("no_customer"),
        F.count_if(obj & F.col("user_id").isNull()).alias("no_user"),
        F.count_if(obj & F.col("segments").isNull()).alias("no_segments"))
    dt = F.regexp_extract("path", r"^dt=(\d{4}-\d{2}-\d{2})/", 1)
    files = files.withColumn("dt", F.try_to_date(F.nullif(dt, F.lit("")), "yyyy-MM-dd"))
    delay = F.timestamp_diff("MICROSECOND", F.col("dt").cast("timestamp_ntz"),
                             F.col("arrived_at").cast("timestamp_ntz")) / F.lit(3.6e9)
    return files.select("path", "dt", "arrived_at", delay.alias("delay_hours"), "lines", "blank",
                        "malformed", "objects", "no_customer", "no_user", "no_segments")


def customer_audience_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer and data day: distinct users that day, users seen for the
    first time that day, and the customer's audience size up to that day.

    Each (customer, user) is reduced to its first day before counting, so the
    running total is a window over one row per customer and day."""
    objects = segment_objects(spark, tables_dir).where(
        F.col("customer_id").isNotNull() & F.col("user_id").isNotNull() & F.col("dt").isNotNull())
    daily = objects.groupBy("customer_id", "dt").agg(F.count_distinct("user_id").alias("users"))
    first = objects.groupBy("customer_id", "user_id").agg(F.min("dt").alias("dt"))
    new = first.groupBy("customer_id", "dt").agg(F.count(F.lit(1)).alias("new_users"))
    w = Window.partitionBy("customer_id").orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    return (daily.join(new, on=["customer_id", "dt"], how="left")
            .withColumn("new_users", F.coalesce("new_users", F.lit(0)))
            .withColumn("audience", F.sum("new_users").over(w))
            .select("customer_id", "dt", "users", "new_users", "audience"))


def late_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner files of both feeds that arrived after the day following their data day."""
    segs = read_table(spark, tables_dir, "segment_lines", "path", "arrived_at")
    profs = read_table(spark, tables_dir, "profile_lines", "path", "arrived_at")
    return late_files(segs, "segment").unionByName(late_files(profs, "profile"))
