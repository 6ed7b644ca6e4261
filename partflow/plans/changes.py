"""Change files: what is new in a customer's daily file since the one before it.

The per-user lines of all daily files are laid side by side once, ordered by day within each user.  A
user's neighbouring days then tell everything: the lines are new if the user wasn't in the customer's previous file,
changed if they were there with other lines, and gone if the customer's next file lacks the user.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partflow.functions.lines import segment_line
from partflow.plans.exports import file_key, stage_and_publish
from partflow.session import new_run_dir
from partflow.sources.json import parse_segment_lines
from partflow.tables import read_table

#: Marks at the start of every line of a change file.  In the file's order a user's old lines go before new ones come.
REMOVE, ADD = "!", "+"


def daily_user_lines(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """What every active customer's daily file says about each user: ``customer_id, dt, user_id, lines``, lines sorted."""
    active = accounts.where(F.col("status") == "active").select("customer_id").distinct()
    objects = parse_segment_lines(lines).where("is_object AND segments IS NOT NULL AND dt IS NOT NULL").join(active, "customer_id", "left_semi")
    return (objects.groupBy("customer_id", "dt", F.coalesce("user_id", F.lit("null")).alias("user_id"))
            .agg(F.array_sort(F.collect_list(segment_line("user_id", "segments"))).alias("lines")))


def file_changes(users: DataFrame) -> DataFrame:
    """``customer_id, dt, user_id, change, lines`` between every daily file in ``users`` and the customer's previous one.

    ``users`` is as returned by :func:`daily_user_lines`.  The first file is compared with an empty one.  ``change`` is ``added``,
    ``removed`` (with no lines) or ``changed``; users whose lines are the same, in any order, are left out."""
    by_day = Window.partitionBy("customer_id").orderBy("dt")
    files = (users.select("customer_id", "dt").distinct()
             .select("customer_id", "dt", F.lag("dt").over(by_day).alias("previous"), F.lead("dt").over(by_day).alias("next")))
    by_user = Window.partitionBy("customer_id", "user_id").orderBy("dt")
    placed = (users.withColumn("last_dt", F.lag("dt").over(by_user)).withColumn("last_lines", F.lag("lines").over(by_user))
              .withColumn("next_dt", F.lead("dt").over(by_user)).join(files, ["customer_id", "dt"]))
    known = F.col("last_dt").eqNullSafe(F.col("previous")) & F.col("previous").isNotNull()
    now = F.when(~known, "added").when(F.col("lines") != F.col("last_lines"), "changed")
    leaves = F.col("next").isNotNull() & ~F.col("next_dt").eqNullSafe(F.col("next"))
    both = F.array(F.when(now.isNotNull(), F.struct("dt", now.alias("change"), "lines")),
                   F.when(leaves, F.struct(F.col("next").alias("dt"), F.lit("removed").alias("change"), F.array().cast("array<string>").alias("lines"))))
    found = placed.select("customer_id", "user_id", F.explode(both).alias("c")).where("c IS NOT NULL")
    return found.select("customer_id", "c.dt", "user_id", "c.change", "c.lines")


def change_lines(changes: DataFrame) -> DataFrame:
    """The lines of the change files: ``!`` and a user whose lines so far no longer hold, ``+`` and a line that now holds.

    A receiver first drops the lines of all users marked ``!`` from the previous file and then adds the others."""
    gone = F.when(F.col("change") != "added", F.array(F.concat(F.lit(f"{REMOVE}\t"), "user_id"))).otherwise(F.array())
    new = F.transform("lines", lambda x: F.concat(F.lit(f"{ADD}\t"), x))
    return changes.select("customer_id", "dt", F.explode(F.concat(gone, new)).alias("data"))


def run_change_export(spark: SparkSession, lines: DataFrame, accounts: DataFrame, dest_root: str, staging_root: str) -> DataFrame:
    """Deliver ``<dest_root>/dt=<yyyyMMdd>/<customer>-changes.tsv.gz`` for every active customer and day with changes.

    Returns the changes (see :func:`file_changes`), kept below ``staging_root``.  A failed delivery raises."""
    run_dir = f"{staging_root.rstrip('/')}/run-{uuid.uuid4().hex}"
    daily_user_lines(lines, accounts).write.parquet(f"{run_dir}/users")
    file_changes(spark.read.parquet(f"{run_dir}/users")).write.parquet(f"{run_dir}/changes")
    changes = spark.read.parquet(f"{run_dir}/changes")
    rows = change_lines(changes).select(file_key(F.col("customer_id")).alias("customer_id"),
                                        F.date_format("dt", "yyyy-MM-dd").alias("day"), "data")
    target = F.concat(F.lit("dt="), F.regexp_replace("day", "-", ""), F.lit("/"), F.col("customer_id"), F.lit("-changes.tsv.gz"))
    stage_and_publish(spark, rows, ["customer_id", "day"], dest_root, run_dir, target=target)
    return changes


def export_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver the change files of all days and return what changed."""
    run = new_run_dir(spark, "export-delta")
    return run_change_export(spark, read_table(spark, tables_dir, "segment_lines", "path", "line"),
                             read_table(spark, tables_dir, "accounts", "customer_id", "status"), f"{run}/dest", f"{run}/staging")
