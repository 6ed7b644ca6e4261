"""Users who left a segment because nobody reported them in it for some days.

For every customer, user and segment a table keeps the last day of a report.  The clock is the newest data day of any file, so
a departure becomes due with other users' files too.  Each batch merges its reports, moves the clock and
marks what has become due with its own number.  All of this is one snapshot: a batch that runs again after
a stop finds its marks and neither loses nor repeats a departure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from partflow.functions.paths import dt_of_path
from partflow.operators.latest import Snapshots
from partflow.plans.segments import memberships
from partflow.sources.json import parse_segment_lines
from partflow.streaming.jobs import read_line_deliveries

KEYS = ["customer_id", "user_id", "segment"]
#: Days without a report after which a user has left a segment.
DAYS = 7


def merge_reports(state: Snapshots, lines: DataFrame, batch_id: int, days: int = DAYS) -> None:
    """Merge a batch of segment-feed lines (``path, line``) into ``state``.

    A later report, also from a late file, withdraws a departure; one that is still due after it is marked anew.
    Lines outside a ``dt=`` folder are left out."""
    reports = (memberships(parse_segment_lines(lines).where("is_object AND dt IS NOT NULL")).groupBy(*KEYS)
               .agg(F.max(F.struct(F.col("dt").alias("last_dt"), F.lit(None).cast("bigint").alias("left_batch"))).alias("newest")))
    clock, known = lines.select(dt_of_path("path").alias("day")), state.read("reports")
    if known is not None:
        clock = clock.unionByName(state.read("clock"))
        reports = (reports.unionByName(known.select(*KEYS, F.struct("last_dt", "left_batch").alias("newest")))
                   .groupBy(*KEYS).agg(F.max("newest").alias("newest")))
    today = clock.agg(F.max("day")).first()[0]
    due = F.date_add("newest.last_dt", days) <= F.lit(today).cast("date")
    state.write({"clock": lines.sparkSession.createDataFrame([(today,)], "day date"),
                 "reports": reports.select(*KEYS, "newest.last_dt", F.when(due, F.coalesce("newest.left_batch", F.lit(batch_id).cast("bigint"))).alias("left_batch"))})


def start_departures(spark: SparkSession, landing_dir: str, checkpoint_dir: str, table_root: str, days: int = DAYS,
                     trigger: dict | None = None) -> StreamingQuery:
    """Follow arriving segment deliveries and keep the departures below ``table_root`` current."""
    state = Snapshots(spark, table_root)
    return (read_line_deliveries(spark, landing_dir).select("path", "line").writeStream.option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"availableNow": True})).foreachBatch(lambda batch, number: merge_reports(state, batch, number, days)).start())


def departures(spark: SparkSession, table_root: str, days: int = DAYS) -> DataFrame:
    """Users who have left a segment: ``customer_id, user_id, segment, last_dt, left_dt`` and the batch that reported it, ``left_batch``."""
    reports = Snapshots(spark, table_root).read("reports")
    if reports is None:
        return spark.createDataFrame([], "customer_id string, user_id string, segment string, last_dt date, left_dt date, left_batch bigint")
    return reports.where("left_batch IS NOT NULL").select(*KEYS, "last_dt", F.date_add("last_dt", days).alias("left_dt"), "left_batch")
