"""Allow and block rules for page addresses, judged by a sort-merge range join.

A rule names a host and a path prefix and covers that host, all its subdomains and
every path with the prefix.  With the labels of hosts reversed (``com.example.www.``)
a rule covers one interval of sorted hosts, and two such intervals are nested or
disjoint.  Interval starts, interval ends and pages are sorted together; the
number of open intervals at a page is the height of a stack of nested rules, and the
latest rule opened at that height is its top.  Both are window functions over
one shuffle.

Each distinct rule path has a sweep of its own, so a page is looked up once per
length of rule path.  Pages of one sweep are spread over many tasks and the rules are
repeated in each, so a site holding most pages doesn't hold up one task.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partflow.tables import read_table


class UrlRule(NamedTuple):
    """``verdict`` (allow or block) for ``host``, its subdomains and paths starting with ``path``."""

    verdict: str
    host: str
    path: str


SITE_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty if it is null or has no ``://``."""
    mark = F.locate("://", url)
    rest = F.when(mark > 0, F.substr(url, mark + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _sort_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _rule_events(spark: SparkSession, rules: Sequence[UrlRule], spread: int) -> DataFrame:
    """Start and end of every rule's interval, once per part of the spread pages."""
    chosen = {(r.host, r.path): r for r in sorted(rules)}  # of equal rules, block wins
    listed = [F.struct(F.lit(r.host).alias("host"), F.lit(r.path).alias("prefix"),
                       F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
              for r in chosen.values()]
    table = spark.range(1).select(F.inline(F.array(*listed))).withColumn("key", _sort_key(F.col("host")))
    opens = table.select("prefix", "host", "key", F.lit(1).alias("step"), F.lit(1).alias("delta"),
                         F.struct(F.length("rule").alias("size"), "rule", "verdict").alias("opened"))
    # "/" follows "." in byte order, so it closes the interval of all keys that continue the rule's
    ends = table.select("prefix", "host", F.concat(F.expr("left(key, length(key) - 1)"), F.lit("/")).alias("key"),
                        F.lit(0).alias("step"), F.lit(-1).alias("delta"), F.lit(None).alias("opened"))
    return (opens.unionByName(ends)
            .withColumn("top", F.substring_index("host", ".", -1)).drop("host")
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))))


def url_verdicts(pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow",
                 spread: int | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id``, ``url``).

    The longest fitting rule decides; without one ``rule`` is null and ``verdict`` is
    ``default``.  Null addresses, repeated rows and null ids each give a row.  ``spread`` is the
    number of parts a sweep is split into (default: the session's shuffle partitions)."""
    spark = pages.sparkSession
    spread = spread or int(spark.conf.get("spark.sql.shuffle.partitions"))
    host, path = host_and_path(F.col("url"))
    asked = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"),
                                                  F.pmod(F.xxhash64("page_id", "url"), F.lit(spread)).cast("int").alias("part"))
    if not rules:
        return asked.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"),
                            F.lit(default).alias("verdict"))
    lengths = sorted({len(r.path) for r in rules})
    # the first probe stands for the page itself, so every page has one whatever its path
    probes = asked.withColumn("probe", F.explode(F.filter(
        F.array(F.lit(-1), *map(F.lit, lengths)), lambda n: n <= F.length("path"))))
    probes = probes.select(
        "page_id", "host", "path", "part", (F.col("probe") < 0).cast("int").alias("copy"),
        F.when(F.col("probe") >= 0, F.substr("path", F.lit(1), F.col("probe"))).alias("prefix"),
        F.substring_index("host", ".", -1).alias("top"), _sort_key(F.col("host")).alias("key"),
        F.lit(2).alias("step"), F.lit(0).alias("delta"))
    events = probes.unionByName(_rule_events(spark, rules, spread), allowMissingColumns=True)
    sweep = Window.partitionBy("part", "prefix", "top").orderBy("key", "step")
    running = sweep.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    height = events.withColumn("height", F.sum("delta").over(running))
    level = (Window.partitionBy("part", "prefix", "top", "height").orderBy("key", "step")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (height.withColumn("rule_at_top", F.last("opened", ignorenulls=True).over(level))
             .where(F.col("step") == 2)
             .groupBy("page_id", "host", "path")
             .agg(F.max(F.when(F.col("height") > 0, F.col("rule_at_top"))).alias("best"),
                  F.sum("copy").cast("int").alias("copies")))
    return (found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the address of every page by the site rules; pages without a rule are allowed."""
    return url_verdicts(read_table(spark, tables_dir, "pages", "page_id", "url"), SITE_RULES)
