"""Boilerplate lines: lines that many different pages of one site carry.

For every site, the distinct pages that contain a line are counted and divided by the site's
distinct pages.  Lines beyond a ratio are common.  Copies of a text with small edits also share
most of their lines, so a common line is dropped (menus, footers, notices) only if enough of
its pages are otherwise made of lines of their own, or if most of the site's pages carry it.
Only hashes of lines are shuffled, counted per task first, so neither a site
with most pages nor a line on all of them gathers in one task.  The lines to drop are
few (a site has at most its mean number of lines per page divided by the ratio),
so Spark joins them to the pages by size: broadcast when small, else by shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partflow.llm.storage import saved
from partflow.tables import read_table

#: Above this share of a site's pages a line is common.
MAX_RATIO = 0.02
#: A line on fewer distinct pages is never boilerplate, whatever its share.
MIN_PAGES = 3
#: A page is no edited copy of others if lines that aren't common hold this share of its characters.
OWN_SHARE = 0.75
#: A line on more than this share of a site's pages is boilerplate even if they have little text of their own.
MOST_PAGES = 0.5


def _lines(text):
    return F.split(text, "\n", -1)


def boilerplate_lines(pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES,
                      own_share: float = OWN_SHARE, most_pages: float = MOST_PAGES) -> DataFrame:
    """``site, boilerplate`` with the hashes of each site's boilerplate lines, from ``pages`` (``site``, ``text``).

    The rule is ``max_ratio``: the share of a site's pages that a line may be on.  Three conditions spare texts that
    were copied with edits: a line must be on ``min_pages`` pages, and the ratio must also hold among the pages with
    ``own_share`` of text of their own, unless the line is on more than ``most_pages`` of the site.  With
    ``min_pages=1, own_share=0`` the ratio decides alone.  Pages with equal text count as one.  Blank lines don't count, and a line counts once per
    page, however often it is repeated."""
    lines = F.transform(F.filter(F.array_distinct(_lines(F.col("text"))), lambda x: F.trim(x) != ""),
                        lambda x: F.struct(F.xxhash64(x).alias("line"), F.length(x).alias("chars")))
    distinct = saved(pages.select("site", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"),
                                  F.coalesce(lines, F.array()).alias("lines"))
                     .dropDuplicates(["site", "a", "b"]).select("site", "lines"), "site-pages")
    # a row with no line stands for the page itself
    counted = (distinct.select("site", F.explode(F.concat(F.array(F.lit(None).cast("bigint")), F.col("lines.line"))).alias("line"))
               .groupBy("site", "line").agg(F.count("*").alias("pages")))
    counted = saved(counted.where((F.col("pages") >= min_pages) | F.col("line").isNull()), "site-lines")
    totals = counted.where(F.col("line").isNull()).select(F.col("site").alias("of"), F.col("pages").alias("total"))
    common = saved(counted.where(F.col("line").isNotNull())
                   .join(totals, F.col("site").eqNullSafe(F.col("of"))).drop("of")
                   .where(F.col("pages") > max_ratio * F.col("total")), "common-lines")
    of_site = common.groupBy(F.col("site").alias("of")).agg(F.collect_list("line").alias("common"))

    def chars(lines):
        return F.aggregate(lines, F.lit(0), lambda n, x: n + x["chars"])

    split = (distinct.join(of_site, F.col("site").eqNullSafe(F.col("of")))
             .withColumn("shared", F.filter("lines", lambda x: F.array_contains("common", x["line"]))))
    proven = (split.where(chars(F.col("shared")) <= (1 - own_share) * chars(F.col("lines")))
              .select(F.col("site").alias("of"), F.explode("shared.line").alias("proven"))
              .groupBy("of", "proven").agg(F.count("*").alias("own_pages")))
    return (common.join(proven, F.col("site").eqNullSafe(F.col("of")) & (F.col("line") == F.col("proven")), "left")
            .where((F.col("pages") > most_pages * F.col("total"))
                   | ((F.col("own_pages") >= min_pages) & (F.col("own_pages") > max_ratio * F.col("total"))))
            .groupBy("site").agg(F.collect_list("line").alias("boilerplate")))


def drop_boilerplate(pages: DataFrame, site: str = "source", dropped: str | None = None, **rule: float) -> DataFrame:
    """``pages`` with the boilerplate lines of their site removed from ``text``; ``rule`` is as in :func:`boilerplate_lines`.

    Keeps all other columns and rows and adds only ``dropped``, if named, with the number of removed lines; a column of
    that name is replaced.  Pages without a site count as one site; a null text stays null, and a page of
    boilerplate only becomes empty."""
    found = saved(boilerplate_lines(pages.select(F.col(site).alias("site"), "text"), **rule), "boilerplate")
    text = F.col("page.text")
    known = F.coalesce("found.boilerplate", F.array().cast("array<bigint>"))

    def common(line):
        return F.array_contains(known, F.xxhash64(line))

    # most pages of most sites have no such line and keep their text as it is
    count = F.coalesce(F.size(F.filter(_lines(text), common)), F.lit(0))
    kept = F.when(count > 0, F.array_join(F.filter(_lines(text), lambda x: ~common(x)), "\n")).otherwise(text)
    columns = [kept.alias("text") if c == "text" else F.col(f"page.`{c}`") for c in pages.columns if c != dropped]
    return (pages.alias("page").join(found.alias("found"), F.col(f"page.`{site}`").eqNullSafe(F.col("found.site")), "left")
            .select(*columns, *([F.when(text.isNull(), 0).otherwise(count).alias(dropped)] if dropped else [])))


def document_lines_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its source's boilerplate lines: ``doc_id, source, text, n_lines, n_dropped``.

    ``n_lines`` counts the lines before; a null text has none."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "source", "text")
    count = F.when(F.col("text").isNull(), 0).otherwise(F.size(_lines(F.col("text"))))
    return drop_boilerplate(docs.withColumn("n_lines", count), dropped="n_dropped").select("doc_id", "source", "text", "n_lines", "n_dropped")
