"""Overlap counts between pairs of items that share members.

Counting, for every pair of items, the members both hold is a sparse
``X^T X``.  Joining the membership table with itself would shuffle one row per
member and pair.  Instead each member's item set is built first, identical sets
are collapsed into one weighted row (partial aggregation absorbs a hot set),
and pairs are formed per distinct set only.  A size-based pre-filter drops
items that cannot reach a minimum overlap; it is exact, never a cap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partflow.session import shared_dir


def pair_overlap(memberships: DataFrame, groups: Sequence[str], item: str, member: str,
                 sort_key: Callable[[Column], Column] | None = None,
                 min_shared: int = 1) -> DataFrame:
    """Pairs of items of the same group and their shared members.

    ``memberships`` holds one row per (groups, item, member), repeats allowed.
    Returns ``groups..., item_a, item_b, shared, members_a, members_b`` for
    every pair ``item_a < item_b`` (by ``sort_key`` when given, else by the
    item itself) sharing at least ``min_shared`` distinct members.
    """
    groups = list(groups)
    shared_dir(memberships.sparkSession)
    # The distinct memberships feed several branches; checkpointing them to the
    # shared checkpoint folder reads and parses the input once.
    distinct = memberships.select(*groups, item, member).where(
        F.col(item).isNotNull() & F.col(member).isNotNull()).distinct().checkpoint()
    sizes = distinct.groupBy(*groups, item).agg(F.count(F.lit(1)).alias("_members"))
    eligible = distinct
    if min_shared > 1:
        keep = sizes.where(F.col("_members") >= min_shared).select(*groups, item)
        eligible = distinct.join(keep, on=groups + [item], how="left_semi")

    def order_of(c: Column) -> Column:
        return sort_key(c) if sort_key is not None else c

    key_of = F.struct(order_of(F.col(item)).alias("k"), F.col(item).alias("v"))
    sets = (eligible.groupBy(*groups, member)
            .agg(F.sort_array(F.collect_list(key_of)).alias("_set"))
            .where(F.size("_set") >= 2)
            .select(*groups, F.transform("_set", lambda s: s["v"]).alias("_set")))
    weighted = sets.groupBy(*groups, "_set").agg(F.count(F.lit(1)).alias("_w"))
    first = weighted.select(*groups, "_set", "_w",
                            F.posexplode("_set").alias("_pos", "item_a"))
    pairs = first.select(
        *groups, "_w", "item_a",
        F.explode(F.slice("_set", F.col("_pos") + 2, F.size("_set"))).alias("item_b"))
    shared = (pairs.groupBy(*groups, "item_a", "item_b")
              .agg(F.sum("_w").alias("shared"))
              .where(F.col("shared") >= min_shared))
    size_a = sizes.select(*groups, F.col(item).alias("item_a"), F.col("_members").alias("members_a"))
    size_b = sizes.select(*groups, F.col(item).alias("item_b"), F.col("_members").alias("members_b"))
    return (shared.join(size_a, on=groups + ["item_a"])
                  .join(size_b, on=groups + ["item_b"])
                  .select(*groups, "item_a", "item_b", "shared", "members_a", "members_b"))
