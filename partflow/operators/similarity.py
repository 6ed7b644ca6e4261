"""Approximate Jaccard similarity of member sets with MinHash and LSH banding.

Each item's members are folded into ``num_hashes`` minimum hash values by
plain ``min`` aggregates, so a signature has a fixed size however many members
an item has, and tasks combine partial minimums before the shuffle.  Items
whose signatures agree on a whole band land in the same bucket; candidate
pairs come from an equi-join on (group, band, bucket) and are verified on the
full signature.  The fraction of equal positions estimates the Jaccard index
with standard error about ``sqrt(j (1 - j) / num_hashes)``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def minhash_signatures(memberships: DataFrame, groups: Sequence[str], item: str, member: str,
                       num_hashes: int = 64) -> DataFrame:
    """``groups..., item, sig`` where ``sig`` is the array of per-seed minimum
    hashes of the item's members."""
    groups = list(groups)
    rows = memberships.where(F.col(item).isNotNull() & F.col(member).isNotNull())
    mins = [F.min(F.xxhash64(F.lit(seed), F.col(member))).alias(f"_h{seed}")
            for seed in range(num_hashes)]
    agg = rows.groupBy(*groups, item).agg(*mins)
    return agg.select(*groups, item, F.array(*[f"_h{s}" for s in range(num_hashes)]).alias("sig"))


def similar_pairs(signatures: DataFrame, groups: Sequence[str], item: str, bands: int = 16,
                  threshold: float | None = 0.5,
                  sort_key: Callable[[Column], Column] | None = None) -> DataFrame:
    """Pairs of items of one group whose estimated Jaccard index is at least
    ``threshold``: ``groups..., item_a, item_b, jaccard``.

    Band rows carry only a key of (group, band, bucket), the group and the item.  Most items are
    alone in their bucket and leave before the join.  Signatures are joined back once per distinct
    candidate pair; with ``threshold`` None, for callers that count the index themselves, every
    candidate is returned without an estimate: ``groups..., item_a, item_b``.  All joins grow with
    the data, so they are planned as sort-merge joins rather than left to a size estimate that
    cannot see the band explode."""
    groups = list(groups)
    width = F.size("sig")
    rows_per_band = F.floor(width / F.lit(bands)).cast("int")
    buckets = signatures.select(
        *groups, item,
        F.explode(F.transform(
            F.sequence(F.lit(0), F.lit(bands - 1)),
            lambda b: F.xxhash64(*groups, b, F.slice("sig", b * rows_per_band + 1, rows_per_band)))
        ).alias("_bucket"))
    met = (buckets.withColumn("_items", F.count("*").over(Window.partitionBy("_bucket")))
           .where("_items > 1").drop("_items"))
    order = sort_key or (lambda c: c)
    left = met.select(*groups, "_bucket", F.col(item).alias("item_a"))
    right = met.select(*groups, "_bucket", F.col(item).alias("item_b"))
    candidates = (left.hint("merge").join(right, on=groups + ["_bucket"])
                  .where(order(F.col("item_a")) < order(F.col("item_b")))
                  .select(*groups, "item_a", "item_b").distinct())
    if threshold is None:
        return candidates
    sig_a = signatures.select(*groups, F.col(item).alias("item_a"), F.col("sig").alias("sig_a"))
    sig_b = signatures.select(*groups, F.col(item).alias("item_b"), F.col("sig").alias("sig_b"))
    verified = (candidates.join(sig_a.hint("merge"), on=groups + ["item_a"])
                .join(sig_b.hint("merge"), on=groups + ["item_b"]))
    same = F.size(F.filter(F.arrays_zip("sig_a", "sig_b"), lambda z: z["sig_a"] == z["sig_b"]))
    estimate = same / F.size("sig_a")
    return (verified.select(*groups, "item_a", "item_b", estimate.alias("jaccard"))
            .where(F.col("jaccard") >= threshold))
