"""Approximate jobs against their exact counterparts, on the small data sets."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from partflow.plans import segments


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def close_enough(estimates, exact):
    assert set(estimates) == set(exact)
    errors = [abs(estimates[k] - exact[k]) / exact[k] for k in exact if exact[k]]
    assert all(e <= 0.10 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_segment_reach_estimates(spark, tables):
    est = {(r.customer_id, r.segment): r.users for r in segments.segment_reach_approx(spark, tables).collect()}
    exact = {(r.customer_id, r.segment): r.users for r in segments.segment_reach(spark, tables).collect()}
    close_enough(est, exact)


def test_customer_reach_estimates(spark, tables):
    est = {(r.customer_id, r.dt): r.users for r in segments.customer_reach_approx(spark, tables).collect()}
    objects = segments.segment_objects(spark, tables).where("customer_id is not null and user_id is not null")
    n = F.count_distinct("user_id").alias("n")
    daily = {(r.customer_id, r.dt): r.n for r in objects.groupBy("customer_id", "dt").agg(n).collect()}
    overall = {(r.customer_id, None): r.n for r in objects.groupBy("customer_id").agg(n).collect()}
    close_enough(est, {**daily, **overall})


def test_quantiles_have_the_promised_rank(spark, tables):
    records = segments.segment_objects(spark, tables).where(
        "customer_id is not null and segments is not null")
    sizes = {}
    for r in records.selectExpr("customer_id", "size(filter(segments, s -> s is not null)) as k").collect():
        sizes.setdefault(r.customer_id, []).append(r.k)
    for r in segments.segments_per_record_quantiles_approx(spark, tables).collect():
        values = sizes[r.customer_id]
        n = len(values)
        assert (r.n, r.max_size) == (n, max(values))
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(x < v for x in values)
            upto = sum(x <= v for x in values)
            assert v in values
            assert below - 0.01 * n <= q * n <= upto + 0.01 * n


def test_sample_is_real_distinct_and_sized(spark, tables):
    sample = [(r.customer_id, r.user_id) for r in segments.segment_user_sample(spark, tables).collect()]
    assert len(sample) == len(set(sample))
    objects = segments.segment_objects(spark, tables).where(
        "customer_id is not null and user_id is not null")
    pairs = {(r.customer_id, r.user_id) for r in objects.select("customer_id", "user_id").distinct().collect()}
    assert set(sample) <= pairs
    per_customer = Counter(c for c, _ in pairs)
    drawn = Counter(c for c, _ in sample)
    for c, n in per_customer.items():
        assert abs(drawn[c] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
    again = {(r.customer_id, r.user_id) for r in segments.segment_user_sample(spark, tables).collect()}
    assert again == set(sample)


def test_heavy_hitters_cover_every_frequent_segment(spark, tables):
    got = {(r.customer_id, r.segment): r.share for r in segments.top_segments_approx(spark, tables).collect()}
    records = segments.segment_objects(spark, tables).where(
        "customer_id is not null and segments is not null").collect()
    totals, listed = Counter(), Counter()
    for r in records:
        totals[r.customer_id] += 1
        for s in {x for x in r.segments if x is not None}:
            listed[(r.customer_id, s)] += 1
    exact = {k: v / totals[k[0]] for k, v in listed.items()}
    assert {k for k, s in exact.items() if s >= 0.01} <= set(got)
    assert all(exact[k] >= 0.005 and abs(got[k] - exact[k]) <= 0.005 for k in got)
