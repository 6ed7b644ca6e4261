"""Physical plans: pruning, pushdown, shuffles and the absence of Python."""

import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from partflow.plans import segments
from partflow.plans.exports import requested_rows, run_direct_export

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInArrow|MapInPandas|FlatMapGroupsInPandas")


def formatted(df):
    jvm = df.sparkSession.sparkContext._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_reach_reads_only_the_line_column_and_runs_no_python(spark, small_tables):
    plan = formatted(segments.segment_reach(spark, small_tables))
    assert re.findall(r"ReadSchema: (struct<[^>]*>)", plan) == ["struct<line:string>"]
    assert "IsNotNull(line)" in plan
    assert not PYTHON_NODES.search(plan)


def test_staging_plan_has_one_shuffle_and_no_python(spark, small_tables):
    lines = spark.read.parquet(os.path.join(small_tables, "segment_lines.parquet"))
    requests = spark.read.parquet(os.path.join(small_tables, "export_requests.parquet"))
    rows, _ = requested_rows(lines, requests)
    staged = (rows.repartitionByRange(8, "customer_id", "day", "data")
              .sortWithinPartitions("customer_id", "day", "data"))
    plan = staged._jdf.queryExecution().executedPlan().toString()
    assert not PYTHON_NODES.search(plan)
    # the feed is shuffled once, by the range exchange; the requests are
    # reduced and broadcast to it, so no sort-merge join shuffles the feed
    assert len(re.findall(r"Exchange rangepartitioning", plan)) == 1
    assert "SortMergeJoin" not in plan
    assert re.search(r"FileScan parquet \[path#\d+,line#\d+\]", plan)


# invented customers and users for the property below
LINE = st.tuples(st.sampled_from(["c1", "c2", "c 3", "C1"]), st.text("ab", min_size=1, max_size=3),
                 st.lists(st.integers(0, 400), max_size=3))


@settings(max_examples=4, deadline=None)
@given(st.lists(LINE, min_size=1, max_size=40), st.integers(1, 7))
def test_direct_export_keeps_each_multiset_under_any_split(spark, tmp_path_factory, records, parts):
    import json
    lines = [("dt=2026-03-01/f.json", json.dumps({"customerId": c, "userId": u, "segments": s}))
             for c, u, s in records]
    df = spark.createDataFrame(lines, "path string, line string").repartition(parts)
    out = tmp_path_factory.mktemp("objects")
    run_direct_export(spark, df, str(out / "dest"), str(out / "stage"))
    want = {}
    for c, u, s in records:
        want.setdefault(c, []).append(f"{u}\t{','.join(str(x) for x in s)}")
    for c, expected in want.items():
        with open(out / "dest" / f"{c}.tsv", encoding="utf-8") as fh:
            assert sorted(fh.read().splitlines()) == sorted(expected)
    assert sorted(os.listdir(out / "dest")) == sorted(f"{c}.tsv" for c in want)
