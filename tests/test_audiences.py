import datetime as dt
import gzip
import os

from partflow.plans.audiences import attribute_lift, purge_customers, run_audience_export
from partflow.plans.exports import run_late_refresh

# invented customers, users and records for the tests
LINES = [
    ("dt=2026-03-04/a.json", '{"customerId":"cid1","userId":"u1","segments":[1,2]}', dt.datetime(2026, 3, 4)),
    ("dt=2026-03-04/late.json", '{"customerId":"cid1","userId":"u2","segments":[1]}', dt.datetime(2026, 3, 9)),
    ("dt=2026-03-04/a.json", '{"customerId":"cid2","userId":"u1","segments":[3]}', dt.datetime(2026, 3, 4)),
    ("dt=2026-03-04/a.json", '{"customerId":"cid2","userId', dt.datetime(2026, 3, 4)),
    ("dt=2026-03-04/a.json", "", dt.datetime(2026, 3, 4)),
]


def test_late_refresh_rewrites_only_targets_with_late_lines(spark, tmp_path):
    lines = spark.createDataFrame(LINES, "path string, line string, arrived_at timestamp")
    asked = [(1, c, dt.date(2026, 3, 4), "20260305000000", "out/", dt.datetime(2026, 3, 5)) for c in ("cid1", "cid2", None)]
    requests = spark.createDataFrame(
        asked, "run_id long, customer_id string, export_date date, stamp string, prefix string, requested_at timestamp")
    folder = tmp_path / "dest/out/dt=20260304"
    folder.mkdir(parents=True)
    for customer in ("cid1", "cid2"):
        (folder / f"20260305000000-{customer}-user.tsv.gz").write_bytes(b"delivered before")
    report = run_late_refresh(spark, lines, requests, str(tmp_path / "stage"), str(tmp_path / "dest"))
    assert sorted((r.n_sent, r.n_late) for r in report.collect()) == [(1, 0), (1, 1)]
    assert gzip.decompress((folder / "20260305000000-cid1-user.tsv.gz").read_bytes()) == b"u1\t1,2\nu2\t1\n"
    assert (folder / "20260305000000-cid2-user.tsv.gz").read_bytes() == b"delivered before"


def test_purged_feeds_keep_all_other_rows_and_a_second_purge_removes_nothing(spark, tmp_path):
    feeds = {"segment_lines": spark.createDataFrame(LINES, "path string, line string, arrived_at timestamp"),
             "keyed_records": spark.createDataFrame([("cid1", 1), ("cid1 ", 2), (None, 3)], "key string, n int")}
    closed = spark.createDataFrame([("cid1",), ("cid1",), ("cid7",)], "customer_id string")
    removed = {(r.customer_id, r.feed): r.n_removed for r in purge_customers(feeds, closed, str(tmp_path / "a")).collect()}
    assert removed == {("cid1", "segment_lines"): 2, ("cid1", "keyed_records"): 1,
                       ("cid7", "segment_lines"): 0, ("cid7", "keyed_records"): 0}
    clean = {name: spark.read.parquet(str(tmp_path / "a" / f"{name}.parquet")) for name in feeds}
    assert sorted(r.line for r in clean["segment_lines"].collect()) == sorted(x[1] for x in LINES[2:])
    assert {r.n for r in clean["keyed_records"].collect()} == {2, 3}
    assert {r.n_removed for r in purge_customers(clean, closed, str(tmp_path / "b")).collect()} == {0}


def test_segment_of_the_whole_audience_has_lift_one(spark):
    objects = spark.createDataFrame(
        [("c", "u1", ["all", "one", None]), ("c", "u2", ["all", "all"]), ("c", "u3", ["all"]), ("c", "u4", [])],
        "customer_id string, user_id string, segments array<string>")
    profiles = spark.createDataFrame([("u1", [7, None]), ("u1", [7]), ("u2", [8]), ("u3", None), ("u4", [7])],
                                     "id string, attributes array<bigint>")
    got = {(r.segment, r.attribute): (r.users, r.share, r.lift) for r in attribute_lift(objects, profiles).collect()}
    assert got == {("all", 7): (1, 0.5, 1.0), ("all", 8): (1, 0.5, 1.0), ("one", 7): (1, 1.0, 2.0)}
