import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from partflow.plans.exports import (keyed_record_lines, run_direct_export, run_file_per_key,
                                    run_staged_export)
from partflow.sinks.files import check_one_origin_per_target

# invented users, customers and requests for the tests
LINES = [
    ("dt=2026-03-04/f1.json", '{"customerId":"cid1","userId":"zz","segments":[2,1]}'),
    ("dt=2026-03-04/f1.json", '{"customerId":"cid1","userId":"AA","segments":["300",null]}'),
    ("dt=2026-03-04/f1.json", '{"customerId":"cid1","userId":"aa","segments":[]}'),
    ("dt=2026-03-04/f2.json", '{"customerId":"cid1","userId":null,"segments":[5]}'),
    ("dt=2026-03-04/f2.json", '{"customerId":"cid1","userId":"aa","segments":[]}'),
    ("dt=2026-03-04/f2.json", '{"customerId":"cid1","userId":"skip"}'),
    ("dt=2026-03-04/f2.json", '{"customerId":"CID1","userId":"other","segments":[1]}'),
    ("dt=2026-03-05/f3.json", '{"customerId":"cid1","userId":"next","segments":[9]}'),
    ("dt=2026-03-04/f3.json", '{"customerId":"cid2","userId":"b","segments":[7]}'),
    ("dt=2026-03-04/f3.json", '{"customerId":"cid2","userId":"broken'),
    ("dt=2026-03-04/f3.json", "  "),
]


def requests(spark, rows):
    return spark.createDataFrame(rows, "run_id long, customer_id string, export_date date, "
                                       "stamp string, prefix string")


def test_staged_export_delivers_sorted_gzip_under_exact_names(spark, tmp_path):
    lines = spark.createDataFrame(LINES, "path string, line string")
    day = dt.date(2026, 3, 4)
    reqs = requests(spark, [(1, "cid1", day, "20260305010101", "exports/daily/"),
                            (1, "cid1", day, "20260305010101", "exports/daily/"),
                            (1, "cid9", day, "20260305010101", "exports/daily/"),
                            (1, None, day, "20260305010101", "exports/daily/")])
    dest = tmp_path / "dest"
    status = run_staged_export(spark, lines, reqs, str(tmp_path / "stage"), str(dest))
    got = {r.target: (r.n_lines, r.status) for r in status.collect()}
    t1 = "exports/daily/dt=20260304/20260305010101-cid1-user.tsv.gz"
    t9 = "exports/daily/dt=20260304/20260305010101-cid9-user.tsv.gz"
    assert got == {t1: (5, "ok"), t9: (0, "missing")}
    with gzip.open(dest / t1, "rt", encoding="utf-8") as fh:
        content = fh.read()
    assert content == "AA\t300,null\naa\t\naa\t\nnull\t5\nzz\t2,1\n"
    assert sorted(os.listdir(dest / "exports/daily/dt=20260304")) == [os.path.basename(t1)]
    # a rerun rewrites the same target with the same content and nothing else
    (dest / "unrelated.txt").write_text("keep")
    run_staged_export(spark, lines, reqs, str(tmp_path / "stage"), str(dest))
    with gzip.open(dest / t1, "rt", encoding="utf-8") as fh:
        assert fh.read() == content
    assert (dest / "unrelated.txt").read_text() == "keep"
    assert not any(name.startswith("run-") for name in os.listdir(dest))


def test_two_staged_files_for_one_target_are_refused(spark):
    clash = spark.createDataFrame([("/stage/k=a/p0", "t", 0), ("/stage/k=b/p0", "t", 1),
                                   ("/stage/k=c/p0", "u", 0)], "source string, target string, part int")
    with pytest.raises(ValueError, match="t"):
        check_one_origin_per_target(clash)
    same_part = spark.createDataFrame([("/stage/k=a/p0", "t", 0), ("/stage/k=a/p1", "t", 0)],
                                      "source string, target string, part int")
    with pytest.raises(ValueError, match="t"):
        check_one_origin_per_target(same_part)
    parts = spark.createDataFrame([("/stage/k=a/p0", "t", 0), ("/stage/k=a/p1", "t", 3)],
                                  "source string, target string, part int")
    check_one_origin_per_target(parts)


def test_hot_target_is_staged_in_parts_and_delivered_whole(spark, tmp_path):
    from partflow.plans.exports import in_order, read_delivered_lines, requested_rows
    from partflow.sinks.files import write_files_by_key
    # invented ids: one customer with many lines, one with few
    hot = [("dt=2026-03-04/h.json", '{"customerId":"big","userId":"u%05d","segments":[%d]}' % (i, i))
           for i in range(3000)]
    cold = [("dt=2026-03-04/c.json", '{"customerId":"small","userId":"v%d","segments":[]}' % i)
            for i in range(5)]
    lines = spark.createDataFrame(hot + cold, "path string, line string").repartition(5)
    day = dt.date(2026, 3, 4)
    reqs = requests(spark, [(1, "big", day, "s", "p"), (1, "small", day, "s", "p")])
    dest = tmp_path / "dest"
    status = run_staged_export(spark, lines, reqs, str(tmp_path / "stage"), str(dest))
    assert {r.target: r.n_lines for r in status.collect()} == {
        "p/dt=20260304/s-big-user.tsv.gz": 3000, "p/dt=20260304/s-small-user.tsv.gz": 5}
    assert not (next((tmp_path / "stage").iterdir()) / "stage").exists()
    keys, folder = ["customer_id", "day"], str(tmp_path / "parts")
    rows, _ = requested_rows(lines, reqs)
    parts = write_files_by_key(in_order(rows, keys, 4), keys, folder, str(tmp_path / "report")).orderBy("customer_id", "part").collect()
    assert [r.customer_id for r in parts].count("big") > 1 and len({r.source for r in parts}) == len(parts) == len(list((tmp_path / "parts").glob("*.gz")))
    joined = b"".join(gzip.open(r.source).read() for r in parts if r.customer_id == "big")
    assert joined.decode().splitlines() == sorted(f"u{i:05d}\t{i}" for i in range(3000))
    with gzip.open(dest / "p/dt=20260304/s-big-user.tsv.gz", "rt", encoding="utf-8") as fh:
        content = fh.read().splitlines()
    assert content == sorted(f"u{i:05d}\t{i}" for i in range(3000))
    delivered = read_delivered_lines(spark, str(dest)).where("target like '%big%'")
    got = sorted((r.line_index, r.data) for r in delivered.collect())
    assert got == list(enumerate(content))


def test_two_keys_with_one_target_are_refused(spark, tmp_path):
    from partflow.plans.exports import stage_and_publish
    rows = spark.createDataFrame([("a", "x"), ("b", "y")], "key string, data string")
    with pytest.raises(ValueError, match="same.txt"):
        stage_and_publish(spark, rows, ["key"], str(tmp_path / "dest"), str(tmp_path / "run"), target=F.lit("same.txt"))
    assert not (tmp_path / "dest").exists()


def test_failed_copy_is_reported_then_raised(spark, tmp_path):
    lines = spark.createDataFrame(LINES, "path string, line string")
    reqs = requests(spark, [(1, "cid1", dt.date(2026, 3, 4), "1", "p")])
    blocker = tmp_path / "dest"
    blocker.write_text("a file where the destination folder should be")
    with pytest.raises(RuntimeError, match="publishing failed"):
        run_staged_export(spark, lines, reqs, str(tmp_path / "stage"), str(blocker))


def test_file_per_key_writes_each_line_once(spark, tmp_path):
    rows = [(1, "007", ("u1", ["s1", "s2"])), (2, "a b", ("u2", [])), (3, "a/b", ("u3", ["s"])),
            (4, "..", ("u4", ["s"])), (5, "", ("u5", ["s"])), (6, None, ("u6", ["s"])),
            (7, "007", ("u7", ["s1", None])), (8, "007", None), (9, "Cid2", (None, ["x"])),
            (10, "cid2", ("u", None))]
    records = spark.createDataFrame(rows, "record_id long, key string, "
                                          "record struct<uid:string,sids:array<string>>")
    status, rejected = run_file_per_key(spark, keyed_record_lines(records), str(tmp_path / "out"),
                                        str(tmp_path / "stage"))
    files = sorted(os.listdir(tmp_path / "out"))
    assert files == ["007.txt", "Cid2.txt", "a b.txt"]
    assert sorted((tmp_path / "out" / "007.txt").read_text().splitlines()) == ["u1\ts1,s2", "u7\ts1,null"]
    assert (tmp_path / "out" / "a b.txt").read_text() == "u2\t\n"
    assert (tmp_path / "out" / "Cid2.txt").read_text() == "null\tx\n"
    assert sorted(r.record_id for r in rejected.collect()) == [3, 4, 5, 6, 8, 10]


def test_direct_export_one_object_per_customer(spark, tmp_path):
    lines = spark.createDataFrame(LINES, "path string, line string").repartition(3)
    status = run_direct_export(spark, lines, str(tmp_path / "objects"), str(tmp_path / "stage"))
    assert {r.target for r in status.collect()} == {"cid1.tsv", "CID1.tsv", "cid2.tsv"}
    cid1 = (tmp_path / "objects" / "cid1.tsv").read_text()
    assert cid1.endswith("\n") and sorted(cid1.splitlines()) == sorted(
        ["zz\t2,1", "AA\t300,null", "aa\t", "null\t5", "aa\t", "next\t9"])


def test_export_with_nothing_to_deliver_reports_missing(spark, tmp_path):
    from partflow.plans.exports import read_delivered_lines
    lines = spark.createDataFrame(LINES, "path string, line string")
    reqs = requests(spark, [(1, "nobody", dt.date(2026, 3, 4), "s", "p"),
                            (2, "cid1", dt.date(2026, 1, 1), "s", "p")])
    status = run_staged_export(spark, lines, reqs, str(tmp_path / "stage"), str(tmp_path / "dest"))
    assert sorted((r.customer_id, r.n_lines, r.status) for r in status.collect()) == [
        ("cid1", 0, "missing"), ("nobody", 0, "missing")]
    assert read_delivered_lines(spark, str(tmp_path / "dest")).count() == 0


def test_staged_file_manifest_counts_the_requested_lines(spark, data_root):
    import duckdb

    from partflow.plans.exports import staged_file_manifest
    from partflow.plans.exports_sql import STAGED_EXPORT_STATUS_SQL
    tables = os.path.join(data_root, "sf0.001")
    got = {(r.customer_id, str(r.export_date)): (r.n_lines, r.n_files, r.bytes)
           for r in staged_file_manifest(spark, tables).collect()}
    con = duckdb.connect()
    for t in ["segment_lines", "export_requests"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    want = {(c, str(d)): n for _, c, d, n, _ in con.execute(STAGED_EXPORT_STATUS_SQL).fetchall() if n > 0}
    assert {k: v[0] for k, v in got.items()} == want
    assert all(files >= 1 and size > 0 for _, files, size in got.values())


def test_failed_copy_with_warn_reports_failed_and_continues(spark, tmp_path):
    lines = spark.createDataFrame(LINES, "path string, line string")
    reqs = requests(spark, [(1, "cid1", dt.date(2026, 3, 4), "1", "p"),
                            (1, "cid9", dt.date(2026, 3, 4), "1", "p")])
    blocker = tmp_path / "dest"
    blocker.write_text("a file where the destination folder should be")
    status = run_staged_export(spark, lines, reqs, str(tmp_path / "stage"), str(blocker),
                               on_error="warn")
    assert sorted((r.customer_id, r.status) for r in status.collect()) == [
        ("cid1", "failed"), ("cid9", "missing")]


def test_every_customer_id_is_exported(spark, tmp_path):
    ids = ["", "..", "a/b", "_x", ".y", "%41", "plain"]  # made up for the test
    lines = spark.createDataFrame([("dt=2026-03-04/f.json", '{"customerId":"%s","userId":"u","segments":[1]}' % i)
                                   for i in ids], "path string, line string")
    status = run_direct_export(spark, lines, str(tmp_path / "objects"), str(tmp_path / "stage"))
    assert sorted(r.customer_id for r in status.collect()) == sorted(ids)
    assert sum(len(open(tmp_path / "objects" / f).readlines()) for f in os.listdir(tmp_path / "objects")
               if not f.endswith(".crc")) == len(ids)


def test_empty_customer_id_and_hidden_prefix_are_delivered(spark, tmp_path):
    from partflow.plans.exports import read_delivered_lines
    ids = ["", "_x", "plain"]  # made up for the test
    lines = spark.createDataFrame([("dt=2026-03-04/f.json", '{"customerId":"%s","userId":"u%d","segments":[1]}' % (i, n))
                                   for i in ids for n in range(2)], "path string, line string")
    reqs = requests(spark, [(1, i, dt.date(2026, 3, 4), "s", "_p") for i in ids])
    status = run_staged_export(spark, lines, reqs, str(tmp_path / "stage"), str(tmp_path / "dest"))
    assert sorted((r.customer_id, r.n_lines, r.status) for r in status.collect()) == [
        ("", 2, "ok"), ("_x", 2, "ok"), ("plain", 2, "ok")]
    got = read_delivered_lines(spark, str(tmp_path / "dest"), status).collect()
    assert sorted((r.line_index, r.data) for r in got) == [(0, "u0\t1")] * 3 + [(1, "u1\t1")] * 3


def test_files_with_hidden_names_are_read_back(spark, tmp_path):
    from partflow.plans.exports import read_delivered_lines
    rows = spark.createDataFrame([(k, "line of " + k) for k in ("_x", ".y", "z")], "key string, data string")
    status, _ = run_file_per_key(spark, rows, str(tmp_path / "out"), str(tmp_path / "stage"))
    assert sorted((r.target, r.data) for r in read_delivered_lines(spark, str(tmp_path / "out"), status).collect()) == [
        (".y.txt", "line of .y"), ("_x.txt", "line of _x"), ("z.txt", "line of z")]


def test_status_of_every_target_is_left_when_a_copy_fails(spark, tmp_path):
    lines = spark.createDataFrame(LINES, "path string, line string")
    reqs = requests(spark, [(1, "cid1", dt.date(2026, 3, 4), "1", "p"), (1, "cid9", dt.date(2026, 3, 4), "1", "p")])
    (tmp_path / "dest").write_text("a file where the destination folder should be")
    with pytest.raises(RuntimeError, match="publishing failed"):
        run_staged_export(spark, lines, reqs, str(tmp_path / "stage"), str(tmp_path / "dest"))
    run = next((tmp_path / "stage").iterdir())
    assert sorted((r.customer_id, r.status) for r in spark.read.parquet(str(run / "status")).collect()) == [
        ("cid1", "failed"), ("cid9", "missing")]
