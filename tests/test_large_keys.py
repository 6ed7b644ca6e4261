"""Large customers and users are shared by several tasks."""

import json

from pyspark.sql import functions as F

from partflow.plans import audiences, exports, memberships


def segment_table(spark, folder, customers=1, users=400):
    rows = [(i, "dt=2026-03-04/a.json", i, json.dumps({"customerId": f"c{i % customers}", "userId": f"u{i:04}", "segments": [i % 7]}))
            for i in range(users)]
    frame = spark.createDataFrame(rows, "line_id long, path string, line_no long, line string").withColumn(
        "arrived_at", F.lit("2026-03-05").cast("timestamp"))
    frame.write.parquet(f"{folder}/segment_lines.parquet")
    return frame, [f"u{i:04}\t{i % 7}" for i in range(users)]


def plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_a_requested_file_is_read_back_by_several_tasks(spark, tmp_path):
    frame, want = segment_table(spark, tmp_path)
    rows = frame.select(F.lit("c").alias("key"), F.concat(F.get_json_object("line", "$.userId"), F.lit("\t"),
                                                          (F.col("line_id") % 7).cast("string")).alias("data"))
    status = exports.stage_and_publish(spark, rows, ["key"], f"{tmp_path}/dest", f"{tmp_path}/run", target=F.lit("c.tsv.gz"))
    got = exports.read_delivered_lines(spark, f"{tmp_path}/dest", status).withColumn("task", F.spark_partition_id()).collect()
    assert [r.data for r in sorted(got, key=lambda r: r.line_index)] == want
    assert sorted(r.line_index for r in got) == list(range(400)) and len({r.task for r in got}) > 1


def test_direct_export_is_read_back_without_a_join(spark, tmp_path):
    _, want = segment_table(spark, tmp_path)
    got = exports.direct_segment_export(spark, str(tmp_path))
    assert sorted(r.data for r in got.collect()) == want and "Join" not in plan(got)


def test_daily_export_is_read_back_without_a_join(spark, tmp_path):
    _, want = segment_table(spark, tmp_path)
    spark.createDataFrame([("c0", "active")], "customer_id string, status string").write.parquet(f"{tmp_path}/accounts.parquet")
    got = exports.daily_customer_export(spark, str(tmp_path))
    assert [(r.line_index, r.data) for r in got.orderBy("line_index").collect()] == list(enumerate(want)) and "Join" not in plan(got)


def test_audience_files_are_read_back_without_a_join(spark, tmp_path):
    frame, want = segment_table(spark, tmp_path)
    feed = frame.select("path", F.col("line_no").alias("position"), "line", "arrived_at")
    status = audiences.run_audience_export(spark, feed, feed.where("false"), f"{tmp_path}/staging", f"{tmp_path}/dest")
    got = audiences.read_audience_files(spark, f"{tmp_path}/dest", status)
    assert sorted(r.data for r in got.collect()) == [f"{x}\t" for x in want] and "Join" not in plan(got)


def test_spells_of_a_longer_feed_are_found_by_more_tasks(spark, tmp_path, monkeypatch):
    segment_table(spark, tmp_path)
    monkeypatch.setattr(memberships, "LINES_PER_TASK", 25, raising=False)
    got = memberships.membership_spells(spark, str(tmp_path))
    assert got.count() == 400 and got.rdd.getNumPartitions() == 16
