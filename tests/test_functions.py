import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from partflow.functions import (decode_file_uri, dt_of_path, export_target, folder_of_path,
                                is_blank, is_valid_id, partition_value, segment_line)


def values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_partition_value_takes_second_piece_as_is(spark):
    folders = ["type=raw", "type=x=y", "kind=x", "TYPE=raw", "type=raw ", "type=007", "type=7",
               "plain", "type=", "retry", "type==x", None]
    got = values(spark, [(f,) for f in folders], "f string", partition_value("f"))
    assert got == ["raw", "x", "x", "raw", "raw ", "007", "7", None, None, None, None, None]


def test_folder_of_path_is_immediate_parent(spark):
    paths = ["type=raw/part-0", "type=raw/retry/part-1", "file-at-root", "a/b/c/d"]
    got = values(spark, [(p,) for p in paths], "p string", folder_of_path("p"))
    assert got == ["type=raw", "retry", None, "c"]


def test_decode_file_uri_keeps_plus_and_decodes_escapes(spark):
    uris = ["file:/r/type=a+b/f", "file:/r/type=raw%20/f", "file:/r/a%25b/f", "file:/r/type=é/f"]
    got = values(spark, [(u,) for u in uris], "u string", decode_file_uri("u"))
    assert got == ["file:/r/type=a+b/f", "file:/r/type=raw /f", "file:/r/a%b/f", "file:/r/type=é/f"]


def test_dt_of_path(spark):
    got = values(spark, [("dt=2026-03-04/x.json",), ("x/dt=2026-03-04/y",), ("dt=bad/x",)],
                 "p string", dt_of_path("p"))
    assert [str(d) if d else None for d in got] == ["2026-03-04", None, None]


def test_blank_and_valid_id(spark):
    lines = ["", "   ", "\t", "x", "A" * 28, "A" * 27, "A" * 27 + " ", "A" * 27 + "é", "a-b_" * 7]
    blank = values(spark, [(x,) for x in lines], "l string", is_blank("l"))
    valid = values(spark, [(x,) for x in lines], "l string", is_valid_id("l"))
    assert blank == [True, True, True, False, False, False, False, False, False]
    assert valid == [False, False, False, False, True, False, False, False, True]


def test_segment_line_formats_nulls_and_empty_lists(spark):
    rows = [("u1", ["100", "200"]), (None, ["1"]), ("u2", ["1", None]), ("u3", []),
            ("u4", ["300", "300"])]
    got = values(spark, rows, "u string, s array<string>", segment_line("u", "s"))
    assert got == ["u1\t100,200", "null\t1", "u2\t1,null", "u3\t", "u4\t300,300"]


def test_segment_line_rejects_missing_list(spark):
    df = spark.createDataFrame([("u", None)], "u string, s array<string>")
    with pytest.raises(PySparkException):
        df.select(segment_line("u", "s")).collect()
    assert df.select(segment_line("u", "s", strict=False)).first()[0] is None


def test_export_target_strips_trailing_slashes(spark):
    df = spark.createDataFrame([("exports/daily/", "20260305111609", "cid10")],
                               "prefix string, stamp string, c string")
    df = df.withColumn("d", F.to_date(F.lit("2026-03-04")))
    got = df.select(export_target("prefix", "d", "stamp", "c")).first()[0]
    assert got == "exports/daily/dt=20260304/20260305111609-cid10-user.tsv.gz"


def python_partition_value(name):
    pieces = name.split("=")
    value = pieces[1] if len(pieces) > 1 else None
    return value or None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="ab=é +,", max_size=8), min_size=1, max_size=200))
def test_partition_value_matches_the_rule_on_any_name(spark, names):
    got = values(spark, [(n,) for n in names], "f string", partition_value("f"))
    assert got == [python_partition_value(n) for n in names]
