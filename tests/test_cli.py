import os

from partflow.cli import main


def test_folder_counts_command(spark, tmp_path):
    root = tmp_path / "in" / "type=raw"
    root.mkdir(parents=True)
    (root / "part-0").write_text("a\nb\n\n")
    result = main(["folder-counts", str(tmp_path / "in"), str(tmp_path / "out")])
    assert result == {"keys": 1, "lines": 3}
    assert (tmp_path / "out" / "res1").read_text() == "Map(raw -> 3)\n"


def test_staged_export_command(spark, small_tables, tmp_path):
    result = main(["staged-export", os.path.join(small_tables, "segment_lines.parquet"),
                   os.path.join(small_tables, "export_requests.parquet"),
                   str(tmp_path / "stage"), str(tmp_path / "dest")])
    assert set(result) <= {"ok", "missing"} and result


def test_direct_export_from_json_files_equals_the_line_table(spark, tmp_path):
    lines = ['{"customerId":"c1","userId":"u","segments":[1]}', '{"customerId":"c2","userId":"v","segments":[]}']
    folder = tmp_path / "feed" / "dt=2026-03-04"
    folder.mkdir(parents=True)
    (folder / "a.json").write_text("\n".join(lines) + "\n")
    table = str(tmp_path / "table")
    spark.createDataFrame([("dt=2026-03-04/a.json", x) for x in lines], "path string, line string").write.parquet(table)
    from_table = main(["direct-export", table, str(tmp_path / "s1"), str(tmp_path / "d1")])
    from_files = main(["direct-export", "--json", str(tmp_path / "feed"), str(tmp_path / "s2"), str(tmp_path / "d2")])
    assert from_table == from_files == {"ok": {"targets": 2, "lines": 2}}
    assert (tmp_path / "d1" / "c1.tsv").read_text() == (tmp_path / "d2" / "c1.tsv").read_text() == "u\t1\n"
