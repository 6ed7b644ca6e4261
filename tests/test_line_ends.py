"""Only line feeds end lines; carriage returns stay in the text."""

from partflow.plans.text import run_line_match_report
from partflow.sources.text import read_file_line_counts, read_folder_lines


def test_carriage_return_is_text(spark, tmp_path):
    (tmp_path / "type=a").mkdir()
    (tmp_path / "type=a" / "f.txt").write_bytes(b"a\rb\nc\r\n")
    root = str(tmp_path)
    assert sorted(r.line for r in read_folder_lines(spark, root).collect()) == ["a\rb", "c\r"]
    assert [r.n for r in read_file_line_counts(spark, root).collect()] == [2]
    assert run_line_match_report(spark, root).count() >= 1
