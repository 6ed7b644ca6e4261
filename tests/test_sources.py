import os

import pytest

from partflow.schemas import SEGMENTS
from partflow.sources import (bind_to_schema, parse_profile_lines, parse_segment_lines,
                              read_folder_lines)

ODD_FOLDERS = ["type=007", "type=7", "type=a b", "type=a+b", "type=c,d", "type=é", "type=x=y",
               "kind=x", "type=", "plain", "TYPE=raw", "type=raw "]


def write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_folder_lines_keep_odd_names_and_nested_files(spark, tmp_path):
    root = str(tmp_path / "tree")
    for i, folder in enumerate(ODD_FOLDERS):
        write(root, f"{folder}/part-{i}", f"id{i}\n\nid{i}\n")
    write(root, "type=raw/retry/part-r", "late\nunterminated")
    write(root, "type=raw/_SUCCESS", "")
    rows = read_folder_lines(spark, root).collect()
    got = sorted((r.folder, r.line) for r in rows)
    want = sorted([(f, x) for i, f in enumerate(ODD_FOLDERS) for x in (f"id{i}", "", f"id{i}")]
                  + [("retry", "late"), ("retry", "unterminated")])
    assert got == want


SEGMENT_LINES = [
    (1, "dt=2026-03-01/a.json", '{"customerId":"c1","userId":"u1","segments":[300,"300",null]}'),
    (2, "dt=2026-03-01/a.json", ""),
    (3, "dt=2026-03-01/a.json", "   "),
    (4, "dt=2026-03-01/a.json", '{"customerId": "c1", "userId": "u'),
    (5, "dt=2026-03-02/b.json", '{"userId":"u2","segments":[],"source":"x","customerId":"c\\u00e9"}'),
    (6, "dt=2026-03-02/b.json", '{"customerId":null,"userId":"u3"}'),
    (7, "dt=2026-03-02/b.json", '[{"customerId":"c1"}]'),
]


def test_parse_segment_lines_flags_and_binds(spark):
    df = spark.createDataFrame(SEGMENT_LINES, "line_id long, path string, line string")
    rows = {r.line_id: r for r in parse_segment_lines(df).collect()}
    assert rows[1].is_object and rows[1].segments == ["300", "300", None]
    assert str(rows[1].dt) == "2026-03-01"
    assert rows[2].blank and not rows[2].is_object
    assert rows[3].blank and not rows[3].is_object
    assert not rows[4].blank and not rows[4].is_object and rows[4].customer_id is None
    assert rows[5].customer_id == "cé" and rows[5].segments == []
    assert rows[6].is_object and rows[6].customer_id is None and rows[6].segments is None
    assert not rows[7].is_object


def test_parse_profile_lines_reads_both_element_shapes(spark):
    lines = [
        (1, '{"id":"p1","system":[{"version":"1.1"},{"confidence":0.5},{"created":1700000000000},'
            '{"owner":"c1"}],"attributes":[1,2]}'),
        (2, '{"id":"p2","system":[{"key":"owner","value":"c2"},{"key":"created","value":"17"},'
            '{"owner":"c9"},{"key":"confidence","value":"0.25"}],"attributes":null}'),
        (3, '{"id":"p3","system":[]}'),
        (4, '{"system":null,"attributes":[]}'),
        (5, '{"id":"p5"'),
    ]
    df = spark.createDataFrame(lines, "line_id long, line string")
    rows = {r.line_id: r for r in parse_profile_lines(df).collect()}
    assert (rows[1].version, rows[1].confidence, rows[1].created, rows[1].owner) == \
        ("1.1", 0.5, 1700000000000, "c1")
    assert rows[1].attributes == [1, 2] and rows[1].has_system
    assert (rows[2].owner, rows[2].created, rows[2].confidence) == ("c2", 17, 0.25)
    assert rows[2].system[0].key == "owner" and rows[2].system[0].value == "c2"
    assert rows[3].has_system and rows[3].owner is None and rows[3].system == []
    assert rows[4].id is None and not rows[4].has_system and rows[4].attributes == []
    assert not rows[5].is_object


def test_bind_to_schema_rejects_missing_columns(spark):
    df = spark.createDataFrame([("c", ["1"])], "customerId string, segments array<string>")
    with pytest.raises(ValueError, match="userId"):
        bind_to_schema(df, SEGMENTS)
    full = spark.createDataFrame([("c", "u", [1, 2])], "customerId string, userId string, segments array<long>")
    assert bind_to_schema(full, SEGMENTS).first().segments == ["1", "2"]


def test_segment_files_parse_like_the_line_table(spark, tmp_path):
    from partflow.sources import read_segment_files
    root = str(tmp_path / "feed")
    by_file = {}
    for line_id, path, line in SEGMENT_LINES:
        by_file.setdefault(path, []).append(line)
    for path, lines in by_file.items():
        write(root, path, "\n".join(lines) + "\n")
    got = sorted(((r.dt and str(r.dt), r.customer_id, r.user_id, tuple(r.segments or ()), r.blank)
                  for r in read_segment_files(spark, root).where("is_object or blank").collect()),
                 key=repr)
    table = spark.createDataFrame(SEGMENT_LINES, "line_id long, path string, line string")
    want = sorted(((r.dt and str(r.dt), r.customer_id, r.user_id, tuple(r.segments or ()), r.blank)
                   for r in parse_segment_lines(table).where("is_object or blank").collect()),
                  key=repr)
    assert got == want


def test_read_json_infers_merged_element_shapes(spark, tmp_path):
    from partflow.sources import read_json
    # invented profiles: each system element sets one field
    write(str(tmp_path), "p/a.json",
          '{"id":"u1","system":[{"version":"1.1"},{"confidence":1.0},{"created":1700000000000},'
          '{"owner":"c1"}],"attributes":[100,200]}\n   \n'
          '{"id":"u2","system":[{"key":"owner","value":"c2"}]}\n')
    df = read_json(spark, str(tmp_path / "p"))
    element = df.schema["system"].dataType.elementType
    assert sorted(f.name for f in element.fields) == [
        "confidence", "created", "key", "owner", "value", "version"]
    assert df.count() == 2


def test_only_lines_that_are_one_json_object_count(spark):
    # lines made up for the test, partly broken on purpose
    good = ['{"customerId":"c","userId":"u","segments":"300"}', '{"customerId":"c","userId":"u","segments":[300,"4",null]}',
            ' {"customerId":"c","userId":"u"} ', '{}']
    bad = ['{"customerId":"c"} trailing', '{"customerId":"c"}{"customerId":"c"}', '{"customerId":"c"},{"customerId":"c"}',
           "{'customerId':'c'}", '{"customerId":"c"', '[{"customerId":"c"}]', "null", "5", '"x"', "", "  ", None]
    lines = spark.createDataFrame([(i, x) for i, x in enumerate(good + bad)], "line_id int, line string")
    got = {r.line_id: r for r in parse_segment_lines(lines).collect()}
    assert [got[i].is_object for i in range(len(good + bad))] == [True] * len(good) + [False] * len(bad)
    assert [got[i].segments for i in range(4)] == [None, ["300", "4", None], None, None]
    assert got[0].customer_id == "c"


def test_profile_with_an_unexpected_type_stays(spark):
    from partflow.sources import parse_profile_lines
    lines = spark.createDataFrame([('{"id":"a","attributes":5,"system":[{"owner":"o"}]}',)], "line string")
    row = parse_profile_lines(lines).first()
    assert (row.is_object, row.id, row.attributes, row.owner) == (True, "a", None, "o")


def test_every_line_is_parsed_once(spark, small_tables):
    lines = spark.read.parquet(f"{small_tables}/segment_lines.parquet")
    kept = parse_segment_lines(lines).where("is_object AND customer_id IS NOT NULL AND segments IS NOT NULL")
    plan = kept.select("customer_id", "segments")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
