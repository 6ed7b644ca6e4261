import itertools
import random

from pyspark.sql import functions as F

from partflow.operators.basic import count_matching, filter_keys, group_concat, preview
from partflow.operators.latest import KeyedTable, newest_per_key
from partflow.operators.pairs import pair_overlap
from partflow.plans.text import line_match_counts, text_lines


def test_count_matching_is_literal_and_per_line(spark):
    lines = spark.createDataFrame([("aaa",), ("a.*b",), ("",), ("xyz",), ("A",)], "line string")
    got = {r.term: r.lines for r in count_matching(lines, "line", ["a", ".*", "b", "a"]).collect()}
    assert got == {"a": 2, ".*": 1, "b": 1}


def test_text_lines_split_on_lf_only(spark):
    docs = spark.createDataFrame([("a\nb\n",), ("",), ("\n",), ("x\n\ny",), ("tail",)], "t string")
    got = [r[0] for r in docs.select(text_lines(F.col("t"))).collect()]
    assert got == [["a", "b"], [], [""], ["x", "", "y"], ["tail"]]


def test_line_match_counts_over_text_files(spark, tmp_path):
    (tmp_path / "one.txt").write_text("apple\nbanana\n\nAB\n")
    (tmp_path / "two.txt").write_text("cab")
    (tmp_path / "empty.txt").write_text("")
    row = line_match_counts(spark.read.text(str(tmp_path))).first()
    assert (row.lines, row.lines_a, row.lines_b) == (5, 3, 2)


def test_filter_keys_empty_list_keeps_nothing(spark):
    df = spark.createDataFrame([("a",), ("b",)], "k string")
    assert filter_keys(df, "k", []).count() == 0
    assert filter_keys(df, "k", ["b"]).count() == 1


def test_group_concat_sorts_keeps_duplicates_and_null_group(spark):
    df = spark.createDataFrame([("g", "b"), ("g", "a"), ("g", "b"), ("g", None), (None, "z"),
                                ("h", None)], "k string, v string")
    got = {r.key: (r.ids, r.n) for r in group_concat(df, "k", "v").collect()}
    assert got == {"g": ("a,b,b", 4), None: ("z", 1), "h": ("", 1)}


def test_preview_with_order_is_repeatable(spark):
    df = spark.createDataFrame([(str(i),) for i in range(50)], "v string")
    assert [r.v for r in preview(df, 3, ["v"]).collect()] == ["0", "1", "10"]


def brute_force_pairs(rows, min_shared):
    members = {}
    for g, item, m in rows:
        if item is not None and m is not None:
            members.setdefault((g, item), set()).add(m)
    out = {}
    for (g1, a), (g2, b) in itertools.combinations(sorted(members), 2):
        if g1 != g2 or a == b:
            continue
        a, b = sorted([a, b], key=lambda s: (int(s), s))
        shared = len(members[(g1, a)] & members[(g1, b)])
        if shared >= min_shared:
            out[(g1, a, b)] = (shared, len(members[(g1, a)]), len(members[(g1, b)]))
    return out


def test_pair_overlap_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["c1", "c2"]), str(rnd.choice([5, 40, 300, 1000, 2])),
             f"u{rnd.randrange(30)}") for _ in range(400)]
    rows += [("c1", None, "u1"), ("c1", "5", None)]
    df = spark.createDataFrame(rows, "g string, item string, m string")
    for min_shared in (1, 4):
        got = pair_overlap(df, ["g"], "item", "m",
                           sort_key=lambda c: c.try_cast("decimal(38,0)"), min_shared=min_shared)
        got = {(r.g, r.item_a, r.item_b): (r.shared, r.members_a, r.members_b) for r in got.collect()}
        assert got == brute_force_pairs(rows, min_shared)


def test_newest_per_key_prefers_greater_order_and_nulls_lowest(spark):
    df = spark.createDataFrame([("k", None, 1, "old"), ("k", 5, 0, "new"), ("k", 5, -1, "tie"),
                                ("j", None, 1, "only")], "key string, o1 int, o2 int, v string")
    got = {r.key: r.v for r in newest_per_key(df, ["key"], ["o1", "o2"], ["v"]).collect()}
    assert got == {"k": "new", "j": "only"}


def test_keyed_table_merge_is_idempotent_and_order_free(spark, tmp_path):
    rows = [("k1", 1, "a"), ("k1", 3, "c"), ("k2", 2, "b"), ("k1", 2, "b"), ("k3", 1, "x")]
    batches = [rows[:2], rows[2:]]
    schema = "key string, o int, v string"
    forward = KeyedTable(spark, str(tmp_path / "f"), ["key"], ["o"], ["v"])
    for b in batches:
        forward.merge(spark.createDataFrame(b, schema))
    backward = KeyedTable(spark, str(tmp_path / "b"), ["key"], ["o"], ["v"])
    for b in reversed(batches):
        backward.merge(spark.createDataFrame(b, schema))
    backward.merge(spark.createDataFrame(batches[0], schema))
    result = sorted(tuple(r) for r in forward.read().select("key", "o", "v").collect())
    assert result == sorted(tuple(r) for r in backward.read().select("key", "o", "v").collect())
    assert result == [("k1", 3, "c"), ("k2", 2, "b"), ("k3", 1, "x")]


def test_minhash_pairs_find_near_duplicates(spark):
    from partflow.operators.similarity import minhash_signatures, similar_pairs
    rnd = random.Random(3)
    base = {f"u{i}" for i in range(200)}
    sets = {"1": base, "2": set(list(base)[:190]) | {"x1"}, "3": {f"v{i}" for i in range(150)},
            "4": {f"v{i}" for i in range(150)} | {f"w{i}" for i in range(150)}, "5": {"solo"}}
    rows = [("c", item, m) for item, members in sets.items() for m in members]
    rows += [("c", "1", rnd.choice(sorted(base))) for _ in range(50)]  # repeated memberships
    df = spark.createDataFrame(rows, "g string, item string, m string")
    sigs = minhash_signatures(df, ["g"], "item", "m", num_hashes=128)
    got = {(r.item_a, r.item_b): r.jaccard for r in
           similar_pairs(sigs, ["g"], "item", bands=32, threshold=0.4).collect()}
    exact = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
             for a in sets for b in sets if int(a) < int(b)}
    assert {p for p, j in exact.items() if j >= 0.6} <= set(got)
    assert all(abs(got[p] - exact[p]) < 0.2 for p in got)
    assert all(exact[p] >= 0.2 for p in got)


def test_keyed_table_keeps_the_newest_rows_and_two_copies(spark, tmp_path):
    rnd = random.Random(11)
    rows = [(f"k{rnd.randrange(20)}", rnd.randrange(1000), f"v{i}") for i in range(300)]
    table = KeyedTable(spark, str(tmp_path / "t"), ["key"], ["o"], ["v"])
    for start in range(0, 300, 50):
        table.merge(spark.createDataFrame(rows[start:start + 50], "key string, o int, v string"))
    want = {}
    for key, o, v in rows:
        if key not in want or (o, v) > want[key]:
            want[key] = (o, v)
    got = {r.key: (r.o, r.v) for r in table.read().collect()}
    assert {k: o for k, (o, _) in got.items()} == {k: o for k, (o, _) in want.items()}
    assert sorted(x.name for x in (tmp_path / "t").iterdir()) == ["snapshot-5", "snapshot-6"]


def test_keyed_table_ignores_an_incomplete_copy(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["key"], ["o"], ["v"])
    table.merge(spark.createDataFrame([("k", 1, "a")], "key string, o int, v string"))
    # a folder left behind by a write that died on the way
    (tmp_path / "t" / "writing-0" / "rows").mkdir(parents=True)
    (tmp_path / "t" / "writing-0" / "rows" / "part-0.parquet").write_bytes(b"partial")
    table.merge(spark.createDataFrame([("k", 2, "b")], "key string, o int, v string"))
    assert [(r.key, r.o, r.v) for r in table.read().collect()] == [("k", 2, "b")]


def test_filters_on_substrings_and_presence(spark):
    from partflow.operators.basic import filter_contains, filter_not_null
    df = spark.createDataFrame([("a.b", [1]), ("ab", None), ("A.B", [])], "t string, s array<int>")
    assert [r.t for r in filter_contains(df, "t", "a.").collect()] == ["a.b"]
    assert sorted(r.t for r in filter_not_null(df, "s").collect()) == ["A.B", "a.b"]


def test_keyed_table_works_in_sessions_without_success_files(spark, tmp_path):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        table = KeyedTable(spark, str(tmp_path / "t"), ["key"], ["o"], ["v"])
        table.merge(spark.createDataFrame([("a", 1, "x")], "key string, o int, v string"))
        merged = table.merge(spark.createDataFrame([("a", 2, "y"), ("b", 1, "z")], "key string, o int, v string"))
        assert {(r.key, r.v) for r in merged.collect()} == {("a", "y"), ("b", "z")}
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
