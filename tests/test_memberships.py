"""Change files, period reach, audience plans and line ends, beyond what their SQL states."""

import gzip
import os
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from partflow.plans import changes, exports, memberships, memberships_sql, period_reach
from partflow.sources.json import parse_profile_lines, parse_segment_lines
from partflow.tables import read_table


def test_change_files_rebuild_the_daily_files(spark, small_tables, tmp_path):
    lines = read_table(spark, small_tables, "segment_lines", "path", "line")
    accounts = read_table(spark, small_tables, "accounts", "customer_id", "status")
    exports.run_daily_export(spark, lines, accounts, f"{tmp_path}/full", f"{tmp_path}/staging")
    found = changes.run_change_export(spark, lines, accounts, f"{tmp_path}/changes", f"{tmp_path}/staging")
    files = defaultdict(dict)
    for path in sorted(Path(tmp_path, "full").glob("dt=*/*.gz")):
        files[path.name.removesuffix("-user.tsv.gz")][path.parent.name] = gzip.open(path, "rt", newline="\n").read().splitlines()
    n_files = 0
    for customer, days in files.items():
        now = Counter()
        for day, want in days.items():
            changed = Path(tmp_path, "changes", day, f"{customer}-changes.tsv.gz")
            if changed.exists():
                n_files += 1
                rows = [x.split("\t", 1) for x in gzip.open(changed, "rt", newline="\n").read().splitlines()]
                gone = {user for mark, user in rows if mark == changes.REMOVE}
                now = Counter({x: n for x, n in now.items() if x.split("\t")[0] not in gone}) + Counter(x for mark, x in rows if mark == changes.ADD)
            assert now == Counter(want), (customer, day)
    assert n_files == len(list(Path(tmp_path, "changes").glob("dt=*/*.gz"))) == found.select("customer_id", "dt").distinct().count() > 20


def test_reach_within_any_period_is_close_to_exact(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    got = {tuple(r)[:5]: tuple(r)[5:] for r in period_reach.segment_reach_any_period(spark, tables).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW segment_lines AS SELECT * FROM read_parquet('{tables}/segment_lines.parquet')")
    con.execute("CREATE TABLE questions (first_dt DATE, last_dt DATE, segment_a VARCHAR, segment_b VARCHAR)")
    con.executemany("INSERT INTO questions VALUES (?, ?, ?, ?)", [list(q) for q in period_reach.QUESTIONS])
    exact = {r[:5]: r[5:] for r in con.execute(memberships_sql.PERIOD_REACH_SQL).fetchall()}
    assert set(got) == set(exact) and len(exact) > 5
    for key, (a, b, either, both) in exact.items():
        assert all(abs(x - y) <= 0.1 * y for x, y in zip(got[key][:3], (a, b, either)))
        assert abs(got[key][3] - both) <= 0.1 * either


def test_summaries_added_twice_or_late_change_nothing_else(spark, tmp_path):
    def lines(day, users):
        return spark.createDataFrame([(f"dt={day}/f", f'{{"customerId":"c","userId":"{u}","segments":[1,"2"]}}') for u in users], "path string, line string")

    def reach(first, last):
        return [tuple(r)[5:] for r in period_reach.period_reach(spark, f"{tmp_path}/t", [(first, last, "1", "9")]).collect()]

    period_reach.add_daily_summaries(lines("2026-03-01", "abc"), f"{tmp_path}/t")
    period_reach.add_daily_summaries(lines("2026-03-02", "cd"), f"{tmp_path}/t")
    assert reach("2026-03-01", "2026-03-02") == [(4, 0, 4, 0)] and reach("2026-03-02", "2026-03-02") == [(2, 0, 2, 0)]
    period_reach.add_daily_summaries(lines("2026-03-01", "abcxy"), f"{tmp_path}/t")
    assert reach("2026-03-01", "2026-03-01") == [(5, 0, 5, 0)] and reach("2026-03-02", "2026-03-02") == [(2, 0, 2, 0)]
    assert reach("2026-04-01", "2026-04-02") == []


def test_audience_plan_is_the_greedy_choice(spark, small_tables):
    segments = defaultdict(lambda: defaultdict(set))
    for r in memberships.memberships(memberships.segment_objects(spark, small_tables)).select("customer_id", "segment", "user_id").collect():
        segments[r.customer_id][r.segment].add(r.user_id)
    want = []
    for customer, of in segments.items():
        reached = set()
        for rank in range(1, 4):
            best = min(of, key=lambda s: (-len(of[s] - reached), s.encode()))
            if not of[best] - reached:
                break
            added = len(of[best] - reached)
            reached |= of[best]
            want.append((customer, rank, best, added, len(reached)))
    assert sorted(map(tuple, memberships.segment_audience_plan(spark, small_tables, 3).collect())) == sorted(want)


@pytest.mark.parametrize("parse", [parse_segment_lines, parse_profile_lines])
def test_only_one_whole_object_counts(spark, parse):
    # made up for the test: objects followed by text, brackets or more objects
    good = ['{"id":"a"}', ' {"userId":"b"} ', "{}", '{"id":null}']
    bad = ['{},{}] junk', '{"id":"a"},{}', '{}]', '{} {}', '[{}]', '{"id":"a"', "", "null", '{},{"id":"x"}] ', '"a"', "1"]
    frame = spark.createDataFrame([(x,) for x in good + bad], "line string")
    assert [r.line for r in parse(frame).where(F.col("is_object")).collect()] == good
