"""Departures from segments: when they are reported, withdrawn and repeated."""

import datetime as dt

from partflow.operators.latest import Snapshots
from partflow.streaming.departures import departures, merge_reports


def lines(spark, *rows):
    """Made-up feed lines: day of March, user, segments."""
    return spark.createDataFrame([(f"dt=2026-03-{day:02d}/f", f'{{"customerId":"c","userId":"{user}","segments":{held}}}' if user else "junk")
                                  for day, user, held in rows], "path string, line string")


def left(spark, root):
    return sorted((r.user_id, r.segment, r.last_dt.day, r.left_dt - r.last_dt == dt.timedelta(3), r.left_batch)
                  for r in departures(spark, root, 3).collect())


def test_departures_are_due_without_a_record_of_the_user_and_can_be_withdrawn(spark, tmp_path):
    root = f"{tmp_path}/t"
    assert left(spark, root) == []
    state = Snapshots(spark, root)
    first = lines(spark, (1, "a", "[1, \"2\", null]"), (1, "b", "[1]"), (3, "a", "[\"1\"]"))
    merge_reports(state, first, 0, 3)
    assert left(spark, root) == []
    merge_reports(state, lines(spark, (4, None, None)), 1, 3)  # no record, but a newer file
    assert left(spark, root) == [("a", "2", 1, True, 1), ("b", "1", 1, True, 1)]
    merge_reports(Snapshots(spark, root), lines(spark, (4, None, None)), 1, 3)  # the same batch after a stop
    merge_reports(state, first, 2, 3)  # repeated lines
    assert left(spark, root) == [("a", "2", 1, True, 1), ("b", "1", 1, True, 1)]
    merge_reports(state, lines(spark, (2, "b", "[1]")), 3, 3)  # a late file
    assert left(spark, root) == [("a", "2", 1, True, 1)]
    merge_reports(state, lines(spark, (6, "a", "[2]")), 4, 3)
    assert left(spark, root) == [("a", "1", 3, True, 4), ("b", "1", 2, True, 4)]
