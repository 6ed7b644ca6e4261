"""Near-duplicate segments against exact Jaccard values of all pairs."""

import json

from partflow.plans.segments import segment_similarity_approx


def test_finds_pairs_at_the_threshold(spark, tmp_path):
    rows = []  # made up for the test: segments 2i and 2i + 1 share 2 of 4 users, 1000 and 1001 are equal
    for i in range(60):
        for user, segments in (("a", [2 * i]), ("b", [2 * i, 2 * i + 1]), ("c", [2 * i, 2 * i + 1]), ("d", [2 * i + 1])):
            rows.append((f"{user}{i}", segments))
    rows.append(("z", [1000, 1001]))
    lines = [(n, "dt=2026-03-04/f.json", n, json.dumps({"customerId": "c", "userId": u, "segments": s}))
             for n, (u, s) in enumerate(rows)]
    spark.createDataFrame(lines, "line_id long, path string, line_no int, line string").write.parquet(
        str(tmp_path / "segment_lines.parquet"))
    pairs = segment_similarity_approx(spark, str(tmp_path))
    assert not [f for f in pairs.inputFiles() if "segment_lines" in f]  # the feed was read once, not by every branch
    found = {(r.segment_a, r.segment_b): r.jaccard for r in pairs.collect()}
    assert found.pop(("1000", "1001")) == 1.0
    assert set(found) <= {(str(2 * i), str(2 * i + 1)) for i in range(60)} and set(found.values()) == {0.5}
    assert len(found) >= 57
