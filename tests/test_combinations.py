"""Combinations of segments against a count of every set that users hold."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from partflow.plans.combinations import frequent_combinations

# made up for the test: sets of segments that users hold, with how many users hold each
HELD = {"a": [("1 2 3 4", 6), ("1 2 3", 3), ("2 3", 5), ("10 2", 4), ("9", 30), ("", 2), ("4 5", 1)],
        "b": [("1 2", 2), ("7", 1)], None: []}


def users_and_sets():
    for customer, groups in HELD.items():
        for i, (held, n) in enumerate(groups):
            for j in range(n):
                yield customer, f"{i}-{j}", held.split()


@pytest.mark.parametrize("min_share,min_users", [(0.0, 1), (0.01, 4), (0.2, 1), (6 / 49, 1), (0.0, 100)])
def test_every_combination_with_enough_users_is_found(spark, tmp_path, min_share, min_users):
    audience, count = Counter(), defaultdict(int)
    for customer, _, held in users_and_sets():
        audience[customer] += bool(held)
        for size in range(2, len(held) + 1):
            for chosen in combinations(sorted(held), size):
                count[customer, chosen] += 1
    want = {(c, s, n, n / audience[c]) for (c, s), n in count.items() if n >= min_users and n / audience[c] >= min_share}
    members = spark.createDataFrame([(c, u, s) for c, u, held in users_and_sets() for s in held], "customer_id string, user_id string, segment string")
    got = [(r.customer_id, tuple(r.segments), r.users, r.share) for r in frequent_combinations(members, f"{tmp_path}/w", min_share, min_users).collect()]
    assert len(got) == len(set(got)) and set(got) == want
