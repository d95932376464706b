"""Similar lines inside large groups of near copies, against comparing every pair."""

from __future__ import annotations

import random
from itertools import combinations

from flightrisk.llm import lines


def test_links_in_groups_of_near_copies_match_all_pairs(spark):
    draw = random.Random(7)
    made = []
    for group in range(4):
        base = [f"g{group}w{i}" for i in range(30)]
        for _ in range(12):
            line = list(base)
            for at in draw.sample(range(30), draw.randint(0, 6)):
                line[at] = f"x{draw.randint(0, 40)}"
            made.append(" ".join(line))
    made = list(dict.fromkeys(made))
    expected_links, expected_removed = [0] * len(made), [0] * len(made)
    for a, b in combinations(range(len(made)), 2):
        one, two = set(made[a].split()), set(made[b].split())
        if 5 * len(one & two) >= 4 * len(one | two):
            expected_links[a] += 1
            expected_links[b] += 1
            expected_removed[b] = 1
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in lines.count_repeated_lines(docs).collect()}
    assert 0 < sum(expected_removed) < len(made)
    assert [found[i]["n_links"] for i in range(len(made))] == expected_links
    assert [found[i]["n_removed"] for i in range(len(made))] == expected_removed
