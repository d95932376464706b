"""Mined negatives against a search over all scores."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from flightrisk.llm import negatives as N

SCHEMA = "vec_id bigint, embedding array<float>, label int, score double, rank string"


def usable(rows):
    """The rule for odd rows, written out: finite vectors only, and one row for each id."""
    ok = {}
    for vec_id, vector, label, *_ in rows:
        if None in (vec_id, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        ok[vec_id] = min(ok.get(vec_id, (label, vector)), (label, vector))
    return ok


def search(rows, positives, negatives):
    ok, out = usable(rows), set()
    for anchor, (label, vector) in ok.items():
        if anchor % 4:
            continue
        q = [math.floor(256 * x) for x in vector]
        scores = sorted((-sum(a * math.floor(256 * b) for a, b in zip(q, v)), i, other)
                        for i, (other, v) in ok.items() if i != anchor and len(v) == len(vector))
        for p, i, _ in [s for s in scores if s[2] == label][:positives]:
            fits = [s for s in scores if s[2] != label and -50 * p <= -100 * s[0] <= -95 * p][:negatives]
            out |= {(anchor, i, n + 1, j, -p, -s) for n, (s, j, _) in enumerate(fits)}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    eighths = lambda n: [rng.randrange(-4, 9) / 8 for _ in range(n)]
    made = [(i, eighths(4), rng.randrange(3), 0.0, "r") for i in range(120)]
    made += [(i, [0.5, 0.5, 0.25, 0.0], i % 3, 0.0, "r") for i in range(120, 180)]  # many equal vectors
    made += [(200, None, 1, 0.0, "r"), (204, [0.5, None, 0.5, 0.5], 1, 0.0, "r"), (208, [float("nan")] * 4, 1, 0.0, "r"),
             (212, [float("inf")] * 4, 1, 0.0, "r"), (216, [0.5] * 4, None, 0.0, "r"), (None, [0.5] * 4, 1, 0.0, "r"),
             (220, [], 1, 0.0, "r"), (224, [0.5] * 3, 1, 0.0, "r"), (225, [0.5] * 3, 1, 0.0, "r"), (226, [0.25] * 3, 2, 0.0, "r"),
             (228, [0.0] * 4, 1, 0.0, "r"), *made[:5], (8, [0.75] * 4, 2, 0.0, "r")]
    return made


@pytest.mark.parametrize("cell", [8192, 16])
def test_equals_a_search_over_all_scores(spark, rows, monkeypatch, cell):
    monkeypatch.setattr(N, "VECTORS_PER_CELL", cell)
    monkeypatch.setattr(N, "ANCHORS_PER_CELL", cell)
    found = N.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 4 == 0).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == search(rows, 5, 3)


def test_no_vectors(spark):
    assert N.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_scores_beyond_doubles_stay_exact():
    import numpy as np

    big = np.array([[2.0**30 + 1, 1.0]])
    assert N._scores(big, big)[0, 0] == (2**30 + 1) ** 2 + 1
