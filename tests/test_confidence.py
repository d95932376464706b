"""Bootstrap intervals against plain resampling with the same and with other weights."""

from __future__ import annotations

import random

import numpy as np
import pytest

from flightrisk.operators import confidence

SCHEMA = "model string, row_id bigint, score double, label int"


def precision(rows, weight) -> float | None:
    """Average precision of (row_id, score, label) rows, each counted ``weight[row_id]`` times."""
    positives = sum(weight[i] for i, _, y in rows if y)
    if not positives:
        return None
    tp = seen = area = 0
    for score in sorted({s for _, s, _ in rows}, reverse=True):
        tied = [(weight[i], y) for i, s, y in rows if s == score]
        gained = sum(w for w, y in tied if y)
        tp, seen = tp + gained, seen + sum(w for w, _ in tied)
        area += gained * tp / seen if gained else 0
    return area / positives


def made_up_scores(seed: int, flights: int = 400) -> dict[str, list]:
    """Scores with many ties, of three models of falling skill, for random labels."""
    rng = random.Random(seed)
    labels = {i: int(rng.random() < 0.2) for i in range(flights)}
    tied = lambda s: 0.5 if 0.3 < s < 0.6 else round(s, 2)
    return {m: [(i, tied(skill * y + (1 - skill) * rng.random()), y) for i, y in labels.items()]
            for m, skill in (("good", 0.5), ("fair", 0.2), ("poor", 0.0))}


def table(spark, scores):
    return spark.createDataFrame([(m, *row) for m, rows in scores.items() for row in rows], SCHEMA)


@pytest.mark.parametrize("cell_rows", [7, 60, 50_000])
def test_every_resample_equals_plain_counting(spark, tmp_path, monkeypatch, cell_rows):
    monkeypatch.setattr(confidence, "CELL_ROWS", cell_rows)
    scores = made_up_scores(1) | {"hopeless": [(i, 0.5, 0) for i in range(50)], "single": [(3, 0.1, 1)]}
    df = table(spark, scores)
    confidence.into_cells(df, df.count()).write.parquet(f"{tmp_path}/cells")
    got = confidence.resampled_precision(spark.read.parquet(f"{tmp_path}/cells"), 20, 7).collect()
    assert len(got) == 21 * len(scores)
    weights = np.hstack([confidence.resample_weights(np.arange(400), 7, b) for b in range(2)])
    for r in got:
        w = np.ones(400, int) if r.resample == 0 else weights[:, r.resample - 1]
        assert r.n == sum(w[i] for i, _, _ in scores[r.model])
        expected = precision(scores[r.model], w)
        assert r.auc_pr == (None if expected is None else pytest.approx(float(expected), abs=1e-9))


def test_weights_follow_the_poisson_law():
    w = confidence.resample_weights(np.arange(20_000), 1, 3)
    assert abs(w.mean() - 1) < 0.01 and abs(w.var() - 1) < 0.02
    assert np.abs(np.corrcoef(w.T) - np.eye(16)).max() < 0.04


def test_intervals_match_drawing_with_replacement(spark):
    scores = made_up_scores(2)
    df = table(spark, scores | {"hopeless": [(i, 0.5, 0) for i in range(50)]})
    cells = confidence.into_cells(df, df.count()).checkpoint()
    got = {r.model: r for r in confidence.metric_confidence(confidence.resampled_precision(cells, 512, 42)).collect()}
    rng, drawn = np.random.default_rng(0), []
    for _ in range(1000):
        w = np.bincount(rng.integers(0, 400, 400), minlength=400)
        drawn.append([precision(scores[m], w) for m in ("good", "fair", "poor")])
    drawn = np.array(drawn)
    for k, model in enumerate(("good", "fair", "poor")):
        for name, values in (("auc_pr", drawn[:, k]), ("gap", drawn[:, 0] - drawn[:, k])):
            low, high = np.percentile(values, [2.5, 97.5])
            assert abs(got[model][f"{name}_low"] - low) <= 0.15 * (high - low)
            assert abs(got[model][f"{name}_high"] - high) <= 0.15 * (high - low)
    assert got["good"].gap == 0 and got["poor"].gap_low > 0
    assert got["hopeless"].n_flights == 50 and all(v is None for v in got["hopeless"][2:])
