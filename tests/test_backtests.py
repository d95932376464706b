"""Forecast and monitoring jobs against their reference SQL, and calibration against plain pooling."""

from __future__ import annotations

import random

import numpy as np
import pytest

from flightrisk.operators import backtest, monitoring
from flightrisk.plans import backtests
from flightrisk.plans import monitoring as jobs
from flightrisk.plans import streams
from flightrisk.plans.backtest_sql import STATEMENTS
from frames import assert_frames_match, duck_for

JOBS = {
    "carrier_route_paradox": jobs.carrier_route_paradox,
    "rate_revisions": jobs.rate_revisions,
    "denial_estimate": jobs.denial_estimate,
    "feature_drift": jobs.feature_drift,
    "flight_history": jobs.flight_history,
    "validated_thresholds": backtests.validated_thresholds,
    "claim_backtest": backtests.claim_backtest,
    "forecast_scores": backtests.forecast_scores,
    "stream_forecast_quality": streams.stream_forecast_quality,
}


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    assert_frames_match(JOBS[name](spark, base).toPandas(), duck_for(base).execute(STATEMENTS[name]).df())


def pool(rows):
    """(score, value) of each distinct score after merging neighbours that fall."""
    blocks = []
    for score in sorted({s for s, _ in rows}):
        labels = [y for s, y in rows if s == score]
        blocks.append([sum(labels), len(labels), [score]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            total, n, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + scores]
    return [(s, total / n) for total, n, scores in blocks for s in scores]


def test_calibration_equals_plain_pooling(spark):
    rng = random.Random(2)
    seen = [("a", round(rng.random(), 2), 0) for _ in range(400)]
    seen = [(m, s, int(rng.random() < s * s)) for m, s, _ in seen] + [("b", 0.5, 1), ("b", 0.5, 0)]
    new = [(m, i / 50) for m in "abc" for i in range(-2, 55)]
    out = backtest.calibrate(spark.createDataFrame(seen, "model string, score double, label int"),
                             spark.createDataFrame(new, "model string, score double")).collect()
    assert len(out) == len(new)
    for model in "ab":
        x, y = zip(*pool([(s, label) for m, s, label in seen if m == model]))
        got = sorted((r.score, r.p_calibrated) for r in out if r.model == model)
        assert [p for _, p in got] == pytest.approx(np.interp([s for s, _ in got], x, y))
    assert all(r.p_calibrated is None for r in out if r.model == "c")


def test_calibrated_scores_of_a_folder(spark, sf_odd):
    rows = backtests.calibrated_scores(spark, sf_odd).toPandas()
    assert len(rows) and not rows.duplicated(["model", "row_id"]).any() and rows.p_calibrated.between(0, 1).all()
    means = rows.groupby(["model", "route"]).ev.transform("mean")
    assert np.allclose(means, rows.route_ev, equal_nan=True)


def test_a_reversal_is_found(spark):
    """Made-up flights: A is better than B on both routes but flies the bad one more often."""
    flights = [("A", "X", "Y", late) for late in [1] * 40 + [0] * 60] + [("A", "X", "Z", 0)] * 10
    flights += [("B", "X", "Y", late) for late in [1] * 5 + [0] * 5] + [("B", "X", "Z", late) for late in [1] * 5 + [0] * 95]
    clean = spark.createDataFrame(flights, "airline_code string, origin string, destination string, is_eu261_eligible int")
    row = monitoring.carrier_route_gaps(clean).first()
    assert row.crude_gap > 0 > row.adjusted_gap and row.is_reversed and row.n_routes == 2


def test_calibration_sorts_a_bounded_number_of_scores_at_once(spark, monkeypatch):
    from flightrisk.operators import backtest, joins

    monkeypatch.setattr(joins, "ROWS_PER_PARTITION", 50)
    counts = backtest.score_counts(spark.range(500).selectExpr("'a' as model", "id / 1000 as score", "int(id % 2) as label"))
    assert counts.rdd.getNumPartitions() == 10 and counts.count() == 500
