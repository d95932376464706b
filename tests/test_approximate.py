"""Approximate aggregates stay within their stated error of the exact values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flightrisk.plans import common, eda


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_percentile_ranks_within_one_percent(spark, request, folder):
    base = request.getfixturevalue(folder)
    approx = {(r.airline_code, r.year): r for r in eda.approx_delay_percentiles(spark, base).collect()}
    clean = common.clean(spark, base).select("airline_code", "year", "delay_minutes").collect()
    groups: dict = {}
    for r in clean:
        groups.setdefault((r.airline_code, r.year), []).append(r.delay_minutes)
    assert set(groups) == set(approx)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert approx[key].n_flights == n
        for q, field in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = getattr(approx[key], field)
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(rk - q * n) for rk in ranks) <= max(1.0, 0.01 * n) + 1


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_distinct_routes_within_five_percent(spark, request, folder):
    base = request.getfixturevalue(folder)
    approx = {(r.airline_code, r.year): r.n_routes for r in eda.approx_distinct_routes(spark, base).collect()}
    route = F.concat(F.upper("origin"), F.lit("-"), F.upper("destination"))
    exact = {
        (r.airline_code, r.year): r.n
        for r in common.clean(spark, base).groupBy("airline_code", "year").agg(F.countDistinct(route).alias("n")).collect()
    }
    assert set(exact) == set(approx)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n + 0.5
