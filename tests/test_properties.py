"""Properties that hold for any input: partitioning independence, idempotence,
disjoint splits, no label leakage, reproducible draws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flightrisk.config import SimulationConfig
from flightrisk.operators import cleaning, features, value
from flightrisk.plans import common


def test_dedup_is_idempotent(spark, sf_odd):
    once = cleaning.dedup_flights(common.clean(spark, sf_odd))
    assert once.count() == cleaning.dedup_flights(once).count()


def test_clean_is_independent_of_partitioning(spark, sf_small):
    raw = common.flights(spark, sf_small)
    a = sorted(cleaning.clean_flights(raw).select("row_id").collect())
    b = sorted(cleaning.clean_flights(raw.repartition(7)).select("row_id").collect())
    assert a == b


def test_year_splits_are_disjoint(spark, sf_small):
    df = features.assign_split(common.clean(spark, sf_small))
    per_year = df.groupBy("year").agg(F.countDistinct("split").alias("k")).filter("k > 1")
    assert per_year.count() == 0


def test_stratified_split_counts(spark, sf_small):
    df = features.split_stratified(common.clean(spark, sf_small))
    counts = {(r[0], r[1]): r[2] for r in df.groupBy("is_eu261_eligible", "split").count().collect()}
    for label in (0, 1):
        m = sum(v for (lab, _), v in counts.items() if lab == label)
        assert abs(counts.get((label, "train"), 0) - 0.70 * m) <= 1
        rest = m - counts.get((label, "train"), 0)
        assert abs(counts.get((label, "val"), 0) - rest / 2) <= 1
    again = features.split_stratified(common.clean(spark, sf_small).repartition(3))
    assert sorted(df.collect()) == sorted(again.collect())


def test_later_labels_do_not_change_rates(spark, sf_small):
    df = features.assign_split(common.clean(spark, sf_small)).withColumn("route", features.route_key())
    flipped = df.withColumn(
        "is_eu261_eligible",
        F.when(F.col("split") != "train", 1 - F.col("is_eu261_eligible")).otherwise(F.col("is_eu261_eligible")),
    )
    cols = ["row_id", *features.RATE_KEYS]
    a = sorted(features.historical_rates(df).select(*cols).collect())
    b = sorted(features.historical_rates(flipped).select(*cols).collect())
    assert a == b


def test_draws_survive_repartitioning(spark):
    df = spark.createDataFrame(
        [(i, 0.2, 1200.0 + i) for i in range(6)], "scenario_id bigint, p_delay double, distance_km double"
    )
    for c in ("ticket_price_eur", "transport_cost_eur", "hourly_wage_eur", "hours_invested", "p_claim_denied"):
        df = df.withColumn(c, F.lit(None).cast("double"))
    sim = SimulationConfig(n_draws=200)
    a = sorted(value.ev_uncertainty(df, sim).collect())
    b = sorted(value.ev_uncertainty(df.repartition(5), sim).collect())
    assert a == b


def test_draw_distributions(spark):
    df = spark.createDataFrame([(1, 0.3, 1200.0)], "scenario_id bigint, p_delay double, distance_km double")
    for c in ("ticket_price_eur", "transport_cost_eur", "hourly_wage_eur", "hours_invested", "p_claim_denied"):
        df = df.withColumn(c, F.lit(None).cast("double"))
    draws = value.ev_uncertainty(df)
    s = draws.agg(*[F.avg(c).alias(c) for c in ("p_delay", "p_claim_denied", "transport_cost", "hours_invested",
                                                   "hourly_wage")]).first()
    n = 10_000
    assert s.p_delay == pytest.approx(0.3, abs=4 * 0.02 / n ** 0.5)
    assert s.p_claim_denied == pytest.approx(0.325, abs=4 * (0.35 / 12 ** 0.5) / n ** 0.5)
    assert s.transport_cost == pytest.approx(25.0, abs=4 * 5 / n ** 0.5)
    assert s.hours_invested == pytest.approx(8.0, abs=4 * 1.5 / n ** 0.5)
    assert s.hourly_wage == pytest.approx(8.87, abs=4 * 2 / n ** 0.5 + 0.01)
    risk = value.ev_risk_summary(df).first()
    exact = draws.agg(F.avg("ev").alias("m"), F.percentile("ev", 0.05).alias("p5")).first()
    assert risk.mean_ev == pytest.approx(exact.m, abs=1e-6)
    assert risk.p5 == pytest.approx(exact.p5, abs=2.0)


def test_clean_years_match_deduplicated_years(spark, sf_odd):
    from flightrisk.operators.cleaning import clean_years

    years = features.distinct_years(common.clean(spark, sf_odd))
    assert sorted(years) == clean_years(common.flights(spark, sf_odd))
