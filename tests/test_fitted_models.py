"""Early stopping, walk-forward tests, tuning and the jobs that fit models, with small ensembles."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from flightrisk.config import DEFAULT_MODELS
from flightrisk.operators import models as ML
from flightrisk.plans import models
from flightrisk.sources.store import TableStore

SMALL = replace(DEFAULT_MODELS, forest_trees=5, forest_depth=3, boost_rounds=12, boost_depth=2, boost_step=0.3, boost_patience=3)


def average_precision(scores, labels) -> float:
    order = np.argsort(-np.asarray(scores), kind="stable")
    s, y = np.asarray(scores)[order], np.asarray(labels)[order]
    last = np.append(np.flatnonzero(np.diff(s)), len(s) - 1)
    tp = np.cumsum(y)[last]
    return float((np.diff(np.append(0, tp)) / y.sum() * tp / (last + 1)).sum())


@pytest.fixture(scope="module")
def noisy(spark):
    """Made-up rows whose labels follow two columns, a third of them for validation."""
    rng = random.Random(4)
    points = [(i, rng.random(), rng.random()) for i in range(900)]
    rows = [(i, x, y, int((x + y > 1.3) != (rng.random() < 0.1))) for i, x, y in points]
    table = spark.createDataFrame(rows, "row_id bigint, x double, y double, is_eu261_eligible int")
    return table.where("row_id % 3 > 0"), table.where("row_id % 3 = 0")


def test_patience_stops_at_the_best_round_so_far():
    assert ML.patient_rounds([0.1, 0.3, 0.2, 0.2, 0.9], patience=3) == 2 + 3
    assert ML.patient_rounds([0.1, 0.3, 0.2, 0.2, 0.2, 0.9], patience=3) == 2
    assert ML.patient_rounds([None, None], patience=3) == 1


def test_early_stopping_follows_average_precision(spark, noisy):
    train, val = noisy
    prep = PipelineModel(stages=[VectorAssembler(inputCols=["x", "y"], outputCol="features")])
    both = ML.fit_boosted(prep, train, val, ML.class_weights(train).first().asDict(), TableStore(spark), SMALL)
    full, stopped = both["gbt"].stages[-1], both["gbt_early_stop"].stages[-1]
    rows = prep.transform(val).select("features", "is_eu261_eligible").collect()
    trees, weights = full.trees, full.treeWeights
    added = np.array([[w * t.predict(r.features) for t, w in zip(trees, weights)] for r in rows]).cumsum(axis=1)
    labels = [r.is_eu261_eligible for r in rows]
    keep = ML.patient_rounds([average_precision(m, labels) for m in added.T], SMALL.boost_patience)
    assert stopped.getNumTrees == keep
    path = ML.save_model(both["gbt_early_stop"], TableStore(spark), "stopped")
    p = [r[0] for r in PipelineModel.load(path).transform(val).select(vector_to_array("probability")[1]).collect()]
    assert p == pytest.approx(1 / (1 + np.exp(-2 * added[:, keep - 1])))
    assert average_precision(p, labels) > 0.6


def test_trees_are_fitted_on_all_cores(spark):
    rows = spark.range(0, 20_000, 1, 2).selectExpr("id as row_id", "rand(1) as x", "int(id % 9 = 0) as is_eu261_eligible")
    prep = PipelineModel(stages=[VectorAssembler(inputCols=["x"], outputCol="features")])
    cores = spark.sparkContext.defaultParallelism
    encoded = ML.encode(prep, rows, ML.class_weights(rows).first().asDict(), "spread", TableStore(spark))
    assert encoded.rdd.getNumPartitions() == min(cores, 4) and encoded.count() == 20_000
    assert [ML.fitting_tasks(n, 12) for n in (0, 4_000, 40_000, 4e6, 4e7)] == [1, 1, 8, 12, 80]


def test_forest_remembers_the_node_of_each_row():
    assert ML.estimators(SMALL, 1.0)["random_forest"].getCacheNodeIds()


def test_one_failure_does_not_stop_the_suite(spark, noisy):
    train, val = noisy
    prep = PipelineModel(stages=[VectorAssembler(inputCols=["x", "y"], outputCol="features")])
    rows = ML.train_suite(prep, train, val.limit(0), ML.class_weights(train).first().asDict(), TableStore(spark), cfg=SMALL)
    assert {r[0]: r[1] for r in rows} == {
        "logistic_regression": "fitted", "random_forest": "fitted", "gbt_early_stop": "failed", "gbt": "failed"}


def test_later_years_never_change_an_earlier_fold(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/flights.parquet")
    late = F.col("FL_DATE") >= "2022"
    changed = raw.withColumn("ARR_DELAY", F.when(late, 200.0).otherwise(F.col("ARR_DELAY")))
    before, after = ({r.test_year: r for r in models.walk_forward(spark, x, SMALL).collect()} for x in (raw, changed))
    assert sorted(before) == [2020, 2021, 2022, 2023]
    assert [before[y] for y in (2020, 2021)] == [after[y] for y in (2020, 2021)] and before[2022] != after[2022]
    assert all(r.n_train == sum(before[y].n_test for y in before if y < r.test_year) + before[2020].n_train for r in before.values())


def test_tuning_reports_every_setting_and_saves_the_best(spark, sf_small):
    from flightrisk.plans import common, features

    feats = features.build_features(spark, common.flights(spark, sf_small))
    rows = models.tune(spark, feats, SMALL, depths=(1, 3), leaves=(20,)).collect()
    scores = [r.auc_pr for r in rows]
    assert [(r.max_depth, r.min_leaf) for r in rows] == [(1, 20), (3, 20)]
    assert [r.is_best for r in rows] == ([i == int(np.argmax(scores)) for i in range(2)] if None not in scores else [False] * 2)


def test_forest_attributions_add_up_to_the_probability(spark, sf_small, monkeypatch):
    monkeypatch.setattr(ML.fit_model, "__defaults__", (SMALL, "is_eu261_eligible"))
    rows = models.tree_attributions(spark, sf_small).toPandas()
    per_flight = rows.groupby("row_id")
    total = per_flight.base_value.first() + per_flight.attribution.sum()
    assert np.allclose(total, per_flight.p_delay.first()) and rows.base_value.nunique() == 1
    store = TableStore(spark)
    model = ML.load_model(store, "random_forest")
    test = store.read("features").where("split = 'test'")
    want = {r.row_id: r.p_delay for r in ML.score(model, test).select("row_id", "p_delay").collect()}
    assert per_flight.p_delay.first().to_dict() == pytest.approx(want, abs=1e-6)


def test_fitted_models_are_judged_and_the_best_is_named(spark, sf_small, monkeypatch):
    monkeypatch.setattr(ML.train_suite, "__defaults__", (("logistic_regression", "random_forest"), SMALL))
    rows = models.evaluate_fitted_models(spark, sf_small).toPandas().set_index("model")
    assert set(rows.index) == {"logistic_regression", "random_forest"} and (rows.n_test > 0).all()
    scores = TableStore(spark).read("fresh_scores_test").toPandas()
    for name, own in scores.groupby("model"):
        assert rows.n_positive[name] == own.label.sum()
        if own.label.sum():
            assert rows.auc_pr[name] == pytest.approx(average_precision(own.score, own.label), abs=5.1e-5)
            assert rows.is_best.sum() == 1
