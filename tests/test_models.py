"""Preprocessing and models on the small tables: fit, save, load, score."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from flightrisk.operators import metrics as M
from flightrisk.operators import models as ML
from flightrisk.operators.preprocess import feature_names, numeric_stats
from flightrisk.plans import common
from flightrisk.plans.features import fit_feature_preprocessor, model_frame
from flightrisk.operators.features import select_features
from flightrisk.sources.store import TableStore


def test_median_imputation_and_all_null_column(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (10.0, None), (None, None)], "a double, b double")
    stats = numeric_stats(df, ["a", "b"])
    assert "b" not in stats and stats["a"].median == 2.5


@pytest.fixture(scope="module")
def feats(spark, sf_small):
    return select_features(model_frame(common.clean(spark, sf_small))).cache()


def test_logistic_fit_save_load(spark, feats):
    store = TableStore(spark)
    prep = fit_feature_preprocessor(feats)
    train = feats.filter(F.col("split") == "train")
    weights = ML.class_weights(train).first().asDict()
    model = ML.fit_model("logistic_regression", prep, train, None, weights)
    path = ML.save_model(model, store, "logistic_regression")
    test = feats.filter(F.col("split") == "test")
    a = ML.score(model, test).select("row_id", "p_delay")
    b = ML.score(PipelineModel.load(path), test).select("row_id", "p_delay")
    assert sorted(a.collect()) == sorted(b.collect())
    names = feature_names(prep.transform(test.limit(1)))
    assert names[0].startswith("hour")
    scored = ML.score(model, feats.filter(F.col("split") != "train")).select(
        F.lit("lr").alias("model"), F.col("p_delay").alias("score"), F.col("is_eu261_eligible").alias("label"))
    auc = M.curve_summary(M.cumulative_counts(scored)).first().auc_roc
    assert auc is None or 0.0 <= auc <= 1.0


def test_unseen_category_encodes_as_zeros(spark, feats):
    prep = fit_feature_preprocessor(feats)
    odd = feats.limit(1).withColumn("airline_code", F.lit("ZZ"))
    vec = prep.transform(odd).select("features").first()[0].toArray()
    names = feature_names(prep.transform(odd))
    airline_slots = [v for n, v in zip(names, vec) if n.startswith("airline_code")]
    assert airline_slots and all(v == 0 for v in airline_slots)


def test_tree_attributions_match_brute_force():
    import itertools
    import math

    import numpy as np

    from flightrisk.operators.explain import Tree, ensemble_shap

    left = np.array([1, 3, 5, -1, -1, 7, -1, -1, -1])
    right = np.array([2, 4, 6, -1, -1, 8, -1, -1, -1])
    feature = np.array([0, 1, 0, -1, -1, 2, -1, -1, -1])
    threshold = np.array([0.5, 0.3, 0.8, 0, 0, 0.6, 0, 0, 0])
    cats = [None, None, None, None, None, np.array([1.0]), None, None, None]
    cover = np.array([100.0, 60.0, 40.0, 25.0, 35.0, 30.0, 10.0, 12.0, 18.0])
    value = np.array([0, 0, 0, 0.1, 0.7, 0, 0.4, 0.9, 0.2])
    tree = Tree(left, right, feature, threshold, cats, cover, value)

    def cond_exp(x, known):
        def go(node):
            if left[node] < 0:
                return value[node]
            f = feature[node]
            if f in known:
                goes_left = (x[f] in cats[node]) if cats[node] is not None else x[f] <= threshold[node]
                return go(left[node] if goes_left else right[node])
            return (cover[left[node]] * go(left[node]) + cover[right[node]] * go(right[node])) / cover[node]
        return go(0)

    rng = np.random.default_rng(0)
    x = np.column_stack([rng.random(15), rng.random(15), rng.integers(0, 2, 15).astype(float), rng.random(15)])
    phi = ensemble_shap([tree], x, "forest")
    for r in range(len(x)):
        for i in range(4):
            others = [j for j in range(4) if j != i]
            want = sum(
                math.factorial(len(s)) * math.factorial(3 - len(s)) / math.factorial(4)
                * (cond_exp(x[r], set(s) | {i}) - cond_exp(x[r], set(s)))
                for n in range(4) for s in itertools.combinations(others, n)
            )
            assert phi[r, i] == pytest.approx(want, abs=1e-12)
        assert phi[r].sum() == pytest.approx(cond_exp(x[r], {0, 1, 2, 3}), abs=1e-12)


def test_attributions_of_many_rows_are_exact_and_shared_out(spark, monkeypatch, tmp_path):
    import numpy as np
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    from flightrisk.operators import explain
    from flightrisk.operators.models import score

    monkeypatch.setattr(explain, "ROWS_PER_TASK", 500, raising=False)
    rows = spark.range(2000).coalesce(1).selectExpr("id as row_id", "rand(1) as x", "rand(2) as y").withColumn("label", F.expr("int(x * y > 0.2)"))
    forest = RandomForestClassifier(labelCol="label", numTrees=3, maxDepth=8, seed=1)
    path = str(tmp_path / "forest")
    Pipeline(stages=[VectorAssembler(inputCols=["x", "y"], outputCol="features"), forest]).fit(rows).write().save(path)
    model = PipelineModel.load(path)
    found = explain.tree_attributions(model, path, rows, "forest")
    assert found.rdd.getNumPartitions() == 4
    total = {r.row_id: sum(r.phi) + r.expected_value for r in found.collect()}
    want = {r.row_id: r.p_delay for r in score(model, rows).select("row_id", "p_delay").collect()}
    assert total == pytest.approx(want, abs=1e-9) and np.ptp(list(want.values())) > 0.5


def test_saved_models_are_judged_at_thresholds_from_validation(spark, sf_small):
    from flightrisk.operators import models as fitted
    from flightrisk.plans import common, features, models
    from flightrisk.sources.store import TableStore

    store = TableStore(spark, TableStore(spark).root + "/judged")
    feats = features.build_features(spark, common.flights(spark, sf_small), store)
    train = feats.filter("split = 'train'")
    model = fitted.fit_model("logistic_regression", features.fit_feature_preprocessor(feats), train, None,
                             fitted.class_weights(train).first().asDict())
    fitted.save_model(model, store, "logistic_regression")
    comparison = models.evaluate_saved_models(spark, feats, store)
    assert [r.model for r in comparison.collect()] == ["logistic_regression"]
    tuned = store.read("reports/fresh_tuned_metrics", fmt="csv").first()
    scores = {r.score for r in store.read("fresh_scores_val").collect()}
    assert tuned.threshold in scores
    carriers = store.read("reports/fresh_observed_vs_predicted", fmt="csv")
    assert carriers.groupBy().sum("n_flights").first()[0] == store.read("fresh_scores_test").count()
