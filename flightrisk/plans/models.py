"""Jobs that fit, store, load and apply the delay classifiers, and the
end-to-end runs (arbitrage report and full run)."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_MODELS, ModelConfig
from ..operators import features as X
from ..operators import metrics as M
from ..operators import models as ML
from ..operators import value as V
from ..operators.cleaning import clean_flights
from ..sources.store import TableStore
from .common import flights
from .features import build_features, fit_feature_preprocessor

STATUS_SCHEMA = "model string, status string, seconds double, path string, error string"


def _prepared(spark: SparkSession, base_dir: str, store: TableStore):
    feats = build_features(spark, flights(spark, base_dir), store)
    prep = fit_feature_preprocessor(feats)
    train = feats.filter(F.col("split") == "train")
    val = feats.filter(F.col("split") == "val")
    weights = ML.class_weights(train).first().asDict()
    return feats, prep, train, val, weights


def train_models(spark: SparkSession, base_dir: str, names: tuple[str, ...]) -> DataFrame:
    """Fit the named models on the train split, save each, and report the
    status with validation average precision of each fitted model."""
    store = TableStore(spark)
    feats, prep, train, val, weights = _prepared(spark, base_dir, store)
    status = ML.train_suite(prep, train, val, weights, store, names, DEFAULT_MODELS)
    result = spark.createDataFrame(status, STATUS_SCHEMA)
    fitted = {r[0]: r[3] for r in status if r[1] == "fitted"}
    if not fitted:
        return result.withColumn("val_average_precision", F.lit(None).cast("double"))
    scored = None
    for name, path in fitted.items():
        s = ML.score(PipelineModel.load(path), val).select(
            F.lit(name).alias("model"), "row_id", F.col("p_delay").alias("score"),
            F.col("is_eu261_eligible").alias("label"),
        )
        scored = s if scored is None else scored.unionByName(s)
    ap = M.average_precision(M.cumulative_counts(scored)).select(
        "model", F.col("average_precision").alias("val_average_precision")
    )
    return result.join(ap, "model", "left")


def train_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    return train_models(spark, base_dir, ("logistic_regression",))


def train_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    return train_models(spark, base_dir, ("random_forest",))


def train_boosted_early_stop(spark: SparkSession, base_dir: str) -> DataFrame:
    return train_models(spark, base_dir, ("gbt_early_stop",))


def train_boosted(spark: SparkSession, base_dir: str) -> DataFrame:
    return train_models(spark, base_dir, ("gbt",))


def train_model_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    return train_models(spark, base_dir, ML.MODEL_NAMES)


def _model(spark: SparkSession, base_dir: str, store: TableStore) -> tuple[PipelineModel, str, DataFrame]:
    """The best saved model, fitting the logistic regression first when none is saved."""
    feats = build_features(spark, flights(spark, base_dir), store)
    try:
        model, name = ML.load_best_model(store, _comparison(store))
    except FileNotFoundError:
        prep = fit_feature_preprocessor(feats)
        train = feats.filter(F.col("split") == "train")
        weights = ML.class_weights(train).first().asDict()
        model = ML.fit_model("logistic_regression", prep, train, None, weights)
        ML.save_model(model, store, "logistic_regression")
        name = "logistic_regression"
        # The fitted object holds its training summary and session; the saved one can be sent to tasks.
        model = ML.load_model(store, name)
    return model, name, feats


def _comparison(store: TableStore) -> DataFrame | None:
    try:
        return store.read("reports/fresh_model_comparison", fmt="csv")
    except FileNotFoundError:
        return None


def score_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive-class probability of every test flight with the best saved
    model, with the minimum, mean, maximum and 95th percentile beside it."""
    store = TableStore(spark)
    model, name, feats = _model(spark, base_dir, store)
    scored = ML.score(model, feats.filter(F.col("split") == "test")).select(
        F.lit(name).alias("model"), "row_id", "p_delay"
    )
    scored = store.write_and_read(scored, "scored_test")
    summary = ML.score_summary(scored)
    return scored.withColumns({c: summary.select(c).scalar() for c in ("min_p", "mean_p", "max_p", "p95_p")})


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    store = TableStore(spark)
    model, name, feats = _model(spark, base_dir, store)
    top = ML.feature_importance(model, feats)
    return spark.createDataFrame(
        [(name, i + 1, f, v) for i, (f, v) in enumerate(top)], "model string, rank int, feature string, importance double"
    )


TREE_KINDS = {"random_forest": "forest", "gbt_early_stop": "boosted", "gbt": "boosted"}


def attributions(spark: SparkSession, model: PipelineModel, name: str, feats: DataFrame, store: TableStore) -> DataFrame:
    """Per-flight additive attributions of ``model`` over every test flight:
    exact tree Shapley values for tree models (summing to the probability for
    the forest and to the margin for boosted trees), exact linear
    contributions for the logistic regression. Written to the store."""
    from ..operators.explain import tree_attributions

    test = feats.filter(F.col("split") == "test")
    if name in TREE_KINDS:
        attr = tree_attributions(model, ML.latest_model_path(store, name), test, TREE_KINDS[name])
    else:
        attr = ML.linear_attributions(model, test, feats.filter(F.col("split") == "train"))
    return store.write_and_read(attr, f"attributions/{name}")


def feature_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top twenty encoded features by mean absolute attribution of the best
    saved model over the whole test split."""
    from ..operators.explain import top_attributions
    from ..operators.preprocess import feature_names

    store = TableStore(spark)
    model, name, feats = _model(spark, base_dir, store)
    attr = attributions(spark, model, name, feats, store)
    prep = PipelineModel(stages=model.stages[:-1])
    names = feature_names(prep.transform(feats.limit(1)))
    top = top_attributions(attr, names)
    return top.select(F.lit(name).alias("model"), "*")


def save_load_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save a fitted model, then load every saved model and the best one."""
    store = TableStore(spark)
    model, name, feats = _model(spark, base_dir, store)
    path = ML.save_model(model, store, name)
    loaded = ML.load_all_models(store)
    best, best_name = ML.load_best_model(store, _comparison(store))
    sample = feats.filter(F.col("split") == "test")
    same = (
        ML.score(PipelineModel.load(path), sample).select("row_id", F.col("p_delay").alias("a"))
        .join(ML.score(model, sample).select("row_id", F.col("p_delay").alias("b")), "row_id")
        .agg(F.max(F.abs(F.col("a") - F.col("b"))).alias("d"))
        .first()["d"]
    )
    rows = [(n, ML.latest_model_path(store, n), True, n == best_name, (same or 0.0) if n == name else None)
            for n in loaded]
    return spark.createDataFrame(rows, "model string, path string, loaded boolean, is_best boolean, max_score_diff double")


def fresh_scores(spark: SparkSession, feats: DataFrame, store: TableStore, split: str = "test",
                 models: dict[str, PipelineModel] | None = None) -> DataFrame:
    """Long (model, row_id, score, label, airline_code) table of ``models`` (by default every saved one) on one split."""
    models = ML.load_all_models(store) if models is None else models
    rows = feats.filter(F.col("split") == split)
    out = None
    for name, m in models.items():
        s = ML.score(m, rows).select(F.lit(name).alias("model"), "row_id", F.col("p_delay").alias("score"),
                                     F.col("is_eu261_eligible").alias("label"), "airline_code")
        out = s if out is None else out.unionByName(s)
    if out is None:
        raise FileNotFoundError("no saved model to score with")
    return store.write_and_read(out, f"fresh_scores_{split}")


def evaluate_saved_models(spark: SparkSession, feats: DataFrame, store: TableStore,
                          models: dict[str, PipelineModel] | None = None) -> DataFrame:
    """Compare ``models``, by default every saved model, on the test split and store three reports:
    the comparison, precision, recall and F1 at the threshold tuned on the
    validation split, and the best model's observed and predicted rates per
    carrier. Returns the comparison."""
    test = fresh_scores(spark, feats, store, models=models)
    comparison = store.write_and_read(M.model_comparison(test, M.cumulative_counts(test)),
                                      "reports/fresh_model_comparison", fmt="csv", single_file=True)
    store.write(M.tuned_metrics(fresh_scores(spark, feats, store, "val", models), test),
                "reports/fresh_tuned_metrics", fmt="csv", single_file=True)
    best = test.join(M.best_model(comparison).select("model"), "model", "left_semi")
    store.write(M.observed_vs_predicted(best, "airline_code"), "reports/fresh_observed_vs_predicted",
                fmt="csv", single_file=True)
    return comparison


def evaluate_fitted_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the model suite and judge every fitted model on the test split, at the threshold with its best F1 on validation.

    The comparison, the tuned threshold of the best model and its rates per carrier are stored as reports.
    """
    store = TableStore(spark)
    feats, prep, train, val, weights = _prepared(spark, base_dir, store)
    fitted = {name: path for name, status, _, path, _ in ML.train_suite(prep, train, val, weights, store) if status == "fitted"}
    comparison = evaluate_saved_models(spark, feats, store, {n: PipelineModel.load(p) for n, p in fitted.items()})
    test, best = store.read("fresh_scores_test"), M.best_model(comparison).select("model", F.lit(True).alias("_best"))
    sizes = test.groupBy("model").agg(F.count("*").alias("n_test"), F.count_if(F.col("label") == 1).alias("n_positive"))
    tuned = store.read("reports/fresh_tuned_metrics", fmt="csv").select("model", "threshold", "precision", "recall", "f1")
    store.write(tuned.join(best, "model").select("model", "threshold"), "reports/fresh_optimal_threshold", fmt="csv", single_file=True)
    return sizes.join(comparison.select("model", "auc_pr"), "model").join(tuned, "model", "left").join(best, "model", "left").select(
        "model", "n_test", "n_positive", F.col("auc_pr").cast("double").alias("auc_pr"), "threshold", "precision", "recall", "f1",
        F.coalesce("_best", F.lit(False)).alias("is_best"))


def tree_attributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shapley values of every test flight and encoded feature for a random forest fitted on the train split."""
    from ..operators.preprocess import feature_names

    store = TableStore(spark)
    feats, prep, train, _, weights = _prepared(spark, base_dir, store)
    path = ML.save_model(ML.fit_model("random_forest", prep, train, None, weights), store, "random_forest")
    names = feature_names(prep.transform(feats.limit(1)))
    found = attributions(spark, PipelineModel.load(path), "random_forest", feats, store)
    total = F.col("expected_value") + F.aggregate("phi", F.lit(0.0), lambda a, x: a + x)
    return found.select("row_id", "expected_value", total.alias("p_delay"), F.posexplode("phi").alias("at", "attribution")).select(
        "row_id", F.array(*map(F.lit, names))[F.col("at")].alias("feature"), "attribution", F.col("expected_value").alias("base_value"), "p_delay")


def _forest_precision(train: DataFrame, test: DataFrame, cfg: ModelConfig, store: TableStore) -> tuple[PipelineModel, float | None]:
    """A random forest fitted on ``train``, and its average precision on ``test`` (None without positives)."""
    prep, weights = fit_feature_preprocessor(train.withColumn("split", F.lit("train"))), ML.class_weights(train).first().asDict()
    # Scored as saved: the fitted object holds its training summary, which cannot be sent to tasks.
    model = PipelineModel.load(ML.save_model(ML.fit_model("random_forest", prep, train, None, weights, cfg), store, "trials"))
    scored = ML.score(model, test).select(F.lit("forest").alias("model"), F.col("p_delay").alias("score"), F.col("is_eu261_eligible").alias("label"))
    found = M.average_precision(M.cumulative_counts(store.write_and_read(scored, "trial_scores"))).first()
    return model, found["average_precision"] if found else None


def walk_forward(spark: SparkSession, raw: DataFrame, cfg: ModelConfig = DEFAULT_MODELS) -> DataFrame:
    """Skill of the random forest on each year when fitted on all years before it.

    Delay rates of every fold are sums over one table of yearly counts, and the folds are fitted side by side.
    """
    store = TableStore(spark)
    flown = clean_flights(raw).where("year is not null").withColumn("route", X.route_key())
    table = store.write_and_read(X.add_aircraft_age(flown), "dated_flights")
    yearly = store.write_and_read(
        X.key_counts(table, list(X.RATE_KEYS.values()), "is_eu261_eligible", by=("year",)), "yearly_rates")
    sizes = {r["year"]: (r["n"], int(r["positive"])) for r in yearly.where("kind is null").collect()}

    def fold(year: int) -> tuple:
        past = yearly.where(F.col("year") < year).groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("positive").alias("positive"))
        rows = X.apply_rates(table.where(F.col("year") <= year), store.write_and_read(past, "past_rates"), X.RATE_KEYS)
        score = _forest_precision(rows.where(F.col("year") < year), rows.where(F.col("year") == year), cfg, store)[1]
        n_test, n_positive = sizes[year]
        return year, sum(n for y, (n, _) in sizes.items() if y < year), n_test, n_positive, n_positive / n_test, score

    years = sorted(sizes)[1:]
    with ThreadPoolExecutor(4) as pool:
        found = list(pool.map(fold, years))
    return spark.createDataFrame(found, "test_year int, n_train bigint, n_test bigint, n_positive bigint, base_rate double, auc_pr double")


def walk_forward_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    return walk_forward(spark, flights(spark, base_dir))


def tune(spark: SparkSession, feats: DataFrame, cfg: ModelConfig = DEFAULT_MODELS,
         depths: tuple[int, ...] = (5, 10, 15), leaves: tuple[int, ...] = (20, 100)) -> DataFrame:
    """Average precision on validation of a forest for every depth and leaf size; the best forest is saved."""
    store = TableStore(spark)
    train, val = (feats.where(F.col("split") == s) for s in ("train", "val"))
    n_train, n_val = train.count(), val.count()

    def trial(setting: tuple[int, int]) -> tuple:
        return _forest_precision(train, val, replace(cfg, forest_depth=setting[0], forest_min_leaf=setting[1]), store)

    settings = [(d, m) for d in depths for m in leaves]
    with ThreadPoolExecutor(3) as pool:
        found = list(pool.map(trial, settings))
    scored = [i for i, (_, score) in enumerate(found) if score is not None]
    best = max(scored, key=lambda i: found[i][1], default=None)
    if best is not None:
        ML.save_model(found[best][0], store, "tuned_forest")
    return spark.createDataFrame(
        [(d, m, n_train, n_val, score, i == best) for i, ((d, m), (_, score)) in enumerate(zip(settings, found))],
        "max_depth int, min_leaf int, n_train bigint, n_validation bigint, auc_pr double, is_best boolean")


def tune_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    return tune(spark, build_features(spark, flights(spark, base_dir), TableStore(spark)))


def arbitrage(spark: SparkSession, model: PipelineModel, name: str, feats: DataFrame, raw: DataFrame,
              store: TableStore) -> DataFrame:
    """Score test flights with ``model`` and value the claims: per-flight EV,
    best flight, top routes with simulated uncertainty and the sensitivity
    sweep of each top route. Reports are written; returns the ranked routes."""
    test = feats.filter(F.col("split") == "test")
    scored = ML.score(model, test).select(F.lit(name).alias("model"), "row_id", F.col("p_delay").alias("score"))
    facts = M.flight_facts(raw, ["DISTANCE", "ORIGIN", "DEST", "AIRLINE_CODE", "CRS_DEP_TIME"])
    values = store.write_and_read(V.flight_values(scored.join(facts, "row_id")), "flight_values")
    store.write(V.flight_ev(values), "reports/flight_ev")
    store.write(V.best_flight(values), "reports/best_flight", fmt="csv", single_file=True)
    ranked = V.route_risk_ranking(values)
    store.write(ranked, "reports/top_routes", fmt="csv", single_file=True)
    scen = V.top_routes(values).select(
        F.col("rank").cast("bigint").alias("scenario_id"), "route", F.col("mean_p_delay").alias("p_delay"),
        F.when(F.col("compensation_eur") == 250, 1000.0).when(F.col("compensation_eur") == 400, 2000.0)
        .otherwise(4000.0).alias("distance_km"),
        *[F.lit(None).cast("double").alias(c) for c in
          ("ticket_price_eur", "transport_cost_eur", "hourly_wage_eur", "hours_invested", "p_claim_denied")],
    )
    store.write(V.ev_sensitivity(scen).join(scen.select("scenario_id", "route"), "scenario_id"),
                "reports/ev_sensitivity", fmt="csv", single_file=True)
    return ranked


def arbitrage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    store = TableStore(spark)
    model, name, feats = _model(spark, base_dir, store)
    return arbitrage(spark, model, name, feats, flights(spark, base_dir), store)


def full_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw records -> clean and feature tables -> four fitted models ->
    evaluation on the test split, with thresholds tuned on the validation
    split -> ranked routes of the best model."""
    store = TableStore(spark)
    raw = flights(spark, base_dir)
    feats, prep, train, val, weights = _prepared(spark, base_dir, store)
    status = ML.train_suite(prep, train, val, weights, store, ML.MODEL_NAMES, DEFAULT_MODELS)
    model, name = ML.load_best_model(store, evaluate_saved_models(spark, feats, store))
    ranked = arbitrage(spark, model, name, feats, raw, store)
    fitted = ", ".join(f"{m}:{s}" for m, s, *_ in status)
    return ranked.withColumn("models", F.lit(fitted))
