"""Rare-event classifiers with Spark ML: class weights, four estimators,
scoring, importances, linear attributions and the model store."""

from __future__ import annotations

import logging
import math
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_MODELS, ModelConfig
from ..sources.store import TableStore
from .metrics import average_precision, cumulative_counts
from .preprocess import feature_names

log = logging.getLogger("flightrisk")

MODEL_NAMES = ("logistic_regression", "random_forest", "gbt_early_stop", "gbt")
FALLBACK_MODEL = "gbt_early_stop"
#: Rows that make a fitting task worth its start, and the most rows of one task.
MIN_ROWS_PER_TASK, MAX_ROWS_PER_TASK = 5_000, 500_000


def class_weights(train: DataFrame, label: str = "is_eu261_eligible") -> DataFrame:
    """One row: train size, class counts, the boosting positive weight
    (n_neg / n_pos, 1.0 without positives) and balanced weights n / (2 n_class)."""
    c = train.agg(
        F.count(F.lit(1)).alias("n_train"),
        F.count_if(F.col(label) == 1).alias("n_positive"),
        F.count_if(F.col(label) == 0).alias("n_negative"),
    )
    n, p, q = (F.col(x).cast("double") for x in ("n_train", "n_positive", "n_negative"))
    return c.select(
        "n_train",
        "n_positive",
        "n_negative",
        F.when(p > 0, q / p).otherwise(F.lit(1.0)).alias("scale_pos_weight"),
        F.when(p > 0, n / (2 * p)).alias("weight_positive"),
        F.when(q > 0, n / (2 * q)).alias("weight_negative"),
    )


def add_weights(df: DataFrame, weights: dict, label: str = "is_eu261_eligible") -> DataFrame:
    """Balanced weight ``w_balanced`` and boosting weight ``w_boost`` per row."""
    y = F.col(label) == 1
    wp = weights["weight_positive"] or 1.0
    wn = weights["weight_negative"] or 1.0
    return df.withColumns(
        {
            "w_balanced": F.when(y, F.lit(wp)).otherwise(F.lit(wn)),
            "w_boost": F.when(y, F.lit(float(weights["scale_pos_weight"]))).otherwise(F.lit(1.0)),
        }
    )


def estimators(cfg: ModelConfig, n_weighted: float, label: str = "is_eu261_eligible") -> dict:
    """The unfitted estimators, keyed by model name.

    The forest remembers each row's node in every tree, so that no level walks down from the root again.

    The logistic regression uses ``regParam = 1 / (C * sum of weights)``, the
    Spark scaling of an L2 penalty with inverse strength C. The boosted
    model stands in for XGBoost and LightGBM; see :func:`fit_boosted` for early stopping.
    """
    common = dict(featuresCol="features", labelCol=label)
    return {
        "logistic_regression": LogisticRegression(
            **common, weightCol="w_balanced", regParam=1.0 / (cfg.logistic_c * max(n_weighted, 1.0)),
            elasticNetParam=0.0, standardization=False, maxIter=cfg.logistic_max_iter,
        ),
        "random_forest": RandomForestClassifier(
            **common, weightCol="w_balanced", numTrees=cfg.forest_trees, maxDepth=cfg.forest_depth,
            minInstancesPerNode=cfg.forest_min_leaf, featureSubsetStrategy="sqrt", seed=cfg.seed, cacheNodeIds=True,
        ),
        "gbt": GBTClassifier(
            **common, weightCol="w_boost", maxIter=cfg.boost_rounds, maxDepth=cfg.boost_depth,
            stepSize=cfg.boost_step, subsamplingRate=cfg.boost_subsample,
            featureSubsetStrategy=str(cfg.boost_col_subsample), seed=cfg.seed,
        ),
    }


def fitting_tasks(rows: float, cores: int) -> int:
    """Partitions of a table to fit trees on: one for each core, fewer for small tables and more for very large ones.

    Each level of each tree is a job of its own, so tasks beyond the cores cost time again and again.
    """
    return max(1, min(cores, math.ceil(rows / MIN_ROWS_PER_TASK)), math.ceil(rows / MAX_ROWS_PER_TASK))


def encode(prep: PipelineModel, rows: DataFrame, weights: dict, name: str, store: TableStore,
           label: str = "is_eu261_eligible") -> DataFrame:
    """Feature vectors, labels and weights of ``rows``, stored so that no fitting step computes them again."""
    ready = add_weights(prep.transform(rows), weights, label).select("features", label, "w_balanced", "w_boost")
    tasks = fitting_tasks(float(weights["n_train"]), rows.sparkSession.sparkContext.defaultParallelism)
    if tasks == 1:
        return store.write_and_read(ready.coalesce(1), f"encoded/{name}")
    return store.write_and_read(ready, f"encoded/{name}").repartition(tasks)


def patient_rounds(scores: list[float | None], patience: int) -> int:
    """Rounds up to the best score, looking no further once ``patience`` rounds in a row bring no better one."""
    best = 0
    for i, score in enumerate(scores):
        if i - best > patience:
            break
        if (score or 0.0) > (scores[best] or 0.0):
            best = i
    return best + 1


def stop_early(boosted: GBTClassificationModel, trees: list, val: DataFrame, patience: int,
               label: str = "is_eu261_eligible") -> GBTClassificationModel:
    """The first trees of ``boosted``, up to the round with the best average precision on ``val``.

    Boosting adds trees one by one, so every shorter fit is contained in the longest one. The
    running sums of the trees give the scores of all rounds in one pass over the encoded rows.
    """
    from .explain import round_margins

    margins = round_margins(val, trees, label)
    rounds = margins.select(F.posexplode("margins").alias("model", "score"), "label")
    found = {r["model"]: r["average_precision"] for r in average_precision(cumulative_counts(rounds)).collect()}
    keep = patient_rounds([found.get(i) for i in range(len(trees))], patience)
    java = boosted._java_obj
    sc = val.sparkSession.sparkContext
    first = sc._gateway.new_array(sc._jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, keep)
    shares = sc._gateway.new_array(sc._jvm.double, keep)
    for i, (tree, weight) in enumerate(zip(java.trees()[:keep], java.treeWeights()[:keep])):
        first[i], shares[i] = tree, weight
    return GBTClassificationModel(sc._jvm.org.apache.spark.ml.classification.GBTClassificationModel(
        f"{java.uid()}_{keep}", first, shares, java.numFeatures(), 2))


def fit_model(name: str, prep: PipelineModel, train: DataFrame, val: DataFrame | None, weights: dict,
              cfg: ModelConfig = DEFAULT_MODELS, label: str = "is_eu261_eligible") -> PipelineModel:
    """Fit one estimator on the preprocessed train rows (validation rows too
    for early stopping) and return preprocessor + model as one pipeline."""
    if name == "gbt_early_stop":
        return fit_boosted(prep, train, val, weights, TableStore(train.sparkSession), cfg, label)[name]
    est = estimators(cfg, float(weights["n_train"]), label)[name]
    fitted = est.fit(encode(prep, train, weights, name, TableStore(train.sparkSession), label))
    if getattr(fitted, "hasSummary", False):
        # The training summary holds the session, and a model with it cannot be sent to tasks.
        fitted._java_obj.setSummary(train.sparkSession.sparkContext._jvm.scala.Option.empty())
    return PipelineModel(stages=[*prep.stages, fitted])


def fit_boosted(prep: PipelineModel, train: DataFrame, val: DataFrame | None, weights: dict, store: TableStore,
                cfg: ModelConfig = DEFAULT_MODELS, label: str = "is_eu261_eligible") -> dict[str, PipelineModel]:
    """Both boosted models from one fit: ``gbt`` has every round, ``gbt_early_stop`` the best first ones."""
    from .explain import load_trees

    if val is None or val.isEmpty():
        raise ValueError("early stopping needs a non-empty validation split")
    full = fit_model("gbt", prep, train, None, weights, cfg, label)
    path = store.new_version_path("models/all_rounds")
    full.write().save(path)
    trees = load_trees(train.sparkSession, path, "boosted")
    stopped = stop_early(full.stages[-1], trees, encode(prep, val, weights, "validation", store, label), cfg.boost_patience, label)
    return {"gbt": full, "gbt_early_stop": PipelineModel(stages=[*prep.stages, stopped])}


def train_suite(prep: PipelineModel, train: DataFrame, val: DataFrame, weights: dict, store: TableStore,
                names: tuple[str, ...] = MODEL_NAMES, cfg: ModelConfig = DEFAULT_MODELS) -> list[tuple]:
    """Fit the models side by side and save each; one failure does not stop the others.
    Returns (model, status, seconds, path, error) rows."""
    boosted = tuple(n for n in names if n in ("gbt", "gbt_early_stop"))
    together = [boosted] if len(boosted) > 1 else [(n,) for n in boosted]

    def fit(group: tuple[str, ...]) -> list[tuple]:
        t0 = time.time()
        try:
            models = fit_boosted(prep, train, val, weights, store, cfg) if len(group) > 1 else {
                group[0]: fit_model(group[0], prep, train, val, weights, cfg)}
            paths = {n: save_model(models[n], store, n) for n in group}
            return [(n, "fitted", time.time() - t0, paths[n], None) for n in group]
        except Exception as exc:  # the suite reports each model's failure and continues
            log.warning("training %s failed: %s", ", ".join(group), exc)
            return [(n, "failed", time.time() - t0, None, str(exc)) for n in group]

    groups = [*together, *((n,) for n in names if n not in boosted)]
    with ThreadPoolExecutor(len(groups)) as pool:
        rows = {row[0]: row for found in pool.map(fit, groups) for row in found}
    return [rows[n] for n in names]


def save_model(model: PipelineModel, store: TableStore, name: str) -> str:
    path = store.new_version_path(f"models/{name}")
    model.write().save(path)
    return path


def load_model(store: TableStore, name: str) -> PipelineModel | None:
    path = latest_model_path(store, name)
    return PipelineModel.load(path) if path else None


def latest_model_path(store: TableStore, name: str) -> str | None:
    from ..sources.store import list_children, path_exists

    versions = [p for p, d, _ in list_children(store.spark, store.table_dir(f"models/{name}")) if d]
    for p in sorted(versions, reverse=True):
        if path_exists(store.spark, p + "/metadata"):
            return p
    return None


def load_all_models(store: TableStore, names: tuple[str, ...] = MODEL_NAMES) -> dict[str, PipelineModel]:
    return {n: m for n in names if (m := load_model(store, n)) is not None}


def load_best_model(store: TableStore, comparison: DataFrame | None = None) -> tuple[PipelineModel, str]:
    """The saved model with the highest auc_pr in the comparison report; with
    no report, the early-stopping boosted model; else any saved model."""
    order: list[str] = []
    if comparison is not None:
        order = [r["model"] for r in comparison.orderBy(F.desc("auc_pr"), "model").select("model").collect()]
    order += [FALLBACK_MODEL, *MODEL_NAMES]
    for name in dict.fromkeys(order):
        m = load_model(store, name)
        if m is not None:
            return m, name
    raise FileNotFoundError("no saved model")


def score(model: PipelineModel, df: DataFrame, out_col: str = "p_delay") -> DataFrame:
    """Positive-class probability as a double column."""
    return model.transform(df).withColumn(out_col, vector_to_array("probability")[1])


def score_summary(scored: DataFrame, col: str = "p_delay") -> DataFrame:
    return scored.agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.min(col).alias("min_p"),
        F.avg(col).alias("mean_p"),
        F.max(col).alias("max_p"),
        F.percentile_approx(col, 0.95, 10_000).alias("p95_p"),
    )


def feature_importance(model: PipelineModel, sample: DataFrame, top: int = 20) -> list[tuple[str, float]]:
    """Top encoded features by tree importance or absolute coefficient."""
    est = model.stages[-1]
    prep = PipelineModel(stages=model.stages[:-1])
    names = feature_names(prep.transform(sample.limit(1)))
    if hasattr(est, "featureImportances"):
        vals = est.featureImportances.toArray()
    else:
        vals = abs(est.coefficients.toArray())
    pairs = sorted(zip(names, map(float, vals)), key=lambda t: (-t[1], t[0]))
    return pairs[:top]


def linear_attributions(model: PipelineModel, rows: DataFrame, train: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Exact additive contributions of a linear model per row: for each
    feature slot ``coef * (x - train mean)``, plus the margin at the train
    means as the expected value. Pure column expressions, no Python."""
    est = model.stages[-1]
    coef = [float(c) for c in est.coefficients.toArray()]
    k = len(coef)
    prep = PipelineModel(stages=model.stages[:-1])
    means = prep.transform(train).select(vector_to_array("features").alias("v")).agg(
        *[F.avg(F.col("v")[i]).alias(f"m{i}") for i in range(k)]
    ).first()
    mu = [float(means[f"m{i}"] or 0.0) for i in range(k)]
    v = F.col("_v")
    base = float(est.intercept) + sum(c * m for c, m in zip(coef, mu))
    return prep.transform(rows).select(id_col, vector_to_array("features").alias("_v")).select(
        id_col,
        F.array(*[(v[i] - F.lit(mu[i])) * F.lit(coef[i]) for i in range(k)]).alias("phi"),
        F.lit(base).alias("expected_value"),
    )
