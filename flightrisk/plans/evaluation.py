"""Jobs that evaluate stored model scores against the delay labels."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import confidence
from ..operators import metrics as M
from ..sources.flights import read_table
from ..sources.store import TableStore
from .common import flights

FLIGHT_COLUMNS = ["ARR_DELAY", "AIRLINE_CODE"]


def scored(spark: SparkSession, base_dir: str, extra: list[str] = ()) -> DataFrame:
    """Latest stored score per (model, flight) with its delay label."""
    return M.labelled_scores(
        read_table(spark, base_dir, "model_scores"), flights(spark, base_dir), extra=[*FLIGHT_COLUMNS, *extra]
    )


def _cum(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    s = scored(spark, base_dir)
    return s, M.cumulative_counts(s)


def _stored_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cumulative table, written once for jobs that read it several times."""
    return TableStore(spark).write_and_read(_cum(spark, base_dir)[1], "score_curves")


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.roc_curve(_stored_curves(spark, base_dir))


def average_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.average_precision(_cum(spark, base_dir)[1])


def pr_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.pr_curve(_stored_curves(spark, base_dir))


def threshold_metrics(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    return M.threshold_metrics(scored(spark, base_dir), threshold)


def log_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.log_loss(scored(spark, base_dir))


def confusion_matrix(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    return M.confusion_matrix(scored(spark, base_dir), threshold)


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.threshold_sweep(_stored_curves(spark, base_dir))


def optimal_threshold(spark: SparkSession, base_dir: str, metric: str = "f1") -> DataFrame:
    """Best threshold per model for ``metric``, written as the threshold report."""
    out = M.optimal_threshold(_cum(spark, base_dir)[1], metric)
    path = TableStore(spark).write(out, "reports/optimal_threshold", fmt="csv", single_file=True)
    return spark.read.option("header", True).schema(out.schema).csv(path)


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comparison metrics per model, written as the comparison report."""
    s, cum = _cum(spark, base_dir)
    out = M.model_comparison(s, cum)
    path = TableStore(spark).write(out, "reports/model_comparison", fmt="csv", single_file=True)
    return spark.read.option("header", True).schema(out.schema).csv(path).orderBy(F.desc("auc_pr"), "model")


def best_model(spark: SparkSession, base_dir: str) -> DataFrame:
    s, cum = _cum(spark, base_dir)
    return M.best_model(M.model_comparison(s, cum))


def observed_vs_predicted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed and mean predicted rates per model and carrier, written as a report."""
    out = M.observed_vs_predicted(scored(spark, base_dir))
    path = TableStore(spark).write(out, "reports/observed_vs_predicted", fmt="csv", single_file=True)
    return spark.read.option("header", True).schema(out.schema).csv(path).orderBy(
        "model", F.desc("observed_pct"), "airline_code"
    )


def metric_confidence(spark: SparkSession, base_dir: str, resamples: int = 512, seed: int = 42) -> DataFrame:
    """How sure the ranking of the models is: intervals of average precision and of the gap to the best model."""
    store, log = TableStore(spark), read_table(spark, base_dir, "model_scores")
    cells = store.write_and_read(
        confidence.into_cells(M.labelled_scores(log, flights(spark, base_dir)), log.count()), "score_cells")
    return confidence.metric_confidence(
        store.write_and_read(confidence.resampled_precision(cells, resamples, seed), "resampled_precision"))


def evaluate_scores(spark: SparkSession, scores: DataFrame, flights_df: DataFrame, store: TableStore | None = None) -> DataFrame:
    """Score table + flights -> evaluation summary; writes the comparison,
    threshold and per-carrier reports. The labelled scores are written once
    and every metric reads them back."""
    store = store or TableStore(spark)
    s = store.write_and_read(M.labelled_scores(scores, flights_df, extra=FLIGHT_COLUMNS), "scored_labels")
    buckets = min(65_536, max(256, math.ceil(s.count() / 200_000)))
    splits = M.quantile_splits(s, buckets, accuracy=max(10_000, 4 * buckets))
    cum = store.write_and_read(M.cumulative_counts(s, splits=splits), "score_curves")
    summary = M.evaluation_summary(s, cum)
    store.write(summary.drop("optimal_threshold", "is_best").withColumn("threshold", F.lit(0.5)),
                "reports/model_comparison", fmt="csv", single_file=True)
    store.write(summary.select("model", "optimal_threshold"), "reports/optimal_threshold", fmt="csv", single_file=True)
    store.write(M.observed_vs_predicted(s), "reports/observed_vs_predicted", fmt="csv", single_file=True)
    return summary


def evaluate_models(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluate_scores(spark, read_table(spark, base_dir, "model_scores"), flights(spark, base_dir))
