"""Evaluation of stored or fresh scores against delay labels.

All curve metrics share one base table: positives and negatives per model
and distinct score, accumulated from the highest score down into ``tp`` and
``fp``. The running sums use a two-level prefix sum: distinct scores fall
into order-preserving score buckets, bucket totals give per-bucket offsets,
and the exact running sum is a window within (model, bucket) only. No task
ever holds every distinct score of a model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import exact_mean, nan_to_null, ratio_or_zero, round_decimal, round_half_even
from .joins import bounded_broadcast, checked_broadcast, partitions_for, spread

EPS = 2.220446049250313e-16


def latest_scores(scores: DataFrame, partitions: int = 1) -> DataFrame:
    """Latest score per (model, row_id); a NULL or NaN latest score drops the pair.

    Rows are partitioned by flight alone, so the join with flights that
    follows needs no further shuffle. The hash aggregate streams over repeated
    log rows and holds one score per pair. All shuffle partitions are kept: the
    aggregates and sorts of a task take many times the shuffled bytes by which
    Spark would merge them. Large tables ask for more ``partitions``.
    """
    return (
        spread(scores.select("model", "row_id", "score", "scored_at"), "row_id", at_least=partitions)
        .groupBy("row_id", "model")
        .agg(F.max_by("score", "scored_at").alias("score"))
        .filter(F.col("score").isNotNull() & ~F.isnan("score"))
    )


def flight_facts(flights: DataFrame, columns: list[str], partitions: int | None = None) -> DataFrame:
    """One row per ``row_id``. Delivered copies of a record are identical, so a
    distinct over the needed columns removes them with a hash aggregate.
    Partitioned by ``row_id`` once, for the distinct and a join after it."""
    return spread(flights.select("row_id", *columns), "row_id", at_least=partitions or partitions_for(flights)).distinct()


def scored_flights(scores: DataFrame, flights: DataFrame, columns: list[str]) -> DataFrame:
    """Latest non-null scores joined to their flight (inner join on row_id).

    Both sides get partitions by their row counts, so a task's memory does not grow with the tables.
    """
    partitions = partitions_for(scores, flights)
    return latest_scores(scores, partitions).join(flight_facts(flights, columns, partitions), "row_id")


def labelled_scores(
    scores: DataFrame, flights: DataFrame, delay_col: str = "ARR_DELAY", threshold: float = 180.0,
    extra: list[str] = (),
) -> DataFrame:
    """Scored rows with label 1 when the delay reaches ``threshold``; rows
    without a delay value or without a flight drop out."""
    cols = list(dict.fromkeys([delay_col, *extra]))
    s = scored_flights(scores, flights, cols)
    d = nan_to_null(delay_col)
    return s.filter(d.isNotNull()).withColumn("label", (d >= threshold).cast("int"))


def quantile_splits(scored: DataFrame, n_buckets: int = 4096, score_col: str = "score",
                    accuracy: int = 10_000) -> list[float]:
    """Bucket boundaries at approximate score quantiles, for scores that are
    concentrated in a narrow range; one sketch aggregate over the scores."""
    probs = [i / n_buckets for i in range(1, n_buckets)]
    qs = scored.agg(F.percentile_approx(score_col, probs, accuracy)).first()[0] or []
    return sorted(set(float(q) for q in qs if q is not None))


def cumulative_counts(
    scored: DataFrame, n_buckets: int = 65_536, score_col: str = "score", splits: list[float] | None = None
) -> DataFrame:
    """Per model and distinct score: pos, neg, tp, fp (score >= t) and totals P, N.

    Scores are bucketed by ``floor(score * n_buckets)`` clamped to the bucket
    range, which preserves order for any score; with ``splits`` (see
    :func:`quantile_splits`) the buckets hold about equal numbers of scores
    instead, however concentrated the scores are.
    """
    counts = scored.groupBy("model", score_col).agg(
        F.sum("label").cast("bigint").alias("pos"),
        (F.count(F.lit(1)) - F.sum("label")).cast("bigint").alias("neg"),
    )
    return accumulate(counts, n_buckets, score_col, splits)


def accumulate(
    counts: DataFrame, n_buckets: int = 65_536, score_col: str = "score", splits: list[float] | None = None
) -> DataFrame:
    """:func:`cumulative_counts` from the ``pos`` and ``neg`` of each distinct score."""
    if splits:
        from pyspark.ml.feature import Bucketizer

        edges = [float("-inf"), *splits, float("inf")]
        counts = Bucketizer(splits=edges, inputCol=score_col, outputCol="_bd").transform(counts)
        counts = counts.withColumn("_b", F.col("_bd").cast("int")).drop("_bd")
    else:
        bucket = F.least(F.greatest(F.floor(F.col(score_col) * n_buckets), F.lit(0)), F.lit(n_buckets - 1))
        counts = counts.withColumn("_b", bucket.cast("int"))
    btot = counts.groupBy("model", "_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    above = Window.partitionBy("model").orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("model")
    offsets = btot.select(
        "model",
        "_b",
        F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_on"),
        F.sum("_bp").over(whole).cast("bigint").alias("P"),
        F.sum("_bn").over(whole).cast("bigint").alias("N"),
    )
    inner = Window.partitionBy("model", "_b").orderBy(F.desc(score_col)).rowsBetween(Window.unboundedPreceding, 0)
    return (
        counts.join(offsets, ["model", "_b"])
        .select(
            "model",
            F.col(score_col).alias("threshold"),
            "pos",
            "neg",
            (F.col("_op") + F.sum("pos").over(inner)).cast("bigint").alias("tp"),
            (F.col("_on") + F.sum("neg").over(inner)).cast("bigint").alias("fp"),
            "P",
            "N",
        )
    )


def _auc_terms(cum: DataFrame) -> DataFrame:
    """Per-threshold terms whose per-model sums give ROC AUC, average
    precision and the trapezoid PR area."""
    tp, fp, pos, neg = F.col("tp"), F.col("fp"), F.col("pos"), F.col("neg")
    prev_tp, prev_fp = tp - pos, fp - neg
    prec = tp / (tp + fp)
    prev_prec = F.when(prev_tp + prev_fp == 0, F.lit(1.0)).otherwise(prev_tp / (prev_tp + prev_fp))
    return cum.select(
        "model",
        "threshold",
        "P",
        "N",
        (neg.cast("double") * (2 * tp - pos)).alias("_roc"),
        (pos * prec).alias("_ap"),
        (pos * (prec + prev_prec) / 2).alias("_trap"),
    )


def curve_summary(cum: DataFrame) -> DataFrame:
    """Per model: P, N, auc_roc (ties half; NULL with one class), average
    precision and the trapezoid PR area."""
    terms = _auc_terms(cum)
    return terms.groupBy("model").agg(
        F.max("P").alias("P"),
        F.max("N").alias("N"),
        F.sum("_roc").alias("_roc"),
        F.sum("_ap").alias("_ap"),
        F.sum("_trap").alias("_trap"),
    ).select(
        "model",
        "P",
        "N",
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_roc") / (2.0 * F.col("P") * F.col("N"))).alias("auc_roc"),
        F.when(F.col("P") > 0, F.col("_ap") / F.col("P")).alias("average_precision"),
        F.when(F.col("P") > 0, F.col("_trap") / F.col("P")).alias("trapezoid_area"),
    )


def roc_curve(cum: DataFrame) -> DataFrame:
    """ROC points per distinct score plus a start row (NULL threshold,
    tp = fp = 0), with the model's area on every row."""
    summary = curve_summary(cum)
    zero = F.lit(0).cast("bigint")
    start = summary.select("model", F.lit(None).cast("double").alias("threshold"), zero.alias("tp"), zero.alias("fp"), "P", "N")
    pts = cum.select("model", "threshold", "tp", "fp", "P", "N").unionByName(start)
    return pts.join(checked_broadcast(summary.select("model", "auc_roc")), "model").select(
        "model",
        "threshold",
        "tp",
        "fp",
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("tpr"),
        F.when(F.col("N") > 0, F.col("fp") / F.col("N")).alias("fpr"),
        "auc_roc",
    )


def pr_curve(cum: DataFrame) -> DataFrame:
    """Precision-recall points per distinct score plus an end row (NULL
    threshold, recall 0, precision 1), with the trapezoid area and base rate."""
    summary = curve_summary(cum).select("model", "trapezoid_area", (F.col("P") / (F.col("P") + F.col("N"))).alias("base_rate"))
    pts = cum.select(
        "model",
        "threshold",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("recall"),
    )
    end = summary.select(
        "model", F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return pts.unionByName(end).join(checked_broadcast(summary), "model")


def average_precision(cum: DataFrame) -> DataFrame:
    """Per model: rows, positives and the step-wise average precision."""
    return curve_summary(cum).select(
        "model",
        (F.col("P") + F.col("N")).alias("n_rows"),
        F.col("P").alias("n_positive"),
        "average_precision",
    )


def _metric_columns(cum: DataFrame) -> DataFrame:
    tp, fp, P = F.col("tp"), F.col("fp"), F.col("P")
    return cum.select(
        "model",
        "threshold",
        ratio_or_zero(tp.cast("double"), (tp + fp).cast("double")).alias("precision"),
        ratio_or_zero(tp.cast("double"), P.cast("double")).alias("recall"),
        ratio_or_zero((2 * tp).cast("double"), (tp + fp + P).cast("double")).alias("f1"),
    )


def threshold_sweep(cum: DataFrame) -> DataFrame:
    """Precision, recall and F1 at every distinct score; ``is_best`` marks the
    highest F1, ties to the lowest threshold."""
    m = _metric_columns(cum)
    best = m.groupBy("model").agg(F.max_by("threshold", F.struct(F.col("f1"), -F.col("threshold"))).alias("_best"))
    return m.join(checked_broadcast(best), "model").withColumn("is_best", F.col("threshold") == F.col("_best")).drop("_best")


METRICS = ("f1", "precision", "recall")


def optimal_threshold(cum: DataFrame, metric: str = "f1") -> DataFrame:
    """Per model, the distinct score that maximises ``metric`` (ties to the
    lowest score), and the metric there."""
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")
    m = _metric_columns(cum)
    best = m.groupBy("model").agg(
        F.max_by(F.struct("threshold", metric), F.struct(F.col(metric), -F.col("threshold"))).alias("_b")
    )
    return best.select(
        "model",
        F.lit(metric).alias("metric"),
        F.col("_b.threshold").alias("optimal_threshold"),
        F.col(f"_b.{metric}").alias("metric_value"),
    )


def confusion_matrix(scored: DataFrame, threshold: float | Column = 0.5) -> DataFrame:
    """TN, FP, FN, TP per model, predicting positive when score >= threshold.

    A threshold given as a column must be constant within each model."""
    pred = F.col("score") >= threshold
    y = F.col("label") == 1
    return scored.groupBy("model").agg(
        F.max(F.lit(threshold)).alias("threshold"),
        F.count_if(~pred & ~y).alias("tn"),
        F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"),
        F.count_if(pred & y).alias("tp"),
    )


def threshold_metrics(scored: DataFrame, threshold: float | Column = 0.5) -> DataFrame:
    """Precision, recall and F1 at a fixed threshold; 0 on zero denominators."""
    cm = confusion_matrix(scored, threshold)
    tp, fp, fn = (F.col(c).cast("double") for c in ("tp", "fp", "fn"))
    prec = ratio_or_zero(tp, tp + fp)
    rec = ratio_or_zero(tp, tp + fn)
    return cm.select(
        "model",
        "threshold",
        prec.alias("precision"),
        rec.alias("recall"),
        ratio_or_zero(2 * prec * rec, prec + rec).alias("f1"),
    )


def tuned_metrics(tuning: DataFrame, scored: DataFrame) -> DataFrame:
    """Precision, recall and F1 on ``scored`` at the threshold with each model's
    best F1 on ``tuning``, so the labels being judged never choose it."""
    best = optimal_threshold(cumulative_counts(tuning)).select("model", "optimal_threshold")
    return threshold_metrics(scored.join(bounded_broadcast(best), "model"), F.col("optimal_threshold"))


def log_loss(scored: DataFrame, eps: float = EPS) -> DataFrame:
    """Mean binary cross-entropy per model, scores clipped to [eps, 1 - eps]."""
    p = F.least(F.greatest(F.col("score"), F.lit(eps)), F.lit(1 - eps))
    ll = F.when(F.col("label") == 1, -F.log(p)).otherwise(-F.log(F.lit(1.0) - p))
    return scored.groupBy("model").agg(F.count(F.lit(1)).alias("n_rows"), F.avg(ll).alias("log_loss"))


def model_comparison(scored: DataFrame, cum: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Test metrics per model, rounded half-even to 4 places, by auc_pr descending."""
    s = curve_summary(cum).select("model", "auc_roc", F.col("average_precision").alias("auc_pr"))
    t = threshold_metrics(scored, threshold)
    ll = log_loss(scored).select("model", "log_loss")

    def r4(c: str) -> Column:
        return round_half_even(F.col(c), 4).alias(c)

    return (
        s.join(t, "model").join(ll, "model")
        .select("model", r4("auc_roc"), r4("auc_pr"), r4("f1"), r4("precision"), r4("recall"), r4("log_loss"),
                F.lit(threshold).alias("threshold"))
        .orderBy(F.desc("auc_pr"), "model")
    )


def best_model(comparison: DataFrame) -> DataFrame:
    """The model with the highest rounded auc_pr, ties to the alphabetically first."""
    return (
        comparison.filter(F.col("auc_pr").isNotNull())
        .orderBy(F.desc("auc_pr"), F.asc("model"))
        .limit(1)
        .select("model", "auc_pr")
    )


def observed_vs_predicted(scored: DataFrame, group_col: str = "AIRLINE_CODE", out_col: str = "airline_code") -> DataFrame:
    """Per model and carrier: observed eligible rate beside the mean score (%, 3 places)."""
    return (
        scored.groupBy("model", F.col(group_col).alias(out_col))
        .agg(
            F.count(F.lit(1)).alias("n_flights"),
            round_half_even(F.avg("label") * 100.0, 3).alias("observed_pct"),
            round_decimal(exact_mean("score") * 100, 3).alias("predicted_pct"),
        )
        .orderBy("model", F.desc("observed_pct"), out_col)
    )


def evaluation_summary(scored: DataFrame, cum: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Comparison metrics, best-F1 threshold and the best-model flag per model."""
    comp = model_comparison(scored, cum, threshold).drop("threshold")
    opt = optimal_threshold(cum, "f1").select("model", "optimal_threshold")
    best = best_model(comp).select("model", F.lit(True).alias("_best"))
    return (
        comp.join(opt, "model", "left")
        .join(best, "model", "left")
        .withColumn("is_best", F.coalesce(F.col("_best"), F.lit(False)))
        .drop("_best")
        .orderBy(F.desc("auc_pr"), "model")
    )