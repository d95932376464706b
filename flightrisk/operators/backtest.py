"""Stored scores judged as forecasts: thresholds, calibration and claims carried from one year to the next.

"Dated scores" are latest scores with ``label`` and ``flight_date``; see :func:`dated_scores`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_COSTS
from ..functions.dates import parse_flight_date
from .features import route_key
from .joins import bounded_broadcast, checked_broadcast, partitions_for
from .metrics import confusion_matrix, cumulative_counts, labelled_scores, optimal_threshold, ratio_or_zero
from .value import flight_values


def dated_scores(scores: DataFrame, flights: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Latest score of every model and flight with its label, for flights with a readable date."""
    rows = labelled_scores(scores, flights, extra=["FL_DATE", *extra])
    return rows.withColumn("flight_date", parse_flight_date("FL_DATE")).where("flight_date is not null").drop("FL_DATE")


def in_year(scored: DataFrame, year: int) -> DataFrame:
    return scored.where(F.year("flight_date") == year)


def validated_thresholds(validation: DataFrame, test: DataFrame) -> DataFrame:
    """Each model's best-F1 threshold on ``validation`` and what it achieves on ``test``."""
    best = optimal_threshold(cumulative_counts(validation)).select(
        "model", F.col("optimal_threshold").alias("threshold"), F.col("metric_value").alias("validation_f1"))
    judged = confusion_matrix(test.join(bounded_broadcast(best), "model"), F.col("threshold")).drop("threshold")
    tp, fp, fn, tn = (F.coalesce(c, F.lit(0)) for c in ("tp", "fp", "fn", "tn"))
    return best.join(judged, "model", "left").select(
        "model", "threshold", "validation_f1", (tp + fp + fn + tn).alias("n_test"), ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"), ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"))


def claim_backtest(scored: DataFrame) -> DataFrame:
    """Expected and real profit per model and month of buying every ticket with a positive expected value."""
    bought = F.col("_ev") > 0
    earned = F.col("label") * F.col("eu261_compensation") * (1 - DEFAULT_COSTS.p_claim_denied) - F.col("_cost")
    months = flight_values(scored).groupBy("model", F.trunc("flight_date", "month").alias("month")).agg(
        F.count("*").alias("n_flights"), F.count_if(bought).alias("n_bought"), F.count_if(bought & (F.col("label") == 1)).alias("n_delayed"),
        F.sum(F.when(bought, F.col("_ev")).otherwise(0.0)).alias("expected_profit"),
        F.sum(F.when(bought, earned).otherwise(0.0)).alias("realised_profit"))
    so_far = Window.partitionBy("model").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("cumulative_profit", F.sum("realised_profit").over(so_far))


def score_counts(validation: DataFrame) -> DataFrame:
    """Label rate and number of rows of each model's distinct scores.

    The isotonic fit sorts every partition in memory, so their number follows the rows.
    """
    counts = validation.groupBy("model", "score").agg(F.avg("label").alias("rate"), F.count("*").cast("double").alias("weight"))
    return counts.repartition(partitions_for(validation), "score")


def calibrate(validation: DataFrame, scored: DataFrame) -> DataFrame:
    """Add ``p_calibrated``: the non-decreasing function of score closest to the labels of ``validation``.

    It is fitted per model by pooling adjacent violators on distinct scores, runs straight
    between neighbouring scores and stays level outside them. A model without validation rows gives null.
    """
    counts = score_counts(validation)
    fit = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="weight", predictionCol="p_calibrated")
    parts = []
    for model, has_rows in scored.select("model").distinct().join(
            counts.select("model").distinct().withColumn("known", F.lit(True)), "model", "left").orderBy("model").collect():
        rows = scored.where(F.col("model") == model)
        parts.append(fit.fit(counts.where(F.col("model") == model)).transform(rows) if has_rows
                     else rows.withColumn("p_calibrated", F.lit(None).cast("double")))
    return reduce(DataFrame.unionByName, parts) if parts else scored.withColumn("p_calibrated", F.lit(None).cast("double"))


def calibrated_values(calibrated: DataFrame) -> DataFrame:
    """Claim value of every flight at its calibrated probability, and the mean of its route."""
    priced = flight_values(calibrated.withColumnRenamed("score", "raw").withColumn("score", F.col("p_calibrated")))
    rows = priced.select("model", "row_id", route_key("ORIGIN", "DEST").alias("route"), F.col("raw").alias("score"), "p_calibrated", F.col("_ev").alias("ev"))
    routes = rows.where("route is not null").groupBy("model", "route").agg(F.avg("ev").alias("route_ev"))
    return rows.join(checked_broadcast(routes), ["model", "route"], "left").select(
        "model", "row_id", "route", "score", "p_calibrated", "ev", "route_ev")


def scores_at_landing(scores: DataFrame, flights: DataFrame) -> DataFrame:
    """Per model and flight record, the score that stood when the record landed.

    ``n_later`` counts scores made after that. Both sides meet on ``row_id`` alone, and the time
    is compared inside the aggregate, so no range join is needed.
    """
    usable = scores.where(F.col("score").isNotNull() & ~F.isnan("score")).select("model", "row_id", "score", "scored_at").distinct()
    in_time = F.col("scored_at") <= F.col("load_ts")
    stood = F.max(F.when(in_time, F.struct("scored_at", "score")))
    return usable.join(flights.select("row_id", "load_ts").distinct(), "row_id").groupBy("model", "row_id", "load_ts").agg(
        stood.alias("stood"), F.count_if(F.col("scored_at") > F.col("load_ts")).alias("n_later")).select(
        "model", "row_id", "load_ts", "stood.score", "stood.scored_at", "n_later")
