"""Curve metrics on small score tables, including ties."""

from __future__ import annotations

import pytest

from flightrisk.operators import metrics as M
from flightrisk.operators import profile as P


def _scored(spark, rows):
    return spark.createDataFrame(rows, "model string, row_id bigint, score double, label int")


def test_small_curve(spark):
    s = _scored(spark, [("m", 1, 0.1, 0), ("m", 2, 0.4, 0), ("m", 3, 0.35, 1), ("m", 4, 0.8, 1)])
    cum = M.cumulative_counts(s)
    summ = M.curve_summary(cum).first()
    assert summ.auc_roc == pytest.approx(0.75)
    assert summ.average_precision == pytest.approx(0.8333333333)
    assert summ.trapezoid_area == pytest.approx(0.7916666667)
    assert M.optimal_threshold(cum).first().optimal_threshold == pytest.approx(0.35)


def test_ties_count_half(spark):
    s = _scored(spark, [("m", 1, 0.5, 0), ("m", 2, 0.5, 1)])
    assert M.curve_summary(M.cumulative_counts(s)).first().auc_roc == pytest.approx(0.5)


def test_one_class_gives_null_auc(spark):
    s = _scored(spark, [("m", 1, 0.5, 0), ("m", 2, 0.7, 0)])
    assert M.curve_summary(M.cumulative_counts(s)).first().auc_roc is None


def test_buckets_do_not_change_the_curve(spark):
    rows = [("m", i, ((i * 7919) % 1000) / 1000.0, int(i % 7 == 0)) for i in range(500)]
    s = _scored(spark, rows)
    a = sorted(M.cumulative_counts(s, n_buckets=1).collect())
    b = sorted(M.cumulative_counts(s, n_buckets=64).collect())
    assert a == b


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 7.0, 5.0)], "a double, b double, c double")
    rows = {(r.col_a, r.col_b): r for r in P.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert rows[("a", "c")].r is None and rows[("a", "c")].n_pairs == 3
    assert rows[("a", "b")].r == pytest.approx(0.9933992677987828)


def test_histogram_area_is_one(spark):
    df = spark.createDataFrame([(float(x),) for x in range(-100, 700, 3)], "d double")
    h = P.histogram(df, "d", 100, clip_to=(-60.0, 600.0)).collect()
    width = h[0].upper - h[0].lower
    assert len(h) == 100
    assert sum(r.density * width for r in h) == pytest.approx(1.0)
    assert sum(r.n_flights for r in h) == df.count()


def test_histogram_single_value(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "d double")
    h = P.histogram(df, "d", 100).collect()
    assert len(h) == 1 and h[0].n_flights == 2 and h[0].density is None


def test_quantile_buckets_give_the_same_curve(spark):
    rows = [("m", i, 0.33 + ((i * 7919) % 1000) / 1e7, int(i % 5 == 0)) for i in range(800)]
    s = _scored(spark, rows)
    a = sorted(M.cumulative_counts(s).collect())
    b = sorted(M.cumulative_counts(s, splits=M.quantile_splits(s, 16)).collect())
    assert a == b


def test_scored_join_shuffles_each_side_once(spark):
    scores = spark.createDataFrame(
        [("m", 1, 0.5, 1), ("m", 1, 0.7, 2), ("n", 1, 0.2, 1)], "model string, row_id bigint, score double, scored_at int")
    flights = spark.createDataFrame([(1, 200.0), (1, 200.0)], "row_id bigint, ARR_DELAY double")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = M.scored_flights(scores, flights, ["ARR_DELAY"])
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 2
        assert sorted((r.model, r.score) for r in joined.collect()) == [("m", 0.7), ("n", 0.2)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_tuned_threshold_ignores_the_judged_labels(spark):
    schema = "model string, score double, label int"
    tuning = spark.createDataFrame([("m", 0.9, 1), ("m", 0.6, 1), ("m", 0.3, 0)], schema)
    judged = [("m", 0.8, 1), ("m", 0.5, 1), ("m", 0.7, 0)]
    flipped = [(m, s, 1 - y) for m, s, y in judged]
    got, other = (M.tuned_metrics(tuning, spark.createDataFrame(rows, schema)).first() for rows in (judged, flipped))
    assert got.threshold == other.threshold == 0.6
    assert (got.precision, got.recall) == (0.5, 0.5)


def test_scored_flights_keep_every_shuffle_partition(spark):
    scores = spark.range(500).selectExpr("'a' as model", "id as row_id", "0.5D as score", "timestamp_seconds(id) as scored_at")
    flights = spark.range(500).selectExpr("id as row_id", "1.0D as DISTANCE")
    rows = M.scored_flights(scores, flights, ["DISTANCE"])
    assert rows.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1
    assert rows.count() == 500


def test_scored_flights_get_more_partitions_for_more_rows(spark, monkeypatch):
    from flightrisk.operators import joins

    monkeypatch.setattr(joins, "ROWS_PER_PARTITION", 50)
    scores = spark.range(500).selectExpr("'a' as model", "id as row_id", "0.5D as score", "timestamp_seconds(id) as scored_at")
    rows = M.scored_flights(scores, spark.range(500).selectExpr("id as row_id", "1.0D as DISTANCE"), ["DISTANCE"])
    assert rows.rdd.getNumPartitions() == 20 and rows.count() == 500
