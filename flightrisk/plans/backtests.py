"""Jobs that judge stored scores as forecasts: tuned on one year, tested on the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import backtest as ops
from ..sources.flights import read_table
from ..sources.store import TableStore
from .common import flights


def _dated(spark: SparkSession, base_dir: str, *extra: str) -> DataFrame:
    return ops.dated_scores(read_table(spark, base_dir, "model_scores"), flights(spark, base_dir), extra)


def validated_thresholds(spark: SparkSession, base_dir: str, validation_year: int = 2022, test_year: int = 2023) -> DataFrame:
    scored = TableStore(spark).write_and_read(_dated(spark, base_dir), "dated_scores")
    return ops.validated_thresholds(ops.in_year(scored, validation_year), ops.in_year(scored, test_year))


def claim_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.claim_backtest(_dated(spark, base_dir, "DISTANCE"))


def calibrated_scores(spark: SparkSession, base_dir: str, validation_year: int = 2022, test_year: int = 2023) -> DataFrame:
    """Test flights with calibrated probabilities and the claim values that follow from them."""
    store = TableStore(spark)
    scored = store.write_and_read(_dated(spark, base_dir, "DISTANCE", "ORIGIN", "DEST"), "dated_scores", partition_by=["model"])
    calibrated = ops.calibrate(ops.in_year(scored, validation_year), ops.in_year(scored, test_year))
    return ops.calibrated_values(store.write_and_read(calibrated, "calibrated_scores"))


def forecast_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.scores_at_landing(read_table(spark, base_dir, "model_scores"), flights(spark, base_dir))
