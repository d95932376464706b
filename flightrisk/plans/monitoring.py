"""Jobs that watch delivered flights: revisions, drift, history, and gaps between carriers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import monitoring as ops
from ..operators.cleaning import clean_years, rename_columns
from ..sources.store import TableStore
from .common import clean, flights


def carrier_route_paradox(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.carrier_route_gaps(clean(spark, base_dir))


def rate_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.rate_revisions(clean(spark, base_dir))


def denial_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.denial_estimate(clean(spark, base_dir))


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.feature_drift(clean(spark, base_dir), clean_years(flights(spark, base_dir)))


def flight_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the history of every flight of the four carriers and return it."""
    return TableStore(spark).write_and_read(ops.flight_history(rename_columns(flights(spark, base_dir))), "flight_history")
