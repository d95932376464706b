"""Jobs over the airport dimension: the dimension itself, great-circle route
distances and airport codes without coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.geo import route_distances as route_distances_op
from ..operators.geo import unknown_airports as unknown_airports_op
from ..sources.airports import load_airports as load_airports_src
from .common import airports_raw_path, flights, write_report


def load_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The airport dimension, built once and reused from the store afterwards."""
    return load_airports_src(spark, airports_raw_path(base_dir))


def route_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Haversine km per delivered flight from the airport coordinates; the
    codes without coordinates are stored as report ``route_distances``."""
    dim = load_airports(spark, base_dir)
    fl = flights(spark, base_dir).select("row_id", "ORIGIN", "DEST")
    write_report(unknown_airports_op(fl, dim, "ORIGIN", "DEST"), "route_distances")
    return route_distances_op(fl, dim, "ORIGIN", "DEST")


def unknown_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    return unknown_airports_op(flights(spark, base_dir), load_airports(spark, base_dir), "ORIGIN", "DEST")


def distance_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported route distances of clean flights against great-circle distances."""
    from ..operators.geo import distance_consistency as check
    from .common import clean

    return check(clean(spark, base_dir), load_airports(spark, base_dir))
