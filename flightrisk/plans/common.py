"""Shared inputs of the jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ..operators.cleaning import clean_flights
from ..sources.flights import read_table
from ..sources.store import TableStore

log = logging.getLogger("flightrisk")


def flights(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "flights")


def airports_raw_path(base_dir: str) -> str:
    return f"{base_dir.rstrip('/')}/airports.parquet"


def clean(spark: SparkSession, base_dir: str, **kwargs) -> DataFrame:
    """The clean table as a lazy plan over the delivered flights."""
    return clean_flights(flights(spark, base_dir), **kwargs)


def write_report(report: DataFrame, name: str) -> DataFrame:
    """Store a small report as a new version of table ``reports/<name>`` and return it read back."""
    return TableStore(report.sparkSession).write_and_read(report, f"reports/{name}", single_file=True)
