"""Streaming jobs that bring their tables up to date with the landing folder.

Every source has its own tables and progress in the table store. A call reads
only files that landed since the call before, merges them and returns the
resulting table, so a job can run on a schedule or again after a failure.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import TableStore
from ..streaming import flows, merge

#: Flights whose scores share a partition of the latest-score table. Ids grow with time, so a delivery touches few.
SCORE_RANGE = 10_000_000


def _landing(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def _name(table: str, source: str) -> str:
    """Name of the table that follows ``source``, the same on every call."""
    return f"streams/{table}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def _stream(spark: SparkSession, source: str) -> DataFrame:
    return flows.read_landing(spark, source, spark.read.parquet(source).schema)


def stream_ingest_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of the four carriers, each once, appended as they land."""
    source = _landing(base_dir, "flights")
    target = TableStore(spark).table_dir(_name("filtered", source))
    flows.ingest_stream(_stream(spark, source), target).awaitTermination()
    return flows.read_sink(spark, target)


def upsert_latest_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest score of every model and flight."""
    source, store = _landing(base_dir, "model_scores"), TableStore(spark)
    scores, table = _stream(spark, source).select("model", "row_id", "score", "scored_at"), _name("latest_scores", source)
    part = F.floor(F.col("row_id") / SCORE_RANGE)
    merge.merge_stream(scores, store.root, table, flows.latest_scores_view, part).awaitTermination()
    return merge.read_table(store, table, scores.schema)


def _merged(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean table after everything delivered, partitioned by flight month."""
    source, store = _landing(base_dir, "flights"), TableStore(spark)
    clean, table = flows.clean_candidates(_stream(spark, source)), _name("clean", source)
    month = F.date_format("flight_date", "yyyy-MM")
    merge.merge_stream(clean, store.root, table, flows.merged_clean, month).awaitTermination()
    return merge.read_table(store, table, clean.schema)


def incremental_clean_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean flights over all deliveries, the lowest row_id kept for each flight."""
    return _merged(spark, base_dir).select(
        "row_id", "airline_code", "origin", "destination", "flight_date", "delay_minutes", "is_eu261_eligible"
    )


def stream_carrier_monthly_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compensable-delay rate per carrier and month over all deliveries, earlier months corrected."""
    return flows.monthly_rates(_merged(spark, base_dir))


def stream_forecast_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast quality of every model by month, over all scores and flight outcomes that have landed."""
    scores, outcomes = _landing(base_dir, "model_scores"), _landing(base_dir, "flights")
    target = TableStore(spark).table_dir(_name("forecasts", f"{scores} {outcomes}"))
    flows.match_stream(_stream(spark, scores), _stream(spark, outcomes), target).awaitTermination()
    return flows.forecast_quality(flows.read_sink(spark, target))
