"""Streaming flows over landing folders of flight deliveries and score logs.

Every flow writes through Spark's file sink with a checkpoint, so a restart
with the same target folder resumes where it stopped, neither losing nor
repeating rows. Merges are defined over the append-only log the sink keeps:
the merged table per key (lowest row_id for a flight, latest scored_at for a
score) does not depend on arrival order or batch boundaries, and a replayed
batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..config import DEFAULT_CLEANING
from ..functions.columns import nan_to_null
from ..functions.dates import parse_flight_date
from ..functions.rules import eligible
from ..functions.columns import pct

def ingest_columns() -> dict:
    """Output columns of the filtered stream, from the delivered names."""
    return {
        "row_id": F.col("row_id"),
        "airline_code": F.col("AIRLINE_CODE"),
        "origin": F.col("ORIGIN"),
        "destination": F.col("DEST"),
        "flight_date": F.col("FL_DATE"),
        "sched_dep_hhmm": F.col("CRS_DEP_TIME"),
        "flight_number": F.col("FL_NUMBER"),
        "delay_minutes": nan_to_null("ARR_DELAY"),
        "cancelled": F.col("CANCELLED"),
        "distance_miles": F.col("DISTANCE"),
        "load_ts": F.col("load_ts"),
    }


def read_landing(spark: SparkSession, source: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Stream Parquet deliveries from ``source`` (a folder, or a glob of files).

    A plain file path is turned into a one-file glob so that the stream can
    track it like a folder entry.
    """
    path, base = source.rstrip("/"), None
    if path.lower().endswith(".parquet") and "*" not in path and "[" not in path:
        base = path.rsplit("/", 1)[0]
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if base:
        reader = reader.option("basePath", base)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _sink(df: DataFrame, target: str, available_now: bool = True, mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode(mode).option("checkpointLocation", f"{target}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(f"{target}/data")


def ingest_stream(stream: DataFrame, target: str, available_now: bool = True) -> StreamingQuery:
    """Carrier-filtered records, each ``row_id`` once (copies are identical),
    appended to ``target``. The set of seen ids is kept in the state store,
    whose checkpoint makes the dedup survive restarts."""
    kept = stream.filter(F.col("AIRLINE_CODE").isin(*DEFAULT_CLEANING.carriers))
    out = kept.select(*[c.alias(k) for k, c in ingest_columns().items()]).dropDuplicates(["row_id"])
    return _sink(out, target, available_now)


def clean_candidates(stream: DataFrame) -> DataFrame:
    """Rows that pass every clean-table filter, with the parsed flight key."""
    d = nan_to_null("ARR_DELAY")
    rules = DEFAULT_CLEANING
    return stream.filter(
        F.col("AIRLINE_CODE").isin(*rules.carriers)
        & (F.coalesce(F.col("CANCELLED"), F.lit(0.0)) != 1)
        & d.isNotNull()
        & d.between(rules.min_delay, rules.max_delay)
        & F.col("ORIGIN").isNotNull()
        & F.col("DEST").isNotNull()
    ).select(
        "row_id",
        F.col("AIRLINE_CODE").alias("airline_code"),
        F.col("ORIGIN").alias("origin"),
        F.col("DEST").alias("destination"),
        parse_flight_date("FL_DATE").alias("flight_date"),
        F.col("CRS_DEP_TIME").alias("sched_dep_hhmm"),
        F.col("FL_NUMBER").alias("flight_number"),
        d.alias("delay_minutes"),
        eligible(d, rules.eligible_minutes).alias("is_eu261_eligible"),
    )


def candidate_stream(stream: DataFrame, target: str, available_now: bool = True) -> StreamingQuery:
    """Append clean candidates to the log under ``target``."""
    return _sink(clean_candidates(stream), target, available_now)


def merged_clean(log: DataFrame) -> DataFrame:
    """The clean table over everything delivered: per flight key the candidate
    with the lowest row_id (NULLs in the key compare equal)."""
    key = ["origin", "destination", "airline_code", "flight_date", "sched_dep_hhmm", "flight_number"]
    w = Window.partitionBy(*key).orderBy("row_id")
    return log.withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n")


def monthly_rates(clean: DataFrame) -> DataFrame:
    """Flights, eligible flights and rate per carrier and flight-date month."""
    return (
        clean.groupBy("airline_code", F.trunc("flight_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_flights"), F.count_if(F.col("is_eu261_eligible") == 1).alias("n_eligible"))
        .withColumn("rate_pct", pct(F.col("n_eligible"), F.col("n_flights")))
    )


def score_stream(stream: DataFrame, target: str, available_now: bool = True) -> StreamingQuery:
    """Append the score log to ``target``."""
    return _sink(stream.select("model", "row_id", "score", "scored_at"), target, available_now)


def match_stream(
    scores: DataFrame, flights: DataFrame, target: str, max_age_days: int = 365, lateness: str | None = None
) -> StreamingQuery:
    """Match both streams on ``row_id`` and append each flight record with every score that it could follow.

    A score can be a forecast of the record if it was made before the record landed, at most
    ``max_age_days`` earlier. Copies of a row are dropped before the join. By default the state keeps
    all rows, so any order of arrival gives the same result. With ``lateness``, such as "10 days", rows that come later than
    that after newer ones are ignored, and the state forgets what can no longer find a partner.
    """
    delay = nan_to_null("ARR_DELAY")
    made = scores.where(F.col("score").isNotNull() & ~F.isnan("score")).select("model", "row_id", "score", "scored_at")
    landed = flights.where(delay.isNotNull()).select(
        F.col("row_id").alias("flight_id"), "load_ts", eligible(delay, DEFAULT_CLEANING.eligible_minutes).alias("label"))
    made_key, landed_key = ["model", "row_id", "scored_at"], ["flight_id", "load_ts"]
    if lateness:
        made, landed = made.withWatermark("scored_at", lateness), landed.withWatermark("load_ts", lateness)
    age = F.expr(f"INTERVAL {int(max_age_days) * 24} HOURS")
    pairs = made.dropDuplicates(made_key).join(
        landed.dropDuplicates(landed_key),
        (F.col("row_id") == F.col("flight_id")) & (F.col("scored_at") <= F.col("load_ts"))
        & (F.col("scored_at") >= F.col("load_ts") - age))
    return _sink(pairs.select("model", "row_id", "score", "scored_at", "load_ts", "label"), target)


def forecast_quality(pairs: DataFrame) -> DataFrame:
    """Per model and month of landing: how far the last forecast of each flight was from what happened."""
    last = pairs.groupBy("model", "row_id", "load_ts", "label").agg(F.max_by("score", "scored_at").alias("score"))
    return last.groupBy("model", F.trunc("load_ts", "month").alias("month")).agg(
        F.count("*").alias("n_flights"), F.count_if(F.col("label") == 1).alias("n_delayed"), F.avg("score").alias("mean_score"),
        F.avg("label").alias("observed_rate"), F.avg((F.col("score") - F.col("label")) ** 2).alias("brier_score"))


def latest_scores_view(log: DataFrame) -> DataFrame:
    """Per (model, row_id) the score of the latest scored_at; copies of a row
    change nothing, so the result is independent of order and replays."""
    return log.groupBy("model", "row_id").agg(
        F.max_by("score", "scored_at").alias("score"), F.max("scored_at").alias("scored_at")
    )


def read_sink(spark: SparkSession, target: str) -> DataFrame:
    """Committed rows of a sink (the file sink's log lists only finished batches)."""
    return spark.read.parquet(f"{target}/data")


def merge_delivery(previous: DataFrame | None, delivery: DataFrame) -> DataFrame:
    """Merge one delivery of raw records into a clean table in the merged
    layout. Keeping the lowest row_id per flight key is associative, so
    folding deliveries one by one, in any grouping, gives the same table as
    cleaning everything at once; merging a delivery twice changes nothing.
    """
    fresh = clean_candidates(delivery)
    both = fresh if previous is None else previous.select(*fresh.columns).unionByName(fresh)
    return merged_clean(both)
