"""Jobs of the cleaning stage: ingest, each cleaning rule on delivered
records, the clean table and its audit."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CLEANING
from ..functions.columns import nan_to_null, pct
from ..functions.dates import calendar_columns, parse_flight_date
from ..functions.labels import carrier_name, month_name, weekday_name
from ..functions.rules import compensation_band, departure_hour, eligible, hour_bin, miles_to_km
from ..operators import cleaning as ops
from ..operators.features import aircraft_age as age_expr
from ..operators.features import route_key as route_expr
from ..operators.joins import partitions_of
from ..operators.profile import carrier_counts as carrier_counts_op
from ..operators.profile import delay_summary as delay_summary_op
from ..sources.flights import scan_flights
from ..sources.store import TableStore
from .common import flights, log, write_report

CLEAN_COLUMNS = [
    "row_id", "flight_date", "airline_code", "origin", "destination", "flight_number", "hour",
    "delay_minutes", "is_eu261_eligible", "distance_km", "eu261_compensation", "departure_hour_bin",
    "aircraft_type",
]


def ingest(spark: SparkSession, source: str, store: TableStore | None = None) -> DataFrame:
    """Raw deliveries -> renamed, carrier-filtered table, written as a new version.

    ``source`` is a Parquet or CSV file or dataset, or a folder in which the
    largest Parquet (else CSV) entry is taken. Rows per carrier and the share
    kept are observed during the write; an empty result fails the job.
    """
    store = store or TableStore(spark)
    raw = ops.rename_columns(scan_flights(spark, source))
    kept = ops.filter_carriers(raw)
    if kept.isEmpty():  # before anything is written, so readers keep the previous table
        raise ValueError("ingest: no flight of the low-cost carriers remains")
    from pyspark.sql import Observation

    obs = Observation("ingest")
    kept = kept.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col("airline_code") == c).alias(c) for c in DEFAULT_CLEANING.carriers],
    )
    path = store.write(kept, "filtered")
    counts = obs.get
    log.info("ingest: kept rows per carrier %s", counts)
    return spark.read.parquet(path)


def ingest_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the delivered flight records of ``base_dir``."""
    return ingest(spark, f"{base_dir.rstrip('/')}/flights.parquet")


def build_clean_table(spark: SparkSession, raw: DataFrame, store: TableStore | None = None) -> DataFrame:
    """Clean ``raw`` and write the full clean table; per-rule row counts are
    observed during the write and logged. Returns the stored table. More flights
    than one task should sort are dealt to a number of tasks that follows them."""
    store = store or TableStore(spark)
    audit: dict = {}
    delivered = raw.count()
    needed = partitions_of(delivered)
    cleaned = ops.clean_flights(
        raw, audit=audit, partitions=max(needed, spark.sparkContext.defaultParallelism) if needed > 1 else None)
    path = store.write(cleaned, "clean")
    for row in ops.audit_rows(audit, delivered):
        log.info("clean: step %s %s before=%s after=%s removed_pct=%s flagged=%s", *row)
    return spark.read.parquet(path)


def clean_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the clean table and return its main columns."""
    return build_clean_table(spark, flights(spark, base_dir)).select(*CLEAN_COLUMNS)


def cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.cleaning_audit(flights(spark, base_dir))


def rename_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.rename_columns(flights(spark, base_dir))


def filter_carriers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of the low-cost carriers; stores rows per carrier and the share kept as report ``filter_carriers``."""
    df = flights(spark, base_dir)
    counts = write_report(carrier_counts_op(df, "AIRLINE_CODE"), "filter_carriers")
    ops.ensure_not_empty(counts.filter("n_flights > 0"), "filter_carriers")
    return ops.filter_carriers(df, "AIRLINE_CODE")


def parse_flight_date_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record's flight date; stores how many could not be read as report ``parse_flight_date``."""
    out = flights(spark, base_dir).select("row_id", "FL_DATE", parse_flight_date("FL_DATE").alias("flight_date"))
    write_report(
        out.agg(F.count("*").alias("n_rows"), F.count_if(F.col("flight_date").isNull()).alias("n_unreadable")),
        "parse_flight_date",
    )
    return out


def departure_hour_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return flights(spark, base_dir).select("row_id", "CRS_DEP_TIME", departure_hour("CRS_DEP_TIME").alias("hour"))


def coerce_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    df = flights(spark, base_dir)
    if "ARR_DELAY" not in df.columns:
        raise ValueError("coerce_delay: the arrival delay column is absent")
    return df.select("row_id", nan_to_null("ARR_DELAY").alias("delay_minutes"))


def label_eligible(spark: SparkSession, base_dir: str, threshold: float = 180.0) -> DataFrame:
    """Every record's label; stores count and rate of eligible flights as report ``label_eligible``.

    The rate is over flights with a label, as those without a delay cannot be judged.
    """
    out = flights(spark, base_dir).select("row_id", eligible("ARR_DELAY", threshold).alias("is_eu261_eligible"))
    label = F.col("is_eu261_eligible")
    write_report(
        out.agg(
            F.count(label).alias("n_labelled"),
            F.count_if(label == 1).alias("n_eligible"),
            pct(F.count_if(label == 1), F.count(label)).alias("rate_pct"),
        ),
        "label_eligible",
    )
    return out


def drop_cancelled(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.drop_cancelled(flights(spark, base_dir), "CANCELLED", "ARR_DELAY")


def drop_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.drop_outliers(flights(spark, base_dir), "ARR_DELAY")


def dedup_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    df = flights(spark, base_dir)
    key = ["ORIGIN", "DEST", "AIRLINE_CODE", parse_flight_date("FL_DATE"), "CRS_DEP_TIME", "FL_NUMBER"]
    return ops.dedup_flights(df, key)


def drop_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records with delay, carrier and airports; stores rows removed and nulls per column as report ``drop_missing``."""
    df, needed = flights(spark, base_dir), ["ARR_DELAY", "AIRLINE_CODE", "ORIGIN", "DEST"]
    missing = {c: (nan_to_null(c) if c == "ARR_DELAY" else F.col(c)).isNull() for c in needed}
    write_report(
        df.agg(
            F.count("*").alias("n_rows"),
            F.count_if(reduce(or_, missing.values())).alias("n_removed"),
            *[F.count_if(m).alias(f"null_{c}") for c, m in missing.items()],
        ),
        "drop_missing",
    )
    return ops.drop_missing(df, needed, nan_columns=["ARR_DELAY"])


def fill_aircraft_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record's aircraft type; stores how many were filled as report ``fill_aircraft_type``."""
    df = flights(spark, base_dir).select("row_id", "aircraft_type")
    write_report(
        df.agg(F.count("*").alias("n_rows"), F.count_if(F.col("aircraft_type").isNull()).alias("n_filled")),
        "fill_aircraft_type",
    )
    return ops.fill_aircraft_type(df)


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    d = parse_flight_date("FL_DATE")
    cols = calendar_columns(d)
    return flights(spark, base_dir).select("row_id", *[c.alias(k) for k, c in cols.items()])


def departure_hour_bin(spark: SparkSession, base_dir: str) -> DataFrame:
    h = departure_hour("CRS_DEP_TIME")
    return flights(spark, base_dir).select("row_id", h.alias("hour"), hour_bin(h).alias("departure_hour_bin"))


def compensation_band_job(spark: SparkSession, base_dir: str) -> DataFrame:
    km = miles_to_km("DISTANCE")
    return flights(spark, base_dir).select(
        "row_id", km.alias("distance_km"), compensation_band(km).alias("eu261_compensation")
    )


def route_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return flights(spark, base_dir).select("row_id", route_expr("ORIGIN", "DEST").alias("route"))


def aircraft_age(spark: SparkSession, base_dir: str, as_of_year: int = 2024) -> DataFrame:
    return flights(spark, base_dir).select(
        "row_id", age_expr("aircraft_registration_date", as_of_year).alias("aircraft_age")
    )


def display_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    d = parse_flight_date("FL_DATE")
    return flights(spark, base_dir).select(
        "row_id",
        carrier_name("AIRLINE_CODE").alias("carrier_name"),
        month_name(F.month(d)).alias("month_name"),
        weekday_name(F.weekday(d)).alias("weekday_name"),
    )


def carrier_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return carrier_counts_op(flights(spark, base_dir), "AIRLINE_CODE")


def delay_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    kept = ops.filter_carriers(flights(spark, base_dir), "AIRLINE_CODE")
    return delay_summary_op(kept, "ARR_DELAY")


def cancellation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    from ..operators.profile import cancellation_summary as summary

    return summary(flights(spark, base_dir))
