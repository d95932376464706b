"""Exploratory jobs on the clean flights: rates by carrier, hour, month,
airport and aircraft age, the weekday-by-hour grid, correlations, class
balance, delay histogram and density, and the table profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import RAW_TO_INTERNAL
from ..operators import profile as P
from ..operators.features import add_aircraft_age
from ..sources.store import TableStore
from .common import clean, flights

DELAY_CLIP = (-60.0, 600.0)


def rate_by_airline(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.rate_by_airline(clean(spark, base_dir))


def rate_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.rate_by(clean(spark, base_dir), "hour").select("hour", "n_flights", "rate_pct")


def rate_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.rate_by(clean(spark, base_dir), "month").select("month", "n_flights", "rate_pct")


def route_delay_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly compensable-delay rate of routes with at least 30 flights, and its change per month."""
    return P.route_delay_trend(clean(spark, base_dir))


def top_origins(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.top_by_rate(clean(spark, base_dir), "origin", "origin")


def top_destinations(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.top_by_rate(clean(spark, base_dir), "destination", "destination")


def _aged(spark: SparkSession, base_dir: str, as_of_year: int = 2024) -> DataFrame:
    return add_aircraft_age(clean(spark, base_dir), as_of_year)


def rate_by_age(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.rate_by_age(_aged(spark, base_dir))


def age_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.age_trend(P.rate_by_age(_aged(spark, base_dir)))


def weekday_hour_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.weekday_hour_pivot(clean(spark, base_dir))


def correlation_columns(raw: DataFrame) -> list[tuple[str, str]]:
    """(display name, clean-table column) for every numeric delivered column
    except ``row_id``, then the label."""
    names = P.numeric_columns(raw, exclude=("row_id",))
    return [(n, RAW_TO_INTERNAL.get(n, n)) for n in names] + [("is_eu261_eligible", "is_eu261_eligible")]


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = flights(spark, base_dir)
    pairs = correlation_columns(raw)
    c = clean(spark, base_dir).select(*[F.col(internal).alias(name) for name, internal in pairs])
    return P.correlation_matrix(c, [name for name, _ in pairs])


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.class_balance(clean(spark, base_dir))


def delay_histogram(spark: SparkSession, base_dir: str, bins: int = 100) -> DataFrame:
    return P.histogram(clean(spark, base_dir), "delay_minutes", bins, clip_to=DELAY_CLIP)


def delay_density(spark: SparkSession, base_dir: str, points: int = 500) -> DataFrame:
    return P.kernel_density(clean(spark, base_dir), "delay_minutes", points, clip_to=DELAY_CLIP)


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.table_profile(clean(spark, base_dir))


def approx_delay_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.approx_delay_percentiles(clean(spark, base_dir))


def approx_distinct_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.approx_distinct_routes(clean(spark, base_dir))


def eda_tables(clean_df: DataFrame, raw: DataFrame, as_of_year: int = 2024) -> dict[str, DataFrame]:
    """Every exploratory table, computed from one (already stored) clean table."""
    aged = add_aircraft_age(clean_df, as_of_year)
    ages = P.rate_by_age(aged)
    pairs = correlation_columns(raw)
    corr_in = clean_df.select(*[F.col(i).alias(n) for n, i in pairs])
    return {
        "rate_by_airline": P.rate_by_airline(clean_df),
        "rate_by_hour": P.rate_by(clean_df, "hour"),
        "rate_by_month": P.rate_by(clean_df, "month"),
        "top_origins": P.top_by_rate(clean_df, "origin", "origin"),
        "top_destinations": P.top_by_rate(clean_df, "destination", "destination"),
        "rate_by_age": ages,
        "age_trend": P.age_trend(ages),
        "weekday_hour_pivot": P.weekday_hour_pivot(clean_df),
        "correlation_matrix": P.correlation_matrix(corr_in, [n for n, _ in pairs]),
        "class_balance": P.class_balance(clean_df),
        "delay_histogram": P.histogram(clean_df, "delay_minutes", 100, clip_to=DELAY_CLIP),
        "delay_density": P.kernel_density(clean_df, "delay_minutes", 500, clip_to=DELAY_CLIP),
        "table_profile": P.table_profile(clean_df),
    }


def eda_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean once, store the clean table, then write every exploratory table
    as a CSV report. Returns one row per report: name, rows and path."""
    from .cleaning import build_clean_table

    store = TableStore(spark)
    raw = flights(spark, base_dir)
    stored = build_clean_table(spark, raw, store)
    rows = []
    for name, table in eda_tables(stored, raw).items():
        path = store.write(table, f"reports/eda/{name}", fmt="csv", single_file=True)
        rows.append((name, spark.read.option("header", True).csv(path).count(), path))
    return spark.createDataFrame(rows, "report string, n_rows bigint, path string")


def delay_cause_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.delay_cause_breakdown(clean(spark, base_dir))
