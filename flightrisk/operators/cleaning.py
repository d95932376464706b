"""Cleaning operators: rename, carrier filter, parsing, labels, filters,
deduplication and the clean-table pipeline.

Each operator takes its column names as parameters, so it applies both to
delivered records (``ARR_DELAY``) and to renamed ones (``delay_minutes``).
Filters run before deduplication, so a cancelled first copy of a flight does
not hide a valid later copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from ..config import (
    DEFAULT_CLEANING,
    DEFAULT_COMPENSATION,
    FLIGHT_KEY,
    KM_PER_MILE,
    RAW_TO_INTERNAL,
    REQUIRED_COLUMNS,
    UNKNOWN_AIRCRAFT_TYPE,
    UNKNOWN_HOUR_BIN,
    CleaningRules,
    CompensationRules,
)
from ..functions.columns import col, nan_to_null, require_columns
from ..functions.dates import calendar_columns, parse_flight_date
from ..functions.rules import compensation_band, departure_hour, hour_bin


def rename_columns(
    df: DataFrame,
    mapping: dict[str, str] = RAW_TO_INTERNAL,
    required: tuple[str, ...] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Give delivered columns their internal names; others pass through unchanged.

    Raises while building the plan when a required column is missing afterwards.
    """
    present = {k: v for k, v in mapping.items() if k in df.columns}
    out = df.withColumnsRenamed(present) if present else df
    require_columns(out.columns, required, "rename_columns")
    return out


def filter_carriers(
    df: DataFrame,
    code_col: str = "airline_code",
    carriers: tuple[str, ...] = DEFAULT_CLEANING.carriers,
) -> DataFrame:
    """Rows whose carrier code is exactly one of ``carriers`` (case and spaces count).

    A bare ``IN`` on the column keeps the predicate pushable to the Parquet scan.
    """
    return df.filter(F.col(code_col).isin(*carriers))


def ensure_not_empty(df: DataFrame, what: str) -> DataFrame:
    """Fail when ``df`` has no row; runs a job that stops at the first row found."""
    if df.isEmpty():
        raise ValueError(f"{what}: no rows remain")
    return df


def drop_cancelled(
    df: DataFrame, cancelled: str = "cancelled", delay: str = "delay_minutes", nan_free: bool = False
) -> DataFrame:
    """Drop cancelled flights (a NULL flag counts as 0) and flights without a
    delay value. ``nan_free`` says the delay column holds no NaN already."""
    d = F.col(delay) if nan_free else nan_to_null(delay)
    return df.filter((F.coalesce(F.col(cancelled), F.lit(0.0)) != 1) & d.isNotNull())


def drop_outliers(
    df: DataFrame,
    delay: str = "delay_minutes",
    low: float = DEFAULT_CLEANING.min_delay,
    high: float = DEFAULT_CLEANING.max_delay,
    nan_free: bool = False,
) -> DataFrame:
    """Keep delays within [low, high] inclusive, and rows with no delay value."""
    d = F.col(delay) if nan_free else nan_to_null(delay)
    return df.filter(d.isNull() | d.between(low, high))


def dedup_flights(
    df: DataFrame,
    key: list[str | Column] | None = None,
    order_col: str = "row_id",
) -> DataFrame:
    """One row per flight key: the earliest delivered (lowest ``order_col``).

    Nulls in the key compare equal. The window is partitioned by the full key,
    so each group holds only the copies of one flight; Spark adds a partial
    per-key top-1 before the shuffle. ``key`` defaults to the present columns
    of the internal flight key.
    """
    if key is None:
        key = [c for c in FLIGHT_KEY if c in df.columns]
    if not key:
        return df
    key_cols = [col(k) for k in key]
    w = Window.partitionBy(*key_cols).orderBy(F.col(order_col).asc())
    return df.withColumn("_copy_no", F.row_number().over(w)).filter("_copy_no = 1").drop("_copy_no")


def drop_missing(df: DataFrame, columns: list[str], nan_columns: list[str] = ()) -> DataFrame:
    """Drop rows with NULL in any of ``columns``; ``nan_columns`` also treat NaN as missing."""
    cond = F.lit(True)
    for c in columns:
        x = nan_to_null(c) if c in nan_columns else F.col(c)
        cond = cond & x.isNotNull()
    return df.filter(cond)


def fill_aircraft_type(df: DataFrame, column: str = "aircraft_type") -> DataFrame:
    """NULL aircraft type becomes ``DESCONOCIDO``; a no-op without the column."""
    if column not in df.columns:
        return df
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(UNKNOWN_AIRCRAFT_TYPE)))


def add_distance_km(df: DataFrame, airports: DataFrame | None = None) -> DataFrame:
    """``distance_km`` from miles; else great-circle from airports; else a flat 1000 km.

    The fallback is chosen per table from its schema, not per row.
    """
    if "distance_miles" in df.columns:
        return df.withColumn("distance_km", nan_to_null("distance_miles") * F.lit(KM_PER_MILE))
    if airports is not None:
        from .geo import route_distances

        return route_distances(df, airports, "origin", "destination", out_col="distance_km")
    return df.withColumn("distance_km", F.lit(1000.0))


def clean_flights(
    raw: DataFrame,
    rules: CleaningRules = DEFAULT_CLEANING,
    compensation: CompensationRules = DEFAULT_COMPENSATION,
    airports: DataFrame | None = None,
    audit: dict[str, Observation] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Delivered records -> clean table of valid, deduplicated flights.

    Adds ``hour``, ``is_eu261_eligible``, calendar attributes and flags,
    ``departure_hour_bin``, ``distance_km`` and ``eu261_compensation``; all
    other columns keep their internal names. Pass ``audit`` (an empty dict)
    to collect row counts per rule as observations of the job that writes
    the result, without extra scans. ``partitions`` deals the flights by key to
    so many tasks before copies are removed; else each task first sorts all the
    flights that it reads, which takes long for large files.
    """
    df = raw if "airline_code" in raw.columns else rename_columns(raw)
    require_columns(df.columns, REQUIRED_COLUMNS, "clean_flights")

    def observe(frame: DataFrame, step: str, *extra: Column) -> DataFrame:
        if audit is None:
            return frame
        obs = Observation(step)
        audit[step] = obs
        return frame.observe(obs, F.count(F.lit(1)).alias("rows"), *extra)

    df = filter_carriers(df, "airline_code", rules.carriers)
    derived = {"delay_minutes": nan_to_null("delay_minutes")}
    if "flight_date" in df.columns:
        derived["flight_date"] = parse_flight_date("flight_date")
    if "sched_dep_hhmm" in df.columns:
        derived["hour"] = departure_hour("sched_dep_hhmm")
    df = df.withColumns(derived)
    df = df.withColumn("is_eu261_eligible", (F.col("delay_minutes") >= rules.eligible_minutes).cast("int"))
    bad_date = (
        [F.count_if(F.col("flight_date").isNull()).alias("flagged")] if "flight_date" in df.columns else []
    )
    df = observe(df, "filter_carriers", *bad_date, F.count_if(F.col("is_eu261_eligible") == 1).alias("eligible"))
    df = drop_cancelled(df, "cancelled", "delay_minutes", nan_free=True) if "cancelled" in df.columns else df.filter(
        F.col("delay_minutes").isNotNull()
    )
    df = observe(df, "drop_cancelled")
    df = drop_outliers(df, "delay_minutes", rules.min_delay, rules.max_delay, nan_free=True)
    df = observe(df, "drop_outliers")
    if partitions is not None:
        df = df.repartition(partitions, *[c for c in FLIGHT_KEY if c in df.columns])
    df = dedup_flights(df)
    df = observe(df, "dedup")
    df = drop_missing(df, ["delay_minutes", "is_eu261_eligible", "airline_code", "origin", "destination"])
    fill_flag = (
        [F.count_if(F.col("aircraft_type").isNull()).alias("flagged")] if "aircraft_type" in df.columns else []
    )
    df = observe(df, "drop_missing", *fill_flag)
    df = fill_aircraft_type(df)
    if "flight_date" in df.columns:
        df = df.withColumns(calendar_columns("flight_date"))
    if "hour" in df.columns:
        df = df.withColumn("departure_hour_bin", hour_bin("hour"))
    else:
        df = df.withColumn("departure_hour_bin", F.lit(UNKNOWN_HOUR_BIN))
    df = add_distance_km(df, airports)
    df = df.withColumn("eu261_compensation", compensation_band("distance_km", compensation))
    return df


def audit_rows(audit: dict[str, Observation], delivered: int) -> list[tuple[int, str, int, int, float, int]]:
    """Turn the observations of :func:`clean_flights` into per-rule rows
    ``(step_no, step, rows_before, rows_after, removed_pct, flagged)``.

    ``delivered`` is the number of raw rows. It is counted apart, because counting them
    in the same scan would keep the carrier filter from reaching the files."""
    get = {k: v.get for k, v in audit.items()}
    n0 = delivered
    n1 = get["filter_carriers"]["rows"]
    steps = [
        ("filter_carriers", n0, n1, 0),
        ("parse_date", n1, n1, get["filter_carriers"].get("flagged", 0)),
        ("label", n1, n1, get["filter_carriers"]["eligible"]),
        ("drop_cancelled", n1, get["drop_cancelled"]["rows"], 0),
        ("drop_outliers", get["drop_cancelled"]["rows"], get["drop_outliers"]["rows"], 0),
        ("dedup", get["drop_outliers"]["rows"], get["dedup"]["rows"], 0),
        ("drop_missing", get["dedup"]["rows"], get["drop_missing"]["rows"], 0),
        ("fill_aircraft_type", get["drop_missing"]["rows"], get["drop_missing"]["rows"],
         get["drop_missing"].get("flagged", 0)),
    ]
    return [
        (i + 1, s, b, a, (100.0 * (b - a) / b) if b else None, f)
        for i, (s, b, a, f) in enumerate(steps)
    ]


def cleaning_audit(raw: DataFrame, rules: CleaningRules = DEFAULT_CLEANING) -> DataFrame:
    """One row per cleaning rule with rows before and after, share removed and values flagged.

    Computed in a single pass: each row carries the first rule that removes
    it, and duplicates are ranked within their flight key among the rows that
    survive the filters, so one shuffle and one aggregate cover every rule.
    """
    df = raw if "airline_code" in raw.columns else rename_columns(raw)
    delay = nan_to_null("delay_minutes")
    date = parse_flight_date("flight_date")
    carrier_ok = F.col("airline_code").isin(*rules.carriers)
    not_cancelled = (F.coalesce(F.col("cancelled"), F.lit(0.0)) != 1) & delay.isNotNull()
    in_range = delay.isNull() | delay.between(rules.min_delay, rules.max_delay)
    flagged = df.select(
        F.col("row_id"),
        *[F.col(c) for c in ("origin", "destination", "airline_code", "sched_dep_hhmm", "flight_number")],
        date.alias("_date"),
        F.col("flight_date").alias("_date_text"),
        delay.alias("_delay"),
        F.col("aircraft_type") if "aircraft_type" in df.columns else F.lit(None).cast("string").alias("aircraft_type"),
        carrier_ok.alias("_s1"),
        (carrier_ok & not_cancelled).alias("_s4"),
        (carrier_ok & not_cancelled & in_range).alias("_s5"),
    )
    key = ["origin", "destination", "airline_code", "_date", "sched_dep_hhmm", "flight_number"]
    w = Window.partitionBy("_s5", *key).orderBy("row_id")
    ranked = flagged.withColumn("_first", F.col("_s5") & (F.row_number().over(w) == 1))
    kept7 = F.col("_first") & F.col("origin").isNotNull() & F.col("destination").isNotNull()
    totals = ranked.agg(
        F.count(F.lit(1)).alias("n0"),
        F.count_if("_s1").alias("n1"),
        F.count_if(F.col("_s1") & F.col("_date").isNull()).alias("bad_dates"),
        F.count_if(F.col("_s1") & (F.col("_delay") >= rules.eligible_minutes)).alias("eligible"),
        F.count_if("_s4").alias("n4"),
        F.count_if("_s5").alias("n5"),
        F.count_if("_first").alias("n6"),
        F.count_if(kept7).alias("n7"),
        F.count_if(kept7 & F.col("aircraft_type").isNull()).alias("filled"),
    )
    steps = [
        (1, "filter_carriers", "n0", "n1", None),
        (2, "parse_date", "n1", "n1", "bad_dates"),
        (3, "label", "n1", "n1", "eligible"),
        (4, "drop_cancelled", "n1", "n4", None),
        (5, "drop_outliers", "n4", "n5", None),
        (6, "dedup", "n5", "n6", None),
        (7, "drop_missing", "n6", "n7", None),
        (8, "fill_aircraft_type", "n7", "n7", "filled"),
    ]
    rows = F.array(
        *[
            F.struct(
                F.lit(no).alias("step_no"),
                F.lit(name).alias("step"),
                F.col(b).alias("rows_before"),
                F.col(a).alias("rows_after"),
                F.try_divide((F.col(b) - F.col(a)) * F.lit(100.0), F.col(b).cast("double")).alias("removed_pct"),
                (F.col(fl) if fl else F.lit(0)).cast("bigint").alias("flagged"),
            )
            for no, name, b, a, fl in steps
        ]
    )
    return totals.select(F.inline(rows))


def clean_years(raw: DataFrame, rules: CleaningRules = DEFAULT_CLEANING) -> list[int]:
    """Distinct flight-date years of the clean table without deduplicating.

    Copies of a flight share its key, which includes the flight date, so
    deduplication never changes the set of years: the filters alone decide
    it. This needs one scan with a partial distinct, and no shuffle of the
    flight rows.
    """
    df = raw if "airline_code" in raw.columns else rename_columns(raw)
    d = nan_to_null("delay_minutes")
    kept = df.filter(
        F.col("airline_code").isin(*rules.carriers)
        & (F.coalesce(F.col("cancelled"), F.lit(0.0)) != 1)
        & d.isNotNull()
        & d.between(rules.min_delay, rules.max_delay)
        & F.col("origin").isNotNull()
        & F.col("destination").isNotNull()
    )
    years = kept.select(F.year(parse_flight_date("flight_date")).alias("y")).filter("y IS NOT NULL").distinct()
    return sorted(r[0] for r in years.collect())
