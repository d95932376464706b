"""Reading delivered flight records from Parquet or CSV."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .store import list_children, path_exists

# Types of the delivered flight columns, used to type a CSV delivery by name.
RAW_FLIGHT_TYPES: dict[str, str] = {
    "row_id": "bigint",
    "FL_DATE": "string",
    "AIRLINE": "string",
    "AIRLINE_CODE": "string",
    "DOT_CODE": "bigint",
    "FL_NUMBER": "bigint",
    "ORIGIN": "string",
    "ORIGIN_CITY": "string",
    "DEST": "string",
    "DEST_CITY": "string",
    "CRS_DEP_TIME": "bigint",
    "DEP_TIME": "double",
    "DEP_DELAY": "double",
    "TAXI_OUT": "double",
    "WHEELS_OFF": "double",
    "WHEELS_ON": "double",
    "TAXI_IN": "double",
    "CRS_ARR_TIME": "bigint",
    "ARR_TIME": "double",
    "ARR_DELAY": "double",
    "CANCELLED": "double",
    "CANCELLATION_CODE": "string",
    "DIVERTED": "double",
    "CRS_ELAPSED_TIME": "double",
    "ELAPSED_TIME": "double",
    "AIR_TIME": "double",
    "DISTANCE": "double",
    "DELAY_DUE_CARRIER": "double",
    "DELAY_DUE_WEATHER": "double",
    "DELAY_DUE_NAS": "double",
    "DELAY_DUE_SECURITY": "double",
    "DELAY_DUE_LATE_AIRCRAFT": "double",
    "aircraft_type": "string",
    "aircraft_registration_date": "string",
    "aircraft_age": "double",
    "load_ts": "timestamp",
}


def pick_input(spark: SparkSession, location: str) -> str | None:
    """Choose the raw input under ``location``.

    A Parquet or CSV path is returned as it is, and so is a folder of part files,
    which is one dataset. In any other folder, the largest ``*.parquet`` entry (a
    file or a dataset folder, by total bytes) wins, else the largest ``*.csv``; None
    when there is neither.
    """
    lower = location.rstrip("/").lower()
    if lower.endswith(".parquet") or lower.endswith(".csv"):
        return location if path_exists(spark, location) else None
    entries = list_children(spark, location)
    for suffix in (".parquet", ".csv"):
        if any(re.match(rf"part-\d.*{re.escape(suffix)}$", p.rsplit("/", 1)[-1].lower()) for p, is_dir, _ in entries if not is_dir):
            return location
        found = [(size, p) for p, _, size in entries if p.rstrip("/").lower().endswith(suffix)]
        if found:
            return max(found)[1]
    return None


def scan_csv(spark: SparkSession, path: str, types: dict[str, str] = RAW_FLIGHT_TYPES) -> DataFrame:
    """CSV with a header, read as text and typed by column name with ``try_cast``.

    Values that do not parse become NULL instead of failing the scan; integer
    columns are cast through double so that ``1430.0`` still reads as 1430.
    """
    raw = spark.read.option("header", True).option("escape", '"').csv(path)
    cols = []
    for c in raw.columns:
        t = types.get(c)
        if t is None or t == "string":
            cols.append(F.col(c))
        elif t == "bigint":
            cols.append(F.col(c).try_cast("double").try_cast("bigint").alias(c))
        else:
            cols.append(F.col(c).try_cast(t).alias(c))
    return raw.select(*cols)


def scan_flights(spark: SparkSession, location: str) -> DataFrame:
    """Load raw flight records from a Parquet or CSV file, dataset or folder."""
    path = pick_input(spark, location)
    if path is None:
        raise FileNotFoundError(f"no .parquet or .csv input under {location}")
    names = [path, *(p for p, _, _ in list_children(spark, path))]
    if any(p.rstrip("/").lower().endswith(".csv") for p in names) and not any(p.lower().endswith(".parquet") for p in names):
        return scan_csv(spark, path)
    return spark.read.parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
