"""The airport dimension: one row per three-character IATA code with coordinates."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .store import TableStore, list_children

# Columns of the headerless airport list (14 fields, ``\N`` for missing).
AIRPORT_SCHEMA = T.StructType(
    [
        T.StructField("airport_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("iata", T.StringType()),
        T.StructField("icao", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("altitude", T.IntegerType()),
        T.StructField("timezone", T.DoubleType()),
        T.StructField("dst", T.StringType()),
        T.StructField("tz_database", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

DIMENSION_COLUMNS = ("iata", "name", "country", "latitude", "longitude")
NULL_TEXT = "\\N"


def read_airport_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw airport list with a stored-order column ``_pos``.

    Parquet keeps its row position (file, row index); a headerless CSV keeps
    the order of its splits.
    """
    if path.rstrip("/").lower().endswith(".parquet"):
        df = spark.read.parquet(path)
        return df.withColumn(
            "_pos",
            F.struct(F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("i")),
        )
    df = (
        spark.read.schema(AIRPORT_SCHEMA)
        .option("header", False)
        .option("nullValue", NULL_TEXT)
        .option("escape", '"')
        .csv(path)
    )
    return df.withColumn(
        "_pos", F.struct(F.col("_metadata.file_path").alias("f"), F.monotonically_increasing_id().alias("i"))
    )


def build_airport_dimension(raw: DataFrame) -> DataFrame:
    """Valid three-character codes, first row per code in stored order.

    Literal ``\\N`` means NULL in every text column. Codes are compared
    exactly: no trimming, and codes differing in case are different codes.
    """
    text_cols = [f.name for f in raw.schema.fields if isinstance(f.dataType, T.StringType)]
    cleaned = raw.withColumns(
        {c: F.when(F.col(c) == NULL_TEXT, F.lit(None)).otherwise(F.col(c)) for c in text_cols}
    )
    valid = cleaned.filter(F.col("iata").isNotNull() & (F.length("iata") == 3))
    w = Window.partitionBy("iata").orderBy("_pos")
    return (
        valid.withColumn("_rank", F.row_number().over(w))
        .filter("_rank = 1")
        .select(*DIMENSION_COLUMNS)
    )


def load_airports(
    spark: SparkSession, path: str, store: TableStore | None = None, refresh: bool = False
) -> DataFrame:
    """Airport dimension, reusing the stored copy built from the same source.

    The stored copy is keyed by the source path and its size, so a changed
    source is rebuilt. ``refresh`` forces a rebuild.
    """
    store = store or TableStore(spark)
    size = sum(s for _, _, s in list_children(spark, path)) or 0
    tag = hashlib.sha1(f"{path}|{size}".encode()).hexdigest()[:16]
    name = f"airports_dim/{tag}"
    if not refresh and store.latest_path(name) is not None:
        return store.read(name)
    dim = build_airport_dimension(read_airport_list(spark, path))
    return store.write_and_read(dim, name)
