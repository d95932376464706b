"""Airport lookups: great-circle route distances and codes without coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import haversine_km
from .joins import checked_broadcast


def _coords(airports: DataFrame, prefix: str) -> DataFrame:
    return airports.select(
        F.col("iata").alias(f"{prefix}_code"),
        F.col("latitude").alias(f"{prefix}_lat"),
        F.col("longitude").alias(f"{prefix}_lon"),
    )


def route_distances(
    flights: DataFrame,
    airports: DataFrame,
    origin_col: str = "origin",
    dest_col: str = "destination",
    out_col: str = "distance_km",
) -> DataFrame:
    """Add the haversine distance between the two airports of each flight.

    Two left joins against the (size-checked, broadcast) dimension; an
    unknown code or a NULL coordinate gives NULL. The dimension has one row
    per code, so no flight row is repeated.
    """
    dim = checked_broadcast(airports.select("iata", "latitude", "longitude"))
    o, d = _coords(dim, "_o"), _coords(dim, "_d")
    joined = flights.join(o, flights[origin_col] == o["_o_code"], "left").join(
        d, flights[dest_col] == d["_d_code"], "left"
    )
    return joined.withColumn(
        out_col, haversine_km("_o_lat", "_o_lon", "_d_lat", "_d_lon")
    ).drop("_o_code", "_o_lat", "_o_lon", "_d_code", "_d_lat", "_d_lon")


def unknown_airports(
    flights: DataFrame,
    airports: DataFrame,
    origin_col: str = "origin",
    dest_col: str = "destination",
) -> DataFrame:
    """Codes used by flights that have no coordinates: (side, code, n_flights).

    Codes are counted per side with a partial aggregate before the shuffle,
    so a hub airport costs one row per task, then anti-joined with the
    coordinates that exist.
    """
    sides = flights.select(
        F.inline(
            F.array(
                F.struct(F.lit("origin").alias("side"), F.col(origin_col).alias("code")),
                F.struct(F.lit("destination").alias("side"), F.col(dest_col).alias("code")),
            )
        )
    ).filter(F.col("code").isNotNull())
    counts = sides.groupBy("side", "code").agg(F.count(F.lit(1)).alias("n_flights"))
    located = checked_broadcast(
        airports.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
            F.col("iata").alias("code")
        )
    )
    return counts.join(located, "code", "left_anti").select("side", "code", "n_flights")


def distance_consistency(clean: DataFrame, airports: DataFrame) -> DataFrame:
    """Per route (codes as written, both airports located): flights, mean
    reported km, great-circle km, their ratio and the flights whose payout
    band from the reported distance differs from the great-circle band."""
    from ..functions.rules import compensation_band

    located = route_distances(
        clean.select("origin", "destination", "distance_km", "eu261_compensation"),
        airports, "origin", "destination", out_col="great_circle_km",
    ).filter(F.col("great_circle_km").isNotNull())
    gc_band = compensation_band("great_circle_km", fail_on_negative=False)
    return (
        located.groupBy("origin", "destination")
        .agg(
            F.count(F.lit(1)).alias("n_flights"),
            F.avg("distance_km").alias("reported_km"),
            F.max("great_circle_km").alias("great_circle_km"),
            F.count_if(gc_band != F.col("eu261_compensation")).alias("n_band_mismatch"),
        )
        .withColumn("ratio", F.try_divide(F.col("reported_km"), F.col("great_circle_km")))
        .select("origin", "destination", "n_flights", "reported_km", "great_circle_km", "ratio", "n_band_mismatch")
    )
