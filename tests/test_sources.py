"""Raw inputs in CSV form, input discovery and the airport list."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from flightrisk.operators import cleaning
from flightrisk.sources.airports import build_airport_dimension, read_airport_list
from flightrisk.sources.flights import pick_input, scan_flights
from flightrisk.sources.store import TableStore


def test_csv_delivery_matches_parquet(spark, sf_small):
    src = os.path.join(sf_small, "flights.parquet")
    parquet = spark.read.parquet(src)
    folder = tempfile.mkdtemp(prefix="raw-")
    csv_path = os.path.join(folder, "flights.csv")
    parquet.drop("load_ts").write.option("header", True).csv(csv_path)
    picked = pick_input(spark, folder)
    assert picked.endswith("flights.csv")
    from_csv = scan_flights(spark, folder)
    a = cleaning.clean_flights(from_csv).select("row_id", "delay_minutes", "distance_km").orderBy("row_id").collect()
    b = cleaning.clean_flights(parquet).select("row_id", "delay_minutes", "distance_km").orderBy("row_id").collect()
    assert a == b


def test_pick_input_prefers_largest_parquet(spark):
    folder = tempfile.mkdtemp(prefix="pick-")
    spark.range(10).write.parquet(os.path.join(folder, "small.parquet"))
    spark.range(100000).write.parquet(os.path.join(folder, "large.parquet"))
    spark.range(5).write.csv(os.path.join(folder, "other.csv"))
    assert pick_input(spark, folder).endswith("large.parquet")
    assert pick_input(spark, tempfile.mkdtemp(prefix="empty-")) is None


def test_headerless_airport_list(spark):
    # Made-up airport rows in the headerless list format, with \\N for missing values.
    lines = [
        '1,"First Field","Town","Land","AAA","KAAA",10.0,20.0,100,1,"E","Zone/A","airport","src"',
        '2,"Second Field","Town","Land","AAA","KAAB",11.0,21.0,100,1,"E","Zone/A","airport","src"',
        '3,"No Code","Town","Land",\\N,\\N,12.0,22.0,100,1,"E","Zone/A","airport","src"',
        '4,"Long Code","Town","Land","ABCD","KABC",13.0,23.0,\\N,\\N,\\N,\\N,"airport","src"',
        '5,"lower","Town",\\N,"bbb","KBBB",\\N,24.0,100,1,"E","Zone/A","airport","src"',
    ]
    path = os.path.join(tempfile.mkdtemp(prefix="ap-"), "airports.dat")
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    dim = build_airport_dimension(read_airport_list(spark, path)).orderBy("iata").collect()
    assert [(r.iata, r.name, r.country, r.latitude) for r in dim] == [
        ("AAA", "First Field", "Land", 10.0),
        ("bbb", "lower", None, None),
    ]


def test_store_versions_never_overwrite(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    p1 = store.write(spark.range(3), "t")
    p2 = store.write(spark.range(5), "t")
    assert p1 != p2 and store.latest_path("t").endswith(p2.rsplit("/", 1)[-1])
    assert store.read("t").count() == 5 and spark.read.parquet(p1).count() == 3
    assert store.read("t").agg(F.max("id")).first()[0] == 4
