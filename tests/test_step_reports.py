"""Reports that the cleaning steps store beside their rows, on made-up records."""

from __future__ import annotations

import pytest

from flightrisk.plans import airports, cleaning
from flightrisk.sources.store import TableStore

NAN = float("nan")
#: row_id, FL_DATE, AIRLINE_CODE, ORIGIN, DEST, ARR_DELAY, aircraft_type
RECORDS = [
    (1, "2022-01-05", "WN", "AAA", "BBB", 200.0, "A320"),
    (2, "20220105", "WN", "AAA", "BBB", 180.0, None),
    (3, "junk", "NK", "AAA", "CCC", 179.0, ""),
    (4, None, "wn", None, "BBB", None, None),
    (5, "2022-02-30", "DL", "AAA", None, NAN, "B738"),
]


@pytest.fixture
def folder(spark, tmp_path) -> str:
    spark.createDataFrame(
        RECORDS, "row_id bigint, FL_DATE string, AIRLINE_CODE string, ORIGIN string, DEST string, ARR_DELAY double, aircraft_type string"
    ).write.parquet(f"{tmp_path}/flights.parquet")
    spark.createDataFrame(
        [(1, "AAA", 10.0, 20.0), (2, "BBB", 11.0, 21.0), (3, "CCC", None, 5.0)],
        "airport_id int, iata string, latitude double, longitude double",
    ).selectExpr(
        "airport_id", "'x' name", "'x' city", "'x' country", "iata", "'x' icao", "latitude", "longitude", "1 altitude",
        "0D timezone", "'U' dst", "'x' tz_database", "'airport' type", "'x' source",
    ).write.parquet(f"{tmp_path}/airports.parquet")
    return str(tmp_path)


def stored(spark, name: str) -> list[dict]:
    return [r.asDict() for r in TableStore(spark).read(f"reports/{name}").collect()]


def test_carrier_filter_reports_rows_per_carrier_and_share_kept(spark, folder):
    assert cleaning.filter_carriers(spark, folder).count() == 3
    rows = {r["airline_code"]: r for r in stored(spark, "filter_carriers")}
    assert {c: r["n_flights"] for c, r in rows.items()} == {"WN": 2, "NK": 1, "F9": 0, "G4": 0}
    assert rows["WN"]["retained_pct"] == pytest.approx(60.0)


def test_carrier_filter_fails_when_no_row_remains(spark, tmp_path):
    spark.createDataFrame([("DL",)], "AIRLINE_CODE string").write.parquet(f"{tmp_path}/flights.parquet")
    with pytest.raises(ValueError, match="no rows remain"):
        cleaning.filter_carriers(spark, str(tmp_path))


def test_date_step_reports_unreadable_dates(spark, folder):
    assert cleaning.parse_flight_date_job(spark, folder).count() == 5
    assert stored(spark, "parse_flight_date") == [{"n_rows": 5, "n_unreadable": 3}]


def test_label_step_reports_count_and_rate(spark, folder):
    assert cleaning.label_eligible(spark, folder).count() == 5
    (row,) = stored(spark, "label_eligible")
    assert (row["n_labelled"], row["n_eligible"]) == (3, 2) and row["rate_pct"] == pytest.approx(200 / 3)


def test_missing_value_step_reports_removed_rows_and_nulls(spark, folder):
    assert cleaning.drop_missing(spark, folder).count() == 3
    assert stored(spark, "drop_missing") == [
        {"n_rows": 5, "n_removed": 2, "null_ARR_DELAY": 2, "null_AIRLINE_CODE": 0, "null_ORIGIN": 1, "null_DEST": 1}]


def test_aircraft_step_reports_filled_values(spark, folder):
    assert cleaning.fill_aircraft_type(spark, folder).count() == 5
    assert stored(spark, "fill_aircraft_type") == [{"n_rows": 5, "n_filled": 2}]


def test_distance_job_reports_codes_without_coordinates(spark, folder):
    assert airports.route_distances(spark, folder).count() == 5
    assert stored(spark, "route_distances") == [{"side": "destination", "code": "CCC", "n_flights": 1}]
