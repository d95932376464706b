"""Business rules on small hand-built rows, with exact expected values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from flightrisk.functions.dates import calendar_columns, parse_flight_date
from flightrisk.functions.geo import haversine_km
from flightrisk.functions.rules import compensation_band, departure_hour, eligible, hour_bin
from flightrisk.operators import cleaning, features, value


def col_values(df, c):
    """Values of one column, by name or by position."""
    rows = df.collect() if isinstance(c, int) else df.select(c).collect()
    return [r[c] if isinstance(c, int) else r[0] for r in rows]


def test_compensation_bands(spark):
    cases = [(0.0, 250), (800.0, 250), (1499.0, 250), (1500.0, 400), (2000.0, 400), (3499.0, 400),
             (3500.0, 600), (5000.0, 600), (10000.0, 600), (None, None)]
    df = spark.createDataFrame(cases, "km double, want int")
    got = df.select(compensation_band("km").alias("g"), "want").collect()
    assert [r.g for r in got] == [r.want for r in got]


def test_negative_distance_fails(spark):
    df = spark.createDataFrame([(-1.0,)], "km double")
    with pytest.raises(Exception):
        df.select(compensation_band("km")).collect()


def test_eligibility(spark):
    df = spark.createDataFrame(
        [(180.0, 1), (181.0, 1), (600.0, 1), (179.0, 0), (0.0, 0), (-30.0, 0), (float("nan"), None), (None, None)],
        "d double, want int",
    )
    got = df.select(eligible("d").alias("g"), "want").collect()
    assert [r.g for r in got] == [r.want for r in got]


def test_expected_value_table(spark):
    rows = [
        (1, 0.10, 1200.0, 30.0, 25.0, 8.87, 8.0, 0.30, 250, 17.50, 125.96, -108.46, False),
        (2, 0.90, 1200.0, 10.0, 10.0, 5.0, 3.0, 0.10, 250, 202.50, 35.00, 167.50, True),
        (3, 0.01, 1200.0, 80.0, 25.0, 8.87, 8.0, 0.30, 250, 1.75, 175.96, -174.21, False),
        (4, 0.10, 800.0, 30.0, 25.0, 8.87, 8.0, 0.30, 250, 17.50, 125.96, -108.46, False),
        (5, 0.10, 2000.0, 30.0, 25.0, 8.87, 8.0, 0.30, 400, 28.00, 125.96, -97.96, False),
        (6, 0.10, 5000.0, 30.0, 25.0, 8.87, 8.0, 0.30, 600, 42.00, 125.96, -83.96, False),
    ]
    schema = ("scenario_id bigint, p_delay double, distance_km double, ticket_price_eur double, "
              "transport_cost_eur double, hourly_wage_eur double, hours_invested double, p_claim_denied double, "
              "payout int, income double, cost double, ev double, profitable boolean")
    df = spark.createDataFrame(rows, schema)
    valid, quarantine = value.valid_scenarios(df)
    got = {r.scenario_id: r for r in value.expected_value(valid).collect()}
    for r in rows:
        g = got[r[0]]
        assert (g.payout_eur, g.expected_income, g.total_cost, g.ev, g.profitable) == (r[8], r[9], r[10], r[11], r[12])
    assert quarantine.count() == 0


def test_invalid_probability_is_quarantined(spark):
    df = spark.createDataFrame(
        [(1, 1.5, 1200.0), (2, -0.1, 1200.0), (3, float("nan"), 1200.0), (4, 0.2, -5.0), (5, 0.2, 1200.0)],
        "scenario_id bigint, p_delay double, distance_km double",
    )
    for c in ("ticket_price_eur", "transport_cost_eur", "hourly_wage_eur", "hours_invested", "p_claim_denied"):
        df = df.withColumn(c, F.lit(None).cast("double"))
    valid, quarantine = value.valid_scenarios(df)
    assert col_values(valid, "scenario_id") == [5]
    assert sorted(col_values(quarantine, "scenario_id")) == [1, 2, 3, 4]


def _scenarios(spark, rows):
    df = spark.createDataFrame(rows, "scenario_id bigint, p_delay double, distance_km double, ticket_price_eur double")
    for c in ("transport_cost_eur", "hourly_wage_eur", "hours_invested", "p_claim_denied"):
        df = df.withColumn(c, F.lit(None).cast("double"))
    return df


def test_breakeven_values(spark):
    df = _scenarios(spark, [(1, 0.1, 1200.0, 30.0), (2, 0.1, 1200.0, 10.0), (3, 0.1, 1200.0, 80.0),
                            (4, 0.1, 800.0, 30.0), (5, 0.1, 5000.0, 30.0)])
    got = {r.scenario_id: r.breakeven for r in value.breakeven(value.valid_scenarios(df, False)[0]).collect()}
    assert got == {1: 0.7198, 2: 0.6055, 3: 1.0055, 4: 0.7198, 5: 0.2999}


def test_breakeven_infinite_when_claims_always_denied(spark):
    df = _scenarios(spark, [(1, 0.1, 1200.0, 30.0)]).withColumn("p_claim_denied", F.lit(1.0))
    assert math.isinf(value.breakeven(value.valid_scenarios(df, False)[0]).first().breakeven)


def test_sensitivity_golden(spark):
    df = _scenarios(spark, [(1, 0.10, 1200.0, 35.0)])
    out = value.ev_sensitivity(value.valid_scenarios(df)[0]).orderBy("parameter", "point").collect()
    by = {}
    for r in out:
        by.setdefault(r.parameter, []).append(r.ev)
    assert by["ticket_price_eur"] == [round(-88.46 - 10 * i, 2) for i in range(10)]
    assert by["p_delay"] == [-129.21, -124.33, -119.46, -114.58, -109.71, -104.83, -99.96, -95.08, -90.21,
                             -85.33, -80.46, -75.58, -70.71, -65.83, -60.96]
    assert by["p_claim_denied"] == [-108.46, -110.13, -111.79, -113.46, -115.13, -116.79, -118.46, -120.13,
                                    -121.79, -123.46]


def test_date_parsing(spark):
    df = spark.createDataFrame(
        [("2019-01-09",), ("20190109",), ("2019-01-09 00:00:00",), ("2019-02-30",), ("bad",), (" 2019-01-09",),
         ("",), (None,)], "s string")
    got = [str(v) if v else None for v in col_values(df.select(parse_flight_date("s")), 0)]
    assert got == ["2019-01-09"] * 3 + [None] * 5


def test_hour_and_bins(spark):
    df = spark.createDataFrame([(0,), (559,), (600,), (2359,), (2400,), (None,)], "t bigint")
    h = departure_hour("t")
    got = df.select(h.alias("h"), hour_bin(h).alias("b")).collect()
    assert [r.h for r in got] == [0, 5, 6, 23, 24, None]
    assert [r.b for r in got] == ["madrugada", "madrugada", "manana", "noche", None, None]


def test_holiday_flags(spark):
    df = spark.createDataFrame([("2019-12-19",), ("2019-12-20",), ("2019-04-10",), ("2019-04-11",), (None,)], "s string")
    cal = calendar_columns(F.to_date("s"))
    got = col_values(df.select(cal["is_holiday_period"]), 0)
    assert got == [0, 1, 1, 0, 0]


def test_weekday_is_monday_zero(spark):
    df = spark.createDataFrame([("2024-01-01",), ("2024-01-07",)], "s string")
    cal = calendar_columns(F.to_date("s"))
    got = df.select(cal["day_of_week"].alias("d"), cal["is_weekend"].alias("w")).collect()
    assert [(r.d, r.w) for r in got] == [(0, 0), (6, 1)]


def test_haversine(spark):
    df = spark.createDataFrame([(51.4775, -0.4614, 48.3538, 11.7861), (0.0, 0.0, 0.0, 180.0), (None, 0.0, 0.0, 1.0)],
                               "a double, b double, c double, d double")
    got = col_values(df.select(haversine_km("a", "b", "c", "d")), 0)
    assert round(got[0], 2) == 941.77 and round(got[1], 2) == 20015.09 and got[2] is None


def test_outlier_bounds_keep_nulls(spark):
    df = spark.createDataFrame([(-361.0,), (-360.0,), (1440.0,), (1441.0,), (None,), (float("nan"),)], "d double")
    kept = col_values(cleaning.drop_outliers(df, "d"), 0)
    assert kept[:2] == [-360.0, 1440.0] and kept[2] is None and math.isnan(kept[3]) and len(kept) == 4


def test_cancelled_first_copy_does_not_hide_valid_copy(spark):
    # Two made-up deliveries of one flight: the first is cancelled, the second is valid.
    rows = [(1, "2019-01-09", "WN", 10, "AAA", "BBB", 900, None, 1.0, 1000.0),
            (2, "20190109", "WN", 10, "AAA", "BBB", 900, 200.0, 0.0, 1000.0)]
    raw = spark.createDataFrame(
        rows, "row_id bigint, FL_DATE string, AIRLINE_CODE string, FL_NUMBER bigint, ORIGIN string, DEST string, "
              "CRS_DEP_TIME bigint, ARR_DELAY double, CANCELLED double, DISTANCE double")
    out = cleaning.clean_flights(raw).collect()
    assert [(r.row_id, r.is_eu261_eligible, r.eu261_compensation) for r in out] == [(2, 1, 400)]


def test_dedup_keeps_lowest_row_id_with_null_keys_equal(spark):
    rows = [(5, None, "X"), (3, None, "X"), (4, "A", "X"), (4, "A", "X")]
    df = spark.createDataFrame(rows, "row_id bigint, origin string, destination string")
    out = sorted(col_values(cleaning.dedup_flights(df, ["origin", "destination"]), 0))
    assert out == [3, 4]
    again = sorted(col_values(cleaning.dedup_flights(cleaning.dedup_flights(df, ["origin", "destination"]),
                                                     ["origin", "destination"]), 0))
    assert again == out


def test_year_split_shapes():
    for n, want in [(2, (1, 0, 1)), (3, (2, 0, 1)), (4, (2, 1, 1)), (5, (3, 1, 1)), (7, (4, 1, 2))]:
        m = features.year_split_map(list(range(2000, 2000 + n)))
        got = tuple(sum(1 for v in m.values() if v == s) for s in ("train", "val", "test"))
        assert got == want, (n, got)


def test_historical_rate_cutoff(spark):
    rows = [("A", 1 if i < 3 else 0, "train") for i in range(29)] + [("B", 1 if i < 6 else 0, "train") for i in range(30)]
    rows += [("A", 0, "test"), ("B", 0, "test"), ("C", 0, "test"), (None, 0, "test")]
    df = spark.createDataFrame(rows, "airline_code string, is_eu261_eligible int, split string")
    out = features.historical_rates(df, keys={"airline_delay_rate": "airline_code"})
    got = {(r.airline_code, r.split): r.airline_delay_rate for r in out.filter("split = 'test'").collect()}
    glob = 9 / 59
    assert got[("A", "test")] == pytest.approx(glob)
    assert got[("B", "test")] == pytest.approx(0.2)
    assert got[("C", "test")] == pytest.approx(glob) and got[(None, "test")] == pytest.approx(glob)


def test_null_distance_prices_default_band(spark):
    df = spark.createDataFrame([("m", 1, 0.5, None)], "model string, row_id bigint, score double, DISTANCE double")
    r = value.flight_values(df).first()
    assert (r.eu261_compensation, r.ticket_price_eur) == (250, 35.0)


def test_top_routes_needs_ten_flights_and_breaks_ties_by_route(spark):
    # Made-up scored flights: route AAA-BBB has 9 flights, CCC-DDD and EEE-FFF have 10 each with equal scores.
    rows = [("m", i, 0.5, "AAA", "BBB", 500.0) for i in range(9)]
    rows += [("m", 100 + i, 0.6, "EEE", "FFF", 500.0) for i in range(10)]
    rows += [("m", 200 + i, 0.6, "CCC", "DDD", 500.0) for i in range(10)]
    df = spark.createDataFrame(rows, "model string, row_id bigint, score double, ORIGIN string, DEST string, DISTANCE double")
    out = value.top_routes(value.flight_values(df)).orderBy("rank").collect()
    assert [(r.rank, r.route, r.n_flights) for r in out] == [(1, "CCC-DDD", 10), (2, "EEE-FFF", 10)]
    assert out[0].mean_ev == round(0.6 * 250 * 0.7 - (35 + 25 + 8.87 * 8), 2)
    assert out[0].compensation_eur == 250 and out[0].profitable_pct == 0.0
