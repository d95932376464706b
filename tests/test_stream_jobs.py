"""Scheduled stream jobs: only new files are read, and only touched partitions are written."""

from __future__ import annotations

import os
import tempfile

from flightrisk.plans import streams
from flightrisk.sources.store import TableStore
from flightrisk.streaming import merge

FLIGHTS = ("row_id bigint, AIRLINE_CODE string, ORIGIN string, DEST string, FL_DATE string, CRS_DEP_TIME bigint, "
           "FL_NUMBER bigint, ARR_DELAY double, CANCELLED double")


def _deliver(spark, folder: str, table: str, rows: list, schema: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def _flight(row_id: int, date: str | None, delay: float, number: int = 1) -> tuple:
    return (row_id, "WN", "AAA", "BBB", date, 900, number, delay, 0.0)


def test_late_lower_row_replaces_kept_one_and_other_months_stay(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    _deliver(spark, folder, "flights", [_flight(5, "2023-01-02", 10.0), _flight(6, "2023-02-02", 200.0),
                                        _flight(7, None, 0.0)], FLIGHTS)
    first = streams.incremental_clean_merge(spark, folder)
    assert sorted(r.row_id for r in first.collect()) == [5, 6, 7]
    store = TableStore(spark)
    table = streams._name("clean", f"{folder}/flights.parquet")
    before = merge.partition_paths(store, table)
    assert streams.incremental_clean_merge(spark, folder).count() == 3
    assert merge.partition_paths(store, table) == before  # nothing new, so nothing is written

    _deliver(spark, folder, "flights", [_flight(2, "2023-01-02", 190.0), _flight(9, "2023-01-02", 0.0)], FLIGHTS)
    rows = {r.row_id: r.delay_minutes for r in streams.incremental_clean_merge(spark, folder).collect()}
    assert rows == {2: 190.0, 6: 200.0, 7: 0.0}
    after = merge.partition_paths(store, table)
    assert {name for name in after if after[name] != before.get(name)} == {"part=2023-01"}
    rates = {str(r.month): r.rate_pct for r in streams.stream_carrier_monthly_rates(spark, folder).collect()}
    assert rates == {"2023-01-01": 100.0, "2023-02-01": 100.0, "None": 0.0}


def test_latest_scores_follow_new_files(spark):
    folder, schema = tempfile.mkdtemp(prefix="landing-"), "model string, row_id bigint, score double, scored_at timestamp"
    from datetime import datetime

    day = lambda d: datetime(2024, 1, d)
    _deliver(spark, folder, "model_scores", [("m", 1, 0.1, day(2)), ("m", 2, 0.2, day(2))], schema)
    assert streams.upsert_latest_scores(spark, folder).count() == 2
    _deliver(spark, folder, "model_scores", [("m", 1, 0.9, day(1)), ("m", 2, None, day(3)), ("n", 1, 0.5, day(1))], schema)
    got = {(r.model, r.row_id): r.score for r in streams.upsert_latest_scores(spark, folder).collect()}
    assert got == {("m", 1): 0.1, ("m", 2): None, ("n", 1): 0.5}


def test_empty_delivery_gives_an_empty_table(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    _deliver(spark, folder, "flights", [], FLIGHTS)
    assert os.path.isdir(f"{folder}/flights.parquet")
    assert streams.incremental_clean_merge(spark, folder).count() == 0


def test_forecasts_are_matched_in_any_order_of_arrival(spark):
    from datetime import datetime

    folder, day = tempfile.mkdtemp(prefix="landing-"), lambda d, year=2024: datetime(year, 1, d)
    scores = "model string, row_id bigint, score double, scored_at timestamp"
    flights = "row_id bigint, ARR_DELAY double, load_ts timestamp"
    _deliver(spark, folder, "flights", [(1, 200.0, day(9)), (2, 5.0, day(9)), (4, None, day(9))], flights)
    _deliver(spark, folder, "model_scores", [("m", 1, 0.5, day(5)), ("m", 1, 0.9, day(10)), ("m", 3, 0.25, day(1)),
                                             ("m", 2, 0.9, day(1, 2022)), ("m", 2, float("nan"), day(8)), ("m", 4, 0.1, day(1))], scores)

    def found() -> list[tuple]:
        return [tuple(r)[2:] for r in streams.stream_forecast_quality(spark, folder).collect()]

    assert found() == [(1, 1, 0.5, 1.0, 0.25)]
    assert found() == [(1, 1, 0.5, 1.0, 0.25)]  # nothing new
    # A flight lands after its score, a better forecast and copies of old rows arrive late.
    _deliver(spark, folder, "flights", [(3, 0.0, day(9)), (1, 200.0, day(9))], flights)
    _deliver(spark, folder, "model_scores", [("m", 1, 0.75, day(9)), ("m", 1, 0.5, day(5))], scores)
    assert found() == [(2, 1, 0.5, 0.5, 0.0625)]
