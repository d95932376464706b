"""Streaming flows resume after a stop without losing or repeating rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from flightrisk.operators import cleaning
from flightrisk.streaming import flows


def _landing(spark, sf_small, parts: int) -> tuple[str, list[str]]:
    """Split the small flights table into delivery files, the last one with a
    copy of an earlier record (made-up re-delivery for the test)."""
    src = spark.read.parquet(os.path.join(sf_small, "flights.parquet"))
    root = tempfile.mkdtemp(prefix="landing-")
    pieces = src.randomSplit([1.0] * parts, seed=7)
    pieces[-1] = pieces[-1].unionByName(src.limit(5))
    paths = []
    for i, p in enumerate(pieces):
        path = os.path.join(root, "staged", f"part{i}")
        p.write.parquet(path)
        paths.append(path)
    return root, paths


def _deliver(paths: list[str], landing: str) -> None:
    os.makedirs(landing, exist_ok=True)
    for i, path in enumerate(paths):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.link(os.path.join(path, f), os.path.join(landing, f"d{os.path.basename(path)}-{f}"))


def test_ingest_resumes_without_loss(spark, sf_small):
    root, paths = _landing(spark, sf_small, 3)
    landing, target = os.path.join(root, "in"), os.path.join(root, "out")
    schema = spark.read.parquet(os.path.join(sf_small, "flights.parquet")).schema
    _deliver(paths[:1], landing)
    flows.ingest_stream(flows.read_landing(spark, landing, schema), target).awaitTermination()
    _deliver(paths[1:], landing)
    flows.ingest_stream(flows.read_landing(spark, landing, schema, max_files=1), target).awaitTermination()
    got = flows.read_sink(spark, target)
    want = spark.read.parquet(os.path.join(sf_small, "flights.parquet")).filter(
        F.col("AIRLINE_CODE").isin("WN", "NK", "F9", "G4"))
    assert got.count() == got.select("row_id").distinct().count() == want.select("row_id").distinct().count()


def test_clean_merge_equals_batch_clean(spark, sf_small):
    root, paths = _landing(spark, sf_small, 4)
    landing, target = os.path.join(root, "in"), os.path.join(root, "log")
    schema = spark.read.parquet(os.path.join(sf_small, "flights.parquet")).schema
    for k in range(1, 5):
        _deliver(paths[k - 1:k], landing)
        flows.candidate_stream(flows.read_landing(spark, landing, schema), target).awaitTermination()
    merged = flows.merged_clean(flows.read_sink(spark, target)).select("row_id")
    batch = cleaning.clean_flights(spark.read.parquet(os.path.join(sf_small, "flights.parquet"))).select("row_id")
    assert sorted(merged.collect()) == sorted(batch.collect())
    rates = flows.monthly_rates(flows.merged_clean(flows.read_sink(spark, target)))
    assert rates.agg(F.sum("n_flights")).first()[0] == batch.count()


def test_latest_scores_ignore_order_and_replays(spark, sf_small):
    src = spark.read.parquet(os.path.join(sf_small, "model_scores.parquet"))
    root = tempfile.mkdtemp(prefix="scores-")
    landing, target = os.path.join(root, "in"), os.path.join(root, "log")
    pieces = src.randomSplit([1.0, 1.0, 1.0], seed=3)
    staged = []
    for i, p in enumerate(pieces):
        path = os.path.join(root, "staged", f"p{i}")
        p.write.parquet(path)
        staged.append(path)
    schema = src.schema
    # Deliver the last piece first, then the others, then the first piece again (a replayed delivery).
    for path in [staged[2], staged[0], staged[1], staged[0]]:
        os.makedirs(landing, exist_ok=True)
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                name = f"{os.path.basename(path)}-{len(os.listdir(landing))}-{f}"
                os.link(os.path.join(path, f), os.path.join(landing, name))
        flows.score_stream(flows.read_landing(spark, landing, schema), target).awaitTermination()
    got = flows.latest_scores_view(flows.read_sink(spark, target))
    want = flows.latest_scores_view(src)
    assert sorted(got.collect()) == sorted(want.collect())


def test_folding_deliveries_equals_cleaning_everything(spark, sf_small):
    src = spark.read.parquet(os.path.join(sf_small, "flights.parquet"))
    pieces = src.randomSplit([1.0] * 4, seed=11)
    table = None
    for piece in [pieces[3], pieces[1], pieces[0], pieces[2], pieces[1]]:
        table = flows.merge_delivery(table, piece)
    batch = cleaning.clean_flights(src).select("row_id")
    assert sorted(table.select("row_id").collect()) == sorted(batch.collect())
