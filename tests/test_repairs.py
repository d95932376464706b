"""Empty stores, failed ingests, part files and one-class curves."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from flightrisk.operators import joins, metrics, profile
from flightrisk.operators.cleaning import clean_flights
from flightrisk.plans import cleaning, models
from flightrisk.sources.flights import scan_flights
from flightrisk.sources.store import STORE_CONF, TableStore


@pytest.fixture
def new_store(spark, tmp_path):
    before = spark.conf.get(STORE_CONF)
    spark.conf.set(STORE_CONF, str(tmp_path / "store"))
    yield str(tmp_path / "store")
    spark.conf.set(STORE_CONF, before)


@pytest.mark.parametrize("job", [models.score_flights, models.save_load_models])
def test_model_jobs_start_from_an_empty_store(spark, sf_small, new_store, job):
    seen = Observation("earlier job")
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get["n"] == 3 and job(spark, sf_small).count() > 0


def test_failed_ingest_keeps_the_previous_table(spark, sf_small, new_store, tmp_path):
    store = TableStore(spark)
    rows = cleaning.ingest(spark, f"{sf_small}/flights.parquet", store).count()
    spark.read.parquet(f"{sf_small}/flights.parquet").where("AIRLINE_CODE = 'AA'").write.parquet(str(tmp_path / "none.parquet"))
    with pytest.raises(ValueError):
        cleaning.ingest(spark, str(tmp_path / "none.parquet"), store)
    assert store.read("filtered").count() == rows > 0


def test_folder_of_part_files_is_read_whole(spark, sf_small, tmp_path):
    flights = spark.read.parquet(f"{sf_small}/flights.parquet")
    flights.repartition(3).write.parquet(str(tmp_path / "delivery"))
    assert scan_flights(spark, str(tmp_path / "delivery")).count() == flights.count()


def test_curves_of_many_models_with_one_class(spark):
    """12,000 models with a single negative row each: areas are null doubles, and no model is lost."""
    scored = spark.range(12_000).select(F.concat(F.lit("m"), "id").alias("model"), F.lit(0.5).alias("score"), F.lit(0).alias("label"))
    roc = metrics.roc_curve(metrics.cumulative_counts(scored))
    assert dict(roc.dtypes)["auc_roc"] == "double"
    assert roc.agg(F.count("*"), F.count_distinct("model"), F.count("auc_roc")).first()[:] == (24_000, 12_000, 0)
    bars = profile.histogram(scored, "score", 4, group_cols=("model",))
    assert bars.count() == 12_000


def test_density_of_equal_values_is_null(spark):
    out = profile.kernel_density(spark.range(5).select(F.lit(7.0).alias("x")), "x", points=10)
    assert out.count() == 10 and out.where("density is not null or x <> 7").count() == 0


def test_carrier_filter_reaches_the_files_when_audited(spark, sf_small):
    audit: dict = {}
    cleaned = clean_flights(spark.read.parquet(f"{sf_small}/flights.parquet"), audit=audit)
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    assert "AIRLINE_CODE" in plan.split("PushedFilters:")[1].split("ReadSchema")[0]


def test_clean_table_is_written_by_more_tasks_for_more_flights(spark, sf_small, new_store, monkeypatch):
    raw = spark.read.parquet(f"{sf_small}/flights.parquet")
    monkeypatch.setattr(joins, "ROWS_PER_PARTITION", 100)
    stored = cleaning.build_clean_table(spark, raw)
    assert len(stored.inputFiles()) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(stored.collect(), key=lambda r: r["row_id"]) == sorted(clean_flights(raw).collect(), key=lambda r: r["row_id"])
