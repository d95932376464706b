"""Corpus preparation from raw documents to training shards.

Each stage takes a session, the documents that the stage before it kept, and the
folder with the tables it needs besides. ``run`` writes every stage's result to
the shared table store and reads it back, so a lost executor or a failed stage
never repeats the stages before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightrisk.llm import decontamination, mixing, quality, sharding, simhash
from flightrisk.sources.store import TableStore

SHARDS = 40
#: Column with the time in training, 0 to 1, at which a row is read.
TIME = "training_time"


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs certified on the labelled ones."""
    store = TableStore(spark)
    measured = store.write_and_read(quality.measure(docs), "llm/measures")
    cutoffs = quality.choose_cutoffs(measured, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.keep_good(docs, store.write_and_read(cutoffs, "llm/cutoffs"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies."""
    return simhash.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark passage."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, each as often as its source's target asks for."""
    return mixing.in_training_order(docs, TIME)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every row with its shard, chosen by its id, and its place there, in training order."""
    sharded = TableStore(spark).write_and_read(sharding.assign_shards(docs, SHARDS, ties=(TIME, "text")), "llm/sharded")
    return sharding.order_slots(sharded, TIME, ("doc_id", "text"))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``; returns the sharded rows."""
    store, docs = TableStore(spark), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store.write_and_read(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
