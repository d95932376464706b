"""The operators applied to a folder of tables.

Each job takes a session and a folder with ``documents.parquet`` (and what else it
names), works on all rows and returns one row per document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightrisk.llm import decontamination, language, licenses, lines, mixing, quality, recurrent, repeats, sharding, simhash, tokens
from flightrisk.llm.text import count_words
from flightrisk.sources.store import TableStore

TOKEN_LIMIT = 4096
SHARDS = 40


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether the certified quality rules keep it."""
    measured = TableStore(spark).write_and_read(quality.measure(_table(spark, folder, "documents")), "llm/measures")
    cutoffs = quality.choose_cutoffs(measured, _table(spark, folder, "labels"))
    return quality.apply_cutoffs(measured, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_lines", "n_capitals")


def find_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document that are the same as or similar to an earlier line of the corpus."""
    return lines.count_repeated_lines(_table(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, how many lie in passages seen earlier, and a digest of the rest."""
    return repeats.remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix takes and when, in reading order."""
    docs = _table(spark, folder, "documents")
    sizes = TableStore(spark).write_and_read(
        docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), F.xxhash64("text").alias("tie")), "llm/sizes")
    return mixing.mix(sizes, mixing.source_targets(sizes)).select(
        "doc_id", "size", "source_size", "target", "taken", "position", "repeat_position"
    ).orderBy(F.col("position").asc_nulls_last(), "doc_id")


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences recognised in each document that carries any."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def count_document_tokens(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Tokens of each document and how much of it fits the context limit.

    ``model`` is the path of a SentencePiece model, by default the 32k one in the
    folder that TOKENIZER_DIR names.
    """
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        counted = tokens.count_tokens(F.col("text"), f.read(), TOKEN_LIMIT)
    text = F.coalesce("text", F.lit(""))
    return _table(spark, folder, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), counted.alias("_t")
    ).select("doc_id", "n_bytes", "_t.n_tokens", (F.col("_t.n_tokens") > TOKEN_LIMIT).alias("over_limit"), "_t.fitting_chars")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place in it for every document; shards differ by at most one row."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = TableStore(spark).write_and_read(rows, "llm/shard_keys")
    return sharding.assign_shards(rows, SHARDS, ties=("size", "text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item found in a document, with its edits; one row per document and item."""
    return decontamination.find_benchmark(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by a model trained on two thirds of them; the rest is held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model, docs).alias("_l"))
    return found.select("doc_id", "held_out", F.col("_l.lang").alias("lang_pred"), "_l.score")


def score_with_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document by word counts and by a recurrent model, which learn from six sevenths of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return recurrent.score_documents(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
