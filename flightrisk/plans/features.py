"""Jobs that build the model table: splits, train-only rates, imputation,
scaling, one-hot categories, class weights and the assembled feature vector."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_MODELS, DEFAULT_SPLIT
from ..operators import features as X
from ..operators.models import class_weights as class_weights_op
from ..operators.preprocess import fit_preprocessor, numeric_stats, scale_expr, impute_expr
from ..sources.store import TableStore
from .common import clean, flights


def model_frame(clean_df: DataFrame, as_of_year: int = 2024, store: TableStore | None = None) -> DataFrame:
    """Clean flights + route, aircraft age, split and train-only delay rates."""
    df = clean_df.withColumn("route", X.route_key("origin", "destination"))
    df = X.add_aircraft_age(df, as_of_year)
    df = X.assign_split(df)
    materialize = (lambda t: store.write_and_read(t, "train_rates")) if store is not None else None
    return X.historical_rates(df, materialize=materialize)


def build_features(spark: SparkSession, raw: DataFrame, store: TableStore | None = None) -> DataFrame:
    """Clean, derive, split, encode and project; write the clean table, the
    feature table partitioned by split, and the split statistics report.
    Returns the stored feature table."""
    from .cleaning import build_clean_table

    store = store or TableStore(spark)
    stored_clean = build_clean_table(spark, raw, store)
    feats = X.select_features(model_frame(stored_clean, store=store))
    path = store.write(feats, "features", partition_by=["split"])
    table = spark.read.parquet(path)
    store.write(X.split_statistics(table), "reports/split_statistics", fmt="csv", single_file=True)
    return table


def build_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_features(spark, flights(spark, base_dir))


def _with_year_split(spark: SparkSession, base_dir: str) -> DataFrame:
    from ..operators.cleaning import clean_years

    return X.assign_split(clean(spark, base_dir), years=clean_years(flights(spark, base_dir)))


def split_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year split per clean flight, written with each row's tag."""
    out = _with_year_split(spark, base_dir).select("row_id", "year", "split")
    return TableStore(spark).write_and_read(out, "splits")


def split_stratified(spark: SparkSession, base_dir: str) -> DataFrame:
    out = X.split_stratified(clean(spark, base_dir), cfg=DEFAULT_SPLIT)
    return out.select("row_id", "is_eu261_eligible", "split")


def historical_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    store = TableStore(spark)
    df = X.historical_rates(
        _with_year_split(spark, base_dir).withColumn("route", X.route_key()),
        materialize=lambda t: store.write_and_read(t, "train_rates"),
    )
    return df.select("row_id", "split", *X.RATE_KEYS)


def split_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split statistics, written as a report."""
    out = X.split_statistics(_with_year_split(spark, base_dir))
    path = TableStore(spark).write(out, "reports/split_statistics", fmt="csv", single_file=True)
    return spark.read.option("header", True).schema(out.schema).csv(path)


def _numeric_base(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.add_aircraft_age(_with_year_split(spark, base_dir))


def impute_median(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _numeric_base(spark, base_dir)
    stats = numeric_stats(df.filter(F.col("split") == "train"), ["distance_km", "aircraft_age"])
    return df.select("row_id", *[impute_expr(c, st).alias(c) for c, st in stats.items()])


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _numeric_base(spark, base_dir)
    stats = numeric_stats(df.filter(F.col("split") == "train"), ["distance_km", "aircraft_age"])
    names = {"distance_km": "distance_z", "aircraft_age": "age_z"}
    return df.select("row_id", *[scale_expr(c, st).alias(names[c]) for c, st in stats.items()])


def one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """(row_id, feature, category) for every flight whose value of a
    categorical feature is one of that feature's train categories (NULL
    included)."""
    from ..operators.joins import checked_broadcast

    df = _with_year_split(spark, base_dir)
    long = df.select(
        "row_id",
        "split",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("category"))
                    for c in DEFAULT_MODELS.categorical_features
                ]
            )
        ),
    )
    known = long.filter(F.col("split") == "train").select(F.col("feature").alias("of"), F.col("category").alias("known")).distinct()
    seen = (F.col("feature") == F.col("of")) & F.col("category").eqNullSafe(F.col("known"))
    return long.join(checked_broadcast(known), seen, "left_semi").select("row_id", "feature", "category")


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return class_weights_op(_with_year_split(spark, base_dir).filter(F.col("split") == "train"))


def fit_feature_preprocessor(features: DataFrame):
    train = features.filter(F.col("split") == "train")
    return fit_preprocessor(
        train, list(DEFAULT_MODELS.numeric_features), list(DEFAULT_MODELS.categorical_features)
    )


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature vector per flight from a preprocessor fitted on train rows."""
    feats = build_feature_table(spark, base_dir)
    prep = fit_feature_preprocessor(feats)
    return prep.transform(feats).select(
        "row_id", "split", "is_eu261_eligible", vector_to_array("features").alias("features")
    )
