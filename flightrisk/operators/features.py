"""Model-table features: route key, aircraft age, time and stratified splits,
train-only historical delay rates and the feature projection."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_MODELS, DEFAULT_SPLIT, ModelConfig, SplitConfig
from ..functions.columns import col, pct, round_half_even
from ..functions.dates import parse_iso_date
from ..functions.draws import STREAM_SPLIT, uniform
from .joins import bounded_broadcast, checked_broadcast


def route_key(origin: str | Column = "origin", dest: str | Column = "destination") -> Column:
    """Directional ``UPPER(origin)-UPPER(dest)``; NULL when either side is NULL."""
    return F.concat(F.upper(col(origin)), F.lit("-"), F.upper(col(dest)))


def aircraft_age(registration: str | Column, as_of_year: int = 2024) -> Column:
    """Age in years: ``as_of_year`` minus the year of a valid yyyy-MM-dd registration date."""
    return (F.lit(as_of_year) - F.year(parse_iso_date(registration))).cast("double")


def add_aircraft_age(df: DataFrame, as_of_year: int = 2024) -> DataFrame:
    """From the registration date if present, else an existing age column, else NULL."""
    if "aircraft_registration_date" in df.columns:
        return df.withColumn("aircraft_age", aircraft_age("aircraft_registration_date", as_of_year))
    if "aircraft_age" in df.columns:
        return df.withColumn("aircraft_age", F.col("aircraft_age").cast("double"))
    return df.withColumn("aircraft_age", F.lit(None).cast("double"))


def year_split_map(years: list[int], cfg: SplitConfig = DEFAULT_SPLIT) -> dict[int, str]:
    """Assign sorted distinct years to train, val and test by whole years.

    With n years, train is the first ``floor(n * train)``, val those up to
    ``floor(n * (train + val))`` and test the rest: 5 years give 3/1/1.
    """
    ys = sorted(set(y for y in years if y is not None))
    n = len(ys)
    n_train = int(n * cfg.train)
    n_val_end = int(n * (cfg.train + cfg.val))
    return {y: ("train" if i < n_train else "val" if i < n_val_end else "test") for i, y in enumerate(ys)}


def distinct_years(df: DataFrame, year_col: str = "year") -> list[int]:
    """The distinct non-null years (a handful of rows reach the driver)."""
    return [r[0] for r in df.select(year_col).filter(F.col(year_col).isNotNull()).distinct().collect()]


def split_by_year(df: DataFrame, years: list[int], year_col: str = "year", cfg: SplitConfig = DEFAULT_SPLIT) -> DataFrame:
    """Tag rows with their time split from a literal year map; NULL year gives NULL split."""
    mapping = year_split_map(years, cfg)
    if not mapping:
        return df.withColumn("split", F.lit(None).cast("string"))
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return df.withColumn("split", F.try_element_at(m, F.col(year_col)))


def split_stratified(
    df: DataFrame,
    label: str = "is_eu261_eligible",
    id_col: str = "row_id",
    cfg: SplitConfig = DEFAULT_SPLIT,
    rows_per_bucket: int = 200_000,
) -> DataFrame:
    """Seeded 70/15/15 split within each label class with exact counts.

    Each row gets a hashed uniform ``u`` of (seed, id). Within a class of
    size m, rows ranked by (u, id) take train for the first round(0.70 m),
    val for half the rest and test for the remainder. The rank is a two-level
    prefix sum: rows fall into order-preserving buckets of u, bucket totals
    give offsets, and the exact rank is computed only within a bucket, so no
    task holds a whole class.
    """
    u = uniform(cfg.seed, STREAM_SPLIT, F.col(id_col))
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    m_max = max(counts.values(), default=0)
    n_buckets = max(1, math.ceil(m_max / rows_per_bucket))
    tagged = df.withColumn("_u", u).withColumn(
        "_b", F.least(F.floor(F.col("_u") * n_buckets), F.lit(n_buckets - 1)).cast("int")
    )
    sizes = tagged.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    wb = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_bn").over(wb), F.lit(0)))
    n_train = {k: int(round(cfg.train * m)) for k, m in counts.items()}
    n_val = {k: (m - n_train[k]) // 2 for k, m in counts.items()}

    def lookup(d: dict) -> Column:
        pairs = [x for k, v in d.items() if k is not None for x in (F.lit(k), F.lit(v))]
        return F.try_element_at(F.create_map(*pairs), F.col(label)) if pairs else F.lit(None)

    w = Window.partitionBy(label, "_b").orderBy("_u", id_col)
    # At most (classes x buckets) rows, fixed above from the class counts.
    ranked = (
        tagged.join(bounded_broadcast(offsets.select(label, "_b", "_off")), [label, "_b"], "left")
        .withColumn("_rank", F.col("_off") + F.row_number().over(w))
        .withColumn("_nt", lookup(n_train))
        .withColumn("_nv", lookup(n_val))
    )
    split = (
        F.when(F.col(label).isNull(), F.lit(None))
        .when(F.col("_rank") <= F.col("_nt"), F.lit("train"))
        .when(F.col("_rank") <= F.col("_nt") + F.col("_nv"), F.lit("val"))
        .otherwise(F.lit("test"))
    )
    return ranked.withColumn("split", split).drop("_u", "_b", "_off", "_rank", "_nt", "_nv")


def assign_split(
    df: DataFrame,
    year_col: str = "year",
    label: str = "is_eu261_eligible",
    cfg: SplitConfig = DEFAULT_SPLIT,
    years: list[int] | None = None,
) -> DataFrame:
    """Time split by whole years when there are at least two, else the
    stratified split. ``years`` may be passed when known more cheaply."""
    years = distinct_years(df, year_col) if years is None else years
    if len(years) > 1:
        return split_by_year(df, years, year_col, cfg)
    return split_stratified(df, label, cfg=cfg)


RATE_KEYS: dict[str, str] = {
    "airline_delay_rate": "airline_code",
    "origin_delay_rate": "origin",
    "dest_delay_rate": "destination",
    "route_delay_rate": "route",
}


def historical_rates(
    df: DataFrame,
    label: str = "is_eu261_eligible",
    split_col: str = "split",
    keys: dict[str, str] = RATE_KEYS,
    min_samples: int = 30,
    train_value: str = "train",
    materialize=None,
) -> DataFrame:
    """Encode keys by their train-split eligible rate, for rows of every split.

    A value with at least ``min_samples`` train rows gets its own train rate;
    smaller, unseen and NULL values get the global train rate. Only train
    labels enter the rates. All keys and the global rate come from a single
    grouping-sets pass over train. ``materialize`` (table -> table), when
    given, stores that small rate table so the size check and the joins read
    it instead of recomputing it; each per-key table (bounded by the number
    of carriers, airports or routes) is then joined through a size-checked
    broadcast.
    """
    present = {out: k for out, k in keys.items() if k in df.columns}
    if not present:
        return df
    counts = key_counts(df.filter(F.col(split_col) == train_value), list(dict.fromkeys(present.values())), label)
    return apply_rates(df, counts if materialize is None else materialize(counts), present, min_samples)


def key_counts(rows: DataFrame, keys: list[str], label: str, by: tuple[str, ...] = ()) -> DataFrame:
    """``kind, key, n, positive`` for every value of each key, and once for all rows (null ``kind``).

    One grouping-sets pass; ``by`` adds columns, such as a year, that every count is split by.
    """
    sets = [[*by, k] for k in keys] + [list(by)]
    kind = F.coalesce(*(F.when(F.grouping(k) == 0, F.lit(k)) for k in keys))
    return rows.groupingSets(sets, *by, *keys).agg(
        kind.alias("kind"), F.count("*").alias("n"), F.sum(F.col(label).cast("double")).alias("positive")).select(
        *by, "kind", F.coalesce(*(F.col(k).cast("string") for k in keys)).alias("key"), "n", "positive")


def apply_rates(df: DataFrame, counts: DataFrame, keys: dict[str, str], min_samples: int = 30) -> DataFrame:
    """Add a rate column for each of ``keys`` from :func:`key_counts`, the global rate where a value is rare, new or null."""
    everything = counts.where("kind is null").select(F.col("positive") / F.col("n")).scalar()
    for out_col, key in keys.items():
        table = checked_broadcast(counts.where((F.col("kind") == key) & F.col("key").isNotNull() & (F.col("n") >= min_samples)).select(
            F.col("key").alias("_k"), (F.col("positive") / F.col("n")).alias(out_col)))
        df = df.join(table, df[key].cast("string") == table["_k"], "left").drop("_k")
        df = df.withColumn(out_col, F.coalesce(out_col, everything))
    return df


def select_features(
    df: DataFrame,
    cfg: ModelConfig = DEFAULT_MODELS,
    label: str = "is_eu261_eligible",
    keep: tuple[str, ...] = ("row_id", "origin", "destination", "route"),
    split_col: str = "split",
) -> DataFrame:
    """Ordered projection onto the available features, the label and the split."""
    wanted = [*keep, *cfg.categorical_features, *cfg.numeric_features, label, split_col]
    return df.select(*[c for c in dict.fromkeys(wanted) if c in df.columns])


def split_statistics(df: DataFrame, label: str = "is_eu261_eligible", split_col: str = "split") -> DataFrame:
    """Rows, positives and positive rate (4 places) per split present."""
    order = F.when(F.col(split_col) == "train", 0).when(F.col(split_col) == "val", 1).otherwise(2)
    return (
        df.filter(F.col(split_col).isNotNull())
        .groupBy(split_col)
        .agg(F.count(F.lit(1)).alias("n_samples"), F.count_if(F.col(label) == 1).alias("n_positive"))
        .select(
            F.col(split_col).alias("split"),
            "n_samples",
            "n_positive",
            round_half_even(pct(F.col("n_positive"), F.col("n_samples")), 4).alias("positive_rate_pct"),
        )
        .orderBy(order)
    )
