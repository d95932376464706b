"""Model preprocessing fitted on the train split only: median imputation,
population-std scaling, one-hot categories and the feature vector."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_CATEGORY = "__null__"


@dataclass(frozen=True)
class NumericStats:
    """Train median, and mean and population std of the imputed values."""

    median: float
    mean: float
    std: float


def numeric_stats(train: DataFrame, columns: list[str]) -> dict[str, NumericStats]:
    """One aggregate over train: exact median, mean, population std and counts
    per column; the moments of the imputed column follow from those.
    A column that is NULL on every train row is left out."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.median(x).alias(f"m{i}"),
            F.avg(x).alias(f"a{i}"),
            F.stddev_pop(x).alias(f"s{i}"),
            F.count(x).alias(f"k{i}"),
        ]
    aggs.append(F.count(F.lit(1)).alias("n"))
    r = train.agg(*aggs).first()
    n = r["n"]
    out = {}
    for i, c in enumerate(columns):
        k = r[f"k{i}"]
        if not k:
            continue
        m, a, s = float(r[f"m{i}"]), float(r[f"a{i}"]), float(r[f"s{i}"] or 0.0)
        mean = (k * a + (n - k) * m) / n
        var = (k * (s * s + (a - mean) ** 2) + (n - k) * (m - mean) ** 2) / n
        out[c] = NumericStats(m, mean, var**0.5)
    return out


def impute_expr(c: str, st: NumericStats):
    return F.coalesce(F.col(c).cast("double"), F.lit(st.median))


def scale_expr(c: str, st: NumericStats):
    sd = st.std if st.std > 0 else 1.0
    return (impute_expr(c, st) - F.lit(st.mean)) / F.lit(sd)


def _sql_number(v: float) -> str:
    return repr(float(v))


def numeric_transformer(stats: dict[str, NumericStats], suffix: str = "_z") -> SQLTransformer:
    """A fitted transformer that imputes and scales with the train statistics."""
    parts = []
    for c, st in stats.items():
        sd = st.std if st.std > 0 else 1.0
        parts.append(
            f"(coalesce(CAST(`{c}` AS DOUBLE), {_sql_number(st.median)}) - {_sql_number(st.mean)}) / "
            f"{_sql_number(sd)} AS `{c}{suffix}`"
        )
    return SQLTransformer(statement="SELECT *, " + ", ".join(parts) + " FROM __THIS__" if parts else "SELECT * FROM __THIS__")


def category_transformer(categorical: list[str], suffix: str = "_cat") -> SQLTransformer:
    """NULL categories become a category of their own."""
    parts = [f"coalesce(CAST(`{c}` AS STRING), '{NULL_CATEGORY}') AS `{c}{suffix}`" for c in categorical]
    return SQLTransformer(statement="SELECT *, " + ", ".join(parts) + " FROM __THIS__" if parts else "SELECT * FROM __THIS__")


def fit_preprocessor(
    train: DataFrame, numeric: list[str], categorical: list[str], output_col: str = "features"
) -> PipelineModel:
    """Fit imputation, scaling and one-hot encoding on train rows.

    Categories are sorted alphabetically; an unseen category encodes as all
    zeros (the indexer's extra slot is the one dropped). The numeric block
    comes first in the vector, then the categorical block.
    """
    numeric = [c for c in numeric if c in train.columns]
    categorical = [c for c in categorical if c in train.columns]
    stats = numeric_stats(train, numeric)
    kept = [c for c in numeric if c in stats]
    stages = [numeric_transformer(stats), category_transformer(categorical)]
    inputs = [f"{c}_z" for c in kept]
    if categorical:
        stages.append(
            StringIndexer(
                inputCols=[f"{c}_cat" for c in categorical],
                outputCols=[f"{c}_idx" for c in categorical],
                stringOrderType="alphabetAsc",
                handleInvalid="keep",
            )
        )
        stages.append(
            OneHotEncoder(
                inputCols=[f"{c}_idx" for c in categorical],
                outputCols=[f"{c}_ohe" for c in categorical],
                dropLast=True,
            )
        )
        inputs += [f"{c}_ohe" for c in categorical]
    stages.append(VectorAssembler(inputCols=inputs, outputCol=output_col, handleInvalid="keep"))
    return Pipeline(stages=stages).fit(train)


def feature_names(df: DataFrame, features_col: str = "features") -> list[str]:
    """Slot names of an assembled vector column, from its ML metadata."""
    meta = df.schema[features_col].metadata.get("ml_attr", {})
    attrs = []
    for group in meta.get("attrs", {}).values():
        attrs.extend(group)
    names = [""] * meta.get("num_attrs", len(attrs))
    for a in attrs:
        names[a["idx"]] = a.get("name", str(a["idx"]))
    return names
