"""Bootstrap confidence intervals for average precision.

A resample gives every flight a Poisson(1) weight, the same for all models, so the gap
between two models is measured on the same flights. Weights are hashed from the flight and
the resample, never stored, and equal on every run.

Scores are cut into cells of neighbouring scores. One pass sums the weights of each cell,
running sums over cells say how many flights stand above it, and a second pass finishes the
average precision inside. Scores at the edge of a cell may continue in the next one and are
settled from the sums, so a score shared by very many flights is still spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one cell, about; a task holds one cell at a time.
CELL_ROWS = 50_000
_BLOCK = 16
#: Poisson(1) weight for each 16-bit random number.
_WEIGHTS = np.searchsorted(
    np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 12)])), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.int64)


def resample_weights(row_ids: np.ndarray, seed: int, block: int) -> np.ndarray:
    """Weight of each row in the 16 resamples of a block."""
    lanes = np.arange(_BLOCK // 4, dtype=np.uint64) + np.uint64(block * _BLOCK // 4 + (seed << 32))
    h = row_ids.astype(np.int64).view(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + lanes * np.uint64(0xD1342543DE82EF95)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    h ^= h >> np.uint64(31)
    return _WEIGHTS[np.ascontiguousarray(h).view(np.uint16).reshape(len(row_ids), _BLOCK)]


def _weight_blocks(row_ids: np.ndarray, seed: int, resamples: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of some resamples and the weights in them; number 0 is the data as it stands."""
    yield np.zeros(1, np.int64), np.ones((len(row_ids), 1), np.int64)
    for block in range(-(-resamples // _BLOCK)):
        numbers = np.arange(block * _BLOCK, min((block + 1) * _BLOCK, resamples)) + 1
        yield numbers, resample_weights(row_ids, seed, block)[:, : len(numbers)]


def _named(found: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """``found`` with the model that ``rows`` belong to."""
    return found.assign(model=np.full(len(found), rows["model"].iloc[0], object))


def _sum_cells(seed: int, resamples: int):
    """Weights with and without the label in each cell's first score (part 0), last score (2) and between (1)."""

    def sums(rows: pd.DataFrame) -> pd.DataFrame:
        score, label = rows["score"].to_numpy(), rows["label"].to_numpy() == 1
        parts = np.where(score == score.max(), 0, np.where(score == score.min(), 2, 1))
        found = []
        for numbers, weights in _weight_blocks(rows["row_id"].to_numpy(), seed, resamples):
            for part in np.unique(parts):
                inside = parts == part
                found.append(pd.DataFrame({
                    "part": part, "score": (score.max(), None, score.min())[part], "resample": numbers,
                    "pos": weights[inside & label].sum(axis=0), "neg": weights[inside & ~label].sum(axis=0)}))
        out = pd.concat([f.astype({"score": "float64"}) for f in found])
        return _named(out.assign(cell=rows["cell"].iloc[0]), rows)[["model", "cell", "part", "score", "resample", "pos", "neg"]]

    return sums


def _finish_cells(seed: int, resamples: int):
    """Sum of positives times precision over the scores between a cell's first and last one."""

    def finish(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        score = rows["score"].to_numpy()
        rows = rows[(score < score.max()) & (score > score.min())].sort_values("score", ascending=False)
        if rows.empty or above.empty:
            return pd.DataFrame({"model": [], "resample": [], "area": []}, dtype=object)
        above = above.sort_values("resample")
        tp0, all0 = above["tp"].to_numpy(), (above["tp"] + above["fp"]).to_numpy()
        score, label = rows["score"].to_numpy(), rows["label"].to_numpy() == 1
        last = np.flatnonzero(np.append(score[1:] != score[:-1], True))  # last row of each score
        found = []
        for numbers, weights in _weight_blocks(rows["row_id"].to_numpy(), seed, resamples):
            tp = np.cumsum(weights * label[:, None], axis=0)[last]
            seen = np.cumsum(weights, axis=0)[last] + all0[numbers]
            gained = np.diff(tp, axis=0, prepend=0)
            found.append(pd.DataFrame({
                "resample": numbers, "area": (gained * (tp + tp0[numbers]) / np.maximum(seen, 1)).sum(axis=0)}))
        return _named(pd.concat(found), rows)[["model", "resample", "area"]]

    return finish


def into_cells(scored: DataFrame, rows: int) -> DataFrame:
    """Add ``cell``, which numbers ranges of falling scores; ``rows`` is the size of the table, about.

    Store the result before use: cells follow a sample of the rows.
    """
    cells = scored.select("model", "row_id", "score", "label").repartitionByRange(
        rows // CELL_ROWS + 1, "model", F.desc("score"), "row_id")
    return cells.withColumn("cell", F.spark_partition_id())


def resampled_precision(cells: DataFrame, resamples: int, seed: int) -> DataFrame:
    """``model, resample, n, auc_pr``; resample 0 is the data itself. Null without a positive."""
    sums = cells.groupBy("model", "cell").applyInPandas(
        _sum_cells(seed, resamples), "model string, cell int, part int, score double, resample int, pos long, neg long")
    # A score at the edge of several cells is one step of the curve, at the place where it begins.
    inside = F.when(F.col("part") == 1, F.col("cell"))
    steps = sums.groupBy("model", "resample", "score", inside.alias("inside")).agg(
        F.min(F.struct("cell", "part")).alias("place"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    so_far = Window.partitionBy("model", "resample").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    steps = steps.withColumns({"tp": F.sum("pos").over(so_far), "fp": F.sum("neg").over(so_far)})
    above = steps.where("inside is not null").select(
        "model", F.col("inside").alias("cell"), "resample", (F.col("tp") - F.col("pos")).alias("tp"), (F.col("fp") - F.col("neg")).alias("fp"))
    between = cells.groupBy("model", "cell").cogroup(above.groupBy("model", "cell")).applyInPandas(
        _finish_cells(seed, resamples), "model string, resample int, area double")
    edge = F.when(F.col("inside").isNull() & (F.col("pos") > 0), F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp")))
    zero = F.lit(0).cast("long")
    areas = steps.select("model", "resample", "pos", "neg", F.coalesce(edge, F.lit(0.0)).alias("area")).unionByName(
        between.select("model", "resample", zero.alias("pos"), zero.alias("neg"), "area"))
    # Decimals add up to the same sum in any order.
    area = F.sum(F.col("area").cast("decimal(38,12)")).cast("double")
    return areas.groupBy("model", "resample").agg(
        F.sum(F.col("pos") + F.col("neg")).alias("n"), F.when(F.sum("pos") > 0, area / F.sum("pos")).alias("auc_pr"))


def metric_confidence(resampled: DataFrame) -> DataFrame:
    """95% intervals of each model's average precision and of its gap to the best model.

    The best model is the one with the highest average precision on the data itself, the first
    by name among equals. Resamples without a positive don't count.
    """
    whole = resampled.where("resample = 0")
    best = whole.where("auc_pr is not null").orderBy(F.desc("auc_pr"), "model").limit(1).select(F.col("model").alias("best"))
    leader = resampled.join(F.broadcast(best), F.col("model") == F.col("best")).select("resample", F.col("auc_pr").alias("top"))
    gaps = resampled.join(leader, "resample", "left").withColumn("gap", F.col("top") - F.col("auc_pr"))

    def at(column: str, share: float) -> Column:
        return F.percentile(F.when(F.col("resample") > 0, F.col(column)), F.lit(share))

    def itself(column: str) -> Column:
        return F.max(F.when(F.col("resample") == 0, F.col(column)))

    return gaps.groupBy("model").agg(itself("n").alias("n_flights"), *(
        column.alias(name) for metric in ("auc_pr", "gap") for name, column in (
            (metric, itself(metric)), (f"{metric}_low", at(metric, 0.025)), (f"{metric}_high", at(metric, 0.975)))))
