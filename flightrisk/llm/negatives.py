"""Hard negatives for contrastive training of embedding models.

A negative teaches most when it scores just below a positive. Every anchor is scored
against all vectors in blocks, and each block passes on only what can still matter.
The scores are then dealt by anchor and sorted by (anchor, descending score, id) in one
shuffle. A single pass over that order opens a window at each positive and emits the
negatives that fall into it, so no task ever holds the scores of an anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightrisk.sources.store import TableStore

#: Most vectors and anchors that one task scores at a time, on average.
VECTORS_PER_CELL = 8192
ANCHORS_PER_CELL = 4096
_STEP = 256
MINED = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, embedding`` of the rows that can take part.

    Rows with a null id or label, a null vector, or a null or non-finite component are left
    out. Of rows that share a vec_id, the one with the smallest label, then vector, counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    one = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    return one.select("vec_id", "row.label", "row.embedding")


def _scores(anchors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact integer inner products, as whole doubles while these hold them."""
    most = max(np.abs(anchors).max(initial=0), 1) * max(np.abs(others).max(initial=0), 1) * max(anchors.shape[1], 1)
    if most < 2**53:
        return anchors @ others.T
    as_int = np.vectorize(int, otypes=[object])
    return (as_int(anchors) @ as_int(others).T).astype(np.int64)  # fails rather than rounds beyond 64 bits


def best_columns(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` highest allowed scores of each row, ties to the first columns."""
    if not allowed.any():
        return np.zeros(0, int), np.zeros(0, int)
    masked = np.where(allowed, scores, -np.inf)
    k = min(k, masked.shape[1])
    least = np.partition(masked, masked.shape[1] - k, axis=1)[:, -k]
    row, column = np.nonzero(allowed & (masked >= least[:, None]))
    order = np.lexsort((column, -masked[row, column], row))
    row, column = row[order], column[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[keep], column[keep]


def _score_cells(anchors: DataFrame, vectors: DataFrame, cells: tuple[int, int], scale: float, pick) -> DataFrame:
    """``anchor_id, score, vec_id`` of what ``pick`` chooses in each cell of anchors and vectors.

    Every anchor meets every vector in one cell. Vectors of different lengths have no score.
    """
    blocks, slots = cells

    def place(rows: DataFrame, own: str, size: int, other: str, copies: int) -> DataFrame:
        fresh = rows.select(*(F.col(c).alias(c) for c in rows.columns))  # anchors are some of the vectors
        return fresh.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(size))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))

    def matrix(rows: pd.DataFrame) -> np.ndarray:
        return np.floor(scale * np.stack(rows["embedding"].to_numpy()).astype(np.float64))

    def score(some: pd.DataFrame, all_: pd.DataFrame) -> pd.DataFrame:
        found = []
        some_size, all_size = some["embedding"].map(len), all_["embedding"].map(len)
        for size in set(some_size) & set(all_size):
            a, v = some[some_size == size], all_[all_size == size].sort_values("vec_id")
            ids, theirs = v["vec_id"].to_numpy(), matrix(v)
            for at in range(0, len(a), _STEP):
                part = a.iloc[at:at + _STEP]
                scores = _scores(matrix(part), theirs)
                same = part["label"].to_numpy()[:, None] == v["label"].to_numpy()
                row, column = pick(part, ids, scores, same)
                found.append(pd.DataFrame({
                    "anchor_id": part["vec_id"].to_numpy()[row], "score": scores[row, column].astype(np.int64), "vec_id": ids[column]}))
        return pd.concat(found) if found else pd.DataFrame({"anchor_id": [], "score": [], "vec_id": []}, dtype="int64")

    return place(anchors, "block", blocks, "slot", slots).groupBy("block", "slot").cogroup(
        place(vectors, "slot", slots, "block", blocks).groupBy("block", "slot")).applyInPandas(
        score, "anchor_id bigint, score bigint, vec_id bigint")


def emit_windows(rows: Iterator[tuple], negatives: int, low: int, high: int) -> Iterator[tuple]:
    """Mined rows from ``((anchor, -score, is_negative, id), None)`` in key order.

    Only the open windows of one anchor are held: its positives so far.
    """
    anchor, windows = None, []
    for (of, minus, is_negative, vec), _ in rows:
        if of != anchor:
            anchor, windows = of, []
        if not is_negative:
            windows.append([vec, -minus, 0])
            continue
        for window in windows:
            positive, score, found = window
            if found < negatives and low * score <= -100 * minus <= high * score:
                window[2] += 1
                yield anchor, positive, found + 1, vec, score, -minus


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
    low: int = 50, high: int = 95, scale: float = 256.0,
) -> DataFrame:
    """The best ``negatives`` for each of the ``positives`` best partners of every anchor.

    ``vectors`` has ``vec_id, label, embedding``; see :func:`usable_vectors` for odd rows.
    Components count as floor(scale * x). Positives share the anchor's label, negatives do not
    and score from ``low`` to ``high`` percent of their positive. Ties go to smaller ids.
    An anchor without a positive, or a positive without a negative, gives no row.
    """
    spark = vectors.sparkSession
    store = TableStore(spark)
    table = store.write_and_read(usable_vectors(vectors), "llm/usable_vectors")
    anchors = table.where(is_anchor)
    cells = max(1, math.ceil(anchors.count() / ANCHORS_PER_CELL)), max(1, math.ceil(table.count() / VECTORS_PER_CELL))

    def nearest(part: pd.DataFrame, ids: np.ndarray, scores: np.ndarray, same: np.ndarray):
        return best_columns(scores, same & (part["vec_id"].to_numpy()[:, None] != ids), positives)

    def inside(part: pd.DataFrame, ids: np.ndarray, scores: np.ndarray, same: np.ndarray):
        bounds = np.full((len(part), positives), np.nan)
        for i, found in enumerate(part["positives"]):
            bounds[i, :len(found)] = found
        picked = []
        for bound in bounds.T[:, :, None]:
            fits = ~same & (low * bound <= 100 * scores) & (100 * scores <= high * bound)
            picked.append(np.stack(best_columns(scores, fits, negatives)))
        return np.unique(np.concatenate(picked, axis=1), axis=1)

    rank = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    near = store.write_and_read(
        _score_cells(anchors, table, cells, scale, nearest).withColumn("rank", rank).where(F.col("rank") <= positives).drop("rank"),
        "llm/positives")
    bounds = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("positives"))
    far = _score_cells(anchors.join(bounds, "vec_id"), table, cells, scale, inside)

    scored = near.withColumn("is_negative", F.lit(0)).unionByName(far.withColumn("is_negative", F.lit(1)))
    keyed = scored.select("anchor_id", -F.col("score"), "is_negative", "vec_id").rdd.map(lambda r: (tuple(r), None))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = keyed.repartitionAndSortWithinPartitions(tasks, lambda key: hash(key[0]))
    return spark.createDataFrame(ordered.mapPartitions(lambda rows: emit_windows(rows, negatives, low, high)), MINED)
