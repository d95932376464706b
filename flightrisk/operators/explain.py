"""Exact additive attributions of tree ensembles (path-dependent TreeSHAP).

Spark ML keeps no attribution method for trees. The fitted trees are read
from the saved model's node table, broadcast to the executors, and each
task computes exact path-dependent Shapley values for its rows (Lundberg, Erion
and Lee, 2018, "Consistent Individualized Feature Attribution for Tree
Ensembles"). Every node is visited once per batch. A leaf's shares are worked
out once per pattern of decisions, not per row, and rows look theirs up.

Forest attributions add up to the predicted probability (the average of the
trees' class shares); boosted attributions add up to the margin.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import list_children


#: Flights explained by one task: a little less than one Arrow batch, as each batch visits every node.
ROWS_PER_TASK = 8_000


@dataclass
class Tree:
    """One fitted tree as parallel node arrays (index = node position)."""

    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    categories: list
    cover: np.ndarray
    value: np.ndarray
    weight: float = 1.0


def _stage_data_path(spark, model_path: str) -> str:
    stages = sorted(p for p, d, _ in list_children(spark, model_path.rstrip("/") + "/stages") if d)
    return stages[-1] + "/data"


def load_trees(spark, model_path: str, kind: str) -> list[Tree]:
    """Trees of a saved forest (``kind='forest'``: leaf value = positive-class
    share) or boosted model (``kind='boosted'``: leaf value = prediction,
    weighted by the tree weights)."""
    data_path = _stage_data_path(spark, model_path)
    rows = spark.read.parquet(data_path).select("treeID", "nodeData.*").collect()
    weights = {}
    if kind == "boosted":
        meta = data_path.rsplit("/", 1)[0] + "/treesMetadata"
        # Columns are (tree id, tree metadata, tree weight).
        weights = {r[0]: float(r[2]) for r in spark.read.parquet(meta).collect()}
    by_tree: dict[int, list] = {}
    for r in rows:
        by_tree.setdefault(r["treeID"], []).append(r)
    trees = []
    for tid in sorted(by_tree):
        nodes = sorted(by_tree[tid], key=lambda r: r["id"])
        pos = {r["id"]: i for i, r in enumerate(nodes)}
        n = len(nodes)
        left = np.full(n, -1)
        right = np.full(n, -1)
        feature = np.full(n, -1)
        threshold = np.zeros(n)
        categories: list = [None] * n
        cover = np.zeros(n)
        value = np.zeros(n)
        for i, r in enumerate(nodes):
            stats = r["impurityStats"] or []
            cover[i] = float(sum(stats)) if kind == "forest" else float(stats[0]) if stats else float(r["rawCount"])
            if kind == "forest":
                value[i] = stats[1] / sum(stats) if len(stats) > 1 and sum(stats) > 0 else 0.0
            else:
                value[i] = r["prediction"]
            if r["leftChild"] >= 0:
                left[i], right[i] = pos[r["leftChild"]], pos[r["rightChild"]]
                split = r["split"]
                feature[i] = split["featureIndex"]
                if split["numCategories"] >= 0:
                    categories[i] = np.array(split["leftCategoriesOrThreshold"])
                else:
                    threshold[i] = split["leftCategoriesOrThreshold"][0]
        trees.append(Tree(left, right, feature, threshold, categories, cover, value, weights.get(tid, 1.0)))
    return trees


def _shap_functions():
    """The attribution kernel as nested functions, so that tasks receive it by
    value and need only NumPy on the executors."""
    import numpy as np

    def depth_of(t):
        depth = np.zeros(len(t["left"]), int)
        for node in range(len(depth)):
            if t["left"][node] >= 0:
                depth[[t["left"][node], t["right"][node]]] = depth[node] + 1
        return int(depth.max())

    def tree_shap(t, x, phi, scale):
        """Add the attributions of one tree to ``phi``, for ``x`` with one row per feature.

        Rows that decided alike on the way to a node share a pattern there, and a leaf is
        worked out once per pattern. With ``o`` 1 or 0 for a feature that leads to the leaf or
        not, and ``z`` the share of training weight that does, the Shapley value of feature i is
        the leaf's value times (o_i - z_i) times the integral over u from 0 to 1 of the product
        of u o_j + (1 - u) z_j over the other features. Gauss points give that integral exactly.
        """
        left, right, feature, threshold = t["left"], t["right"], t["feature"], t["threshold"]
        categories, cover, value = t["categories"], t["cover"], t["value"]
        points, weights = np.polynomial.legendre.leggauss(depth_of(t) // 2 + 1)
        u, weights = (points[:, None] + 1) / 2, weights / 2

        def factor(z, o):
            return u * o + (1 - u) * z

        def leaf_shares(node, zs, ones, product):
            z = np.array(zs)[:, None]
            on, off = (((weights / factor(z.T, o).T) @ product) for o in (1.0, 0.0))
            return np.where(ones, (1 - z) * on, -z * off) * (value[node] * scale)

        def split(node, feats, zs, ones, product, pattern):
            f, cats = feature[node], categories[node]
            goes_left = np.isin(x[f], cats) if cats is not None else x[f] <= threshold[node]
            size = product.shape[1]
            pattern = pattern + size * goes_left
            turned = np.repeat([False, True], size)
            from_node = np.tile(np.arange(size), 2)
            if 2 * size > len(pattern):
                used, pattern = np.unique(pattern, return_inverse=True)
                turned, from_node = turned[used], from_node[used]
            ones, product = ones[:, from_node], product[:, from_node]
            known = feats.index(f) if f in feats else None
            if known is not None:
                before = ones[known]
                product = product / factor(zs[known], before)
            else:
                feats, before = [*feats, f], True
            shares = None
            for child, follows in ((left[node], turned), (right[node], ~turned)):
                # A branch without training weight gets a share too small to count, which keeps divisions defined.
                z = max(cover[child] / cover[node] if cover[node] > 0 else 0.0, 1e-100)
                o = before & follows
                if known is None:
                    child_zs, child_ones = [*zs, z], np.vstack([ones, o])
                else:
                    child_zs, child_ones = list(zs), ones.copy()
                    child_zs[known], child_ones[known] = zs[known] * z, o
                    z = child_zs[known]
                child_product = product * factor(z, o)
                if left[child] < 0:
                    found = leaf_shares(child, child_zs, child_ones, child_product)
                    shares = found if shares is None else shares + found
                else:
                    split(child, feats, child_zs, child_ones, child_product, pattern)
            if shares is not None:
                for own, at in zip(shares, feats):
                    phi[at] += own[pattern]

        if left[0] >= 0:
            rows = x.shape[1]
            split(0, [], [], np.zeros((0, 1), bool), np.ones((len(u), 1)), np.zeros(rows, np.int64))
        leaves = left < 0
        phi[-1] += scale * float(np.sum(value[leaves] * cover[leaves]) / cover[0])

    def ensemble(trees, x, kind):
        by_feature = np.ascontiguousarray(x.T)
        phi = np.zeros((x.shape[1] + 1, x.shape[0]))
        for t in trees:
            tree_shap(t, by_feature, phi, (1.0 / len(trees)) if kind == "forest" else t["weight"])
        return phi.T

    return ensemble


def ensemble_shap(trees: list, x: np.ndarray, kind: str) -> np.ndarray:
    """Attributions (rows x features) plus the expected value in the last
    column, for trees given as :class:`Tree` or as their ``vars`` dicts."""
    plain = [vars(t) if isinstance(t, Tree) else t for t in trees]
    return _shap_functions()(plain, x, kind)


def tree_attributions(
    model: PipelineModel, model_path: str, rows: DataFrame, kind: str, id_col: str = "row_id"
) -> DataFrame:
    """Per-row attributions of a saved tree model as (row_id, phi array,
    expected value), computed on the executors with broadcast trees."""
    spark = rows.sparkSession
    trees = [vars(t) for t in load_trees(spark, model_path, kind)]
    shared = spark.sparkContext.broadcast(trees)
    ensemble = _shap_functions()
    prep = PipelineModel(stages=model.stages[:-1])
    rows = rows.repartition(max(1, math.ceil(rows.count() / ROWS_PER_TASK)), id_col)
    vec = prep.transform(rows).select(id_col, vector_to_array("features").alias("_x"))

    def run(batches):
        import numpy as np
        import pandas as pd

        ts = shared.value
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.vstack(pdf["_x"].to_numpy())
            phi = ensemble(ts, x, kind)
            yield pd.DataFrame({id_col: pdf[id_col], "phi": list(phi[:, :-1]), "expected_value": phi[:, -1]})

    schema = f"{id_col} bigint, phi array<double>, expected_value double"
    return vec.mapInPandas(run, schema)


def top_attributions(attr: DataFrame, names: list[str], top: int = 20) -> DataFrame:
    """Mean absolute attribution per feature slot, the ``top`` largest."""
    k = len(names)
    agg = attr.agg(*[F.avg(F.abs(F.col("phi")[i])).alias(f"a{i}") for i in range(k)]).first()
    ranked = sorted(((names[i], float(agg[f"a{i}"] or 0.0)) for i in range(k)), key=lambda t: (-t[1], t[0]))
    return attr.sparkSession.createDataFrame(
        [(r + 1, n, a) for r, (n, a) in enumerate(ranked[:top])], "rank int, feature string, mean_abs_contribution double"
    )


def round_margins(encoded: DataFrame, trees: list[Tree], label: str) -> DataFrame:
    """``label`` and ``margins`` of each encoded row: the score after every boosting round."""
    shared = encoded.sparkSession.sparkContext.broadcast([vars(t) for t in trees])

    def run(batches):
        import numpy as np
        import pandas as pd

        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.vstack(pdf["x"].to_numpy())
            added = np.zeros((len(x), len(shared.value)))
            for i, t in enumerate(shared.value):
                open_nodes = [(0, np.arange(len(x)))]
                while open_nodes:
                    node, rows = open_nodes.pop()
                    if t["left"][node] < 0:
                        added[rows, i] = t["weight"] * t["value"][node]
                    elif len(rows):
                        column, kinds = x[rows, t["feature"][node]], t["categories"][node]
                        goes_left = np.isin(column, kinds) if kinds is not None else column <= t["threshold"][node]
                        open_nodes += [(t["left"][node], rows[goes_left]), (t["right"][node], rows[~goes_left])]
            yield pd.DataFrame({"label": pdf["label"], "margins": list(added.cumsum(axis=1))})

    rows = encoded.select(vector_to_array("features").alias("x"), F.col(label).cast("int").alias("label"))
    return rows.mapInPandas(run, "label int, margins array<double>")
