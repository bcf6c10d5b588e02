"""Exact Shapley attributions of a boosted-tree ensemble, with the trees' training cover as background.

The value of a feature subset S for one row is the ensemble output when the
features in S follow the row down each tree and the others split the path in
proportion to the training cover of the children.  That output is a sum over
leaves of a product over the features on the leaf's path, so the attributions
are sums over leaves, too, and no feature subset is listed: the time grows with
the depth of the trees, not with 2 to the number of features.  With the base
value (empty subset) they add up to the model output for the row.  Rows are
scored in Arrow batches inside ``mapInPandas``; only the table of leaves
(bounded by trees x leaves) is broadcast.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import ship_package

# A task computes for so many rows at once that each of its arrays has about so many numbers.
MOST_NUMBERS = 1 << 20


def load_tree_table(spark: SparkSession, model_path: str):
    """Read a saved Spark tree-ensemble model's node and tree-weight tables into NumPy arrays."""
    data = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    cols = set(data.columns)
    cover = F.col("rawCount").cast("double") if "rawCount" in cols else F.try_element_at("impurityStats", F.lit(1))
    nodes = data.select("treeID", "id", "prediction", "leftChild", "rightChild",
                        F.col("split.featureIndex").alias("feature"),
                        F.try_element_at("split.leftCategoriesOrThreshold", F.lit(1)).alias("threshold"),
                        cover.alias("cover")).toPandas()
    meta = spark.read.parquet(f"{model_path}/treesMetadata")
    if "treeID" in meta.columns:
        weights = meta.select("treeID", "weights").toPandas()
    else:
        # Tuple-encoded layout: (tree id, tree metadata JSON, tree weight).
        weights = meta.select(F.col("_1").alias("treeID"), F.col("_3").alias("weights")).toPandas()
    trees = []
    for tid, w in sorted(zip(weights.treeID, weights.weights)):
        t = nodes[nodes.treeID == tid].sort_values("id")
        trees.append({
            "weight": float(w),
            "left": t.leftChild.to_numpy(), "right": t.rightChild.to_numpy(),
            "feature": t.feature.to_numpy(), "threshold": t.threshold.fillna(0.0).to_numpy(),
            "value": t.prediction.to_numpy(), "cover": t.cover.to_numpy(),
            "ids": t.id.to_numpy(),
        })
    return trees


class Leaves(NamedTuple):
    """Leaves whose paths test the same number of features.  A row passes all tests on a feature if its value lies
    above ``low`` and not above ``high``; ``share`` is the part of the cover that passes them."""

    value: np.ndarray  # (leaves,)
    feature: np.ndarray  # (leaves, features on the path), like the next three
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray


def leaves_of(trees) -> list[Leaves]:
    """The leaves of all trees, weighted, in one group for each number of features on their paths."""
    groups = defaultdict(list)
    for t in trees:
        index = {int(i): k for k, i in enumerate(t["ids"])}
        open_nodes = [(index[int(t["ids"][0])], {})]
        while open_nodes:
            k, tests = open_nodes.pop()
            if t["left"][k] < 0:
                groups[len(tests)].append((t["weight"] * t["value"][k], tests))
                continue
            children = [index[int(t[side][k])] for side in ("left", "right")]
            covers = [float(t["cover"][c]) for c in children]
            f, threshold = int(t["feature"][k]), float(t["threshold"][k])
            low, high, share = tests.get(f, (-np.inf, np.inf, 1.0))
            for child, cover, bounds in zip(children, covers, ((low, min(high, threshold)), (max(low, threshold), high))):
                part = cover / sum(covers) if sum(covers) > 0 else 0.5
                open_nodes.append((child, {**tests, f: (*bounds, share * part)}))
    return [Leaves(np.array([value for value, _ in group]), np.array([list(tests) for _, tests in group], dtype=int).reshape(len(group), d),
                   *np.array([list(tests.values()) for _, tests in group], dtype=float).reshape(len(group), d, 3).transpose(2, 0, 1))
            for d, group in sorted(groups.items())]


def shapley_values(leaves: list[Leaves], x: np.ndarray, n_features: int, output_scale: float = 1.0):
    """(attributions of shape rows x features, base value, outputs) for the rows of ``x``.

    A leaf pays its value times, for each feature on its path, 1 or 0 (known: does the row pass?) or the share
    (unknown).  Averaging a feature's effect over all orders of the features equals integrating it over the
    chance t, from 0 to 1, that each other feature is known.  The integrand is a polynomial in t of a degree
    below the number of features, for which a Gauss-Legendre sum is exact.  A missing value takes the right branch.
    """
    x = np.nan_to_num(x, nan=np.inf, posinf=np.inf)
    phi, base, out = np.zeros((len(x), n_features)), 0.0, np.zeros(len(x))
    for value, feature, low, high, share in leaves:
        count, d = feature.shape
        base += float((value * share.prod(axis=1)).sum())
        if d == 0:
            out += value.sum()
            continue
        nodes, weights = np.polynomial.legendre.leggauss((d + 1) // 2)
        owner = np.zeros((count * d, n_features))
        owner[np.arange(count * d), feature.ravel()] = 1.0
        step = max(1, MOST_NUMBERS // (count * d))
        for at in range(0, len(x), step):
            mine = x[at:at + step][:, feature]
            passed = ((mine > low) & (mine <= high)).astype(float)
            out[at:at + step] += passed.prod(axis=2) @ value
            effect = np.zeros_like(passed)
            for t, weight in zip((nodes + 1) / 2, weights / 2):
                factors = t * passed + (1 - t) * share
                for i in range(d):
                    effect[:, :, i] += weight * np.delete(factors, i, axis=2).prod(axis=2)
            effect *= (passed - share) * value[:, None]
            phi[at:at + step] += effect.reshape(len(mine), -1) @ owner
    return phi * output_scale, base * output_scale, out * output_scale


def attribute(df: DataFrame, trees, features: list[str], key: str, output_scale: float = 1.0) -> DataFrame:
    """Per row: key, one attribution column per feature, ``base_value`` and ``output``."""
    ship_package(df.sparkSession)
    schema = f"{key} bigint, " + ", ".join(f"`{f}` double" for f in features) + ", base_value double, output double"
    bc = df.sparkSession.sparkContext.broadcast(leaves_of(trees))

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[features].to_numpy(dtype="float64")
            phi, base, out = shapley_values(bc.value, x, len(features), output_scale)
            res = pd.DataFrame(phi, columns=features)
            res.insert(0, key, pdf[key].to_numpy())
            res["base_value"] = base
            res["output"] = out
            yield res

    return df.select(key, *[F.col(f).cast("double") for f in features]).mapInPandas(run, schema)
