"""The score of a boosted model after each of its rounds, in one pass over the rows."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from stackwise.session import new_output_dir

#: (feature, threshold, left child, right child, prediction, {node: categories that go left})
Tree = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, dict[int, np.ndarray]]


def read_trees(model: GBTClassificationModel, data: DataFrame) -> list[Tree]:
    """The model's trees as arrays by node number, from its saved form; leaves are their own children."""
    saved = os.path.join(new_output_dir(data.sparkSession, "boosted"), "model")
    model.write().save(saved)
    nodes: dict[int, list] = {}
    for r in data.sparkSession.read.parquet(os.path.join(saved, "data")).select("treeID", "nodeData.*").collect():
        nodes.setdefault(r["treeID"], []).append(r)
    trees = []
    for tree in range(len(nodes)):
        rows = sorted(nodes[tree], key=lambda r: r["id"])
        inner = [r["leftChild"] >= 0 for r in rows]
        splits = [(r["split"]["leftCategoriesOrThreshold"], r["split"]["numCategories"] >= 0) for r in rows]
        trees.append((
            np.array([r["split"]["featureIndex"] if i else 0 for r, i in zip(rows, inner)]),
            np.array([s[0] if i and not by_category else np.inf for (s, by_category), i in zip(splits, inner)]),
            np.array([r["leftChild"] if i else r["id"] for r, i in zip(rows, inner)]),
            np.array([r["rightChild"] if i else r["id"] for r, i in zip(rows, inner)]),
            np.array([r["prediction"] for r in rows]),
            {r["id"]: np.array(s) for r, (s, by_category), i in zip(rows, splits, inner) if i and by_category},
        ))
    return trees


def _predict(tree: Tree, x: np.ndarray) -> np.ndarray:
    feature, threshold, left, right, prediction, categories = tree
    at, rows = np.zeros(len(x), dtype=int), np.arange(len(x))
    while True:
        value = x[rows, feature[at]]
        goes_left = value <= threshold[at]
        for node, those in categories.items():
            here = at == node
            goes_left[here] = np.isin(value[here], those)
        below = np.where(goes_left, left[at], right[at])
        if (below == at).all():
            return prediction[at]
        at = below


def round_margins(model: GBTClassificationModel, data: DataFrame, features: str = "features") -> Column:
    """An array column for ``data``: the margin after the first round, the first two, and so on."""
    trees, weights = read_trees(model, data), np.array(model.treeWeights)

    def margins(vectors: pa.Array) -> pa.Array:
        x = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        sums = np.cumsum(np.column_stack([_predict(t, x) for t in trees]) * weights, axis=1)
        ends = np.arange(len(x) + 1, dtype=np.int32) * len(trees)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(sums.ravel()))

    margins.__annotations__ = {"vectors": pa.Array, "return": pa.Array}
    return F.arrow_udf(margins, ArrayType(DoubleType()))(vector_to_array(F.col(features)))
