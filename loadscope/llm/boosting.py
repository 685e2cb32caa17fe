"""Gradient-boosted trees fitted with Spark ML and applied to arrays within tasks."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import SparkSession


class Trees(NamedTuple):
    """Fitted trees as arrays with one row per tree and one column per node; a leaf is its own child."""

    weight: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        margin = np.zeros(len(rows))
        every = np.arange(len(rows))
        for t, weight in enumerate(self.weight):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                low = rows[every, self.feature[t, node]] <= self.threshold[t, node]
                node = np.where(low, self.left[t, node], self.right[t, node])
            margin += weight * self.value[t, node]
        return 1 / (1 + np.exp(-2 * margin))


def fit_trees(spark: SparkSession, rows: np.ndarray, labels: np.ndarray, trees: int = 12, depth: int = 4) -> Trees:
    """Fit boosted trees to a bounded set of labelled rows; the same rows give the same trees."""
    frame = spark.createDataFrame(pd.DataFrame({"x": rows.astype(float).tolist(), "label": labels.astype(float)}),
                                  "x array<double>, label double")
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=7).fit(
        frame.coalesce(1).select(array_to_vector("x").alias("features"), "label"))
    size = 2 ** (depth + 1)
    out = Trees(np.array(model.treeWeights), np.zeros((trees, size), np.int64), np.zeros((trees, size)),
                np.tile(np.arange(size), (trees, 1)), np.tile(np.arange(size), (trees, 1)), np.zeros((trees, size)), depth)

    def copy(t: int, node, at: int, free: int) -> int:
        """Store ``node`` at ``at`` and what is below it from ``free`` on; the next free place."""
        out.value[t, at] = node.prediction()
        if node.subtreeDepth():
            out.feature[t, at], out.threshold[t, at] = node.split().featureIndex(), node.split().threshold()
            out.left[t, at], out.right[t, at] = free, free + 1
            after = copy(t, node.leftChild(), free, free + 2)
            return copy(t, node.rightChild(), free + 1, after)
        return free

    for t, tree in enumerate(model.trees):
        copy(t, tree._java_obj.rootNode(), 0, 1)
    return out
