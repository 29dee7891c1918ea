"""Regression trees over binned features, and conversion to MLlib models for saving and scoring."""

import math
import re
import sys
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import SparkSession

from tillcast.models.bundles import Bundles

# The bin thresholds of each feature, in ascending order.
BinEdges = Sequence[np.ndarray]

_DEBUG_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
# Up to this depth, evaluating every split on all rows is faster than a per-row split lookup.
_COMPARED_LEVELS = 6

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Node:
    """A leaf, or a split routing bins up to ``last_bin`` to ``left``, others to ``left + 1``."""

    value: float = math.nan
    n_rows: int = 0
    feature: int = 0
    last_bin: int = sys.maxsize
    left: int | None = None
    gain: float = 0.0


class FlatTree:
    """An array-backed tree for vectorized prediction. Parent nodes must precede their children."""

    def __init__(self, nodes: Sequence[Node], weight: float = 1.0):
        self.values = weight * np.array([node.value for node in nodes])
        self.features = np.array([node.feature for node in nodes])
        self.last_bins = np.array([node.last_bin for node in nodes])
        self.lefts = np.array(
            [node.left or node_id for node_id, node in enumerate(nodes)]
        )
        depths = [0] * len(nodes)
        for node_id, node in enumerate(nodes):
            if node.left:
                depths[node.left] = depths[node.left + 1] = depths[node_id] + 1
        self.depth = max(depths)

    def _reached(self, bins: Bundles, node_id: int, n_levels: int) -> np.ndarray:
        """Return each row's node ``n_levels`` below ``node_id``, or a scalar if that is a leaf."""
        left = int(self.lefts[node_id])
        if left == node_id or not n_levels:
            return np.min_scalar_type(node_id).type(node_id)
        low, high = (
            self._reached(bins, child, n_levels - 1) for child in (left, left + 1)
        )
        is_high = bins.line(int(self.features[node_id])) > int(self.last_bins[node_id])
        return low ^ (low ^ high) * is_high.view(np.uint8)

    def leaves(self, bins: Bundles) -> np.ndarray:
        """Return the leaf index for each row."""
        idx = np.broadcast_to(
            self._reached(bins, 0, _COMPARED_LEVELS), bins.n_rows
        ).astype(np.intp)
        if self.depth > _COMPARED_LEVELS:
            offsets = self.features * bins.n_rows
            row_idx = np.arange(bins.n_rows)
            for _ in range(_COMPARED_LEVELS, self.depth):
                idx = self.lefts[idx] + (
                    bins.lines[offsets[idx] + row_idx] > self.last_bins[idx]
                )
        return idx

    def predict(self, bins: Bundles) -> np.ndarray:
        """Return the tree's weighted contribution to each row's prediction."""
        return self.values[self.leaves(bins)]


def flatten_trees(
    model: GBTRegressionModel | RandomForestRegressionModel, edges: BinEdges
) -> list[FlatTree]:
    """Convert an MLlib ensemble to flat trees whose outputs sum to its prediction.

    Every split threshold in the model must be one of ``edges``.
    """

    def parse_nodes(debug_string: str) -> list[Node]:
        nodes = [Node()]
        stack = nodes[:]
        for feature, threshold, value in _DEBUG_NODE_PATTERN.findall(debug_string):
            node = stack.pop()
            if value:
                node.value = float(value)
                continue
            node.feature, node.left = int(feature), len(nodes)
            node.last_bin = edges[node.feature].tolist().index(float(threshold))
            nodes += [Node(), Node()]
            stack += [nodes[-1], nodes[-2]]
        return nodes

    scale = 1 if isinstance(model, GBTRegressionModel) else 1 / model.getNumTrees
    trees = zip(model._java_obj.trees(), model.treeWeights)
    return [
        FlatTree(parse_nodes(tree.toDebugString()), scale * weight)
        for tree, weight in trees
    ]


def _to_java_array(
    spark: SparkSession, element_type: object, items: Sequence
) -> object:
    array = spark.sparkContext._gateway.new_array(element_type, len(items))
    for i, item in enumerate(items):
        array[i] = item
    return array


def build_mllib_tree(
    spark: SparkSession, nodes: Sequence[Node], edges: BinEdges
) -> object:
    """Build a JVM decision tree. Impurities are NaN, as predictions and importances ignore them."""
    # These constructors have no PySpark wrappers.
    package = spark._jvm.org.apache.spark
    double = spark._jvm.double
    ml_tree = package.ml.tree
    variance_cls = package.mllib.tree.impurity.VarianceCalculator
    leaf_cls = ml_tree.LeafNode
    inner_cls = ml_tree.InternalNode
    split_cls = ml_tree.ContinuousSplit

    def build_node(node: Node) -> object:
        sums = _to_java_array(
            spark, double, [float(node.n_rows), node.n_rows * node.value, math.nan]
        )
        impurity_stats = variance_cls(sums, node.n_rows)
        if not node.left:
            return leaf_cls(node.value, math.nan, impurity_stats)
        left = build_node(nodes[node.left])
        right = build_node(nodes[node.left + 1])
        split = split_cls(node.feature, float(edges[node.feature][node.last_bin]))
        return inner_cls(
            node.value, math.nan, node.gain, left, right, split, impurity_stats
        )

    model_cls = package.ml.regression.DecisionTreeRegressionModel
    return model_cls(f"dtr_{uuid.uuid4().hex}", build_node(nodes[0]), len(edges))


def build_mllib_gbt(
    spark: SparkSession, trees: Sequence, weights: Sequence[float]
) -> GBTRegressionModel:
    """Build a GBT model that predicts the weighted sum of trees from :func:`build_mllib_tree`."""
    regression = spark._jvm.org.apache.spark.ml.regression
    jtrees = _to_java_array(spark, regression.DecisionTreeRegressionModel, trees)
    jweights = _to_java_array(spark, spark._jvm.double, weights)
    uid = f"gbtr_{uuid.uuid4().hex}"
    n_features = trees[0].numFeatures()
    return GBTRegressionModel(
        regression.GBTRegressionModel(uid, jtrees, jweights, n_features)
    )


def build_mllib_forest(
    spark: SparkSession, trees: Sequence
) -> RandomForestRegressionModel:
    """Build a random forest model that averages trees from :func:`build_mllib_tree`."""
    regression = spark._jvm.org.apache.spark.ml.regression
    jtrees = _to_java_array(spark, regression.DecisionTreeRegressionModel, trees)
    uid = f"rfr_{uuid.uuid4().hex}"
    n_features = trees[0].numFeatures()
    forest = regression.RandomForestRegressionModel(uid, jtrees, n_features)
    # MLlib divides the summed predictions by the numTrees param, not by the actual tree count.
    param_map = forest.extractParamMap().put(forest.numTrees(), len(trees))
    return RandomForestRegressionModel._from_java(forest.copy(param_map))
