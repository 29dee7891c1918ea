"""Train random forests and gradient-boosted trees on packed rows.

The algorithm and hyperparameters follow MLlib: each tree level is one Spark job that aggregates row
counts and label sums by node, feature and bin, and each split maximises variance reduction. Only
the smaller child's histogram is built; its sibling's is derived by subtraction from the parent.
Row sampling is based on the row id, so it is independent of partitioning.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.regression import RandomForestRegressionModel

from tillcast.models.learners import BoostingSettings, ForestSettings
from tillcast.models.packed import Binned, Block, PackedRows
from tillcast.models.trees import Node, FlatTree, build_mllib_forest, build_mllib_tree
from tillcast.operators.groups import map_small_groups
from tillcast.tuning import SHUFFLE_CLEANUP_CONF, tuned

# Memory limit for one job's histograms, both per task and on the driver.
_HISTOGRAM_BYTES = 24 << 20
_TREE_BATCH_SIZE = 8
# Gains below this threshold are floating-point noise.
_MIN_GAIN = 1e-18
_RANDOM_BITS = 16

# Serialize this module with task closures so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class _TreeParams:
    """Tree training parameters. ``chances`` is the CDF of the number of times a row is sampled."""

    settings: ForestSettings | BoostingSettings
    blank: Sequence[int]
    chances: Sequence[float]
    input_share: float = 1.0
    min_gain: float = 0.0

    def random(self, *numbers: int) -> np.random.Generator:
        return np.random.default_rng(
            [self.settings.seed % 2**64, len(numbers), *numbers]
        )


def _draw_uniform(row_hashes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each row hash to a uniform integer of ``_RANDOM_BITS`` bits, seeded by ``keys``."""
    mixed = (row_hashes ^ keys[0]) * (keys[1] | 1)
    return ((mixed ^ (mixed >> 15)) * (keys[2] | 1)) >> (32 - _RANDOM_BITS)


def _build_histograms(
    rows: Binned,
    trees: dict[int, list[Node]],
    leaves: Sequence[tuple[int, int]],
    earlier: Sequence[FlatTree],
    rules: _TreeParams,
) -> np.ndarray:
    """Aggregate sampled row counts and residual sums by leaf (tree, node), feature and bin."""
    n_features = len(rows.edges)
    n_bins = max(map(len, rows.edges)) + 1

    def plan_tree(tree_id: int) -> tuple[FlatTree, list[int], np.ndarray, np.ndarray]:
        """Return the flat tree, leaf output positions, node-to-slot lookup and sampling keys."""
        positions = {
            node_id: i
            for i, (owner_id, node_id) in enumerate(leaves)
            if owner_id == tree_id
        }
        node_to_slot = np.full(len(trees[tree_id]), -1)
        node_to_slot[list(positions)] = range(len(positions))
        keys = rules.random(tree_id).integers(0, 2**32, 3, np.uint32)
        return FlatTree(trees[tree_id]), list(positions.values()), node_to_slot, keys

    plans = [plan_tree(tree_id) for tree_id in dict(leaves)]
    leaf_order = np.argsort(
        [position for _, positions, _, _ in plans for position in positions]
    )
    quantiles = (np.arange(2**_RANDOM_BITS) + 0.5) / 2**_RANDOM_BITS
    inverse_cdf = np.searchsorted(rules.chances, quantiles).astype(np.uint8)

    def aggregate_partition(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        histograms = [
            np.zeros((n_features, 2, len(positions), n_bins))
            for _, positions, _, _ in plans
        ]
        for block in blocks:
            for (flat_tree, _, node_to_slot, keys), histogram in zip(plans, histograms):
                slots = node_to_slot[flat_tree.leaves(block.bins)]
                sample_counts = inverse_cdf.take(_draw_uniform(block.tickets, keys))
                indices = np.flatnonzero((slots >= 0) & (sample_counts > 0))
                bins, weights = block.bins.take(indices), sample_counts[indices].astype(
                    float
                )
                residuals = block.labels[indices] - sum(
                    tree.predict(bins) for tree in earlier
                )
                bins.add_to(histogram, slots[indices], weights, weights * residuals)
        buffers = [
            np.concatenate(parts, axis=1)[:, leaf_order].tobytes()
            for parts in zip(*histograms)
        ]
        yield pa.record_batch({"feature": range(n_features), "sums": buffers})

    def merge_histograms(partials: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(partial.as_py()) for partial in partials["sums"])
        return pa.table({"feature": partials["feature"][:1], "sums": [total.tobytes()]})

    partials = rows.map(aggregate_partition, "feature BIGINT, sums BINARY")
    with tuned(partials.sparkSession, SHUFFLE_CLEANUP_CONF):
        merged = sorted(
            map_small_groups(
                partials, ["feature"], merge_histograms, partials.schema
            ).collect()
        )
    histograms = np.array([np.frombuffer(row.sums) for row in merged])
    return histograms.reshape(n_features, 2, len(leaves), n_bins).transpose(2, 1, 0, 3)


def _try_split_leaf(
    nodes: list[Node],
    number: int,
    histogram: np.ndarray,
    rules: _TreeParams,
    rng: np.random.Generator,
) -> bool:
    """Apply the valid split with the largest variance reduction. Return False if there is none."""
    n_left, left = histogram.cumsum(axis=2)
    n_right = n_left[:, -1:] - n_left
    right = left[:, -1:] - left
    node, n_features = nodes[number], len(n_left)
    is_valid = np.minimum(n_left, n_right) >= max(1, rules.settings.min_leaf_rows)
    is_valid[
        rng.permutation(n_features)[math.ceil(rules.input_share * n_features) :]
    ] = False
    is_valid[list(rules.blank)] = False
    left = left / np.maximum(n_left, 1)
    right = right / np.maximum(n_right, 1)
    gains = is_valid * n_left * n_right * ((left - right) / max(1, node.n_rows)) ** 2
    # Gains of equivalent splits differ only by rounding error. Break ties by taking the first.
    best = np.unravel_index(np.argmax(gains >= gains.max() * (1 - 1e-9)), gains.shape)
    if gains[best] < max(rules.min_gain, _MIN_GAIN):
        return False
    node.feature, node.last_bin = map(int, best)
    node.left, node.gain = len(nodes), float(gains[best])
    nodes.append(Node(float(left[best]), int(n_left[best])))
    nodes.append(Node(float(right[best]), int(n_right[best])))
    return True


def _grow(
    rows: Binned,
    numbers: Sequence[int],
    rules: _TreeParams,
    earlier: Sequence[FlatTree] = (),
) -> list[list[Node]]:
    """Fit a batch of trees, one per id in ``numbers``, to the ``earlier`` trees' residuals."""
    trees = {tree_id: [Node()] for tree_id in numbers}
    root_hists = _build_histograms(
        rows, trees, [(tree_id, 0) for tree_id in numbers], earlier, rules
    )
    for nodes, root_hist in zip(trees.values(), root_hists):
        n_rows, total = root_hist[:, 0].sum(axis=1).tolist()
        nodes[0] = Node(total / max(1, n_rows), int(n_rows))
    max_depth = rules.settings.max_depth
    batch_size = max(1, _HISTOGRAM_BYTES // root_hists[0].nbytes)
    # Expand depth-first so the number of pending histograms scales with tree depth, not width.
    stack = [
        (tree_id, 0, 0, hist) for tree_id, hist in zip(numbers, root_hists) if max_depth
    ]
    while stack:
        stack, parents = stack[:-batch_size], stack[-batch_size:]
        to_aggregate, siblings = [], []
        for tree_id, node_id, depth, hist in parents:
            nodes = trees[tree_id]
            if (
                _try_split_leaf(
                    nodes, node_id, hist, rules, rules.random(tree_id, node_id)
                )
                and depth + 1 < max_depth
            ):
                children = nodes[node_id].left, nodes[node_id].left + 1
                smaller, larger = sorted(
                    children, key=lambda child: nodes[child].n_rows
                )
                to_aggregate.append((tree_id, smaller))
                siblings.append((larger, depth + 1, hist))
        child_hists = (
            _build_histograms(rows, trees, to_aggregate, earlier, rules)
            if to_aggregate
            else []
        )
        for (tree_id, smaller), (larger, depth, parent_hist), hist in zip(
            to_aggregate, siblings, child_hists
        ):
            stack += [
                (tree_id, smaller, depth, hist.copy()),
                (tree_id, larger, depth, parent_hist - hist),
            ]
    return list(trees.values())


def fit_packed_forest(
    train: PackedRows, settings: ForestSettings
) -> RandomForestRegressionModel:
    """Fit a random forest, training each tree on a Poisson bootstrap sample of all rows."""
    rows = train.binned(settings.max_bins)
    spark, trees = rows.blocks.sparkSession, []
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    for start in range(0, settings.n_trees, _TREE_BATCH_SIZE):
        tree_ids = range(settings.n_trees)[start : start + _TREE_BATCH_SIZE]
        tree_batch = _grow(
            rows, tree_ids, _TreeParams(settings, train.blank, poisson_cdf)
        )
        trees += [build_mllib_tree(spark, nodes, rows.edges) for nodes in tree_batch]
    return build_mllib_forest(spark, trees)


def iter_boosted_trees(
    train: PackedRows, settings: BoostingSettings
) -> Iterator[tuple[object, float]]:
    """Yield an MLlib tree and its weight for each boosting round until the generator is closed.

    Residuals are recomputed in every job. To keep long fits from slowing down, they are cached
    periodically, and only the trees added since then are applied.
    """
    rows = original_rows = train.binned(settings.max_bins)
    bernoulli_cdf = [1 - settings.row_share]
    rules = _TreeParams(
        settings, train.blank, bernoulli_cdf, settings.input_share, settings.min_gain
    )
    trees, n_applied = [], 0
    try:
        for tree_id in count():
            if tree_id - n_applied >= max(10, 2 * math.isqrt(tree_id)):
                if rows is not original_rows:
                    rows.blocks.unpersist()
                rows, n_applied = original_rows.less(tuple(trees)), tree_id
                rows.blocks.persist()
            (nodes,) = _grow(rows, [tree_id], rules, trees[n_applied:])
            weight = float(settings.learning_rate) if tree_id else 1.0
            trees.append(FlatTree(nodes, weight))
            yield build_mllib_tree(rows.blocks.sparkSession, nodes, rows.edges), weight
    finally:
        if rows is not original_rows:
            rows.blocks.unpersist()
