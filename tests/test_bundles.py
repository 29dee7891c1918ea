"""Test that co-varying features are bundled for histogram building without changing any bin."""

import numpy as np
import pytest

from tillcast.models.bundles import bundle_features
from tillcast.models.trees import Node, FlatTree

N_STORES, N_DAYS, N_BINS = 60, 800, 16


@pytest.fixture(scope="module")
def bins():
    """Generate binned features: 20 store-level, one day-level, one constant and two row-level."""
    rng = np.random.default_rng(1)
    store_bins = rng.integers(N_BINS, size=(20, N_STORES)).repeat(N_DAYS, axis=1)
    day_bins = np.tile(rng.integers(N_BINS, size=(1, N_DAYS)), N_STORES)
    row_bins = rng.integers(N_BINS, size=(2, N_STORES * N_DAYS))
    return rng.permutation(
        np.vstack([store_bins, day_bins, 0 * day_bins, row_bins])
    ).astype(np.uint8)


def test_bundling_reduces_codes_per_row(bins):
    assert len(bundle_features(bins).codes) <= 3


@pytest.mark.parametrize("n_rows", [1, 50, N_STORES * N_DAYS])
def test_bundling_is_lossless_in_any_row_order(bins, n_rows):
    for sample in (
        bins[:, :n_rows],
        np.random.default_rng(2).permutation(bins, axis=1)[:, :n_rows],
    ):
        assert np.array_equal(bundle_features(sample).lines, sample.ravel())


@pytest.mark.parametrize(
    ("n_rows", "n_leaves"), [(0, 2), (9000, 1), (9000, 7), (40, 300)]
)
def test_bundled_histograms_match_unbundled_histograms(bins, n_rows, n_leaves):
    rng = np.random.default_rng(3)
    row_indices = rng.permutation(bins.shape[1])[:n_rows]
    leaves = rng.integers(n_leaves, size=n_rows)
    terms = rng.integers(1, 4, n_rows).astype(float), rng.normal(size=n_rows)
    actual, expected = np.zeros((2, len(bins), 2, n_leaves, N_BINS))
    bundle_features(bins).take(row_indices).add_to(actual, leaves, *terms)
    for feature_bins, histograms in zip(bins, expected):
        for histogram, term in zip(histograms, terms):
            np.add.at(histogram, (leaves, feature_bins[row_indices]), term)
    assert np.allclose(actual, expected, rtol=1e-12, atol=1e-10)


@pytest.mark.parametrize("n_splits", [0, 1, 20, 400])
def test_leaf_assignment_matches_reference_traversal(bins, n_splits):
    rng, nodes = np.random.default_rng(4), [Node()]
    for _ in range(n_splits):
        node = rng.choice([node for node in nodes if not node.left])
        node.feature, node.last_bin = int(rng.integers(len(bins))), int(
            rng.integers(4, 12)
        )
        node.left = len(nodes)
        nodes += [Node(), Node()]

    def find_leaf(row):
        index = 0
        while (node := nodes[index]).left:
            index = node.left + (row[node.feature] > node.last_bin)
        return index

    actual = FlatTree(nodes).leaves(bundle_features(bins))[::37]
    assert actual.tolist() == [find_leaf(row) for row in bins.T[::37].tolist()]
