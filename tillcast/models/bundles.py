"""Dictionary-encode the binned features of a block of rows as a few codes per row.

Correlated features, such as store or date attributes, have few distinct bin combinations. Such a
*bundle* of features is stored as a lookup table of combinations plus one code per row. Histograms
can then aggregate rows once per bundle instead of once per feature. Bundles are computed per block,
and a feature unrelated to the others gets its own bundle, so the encoding is lossless.
"""

import sys
from collections.abc import Sequence
from functools import cached_property

import numpy as np
from pyspark import cloudpickle

# With fewer rows than this per table entry, a lookup table costs about as much as it saves.
_ROWS_PER_ENTRY = 32

# Serialize this module with task closures so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps each feature in a bundle to its bin index in every combination.
BundleTable = dict[int, np.ndarray]


class Bundles:
    """Bundled features: per-bundle lookup ``tables``, and ``codes`` indexed by bundle and row."""

    def __init__(self, tables: Sequence[BundleTable], codes: np.ndarray):
        self.tables = tables
        self.codes = codes
        self.n_rows = codes.shape[1]
        self._bundle_of = {
            feature: i for i, table in enumerate(tables) for feature in table
        }
        self._decoded: dict[int, np.ndarray] = {}

    def line(self, feature: int) -> np.ndarray:
        """Return one feature's bin index for every row."""
        if feature not in self._decoded:
            bundle_idx = self._bundle_of[feature]
            self._decoded[feature] = self.tables[bundle_idx][feature].take(
                self.codes[bundle_idx]
            )
        return self._decoded[feature]

    @cached_property
    def lines(self) -> np.ndarray:
        """The bin indices of all features, concatenated in feature order."""
        return np.concatenate(
            [self.line(feature) for feature in sorted(self._bundle_of)]
        )

    def take(self, indices: np.ndarray) -> "Bundles":
        """Return the rows at the given indices."""
        return Bundles(self.tables, self.codes.take(indices, axis=1))

    def add_to(
        self,
        histograms: np.ndarray,
        leaves: np.ndarray,
        weights: np.ndarray,
        values: np.ndarray,
    ) -> None:
        """Accumulate row weights and values into ``histograms[feature, statistic, leaf, bin]``.

        Weights must be positive.
        """
        n_leaves, n_bins = histograms.shape[2:]
        for table, codes in zip(self.tables, self.codes):
            n_codes = max(map(len, table.values()))
            leaf_ids, stats = leaves, (weights, values)
            if n_leaves * n_codes < (len(table) - 1) * self.n_rows:
                flat_indices = leaves * n_codes + codes
                stats = [np.bincount(flat_indices, stat) for stat in stats]
                nonzero = np.flatnonzero(stats[0] > 0)
                (leaf_ids, codes), stats = divmod(nonzero, n_codes), [
                    stat[nonzero] for stat in stats
                ]
            offsets = leaf_ids * n_bins
            for feature, bins in table.items():
                flat_indices = offsets + bins.take(codes)
                for hist, stat in zip(histograms[feature], stats):
                    hist += np.bincount(flat_indices, stat, hist.size).reshape(
                        hist.shape
                    )


def _add_to_bundle(
    table: BundleTable, codes: np.ndarray | int, feature: int, row_bins: np.ndarray
) -> tuple[BundleTable, np.ndarray]:
    """Return a bundle's lookup table and codes with one more feature added."""
    n_bins = int(row_bins.max()) + 1
    pairs = codes * n_bins + row_bins
    is_present = np.bincount(pairs) > 0
    previous_codes, bins = divmod(np.flatnonzero(is_present), n_bins)
    table = {
        member: member_bins[previous_codes] for member, member_bins in table.items()
    }
    return table | {feature: bins.astype(row_bins.dtype)}, (
        np.cumsum(is_present) - 1
    ).take(pairs)


def bundle_features(bins: np.ndarray) -> Bundles:
    """Greedily bundle the features of ``bins[feature, row]``, fewest row-to-row changes first."""
    change_counts = [
        np.count_nonzero(row_bins[1:] != row_bins[:-1]) for row_bins in bins
    ]
    bundles = [({}, 0)]
    for feature in np.argsort(change_counts, kind="stable").tolist():
        table, codes = _add_to_bundle(*bundles[-1], feature, bins[feature])
        if len(table) == 1 or len(table) * len(table[feature]) * _ROWS_PER_ENTRY <= len(
            codes
        ):
            bundles[-1] = table, codes
        else:
            bundles.append(_add_to_bundle({}, 0, feature, bins[feature]))
    tables, codes = zip(*bundles)
    return Bundles(tables, np.array(codes, np.min_scalar_type(max(map(np.max, codes)))))
