"""Random forest and gradient boosting hyperparameters, and their mapping to MLlib estimators."""

import json
from dataclasses import asdict, dataclass, replace

from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

SEED = 16
MAX_TREE_DEPTH = 30

# Deeper forests are too large to serialize with every task, so executors cache node ids instead.
_MAX_SERIALIZED_TREE_DEPTH = 12


@dataclass(frozen=True)
class ForestSettings:
    """MLlib hyperparameters for a bootstrapped forest that considers all features at each split.

    The trained model must fit on one machine. The defaults limit it to 150 trees of 16,384
    leaves, regardless of the training set size.
    """

    n_trees: int = 150
    max_depth: int = 14
    min_leaf_rows: int = 10
    max_bins: int = 128
    seed: int = SEED

    def __post_init__(self):
        if not 0 <= self.max_depth <= MAX_TREE_DEPTH:
            raise ValueError(f"MLlib grows trees of a depth up to {MAX_TREE_DEPTH}")

    def varied(
        self, min_split_rows: int = 2, **overrides: int | None
    ) -> "ForestSettings":
        """Return a copy with grid search overrides applied and adapted to MLlib's limits.

        Depth is capped at ``MAX_TREE_DEPTH``, which also replaces None. MLlib has no minimum split
        size, so the minimum leaf size is raised to at least half of ``min_split_rows``.
        """
        depth = overrides.pop("max_depth", self.max_depth)
        depth = MAX_TREE_DEPTH if depth is None else min(depth, MAX_TREE_DEPTH)
        leaf_rows = max(
            overrides.pop("min_leaf_rows", self.min_leaf_rows), -(-min_split_rows // 2)
        )
        return replace(self, max_depth=depth, min_leaf_rows=leaf_rows, **overrides)

    def estimator(self) -> RandomForestRegressor:
        """Build the MLlib estimator."""
        return RandomForestRegressor(
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.max_bins,
            featureSubsetStrategy="all",
            bootstrap=True,
            cacheNodeIds=self.max_depth > _MAX_SERIALIZED_TREE_DEPTH,
            seed=self.seed,
        )


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. Training stops after ``patience`` rounds without improvement."""

    max_depth: int = 12
    learning_rate: float = 0.3
    row_share: float = 0.6
    input_share: float = 0.7
    min_leaf_rows: int = 50
    min_gain: float = 0.0
    max_bins: int = 128
    max_round: int = 2000
    patience: int = 100
    seed: int = SEED

    def __post_init__(self):
        if min(self.max_round, self.patience) < 1:
            raise ValueError(
                "Boosting needs at least one round and a patience of at least one"
            )

    def varied(self, **overrides: float) -> "BoostingSettings":
        """Return a copy with grid search overrides applied."""
        return replace(self, **overrides)

    def estimator(self, n_rounds: int | None = None) -> GBTRegressor:
        """Build the MLlib estimator for ``n_rounds`` rounds, defaulting to ``max_round``.

        MLlib fits its trees to twice the residual, so the step size is half the learning rate.
        """
        return GBTRegressor(
            maxIter=n_rounds or self.max_round,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate / 2,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.input_share)),
            minInstancesPerNode=self.min_leaf_rows,
            minInfoGain=self.min_gain,
            maxBins=self.max_bins,
            seed=self.seed,
        )


def settings_to_json(
    settings: ForestSettings | BoostingSettings, **extra_fields: object
) -> str:
    """Serialize settings and any extra fields to JSON for storing alongside a result."""
    return json.dumps({**asdict(settings), **extra_fields})
