"""Training budgets: model sizes and hyperparameter search settings for each job."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, is_dataclass, replace

from tillcast.models.learners import BoostingSettings, ForestSettings

ParamGrid = Mapping[str, Sequence]


@dataclass(frozen=True)
class RandomSearch:
    """A random search over ``n_draws`` candidates, sampled from ``grid`` to override ``base``."""

    base: ForestSettings | BoostingSettings
    grid: ParamGrid
    n_draws: int


@dataclass(frozen=True)
class Budget:
    """Model sizes for all training jobs. Every budget uses the full training set."""

    untuned_forest: ForestSettings
    untuned_boosted: BoostingSettings
    forest: ForestSettings
    boosted: BoostingSettings
    member: BoostingSettings
    seeds: Sequence[int]
    ablation: BoostingSettings
    forest_search: RandomSearch
    boosted_search: RandomSearch


def override_budget[Sizes](budget: Sizes, overrides: Mapping[str, object]) -> Sizes:
    """Return a copy of ``budget`` with nested overrides, e.g. ``{"forest": {"max_depth": 14}}``."""

    def resolve_field(name: str) -> object:
        value = getattr(budget, name)
        return (
            override_budget(value, overrides[name])
            if is_dataclass(value)
            else overrides[name]
        )

    return replace(budget, **{name: resolve_field(name) for name in overrides})


# The default budget, for the most accurate forecast. These jobs take hours on a cluster.
FULL_BUDGET = Budget(
    untuned_forest=ForestSettings(n_trees=10, min_leaf_rows=1),
    untuned_boosted=BoostingSettings(
        max_depth=3,
        learning_rate=0.1,
        row_share=1,
        input_share=1,
        min_leaf_rows=1,
        max_round=100,
    ),
    forest=ForestSettings(),
    boosted=BoostingSettings(),
    member=BoostingSettings(patience=200),
    seeds=range(767, 866),
    ablation=BoostingSettings(max_round=100, patience=40),
    forest_search=RandomSearch(
        ForestSettings(),
        {
            "n_trees": (10, 50, 100, 150),
            "max_depth": (6, 8, 10, 12, 14),
            "min_leaf_rows": (2, 5, 10, 50, 100),
            "min_split_rows": (2, 3, 4, 5, 7, 10),
        },
        n_draws=100,
    ),
    boosted_search=RandomSearch(
        BoostingSettings(patience=50),
        {
            "learning_rate": (0.02, 0.05, 0.1),
            "max_round": (100, 110, 120, 130),
            "min_leaf_rows": (1, 5, 20, 50, 100),
            "min_gain": (0.0, 1e-6, 1e-5, 1e-4),
        },
        n_draws=200,
    ),
)

_SMALL_BOOSTED = BoostingSettings(
    max_depth=6, learning_rate=0.6, max_bins=64, max_round=8, patience=2
)

# For quick experiments: small models that train in seconds per million rows.
QUICK_BUDGET = Budget(
    untuned_forest=ForestSettings(n_trees=5, max_depth=8, min_leaf_rows=1, max_bins=32),
    untuned_boosted=replace(
        _SMALL_BOOSTED, max_depth=5, row_share=1, input_share=1, max_round=6
    ),
    forest=ForestSettings(n_trees=6, max_depth=10, max_bins=64),
    boosted=_SMALL_BOOSTED,
    member=replace(_SMALL_BOOSTED, max_round=6),
    seeds=range(767, 770),
    ablation=replace(
        _SMALL_BOOSTED, max_depth=4, learning_rate=1.0, max_bins=32, max_round=3
    ),
    forest_search=RandomSearch(
        ForestSettings(max_bins=32),
        {**FULL_BUDGET.forest_search.grid, "n_trees": (2, 3), "max_depth": (4, 6)},
        n_draws=2,
    ),
    boosted_search=RandomSearch(
        replace(_SMALL_BOOSTED, max_depth=4, max_bins=32, patience=50),
        {"learning_rate": (0.02, 0.05, 0.1), "max_round": (4,)},
        n_draws=2,
    ),
)

BUDGETS = {"quick": QUICK_BUDGET, "full": FULL_BUDGET}
