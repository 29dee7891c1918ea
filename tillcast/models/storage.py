"""Save and load models along with the metadata needed for inference."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models.boosting import BoostedFit, truncate_ensemble
from tillcast.models.data import FEATURES, vectorize
from tillcast.sources import folders
from tillcast.sources.versions import VersionedFolder

FOREST, BOOSTED = "forest", "boosted"

TreeModel = RandomForestRegressionModel | GBTRegressionModel

_MODEL_CLASSES = {FOREST: RandomForestRegressionModel, BOOSTED: GBTRegressionModel}
_MODEL_DIR = "model"
_METADATA_FILE = "facts.json"


@dataclass(frozen=True)
class SavedModel:
    """A published model and its metadata.

    ``ntree_limit`` is the best tree count and ``score`` is the validation error at that count.
    Boosted models also store per-round validation errors and, if tracked, training errors.
    """

    spark: SparkSession
    folder: str
    kind: str
    inputs: Sequence[str]
    ntree_limit: int
    score: float
    scores: Sequence[float] = ()
    train_scores: Sequence[float] = ()

    @cached_property
    def model(self) -> TreeModel:
        """The MLlib model with all its trees, loaded on first use."""
        return _MODEL_CLASSES[self.kind].load(folders.join(self.folder, _MODEL_DIR))

    def predict(self, rows: DataFrame, n_trees: int | None = None) -> DataFrame:
        """Replace the feature columns of a batch or streaming DataFrame with a ``prediction``.

        A boosted model uses its first ``n_trees`` trees, defaulting to ``ntree_limit``.
        """
        model = self.model
        if self.kind == BOOSTED:
            model = truncate_ensemble(
                model, self.ntree_limit if n_trees is None else n_trees
            )
        return model.transform(vectorize(rows, self.inputs)).drop(FEATURES)

    def split_counts(self) -> DataFrame:
        """Count splits per feature from the saved node data. Unused features are omitted."""
        nodes = self.spark.read.parquet(folders.join(self.folder, _MODEL_DIR, "data"))
        feature = F.get(F.lit(list(self.inputs)), F.col("nodeData.split.featureIndex"))
        splits = nodes.where(F.col("nodeData.leftChild") >= 0)
        return splits.groupBy(feature.alias("feature")).agg(
            F.count("*").alias("n_splits")
        )


class ModelStore:
    """A versioned model store. Reusing a name publishes a new version and keeps older ones."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = VersionedFolder(spark, location)

    def __contains__(self, name: str) -> bool:
        return self._folder.find(name) is not None

    def save_forest(
        self,
        name: str,
        model: RandomForestRegressionModel,
        inputs: Sequence[str],
        score: float,
    ) -> None:
        """Publish a random forest with its feature names in training order."""
        n_trees = model.getNumTrees
        self._save(
            name, model, kind=FOREST, inputs=inputs, ntree_limit=n_trees, score=score
        )

    def save_boosted(self, name: str, fit: BoostedFit, inputs: Sequence[str]) -> None:
        """Publish a full boosted model with its feature names, best round and learning curves."""
        best = {"ntree_limit": fit.best_round, "score": fit.best_score}
        curves = {"scores": fit.scores, "train_scores": fit.train_scores}
        self._save(name, fit.model, kind=BOOSTED, inputs=inputs, **best, **curves)

    def load(self, name: str) -> SavedModel:
        """Load the latest version of the named model."""
        folder = self._folder.latest(name)
        metadata = json.loads(
            folders.read_text(self._spark, folders.join(folder, _METADATA_FILE))
        )
        return SavedModel(self._spark, folder, **metadata)

    def _save(self, name: str, model: TreeModel, **metadata: object) -> None:
        with self._folder.publish(name) as folder:
            model.save(folders.join(folder, _MODEL_DIR))
            folders.write_text(
                self._spark, folders.join(folder, _METADATA_FILE), json.dumps(metadata)
            )
