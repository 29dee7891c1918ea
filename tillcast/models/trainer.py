"""Train, save and load models for a stored feature matrix."""

from dataclasses import asdict
from datetime import date

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession

from tillcast.features.storage import open_matrix
from tillcast.functions.metrics import corrected_error
from tillcast.models.boosting import BoostedFit, boost
from tillcast.models.budgets import Budget
from tillcast.models.data import TrainingData, training_data
from tillcast.models.evaluation import score
from tillcast.models.forests import grow_forest
from tillcast.models.learners import BoostingSettings, ForestSettings
from tillcast.models.storage import BOOSTED, FOREST, ModelStore, SavedModel
from tillcast.models.suites import Suite
from tillcast.settings import FeatureSettings
from tillcast.sources import folders
from tillcast.sources.versions import digest
from tillcast.sources.workspace import workspace_path


class Trainer:
    """Loads or builds a feature matrix and stores the models trained on it in the same workspace.

    Model names include a hash of the matrix fingerprint and the hyperparameters, so a saved model
    is reused only when both match.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        workspace: str | None,
        settings: FeatureSettings,
        replay_through: date | None = None,
    ):
        self.spark = spark
        self.workspace = workspace_path(spark, data_dir, workspace)
        self.matrix = open_matrix(
            spark, data_dir, self.workspace, settings, replay_through=replay_through
        )
        self.models = ModelStore(spark, self.path("models"))

    def path(self, *parts: str) -> str:
        """Build a path under the workspace."""
        return folders.join(self.workspace, *parts)

    def model_name(self, settings: ForestSettings | BoostingSettings) -> str:
        """Return the name used to save a model with these settings."""
        model_type = FOREST if isinstance(settings, ForestSettings) else BOOSTED
        return f"{model_type}-{digest(self.matrix.fingerprint, asdict(settings))}"

    def fit_forest(
        self, data: TrainingData, settings: ForestSettings, error_threshold: float
    ) -> tuple[RandomForestRegressionModel, float]:
        """Train a forest and save it if its corrected validation error is below the threshold."""
        model = grow_forest(data.train, data.n_train, settings)
        error = score(model, data.validation, corrected_error)
        if error < error_threshold:
            self.models.save_forest(
                self.model_name(settings), model, self.matrix.inputs, error
            )
        return model, error

    def fit_boosted(self, data: TrainingData, settings: BoostingSettings) -> BoostedFit:
        """Train a boosted model and save it with its best tree count."""
        fit = boost(data.train, data.validation, settings)
        self.models.save_boosted(self.model_name(settings), fit, self.matrix.inputs)
        return fit

    def saved_boosted(
        self, settings: BoostingSettings, name: str | None = None
    ) -> SavedModel:
        """Load the named model. Without a name, load or train the model for ``settings``."""
        if name is None and self.model_name(settings) not in self.models:
            with training_data(self.matrix) as data:
                self.fit_boosted(data, settings)
        return self.models.load(name or self.model_name(settings))

    def suite(self, budget: Budget, name: str | None = None) -> Suite:
        """Return the named suite. The default name is derived from the matrix and the budget."""
        config_hash = digest(
            self.matrix.fingerprint, asdict(budget.member), list(budget.seeds)
        )
        return Suite(self.spark, self.workspace, name or f"suite-{config_hash}")

    def trained_suite(self, budget: Budget, name: str | None = None) -> Suite:
        """Return a suite, training any missing runs. A named suite that has runs is used as is."""
        suite = self.suite(budget, name)
        if name is None or suite.runs().isEmpty():
            suite.train(self.matrix, budget.member, budget.seeds)
        return suite
