"""Train and track suites: ensembles of boosted models that differ only in their random seed."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillcast.concurrency import map_concurrently
from tillcast.features.storage import StoredMatrix
from tillcast.functions.metrics import sales_error
from tillcast.models.blending import (
    select_top_runs,
    compute_leaderboard_scores,
    is_valid_prediction,
)
from tillcast.models.boosting import boost
from tillcast.models.data import PREDICTION, TrainingData, training_data
from tillcast.models.evaluation import score_as_trained
from tillcast.models.learners import BoostingSettings, settings_to_json
from tillcast.models.storage import BOOSTED, ModelStore
from tillcast.operators.reshape import union_by_name
from tillcast.operators.skew import lookup
from tillcast.sources import folders
from tillcast.sources.exports import publish_table, read_published
from tillcast.sources.records import create_arrow_dataframe
from tillcast.sources.run_table import RunTable, with_model_file
from tillcast.sources.tables import SCHEMAS
from tillcast.sources.versions import VersionedFolder, to_safe_filename

log = logging.getLogger(__name__)


class Suite:
    """A named group of training runs in a workspace."""

    def __init__(self, spark: SparkSession, workspace: str, name: str):
        self.name = name
        self._spark = spark
        self._table = RunTable(spark, folders.join(workspace, "runs"))
        self._models = ModelStore(
            spark, folders.join(workspace, "suites", to_safe_filename(name))
        )
        self._scores = folders.join(
            workspace, "suites", to_safe_filename(name), "held_out_scores"
        )

    def runs(self) -> DataFrame:
        """Read this suite's records from the run table."""
        return self._table.read(self.name)

    def scored_runs(self) -> DataFrame:
        """Return the runs, joined with any held-out scores saved by :meth:`score`."""
        if not VersionedFolder(self._spark, self._scores).find():
            return self.runs()
        return self.runs().join(
            read_published(self._spark, self._scores), "random_state", "left"
        )

    def score(self, predictions: DataFrame, labels: DataFrame) -> None:
        """Evaluate each run against ``labels`` (``id``, ``board``, ``sales``) and save the scores."""
        actuals = labels.where("sales >= 0").select(
            F.col("id").alias("row_id"), "board", "sales"
        )
        valid_predictions = predictions.where(is_valid_prediction()).withColumnRenamed(
            "id", "row_id"
        )
        publish_table(
            compute_leaderboard_scores(valid_predictions, actuals, ["random_state"]),
            self._scores,
        )

    def train(
        self, matrix: StoredMatrix, settings: BoostingSettings, seeds: Iterable[int]
    ) -> None:
        """Train a model for each seed that has no recorded run.

        A run is recorded as soon as its model is saved, so a restart loses only unfinished fits.
        """

        def serialize_params(seed: int) -> str:
            run_settings = replace(settings, seed=seed)
            return settings_to_json(
                run_settings, random_state=seed, matrix=matrix.fingerprint
            )

        params_by_seed = dict(
            self.runs().select("random_state", "parameters").collect()
        )
        if any(
            params != serialize_params(seed) for seed, params in params_by_seed.items()
        ):
            raise ValueError(
                f"Suite {self.name} was trained on other data or with other settings"
            )
        pending_seeds = [seed for seed in seeds if seed not in params_by_seed]
        if not pending_seeds:
            return
        with training_data(matrix) as data:

            def train_seed(seed: int) -> None:
                self._add_run(
                    data,
                    matrix.inputs,
                    replace(settings, seed=seed),
                    serialize_params(seed),
                )

            map_concurrently(self._spark, train_seed, pending_seeds)

    def predict(self, runs: Sequence[Row], rows: DataFrame) -> DataFrame:
        """Return one ``prediction`` per run and feature matrix row, using the saved models.

        Each run's predictions are materialized separately, so no task holds more than one model.
        """

        def predict_run(run: Row) -> DataFrame:
            predictions = self._models.load(run.model_file).predict(
                rows, run.ntree_limit
            )
            seed = F.lit(run.random_state).cast("long").alias("random_state")
            return folders.materialize(predictions.select(seed, "id", PREDICTION))

        if not runs:
            raise ValueError(f"Suite {self.name} has no runs to predict with")
        return union_by_name(map_concurrently(self._spark, predict_run, runs))

    def predict_with_best(self, rows: DataFrame, rank_by: str, top: int) -> DataFrame:
        """Return the top runs' predictions with rank (``place`` of ``n_ranked``) and ``weight``.

        ``rank_by`` is a column of :meth:`scored_runs`, so it may be a held-out score.

        Runs with an error of 100% or more get zero weight. One validation day with very low sales
        can push every run over that threshold, in which case all are weighted equally.
        """
        runs = self.scored_runs()
        if rank_by not in runs.columns:
            raise ValueError(
                f"Suite {self.name} has no {rank_by}; score_saved_suite adds scores"
            )
        top_runs = select_top_runs(runs, rank_by, top).collect()
        unweighted_seeds = [run.random_state for run in top_runs if run.weight is None]
        fallback_weight = float(len(unweighted_seeds) == len(top_runs))
        if unweighted_seeds:
            log.warning(
                "Runs %s err by 100%% or more and get the weight %g",
                unweighted_seeds,
                fallback_weight,
            )
        schema = "suite STRING, random_state BIGINT, place INT, weight DOUBLE"
        ranks = create_arrow_dataframe(
            self._spark, map(Row.asDict, top_runs), schema
        ).fillna(fallback_weight)
        predictions = lookup(
            self.predict(top_runs, rows), ranks, ["random_state"], ["id"]
        )
        return predictions.withColumn("n_ranked", F.lit(len(top_runs)))

    def _add_run(
        self,
        data: TrainingData,
        inputs: Sequence[str],
        settings: BoostingSettings,
        parameters: str,
    ) -> None:
        fit = boost(data.train, data.validation, settings, track_train=False)
        train_score = score_as_trained(
            fit.best_model(), data.train, sales_error, settings.max_bins
        )
        record = {
            "suite": self.name,
            "random_state": settings.seed,
            "run_at": datetime.now(UTC).replace(tzinfo=None),
            "score": fit.best_score,
            "train_score": train_score,
            "model": BOOSTED,
            "parameters": parameters,
            "ntree_limit": fit.best_round,
            "max_round": settings.max_round,
        }
        run_df = create_arrow_dataframe(self._spark, [record], SCHEMAS["model_runs"])
        self._models.save_boosted(
            with_model_file(run_df).first().model_file, fit, inputs
        )
        self._table.append(run_df)
