"""Tests for training on packed rows, used when a table is too large to cache as vectors."""

import random
import time
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import configured, frame
from tillcast.functions.metrics import log_error, sales_error
from tillcast.models import growing
from tillcast.models.boosting import (
    boost,
    fit_without_early_stopping,
    truncate_ensemble,
)
from tillcast.models.data import input_value, training_data, vectorize
from tillcast.models.evaluation import score, score_as_trained
from tillcast.models.forests import grow_forest
from tillcast.models.learners import BoostingSettings, ForestSettings
from tillcast.models.packed import VECTOR_LIMIT_SETTING, packed
from tillcast.models.storage import ModelStore

INPUTS = ("signal", "other", "constant")
N_ROWS = 2000
UNSAMPLED_SETTINGS = BoostingSettings(
    max_depth=3, row_share=1, input_share=1, max_round=3, patience=3
)


def make_observations(spark, seed):
    rng = random.Random(seed)
    pairs = [(rng.randrange(8), rng.randrange(20)) for _ in range(N_ROWS)]
    rows = [
        (
            n,
            n % 7,
            6 + signal / 4 + signal * other / 200 + rng.gauss(0, 0.1),
            signal,
            other,
            None,
        )
        for n, (signal, other) in enumerate(pairs)
    ]
    schema = "id INT, store INT, label DOUBLE, signal INT, other INT, constant INT"
    return frame(spark, schema, rows).coalesce(2)


def pack(df):
    return packed(df, F.array(*map(input_value, INPUTS)), N_ROWS)


def predictions(model, vectors):
    return [row.prediction for row in sorted(model.transform(vectors).collect())]


def get_cached_bytes(spark):
    rdd_infos = spark.sparkContext._jsc.sc().getRDDStorageInfo()
    return {info.id(): info.memSize() + info.diskSize() for info in rdd_infos}


@pytest.fixture(scope="module")
def train(spark):
    with pack(make_observations(spark, 1)) as packed_rows:
        yield packed_rows


@pytest.fixture(scope="module")
def vectors(spark):
    return vectorize(make_observations(spark, 1), INPUTS)


def test_boosting_without_sampling_matches_mllib(train, vectors):
    fit = boost(train, vectors, UNSAMPLED_SETTINGS)
    mllib_model = UNSAMPLED_SETTINGS.estimator().fit(vectors)
    assert predictions(fit.model, vectors) == pytest.approx(
        predictions(mllib_model, vectors)
    )
    errors = [
        score(truncate_ensemble(mllib_model, n), vectors, sales_error)
        for n in (1, 2, 3)
    ]
    assert fit.scores == pytest.approx(errors) and fit.train_scores == pytest.approx(
        errors
    )


def test_sampling_depends_on_seed_not_partitioning(spark, train, vectors, monkeypatch):
    settings = replace(UNSAMPLED_SETTINGS, row_share=0.6, max_round=1)
    model, reseeded_model = (
        fit_without_early_stopping(train, replace(settings, seed=seed))
        for seed in (16, 17)
    )
    monkeypatch.setattr(growing, "_HISTOGRAM_BYTES", 1)
    with pack(
        make_observations(spark, 1).repartition(3, "store")
    ) as repartitioned_rows:
        repartitioned_model = fit_without_early_stopping(repartitioned_rows, settings)
    expected = pytest.approx(predictions(model, vectors))
    assert (
        predictions(repartitioned_model, vectors)
        == expected
        != predictions(reseeded_model, vectors)
    )
    n_sampled = model._java_obj.trees()[0].rootNode().impurityStats().count()
    assert n_sampled == pytest.approx(0.6 * N_ROWS, rel=0.1)


def test_packed_forest_has_comparable_error_to_mllib_and_can_be_saved(
    spark, train, vectors, tmp_path
):
    settings = ForestSettings(n_trees=3, max_depth=4)
    forest = grow_forest(train, N_ROWS, settings)
    assert len({tree.toDebugString.partition("\n")[2] for tree in forest.trees}) == 3
    error = score(forest, vectors, log_error)
    assert error == pytest.approx(
        score_as_trained(forest, train, log_error, settings.max_bins)
    )
    assert error < 1.1 * score(settings.estimator().fit(vectors), vectors, log_error)
    store = ModelStore(spark, str(tmp_path))
    store.save_forest("packed", forest, INPUTS, error)
    assert predictions(store.load("packed").model, vectors) == predictions(
        forest, vectors
    )
    assert set(dict(store.load("packed").split_counts().collect())) == {
        "signal",
        "other",
    }


def test_large_training_set_has_small_cache_footprint(spark):
    class StubMatrix:
        target, inputs = "sales_log", [f"input_{index}" for index in range(44)]

        def split(self, name):
            df = spark.range(20_000 if name == "train" else 10)
            columns = ["store", "sales", self.target, *self.inputs]
            return df.withColumns(
                {column: F.hash("id", F.lit(column)) / 1e9 for column in columns}
            )

    cached_before = get_cached_bytes(spark)
    with configured(spark, {VECTOR_LIMIT_SETTING: "1000"}), training_data(
        StubMatrix()
    ) as data:
        model = fit_without_early_stopping(
            data.train, replace(UNSAMPLED_SETTINGS, max_depth=1, max_round=1)
        )
        added_bytes = [
            size
            for rdd_id, size in get_cached_bytes(spark).items()
            if rdd_id not in cached_before
        ]
    assert (
        model._java_obj.trees()[0].rootNode().impurityStats().count()
        == data.n_train
        == 20_000
    )
    assert sum(added_bytes) < 70 * data.n_train
    assert get_cached_bytes(spark).keys() <= cached_before.keys()


def test_vectors_are_not_cached_when_rows_are_packed(spark):
    class StubMatrix:
        target, inputs = "label", INPUTS

        def split(self, name):
            return make_observations(spark, name)

    cached_before = get_cached_bytes(spark)
    with configured(spark, {VECTOR_LIMIT_SETTING: "1000"}), training_data(
        StubMatrix()
    ) as data:
        assert data.n_validation == len(data.validation.collect()) == N_ROWS
        assert get_cached_bytes(spark).keys() <= cached_before.keys()


def test_forest_training_cleans_up_histogram_shuffle_files(spark, train):
    def list_shuffle_files():
        disk_manager = (
            spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
        )
        paths = disk_manager.getAllFiles().mkString("\n").splitlines()
        return {path for path in paths if path.endswith(".data")}

    settings = ForestSettings(n_trees=2, max_depth=3)
    train.binned(settings.max_bins)
    files_before = list_shuffle_files()
    grow_forest(train, N_ROWS, settings)
    # Poll because executors delete shuffle files asynchronously.
    deadline = time.monotonic() + 5
    while (
        remaining_files := list_shuffle_files() - files_before
    ) and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not remaining_files


def test_packed_rows_are_cached_without_shuffle(train, capsys):
    train.binned(UNSAMPLED_SETTINGS.max_bins).blocks.explain()
    plan = capsys.readouterr().out
    assert (
        "InMemoryRelation" in plan and "MapInArrow" in plan and "Exchange" not in plan
    )
