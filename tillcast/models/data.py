"""The rows of a stored matrix in the form that MLlib takes."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.features.panel import TRAIN, VALIDATION
from tillcast.features.storage import StoredMatrix
from tillcast.features.weather import WEATHER_INPUTS
from tillcast.functions.numbers import finite
from tillcast.models.packed import PackedRows, needs_packing, packed
from tillcast.tuning import SMALL_SPLITS_CONF, WIDE_ROW_CODEGEN_CONF, tuned

FEATURES = "features"
LABEL = "label"
PREDICTION = "prediction"

TrainingRows = DataFrame | PackedRows


def input_value(name: str) -> Column:
    """An input as models see it: a double that is 0 where it is missing or infinite.

    Only the weather is taken over as it was given, so nothing else can be infinite.
    """
    return F.coalesce(
        finite(F.col(name)) if name in WEATHER_INPUTS else name, F.lit(0.0)
    )


def vectorize(rows: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Replace the input columns with one ``features`` vector."""
    vector = array_to_vector(F.array(*map(input_value, inputs)))
    return rows.withColumn(FEATURES, vector).drop(*inputs)


def get_labelled_rows(matrix: StoredMatrix, split: str) -> DataFrame:
    """The rows of a split that have a target, which is named ``label``."""
    return (
        matrix.split(split)
        .withColumnRenamed(matrix.target, LABEL)
        .dropna(subset=[LABEL])
    )


def get_labelled_vectors(matrix: StoredMatrix, split: str) -> DataFrame:
    """The same rows with their inputs as a vector."""
    return vectorize(get_labelled_rows(matrix, split), matrix.inputs)


def rebalance_partitions(rows: DataFrame) -> DataFrame:
    """Stored rows in as many partitions as their scan has, but equally full and in order of id.

    The files are cut by store, and every level of every tree waits for the fullest partition.
    The fixed order gives a recomputed partition the same random draws as the lost one.
    """
    with tuned(rows.sparkSession, SMALL_SPLITS_CONF):
        n_partitions = rows.select("id").rdd.getNumPartitions()
    return rows.repartition(max(1, n_partitions), "id").sortWithinPartitions("id")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep a table on the executors for a block. Lost parts are recomputed from its source."""
    # A cached table keeps the settings that it was planned with.
    with tuned(rows.sparkSession, WIDE_ROW_CODEGEN_CONF | SMALL_SPLITS_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def validation_vectors(
    matrix: StoredMatrix, n_train: int
) -> AbstractContextManager[DataFrame]:
    """The validation rows for a block, cached only if the training rows are too.

    Beside packed rows, the vectors of a few weeks would take more room than years of training days.
    """
    rows = get_labelled_vectors(matrix, VALIDATION)
    return (
        nullcontext(rows) if needs_packing(rows.sparkSession, n_train) else cached(rows)
    )


@dataclass(frozen=True)
class TrainingData:
    """The rows to learn from, and the later rows that only judge what was learned."""

    train: TrainingRows
    validation: DataFrame
    n_train: int
    n_validation: int


@contextmanager
def training_data(matrix: StoredMatrix) -> Iterator[TrainingData]:
    """Assemble both splits once for all the fits of a job. Many training rows are packed."""
    rows = get_labelled_rows(matrix, TRAIN).drop("sales")
    n_train = rows.count()
    if needs_packing(rows.sparkSession, n_train):
        kept = packed(rows, F.array(*map(input_value, matrix.inputs)), n_train)
    else:
        kept = cached(vectorize(rebalance_partitions(rows), matrix.inputs))
    with kept as train, validation_vectors(matrix, n_train) as validation:
        if isinstance(train, DataFrame):
            # Fills the cache before several fits ask for it at once.
            train.count()
        data = TrainingData(train, validation, n_train, validation.count())
        if not data.n_train or not data.n_validation:
            raise ValueError(
                "Training needs days with sales both up to the cutoff and after it"
            )
        yield data
