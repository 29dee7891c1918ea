"""Train deep random forests with less histogram overhead.

Each MLlib task builds and shuffles a dense histogram for every node of every tree, however few of
its rows reach that node. With small partitions, this dominates the cost of a deep forest. The data
is therefore coalesced into partitions large enough to amortize that cost. If this leaves cores
idle, several subforests are trained concurrently and merged. Bootstrapped trees are independent and
each samples from the full dataset, so the merged result is equivalent to the requested forest.
"""

from dataclasses import replace

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession

from tillcast.concurrency import map_concurrently
from tillcast.models.data import TrainingRows
from tillcast.models.growing import fit_packed_forest
from tillcast.models.learners import ForestSettings
from tillcast.models.packed import PackedRows

_MAX_ROWS_PER_TASK = 1_000_000
# Processing one row costs a task about as much as this many bins of a leaf histogram.
_BINS_PER_ROW = 4
# MLlib adds the partition index to the seed, so subforest seeds must be far apart.
_SEED_STEP = 1 << 32


def grow_forest(
    train: TrainingRows, n_rows: int, settings: ForestSettings
) -> RandomForestRegressionModel:
    """Fit a random forest to the ``n_rows`` cached rows of ``train``."""
    if isinstance(train, PackedRows):
        return fit_packed_forest(train, settings)
    spark = train.sparkSession
    n_bins = 2**settings.max_depth * settings.max_bins
    rows_per_task = min(max(1, n_bins // _BINS_PER_ROW), _MAX_ROWS_PER_TASK)
    n_partitions = train.rdd.getNumPartitions()
    n_tasks = min(n_partitions, max(1, n_rows // rows_per_task))
    n_concurrent_fits = max(
        1, min(n_partitions, spark.sparkContext.defaultParallelism) // n_tasks
    )
    batch_size = max(1, settings.n_trees // n_concurrent_fits)

    def fit_subforest(start: int) -> RandomForestRegressionModel:
        n_trees = min(batch_size, settings.n_trees - start)
        seed = settings.seed + start * _SEED_STEP
        estimator = replace(settings, n_trees=n_trees, seed=seed).estimator()
        if n_trees < settings.n_trees:
            # Each subforest caches its own binned rows, leaving less memory for histograms.
            estimator.setMaxMemoryInMB(estimator.getMaxMemoryInMB() // 2)
        return estimator.fit(train.coalesce(n_tasks))

    subforests = map_concurrently(
        spark, fit_subforest, range(0, settings.n_trees, batch_size)
    )
    return subforests[0] if len(subforests) == 1 else _merge_forests(spark, subforests)


def fit_forest(
    settings: ForestSettings, train: TrainingRows
) -> RandomForestRegressionModel:
    """Fit a forest without subforests, for parameter searches that already fit concurrently."""
    if isinstance(train, PackedRows):
        return fit_packed_forest(train, settings)
    return settings.estimator().fit(train)


def _merge_forests(
    spark: SparkSession, subforests: list[RandomForestRegressionModel]
) -> RandomForestRegressionModel:
    # PySpark does not expose the JVM constructor that takes an array of trees.
    regression = spark._jvm.org.apache.spark.ml.regression
    trees = [tree for subforest in subforests for tree in subforest._java_obj.trees()]
    gateway = spark.sparkContext._gateway
    java_trees = gateway.new_array(regression.DecisionTreeRegressionModel, len(trees))
    for i, tree in enumerate(trees):
        java_trees[i] = tree
    first = subforests[0]._java_obj
    forest = regression.RandomForestRegressionModel(
        first.uid(), java_trees, first.numFeatures()
    )
    # MLlib divides the sum of tree predictions by numTrees, not by the actual tree count.
    param_map = first.extractParamMap().put(first.numTrees(), len(trees))
    return RandomForestRegressionModel._from_java(forest.copy(param_map))
