"""Score, rank and blend runs using their stored predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.metrics import round_score, rmspe, from_log_truncated
from tillcast.functions.numbers import nan_to_null
from tillcast.operators.ordering import top_per_group
from tillcast.operators.skew import lookup
from tillcast.sources.run_table import RUN_KEY

LEADERBOARDS = ("public", "private")

# Log-scale predictions above this magnitude are implausible as sales and indicate a broken run.
PREDICTION_LIMIT = 40


def is_valid_prediction() -> Column:
    """Return whether ``prediction`` is within the plausible range for log-scale sales."""
    return F.col("prediction").between(-PREDICTION_LIMIT, PREDICTION_LIMIT)


def get_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Return the valid predictions, deduplicated by row and run.

    The result is partitioned by ``row_id``, so joining on that key avoids a second shuffle.
    """
    valid = predictions.where(is_valid_prediction()).repartition("row_id")
    return valid.groupBy("row_id", *RUN_KEY).agg(
        F.max("prediction").alias("prediction")
    )


def in_row_id_range(df: DataFrame) -> Column:
    """Return whether ``row_id`` is between the minimum and maximum ``row_id`` in ``df``.

    Row IDs follow ingestion order and predictions cover a few weeks, so pushing this predicate
    down to the other side of a ``row_id`` join skips most files without changing the result.
    """
    return F.col("row_id").between(*df.agg(F.min("row_id"), F.max("row_id")).first())


def get_actual_sales(store_days: DataFrame, target_rows: DataFrame) -> DataFrame:
    """Return historical rows with valid sales within the ``row_id`` range of ``target_rows``."""
    return store_days.where(in_row_id_range(target_rows) & (F.col("sales") >= 0))


def get_holdout_sales(store_days: DataFrame, holdout_rows: DataFrame) -> DataFrame:
    """Return the ``row_id``, ``board`` and ``sales`` of the rows used to evaluate runs."""
    eval_rows = holdout_rows.where(F.col("board").isin(*LEADERBOARDS))
    return eval_rows.join(
        get_actual_sales(store_days, eval_rows).select("row_id", "sales"), "row_id"
    )


def compute_leaderboard_scores(
    predictions: DataFrame, holdout: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the row count and RMSPE of integer sales forecasts per group and leaderboard."""
    forecast = from_log_truncated(F.col("prediction"))
    board_filters = {board: F.col("board") == board for board in LEADERBOARDS}
    counts = [
        F.count_if(cond).alias(f"n_{board}") for board, cond in board_filters.items()
    ]
    scores = [
        rmspe(F.col("sales"), forecast, cond).alias(f"{board}_score")
        for board, cond in board_filters.items()
    ]
    return predictions.join(holdout, "row_id").groupBy(*keys).agg(*counts, *scores)


def member_weight() -> Column:
    """Return a run's blend weight: higher for lower error and fewer trees, or null if invalid."""
    score = F.col("score")
    n_trees = F.col("ntree_limit")
    return F.when(
        (score >= 0) & (score < 1) & (n_trees > 0), F.try_divide(1 - score, n_trees)
    )


def select_top_runs(runs: DataFrame, rank_by: str, top_n: int) -> DataFrame:
    """Select each suite's ``top_n`` runs by lowest ``rank_by``, adding ``place`` and ``weight``."""
    scored = runs.where(nan_to_null(F.col(rank_by)).isNotNull())
    sort_keys = [round_score(F.col(rank_by).cast("double")), "random_state"]
    return top_per_group(scored, ["suite"], sort_keys, top_n).withColumn(
        "weight", member_weight()
    )


def get_member_predictions(predictions: DataFrame, ranked_runs: DataFrame) -> DataFrame:
    """Join valid predictions to the stored ``ranked_runs`` that have a weight, and deduplicate."""
    joined = lookup(
        predictions.where(is_valid_prediction()), ranked_runs, RUN_KEY, ["row_id"]
    )
    grouped = joined.where(F.col("weight").isNotNull()).groupBy(
        "row_id", *ranked_runs.columns
    )
    return grouped.agg(F.max("prediction").alias("prediction"))


def weighted_mean() -> Column:
    """Aggregate member predictions into a weighted mean, normalized by the weights present."""
    return F.sum(F.col("weight") * F.col("prediction")) / F.sum("weight")


def compute_cumulative_blends(members: DataFrame) -> DataFrame:
    """Blend the best ``n_top`` runs per suite and row, for ``n_top`` from 1 to ``n_ranked``.

    Blends use running sums in rank order, so predictions are shuffled once rather than per size.
    Each blend is forward-filled until the next member that has a prediction for the row.
    """
    rank_window = Window.partitionBy("suite", "row_id").orderBy("place")
    weighted_sum = F.sum(F.col("weight") * F.col("prediction")).over(rank_window)
    blend = F.try_divide(weighted_sum, F.sum("weight").over(rank_window))
    last_size = F.coalesce(F.lead("place").over(rank_window) - 1, "n_ranked")
    blends = members.withColumns({"prediction": blend, "last_size": last_size})
    ensemble_sizes = F.explode(F.sequence("place", "last_size")).alias("n_top")
    return blends.select("suite", "row_id", ensemble_sizes, "prediction")
