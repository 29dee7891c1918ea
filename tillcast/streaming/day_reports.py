"""Streaming tables built from daily store reports, which may be late, duplicated or corrected.

With a ``workspace``, a job resumes from its checkpoint and reads only new files.
"""

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.features.panel import DAY_KEY
from tillcast.functions.metrics import from_log, squared_error
from tillcast.models.blending import in_row_id_range, get_valid_predictions
from tillcast.operators.ordering import top_per_group
from tillcast.operators.reshape import add_up, to_long
from tillcast.operators.runs import find_long_runs, merge_spans, to_single_day_spans
from tillcast.operators.skew import Transform, lookup
from tillcast.settings import DEFAULT_SETTINGS, FeatureSettings
from tillcast.sources.merged_table import Merge
from tillcast.sources.run_table import RUN_KEY
from tillcast.sources.tables import SCHEMAS, read_table, stream_table
from tillcast.sources.workspace import state_path
from tillcast.streaming.sink import AVAILABLE_NOW, TriggerSettings, stream_into_table


def _stream_day_reports(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None,
    pace: TriggerSettings,
    *,
    name: str,
    schema: str,
    prepare: Transform = lambda reports: reports,
    merge: Merge | None = None,
) -> DataFrame:
    reports = stream_table(spark, data_dir, "store_days", pace.files_per_batch)
    location = state_path(spark, workspace, "streams", name)
    return stream_into_table(reports, location, schema, prepare, merge, pace)


def stream_panel_upsert(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest report per store and date; an older report never overwrites a newer one.

    Reports are deduplicated by latest ``received_at``, with ties broken by highest ``row_id``.
    """

    def deduplicate(reports: DataFrame) -> DataFrame:
        newest_first = [F.desc("received_at"), F.desc("row_id")]
        return top_per_group(reports, DAY_KEY, newest_first, 1).drop("place")

    latest_reports = _stream_day_reports(
        spark,
        data_dir,
        workspace,
        pace,
        name="panel",
        schema=SCHEMAS["store_days"],
        merge=deduplicate,
    )
    return latest_reports.select(
        *DAY_KEY, *latest_reports.drop(*DAY_KEY, "received_at").columns
    )


def stream_monthly_totals(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate monthly sales and customers per store, counting late reports in the month of sale."""

    def select_measures(reports: DataFrame) -> DataFrame:
        month_end = F.last_day("sale_date").alias("month_end")
        days_with_sales = reports.where(F.col("sales") > 0)
        return days_with_sales.select(
            "store", month_end, F.lit(1).alias("n_rows"), "sales", "customers"
        )

    return _stream_day_reports(
        spark,
        data_dir,
        workspace,
        pace,
        name="monthly_totals",
        schema="store BIGINT, month_end DATE, n_rows BIGINT, sales BIGINT, customers BIGINT",
        prepare=select_measures,
        merge=partial(add_up, keys=["store", "month_end"]),
    )


def stream_closure_runs(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Detect refurbishments (long runs of consecutive closed days) as reports arrive.

    Short runs are stored too, since a late report can merge two of them into a long one.
    """

    def get_closure_spans(reports: DataFrame) -> DataFrame:
        return to_single_day_spans(
            reports.where(F.col("is_open") == 0), ["store"], "sale_date"
        )

    runs = _stream_day_reports(
        spark,
        data_dir,
        workspace,
        pace,
        name="closure_runs",
        schema="store BIGINT, start_date DATE, end_date DATE",
        prepare=get_closure_spans,
        merge=partial(merge_spans, keys=["store"]),
    )
    return find_long_runs(runs, ["store"], settings.min_event_days)


def stream_quality_alerts(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Record one alert for each data quality rule that a report violates.

    The rules are: closed with sales, open without sales, unknown store, and any null value.
    """

    def find_violations(reports: DataFrame) -> DataFrame:
        stores = read_table(reports.sparkSession, data_dir, "stores")
        known_stores = stores.select("store", F.lit(True).alias("listed"))
        rules = {
            "closed_with_sales": (F.col("is_open") == 0) & (F.col("sales") != 0),
            "open_without_sales": (F.col("is_open") == 1) & (F.col("sales") == 0),
            "unknown_store": F.col("listed").isNull(),
            "missing_value": reduce(
                or_, [F.col(name).isNull() for name in reports.columns]
            ),
        }
        enriched_reports = lookup(reports, known_stores, ["store"], ["row_id"])
        rule_results = to_long(
            enriched_reports, ["row_id", *DAY_KEY], rules, "rule", "broken"
        )
        return rule_results.where("broken").select("row_id", "rule", *DAY_KEY)

    return _stream_day_reports(
        spark,
        data_dir,
        workspace,
        pace,
        name="quality_alerts",
        schema="row_id BIGINT, rule STRING, store BIGINT, sale_date DATE",
        prepare=find_violations,
    )


def stream_forecast_error(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Track each model run's daily forecast error as actual sales arrive.

    The table stores sums of squared errors, so a late report updates the error for its sale date.
    """
    group_keys = [*RUN_KEY, "sale_date"]
    in_prediction_range = in_row_id_range(
        read_table(spark, data_dir, "run_predictions")
    )

    def compute_squared_errors(reports: DataFrame) -> DataFrame:
        predictions = read_table(reports.sparkSession, data_dir, "run_predictions")
        actuals = reports.where(in_prediction_range & (F.col("sales") >= 0))
        joined = actuals.join(
            get_valid_predictions(predictions.where(in_row_id_range(actuals))), "row_id"
        )
        loss = squared_error(F.col("sales"), from_log(F.col("prediction")))
        return joined.select(*group_keys, F.lit(1).alias("n_rows"), loss.alias("loss"))

    loss_totals = _stream_day_reports(
        spark,
        data_dir,
        workspace,
        pace,
        name="forecast_error",
        schema="suite STRING, random_state BIGINT, sale_date DATE, n_rows BIGINT, loss DOUBLE",
        prepare=compute_squared_errors,
        merge=partial(add_up, keys=group_keys),
    )
    return loss_totals.select(
        *group_keys, "n_rows", F.sqrt(F.col("loss") / F.col("n_rows")).alias("error")
    )
