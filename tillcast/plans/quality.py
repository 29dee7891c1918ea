"""Data quality jobs: profile and validate the input tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillcast.functions.calendar import NO_STATE_HOLIDAY
from tillcast.functions.numbers import finite, total
from tillcast.operators import profile
from tillcast.operators.quantiles import quantiles_from_counts
from tillcast.operators.reshape import union_by_name, union_with_tag, value_counts
from tillcast.operators.runs import find_date_gaps
from tillcast.plans.history import FLAG_COLUMNS, History
from tillcast.settings import DEFAULT_SETTINGS, FeatureSettings
from tillcast.sources.folders import materialize
from tillcast.sources.records import create_arrow_dataframe
from tillcast.sources.tables import read_table

DAY_TABLES = ("store_days", "future_days")

# Primary key of each profiled table.
PRIMARY_KEYS = {"store_days": "row_id", "future_days": "id", "stores": "store"}


def _report_per_table(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    report: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    reports = {name: report(read_table(spark, data_dir, name)) for name in names}
    return union_with_tag(reports, "table_name")


def _report_on_day_tables(
    spark: SparkSession,
    data_dir: str,
    past: DataFrame,
    report: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``report`` to both daily tables, with each row weighted by its record count ``n``."""
    future_df = read_table(spark, data_dir, "future_days").withColumn("n", F.lit(1))
    return union_with_tag(
        dict(zip(DAY_TABLES, map(report, (past, future_df)))), "table_name"
    )


def _count_days_where(condition: Column) -> Column:
    return total(F.when(condition, F.col("n")))


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns with missing values in the history, future and store tables.

    Returns one row per affected column. Null and NaN count as missing; empty strings do not. Models
    treat missing feature values as 0, so check this report first for any new dataset.
    """
    return (
        _report_per_table(spark, data_dir, PRIMARY_KEYS, profile.fault_counts)
        .where(F.col("n_missing") > 0)
        .select("table_name", "column_name", "n_missing", "n_rows")
    )


def cardinality_report(
    spark: SparkSession, data_dir: str, *, history: History | None = None
) -> DataFrame:
    """Count the distinct values in every column of the history, future and store tables.

    Returns one row per column, with all missing values counted as a single value. A flag with more
    than three values, or a high-cardinality code, suggests inconsistent encoding.
    """
    history = history or History.read(spark, data_dir)
    preaggregated = dict.fromkeys([*FLAG_COLUMNS, "sales"], history.by_sales)
    preaggregated |= {"customers": history.by_customers, "store": history.by_store}
    reports = {
        name: profile.count_distinct_values(
            read_table(spark, data_dir, name),
            [key],
            preaggregated if name == "store_days" else None,
        )
        for name, key in PRIMARY_KEYS.items()
    }
    return union_with_tag(reports, "table_name")


def approx_cardinality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column in a single scan per table.

    Use this instead of ``cardinality_report`` when shuffling every distinct value is too expensive.
    Row counts are still exact.
    """
    return _report_per_table(
        spark, data_dir, PRIMARY_KEYS, profile.approx_distinct_counts
    )


def key_coverage(
    spark: SparkSession, data_dir: str, *, history: History | None = None
) -> DataFrame:
    """Check referential integrity of the history and future tables against the store master data.

    Returns one row per table. An unmatched store still gets a forecast, but without its store type,
    competitor and campaign features.
    """
    master_df = read_table(spark, data_dir, "stores").select(
        "store", F.lit(True).alias("listed")
    )
    is_unmatched = F.col("listed").isNull()

    def compute_coverage(df: DataFrame) -> DataFrame:
        stores_df = (
            df.groupBy("store")
            .agg(F.sum("n").alias("n"))
            .join(master_df, "store", "left")
        )
        return stores_df.agg(
            F.count("*").alias("n_stores"),
            F.count_if(is_unmatched).alias("n_unknown_stores"),
            _count_days_where(is_unmatched).alias("n_unknown_rows"),
            (F.count_if(is_unmatched) == 0).alias("covered"),
        )

    history = history or History.read(spark, data_dir)
    return _report_on_day_tables(spark, data_dir, history.by_store, compute_coverage)


def flag_rates(
    spark: SparkSession, data_dir: str, *, history: History | None = None
) -> DataFrame:
    """Compare the shares of open, promotion and holiday rows in the history and future tables.

    Any value other than the exact "no holiday" code counts as a holiday, to expose invalid flags.
    """
    flag_totals = {
        "open_share": total(F.col("is_open") * F.col("n")),
        "promo_share": total(F.col("promo") * F.col("n")),
        "state_holiday_share": _count_days_where(
            ~F.col("state_holiday").eqNullSafe(NO_STATE_HOLIDAY)
        ),
        "school_holiday_share": _count_days_where(
            ~F.col("school_holiday").eqNullSafe(0)
        ),
    }
    shares = [
        F.try_divide(expr, F.sum("n")).alias(name) for name, expr in flag_totals.items()
    ]
    history_df = (history or History.read(spark, data_dir)).by_sales
    return _report_on_day_tables(
        spark,
        data_dir,
        history_df,
        lambda df: df.agg(total("n").alias("n_rows"), *shares),
    )


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date range and average rows per date of the history and future tables.

    Returns one row per table. The future table should start where the history ends and have a
    similar number of rows per date.
    """

    def summarize_dates(df: DataFrame) -> DataFrame:
        date_counts_df = df.groupBy("sale_date").count()
        return date_counts_df.agg(
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
            F.count("*").alias("n_dates"),
            total("count").alias("n_rows"),
            F.avg("count").alias("rows_per_date"),
        )

    return _report_per_table(spark, data_dir, DAY_TABLES, summarize_dates)


def store_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each store's history deviates from the expected grain of one row per day.

    Holiday windows span missing dates and events are split by them, so long gaps change the meaning
    of these features.
    """
    return find_date_gaps(
        read_table(spark, data_dir, "store_days"), ["store"], "sale_date"
    )


def describe_columns(
    spark: SparkSession, data_dir: str, *, history: History | None = None
) -> DataFrame:
    """Compute summary statistics for numeric store attributes and for daily sales and customers.

    Returns one row per column, computed over finite values, with exact quartiles. The value range
    exposes invalid years and negative amounts.
    """
    stores_df = read_table(spark, data_dir, "stores").drop("store")
    numeric_cols = [
        field.name
        for field in stores_df.schema
        if isinstance(field.dataType, NumericType)
    ]
    table_cols = {"stores": numeric_cols, "store_days": ["sales", "customers"]}

    def count_values(
        df: DataFrame, columns: Sequence[str], weight_col: str | None
    ) -> DataFrame:
        series = {name: finite(F.col(name).cast("double")) for name in columns}
        return value_counts(df, [], series, weight_col)

    history = history or History.read(spark, data_dir)
    daily_df = count_values(history.by_sales, ["sales"], "n").union(
        count_values(history.by_customers, ["customers"], "n")
    )
    keys = ["table_name", "column_name"]
    counts_by_table = {
        "stores": count_values(stores_df, numeric_cols, None),
        "store_days": daily_df,
    }
    counts_df = union_with_tag(counts_by_table, "table_name")
    stats_df = profile.describe_counts(
        materialize(counts_df.toDF(*keys, "value", "n")), keys
    )
    records = [
        dict(zip(keys, (table, name)))
        for table in table_cols
        for name in table_cols[table]
    ]
    columns_df = create_arrow_dataframe(
        spark, records, "table_name STRING, column_name STRING"
    )
    return columns_df.join(stats_df, keys, "left").fillna(0, ["n_values"])


def closed_sales_check(
    spark: SparkSession, data_dir: str, *, history: History | None = None
) -> DataFrame:
    """Check that sales on closed days sum to zero.

    Amounts can cancel out, so the single result row also counts closed days with nonzero sales.
    """
    closed_df = (history or History.read(spark, data_dir)).by_sales.where(
        F.col("is_open") == 0
    )
    closed_sales = total(F.col("sales") * F.col("n"))
    return closed_df.agg(
        total("n").alias("n_closed"),
        closed_sales.alias("closed_sales"),
        _count_days_where(F.col("sales") != 0).alias("n_with_sales"),
        (closed_sales == 0).alias("passed"),
    )


def zero_sales_audit(
    spark: SparkSession, data_dir: str, *, history: History | None = None
) -> DataFrame:
    """Audit the days on which a store was open but had zero sales.

    Three rows with ``flag_value`` "all" hold the totals; the rest break the days down by promotion
    and holiday. If such days are rare and scattered, it is reasonable to impute them as outliers.
    """
    history = history or History.read(spark, data_dir)
    zero_sales_df = history.by_sales.where(
        (F.col("is_open") == 1) & (F.col("sales") == 0)
    )
    by_store_df = (
        history.by_store.where("idle").groupBy("store").agg(F.sum("n").alias("count"))
    )
    overall_df = by_store_df.agg(
        total("count").alias("rows"),
        F.count("*").alias("stores"),
        F.zeroifnull(F.max("count")).alias("most_in_one_store"),
    )
    flags = {
        name: F.col(name).cast("string")
        for name in ("promo", "state_holiday", "school_holiday")
    }
    by_flag_df = value_counts(zero_sales_df, [], flags, "n").toDF(
        "measure", "flag_value", "n"
    )
    totals_df = overall_df.unpivot([], None, "measure", "n").withColumn(
        "flag_value", F.lit("all")
    )
    return union_by_name([by_flag_df, totals_df])


def history_spot_checks(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute baseline statistics on the raw history for validating the imputed feature matrix.

    Returns a single row with the zero-sales day counts, overall and strictly before the cutoff, and
    the exact median of all positive sales.
    """
    daily_df = read_table(spark, data_dir, "store_days")
    is_zero = F.col("sales") == 0
    is_zero_pre_cutoff = is_zero & (F.col("sale_date") < settings.cutoff)
    count_exprs: dict[str, Column] = {
        "n_rows": F.count("*"),
        "n_zero": F.count_if(is_zero),
        "n_open_zero": F.count_if(is_zero & (F.col("is_open") == 1)),
        "n_early_zero": F.count_if(is_zero_pre_cutoff),
        "n_early_zero_with_customers": F.count_if(
            is_zero_pre_cutoff & F.col("customers").isNotNull()
        ),
    }
    counts_df = materialize(
        daily_df.groupBy("sales").agg(
            *[expr.alias(name) for name, expr in count_exprs.items()]
        )
    )
    positive_counts_df = counts_df.where(F.col("sales") > 0).select(
        F.lit("sales").alias("series"),
        F.col("sales").alias("value"),
        F.col("n_rows").alias("n"),
    )
    median_df = quantiles_from_counts(positive_counts_df, ["series"], {"median": 0.5})
    return union_by_name([counts_df, median_df]).agg(
        *[total(name).alias(name) for name in count_exprs],
        F.max("median").alias("median_positive_sales"),
    )
