"""Sales jobs: distributions, seasonality, and the effects of holidays, promotions and weather."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.features.panel import read_trading_days
from tillcast.features.weather import WEATHER_INPUTS, with_weather
from tillcast.functions.numbers import finite, pearson, total
from tillcast.operators.histogram import compute_histograms
from tillcast.operators.months import fill_missing_months
from tillcast.operators.profile import correlation_matrix
from tillcast.operators.quantiles import QUARTILES, compute_box_plot_stats
from tillcast.operators.reshape import add_up, to_long, value_counts
from tillcast.operators.skew import lookup
from tillcast.plans.history import History
from tillcast.sources.folders import materialize
from tillcast.sources.tables import read_table


def sales_histograms(
    spark: SparkSession,
    data_dir: str,
    bins: int = 150,
    *,
    history: History | None = None,
) -> DataFrame:
    """Compute histograms of daily sales and customers, for all days and for open days only.

    Returns one row per series and bin. Comparing the two variants shows how much of the peak at
    zero is due to closed days.
    """

    def count_values(df: DataFrame, name: str) -> DataFrame:
        series = {
            name: F.col(name),
            f"open_{name}": F.when(F.col("is_open") == 1, F.col(name)),
        }
        return value_counts(df, [], series, "n")

    history = history or History.read(spark, data_dir)
    sales_counts_df = count_values(history.by_sales, "sales")
    return compute_histograms(
        sales_counts_df.union(count_values(history.by_customers, "customers")), bins
    )


def sales_customers_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of daily sales and customers.

    Customer counts are unknown at prediction time, but a strong correlation makes their historical
    medians useful features.
    """
    daily_df = read_table(spark, data_dir, "store_days")
    return correlation_matrix(daily_df.select("sales", "customers"))


def sales_customers_density(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Compute a 2D histogram of customers and sales on trading days, as a scalable scatter plot.

    Both axes are logarithmic, with ``bins`` bins per order of magnitude.
    """
    daily_df = read_trading_days(spark, data_dir).where(F.col("customers") > 0)
    axes = ("customers", "sales")
    bins_df = daily_df.groupBy(
        *[F.floor(bins * F.log10(name)).alias(name) for name in axes]
    ).count()
    lower_bounds = [
        F.pow(10.0, F.col(name) / bins).alias(f"{name}_from") for name in axes
    ]
    return bins_df.select(*lower_bounds, F.col("count").alias("n_rows"))


def sales_box_stats(
    spark: SparkSession, data_dir: str, *, history: History | None = None
) -> DataFrame:
    """Compute box plot statistics of sales by holiday, promotion and weekday.

    Returns one row per factor and value, with exact quartiles. Holidays are compared on days with
    positive sales and promotions on open days, so that closures do not mask their effect.
    """
    filters = {
        "state_holiday": F.col("sales") > 0,
        "school_holiday": F.col("sales") > 0,
        "promo": F.col("is_open") == 1,
        "day_of_week": F.lit(True),
    }
    factors = {
        name: F.when(cond, F.col(name).cast("string")) for name, cond in filters.items()
    }
    sales_df = (history or History.read(spark, data_dir)).by_sales.dropna(
        subset=["sales"]
    )
    counts_df = (
        to_long(sales_df, ["sales", "n"], factors, "factor", "factor_value")
        .groupBy("factor", "factor_value", F.col("sales").alias("value"))
        .agg(F.sum("n").alias("n"))
    )
    return compute_box_plot_stats(materialize(counts_df), ["factor", "factor_value"])


def approx_sales_quartiles(
    spark: SparkSession, data_dir: str, accuracy: int = 5000
) -> DataFrame:
    """Estimate sales quartiles per weekday, with a relative rank error of about ``1 / accuracy``.

    Needs a single scan and no shuffle of values, so use it when ``sales_box_stats`` is too
    expensive. Counts, minimums and maximums are still exact.
    """
    daily_df = read_table(spark, data_dir, "store_days").dropna(
        subset=["sales", "day_of_week"]
    )
    quartiles = F.percentile_approx(
        F.col("sales").cast("double"), [*QUARTILES.values()], accuracy
    )
    return daily_df.groupBy("day_of_week").agg(
        F.count("*").alias("n_rows"),
        F.min("sales").alias("min_sales"),
        F.max("sales").alias("max_sales"),
        *[quartiles[index].alias(name) for index, name in enumerate(QUARTILES)],
    )


def open_share_by_weekday(
    spark: SparkSession, data_dir: str, *, history: History | None = None
) -> DataFrame:
    """Compute the open and closed shares per weekday. Null flags count toward the denominator."""
    sales_df = (history or History.read(spark, data_dir)).by_sales.dropna(
        subset=["day_of_week"]
    )
    weekday_total = F.sum("n_rows").over(Window.partitionBy("day_of_week"))
    return (
        sales_df.groupBy("day_of_week", "is_open")
        .agg(F.sum("n").alias("n_rows"))
        .withColumn("share", F.col("n_rows") / weekday_total)
        .where(F.col("is_open").isNotNull())
    )


def sales_by_holiday_and_promo(
    spark: SparkSession, data_dir: str, *, history: History | None = None
) -> DataFrame:
    """Sum sales for every combination of state holiday, school holiday and promotion.

    Rows missing any of the three flags are dropped. Flag values are not normalized, so nonstandard
    values form separate groups.
    """
    flag_cols = ["state_holiday", "school_holiday", "promo"]
    sales_df = (history or History.read(spark, data_dir)).by_sales.dropna(
        subset=flag_cols
    )
    total_sales = total(F.col("sales") * F.col("n"))
    return sales_df.groupBy(*flag_cols).agg(
        F.sum("n").alias("n_rows"), total_sales.alias("sales")
    )


def sales_per_customer_by_promo(
    spark: SparkSession, data_dir: str, *, history: History | None = None
) -> DataFrame:
    """Compare mean daily sales per customer with and without a promotion.

    Shows whether promotions increase basket size or only foot traffic. Days without customers are
    excluded because their ratio is undefined.
    """
    customers_df = (history or History.read(spark, data_dir)).by_customers.where(
        F.col("promo").isin(0, 1)
    )
    n_ratios = total(F.when(F.col("customers") != 0, F.col("n_sales")))
    mean_ratio = F.try_divide(F.sum(F.try_divide("sales_sum", "customers")), n_ratios)
    return customers_df.groupBy("promo").agg(
        n_ratios.alias("n_ratios"), mean_ratio.alias("mean_sales_per_customer")
    )


def monthly_totals(
    spark: SparkSession, data_dir: str, *, history: History | None = None
) -> DataFrame:
    """Sum chain-wide sales and customers per calendar month, including months with no data.

    Only days with positive sales are included. Each month is identified by its month-end date.
    """
    trading_df = (history or History.read(spark, data_dir)).trading.drop("store")
    return fill_missing_months(add_up(trading_df, ["month_end"]))


def monthly_totals_by_segment(
    spark: SparkSession, data_dir: str, *, history: History | None = None
) -> DataFrame:
    """Sum monthly sales per store type and per assortment, including months with no data.

    Each segment spans its own first to last month with sales. Stores with an unknown store type or
    assortment are excluded from that breakdown.
    """
    segments = {name: F.col(name) for name in ("store_type", "assortment")}
    trading_df = (history or History.read(spark, data_dir)).trading.drop("customers")
    stores_df = read_table(spark, data_dir, "stores")
    store_months_df = add_up(trading_df, ["store", "month_end"]).join(
        stores_df, "store"
    )
    keys = ["segment", "segment_value"]
    by_segment_df = to_long(
        store_months_df, ["month_end", "n_rows", "sales"], segments, *keys
    )
    return fill_missing_months(add_up(by_segment_df, [*keys, "month_end"]), keys)


def seasonal_index(
    spark: SparkSession, data_dir: str, *, history: History | None = None
) -> DataFrame:
    """Compute a seasonal index normalized for store size: sales as a percentage of the store mean.

    Returns one row per year and month, over days with positive sales. Unlike totals, the index is
    not distorted by store openings, closures or missing data.
    """
    month_end = F.col("month_end")
    store_window = Window.partitionBy("store")
    store_mean = F.sum("sales").over(store_window) / F.sum("n_rows").over(store_window)
    month_cols = F.year(month_end).alias("calendar_year"), F.month(month_end).alias(
        "month_of_year"
    )
    history = history or History.read(spark, data_dir)
    return (
        history.trading.groupBy("store", *month_cols)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(F.col("sales").cast("double")).alias("sales"),
        )
        .withColumn("relative", 100 * F.col("sales") / store_mean)
        .groupBy("calendar_year", "month_of_year")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("relative") / F.sum("n_rows")).alias("relative_sales"),
        )
    )


def sales_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate temperature and precipitation with sales relative to the store mean, per state.

    Returns one row per state and measure, over trading days with weather data. Shows whether the
    weather features are worth maintaining.
    """
    daily_df = read_trading_days(spark, data_dir).select(
        "row_id", "store", "sale_date", "sales"
    )
    means_df = daily_df.groupBy("store").agg(F.avg("sales").alias("mean_sales"))
    stores_df = materialize(
        means_df.join(read_table(spark, data_dir, "store_states"), "store")
    )
    with_state_df = lookup(daily_df, stores_df, ["store"], ["row_id"])
    joined_df = with_weather(
        with_state_df, read_table(spark, data_dir, "weather_days"), ["row_id"]
    )
    normalized_df = joined_df.withColumn(
        "relative", 100 * (F.col("sales") / F.col("mean_sales"))
    )
    measures = {name: finite(F.col(name)) for name in WEATHER_INPUTS}
    return (
        to_long(normalized_df, ["state_code", "relative"], measures, "measure", "value")
        .groupBy("state_code", "measure")
        .agg(
            F.count("*").alias("n_rows"),
            pearson(F.col("relative"), F.col("value")).alias("correlation"),
        )
    )
