"""Ordinal encoding for categorical columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillcast.operators.ordering import SO_FAR, with_running_total
from tillcast.operators.reshape import union_with_tag
from tillcast.operators.skew import lookup
from tillcast.sources.folders import materialize

MISSING_CODE = -1


def build_dictionary(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct values of string or integer columns, with their codes and counts.

    A code is the value's 0-based rank in its column, so it depends on neither frequency nor row
    order. Null maps to ``MISSING_CODE``.

    Args:
        sources: Mapping from column name to the DataFrame that contains the column.
    """

    def count_values(name: str, df: DataFrame) -> DataFrame:
        is_integral = isinstance(df.schema[name].dataType, IntegralType)
        return (
            df.groupBy(name)
            .agg(F.count("*").alias("n_rows"))
            .select(
                (F.col(name) if is_integral else F.lit(None))
                .cast("long")
                .alias("number"),
                F.col(name).cast("string").alias("column_value"),
                "n_rows",
            )
        )

    counts = union_with_tag(
        {name: count_values(name, df) for name, df in sources.items()}, "column_name"
    )
    is_not_null = F.col("column_value").isNotNull().cast("int")
    order_by = ["number", "column_value"]
    ranked = with_running_total(
        materialize(counts), is_not_null, ["column_name"], order_by
    )
    code = (F.col(SO_FAR) + MISSING_CODE).cast("int").alias("code")
    return ranked.select("column_name", code, "column_value", "n_rows")


def encode(
    df: DataFrame,
    dictionary: DataFrame,
    columns: Sequence[str],
    salt_cols: Sequence[str],
) -> DataFrame:
    """Replace the values of ``columns`` with their codes from a materialized dictionary.

    Nulls and unseen values map to ``MISSING_CODE``.
    """
    output_cols = df.columns
    for name in columns:
        value = F.col("column_value").try_cast(df.schema[name].dataType).alias(name)
        codes = dictionary.where(F.col("column_name") == name)
        df = lookup(
            df, codes.select(value, F.col("code").alias("_code")), [name], salt_cols
        )
        df = df.withColumn(name, F.coalesce("_code", F.lit(MISSING_CODE))).select(
            *output_cols
        )
    return df
