"""Strict parsing of raw delimited files whose column order and quoting vary between files.

Spark's CSV reader applies one column order to all files and silently repairs malformed quotes.
This module parses each line against its own file's header and either accepts it or quarantines it
with a reason. Lines are parsed where they are read; only per-file header metadata is joined in.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.numbers import finite
from tillcast.operators.ordering import number_rows_by_chunk
from tillcast.operators.skew import lookup
from tillcast.sources.exports import publish_table, read_published
from tillcast.sources.folders import materialize
from tillcast.tuning import CONCURRENT_WRITERS_CONF, WIDE_ROW_CODEGEN_CONF, tuned

# Parse outcomes, in order of precedence.
OUTCOMES = ("skipped", "bad_shape", "bad_date", "bad_number", "good")
SKIPPED, BAD_SHAPE, BAD_DATE, BAD_NUMBER, GOOD = OUTCOMES

# Regex that raw values of each type must match.
_TYPE_PATTERNS = {
    "int": r"-?[0-9]++",
    "bigint": r"-?[0-9]++",
    "double": r"-?[0-9]++(?:\.[0-9]++)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


@dataclass(frozen=True)
class Field:
    """Mapping from a source header to a target column name and type.

    A value that overflows a double becomes infinite if the field is ``unbounded``, else is invalid.
    """

    header: str
    column: str
    type_name: str
    required: bool = False
    unbounded: bool = False


def read_lines(spark: SparkSession, input_dir: str, pattern: str = "*") -> DataFrame:
    """Read a directory's matching files as ``file_name``, ``line_no``, ``line_text`` rows.

    Large files are still split and read in parallel.
    """
    raw_df = spark.read.text(input_dir, lineSep="\n", pathGlobFilter=pattern)
    # Spark URI-encodes file names. Escape literal plus signs so they are not decoded as spaces.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    lines_df = raw_df.select(
        file_name.alias("file_name"),
        F.col("value").alias("line_text"),
        "_metadata.file_block_start",
    )
    numbered_df = number_rows_by_chunk(
        lines_df, "line_no", ["file_name"], F.col("file_block_start")
    )
    return numbered_df.select("file_name", "line_no", "line_text")


def parse_lines(
    lines_df: DataFrame, fields: Sequence[Field], separator: str = ","
) -> DataFrame:
    """Parse each non-header line into typed ``fields`` and a validation ``outcome``.

    Quoting follows RFC 4180 within a line. One trailing carriage return is dropped and whitespace
    is not trimmed. Missing or empty fields are null.
    """
    text = F.regexp_replace("line_text", r"\r\z", "")
    split_df = lines_df.withColumn("text", text).withColumn(
        "cells", _split_fields(F.col("text"), separator)
    )
    headers_df = materialize(
        _resolve_field_positions(split_df.where(F.col("line_no") == 1), fields)
    )
    records_df = lookup(
        split_df.where(F.col("line_no") != 1), headers_df, ["file_name"], ["line_no"]
    )

    shape_outcome = (
        F.when(F.coalesce("text", F.lit("")) == "", SKIPPED)
        .when(F.array_size("cells") == F.col("width"), None)
        .otherwise(BAD_SHAPE)
    )
    raw_values = F.transform(
        "places", lambda position: _unquote_field(F.get("cells", position))
    )
    extracted_df = records_df.select(
        *lines_df.columns, shape_outcome.alias("shape"), raw_values.alias("values")
    )

    typed_columns = {}
    error_conditions = {BAD_DATE: F.lit(False), BAD_NUMBER: F.lit(False)}
    for index, field in enumerate(fields):
        raw_value = F.get("values", index)
        typed_columns[field.column] = _cast_field(raw_value, field)
        is_invalid = F.isnull(field.column) & (field.required or F.isnotnull(raw_value))
        error_conditions[
            BAD_DATE if field.type_name == "date" else BAD_NUMBER
        ] |= is_invalid
    error_outcomes = [
        F.when(is_invalid, reason) for reason, is_invalid in error_conditions.items()
    ]
    outcome = F.coalesce("shape", *error_outcomes, F.lit(GOOD)).alias("outcome")
    return extracted_df.withColumns(typed_columns).select(
        *lines_df.columns, outcome, *typed_columns
    )


def publish_lines(parsed_df: DataFrame, location: str) -> DataFrame:
    """Write parsed lines in one pass, partitioned by outcome, and return the valid rows.

    Rejected lines retain their raw text along with their file name and line number.
    """
    outcome = F.col("outcome")
    output_df = parsed_df.withColumn(
        "line_text", F.when(outcome != GOOD, F.col("line_text"))
    )
    with tuned(parsed_df.sparkSession, WIDE_ROW_CODEGEN_CONF | CONCURRENT_WRITERS_CONF):
        publish_table(output_df, location, split_by="outcome")
    return read_published(parsed_df.sparkSession, location, part=GOOD)


def _resolve_field_positions(
    headers_df: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Return each file's column count and the indexes of ``fields``, with -1 for missing ones."""
    header_names = F.transform("cells", _unquote_field)
    expected_names = F.lit([field.header for field in fields])
    positions = F.transform(
        expected_names,
        lambda name: (F.array_position(header_names, name) - 1).cast("int"),
    )
    n_columns = F.when(F.col("text") != "", F.array_size("cells"))
    return headers_df.select(
        "file_name", n_columns.alias("width"), positions.alias("places")
    )


def _split_fields(text: Column, separator: str) -> Column:
    """Split a line into fields, preserving quotes. Return null for a stray or unclosed quote."""
    sep_pattern = re.escape(separator)
    # Possessive quantifiers keep matching linear and prevent stack overflows on long lines.
    field_pattern = rf'"[^"]*+(?:""[^"]*+)*+"|[^"{sep_pattern}]*+'
    is_well_formed = text.rlike(
        rf"\A(?:{field_pattern})(?:{sep_pattern}(?:{field_pattern}))*+\z"
    )
    terminated_text = F.concat(text, F.lit(separator))
    return F.when(~text.contains('"'), F.split(text, sep_pattern, -1)).when(
        is_well_formed,
        F.regexp_extract_all(
            terminated_text, F.lit(f"({field_pattern}){sep_pattern}"), 1
        ),
    )


def _unquote_field(cell: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes. Return null for an empty field."""
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unquoted)
        .otherwise(cell)
    )


def _cast_field(text: Column, field: Field) -> Column:
    """Cast text to the field's type. Return null if it is malformed or out of range."""
    type_name = field.type_name
    if type_name == "string":
        return text
    value = F.when(
        text.rlike(rf"\A{_TYPE_PATTERNS[type_name]}\z"), text.try_cast(type_name)
    )
    return finite(value) if type_name == "double" and not field.unbounded else value
