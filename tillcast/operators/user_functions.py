"""Apply user-defined Python functions to Spark DataFrames.

A group may be far too large for one task, so grouped functions run in two passes. Spark first
computes the requested *statistics* for each group. The function is then called on *chunks* of the
group, and every call receives the statistics of the entire group.

There is no general way to split the input of an arbitrary function, so the caller chooses a *split
strategy*. It applies to every group, and the job fails if it cannot reproduce the unsplit result.
"""

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.operators.ordering import with_row_number
from tillcast.operators.skew import get_group_limit, lookup, require_within_limit
from tillcast.operators.summaries import (
    N_ROWS,
    Expression,
    Statistics,
    Series,
    as_column,
    summarise,
)
from tillcast.sources.folders import materialize, working_tables
from tillcast.tuning import (
    SHUFFLE_CLEANUP_CONF,
    ROWS_PER_PARTITION,
    get_shuffle_conf,
    tuned,
)

RowFunction = Callable[[dict], Mapping[str, object]]
GroupFunction = Callable[..., pd.DataFrame]

# The input rows and the group summaries, each replicated to every chunk that needs them.
_Chunks = tuple[DataFrame, DataFrame]
_ChunkFunction = Callable[[pa.Table], pa.Table]

_PIECE = "_part"
_N_PIECES = "_n_parts"
_OWN = "_own"
_POSITION = "_position"
# Non-integer types that NumPy and Arrow convert to the same Python values.
_PRIMITIVE_TYPES = (
    pa.bool_(),
    pa.float64(),
    pa.string(),
    pa.date32(),
    pa.timestamp("us"),
)

# Serialize this module with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _call_once(call: _ChunkFunction, piece: pa.Table) -> pa.Table:
    return call(piece)


def _stringify_nested_columns(table: pa.Table) -> pa.Table:
    """Convert nested columns to strings so that the table can be sorted by every column."""
    columns = [
        (
            pa.array(map(repr, column.to_pylist()), pa.string())
            if pa.types.is_nested(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, table.column_names)


def _tables_match(expected: pa.Table, actual: pa.Table) -> bool:
    """Return whether two tables are equal, ignoring row order and floating-point error."""
    if expected.equals(actual):
        return True
    expected, actual = _stringify_nested_columns(expected), _stringify_nested_columns(
        actual
    )
    sort_fields = sorted(
        expected.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    order = [(field.name, "ascending") for field in sort_fields]
    return expected.num_rows == actual.num_rows and all(
        (
            np.allclose(left, right, rtol=1e-9, atol=1e-15, equal_nan=True)
            if pa.types.is_floating(left.type)
            else left.equals(right)
        )
        for left, right in zip(
            expected.sort_by(order).columns, actual.sort_by(order).columns
        )
    )


def _verify_split_invariance(
    evaluate: Callable, full_input: object, splits: Sequence, suggestion: str
) -> pa.Table:
    """Evaluate ``full_input``, raising if it has multiple ``splits`` and their result differs."""
    result = evaluate(full_input)
    if len(splits) > 1 and not _tables_match(
        result, pa.concat_tables(map(evaluate, splits))
    ):
        raise ValueError(
            "The function's result depends on which rows it is given together. Pass what it needs "
            f"of the other rows as figures, or {suggestion}."
        )
    return result


def _call_and_verify(call: _ChunkFunction, piece: pa.Table) -> pa.Table:
    splits = [
        split for split in (piece[:1], piece[1::2], piece[2::2]) if split.num_rows
    ]
    return _verify_split_invariance(
        call, piece, splits, "choose another cut than ByRows"
    )


def _split_range(indices: range) -> list[range]:
    """Split a range after its first element, at its midpoint and before its last element."""
    boundaries = {
        indices.start,
        indices.start + 1,
        indices[len(indices) // 2],
        indices[-1],
        indices.stop,
    }
    return [range(*bounds) for bounds in pairwise(sorted(boundaries))]


def _call_on_row_window(
    call: _ChunkFunction, piece: pa.Table, preceding: int, following: int, verify: bool
) -> pa.Table:
    table, (owned_indices,) = (
        piece.drop_columns([_OWN, _POSITION]),
        piece[_OWN].to_numpy().nonzero(),
    )

    def evaluate(indices: range) -> pa.Table:
        start = max(0, indices.start - preceding)
        window = table[start : indices.stop + following]
        if (result := call(window)).num_rows != window.num_rows:
            raise ValueError(
                "With ByWindow, a function must return one row for each that it gets"
            )
        return result.slice(indices.start - start, len(indices))

    full_range = range(owned_indices[0], owned_indices[-1] + 1)
    return _verify_split_invariance(
        evaluate,
        full_range,
        _split_range(full_range) if verify else [],
        "widen the window",
    )


def _call_on_period(
    call: _ChunkFunction, piece: pa.Table, overlap_days: int, verify: bool
) -> pa.Table:
    table = piece.drop_columns(_OWN)
    owned_dates = piece["sale_date"].filter(piece[_OWN]).unique()
    days, owned_days = (
        array.to_numpy(zero_copy_only=False)
        for array in (table["sale_date"], owned_dates)
    )

    def evaluate(indices: range) -> pa.Table:
        start = days.searchsorted(owned_days[indices.start] - overlap_days)
        end = days.searchsorted(owned_days[indices[-1]] + overlap_days, "right")
        result = call(table[start:end])
        return result.filter(
            pc.is_in(result["sale_date"], owned_dates[indices.start : indices.stop])
        )

    full_range = range(len(owned_dates))
    return _verify_split_invariance(
        evaluate,
        full_range,
        _split_range(full_range) if verify else [],
        "widen the overlap",
    )


def _sortable_columns(df: DataFrame) -> list[Column]:
    """Return all columns, casting maps and variants to strings so Spark can hash and sort them."""
    return [
        df[name].cast("string") if "map<" in dtype or "variant" in dtype else df[name]
        for name, dtype in df.dtypes
    ]


@dataclass(frozen=True, kw_only=True)
class ByRows:
    """Split strategy for functions that depend only on each row and its group's statistics.

    Supports groups of any size. Each call receives up to roughly ``spark.tillcast.maxGroupRows``
    rows of a group, even if they are all duplicates.

    Attributes:
        verify: Also run each chunk as three splits, and fail if the result changes. A function that
            sums or shifts its input rows then fails on even the smallest test, instead of giving
            wrong results on the first large group. This doubles the function's work.
    """

    verify: bool = True

    @property
    def run(self) -> Callable[[_ChunkFunction, pa.Table], pa.Table]:
        """The callable that a task uses to evaluate a chunk."""
        return _call_and_verify if self.verify else _call_once

    def pieces(
        self, df: DataFrame, summary_df: DataFrame, keys: Sequence[str]
    ) -> _Chunks:
        """Assign the rows of large groups to chunks by their position within the partition.

        Hashing row values would put duplicates in the same chunk. Only the rows of large groups
        are sorted first, which keeps task retries deterministic regardless of input order.
        """
        n_chunks = F.ceil(F.col(N_ROWS) / get_group_limit(df.sparkSession))
        chunk_stats_df = summary_df.withColumn(
            _PIECE, F.explode(F.sequence(F.lit(0), n_chunks - 1))
        )
        large_groups_df = summary_df.where(n_chunks > 1).select(
            *keys, n_chunks.alias(_N_PIECES)
        )
        if large_groups_df.isEmpty():
            return df.withColumn(_PIECE, F.lit(0).cast("long")), chunk_stats_df
        columns = _sortable_columns(df)
        joined_df = lookup(df, materialize(large_groups_df), keys, columns)
        chunk_id = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.col(_N_PIECES))
        is_large = F.col(_N_PIECES).isNotNull()
        sorted_df = joined_df.where(is_large).sortWithinPartitions(
            F.xxhash64(*columns), *columns
        )
        unsplit_df = joined_df.where(~is_large).withColumn(
            _PIECE, F.lit(0).cast("long")
        )
        return (
            sorted_df.withColumn(_PIECE, chunk_id).union(unsplit_df)[
                [*df.columns, _PIECE]
            ],
            chunk_stats_df,
        )


def _with_group_position(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``_POSITION``, the 1-based row number within each group. All other columns break ties."""
    aliases = {name: f"_column_{index}" for index, name in enumerate(df.columns)}
    # The source partition ID distinguishes duplicate rows, so range partitioning can spread them.
    aliased_df = df.toDF(*aliases.values()).withColumn(
        "_source", F.spark_partition_id()
    )
    full_order = [
        *(F.asc_nulls_last(aliases[name]) for name in order),
        *_sortable_columns(aliased_df),
    ]
    numbered_df = with_row_number(
        aliased_df, _POSITION, [aliases[key] for key in keys], full_order
    )
    return numbered_df.drop("_source").toDF(*df.columns, _POSITION)


@dataclass(frozen=True)
class ByWindow:
    """Split strategy for functions over a fixed-size row window. Supports groups of any size.

    Each group is sorted and split into blocks of ``spark.tillcast.maxGroupRows`` rows. Each call
    receives a block plus its surrounding rows, and must return one row per input row, in order.

    Attributes:
        preceding, following: The number of rows before and after a row that its result may use.
        order: The columns to sort by, ascending with nulls last. The other columns break ties.
        verify: Also run each block as four splits, each with only its surrounding rows, and fail
            if the result changes. This catches functions that read beyond the declared window.
    """

    preceding: int = 0
    following: int = 0
    order: Sequence[str] = ("sale_date", "row_id")
    verify: bool = True

    def __post_init__(self):
        if min(self.preceding, self.following) < 0:
            raise ValueError(
                "The numbers of preceding and following rows must not be negative"
            )

    @property
    def run(self) -> Callable[[_ChunkFunction, pa.Table], pa.Table]:
        """The callable that a task uses to evaluate a chunk."""
        window_bounds = {"preceding": self.preceding, "following": self.following}
        return partial(_call_on_row_window, **window_bounds, verify=self.verify)

    def pieces(
        self, df: DataFrame, summary_df: DataFrame, keys: Sequence[str]
    ) -> _Chunks:
        """Assign each row to its own block and to any adjacent block whose windows include it."""
        block_size = max(
            get_group_limit(df.sparkSession), self.preceding + self.following
        )

        def get_block_id(position: str, offset: int = 0) -> Column:
            return F.expr(f"greatest({position} - 1 + {offset}, 0) div {block_size}")

        block_ids = F.sequence(
            get_block_id(_POSITION, -self.following),
            get_block_id(_POSITION, self.preceding),
        )
        chunks_df = _with_group_position(df, keys, self.order).withColumn(
            _PIECE, F.explode(block_ids)
        )
        return (
            chunks_df.withColumn(_OWN, F.col(_PIECE) == get_block_id(_POSITION)),
            summary_df.withColumn(
                _PIECE, F.explode(F.sequence(F.lit(0), get_block_id(N_ROWS)))
            ),
        )


@dataclass(frozen=True)
class ByPeriod:
    """Split strategy for functions that need all of a group's rows within a date window.

    Each call receives a period of ``period_days`` plus ``overlap_days`` on either side. Its result
    must include ``sale_date`` and is filtered to the period's dates on which the group has rows.
    The job fails up front if any call would exceed the group limit.

    Attributes:
        verify: Also run each period as four splits, each with its own overlap, and fail if the
            result changes. This catches functions that read beyond the overlap.
    """

    period_days: int = 28
    overlap_days: int = 0
    verify: bool = True

    @property
    def run(self) -> Callable[[_ChunkFunction, pa.Table], pa.Table]:
        """The callable that a task uses to evaluate a chunk."""
        return partial(
            _call_on_period, overlap_days=self.overlap_days, verify=self.verify
        )

    def pieces(
        self, df: DataFrame, summary_df: DataFrame, keys: Sequence[str]
    ) -> _Chunks:
        """Assign each row to its own period and to any period whose overlap includes it."""

        def get_period_id(offset: int) -> Column:
            return F.floor((F.unix_date("sale_date") + offset) / self.period_days)

        period_ids = F.sequence(
            get_period_id(-self.overlap_days), get_period_id(self.overlap_days)
        )
        chunks_df = df.withColumn(_PIECE, F.explode_outer(period_ids))
        sizes_df = materialize(
            chunks_df.groupBy(*keys, _PIECE).agg(F.count("*").alias(N_ROWS))
        )
        require_within_limit(
            sizes_df.drop(_PIECE), "Shorten the period, or use ByRows or ByWindow"
        )
        return (
            chunks_df.withColumn(_OWN, F.col(_PIECE).eqNullSafe(get_period_id(0))),
            lookup(sizes_df.drop(N_ROWS), summary_df, keys, [_PIECE]),
        )


@dataclass(frozen=True)
class ByDay:
    """Split strategy for functions that need a group's full time series of daily ``aggregates``."""

    aggregates: Mapping[str, Expression]

    run = staticmethod(_call_once)

    def pieces(
        self, df: DataFrame, summary_df: DataFrame, keys: Sequence[str]
    ) -> _Chunks:
        """Aggregate each group by date into one chunk, whose size is bounded by the date range."""
        agg_columns = [
            as_column(aggregate).alias(name)
            for name, aggregate in self.aggregates.items()
        ]
        daily_df = df.groupBy(*keys, "sale_date").agg(*agg_columns)
        return daily_df.withColumn(_PIECE, F.lit(0)), summary_df.withColumn(
            _PIECE, F.lit(0)
        )


@dataclass(frozen=True)
class WholeGroup:
    """Split strategy for arbitrary functions: each call receives all rows of a group.

    The job fails up front if any group exceeds the group limit.
    """

    run = staticmethod(_call_once)

    def pieces(
        self, df: DataFrame, summary_df: DataFrame, keys: Sequence[str]
    ) -> _Chunks:
        """Assign each group to a single chunk."""
        sizes_df = summary_df.select(*keys, N_ROWS)
        require_within_limit(
            sizes_df, "Use ByRows with figures, ByWindow, ByPeriod or ByDay"
        )
        return df.withColumn(_PIECE, F.lit(0)), summary_df.withColumn(_PIECE, F.lit(0))


SplitStrategy = ByRows | ByWindow | ByPeriod | ByDay | WholeGroup


def _to_pandas_series(pairs: pa.ChunkedArray) -> pd.Series:
    index, values = map(pd.arrays.ArrowExtensionArray, pc.list_flatten(pairs).flatten())
    return pd.Series(values, index)


def _arrow_to_pandas(table: pa.Table) -> pd.DataFrame:
    """Wrap Arrow columns in a pandas DataFrame without copying. Much faster than ``to_pandas``."""
    columns = zip(table.column_names, map(pd.arrays.ArrowExtensionArray, table.columns))
    return pd.DataFrame(dict(columns), copy=False)


def _pandas_to_arrow(pdf: pd.DataFrame, arrow_schema: pa.Schema) -> pa.Table:
    """Convert to Arrow, skipping the pandas metadata, which costs more than 1,000 rows of data."""
    columns = [
        pa.array(pdf[field.name], field.type, from_pandas=True)
        for field in arrow_schema
    ]
    return pa.Table.from_arrays(columns, schema=arrow_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: GroupFunction,
    schema: StructType | str,
    stats: Statistics | None = None,
    strategy: SplitStrategy | None = None,
) -> DataFrame:
    """Call ``function(chunk, **stats)`` on every chunk of every group and union the results.

    Each chunk is a pandas DataFrame whose Arrow-backed columns preserve types and nulls. It is
    sorted in the strategy's order, or else by ``sale_date`` and ``row_id`` if present. Statistics
    are passed as Python values (None for null) or pandas Series. The function must return the
    columns of ``schema``.

    Args:
        keys: The grouping columns. Rows with a null in any key bypass the function and are passed
            through, with any missing columns of ``schema`` set to null.
        strategy: Defaults to ``ByRows`` if ``stats`` are given, and to ``WholeGroup`` otherwise.
    """
    if reserved := sorted(
        {_PIECE, _N_PIECES, _OWN, _POSITION, N_ROWS} & set(df.columns)
    ):
        raise ValueError(
            f"Rename the columns {reserved}: these names are needed to cut groups"
        )
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    strategy, stats = strategy or (ByRows() if stats else WholeGroup()), stats or {}
    arrow_schema = to_arrow_schema(schema)
    run = strategy.run
    is_series_by_name = {name: isinstance(stat, Series) for name, stat in stats.items()}

    def process_chunk(piece: pa.Table, summary: pa.Table) -> pa.Table:
        def call(table: pa.Table) -> pa.Table:
            stat_values = {
                name: (
                    _to_pandas_series(summary[name])
                    if is_series
                    else summary[name][0].as_py()
                )
                for name, is_series in is_series_by_name.items()
            }
            return _pandas_to_arrow(
                function(_arrow_to_pandas(table), **stat_values), arrow_schema
            )

        # Next to a gap or a group boundary, a chunk may contain only overlap rows.
        if not piece.num_rows or (
            _OWN in piece.column_names and not pc.any(piece[_OWN]).as_py()
        ):
            return arrow_schema.empty_table()
        order = (_PIECE, _POSITION, "sale_date", "row_id")
        sorted_chunk = piece.sort_by(
            [(key, "ascending") for key in order if key in piece.column_names]
        )
        return run(call, sorted_chunk.drop_columns(_PIECE))

    has_null_key = reduce(or_, [F.col(key).isNull() for key in keys])
    keyed_df = df.where(~has_null_key)
    spark, n_rows = df.sparkSession, keyed_df.count()
    shuffle_conf = get_shuffle_conf(spark, n_rows)
    with tuned(spark, SHUFFLE_CLEANUP_CONF | shuffle_conf), working_tables(
        spark
    ) as persist:
        summary_df = persist(summarise(keyed_df, keys, stats))
    chunks_df, chunk_stats_df = strategy.pieces(keyed_df, summary_df, keys)
    if shuffle_conf:
        # The caller executes this plan later, so a temporary config cannot set its partition count.
        n_partitions = n_rows // ROWS_PER_PARTITION
        chunks_df, chunk_stats_df = (
            side.repartition(n_partitions, *keys, _PIECE)
            for side in (chunks_df, chunk_stats_df)
        )
    cogrouped = chunks_df.groupBy(*keys, _PIECE).cogroup(
        chunk_stats_df.groupBy(*keys, _PIECE)
    )
    passthrough_columns = [
        (df[field.name] if field.name in df.columns else F.lit(None)).try_cast(
            field.dataType
        )
        for field in schema
    ]
    return cogrouped.applyInArrow(process_chunk, schema).union(
        df.where(has_null_key).select(passthrough_columns)
    )


def _extend_schema(schema: StructType, added_schema: str) -> StructType:
    fields = {
        field.name: field for field in (*schema, *StructType.fromDDL(added_schema))
    }
    return StructType(list(fields.values()))


def with_group_columns(
    df: DataFrame,
    keys: Sequence[str],
    function: GroupFunction,
    added_schema: str,
    stats: Statistics | None = None,
    strategy: SplitStrategy | None = None,
) -> DataFrame:
    """Run :func:`map_groups` with a function that adds the ``added_schema`` columns to its input.

    An existing column with the same name is replaced in place and takes the new type.
    """
    return map_groups(
        df, keys, function, _extend_schema(df.schema, added_schema), stats, strategy
    )


def _to_python_values(column: pa.Array) -> list:
    """Convert to a list like ``to_pylist``, without per-value Arrow scalars for primitive types."""
    if not (pa.types.is_integer(column.type) or column.type in _PRIMITIVE_TYPES):
        return column.to_pylist()
    values = np.full(len(column), None, object)
    values[column.is_valid().to_numpy(False)] = (
        column.drop_null().to_numpy(False).astype(object)
    )
    return values.tolist()


def map_rows(
    df: DataFrame,
    function: RowFunction,
    schema: str,
    shown: Sequence[str] | None = None,
) -> DataFrame:
    """Add the columns of ``schema`` to every row, in Arrow batches and without a shuffle.

    ``function`` receives a dict of the ``shown`` columns (all by default), with None for null, and
    returns a dict of the new values. An existing column with the same name is replaced in place.
    """
    arrow_schema, shown = to_arrow_schema(StructType.fromDDL(schema)), list(
        shown or df.columns
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            input_rows = zip(*map(_to_python_values, batch.select(shown).columns))
            results = [function(dict(zip(shown, row))) for row in input_rows]
            result_batch = pa.RecordBatch.from_pylist(results, arrow_schema)
            columns = zip(
                batch.schema.names + arrow_schema.names,
                batch.columns + result_batch.columns,
            )
            yield pa.record_batch(dict(columns))

    return df.mapInArrow(process_batches, _extend_schema(df.schema, schema))
