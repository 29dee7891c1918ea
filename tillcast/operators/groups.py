"""Apply an Arrow function to a large number of small groups.

``applyInArrow`` opens a stream between the JVM and Python for every group, which costs more than
processing a thousand rows. These operators transfer full batches and split them by group in Python.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

TableFunction = Callable[[pa.Table], pa.Table]
# Takes a table of contiguous groups and their bounds: each start offset, then the end offset.
MultiGroupFunction = Callable[[pa.Table, np.ndarray], pa.Table]

# Large enough to amortize call overhead, small enough to limit the size of intermediate arrays.
_GROUPS_PER_CALL = 128

# Key types with the same equality semantics in Arrow and Spark.
_SUPPORTED_KEY_TYPES = {
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "boolean",
    "date",
    "string",
}

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def has_supported_key_types(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether :func:`map_contiguous_groups` supports the types of all key columns."""
    return {dtype for _, dtype in df.select(*keys).dtypes} <= _SUPPORTED_KEY_TYPES


def _iter_contiguous_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield tables of complete contiguous groups with their bounds. A group may span batches."""
    pending = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        key_arrays = [table[key].combine_chunks() for key in keys]
        key_changed = reduce(
            pc.or_, [pc.not_equal(array[1:], array[:-1]) for array in key_arrays]
        )
        starts = np.flatnonzero(
            np.append(True, key_changed.to_numpy(zero_copy_only=False))
        )
        for i in range(0, len(starts) - 1, _GROUPS_PER_CALL):
            bounds = starts[i : i + _GROUPS_PER_CALL + 1]
            yield table[bounds[0] : bounds[-1]], bounds - bounds[0]
        pending = table[starts[-1] :].to_batches()
    if pending:
        table = pa.Table.from_batches(pending)
        yield table, np.array([0, table.num_rows])


def map_contiguous_groups(
    df: DataFrame, keys: Sequence[str], func: MultiGroupFunction, schema: StructType
) -> DataFrame:
    """Apply ``func`` to contiguous runs of rows with equal, non-null keys, without a shuffle."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, bounds in _iter_contiguous_groups(batches, keys):
            yield from func(table, bounds).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_group_batches(
    df: DataFrame, keys: Sequence[str], func: MultiGroupFunction, schema: StructType
) -> DataFrame:
    """Like :func:`map_small_groups`, but pass several complete groups to each ``func`` call."""
    if not has_supported_key_types(df, keys):
        return map_small_groups(
            df, keys, lambda group: func(group, np.array([0, group.num_rows])), schema
        )
    partitioned = df.repartition(*keys).sortWithinPartitions(*keys)
    return map_contiguous_groups(partitioned, keys, func, schema)


def map_small_groups(
    df: DataFrame, keys: Sequence[str], func: TableFunction, schema: StructType
) -> DataFrame:
    """Apply ``func`` to each group. Keys must not be null, and each group must fit in one task."""
    if not has_supported_key_types(df, keys):
        return df.groupBy(*keys).applyInArrow(func, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, bounds in _iter_contiguous_groups(batches, keys):
            for start, end in pairwise(bounds.tolist()):
                yield from func(table[start:end]).to_batches()

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )
