"""Helpers for running Arrow and NumPy code on size-bounded chunks in Spark tasks."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

import tillcast
from tillcast.sources import folders

# Sized so that a text chunk and the arrays derived from it have good CPU cache locality.
CHUNK_BYTES = 1 << 20
# Per-row overhead, so that empty texts also count toward the batch size.
_ROW_BYTES = 16

Batches = Iterator[pa.RecordBatch]

_contexts_with_package = weakref.WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on all executors, including those that start later."""
    context = spark.sparkContext
    package_dir = Path(tillcast.__file__).parent
    # If the package is not a directory, it came from an archive that Spark already distributed.
    if context in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = folders.join(
        folders.create_scratch_folder(spark), f"tillcast-{uuid.uuid4().hex}.zip"
    )
    folders.write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(folders.qualify_path(spark, path))
    _contexts_with_package.add(context)


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into ``[start, end)`` ranges that exceed ``limit`` by at most their last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


def text_chunk_ranges(
    texts: pa.Array, limit: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Split an array into index ranges of about ``limit`` bytes, keeping each text intact."""
    return chunk_ranges(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch],
    columns: str | Sequence[str],
    limit: int = CHUNK_BYTES,
) -> Batches:
    """Rebatch rows to about ``limit`` bytes of text per batch, regardless of input boundaries."""
    names = [columns] if isinstance(columns, str) else columns
    pending, n_bytes, current_chunk_id = [], 0, 0
    for batch in batches:
        lengths = [
            pc.binary_length(batch[name]).fill_null(0).to_numpy() for name in names
        ]
        sizes = sum(lengths) + _ROW_BYTES
        end_offsets = n_bytes + np.cumsum(sizes)
        chunk_ids, starts = np.unique((end_offsets - sizes) // limit, return_index=True)
        for chunk_id, (start, end) in zip(
            chunk_ids, pairwise([*starts.tolist(), len(sizes)])
        ):
            if chunk_id != current_chunk_id:
                yield pa.concat_batches(pending)
                pending, current_chunk_id = [], chunk_id
            pending.append(batch[start:end])
        n_bytes += int(sizes.sum())
    if pending:
        yield pa.concat_batches(pending)


def make_text_udf(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``kernel`` to chunks of texts, treating nulls as empty."""
    distribute_package(spark)

    def apply(texts: pa.Array) -> pa.Array:
        chunks = [
            kernel(texts[start:end].fill_null(""))
            for start, end in text_chunk_ranges(texts)
        ]
        return pa.chunked_array(chunks, return_type).combine_chunks()

    return F.arrow_udf(apply, from_arrow_type(return_type))


def map_batches(
    df: DataFrame, map_fn: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Distribute this package to the executors, then apply ``map_fn`` with ``mapInArrow``."""
    distribute_package(df.sparkSession)
    return df.mapInArrow(map_fn, schema)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch rows sorted by ``key`` so that no key spans multiple batches."""
    pending = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][0].as_py() != keys[-1]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
