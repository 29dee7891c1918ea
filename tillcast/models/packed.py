"""Pack training data into compressed blocks of bin indices when it is too large to cache as vectors.

A cached vector of 44 features takes about 400 bytes, and every MLlib fit also caches its own binned
copy. Trees only need each value's bin index, so each row is binned once, encoded as a few integer
codes and compressed. All fits in a job share the resulting blocks.
"""

import math
import pickle
import sys
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models.bundles import Bundles, bundle_features
from tillcast.models.trees import BinEdges, FlatTree, flatten_trees
from tillcast.tuning import SMALL_SPLITS_CONF, WIDE_ROW_CODEGEN_CONF, tuned

VECTOR_LIMIT_SETTING = "spark.tillcast.maxVectorRows"
DEFAULT_VECTOR_LIMIT = 4_000_000

_BLOCKS_SCHEMA = "fold INT, n_bytes INT, bins BINARY, labels BINARY, tickets BINARY"
_BATCHES_PER_BLOCK = 16
_ROWS_PER_TASK = 5_000_000
# As in MLlib, bin edges come from a sample of this many rows, or max_bins squared if larger.
_MIN_ROWS_FOR_BIN_EDGES = 10_000

# Serialize this module with task closures so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Block:
    """A block of binned rows from one fold. ``tickets`` holds a hash of each row's id."""

    fold: int
    bins: Bundles
    labels: np.ndarray
    tickets: np.ndarray

    def record(self) -> pa.RecordBatch:
        """Serialize the block to a single-row Arrow record batch."""
        bins = pickle.dumps((self.bins.tables, self.bins.codes))
        int_columns = [
            pa.array([value], pa.int32()) for value in (self.fold, len(bins))
        ]
        compressed = pa.compress(bins, "lz4", asbytes=True)
        columns = [
            *int_columns,
            [compressed],
            [_encode_labels(self.labels)],
            [self.tickets.tobytes()],
        ]
        return pa.record_batch(
            columns, ["fold", "n_bytes", "bins", "labels", "tickets"]
        )


def _encode_labels(labels: np.ndarray) -> bytes:
    """Serialize labels losslessly, using dictionary encoding when it saves space."""
    distinct, codes = np.unique(labels, return_inverse=True)
    codes = codes.astype(np.min_scalar_type(len(distinct)))
    is_smaller = distinct.nbytes + codes.nbytes < labels.nbytes
    return pickle.dumps((distinct, codes) if is_smaller else (labels, None))


def _decode_labels(buffer: pa.Buffer) -> np.ndarray:
    values, codes = pickle.loads(buffer)
    return values if codes is None else values.take(codes)


def _bin_dtype(edges: BinEdges) -> np.dtype:
    return np.min_scalar_type(max(map(len, edges)))


def _unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for fold, n_bytes, bins, labels, row_hashes in zip(*batch.columns):
            yield Block(
                fold.as_py(),
                Bundles(
                    *pickle.loads(
                        pa.decompress(bins.as_buffer(), n_bytes.as_py(), "lz4")
                    )
                ),
                _decode_labels(labels.as_buffer()),
                np.frombuffer(row_hashes.as_py(), np.uint32),
            )


@dataclass(frozen=True)
class Binned:
    """A DataFrame of blocks and the bin edges used to build them."""

    blocks: DataFrame
    edges: BinEdges

    def map(
        self, func: Callable[[Iterator[Block]], Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each partition's deserialized blocks using ``mapInArrow``."""
        return self.blocks.mapInArrow(
            lambda batches: func(_unpack_blocks(batches)), schema
        )

    def less(self, trees: Sequence[FlatTree]) -> "Binned":
        """Return a copy with residuals as labels, subtracting the predictions of ``trees``."""

        def compute_residuals(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
            for block in blocks:
                y_pred = sum(tree.predict(block.bins) for tree in trees)
                yield Block(
                    block.fold, block.bins, block.labels - y_pred, block.tickets
                ).record()

        return Binned(self.map(compute_residuals, _BLOCKS_SCHEMA), self.edges)

    def predictions(self, model: Model, first_round: int) -> DataFrame:
        """Return ``round``, ``label`` and cumulative ``prediction`` from ``first_round`` onward.

        The model must have been trained with the same bin edges.
        """
        trees = flatten_trees(model, self.edges)

        def predict_partition(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
            for block in blocks:
                y_pred = 0
                for round_num, tree in enumerate(trees, start=1):
                    y_pred = y_pred + tree.predict(block.bins)
                    if round_num >= first_round:
                        columns = [
                            np.full(len(y_pred), round_num, np.int32),
                            block.labels,
                            y_pred,
                        ]
                        yield pa.record_batch(columns, ["round", "label", "prediction"])

        return self.map(predict_partition, "round INT, label DOUBLE, prediction DOUBLE")


@dataclass(frozen=True)
class PackedRows:
    """Packed rows of the ``selected`` folds. Feature indices in ``blank`` are never split on."""

    packing: Callable[[int], Binned]
    selected: Column
    blank: Sequence[int] = ()

    def where(self, condition: Column) -> "PackedRows":
        """Filter rows by a condition on the ``fold`` column."""
        return replace(self, selected=self.selected & condition)

    def binned(self, max_bins: int) -> Binned:
        """Return the selected blocks for ``max_bins``, packing the data on first use."""
        all_folds = self.packing(max_bins)
        return Binned(all_folds.blocks.where(self.selected), all_folds.edges)


def needs_packing(spark: SparkSession, n_rows: int) -> bool:
    """Return whether ``n_rows`` exceeds the limit for caching training rows as vectors."""
    return n_rows > int(spark.conf.get(VECTOR_LIMIT_SETTING, str(DEFAULT_VECTOR_LIMIT)))


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between distinct values, reduced to quantile bins if over ``max_bins``."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= max_bins:
        return np.unique(midpoints)
    bins = (np.cumsum(counts) - counts / 2) * max_bins // len(values)
    return np.unique(midpoints[np.diff(bins) > 0])


def _to_points(rows: DataFrame, values: Column) -> DataFrame:
    fold = F.col("fold") if "fold" in rows.columns else F.lit(0).alias("fold")
    return rows.select(
        values.alias("values"), "label", F.hash("id").alias("ticket"), fold
    )


def _build_blocks(points: DataFrame, edges: BinEdges) -> DataFrame:
    def bin_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        features = batch["values"].flatten().to_numpy().reshape(-1, len(edges)).T
        bins = np.array(list(map(np.searchsorted, edges, features)), _bin_dtype(edges))
        return [
            bins,
            *(batch[name].to_numpy().copy() for name in ("label", "ticket", "fold")),
        ]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(map(bin_batch, batches), _BATCHES_PER_BLOCK):
            *arrays, folds = (np.concatenate(parts, axis=-1) for parts in zip(*chunk))
            for fold in np.unique(folds).tolist():
                indices = np.flatnonzero(folds == fold)
                bins, labels, row_hashes = (
                    array.take(indices, axis=-1) for array in arrays
                )
                yield Block(fold, bundle_features(bins), labels, row_hashes).record()

    return points.mapInArrow(pack_partition, _BLOCKS_SCHEMA)


def build_scoring_blocks(rows: DataFrame, values: Column, edges: BinEdges) -> DataFrame:
    """Pack rows with a ``label`` for scoring. No ``id`` is needed, since they are not sampled."""
    return _build_blocks(_to_points(rows.withColumn("id", F.lit(0)), values), edges)


def _pack(points: DataFrame, n_rows: int, max_bins: int) -> Binned:
    stride = max(1, n_rows // max(max_bins**2, _MIN_ROWS_FOR_BIN_EDGES))
    sample = (
        points.where(F.pmod("ticket", F.lit(stride)) == 0).select("values").collect()
    )
    edges = [
        _compute_bin_edges(values, max_bins)
        for values in np.array([row[0] for row in sample]).T
    ]
    n_cores = points.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_cores * math.ceil(n_rows / n_cores / _ROWS_PER_TASK)
    # Avoid a shuffle, which would keep a second copy of the blocks on disk while they are cached.
    return Binned(_build_blocks(points.coalesce(n_tasks), edges), edges)


@contextmanager
def packed(rows: DataFrame, values: Column, n_rows: int) -> Iterator[PackedRows]:
    """Lazily pack a DataFrame of ``n_rows`` rows and cache the blocks within the context.

    ``rows`` needs ``id`` and ``label``; ``fold`` is optional. ``values`` is the feature array.
    """
    points = _to_points(rows, values)
    cache = {}
    lock = threading.Lock()

    def get_or_pack(max_bins: int) -> Binned:
        with lock:
            if max_bins not in cache:
                with tuned(
                    rows.sparkSession, WIDE_ROW_CODEGEN_CONF | SMALL_SPLITS_CONF
                ):
                    cache[max_bins] = _pack(points, n_rows, max_bins)
                    cache[max_bins].blocks.persist().count()
            return cache[max_bins]

    try:
        yield PackedRows(get_or_pack, F.lit(True))
    finally:
        for binned in cache.values():
            binned.blocks.unpersist()
