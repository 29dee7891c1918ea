"""Compress vectors to one byte per subvector using integer product quantization.

Each subspace has a codebook, trained with k-means on all vectors. Tasks build one metric tree per
subspace for each block of rows, and the trees are materialized once. Each iteration traverses the
stored trees, and Spark sums the points assigned to each centroid. Vectors are never shuffled, and
only the codebooks (at most 256 centroids per subspace) are collected to the driver. All sums are
exact, so the result is independent of partitioning.
"""

import json
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.anchor_tree import AnchorTree, to_exact_integers
from tillcast.llm.tasks import Batches, map_batches
from tillcast.sources.folders import materialize, read_text, working_tables, write_text
from tillcast.tuning import tuned

# Larger than any scaled float32, but small enough to square without overflowing float64.
_MAX_COMPONENT = 1e150
# Totals are split into digits of this many bits so that Spark can sum any number of them exactly.
_DIGIT_BITS = 32
# Each stored block takes megabytes, so read blocks in small batches.
_LARGE_ROW_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "2",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
}
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(32 << 20),
}


@dataclass(frozen=True)
class Quantizer:
    """Settings for the code layout and codebook training.

    Attributes:
        scale: Fixed-point scale factor. A component x becomes the integer floor(scale * x).
        block_values: Approximate number of vector components in one block's trees.
        leaf_size: Tree nodes with at most this many points are not split. Like ``block_values``,
            it affects performance but not the result.
    """

    n_parts: int = 8
    n_entries: int = 16
    n_rounds: int = 6
    scale: int = 4096
    block_values: int = 1 << 19
    leaf_size: int = 64

    def __post_init__(self):
        if not 1 <= self.n_entries <= 256:
            raise ValueError(
                "A part's code is one byte, so a codebook has 1 to 256 entries"
            )
        if min(self.n_parts, self.scale, self.leaf_size) < 1:
            raise ValueError("Parts, scale and leaf size must be positive")


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids, stored in ``entries`` and indexed by subspace, centroid and component."""

    quantizer: Quantizer
    entries: np.ndarray

    @property
    def dimension(self) -> int:
        """The dimension of the full vectors."""
        return self.entries.shape[0] * self.entries.shape[2]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a new JSON file, which is required to decode codes or encode more vectors later."""
        content = {"quantizer": asdict(self.quantizer), "shape": self.entries.shape}
        write_text(
            spark, path, json.dumps({**content, "entries": self.entries.tolist()})
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load codebooks written by :meth:`save`, without loss of precision."""
        content = json.loads(read_text(spark, path))
        centroids = np.array(content["entries"], object).reshape(content["shape"])
        return cls(Quantizer(**content["quantizer"]), to_exact_integers(centroids))

    def decoded(self, code: Column) -> Column:
        """Reconstruct a vector from its code, using the midpoint of each rounding interval."""
        centroids = ((self.entries.astype(float) + 0.5) / self.quantizer.scale).tolist()
        codebooks = F.from_json(F.lit(str(centroids)), "array<array<array<double>>>")

        def lookup_centroid(codebook: Column, i: Column) -> Column:
            return F.get(
                codebook, F.conv(F.hex(F.substring(code, i + 1, 1)), 16, 10).cast("int")
            )

        return F.flatten(F.transform(codebooks, lookup_centroid))


def _select_valid_vectors(
    vectors: DataFrame, keep: Sequence[str], scale: int
) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < _MAX_COMPONENT / scale)
    passthrough = F.struct("vec_id", *keep)
    return vectors.where(is_finite).select(
        passthrough.alias("kept"), vector.alias("vector")
    )


def _build_search_trees(
    df: DataFrame, dimension: int, quantizer: Quantizer
) -> DataFrame:
    """Return one row per block, with its passthrough columns (``kept``) and a tree per subspace."""
    rows_per_block = max(1, quantizer.block_values // dimension)

    def build_trees(batches: Batches) -> Batches:
        for batch in batches:
            for offset in range(0, batch.num_rows, rows_per_block):
                block = batch.slice(offset, rows_per_block)
                scaled = np.floor(
                    block["vector"].flatten().to_numpy() * quantizer.scale
                )
                subvectors = np.split(
                    scaled.reshape(-1, dimension), quantizer.n_parts, axis=1
                )
                trees = [
                    AnchorTree.build(points, quantizer.leaf_size)
                    for points in subvectors
                ]
                passthrough = pa.ListArray.from_arrays(
                    [0, block.num_rows], block["kept"]
                )
                yield pa.record_batch(
                    {"kept": passthrough, "trees": [pickle.dumps(trees)]}
                )

    schema = df.select(F.array("kept").alias("kept"), F.lit(b"").alias("trees")).schema
    return map_batches(
        df.where(F.size("vector") == dimension), build_trees, schema.toNullable()
    )


def _update_codebooks(blocks: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one k-means iteration, moving each non-empty cluster's centroid to its floored mean."""
    centroids = codebooks.entries

    def split_into_digits(totals: np.ndarray) -> Iterator[pa.RecordBatch]:
        indices = np.arange(totals.size)
        for shift in range(0, max(map(int.bit_length, totals)), _DIGIT_BITS):
            digit = np.sign(totals) * (np.abs(totals) >> shift & (1 << _DIGIT_BITS) - 1)
            columns = indices, np.full_like(indices, shift), digit.astype(np.int64)
            yield pa.record_batch(list(columns), ["cell", "shift", "digit"])

    def sum_partition(batches: Batches) -> Batches:
        totals = np.zeros(centroids.size + centroids[..., 0].size, object)
        for batch in batches:
            for trees in batch["trees"]:
                subspace_totals = map(
                    AnchorTree.totals, pickle.loads(trees.as_py()), centroids
                )
                totals += np.stack(list(subspace_totals)).ravel().astype(object)
        yield from split_into_digits(totals)

    partials = map_batches(
        blocks.select("trees"), sum_partition, "cell LONG, shift LONG, digit LONG"
    )
    totals = np.zeros((*centroids.shape[:2], centroids.shape[2] + 1), object)
    for index, shift, digit in partials.groupBy("cell", "shift").sum("digit").collect():
        totals.flat[index] += digit << shift
    sums, counts = totals[..., :-1], totals[..., -1:]
    means = np.where(counts > 0, sums // np.maximum(counts, 1), centroids)
    return replace(codebooks, entries=to_exact_integers(means))


def _assign_codes(blocks: DataFrame, codebooks: Codebooks) -> DataFrame:
    centroids = codebooks.entries

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            for passthrough, trees in zip(batch["kept"], batch["trees"]):
                nearest, errors = zip(
                    *map(AnchorTree.assign, pickle.loads(trees.as_py()), centroids)
                )
                codes = [
                    row.tobytes() for row in np.column_stack(nearest).astype(np.uint8)
                ]
                total_errors = [
                    err if err < 1 << 63 else None for err in np.sum(errors, 0, object)
                ]
                columns = (
                    passthrough.values,
                    pa.array(codes),
                    pa.array(total_errors, pa.int64()),
                )
                yield pa.record_batch(list(columns), ["kept", "code", "error"])

    schema = blocks.select(F.explode("kept").alias("kept")).schema
    encoded = map_batches(
        blocks, encode, schema.add("code", "binary").add("error", "long")
    )
    return encoded.select("kept.*", "code", "error")


def _quantize(
    df: DataFrame, codebooks: Codebooks, n_rounds: int
) -> tuple[Codebooks, DataFrame]:
    """Run ``n_rounds`` k-means iterations and return the codebooks and materialized codes.

    The intermediate trees, which are much larger than the codes, are deleted.
    """
    with working_tables(df.sparkSession) as persist_output:
        trees = _build_search_trees(df, codebooks.dimension, codebooks.quantizer)
        blocks = materialize(trees, **_LARGE_ROW_WRITE_OPTIONS)
        with tuned(df.sparkSession, _LARGE_ROW_CONF):
            for _ in range(n_rounds):
                codebooks = _update_codebooks(blocks, codebooks)
            return codebooks, persist_output(_assign_codes(blocks, codebooks))


def compress_vectors(
    vectors: DataFrame, quantizer: Quantizer = Quantizer(), keep: Sequence[str] = ()
) -> tuple[Codebooks, DataFrame]:
    """Train codebooks on the ``embedding`` column and encode each vector.

    Centroids are initialized from the vectors with the smallest ``vec_id``. Each subvector is
    assigned to its nearest centroid by squared distance, with ties going to the lowest index.

    Returns:
        The codebooks, and one row per valid vector: ``vec_id``, the ``keep`` columns, ``code``
        (one byte per subvector) and ``error``, the squared reconstruction error in scaled units.
        The error is null if it overflows int64.

    A vector is invalid if it is null, has a null or non-finite component, or does not have the
    most common length (ties go to the shortest). That length must be a multiple of ``n_parts``.
    Duplicate rows are preserved and count towards training. During initialization, equal IDs are
    ordered by vector and null IDs sort last. With fewer than ``n_entries`` vectors the codebooks
    are smaller, and empty input produces empty codebooks and no rows. All other columns are
    dropped, regardless of name.
    """
    valid_vectors = _select_valid_vectors(vectors, keep, quantizer.scale)
    lengths = (
        valid_vectors.groupBy(F.size("vector").alias("length"))
        .count()
        .where("length > 0")
    )
    most_common = lengths.orderBy(F.desc("count"), "length").first()
    dimension = most_common.length if most_common else quantizer.n_parts
    if dimension % quantizer.n_parts:
        raise ValueError(
            f"Cannot cut vectors of length {dimension} into {quantizer.n_parts} parts"
        )

    candidates = valid_vectors.where(F.size("vector") == dimension)
    seeds = candidates.orderBy(F.asc_nulls_last("kept.vec_id"), "vector").take(
        quantizer.n_entries
    )
    centroids = np.floor(np.array([row.vector for row in seeds]) * quantizer.scale)
    shape = len(seeds), quantizer.n_parts, dimension // quantizer.n_parts
    codebooks = Codebooks(
        quantizer, to_exact_integers(centroids.reshape(shape).swapaxes(0, 1))
    )
    return _quantize(valid_vectors, codebooks, quantizer.n_rounds if seeds else 0)


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, keep: Sequence[str] = ()
) -> DataFrame:
    """Encode new vectors with fixed codebooks, returning rows as in :func:`compress_vectors`."""
    if not codebooks.entries.size:
        raise ValueError("These codebooks were learned from no vectors")
    _, codes = _quantize(
        _select_valid_vectors(vectors, keep, codebooks.quantizer.scale),
        codebooks,
        n_rounds=0,
    )
    return codes
