"""Order-preserving packing of documents into fixed-length token sequences.

The token stream is split to minimize padding and context fragmentation. Splitting between documents
is free, splitting between sentences has a penalty, and splitting mid-sentence has a higher one.
Dynamic programming finds the optimal splits, using a monotonic queue for amortized O(1) steps.
"""

from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.tables import select_keyed_texts
from tillcast.llm.tasks import Batches, map_batches, text_chunk_ranges
from tillcast.llm.tokenizing import (
    TOKENIZER_CHUNK_BYTES,
    Vocabulary,
    checksums,
    encoder_for,
)
from tillcast.llm.words import sizes_to_offsets
from tillcast.sources.folders import materialize

_ENCODED_SCHEMA = "doc_id BIGINT, text_hash BIGINT, doc_tokens BIGINT, sentences ARRAY<INT>, ids BINARY"
_PLAN_SCHEMA = "serial BIGINT, block BIGINT, sequence BIGINT, start BIGINT, length BIGINT, offset BIGINT"
_SEGMENTS_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, ids_crc32 BIGINT, doc_tokens BIGINT, "
    "sequence_id BIGINT, offset BIGINT, ids ARRAY<INT>"
)


@dataclass(frozen=True)
class PackingSettings:
    """Sequence length and split penalties. Penalties are measured in padding tokens.

    Attributes:
        inner_step: Interval, in tokens, between candidate splits within a long sentence.
        block_sequences: Approximate number of sequences per independently planned block.
            Each block boundary wastes less than one sequence.
    """

    length: int = 4096
    sentence_penalty: int = 16
    inner_penalty: int = 64
    inner_step: int = 64
    block_sequences: int = 512

    def __post_init__(self):
        if min(self.length, self.inner_step, self.block_sequences) < 1:
            raise ValueError("Lengths, steps and block sizes must be positive")


def find_optimal_splits(
    positions: list[int], penalties: list[int], length: int
) -> list[int]:
    """Return the split positions, including both endpoints, that minimize padding plus penalties.

    A sequence from i to j needs ``length - (positions[j] - positions[i])`` padding tokens. The best
    predecessor of j is therefore the i within ``length`` that minimizes ``cost[i] + positions[i]``,
    and the queue holds the candidates in ascending order of that key. Adjacent positions must be at
    most ``length`` apart. Ties go to the latest i, so earlier sequences are fuller.
    """
    previous = [0] * len(positions)
    queue = deque([(positions[0], 0)])
    for j in range(1, len(positions)):
        window_start = positions[j] - length
        while positions[queue[0][1]] < window_start:
            queue.popleft()
        min_key, previous[j] = queue[0]
        key = min_key + length + penalties[j]
        while queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    splits = [len(positions) - 1]
    while splits[-1]:
        splits.append(previous[splits[-1]])
    return [positions[j] for j in reversed(splits)]


def _find_candidate_splits(
    doc_offsets: np.ndarray, sentence_lengths: np.ndarray, settings: PackingSettings
) -> tuple[list[int], list[int]]:
    step = min(settings.inner_step, settings.length)
    bounds = sizes_to_offsets(sentence_lengths)
    n_steps = -(-sentence_lengths // step)
    step_idx = np.arange(n_steps.sum()) - np.repeat(
        sizes_to_offsets(n_steps)[:-1], n_steps
    )
    positions = np.append(np.repeat(bounds[:-1], n_steps) + step_idx * step, bounds[-1])
    penalties = np.append(
        np.where(step_idx, settings.inner_penalty, settings.sentence_penalty), 0
    )
    penalties[np.searchsorted(positions, doc_offsets)] = 0
    return positions.tolist(), penalties.tolist()


def _plan_block(block: pa.Table, settings: PackingSettings) -> pa.Table:
    block = block.sort_by("stream_start")
    doc_offsets = sizes_to_offsets(block["doc_tokens"].to_numpy())
    sentence_lengths = pc.list_flatten(block["sentences"]).to_numpy()
    splits = np.array(
        find_optimal_splits(
            *_find_candidate_splits(doc_offsets, sentence_lengths, settings),
            settings.length,
        )
    )
    bounds = np.union1d(splits, doc_offsets)
    starts = bounds[:-1]
    doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1
    sequence_idx = np.searchsorted(splits, starts, "right") - 1
    return pa.table(
        {
            "serial": block["serial"].take(doc_idx),
            "block": block["block"].take(doc_idx),
            "sequence": sequence_idx,
            "start": starts - doc_offsets[doc_idx],
            "length": np.diff(bounds),
            "offset": starts - splits[sequence_idx],
        }
    )


def _with_prefix_sum(
    df: DataFrame, output_col: str, value_col: str, order_by: list[str]
) -> DataFrame:
    """Add the exclusive prefix sum of ``value_col`` without moving all rows to one partition."""
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("part", F.spark_partition_id())
    )
    # One row per shuffle partition.
    totals = partitioned.groupBy("part").agg(F.sum(value_col).alias("total"))
    offset = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    local_sum = F.sum(value_col).over(
        Window.partitionBy("part").orderBy(*order_by)
    ) - F.col(value_col)
    joined = partitioned.join(
        F.broadcast(totals.select("part", offset.alias("base"))), "part"
    )
    return joined.select(*df.columns, (F.col("base") + local_sum).alias(output_col))


def _encode_and_store(
    docs: DataFrame, vocabulary: Vocabulary, id_type: np.dtype
) -> DataFrame:
    def encode(batches: Batches) -> Batches:
        for batch in batches:
            for start, end in text_chunk_ranges(batch["text"], TOKENIZER_CHUNK_BYTES):
                chunk = batch[start:end]
                encoded = encoder_for(vocabulary).encode(chunk["text"])
                lengths = np.diff(encoded.sentence_ends, prepend=0).astype(np.int32)
                list_offsets = np.searchsorted(
                    encoded.sentence_ends, encoded.offsets, "right"
                )
                ids_per_doc = np.split(
                    encoded.ids.astype(id_type), encoded.offsets[1:-1]
                )
                columns = {
                    "doc_id": chunk["doc_id"].cast(pa.int64()),
                    "text_hash": chunk["text_hash"],
                    "doc_tokens": np.diff(encoded.offsets),
                    "sentences": pa.ListArray.from_arrays(
                        list_offsets.astype(np.int32), lengths
                    ),
                    "ids": pa.array(
                        [ids.tobytes() for ids in ids_per_doc], pa.binary()
                    ),
                }
                yield pa.record_batch(columns)

    encoded_docs = map_batches(select_keyed_texts(docs), encode, _ENCODED_SCHEMA)
    numbered = encoded_docs.withColumn("serial", F.monotonically_increasing_id())
    return materialize(numbered, compression="zstd")


def _plan_segments(encoded: DataFrame, settings: PackingSettings) -> DataFrame:
    """Plan each document's ordered segments (``pieces``) using only token counts."""
    order_by = ["doc_id", "text_hash", "serial"]
    with_offsets = _with_prefix_sum(
        encoded.drop("ids"), "stream_start", "doc_tokens", order_by
    )
    block = F.expr(f"stream_start div {settings.length * settings.block_sequences}")
    plan = materialize(
        with_offsets.select(
            "serial", "stream_start", "doc_tokens", "sentences", block.alias("block")
        )
        .groupBy("block")
        .applyInArrow(lambda table: _plan_block(table, settings), _PLAN_SCHEMA)
    )
    block_sizes = plan.groupBy("block").agg(
        (F.max("sequence") + 1).alias("n_sequences")
    )
    block_offsets = _with_prefix_sum(
        block_sizes, "first_sequence", "n_sequences", ["block"]
    )
    sequence_id = (F.col("first_sequence") + F.col("sequence")).alias("sequence_id")
    segments = F.sort_array(
        F.collect_list(F.struct("start", "length", sequence_id, "offset"))
    )
    return (
        plan.join(block_offsets, "block")
        .groupBy("serial")
        .agg(segments.alias("pieces"))
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Tokenize all documents and split them into sequence segments, in ``doc_id`` order.

    Texts are encoded once, and token ids are shuffled at most once. The result does not depend on
    how the input is partitioned.

    Returns:
        One row per segment: ``doc_id``, its ``start`` and ``length`` in the document,
        ``doc_tokens``, ``sequence_id`` (consecutive from 0), its ``offset`` in the sequence, and
        its token ``ids`` with their checksum ``ids_crc32``.

    A null or empty text encodes to just the end token, and a long text spans as many sequences as
    needed. Every row is packed: null ids sort first, and rows that share an id are ordered by text
    hash. Ties between splits go to the later one. Other columns are dropped, regardless of name.
    Empty input returns an empty DataFrame.
    """
    id_type = vocabulary.id_type()

    def split_documents(batches: Batches) -> Batches:
        for batch in batches:
            for start, end in text_chunk_ranges(batch["ids"]):
                chunk = batch[start:end]
                segments = chunk["pieces"].flatten()
                doc_idx = pc.list_parent_indices(chunk["pieces"])
                ids = np.frombuffer(b"".join(chunk["ids"].to_pylist()), id_type).astype(
                    np.int32
                )
                bounds = sizes_to_offsets(segments.field("length").to_numpy()).astype(
                    np.int32
                )
                segment_tokens = pa.ListArray.from_arrays(bounds, ids)
                columns = {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "start": segments.field("start"),
                    "length": segments.field("length"),
                    "ids_crc32": checksums(segment_tokens),
                    "doc_tokens": chunk["doc_tokens"].take(doc_idx),
                    "sequence_id": segments.field("sequence_id"),
                    "offset": segments.field("offset"),
                    "ids": segment_tokens,
                }
                yield pa.record_batch(columns)

    encoded = _encode_and_store(docs, vocabulary, id_type)
    planned = encoded.join(materialize(_plan_segments(encoded, settings)), "serial")
    return map_batches(
        planned.select("doc_id", "doc_tokens", "ids", "pieces"),
        split_documents,
        _SEGMENTS_SCHEMA,
    )


def assemble_sequences(segments: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Build one row per sequence, with ``ids`` padded to ``length`` and the segment ``offsets``.

    The offsets mark attention boundaries, and ``n_tokens`` marks where padding begins.

    Expects the output of :func:`pack_documents`, which has no nulls or duplicate positions. Other
    columns are dropped. Empty input returns an empty DataFrame.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    padding = F.array_repeat(F.lit(pad_id), (length - F.col("n_tokens")).cast("int"))
    return (
        segments.groupBy("sequence_id")
        .agg(parts, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            F.col("parts.offset").alias("offsets"),
            F.concat(F.flatten("parts.ids"), padding).alias("ids"),
        )
    )
