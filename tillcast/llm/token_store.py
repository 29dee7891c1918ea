"""Token id storage in Parquet list columns, laid out for predicate pushdown and column pruning.

A store is a directory with two tables. ``tokens`` has one row per document, range-partitioned into
files by ``doc_id``. ``shards`` records each file's start offset in the global token stream and is
written last. Rows are sorted, so reads by document or token position can skip data using row group
statistics and page indexes. Reads that omit ``ids`` never load the tokens.
"""

from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.llm.tables import select_keyed_texts
from tillcast.llm.tasks import Batches, map_batches, text_chunk_ranges
from tillcast.llm.tokenizing import TOKENIZER_CHUNK_BYTES, Vocabulary, encoder_for
from tillcast.sources import folders

_TOKENS_SCHEMA = (
    "doc_id BIGINT, shard INT, shard_offset BIGINT, shard_end BIGINT, ids ARRAY<INT>"
)
_SHARDS_SCHEMA = "shard INT, n_docs BIGINT, shard_tokens BIGINT, shard_start BIGINT"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding, compression, row group and page settings.

    Dictionary encoding suits tokenizer ids; delta encoding suits ids that increase in small steps.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 512 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, object]:
        """Return options for Spark's Parquet writer, which adds page indexes automatically."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            # The v2 writer delta-encodes integers that are not dictionary-encoded.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Row sizes vary too much for the writer to estimate when to check the page size.
            "parquet.page.size.row.check.min": 8,
            "parquet.page.size.row.check.max": 8,
        }


@dataclass(frozen=True)
class TokenStore:
    """Reader for an existing token store."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

        Filters on ``doc_id`` and column projections are pushed down to the Parquet scan.
        """
        return self._located(self._read("tokens", _TOKENS_SCHEMA))

    def shards(self) -> DataFrame:
        """Return shard metadata: one row per write task, so at most one per shuffle partition."""
        return self._read("shards", _SHARDS_SCHEMA)

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` for the global token range ``[start, end)``."""
        shard_start = F.col("shard_start")
        overlaps = (shard_start < end) & (shard_start + F.col("shard_tokens") > start)
        position = F.struct("shard", "shard_start")
        low, high = (
            self.shards().where(overlaps).agg(F.min(position), F.max(position)).first()
        )
        in_range = F.lit(False)
        if low and start < end:
            shard = F.col("shard")
            in_range = (
                shard.between(low.shard, high.shard)
                & ((shard > low.shard) | (F.col("shard_end") > start - low.shard_start))
                & (
                    (shard < high.shard)
                    | (F.col("shard_offset") < end - high.shard_start)
                )
            )
        slice_start = F.greatest("start", F.lit(start))
        slice_end = F.least(F.col("start") + F.col("n_tokens"), F.lit(end))
        ids = F.slice(
            "ids",
            (slice_start - F.col("start") + 1).cast("int"),
            (slice_end - slice_start).cast("int"),
        )
        docs = self._located(self._read("tokens", _TOKENS_SCHEMA).where(in_range))
        return docs.select("doc_id", slice_start.alias("start"), ids.alias("ids"))

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(folders.join(self.path, name))

    def _located(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self.shards()), "shard").select(
            "doc_id",
            (F.col("shard_start") + F.col("shard_offset")).alias("start"),
            (F.col("shard_end") - F.col("shard_offset")).alias("n_tokens"),
            "ids",
        )


def write_token_store(
    docs: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    layout: StorageLayout = StorageLayout(),
) -> TokenStore:
    """Tokenize each text in full and write the ids to a new store in ascending ``doc_id`` order.

    Texts are cheaper to shuffle than their token ids, so they are sorted first and tokenized
    during the write.

    A null or empty text is encoded as just the end id. Every row is stored: null ids sort first,
    and duplicate ids are ordered by text hash. All other columns are dropped, regardless of name.
    Empty input produces an empty store. If the store already exists, the write fails and leaves it
    unchanged.
    """

    def encode(batches: Batches) -> Batches:
        tokens_written = 0
        for batch in batches:
            for start, end in text_chunk_ranges(batch["text"], TOKENIZER_CHUNK_BYTES):
                chunk = batch[start:end]
                encoded = encoder_for(vocabulary).encode(chunk["text"])
                offsets = encoded.offsets.astype(np.int32)
                ids = encoded.ids.astype(np.int32)
                columns = {
                    "doc_id": chunk["doc_id"].cast(pa.int64()),
                    "shard": chunk["shard"],
                    "shard_offset": tokens_written + encoded.offsets[:-1],
                    "shard_end": tokens_written + encoded.offsets[1:],
                    "ids": pa.ListArray.from_arrays(offsets, ids),
                }
                tokens_written += len(ids)
                yield pa.record_batch(columns)

    spark = docs.sparkSession
    sorted_df = (
        select_keyed_texts(docs)
        .repartitionByRange("doc_id", "text_hash")
        .sortWithinPartitions("doc_id", "text_hash")
        .select("doc_id", "text", F.spark_partition_id().alias("shard"))
    )
    tokens = folders.materialize(
        map_batches(sorted_df, encode, _TOKENS_SCHEMA),
        folders.join(path, "tokens"),
        **layout.writer_options(),
    )
    shards = tokens.groupBy("shard").agg(
        F.count("*").alias("n_docs"), F.max("shard_end").alias("shard_tokens")
    )
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
        "shard_tokens"
    )
    shards.withColumn("shard_start", shard_start).write.parquet(
        folders.join(path, "shards")
    )
    return TokenStore(spark, path)
