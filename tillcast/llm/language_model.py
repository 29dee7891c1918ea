"""Train a maximum-entropy language model on a corpus and score documents with it.

The word count table grows with the corpus, so it is joined rather than broadcast. Tasks receive
only the weights and the frequent words, both bounded in size. Training uses iterative parameter
mixing (McDonald, Hall and Mann, 2010): each task starts from the same weights and runs gradient
steps on its own partition, then the weight deltas are averaged by tree aggregation.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.maxent import Architecture, Lexicon, MaxEnt, Tokens
from tillcast.llm.tasks import (
    Batches,
    map_batches,
    rebatch_by_size,
    make_text_udf,
    text_chunk_ranges,
)
from tillcast.llm.words import sizes_to_offsets
from tillcast.sources.folders import materialize

_COUNTING_PIECE_BYTES = 8 << 20
_WEIGHT_BLOCKS = 128
_MIX_BATCH_SIZE = 256
_DELTAS_SCHEMA = "task BIGINT, block BIGINT, n_tokens BIGINT, change BINARY"
_PARTIAL_SCORES = pa.struct(
    [
        ("n_tokens", pa.int64()),
        ("log_shares", pa.float64()),
        ("log_counts", pa.float64()),
        ("rare_words", pa.list_(pa.int64())),
    ]
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model and its word ``counts`` (``n_tokens`` tokens, ``n_words`` distinct words)."""

    architecture: Architecture
    counts: DataFrame
    n_tokens: int
    n_words: int
    lexicon: Broadcast[Lexicon]
    weights: Broadcast[np.ndarray]


def _count_words(texts_df: DataFrame, n_suffix_buckets: int) -> DataFrame:
    def count_partition(batches: Batches) -> Batches:
        for batch in batches:
            for start, end in text_chunk_ranges(batch["text"], _COUNTING_PIECE_BYTES):
                tokens = Tokens.of(batch["text"][start:end])
                columns = (
                    tokens.keys,
                    tokens.endings(n_suffix_buckets),
                    np.bincount(tokens.codes),
                )
                yield pa.record_batch(list(columns), ["word", "ending", "count"])

    partial_counts_df = map_batches(
        texts_df, count_partition, "word BIGINT, ending INT, count BIGINT"
    )
    return partial_counts_df.groupBy("word", "ending").agg(
        F.sum("count").alias("count")
    )


def _get_frequent_words(counts_df: DataFrame, limit: int) -> pa.Table:
    """Return the most frequent words, using the lowest count threshold that fits in ``limit``."""
    # The unpartitioned window is small: N tokens have fewer than sqrt(2 N) distinct counts.
    histogram_df = counts_df.groupBy("count").agg(F.count("*").alias("n_words"))
    cumulative_df = histogram_df.withColumn(
        "n", F.sum("n_words").over(Window.orderBy(F.desc("count")))
    )
    min_count = cumulative_df.where(F.col("n") <= limit).agg(F.min("count")).first()[0]
    return counts_df.where(F.col("count") >= F.lit(min_count)).toArrow()


def _average_deltas(group: pa.Table) -> pa.Table:
    group = group.sort_by([("n_tokens", "ascending"), ("change", "ascending")])
    n_tokens = group["n_tokens"].to_numpy()
    mean = sum(
        np.frombuffer(delta, np.float16) * np.float32(weight)
        for delta, weight in zip(group["change"].to_pylist(), n_tokens / n_tokens.sum())
    )
    merged = {
        "n_tokens": [n_tokens.sum()],
        "change": [mean.astype(np.float16).tobytes()],
    }
    return pa.table({"task": group["task"][:1], "block": group["block"][:1], **merged})


def _compute_mixed_delta(
    texts_df: DataFrame, n_tasks: int, model: LanguageModel
) -> np.ndarray:
    """Train on each partition and return the mean weight delta, weighted by token count."""
    architecture = model.architecture
    lexicon = model.lexicon
    initial_weights = model.weights

    def train_partition(batches: Batches) -> Batches:
        local_model, n_tokens = (
            MaxEnt(architecture, lexicon.value, initial_weights.value.copy()),
            0,
        )
        for batch in rebatch_by_size(batches, "text"):
            tokens = Tokens.of(batch["text"])
            local_model.learn(tokens, lexicon.value.look_up(tokens)[0])
            n_tokens, task_id = n_tokens + len(tokens.codes), batch["task"][0].as_py()
        if n_tokens:
            delta = (local_model.weights - initial_weights.value).astype(np.float16)
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "task": task_id,
                        "block": block_id,
                        "n_tokens": n_tokens,
                        "change": block.tobytes(),
                    }
                    for block_id, block in enumerate(
                        np.array_split(delta, _WEIGHT_BLOCKS)
                    )
                ]
            )

    partitioned_df = (
        texts_df.withColumn("task", F.pmod(F.hash("draw"), F.lit(n_tasks)))
        .repartitionById(n_tasks, "task")
        .sortWithinPartitions("draw")
    )
    deltas_df = map_batches(partitioned_df, train_partition, _DELTAS_SCHEMA)
    while n_tasks > 1:
        n_tasks = math.ceil(n_tasks / _MIX_BATCH_SIZE)
        grouped = deltas_df.withColumn("task", F.col("task") % n_tasks).groupBy(
            "task", "block"
        )
        deltas_df = grouped.applyInArrow(_average_deltas, _DELTAS_SCHEMA)
    blocks = deltas_df.toArrow().sort_by("block")["change"].to_pylist()
    if not blocks:
        return architecture.zero_weights()
    return np.frombuffer(b"".join(blocks), np.float16).reshape(-1, architecture.width)


def train_language_model(
    docs_df: DataFrame,
    architecture: Architecture = Architecture(),
    n_mixings: int = 3,
    tokens_per_task: int = 4_000_000,
    max_frequent_words: int = 1 << 19,
) -> LanguageModel:
    """Count the tokens in the ``text`` column and train on them for one epoch.

    Args:
        n_mixings: Number of rounds to split the documents into. Weights are mixed after each.
        tokens_per_task: Approximate number of tokens a task trains on before emitting its delta.
            The delta covers every weight row, so this is raised to at least the number of rows.
        max_frequent_words: Maximum number of word counts to broadcast.

    A null text is treated as empty and contains only the end token. Duplicate rows are counted
    every time. Empty input produces a model with an empty vocabulary. Documents are partitioned
    and sorted by a hash of ID and text, so the weights do not depend on the input partitioning.
    Other columns are ignored.
    """
    sc = docs_df.sparkSession.sparkContext
    counts_df = materialize(_count_words(docs_df.select("text"), architecture.n_shared))
    suffix_totals = np.zeros((architecture.n_shared, 2), np.int64)
    for bucket, *totals in (
        counts_df.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
    ):
        suffix_totals[bucket] = totals
    n_tokens, n_words = suffix_totals.sum(axis=0).tolist()
    frequent_words = _get_frequent_words(counts_df, max_frequent_words)
    lexicon = sc.broadcast(Lexicon.build(frequent_words, suffix_totals.sum(axis=1)))

    def build_model(weights: np.ndarray) -> LanguageModel:
        broadcast_weights = sc.broadcast(weights)
        return LanguageModel(
            architecture, counts_df, n_tokens, n_words, lexicon, broadcast_weights
        )

    model = build_model(architecture.zero_weights())
    effective_tokens_per_task = max(tokens_per_task, len(model.weights.value))
    n_tasks = max(1, math.ceil(n_tokens / n_mixings / effective_tokens_per_task))
    texts_df = docs_df.select(F.xxhash64("doc_id", "text").alias("draw"), "text")
    for round_index in range(n_mixings):
        delta = _compute_mixed_delta(
            texts_df.where(F.pmod("draw", n_mixings) == round_index), n_tasks, model
        )
        previous_model = model
        model = build_model(model.weights.value + delta)
        previous_model.weights.destroy()
    return model


def score_documents(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log10 probability of each document's full text.

    Returns:
        One row per input row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
        ``base_score`` (under the add-one unigram model) and ``score`` (under the model).

    A null or empty text is scored as just the end token. Rows with duplicate or null IDs are
    scored independently. All other columns are dropped, regardless of name. Empty input produces
    an empty DataFrame.
    """
    scorer = docs_df.sparkSession.sparkContext.broadcast(
        MaxEnt(model.architecture, model.lexicon.value, model.weights.value)
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        tokens = Tokens.of(texts)
        slots, counts = scorer.value.lexicon.look_up(tokens)
        log_shares = scorer.value.log10_shares(tokens, slots)
        is_rare = counts == 0
        rare_offsets = sizes_to_offsets(tokens.total(is_rare)).astype(np.int32)
        columns = (
            tokens.counts,
            np.add.reduceat(log_shares, tokens.offsets[:-1]),
            np.add.reduceat(np.log10(counts + 1), tokens.offsets[:-1]),
            pa.ListArray.from_arrays(rare_offsets, tokens.keys[tokens.codes[is_rare]]),
        )
        return pa.StructArray.from_arrays(columns, fields=list(_PARTIAL_SCORES))

    score_udf = make_text_udf(docs_df.sparkSession, score_batch, _PARTIAL_SCORES)
    partial_scores_df = materialize(
        docs_df.select("doc_id", score_udf("text").alias("scores")).select(
            F.monotonically_increasing_id().alias("serial"), "doc_id", "scores.*"
        )
    )
    rare_scores_df = (
        partial_scores_df.select("serial", F.explode("rare_words").alias("word"))
        .join(model.counts, "word")
        .groupBy("serial")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
        )
    )
    n_known = F.col("n_tokens") - F.col("n_unlisted") + F.coalesce("n_rare", F.lit(0))
    log_counts = F.col("log_counts") + F.coalesce("log_rare", F.lit(0.0))
    log_total = math.log10(model.n_tokens + model.n_words + 1)
    totals_df = partial_scores_df.withColumn("n_unlisted", F.size("rare_words")).drop(
        "rare_words"
    )
    return totals_df.join(rare_scores_df, "serial", "left").select(
        "doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("log_shares")).alias("score"),
    )
