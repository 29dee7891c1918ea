"""Encode fill-in-the-middle examples as token ids for training.

Encoding an example as one string would tokenize its sentinels as ordinary text and could merge their
characters with adjacent text. Instead, each part is encoded separately and each sentinel maps to one
id outside the vocabulary. No text can produce these ids, even if it contains a sentinel.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.byte_pairs import ByteVocabulary, decoded_bytes
from tillcast.llm.fill_in_middle import (
    FORMS,
    PARTS,
    PLAIN,
    InfillingSettings,
    extract_parts,
)
from tillcast.llm.tasks import Batches, map_batches, rebatch_by_size

SentinelIds = tuple[int, int, int]


def _resolve_sentinel_ids(
    vocabulary: ByteVocabulary, sentinel_ids: SentinelIds | None
) -> dict[str, int]:
    n_tokens = len(vocabulary.tokens)
    ids = sentinel_ids or range(n_tokens + 1, n_tokens + 1 + len(PARTS))
    is_unused = [
        i >= n_tokens or (i >= 0 and not vocabulary.tokens[i].is_valid) for i in ids
    ]
    if len(set(ids)) != len(PARTS) or not all(is_unused):
        raise ValueError(
            "Need three different sentinel ids that the vocabulary does not use"
        )
    return dict(zip(PARTS, ids, strict=True))


def encode_examples(
    examples: DataFrame,
    vocabulary: ByteVocabulary,
    settings: InfillingSettings = InfillingSettings(),
    sentinel_ids: SentinelIds | None = None,
    share_bytes: int = 4 << 20,
) -> DataFrame:
    """Encode the output of ``fill_in_middle`` as token ids, without a shuffle.

    Args:
        sentinel_ids: Token ids inserted before the prefix, middle and suffix. By default these
            follow the vocabulary, with one id reserved for an end-of-text token.
        share_bytes: Approximate bytes of text per batch. BPE merges are applied once per batch.

    Returns:
        One row per example: ``doc_id``, ``form``, ``ids``, and ``middle_start``, the zero-based
        offset of the middle, which runs to the end of ``ids``. The offset is null for plain examples.

    A null or empty output produces no ids, and an unknown or null ``form`` is treated as plain.
    Texts can be any length. Rows with duplicate or null ids are all encoded. Other columns are
    dropped, regardless of name. Empty input returns no rows.
    """
    sentinel_by_part = _resolve_sentinel_ids(vocabulary, sentinel_ids)
    broadcast_vocab = examples.sparkSession.sparkContext.broadcast(vocabulary)
    output, form = F.col("output"), F.col("form")

    def encode_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, PARTS, share_bytes):
            ids = broadcast_vocab.value.encode(batch[part] for part in PARTS)
            yield pa.record_batch(
                [batch["doc_id"], batch["form"], *ids], batch.schema.names
            )

    def get_part_text(part: str) -> Column:
        cases = [
            F.when(form == name, extract_parts(output, name, settings)[part])
            for name in FORMS
        ]
        return F.coalesce(*cases, output if part == "prefix" else F.lit("")).alias(part)

    def prepend_sentinel(part: str) -> Column:
        return F.array_prepend(part, sentinel_by_part[part])

    texts = examples.select("doc_id", "form", *map(get_part_text, PARTS))
    parts_schema = ", ".join(f"{part} ARRAY<INT>" for part in PARTS)
    encoded = map_batches(
        texts,
        encode_batches,
        f"doc_id {texts.dtypes[0][1]}, form STRING, {parts_schema}",
    )
    n_context_tokens = F.size("prefix") + F.size("suffix")
    is_split = form.isin(*FORMS) & (n_context_tokens + F.size("middle") > 0)
    form_cases = [
        F.when(form == name, F.concat(*map(prepend_sentinel, order)))
        for name, order in FORMS.items()
    ]
    return encoded.select(
        "doc_id",
        "form",
        F.when(is_split, F.coalesce(*form_cases))
        .otherwise(F.col("prefix"))
        .alias("ids"),
        F.when(is_split, n_context_tokens + len(PARTS)).alias("middle_start"),
    )


def restore_bytes(
    spark: SparkSession,
    ids: Column,
    form: Column,
    vocabulary: ByteVocabulary,
    sentinel_ids: SentinelIds | None = None,
) -> Column:
    """Decode an example's ``ids`` back into the bytes of the original document.

    Also works with a model-generated middle. Returns null for an unknown ``form``, for missing,
    duplicate or out-of-order sentinels, and for null or unknown ids.
    """
    sentinel_by_part = _resolve_sentinel_ids(vocabulary, sentinel_ids)
    ordered_ids = F.when(form == PLAIN, ids)
    for name, order in FORMS.items():
        starts = [
            F.array_position(ids, sentinel_by_part[part]).cast("int") for part in order
        ]
        ends = [*starts[1:], F.size(ids) + 1]
        parts = {
            part: F.slice(ids, start + 1, end - start - 1)
            for part, start, end in zip(order, starts, ends)
        }
        matches_form = (
            (form == name)
            & (starts[0] == 1)
            & (starts[1] > 1)
            & (starts[2] > starts[1])
        )
        ordered_ids = ordered_ids.when(
            matches_form, F.concat(*[parts[part] for part in PARTS])
        )
    return decoded_bytes(spark, ordered_ids, vocabulary)
