"""Byte-level BPE encoding, by replaying merges over the corpus, and decoding.

Texts are encoded in batches. A task splits each batch into words, deduplicates them, replays the
vocabulary's merges once over the distinct words, and maps the token ids back to the texts. A word's
ids depend only on the word, so batches are independent and no shuffle is needed. Even a word or
text that makes up a third of the corpus is encoded only once per batch.
"""

import base64
import sys
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from tillcast.llm.merge_replay import Merges, replay_merges
from tillcast.llm.tasks import (
    Batches,
    map_batches,
    rebatch_by_size,
    distribute_package,
    text_chunk_ranges,
)
from tillcast.llm.words import sizes_to_offsets

# Standard byte-level pre-tokenization: contractions, letters, digits, symbols and whitespace.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_TOKENS = 1 << 21

_NONCHARACTER = "\uffff"


@cache
def _unassigned_chars_pattern() -> str:
    """Build a pattern for characters assigned in ``regex`` but unassigned in ``tokenizers``."""
    all_chars = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    unassigned = normalizers.Replace(Regex(r"\P{Cn}+"), "").normalize_str(all_chars)
    code_points = np.array(
        [*map(ord, regex.findall(rf"\P{{Cn}}|{_NONCHARACTER}", unassigned))]
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"


@dataclass(frozen=True)
class ByteVocabulary:
    """A BPE vocabulary: token bytes by id (null if unused), merges and a pre-tokenization pattern.

    It holds at most ``MAX_TOKENS`` ids, which bounds the broadcast size. Pre-tokenization follows
    the tokenizer libraries' Unicode version: ``newer`` characters are neither letters nor digits.
    """

    tokens: pa.BinaryArray
    merges: Merges
    pattern: str
    newer: str

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = WORD_PATTERN
    ) -> Self:
        """Build a vocabulary using ranks as ids. ``pattern`` must have no capturing groups."""
        id_to_token = {rank: token for token, rank in ranks.items()}
        if len(id_to_token) < len(ranks) or not all(
            0 <= rank < MAX_TOKENS for rank in id_to_token
        ):
            raise ValueError(f"Ranks must be distinct and from 0 to {MAX_TOKENS - 1}")
        if regex.compile(pattern).groups:
            raise ValueError("Write the groups of the pattern as (?:...)")
        merges = Merges.from_ranks(ranks)
        tokens = pa.array(map(id_to_token.get, range(len(merges.pairs))), pa.binary())
        return cls(tokens, merges, pattern, _unassigned_chars_pattern())

    @classmethod
    def from_file(cls, path: str, pattern: str = WORD_PATTERN) -> Self:
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls.from_ranks(
            {base64.b64decode(token): int(n) for token, n in lines}, pattern
        )

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Pre-tokenize each text into words, returned as bytes."""
        pattern = regex.compile(self.pattern)

        def split_words(text: str | None, has_newer_chars: bool | None) -> list[str]:
            if not has_newer_chars:
                return pattern.findall(text or "", concurrent=False)
            masked = regex.sub(self.newer, _NONCHARACTER, text)
            return [text[slice(*word.span())] for word in pattern.finditer(masked)]

        needs_masking = pc.match_substring_regex(texts, self.newer).to_pylist()
        return pa.array(
            map(split_words, texts.to_pylist(), needs_masking), pa.list_(pa.binary())
        )

    def encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return each word's token ids. In-vocabulary words map to their id, bypassing merges."""
        vocab_ids = pc.index_in(words, self.tokens)
        in_vocab = vocab_ids.is_valid().to_numpy(zero_copy_only=False)
        oov_words = words.filter(~in_vocab)
        data = np.frombuffer(
            b"".join(oov_words.to_numpy(zero_copy_only=False)), np.uint8
        )
        merged, offsets = replay_merges(
            self.merges, data, sizes_to_offsets(pc.binary_length(oov_words).to_numpy())
        )
        sizes = np.ones(len(words), np.int32)
        sizes[~in_vocab] = np.diff(offsets)
        ids = np.repeat(vocab_ids.fill_null(-1).to_numpy(), sizes)
        ids[ids < 0] = merged
        return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), ids)

    def encode(self, chunks: Iterable[pa.Array]) -> Iterator[pa.ListArray]:
        """Yield each text's token ids, chunk by chunk, replaying merges once across all chunks."""
        word_chunks = [self.split(texts) for texts in chunks]
        all_words = pa.chunked_array(
            [chunk.values for chunk in word_chunks]
        ).combine_chunks()
        dict_encoded = all_words.dictionary_encode()
        word_ids = self.encode_words(dict_encoded.dictionary)
        offset = 0
        for chunk in word_chunks:
            ids = word_ids.take(dict_encoded.indices.slice(offset, len(chunk.values)))
            yield pa.ListArray.from_arrays(ids.offsets.take(chunk.offsets), ids.values)
            offset += len(chunk.values)

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes, or to null if any id is null or unknown."""
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens)))
        tokens = self.tokens.take(pc.if_else(in_range, ids, None))
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ).astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )


def encode_documents(
    docs: DataFrame, vocabulary: ByteVocabulary, batch_bytes: int = 4 << 20
) -> DataFrame:
    """Encode each row's full ``text`` without special tokens, returning ``doc_id`` and ``ids``.

    ``batch_bytes`` is the approximate amount of text per merge replay. Larger batches are faster
    and use more memory, but never change the result.

    Null and empty texts produce empty id lists. Texts and words may be of any length. Among pairs
    of equal rank, the leftmost merges first. Rows with a duplicate or null ``doc_id`` are each
    encoded. Other columns are dropped regardless of name. Empty input produces empty output.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text", batch_bytes):
            chunks = [
                batch[start:end] for start, end in text_chunk_ranges(batch["text"])
            ]
            for chunk, ids in zip(
                chunks, vocab_bc.value.encode(chunk["text"] for chunk in chunks)
            ):
                yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids})

    texts = docs.select("doc_id", "text")
    return map_batches(texts, encode, f"doc_id {texts.dtypes[0][1]}, ids ARRAY<INT>")


def decoded_bytes(
    spark: SparkSession, ids: Column | str, vocabulary: ByteVocabulary
) -> Column:
    """Decode a column of token id lists to bytes.

    Returns bytes rather than text because a list may end mid-character. An empty list decodes to
    empty bytes. A null list, or one containing a null or unknown id, decodes to null.
    """
    distribute_package(spark)
    vocab_bc = spark.sparkContext.broadcast(vocabulary)

    def decode(id_lists: pa.Array) -> pa.Array:
        return vocab_bc.value.decode(id_lists)

    return F.arrow_udf(decode, "binary")(ids)
