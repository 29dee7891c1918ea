"""Text tokenization in Spark tasks."""

import os
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillcast.llm.tasks import distribute_package
from tillcast.llm.words import Words, hash_strings, sizes_to_offsets

TOKENIZER_CHUNK_BYTES = 2 << 20
MAX_CACHED_WORDS = 1 << 21
SENTENCE_END_PATTERN = r"""[.!?…。！？]["'”’»)\]]*$"""

_WORDS_PER_CALL = 64
_SEPARATOR = "`"
_CAPACITY_PER_WORD = 8
_PROBE_TEXTS = (
    "It's  two\twords.\n\nÉté: (12.5%) ﬁne Straße\r\n",
    " new york, 東京 a b _x ",
    "a b",
)

# The concatenated token ids of several strings, and the token count of each string.
RaggedArray = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and its end-of-document token id, serialized with the tasks."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file. Executors do not need access to it."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def id_type(self) -> np.dtype:
        """Return the narrowest unsigned dtype that fits every token id."""
        return _token_id_dtype(Tokenizer.from_str(self.definition), self.end_id)


def _token_id_dtype(tokenizer: Tokenizer, end_id: int) -> np.dtype:
    return np.dtype(
        "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
    )


@dataclass(frozen=True)
class EncodedBatch:
    """Concatenated token ids for a batch of texts, with text offsets and sentence end offsets."""

    ids: np.ndarray
    offsets: np.ndarray
    sentence_ends: np.ndarray


class _WordCache:
    """Cache of token ids per word, keyed by the word's 64-bit hash.

    It retains the first words seen, which include the frequent ones. Word ``i`` maps to
    ``ids[offsets[i]:offsets[i + 1]]``. New words are appended after the cached entries; once the
    cache is full, they are overwritten by the next lookup.
    """

    def __init__(self, id_type: np.dtype):
        self.keys = np.zeros(0, np.uint64)
        self.numbers = np.zeros(0, np.int32)
        self.offsets = np.zeros(1, np.int32)
        self.ids = np.zeros(0, id_type)

    def look_up(
        self, words: pa.Array, tokenize: Callable[[list[str]], RaggedArray]
    ) -> np.ndarray:
        """Return each word's cache index, valid until the next call. Words must be distinct."""
        keys = hash_strings(words)
        order = np.argsort(keys)
        keys, n_cached = keys[order], len(self.keys)
        positions = np.searchsorted(self.keys, keys)
        is_cached = positions < n_cached
        is_cached[is_cached] = self.keys[positions[is_cached]] == keys[is_cached]
        misses = np.flatnonzero(~is_cached)
        indices = np.empty(len(keys), np.int32)
        indices[order[is_cached]] = self.numbers[positions[is_cached]]
        indices[order[misses]] = n_cached + np.arange(len(misses))

        ids, sizes = tokenize(
            words.take(order[misses]).to_numpy(zero_copy_only=False).tolist()
        )
        n_ids = self.offsets[n_cached]
        self.ids = _write_to_buffer(self.ids, n_ids, ids)
        self.offsets = _write_to_buffer(
            self.offsets, n_cached, n_ids + sizes_to_offsets(sizes)
        )
        if (
            n_cached < MAX_CACHED_WORDS
            and n_ids < MAX_CACHED_WORDS * _CAPACITY_PER_WORD
        ):
            self.keys = np.insert(self.keys, positions[misses], keys[misses])
            self.numbers = np.insert(
                self.numbers, positions[misses], indices[order[misses]]
            )
        return indices


def _write_to_buffer(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    """Write ``values`` at offset ``start`` and return the buffer, reallocating it if too small."""
    end = start + len(values)
    if end > len(buffer):
        buffer = np.pad(buffer, (0, end + end // 4 - len(buffer)))
    buffer[start:end] = values
    return buffer


class Encoder:
    """Tokenizes texts without special tokens and appends the end id to each.

    If the tokenizer discards whitespace and never uses context across it, words can be tokenized
    independently. Each distinct word is then encoded once and cached, which is several times
    faster. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.end_id = vocabulary.end_id
        self.memory = _WordCache(_token_id_dtype(self.tokenizer, self.end_id))
        self.separator_ids = self._tokenize([_SEPARATOR])[0]
        probes = pa.array(_PROBE_TEXTS)
        self.by_word = self.tokenizer.pre_tokenizer is not None and np.array_equal(
            self._encode_words(probes).ids, self._encode_whole(probes).ids
        )

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode full texts, treating nulls as empty and the end of a text as a sentence end."""
        encoded = (self._encode_words if self.by_word else self._encode_whole)(
            texts.fill_null("")
        )
        offsets = encoded.offsets + np.arange(len(encoded.offsets))
        next_text_indices = np.searchsorted(encoded.offsets, encoded.sentence_ends)
        is_mid_text = encoded.offsets[next_text_indices] != encoded.sentence_ends
        ends = np.concatenate(
            [(encoded.sentence_ends + next_text_indices - 1)[is_mid_text], offsets[1:]]
        )
        return EncodedBatch(
            np.insert(encoded.ids, encoded.offsets[1:], self.end_id),
            offsets,
            np.sort(ends),
        )

    def _tokenize(self, strings: Sequence[str]) -> RaggedArray:
        encodings = self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return ids, np.fromiter(map(len, encodings), np.int64)

    def _tokenize_words(self, words: list[str]) -> RaggedArray:
        """Tokenize words in separator-delimited batches to amortize the per-call overhead."""
        parts = [self._tokenize([])]
        for batch in batched(words, _WORDS_PER_CALL):
            ids, _ = self._tokenize([f" {_SEPARATOR} ".join(["", *batch, ""])])
            is_separator = ids == (
                self.separator_ids[0] if len(self.separator_ids) == 1 else -1
            )
            (bounds,) = is_separator.nonzero()
            if len(bounds) == len(batch) + 1:
                parts.append((ids[~is_separator], bounds[1:] - bounds[:-1] - 1))
            else:
                parts.append(self._tokenize(batch))
        return tuple(map(np.concatenate, zip(*parts)))

    def _encode_whole(self, texts: pa.Array) -> EncodedBatch:
        ids, sizes = self._tokenize(texts.to_pylist())
        unique_ids = np.unique(ids)
        decoded = pa.array(
            self.tokenizer.decode_batch(unique_ids[:, None].tolist()), pa.string()
        )
        ends = np.flatnonzero(np.isin(ids, unique_ids[_ends_sentence(decoded)])) + 1
        return EncodedBatch(ids, sizes_to_offsets(sizes), ends)

    def _encode_words(self, texts: pa.Array) -> EncodedBatch:
        words, cache = Words.of(texts), self.memory
        cache_indices = cache.look_up(words.vocabulary, self._tokenize_words)
        starts = cache.offsets[cache_indices]
        sizes = (cache.offsets[cache_indices + 1] - starts)[words.codes]
        word_offsets = sizes_to_offsets(sizes).astype(np.int32)
        gather_indices = np.repeat(starts[words.codes] - word_offsets[:-1], sizes)
        gather_indices += np.arange(len(gather_indices), dtype=np.int32)
        ends = word_offsets[1:][_ends_sentence(words.vocabulary)[words.codes]]
        return EncodedBatch(
            cache.ids.take(gather_indices), word_offsets[words.offsets], ends
        )


def _ends_sentence(strings: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(strings, SENTENCE_END_PATTERN).to_numpy(
        zero_copy_only=False
    )


@lru_cache(maxsize=1)
def encoder_for(vocabulary: Vocabulary) -> Encoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    return Encoder(vocabulary)


def checksums(lists: pa.Array) -> pa.Array:
    """Compute the CRC-32 of each list of token ids, serialized as little-endian uint32."""
    values = lists.values.to_numpy()
    bounds = pairwise(lists.offsets.to_numpy().tolist())
    return pa.array(
        [zlib.crc32(values[a:b].astype("<u4")) for a, b in bounds], pa.int64()
    )


def ids_crc32(spark: SparkSession, ids: Column | str) -> Column:
    """Apply :func:`checksums` to an array column as an Arrow UDF."""
    distribute_package(spark)
    return F.arrow_udf(checksums, "long")(ids)
