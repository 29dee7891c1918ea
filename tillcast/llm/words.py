"""Tokenize batches of texts into flat arrays and compute 64-bit word and n-gram hashes."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# SplitMix64 constants: the increment and the finalizer's multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FACTORS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64) + GOLDEN_RATIO_64
    values = (values ^ (values >> 30)) * _MIX_FACTORS[0]
    values = (values ^ (values >> 27)) * _MIX_FACTORS[1]
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, stable across processes."""
    raw = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


@dataclass(frozen=True)
class Words:
    """Tokenized texts, dictionary-encoded so that string operations run once per distinct word.

    Text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace. Null texts are treated as empty."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        return cls.from_parts(tokens, pc.not_equal(tokens.flatten(), ""))

    @classmethod
    def from_parts(cls, tokens: pa.ListArray, mask: pa.BooleanArray) -> "Words":
        """Dictionary-encode pre-tokenized texts, keeping only the tokens selected by ``mask``."""
        encoded = tokens.flatten().filter(mask).dictionary_encode()
        offsets = sizes_to_offsets(mask.to_numpy(zero_copy_only=False))[
            tokens.offsets.to_numpy()
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def text_index(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each position to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.codes))

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integers or booleans for each text."""
        return np.diff(sizes_to_offsets(word_values)[self.offsets])

    def window_hashes(self, word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncated at the end of its text."""
        padded = np.concatenate([word_hashes, np.zeros(ngram_size, np.uint64)])
        hashes = word_hashes.copy()
        for offset in range(1, ngram_size):
            hashes *= GOLDEN_RATIO_64
            hashes += padded[offset : offset + len(hashes)] * (self.remaining > offset)
        return hashes
