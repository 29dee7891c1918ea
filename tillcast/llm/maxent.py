"""A hashed maximum-entropy language model with a class-factored softmax.

The model follows Mikolov et al., "Strategies for Training Large Scale Neural Network Language
Models" (2011). It predicts a token's class and then its output slot within the class, each from
the sum of the weight rows selected by hashing the context features. The most frequent words have
dedicated slots. All others share slots by suffix, splitting each slot's probability in proportion
to their add-one counts. With all weights zero, it reduces to the add-one unigram model.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.words import GOLDEN_RATIO_64, Words, hash_strings, mix64

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END_TOKEN = ""
_ENDING_BYTES = 3
_TOKENS_PER_STEP = 2048
_MAX_LOGIT = 30


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters. The model size is independent of the corpus.

    Attributes:
        features: Look-back distances of each feature's context words. Defaults to a bigram, a
            trigram and a skip-bigram.
        width: Number of classes, and of slots per class. Must be even.
        hash_bits: The weight matrix has 2 ** hash_bits rows.
    """

    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    width: int = 32
    hash_bits: int = 17
    learning_rate: float = 0.2

    def __post_init__(self):
        if self.width < 2 or self.width % 2:
            raise ValueError("The width must be even")

    @property
    def n_shared(self) -> int:
        """Number of slots shared by suffix. An equal number are dedicated to single words."""
        return self.width**2 // 2

    def zero_weights(self) -> np.ndarray:
        """Return the all-zero weights of an untrained model."""
        return np.zeros((1 << self.hash_bits, self.width), np.float32)


@dataclass(frozen=True)
class Tokens(Words):
    """Tokenized texts with ASCII letters lowercased and ``END_TOKEN`` appended to each text."""

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize texts. A null text produces only the end token."""
        words = Words.of(pc.ascii_lower(texts))
        vocabulary = pa.concat_arrays(
            [words.vocabulary, pa.array([END_TOKEN], words.vocabulary.type)]
        )
        codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
        return cls(vocabulary, codes, words.offsets + np.arange(len(words.offsets)))

    @cached_property
    def keys(self) -> np.ndarray:
        """The signed 64-bit hash of each vocabulary word, used as its global key."""
        return hash_strings(self.vocabulary).view(np.int64)

    def endings(self, n_buckets: int) -> np.ndarray:
        """Return the suffix hash bucket of each vocabulary word."""
        suffixes = pc.binary_slice(
            self.vocabulary.cast(pa.binary()), -_ENDING_BYTES, 1 << 31
        )
        suffixes = suffixes.dictionary_encode()
        buckets = (hash_strings(suffixes.dictionary) % n_buckets).astype(np.int32)
        return buckets[suffixes.indices.to_numpy()]


@dataclass(frozen=True)
class Lexicon:
    """A bounded-size summary of the training counts, broadcast to tasks.

    Attributes:
        keys: Sorted hashes of the frequent words.
        counts: Count of each frequent word.
        own_places: Dedicated slot of each frequent word, or -1 if it uses a shared slot.
        shared_places: Slot of each suffix bucket.
        mass: Sum of count + 1 over each slot's words, plus 1 for the unknown word in a shared
            slot. Slot p has index ``p % width`` within class ``p // width``.
    """

    keys: np.ndarray
    counts: np.ndarray
    own_places: np.ndarray
    shared_places: np.ndarray
    mass: np.ndarray

    @classmethod
    def build(cls, frequent_words: pa.Table, suffix_mass: np.ndarray) -> "Lexicon":
        """Build a lexicon, grouping slots into classes by frequency.

        Args:
            frequent_words: The ``word``, ``ending`` and ``count`` of the frequent words.
            suffix_mass: Sum of count + 1 over all words, per suffix bucket.
        """
        n_shared = len(suffix_mass)
        frequent_words = frequent_words.sort_by("word")
        keys, buckets, counts = (
            frequent_words[name].to_numpy() for name in ("word", "ending", "count")
        )
        top = np.argsort(-counts, kind="stable")[:n_shared]
        mass = np.zeros(2 * n_shared)
        mass[:n_shared] = (
            1 + suffix_mass - np.bincount(buckets[top], counts[top] + 1, n_shared)
        )
        mass[n_shared : n_shared + len(top)] = counts[top] + 1
        mass_order = np.argsort(-mass, kind="stable")
        slots = np.argsort(mass_order).astype(np.int32)
        dedicated_slots = np.full(len(keys), -1, np.int32)
        dedicated_slots[top] = slots[n_shared : n_shared + len(top)]
        return cls(keys, counts, dedicated_slots, slots[:n_shared], mass[mass_order])

    def look_up(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's slot and count. The count is 0 unless it is a frequent word."""
        slots = self.shared_places[tokens.endings(len(self.shared_places))]
        counts = np.zeros(len(slots), np.int64)
        if len(self.keys):
            order = np.argsort(tokens.keys)
            indices = np.searchsorted(self.keys, tokens.keys[order]).clip(
                max=len(self.keys) - 1
            )
            is_frequent = self.keys[indices] == tokens.keys[order]
            codes = order[is_frequent]
            indices = indices[is_frequent]
            counts[codes] = self.counts[indices]
            slots[codes] = np.where(
                self.own_places[indices] < 0, slots[codes], self.own_places[indices]
            )
        return slots[tokens.codes], counts[tokens.codes]


class MaxEnt:
    """Model training and scoring. Each token has two predictions: its class and its slot in it."""

    def __init__(
        self, architecture: Architecture, lexicon: Lexicon, weights: np.ndarray
    ):
        self.architecture = architecture
        self.lexicon = lexicon
        self.weights = weights
        mass_by_class = lexicon.mass.reshape(architecture.width, -1)
        priors = np.vstack([mass_by_class.sum(axis=1), mass_by_class])
        self.priors = (priors / priors.sum(axis=1, keepdims=True).clip(min=1)).astype(
            np.float32
        )
        self._factors = None
        self._leading_use = np.zeros(len(weights), np.int32)

    def log10_shares(self, tokens: Tokens, slots: np.ndarray) -> np.ndarray:
        """Return ``log10(probability / (count + 1))`` for each token."""
        if self._factors is None:
            # Cache exp(weights) to avoid an exponential for every candidate of every token.
            limit = 2 * _MAX_LOGIT / len(self.architecture.features)
            self._factors = np.exp(self.weights.clip(-limit, limit))
        probs = []
        for rows, softmax_ids, targets in self._steps(tokens, slots):
            scores = self.priors.take(softmax_ids, axis=0)
            for row in rows:
                scores *= self._factors.take(row, axis=0)
            target_scores = scores[np.arange(len(targets)), targets].astype(np.float64)
            probs.append(
                (target_scores / np.einsum("ij->i", scores)).reshape(2, -1).prod(axis=0)
            )
        return np.log10(np.concatenate(probs) / self.lexicon.mass[slots])

    def learn(self, tokens: Tokens, slots: np.ndarray) -> None:
        """Run gradient ascent on the log likelihood, updating only the rows the tokens use."""
        self._factors = None
        for rows, softmax_ids, targets in self._steps(tokens, slots):
            row_weights = self.weights.take(rows, axis=0)
            gradient = row_weights.sum(axis=0)
            np.exp(gradient.clip(-_MAX_LOGIT, _MAX_LOGIT, out=gradient), out=gradient)
            gradient *= self.priors.take(softmax_ids, axis=0)
            gradient *= (-1 / np.einsum("ij->i", gradient))[:, None]
            gradient[np.arange(len(targets)), targets] += 1
            self._update(rows.ravel(), row_weights.reshape(rows.size, -1), gradient)

    def _update(
        self, rows: np.ndarray, row_weights: np.ndarray, gradient: np.ndarray
    ) -> None:
        """Apply each prediction's gradient to its rows, whose current values are ``row_weights``.

        Scatter-add is slow, so it is used only for the few duplicate rows. Their deltas are
        accumulated into one primary occurrence per row, which is then written back whole.
        """
        indices = np.arange(len(rows), dtype=np.int32)
        self._leading_use[rows] = indices
        primary_index = self._leading_use[rows]
        # Average the gradients of rows shared by many tokens in a step to avoid overshooting.
        rates = 1 / (
            np.bincount(primary_index)[primary_index]
            + 1 / self.architecture.learning_rate
        )
        rates = rates.astype(np.float32).reshape(-1, len(gradient), 1)
        deltas = (rates * gradient).reshape(row_weights.shape)
        row_weights += deltas
        duplicates = np.flatnonzero(primary_index != indices)
        primaries = np.flatnonzero(primary_index == indices)
        # View as complex numbers to add two weights at a time.
        pairs = deltas.take(duplicates, axis=0).view(np.complex64)
        flat_indices = primary_index[duplicates, None] * pairs.shape[1] + np.arange(
            pairs.shape[1]
        )
        np.add.at(
            row_weights.view(np.complex64).ravel(), flat_indices.ravel(), pairs.ravel()
        )
        row_dtype = f"V{row_weights.strides[0]}"
        self.weights.view(row_dtype).put(
            rows[primaries], row_weights.take(primaries, axis=0).view(row_dtype)
        )

    def _steps(
        self, tokens: Tokens, slots: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield mini-batches of each prediction's feature weight rows, softmax ID and target."""
        word_hashes = tokens.keys.view(np.uint64)[tokens.codes]
        position = tokens.counts[tokens.text_index] - tokens.remaining
        contexts = []
        for feature_index, distances in enumerate(self.architecture.features):
            context = np.full(len(word_hashes), feature_index, np.uint64)
            for distance in distances:
                context = mix64(context) + np.roll(word_hashes, distance) * (
                    position >= distance
                )
            contexts.append(context)
        contexts = np.stack(contexts)
        salts = mix64(np.arange(len(self.priors)))
        for start in range(0, len(word_hashes), _TOKENS_PER_STEP):
            batch = slice(start, start + _TOKENS_PER_STEP)
            classes, class_slots = np.divmod(slots[batch], self.architecture.width)
            softmax_ids = np.concatenate([np.zeros_like(classes), classes + 1])
            hashes = (
                np.tile(contexts[:, batch], 2) ^ salts[softmax_ids]
            ) * GOLDEN_RATIO_64
            rows = (hashes >> (64 - self.architecture.hash_bits)).astype(np.intp)
            yield rows, softmax_ids, np.concatenate([classes, class_slots])
