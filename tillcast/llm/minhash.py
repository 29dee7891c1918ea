"""Shingle sets, MinHash signatures and sequential Bayesian pruning of candidate pairs."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillcast.llm.tasks import chunk_ranges, text_chunk_ranges
from tillcast.llm.words import Words, hash_strings, mix64, sizes_to_offsets

# Signatures store one byte per MinHash value, so a band of eight fits in one 64-bit word.
BAND_HASHES = 8
_COLLISION_PROBABILITY = 1 / 256
_PAIR_BATCH_SIZE = 8192
_PARITY_BITS = 2048

Pairs = tuple[np.ndarray, np.ndarray]

SKETCH_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "signature": pa.binary()}
)
SHINGLE_SET_TYPE = pa.struct({"shingles": pa.list_(pa.int64()), "parity": pa.binary()})


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        min_percent: Minimum Jaccard similarity of two shingle sets, in percent.
        batch_hashes: Number of hashes compared between pruning checkpoints.
        miss_probability: Pruning threshold on the posterior probability that a pair meets
            ``min_percent``, divided evenly across the checkpoints.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_bands: int = 48
    batch_hashes: int = 32
    miss_probability: float = 1e-4

    def __post_init__(self):
        if min(self.shingle_words, self.n_bands, self.batch_hashes) < 1:
            raise ValueError("Shingles, bands and batches need a positive size")
        if not (0 < self.min_percent <= 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "Need a similarity of 1 to 100 percent and a miss probability below 1"
            )

    @property
    def n_hashes(self) -> int:
        """The number of hashes in a signature."""
        return self.n_bands * BAND_HASHES

    @property
    def match_rate(self) -> float:
        """The expected fraction of matching signature bytes at the similarity threshold."""
        return 1 - (1 - self.min_percent / 100) * (1 - _COLLISION_PROBABILITY)

    @property
    def band_miss_probability(self) -> float:
        """The probability that a pair at the similarity threshold has no matching band."""
        return (1 - self.match_rate**BAND_HASHES) ** self.n_bands

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """The minimum matches needed to avoid pruning, keyed by the number of hashes compared.

        Under a uniform prior, the posterior probability of a match rate of r or more after m
        matches in n hashes is that of at most m successes in n + 1 trials at rate r (Satuluri and
        Parthasarathy, "Bayesian Locality Sensitive Hashing", 2012).
        """
        checkpoints = [
            *range(self.batch_hashes, self.n_hashes, self.batch_hashes),
            self.n_hashes,
        ]
        rate = self.match_rate
        alpha = self.miss_probability / len(checkpoints)

        def compute_min_matches(n: int) -> int:
            terms = (
                math.comb(n + 1, m) * rate**m * (1 - rate) ** (n + 1 - m)
                for m in range(n)
            )
            return sum(posterior < alpha for posterior in accumulate(terms))

        return {n: compute_min_matches(n) for n in checkpoints}

    def confirms(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two full, sorted shingle sets meet the Jaccard similarity threshold."""
        merged = np.concatenate([left, right])
        merged.sort(kind="stable")
        n_shared = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * n_shared >= self.min_percent * (len(merged) - n_shared)


def compute_shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``size``-word shingles.

    ASCII case is ignored. A shorter text yields one shingle, and a text with no words yields none.
    """
    sets = []
    for chunk_start, chunk_end in text_chunk_ranges(texts):
        words = Words.of(pc.ascii_lower(texts[chunk_start:chunk_end]))
        hashes = mix64(
            words.window_hashes(hash_strings(words.vocabulary)[words.codes], size)
        )
        starts_shingle = (
            words.remaining >= np.minimum(words.counts, size)[words.text_index]
        )
        hashes, bounds = hashes[starts_shingle], sizes_to_offsets(
            words.total(starts_shingle)
        )
        for start, stop in pairwise(bounds.tolist()):
            hashes[start:stop].sort()
        is_new = np.ones(len(hashes) + 1, bool)
        is_new[1:-1] = hashes[1:] != hashes[:-1]
        is_new[bounds] = True
        distinct, bounds = hashes[is_new[:-1]], sizes_to_offsets(is_new)[bounds]
        sets += [distinct[start:stop] for start, stop in pairwise(bounds.tolist())]
    return sets


def sketch(texts: pa.Array, similarity: SimilaritySettings) -> pa.Array:
    """Compute each text's shingle count, 128-bit shingle set digest and MinHash signature."""
    sets = compute_shingle_sets(texts, similarity.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    signatures = np.zeros((len(sets), similarity.n_hashes), np.uint8)
    if sizes.any():
        shingles = np.concatenate(sets).astype(np.uint32)
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        # Multiplying by an odd number permutes the 32-bit values.
        factors = mix64(np.arange(similarity.n_hashes)).astype(np.uint32) | 1
        permuted = np.empty_like(shingles)
        minima = [
            np.minimum.reduceat(np.multiply(shingles, f, permuted), starts)
            for f in factors
        ]
        signatures[sizes > 0] = mix64(np.stack(minima, axis=1)).astype(np.uint8)
    digests = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
    columns = sizes, pa.array(digests), pa.array([row.tobytes() for row in signatures])
    return pa.StructArray.from_arrays(columns, fields=list(SKETCH_TYPE))


def full_sets(texts: pa.Array, similarity: SimilaritySettings) -> pa.Array:
    """Compute each text's shingle set and a parity bitmap of its shingle counts per hash bin.

    The Hamming distance of two bitmaps is a lower bound on the sets' symmetric difference size.
    """
    sets = [
        s.view(np.int64) for s in compute_shingle_sets(texts, similarity.shingle_words)
    ]
    counts = [
        np.bincount(shingles % _PARITY_BITS, minlength=_PARITY_BITS)
        for shingles in sets
    ]
    bits = [np.packbits(bin_counts & 1).tobytes() for bin_counts in counts]
    return pa.StructArray.from_arrays(
        [pa.array(sets), pa.array(bits)], fields=list(SHINGLE_SET_TYPE)
    )


def _binary_to_matrix(column: pa.Array, dtype: type) -> np.ndarray:
    buffer = b"".join(column.to_numpy(zero_copy_only=False))
    return np.frombuffer(buffer, dtype).reshape(len(column), -1)


class TileBatch:
    """A batch of complete tiles: small groups of documents from one LSH bucket or cluster.

    Rows are sorted by ``tile`` and by a component ``label`` shared by documents known to be
    connected. Each row has a ``signature`` and a ``side``: 0 for an all-pairs comparison within the
    tile, or 1 and -1 for a comparison across two slices. Bucket rows also have ``band``; cluster
    rows have ``excess``, ``tolerance``, ``n_shingles`` and ``parity``.
    """

    def __init__(self, rows: pa.RecordBatch, similarity: SimilaritySettings):
        self.rows, self.similarity = rows, similarity
        tile = rows["tile"].to_numpy()
        self.first = np.searchsorted(tile, tile)
        self.end = np.searchsorted(tile, tile, "right")
        self.labels = rows["label"].to_numpy().copy()
        self.signatures = _binary_to_matrix(rows["signature"], np.uint8)

    def with_survivor(self) -> np.ndarray:
        """Return a mask of the rows in at least one pair that passes signature pruning."""
        mask = np.zeros(len(self.labels), bool)
        for left, right in self._candidates():
            needs_check = ~(mask[left] & mask[right])
            left, right = self._survivors(left[needs_check], right[needs_check])
            mask[left] = mask[right] = True
        return mask

    def links(self) -> list[tuple[int, int]]:
        """Verify unpruned pairs on the full shingle sets of ``text`` and return label-pair edges.

        Pairs already connected by earlier edges are skipped, so a tile yields fewer edges than it
        has rows.
        """
        sets = compute_shingle_sets(self.rows["text"], self.similarity.shingle_words)
        labels, edges = self.labels, []
        for candidates in self._candidates():
            left_indices, right_indices = self._survivors(*candidates)
            for left, right in zip(left_indices.tolist(), right_indices.tolist()):
                src, dst = labels[left], labels[right]
                if src != dst and self.similarity.confirms(sets[left], sets[right]):
                    edges.append((int(src), int(dst)))
                    tile_labels = labels[self.first[left] : self.end[left]]
                    tile_labels[tile_labels == max(src, dst)] = min(src, dst)
        return edges

    def _candidates(self) -> Iterator[Pairs]:
        """Yield batches of the unconnected candidate pairs assigned to each tile."""
        side = self.rows["side"].to_numpy()
        prefilter = (
            self._in_first_band
            if "band" in self.rows.column_names
            else self._close_enough
        )
        n_following = self.end - np.arange(len(side)) - 1
        for start, end in chunk_ranges(n_following, _PAIR_BATCH_SIZE):
            counts = n_following[start:end]
            left = np.repeat(np.arange(start, end), counts)
            right = (
                left
                + 1
                + np.arange(len(left))
                - np.repeat(sizes_to_offsets(counts)[:-1], counts)
            )
            is_candidate = (self.labels[left] != self.labels[right]) & (
                side[left] == -side[right]
            )
            yield prefilter(left[is_candidate], right[is_candidate])

    def _in_first_band(self, left: np.ndarray, right: np.ndarray) -> Pairs:
        bands = self.signatures.view(np.uint64)
        band = self.rows["band"].to_numpy()
        is_first = (bands[left] == bands[right]).argmax(axis=1) == band[left]
        return left[is_first], right[is_first]

    @cached_property
    def _bounds(self) -> tuple[np.ndarray, ...]:
        counts = (
            self.rows[name].to_numpy() for name in ("excess", "tolerance", "n_shingles")
        )
        return *counts, _binary_to_matrix(self.rows["parity"], np.uint64)

    def _close_enough(self, left: np.ndarray, right: np.ndarray) -> Pairs:
        """Filter pairs by two exact bounds: excess versus tolerance, and parity bitmap distance."""
        excess, tolerance, sizes, parity = self._bounds
        mask = (excess[left] <= tolerance[right]) & (excess[right] <= tolerance[left])
        left = left[mask]
        right = right[mask]
        percent = self.similarity.min_percent
        hamming_dist = np.bitwise_count(
            parity.take(left, 0) ^ parity.take(right, 0)
        ).sum(axis=1)
        mask = (100 + percent) * hamming_dist <= (100 - percent) * (
            sizes[left] + sizes[right]
        )
        return left[mask], right[mask]

    def _survivors(self, left: np.ndarray, right: np.ndarray) -> Pairs:
        matches = np.zeros(len(left), np.int64)
        n_compared = 0
        for n_hashes, min_matches in self.similarity.least_matches.items():
            if not len(left):
                break
            batch = self.signatures[:, n_compared:n_hashes]
            matches += np.count_nonzero(batch[left] == batch[right], axis=1)
            mask = matches >= min_matches
            left = left[mask]
            right = right[mask]
            matches = matches[mask]
            n_compared = n_hashes
        return left, right
