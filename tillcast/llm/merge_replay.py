"""Vectorized application of byte-level BPE merges to large batches of words.

Words are concatenated into one linked list of tokens. An inverted index maps each merge to the
positions of its token pair. Merges are processed in rank order, and each is applied at all its
positions in one step. Only the pairs adjacent to those positions are reindexed.
"""

import heapq
import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# Sentinel for word boundaries and for positions that have been merged into their neighbour.
_NONE = -1


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Run BPE on a token's bytes until two parts remain or no merge applies; return the parts."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, math.inf) for left, right in pairwise(parts)
        ]
        if min(pair_ranks) == math.inf:
            break
        i = pair_ranks.index(min(pair_ranks))
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


@dataclass(frozen=True)
class Merges:
    """A BPE merge table. A token's ID is the rank of the merge that produces it.

    Attributes:
        byte_ids: Token ID of each byte.
        pairs: Left and right tokens of each merge, indexed by rank.
        keys, ranks: The pairs packed into sorted integer keys, and their ranks.
        early_parts: Merged tokens that are inputs to a lower-ranked merge. A trained vocabulary
            has none, but an edited one may.
    """

    byte_ids: np.ndarray
    pairs: np.ndarray
    keys: np.ndarray
    ranks: np.ndarray
    early_parts: frozenset[int]

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> "Merges":
        """Reconstruct the merge table from token ranks.

        Several pairs may concatenate to the same token. However, when such a pair is adjacent, no
        merge has crossed its outer boundaries, so it must be the pair produced by running BPE on
        the token's own bytes.
        """
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        pairs = np.full((max(ranks.values()) + 1, 2), _NONE, np.int32)
        for token, rank in ranks.items():
            if len(parts := _find_last_merge(token, ranks)) == 2:
                pairs[rank] = [ranks[part] for part in parts]
        keys = _pair_keys(*pairs.T)
        order = np.argsort(keys).astype(np.int32)
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        is_out_of_order = (pairs > np.arange(len(pairs))[:, None]) & ~np.isin(
            pairs, byte_ids
        )
        return cls(
            byte_ids,
            pairs,
            keys[order],
            order,
            frozenset(pairs[is_out_of_order].tolist()),
        )

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or a negative number if it has no merge."""
        keys = _pair_keys(left, right)
        indices = self.keys[:-1].searchsorted(keys)
        return np.where(
            (self.keys[indices] == keys) & (keys >= 0), self.ranks[indices], _NONE
        )


class _PairIndex:
    """Inverted index from pending merge ranks to positions, which may be stale or duplicated."""

    def __init__(self):
        self.positions: dict[int, list[np.ndarray]] = {}
        self.waiting: list[int] = []

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        keys = np.sort(_pair_keys(ranks, positions)[ranks >= 0])
        if not len(keys):
            return
        ranks = keys >> 32
        positions = keys.astype(np.int32)
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.waiting, rank)
            self.positions[rank].append(positions[start:end])

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self.waiting)
        return rank, np.concatenate(self.positions.pop(rank))


def _drop_overlaps(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other sorted pair position in each run of equal tokens, starting on the left."""
    indices = np.arange(len(positions))
    is_run_start = np.append(True, next_pos[positions[:-1]] != positions[1:])
    return positions[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]


def replay_merges(
    merges: Merges, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the words ``data[offsets[i]:offsets[i + 1]]`` and return token IDs and their offsets.

    The result is equivalent to encoding each word independently by repeatedly merging its
    leftmost lowest-ranked pair.
    """
    tokens = np.insert(merges.byte_ids[data], offsets, _NONE)
    boundaries = offsets + np.arange(len(offsets))
    all_positions = np.arange(len(tokens), dtype=np.int32)
    prev_pos = all_positions - 1
    next_pos = all_positions + 1
    index = _PairIndex()
    index.add(merges.rank_of(tokens[:-1], tokens[1:]), all_positions[:-1])
    while index.waiting:
        rank, positions = index.pop_lowest()
        left, right = merges.pairs[rank].tolist()
        positions = positions[
            (tokens[positions] == left) & (tokens[next_pos[positions]] == right)
        ]
        if not len(positions):
            continue
        positions.sort()
        positions = positions[np.append(True, positions[1:] != positions[:-1])]
        if rank in merges.early_parts:
            # Defer all but the first match in each word, as its result may need to merge first.
            is_deferred = np.diff(boundaries.searchsorted(positions), prepend=-1) == 0
            index.add(
                np.full(np.count_nonzero(is_deferred), rank), positions[is_deferred]
            )
            positions = positions[~is_deferred]
        elif left == right:
            positions = _drop_overlaps(positions, next_pos)
        right_positions = next_pos[positions]
        tokens[positions], tokens[right_positions] = rank, _NONE
        next_pos[positions] = successors = next_pos[right_positions]
        prev_pos[successors] = positions
        affected = np.concatenate([prev_pos[positions], positions])
        index.add(
            merges.rank_of(tokens[affected], tokens[next_pos[affected]]), affected
        )
    is_token = tokens != _NONE
    return tokens[is_token], np.cumsum(is_token, dtype=np.int32)[boundaries]
