"""Vectorised byte-pair encoding (BPE) merges using an inverted index of pair positions."""

import heapq
from typing import NamedTuple

import numpy as np

from rollcall.llm.batches import Ragged, lengths_to_offsets

NO_POSITION = -1
POSITIONS_PER_BATCH = 1 << 17


class Merges(NamedTuple):
    """BPE merge table. ``rules[rank]`` is (left, right, merged); ``keys`` indexes ranks by pair."""

    rules: np.ndarray
    keys: np.ndarray
    key_ranks: np.ndarray

    @classmethod
    def of(cls, rules: list[tuple[int, int, int]]) -> "Merges":
        table = np.array(rules, np.int64).reshape(-1, 3)
        keys, ranks = np.unique(table[:, 0] << 32 | table[:, 1], return_index=True)
        return cls(table, np.append(keys, np.iinfo(np.int64).max), ranks)

    def find(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the mergeable pairs and the ranks of those pairs."""
        keys = left.astype(np.int64) << 32 | right
        indices = self.keys.searchsorted(keys)
        is_mergeable = self.keys[indices] == keys
        return is_mergeable, self.key_ranks[indices[is_mergeable]]


class PairIndex:
    """Stores words as linked lists of token ids and indexes mergeable pair positions by rank.

    Active ranks are popped from a min-heap. Each merge is applied at all its positions in one step,
    after which only the adjacent pairs are reindexed. Entries made stale by a merge are dropped
    lazily when their rank is popped.
    """

    def __init__(self, words: Ragged, merges: Merges):
        """Build the index. Every word must be non-empty."""
        self._merges = merges
        self._bounds = words.bounds
        self._ids = words.values.astype(np.int32)
        positions = np.arange(len(self._ids), dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        self._next[words.bounds[1:] - 1] = self._previous[words.bounds[:-1]] = (
            NO_POSITION
        )
        self._positions: dict[int, bytearray] = {}
        self._active_ranks: list[int] = []
        for offset in range(0, len(positions), POSITIONS_PER_BATCH):
            self._index_pairs_at(positions[offset : offset + POSITIONS_PER_BATCH])

    def merge_all(self) -> Ragged:
        """Apply merges until none remain and return the token ids of each word."""
        while self._active_ranks:
            self._apply(heapq.heappop(self._active_ranks))
        is_live = self._ids != NO_POSITION
        return Ragged(self._ids[is_live], lengths_to_offsets(is_live)[self._bounds])

    def _apply(self, rank: int) -> None:
        left, right, merged = self._merges.rules[rank].tolist()
        left_pos = np.frombuffer(self._positions.pop(rank), np.int32)
        right_pos = self._next[left_pos]
        left_pos = left_pos[
            (self._ids[left_pos] == left) & (self._ids[right_pos] == right)
        ]
        if not len(left_pos):
            return
        if left == right:
            left_pos = self._without_overlaps(left_pos)

        right_pos = self._next[left_pos]
        next_pos = self._next[right_pos]
        self._ids[left_pos], self._ids[right_pos] = merged, NO_POSITION
        self._next[left_pos] = next_pos
        has_next = next_pos != NO_POSITION
        self._previous[next_pos[has_next]] = left_pos[has_next]
        prev_pos = self._previous[left_pos]
        self._index_pairs_at(
            np.concatenate([left_pos, prev_pos[prev_pos != NO_POSITION]])
        )

    def _without_overlaps(self, left_pos: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of equal ids, starting from the left."""
        left_pos = np.unique(left_pos)
        indices = np.arange(len(left_pos))
        continues_run = np.append(False, self._next[left_pos[:-1]] == left_pos[1:])
        run_starts = np.maximum.accumulate(np.where(continues_run, 0, indices))
        return left_pos[(indices - run_starts) % 2 == 0]

    def _index_pairs_at(self, left_pos: np.ndarray) -> None:
        left_pos = left_pos[self._next[left_pos] != NO_POSITION]
        is_mergeable, ranks = self._merges.find(
            self._ids[left_pos], self._ids[self._next[left_pos]]
        )
        if not len(ranks):
            return
        order = ranks.argsort()
        positions = left_pos[is_mergeable][order].data
        ranks = ranks[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._positions:
                self._positions[rank] = bytearray()
                heapq.heappush(self._active_ranks, rank)
            self._positions[rank] += positions[start:stop]
