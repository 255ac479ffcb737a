"""Segment strings with a byte-pair encoding (BPE) vocabulary (Kudo and Richardson, 2018).

Each string starts as individual symbols, with its mergeable adjacent pairs as candidates. The
highest-scoring pair is merged (the leftmost on a tie), and the two new neighbouring pairs become
candidates. This repeats until no candidates remain.
"""

import heapq
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from releasewake.llm.batches import bounds, concat_ranges

# Longer strings keep their candidates in a heap instead of a row that is scanned at every step.
_MAX_ROW_LENGTH = 48
_NO_MERGE = np.iinfo(np.int32).max


class MergeRule(NamedTuple):
    """A rule that merges two symbols into one. Symbols are non-negative 32-bit integers."""

    left: int
    right: int
    merged: int
    score: float


class BpeMerger:
    """Applies BPE merge rules to batches of symbol sequences."""

    def __init__(self, merges: Sequence[MergeRule]) -> None:
        left, right, merged, scores = map(np.array, zip(*merges))
        self._pairs = pd.Index(left.astype(np.int64) << 32 | right)
        _, ranks = np.unique(-scores, return_inverse=True)
        # An unknown pair has index -1, which selects the sentinel appended to each array.
        self._ranks = np.append(ranks, _NO_MERGE).astype(np.int32)
        self._merged = np.append(merged, -1).astype(np.int32)

    def merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the merged symbols and new lengths of concatenated sequences of ``lengths``."""
        symbols = symbols.astype(np.int32)
        starts = bounds(lengths)[:-1]
        merged_lengths = np.zeros(len(lengths), np.int64)
        # Merging only shortens a sequence, so the result is written in place at its start offset.
        for rows, merged in self._merge_side_by_side(symbols, starts, lengths):
            merged_lengths[rows] = merged.shape[1]
            symbols[starts[rows, None] + np.arange(merged.shape[1])] = merged
        for row in np.flatnonzero(lengths > _MAX_ROW_LENGTH):
            sequence = symbols[starts[row] : starts[row] + lengths[row]]
            merged = self._merge_with_heap(sequence.tolist())
            merged_lengths[row], sequence[: len(merged)] = len(merged), merged
        return symbols[concat_ranges(starts, merged_lengths)], merged_lengths

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        return self._pairs.get_indexer(keys.ravel()).reshape(keys.shape)

    def _merge_side_by_side(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply vectorised merges to all short sequences, stored as rows of equal width.

        Each step shortens every row by one symbol, then adds the sequences of that length to the
        batch. Yields the indices and symbols of fully merged sequences.
        """
        max_width = min(lengths.max(initial=1), _MAX_ROW_LENGTH)
        rows = np.empty(0, np.int64)
        state = np.empty((0, max_width), np.int32)
        candidates = np.empty((0, max_width - 1), np.int64)
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            new_symbols = symbols[starts[new_rows, None] + np.arange(width)]
            rows = np.append(rows, new_rows)
            state = np.vstack([state, new_symbols])
            if width == 1:
                yield rows, state
                return
            candidates = np.vstack(
                [candidates, self._find(new_symbols[:, :-1], new_symbols[:, 1:])]
            )
            merge_pos = self._ranks[candidates].argmin(axis=1)
            best_rules = candidates[np.arange(len(rows)), merge_pos]
            can_merge = best_rules >= 0
            yield rows[~can_merge], state[~can_merge]
            keep_mask = can_merge[:, None] & (np.arange(width) != merge_pos[:, None])
            rows = rows[can_merge]
            merge_pos = merge_pos[can_merge]
            best_rules = best_rules[can_merge]
            state = state[keep_mask].reshape(len(rows), width - 1)
            candidates = candidates[keep_mask[:, :-1]].reshape(len(rows), width - 2)
            state[np.arange(len(rows)), merge_pos] = self._merged[best_rules]
            for pair_pos in (merge_pos - 1, merge_pos):
                row = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 2))
                column = pair_pos[row]
                candidates[row, column] = self._find(
                    state[row, column], state[row, column + 1]
                )

    def _merge_with_heap(self, symbols: list[int]) -> list[int]:
        n_symbols = len(symbols)
        prev_pos = list(range(-1, n_symbols))
        next_pos = list(range(1, n_symbols + 1))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            if left >= 0 and right < n_symbols:
                pair = symbols[left] << 32 | symbols[right]
                if pair in self._pairs:
                    rule_id = self._pairs.get_loc(pair)
                    heapq.heappush(
                        heap, (self._ranks.item(rule_id), left, right, pair, rule_id)
                    )

        for left in range(n_symbols - 1):
            push_candidate(left, left + 1)
        while heap:
            _, left, right, pair, rule_id = heapq.heappop(heap)
            # An entry is stale if either of its symbols has been merged since it was pushed.
            if symbols[left] << 32 | symbols[right] == pair:
                symbols[left], symbols[right] = self._merged.item(rule_id), -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left], left)
                push_candidate(left, next_pos[left])
        return [symbol for symbol in symbols if symbol >= 0]
