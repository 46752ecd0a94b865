"""Suffix array construction and maximal match search over one shard of integer tokens."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from erario.llm.batches import bounded_slices, expand_ranges, stable_argsort

_OCCURRENCE_BATCH_SIZE = 1 << 20


def _build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes (Larsson and Sadakane, 2007)."""
    order = stable_argsort(tokens)
    positions = np.arange(len(tokens))
    keys = tokens[order]
    rank = np.empty(len(tokens), np.int64)
    depth = 1
    while len(positions):
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[order[positions]] = np.maximum.accumulate(
            np.where(is_group_start, positions, 0)
        )
        positions = positions[~(is_group_start & np.append(is_group_start[1:], True))]
        tied_suffixes = order[positions]
        keys = rank[tied_suffixes] * len(tokens) + rank[tied_suffixes + depth]
        key_order = stable_argsort(keys)
        order[positions], keys, depth = (
            tied_suffixes[key_order],
            keys[key_order],
            2 * depth,
        )
    return order


class SuffixArray:
    """A suffix array over non-negative tokens. Each indexed text must end in a unique sentinel token."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.order = _build_suffix_array(tokens)

    def maximal_matches(self, query: np.ndarray, min_lengths: np.ndarray) -> np.ndarray:
        """Return all matches that can't be extended left or right, as three rows: ``(query start, start, length)``.

        All suffixes of ``query`` are searched together. Each additional token narrows a suffix's range in the
        array, and entries that leave the range match up to exactly that depth. ``min_lengths`` gives the minimum
        match length for each query start. Negative tokens never match, and the query must end in one.
        """
        query_starts = np.flatnonzero(query >= 0)
        low = np.zeros_like(query_starts)
        high = np.full_like(query_starts, len(self.order))
        matches, depth = [np.empty((3, 0), np.int64)], 0
        while len(query_starts):
            next_low = self._bisect(low, high, depth, query[query_starts + depth])
            next_high = self._bisect(
                next_low, high, depth, query[query_starts + depth] + 1
            )
            for start, stop in ((low, next_low), (next_high, high)):
                if (
                    has_match := (start < stop) & (min_lengths[query_starts] <= depth)
                ).any():
                    matches += self._left_maximal(
                        query,
                        query_starts[has_match],
                        start[has_match],
                        (stop - start)[has_match],
                        depth,
                    )
            is_active = next_low < next_high
            query_starts = query_starts[is_active]
            low = next_low[is_active]
            high = next_high[is_active]
            depth = depth + 1
        return np.hstack(matches)

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose token at ``depth`` is at least the target."""
        low, high = low.copy(), high.copy()
        while len(active_ranges := np.flatnonzero(low < high)):
            middle = (low[active_ranges] + high[active_ranges]) // 2
            is_below = self.tokens[self.order[middle] + depth] < targets[active_ranges]
            low[active_ranges[is_below]] = middle[is_below] + 1
            high[active_ranges[~is_below]] = middle[~is_below]
        return low

    def _left_maximal(
        self,
        query: np.ndarray,
        query_positions: np.ndarray,
        range_starts: np.ndarray,
        sizes: np.ndarray,
        length: int,
    ) -> Iterator[np.ndarray]:
        """Yield the matches in the given suffix array ranges that can't be extended to the left."""
        for batch in bounded_slices(sizes, _OCCURRENCE_BATCH_SIZE):
            query_starts = np.repeat(query_positions[batch], sizes[batch])
            starts = self.order[expand_ranges(range_starts[batch], sizes[batch])]
            is_maximal = query[query_starts - 1] != self.tokens[starts - 1]
            yield np.stack(
                [
                    query_starts[is_maximal],
                    starts[is_maximal],
                    np.full(is_maximal.sum(), length),
                ]
            )
