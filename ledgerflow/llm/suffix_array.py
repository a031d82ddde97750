"""A suffix array over integer symbols, with vectorized lookup of all suffixes of a pattern."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from ledgerflow.llm.arrays import run_start_mask

# Sentinel that never matches any symbol, including itself. Texts and patterns must end with one.
SEPARATOR = -1


class Matches(NamedTuple):
    """For each pattern suffix, the match ``length`` and its positions, ``order[low:high]``."""

    length: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """A text's suffix positions in sorted ``order``, and the inverse permutation, ``rank``."""

    def __init__(self, symbols: np.ndarray) -> None:
        """Build the array by prefix doubling, re-sorting only the still-tied suffixes each pass."""
        size = len(symbols)
        active = np.arange(size)
        symbols = np.where(symbols == SEPARATOR, SEPARATOR - 1 - active, symbols)
        self.order = np.argsort(symbols)
        self.rank = np.empty(size, np.int64)
        self._first_symbols = keys = symbols[self.order]
        prefix_length = 1
        while len(active):
            is_run_start = run_start_mask(keys)
            self.rank[self.order[active]] = np.maximum.accumulate(active * is_run_start)
            active = active[~(is_run_start & np.append(is_run_start[1:], True))]
            tied = self.order[active]
            keys = self.rank[tied] * size + self.rank[tied + prefix_length]
            key_order = np.argsort(keys)
            self.order[active], keys = tied[key_order], keys[key_order]
            prefix_length *= 2

    def longest_matches(
        self, pattern: np.ndarray, max_length: float = np.inf
    ) -> Matches:
        """Find each pattern suffix's longest prefix that occurs in the text, up to ``max_length``.

        Matches are extended by blocks of decreasing power-of-two sizes (binary lifting), so long
        matches need few binary searches.
        """
        length, low = np.zeros((2, len(pattern)), np.int64)
        high = np.full(len(pattern), len(self.order))
        for size, block_low, block_high in reversed(self._pieces(pattern, max_length)):
            match_end = np.arange(len(pattern)) + length
            active = np.flatnonzero(
                (block_low < block_high)[match_end] & (length + size <= max_length)
            )
            new_low = self._bisect(
                low[active], high[active], length[active], block_low[match_end[active]]
            )
            new_high = self._bisect(
                new_low, high[active], length[active], block_high[match_end[active]]
            )
            found = new_low < new_high
            low[active[found]], high[active[found]] = new_low[found], new_high[found]
            length[active[found]] += size
        return Matches(length, low, high)

    def _pieces(
        self, pattern: np.ndarray, max_length: float
    ) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Return the suffix array range matching each pattern block of size 1, 2, 4 and so on."""
        size = 1
        low, high = (
            np.searchsorted(self._first_symbols, pattern, side)
            for side in ("left", "right")
        )
        block_ranges = [(size, low, high)]
        while 2 * size <= max_length and (has_match := low < high).any():
            active = np.flatnonzero(has_match[:-size] & has_match[size:])
            offset = np.full(len(active), size)
            new_low, new_high = np.zeros((2, len(pattern)), np.int64)
            new_low[active] = self._bisect(
                low[active], high[active], offset, low[active + size]
            )
            new_high[active] = self._bisect(
                new_low[active], high[active], offset, high[active + size]
            )
            size, low, high = 2 * size, new_low, new_high
            block_ranges.append((size, low, high))
        return block_ranges

    def _bisect(
        self,
        low: np.ndarray,
        high: np.ndarray,
        offset: np.ndarray,
        target_rank: np.ndarray,
    ) -> np.ndarray:
        """Find each range's first suffix whose remainder after ``offset`` ranks >= ``target_rank``.

        Returns indices into ``order``. Suffixes in a range share their first ``offset`` symbols, so
        their remainders are also sorted.
        """
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            below_target = (
                self.rank[self.order[mid] + offset[active]] < target_rank[active]
            )
            low[active[below_target]] = mid[below_target] + 1
            high[active[~below_target]] = mid[~below_target]
            active = active[low[active] < high[active]]
        return low
