"""A suffix array over word ids, built and searched within a single task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillroll.llm.words import run_start_mask, ragged_range


class Matches(NamedTuple):
    """Suffix ranges ``[low, high)`` matching the first ``length`` words of each of ``queries``."""

    length: int
    queries: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def where(self, mask: np.ndarray) -> "Matches":
        return Matches(self.length, self.queries[mask], self.low[mask], self.high[mask])


class SuffixArray:
    """The sorted suffixes of ``words``, where 0 is a sentinel that ends a suffix and never matches.

    ``words`` must end in 0. ``order`` holds the positions of all nonzero words, sorted by suffix.
    """

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.order = _sort_suffixes(words)

    def search(self, query_words: np.ndarray) -> Iterator[Matches]:
        """Binary-search for every suffix of ``query_words``, one word at a time.

        ``query_words`` must also end in 0. Yields the matches of length 1, then length 2 and so on,
        with each query identified by its start position.
        """
        queries = np.flatnonzero(query_words)
        matches = Matches(
            0, queries, np.zeros_like(queries), np.full_like(queries, len(self.order))
        )
        while True:
            length, queries, low, high = matches.where(
                query_words[matches.queries + matches.length] > 0
            )
            targets = query_words[queries + length]
            low = self._first_at_least(targets, length, low, high)
            high = self._first_at_least(targets + 1, length, low, high)
            matches = Matches(length + 1, queries, low, high).where(low < high)
            if not len(matches.queries):
                return
            yield matches

    def occurrences(
        self, matches: Matches
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's phrase id, each phrase's occurrence count, and all match positions.

        Queries with the same matched prefix share a phrase id, so positions are not duplicated.
        """
        low, first_indices, phrase_ids = np.unique(
            matches.low, return_index=True, return_inverse=True
        )
        counts = matches.high[first_indices] - low
        return phrase_ids, counts, self.order[ragged_range(low, counts)]

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Find the first suffix in each range whose word at ``depth`` is at least the target."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) >> 1
            is_below = self.words[self.order[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
        return low


def _sort_suffixes(words: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties (Larsson and Sadakane, 2007)."""
    order = np.flatnonzero(words)
    ends = np.flatnonzero(words == 0)
    lengths = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(words))
    ranks = words.astype(np.int64)
    tied_indices = np.arange(len(order))
    depth = 1
    while len(tied_indices):
        suffixes = order[tied_indices]
        keys = ranks[suffixes] << 32 | ranks[suffixes + depth]
        sort_indices = np.argsort(keys)
        order[tied_indices] = suffixes = suffixes[sort_indices]
        is_run_start = run_start_mask(keys[sort_indices])
        ranks[suffixes] = np.maximum.accumulate(tied_indices * is_run_start) + 1
        depth *= 2
        is_unique = is_run_start & np.append(is_run_start[1:], True)
        tied_indices = tied_indices[~is_unique & (lengths[suffixes] >= depth)]
    return order
