"""Suffix array construction for one bucket, using merge sort with prefix-hash comparisons."""

from dataclasses import dataclass
from itertools import count

import numpy as np

from riskloom.llm.batches import find_run_starts

# The Mersenne prime 2^61 - 1.
MODULUS = (1 << 61) - 1


@dataclass(frozen=True)
class SuffixArray:
    """The ``rank`` of each suffix and the longest common prefix (LCP) array ``common``.

    ``common`` is indexed by rank and holds the number of bytes shared with the previous suffix.
    """

    rank: np.ndarray
    common: np.ndarray

    def longest_match(self) -> np.ndarray:
        """Return each suffix's maximum LCP length with any other suffix in its group."""
        return np.maximum(self.common, np.append(self.common[1:], 0))[self.rank]

    def classes(self, length: int, suffixes: np.ndarray) -> np.ndarray:
        """Return class ids, equal for suffixes in a group with the same first ``length`` bytes."""
        return np.cumsum(self.common < length)[self.rank[suffixes]]


class HashedSuffixes:
    """Suffixes stored as zero-padded rows of positive symbols, with a hash of every prefix."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, base: int):
        self.symbols = symbols
        self.lengths = lengths
        self._width = symbols.shape[1]
        powers = np.array(
            [pow(base, n, MODULUS) for n in range(self._width - 1)], np.uint64
        )
        hashes = np.zeros(symbols.shape, np.uint64)
        np.multiply(symbols[:, :-1], powers, out=hashes[:, 1:])
        self._hashes = np.cumsum(hashes, axis=1, out=hashes).ravel()

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair, using binary search on the prefix hashes."""
        max_lcp = np.minimum(self.lengths[a], self.lengths[b])
        a, b, lcp = a * self._width, b * self._width, np.zeros(len(a), np.int64)
        for power in reversed(range(self._width.bit_length())):
            probe = np.minimum(lcp + (1 << power), max_lcp)
            lcp = np.where(
                self._hashes[a + probe] == self._hashes[b + probe], probe, lcp
            )
        return lcp

    def precedes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return whether suffix ``a`` sorts before ``b``, breaking ties by index."""
        lcp = self.extension(a, b)
        next_a = self.symbols[a, lcp]
        next_b = self.symbols[b, lcp]
        return np.where(next_a == next_b, a < b, next_a < next_b)


def sort_suffixes(
    symbols: np.ndarray, lengths: np.ndarray, group_ids: np.ndarray
) -> SuffixArray:
    """Sort the suffixes within each run of equal ``group_ids``. Every row must end in a zero.

    The order is verified against the actual symbols. If a hash collision has corrupted it, the
    sort is retried with another base, so the result is exact.
    """
    non_first_idx = np.flatnonzero(group_ids[1:] == group_ids[:-1]) + 1
    for base in hash_bases():
        suffixes = HashedSuffixes(symbols, lengths, base)
        order = _mergesort(suffixes, group_ids)
        a = order[non_first_idx - 1]
        b = order[non_first_idx]
        pair_lcp = suffixes.extension(a, b)
        if _verify_suffix_order(symbols[a], symbols[b], pair_lcp):
            lcp = np.full(len(order), -1)
            lcp[non_first_idx] = pair_lcp
            return SuffixArray(np.argsort(order), lcp)
    raise RuntimeError("no hash base left to try")


def hash_bases():
    """Return an infinite, deterministic sequence of pseudorandom hash bases."""
    return (
        int(np.random.default_rng(attempt).integers(257, MODULUS))
        for attempt in count()
    )


def _mergesort(suffixes: HashedSuffixes, group_ids: np.ndarray) -> np.ndarray:
    """Merge sort all groups bottom-up, placing each suffix by binary search in its sibling run."""
    starts = find_run_starts(group_ids)
    sizes = np.diff(starts, append=len(group_ids))
    group_start = np.repeat(starts, sizes)
    group_end = np.repeat(starts + sizes, sizes)
    order = np.arange(len(group_ids))
    position = np.arange(len(group_ids)) - group_start
    width = 1
    while width < sizes.max(initial=0):
        run = position // width
        sibling_start = np.minimum(group_start + (run ^ 1) * width, group_end)
        low = sibling_start.copy()
        high = np.minimum(sibling_start + width, group_end)
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_less = suffixes.precedes(order[middle], order[active])
            low[active[is_less]], high[active[~is_less]] = (
                middle[is_less] + 1,
                middle[~is_less],
            )
        target = (
            group_start + (run & ~1) * width + position % width + low - sibling_start
        )
        if np.bincount(target).max() > 1:
            break  # Comparisons were inconsistent; verification will reject this order.
        order[target] = order.copy()
        width *= 2
    return order


def _verify_suffix_order(a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> bool:
    """Return whether each pair of rows is in order and shares exactly ``lcp`` leading symbols."""
    pair_idx = np.arange(len(lcp))
    actual_lcp = ((a != b) | (a == 0)).argmax(axis=1)
    return bool(
        np.all(actual_lcp == lcp) and np.all(a[pair_idx, lcp] <= b[pair_idx, lcp])
    )
