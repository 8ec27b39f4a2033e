"""A word-level FM-index over one shard, with search vectorized across many query texts.

The Burrows-Wheeler transform is stored in a level-wise wavelet tree (Claude, Navarro and Ordóñez,
"The Wavelet Matrix", 2015), using as many bits per word as the shard's vocabulary needs. Neither the
texts nor their suffix array are kept. Matching statistics follow Ohlebusch, Gog and Kügel (2010):
backward search, falling back to the parent interval whenever the match can't be extended.
"""

from __future__ import annotations

import numpy as np

from dimledger.llm.words import offsets

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """A symbol sequence stored as one bit vector per bit position, least significant first."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self._levels = []
        for level in range((n_symbols - 1).bit_length()):
            bits = (symbols >> level & 1).astype(bool)
            padded = np.pad(bits, (0, 64 - len(bits) % 64))
            blocks = np.packbits(padded, bitorder="little").view("<u8")
            ones_before = offsets(np.bitwise_count(blocks))
            self._levels.append((blocks, ones_before, len(bits) - ones_before[-1]))
            symbols = np.concatenate((symbols.compress(~bits), symbols.compress(bits)))

    def sorted_place(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count entries smaller than the symbol, or equal and before the position (LF-mapping)."""
        for level, (blocks, ones_before, n_zeros) in enumerate(self._levels):
            block = positions >> 6
            ones = ones_before[block] + np.bitwise_count(
                blocks[block] & _LOW_BIT_MASKS[positions & 63]
            )
            positions = np.where(symbols >> level & 1, n_zeros + ones, positions - ones)
        return positions


class FmIndex:
    """An index of texts given as word ``codes`` split at ``bounds``, each with a numeric owner ID."""

    def __init__(
        self, codes: np.ndarray, bounds: np.ndarray, owners: np.ndarray, n_codes: int
    ):
        lengths = np.diff(bounds) + 1
        symbols = np.insert(codes.astype(np.int32) + 1, bounds[1:], 0)
        suffixes, self._common = _build_suffix_and_lcp_arrays(symbols)
        self._size = len(symbols)
        self._transform = WaveletTree(symbols[suffixes - 1], n_codes + 1)
        self._wider_from = _previous_smaller(self._common)
        self._wider_to = self._size - _previous_smaller(self._common[::-1].copy())[::-1]
        self._owners, ranks = np.unique(owners, return_inverse=True)
        ranks = ranks.astype(np.min_scalar_type(len(owners)))
        self._least_rank = _build_min_sparse_table(ranks.repeat(lengths)[suffixes])

    def matching_statistics(
        self, codes: np.ndarray, bounds: np.ndarray, query_owners: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each query word.

        Only indexed texts with a smaller owner ID than the query's are considered.
        """
        match_lengths = np.zeros(len(codes), np.int32)
        root_interval = np.zeros_like(query_owners), np.full_like(
            query_owners, self._size
        )
        rank_limits = np.searchsorted(self._owners, query_owners)
        state = np.stack(
            (
                *root_interval,
                root_interval[0],
                bounds[1:] - 1,
                bounds[:-1],
                rank_limits,
            ),
            dtype=np.int64,
        )
        while (state := state.compress(state[3] >= state[4], axis=1)).size:
            interval, (length, position, _, rank_limit) = state[:2], state[2:]
            extended = self._transform.sorted_place(codes[position] + 1, interval)
            can_extend = self._has_owner_before(extended, rank_limit)
            should_advance = can_extend | (length == 0)
            parent, parent_length = self._parent(interval)
            interval[:] = np.where(can_extend, extended, parent)
            length[:] = np.where(can_extend, length + 1, parent_length)
            match_lengths[position] = length
            position -= should_advance
        return match_lengths

    def _has_owner_before(
        self, intervals: np.ndarray, rank_limits: np.ndarray
    ) -> np.ndarray:
        found = intervals[0] < intervals[1]
        low, high = intervals.compress(found, axis=1)
        level = np.frexp(high - low)[1] - 1
        min_rank = self._least_rank[level, np.stack((low, high - (1 << level)))].min(
            axis=0
        )
        found[found] = min_rank < rank_limits[found]
        return found

    def _parent(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval and length of each match's longest prefix with more occurrences."""
        low, high = intervals
        boundary = np.where(self._common[low] >= self._common[high], low, high)
        return np.stack(
            (self._wider_from[boundary], self._wider_to[boundary])
        ), self._common[boundary].clip(0)


def _build_suffix_and_lcp_arrays(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with its longest common prefix (LCP) array.

    Each zero terminates a text and is treated as a unique symbol. The LCP array has a -1 sentinel
    at both ends.
    """
    size, is_end = len(symbols), symbols == 0
    keys = np.where(is_end, np.arange(size), symbols.astype(np.int64) + size)
    suffixes = np.arange(size)
    tied = suffixes.copy()
    rank = np.empty(size, np.int32)
    ranks_by_level = []
    while True:
        order = np.argsort(keys)
        reordered = suffixes[tied] = suffixes[tied][order]
        is_group_start = np.diff(keys[order], prepend=-1, append=-1) != 0
        rank[reordered] = np.maximum.accumulate(np.where(is_group_start[:-1], tied, 0))
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied = tied[is_tied]
        reordered = reordered[is_tied]
        if not len(tied):
            break
        keys = (
            rank[reordered].astype(np.int64) * size
            + rank[reordered + (1 << len(ranks_by_level))]
        )
        ranks_by_level.append(rank.copy())

    left = suffixes[:-1].copy()
    right = suffixes[1:].copy()
    for level, rank in reversed(list(enumerate(ranks_by_level))):
        step = (rank[left] == rank[right]) << level
        left += step
        right += step
    return suffixes, np.concatenate(([-1], right - suffixes[1:], [-1]), dtype=np.int32)


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each position, or 0 if there is none."""
    previous = np.arange(-1, len(values) - 1).clip(0)
    pending = np.arange(1, len(values))
    while len(pending):
        candidates = previous[pending]
        is_unresolved = (values[candidates] >= values[pending]) & (candidates > 0)
        pending = pending[is_unresolved]
        previous[pending] = previous[candidates[is_unresolved]]
    return previous.astype(np.int32)


def _build_min_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a range-minimum sparse table: entry ``[k, i]`` is ``min(values[i : i + 2**k])``."""
    table = np.tile(values, (len(values).bit_length(), 1))
    for level in range(1, len(table)):
        half = 1 << level - 1
        table[level, :-half] = np.minimum(
            table[level - 1, :-half], table[level - 1, half:]
        )
    return table
