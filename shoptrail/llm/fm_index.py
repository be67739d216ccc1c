"""An FM-index over the words of one corpus shard (Ferragina and Manzini, 2000).

All methods are vectorized, so phrases are searched and occurrences are located in batches.
"""

from __future__ import annotations

import numpy as np

from shoptrail.llm.arrays import lengths_to_offsets, run_start_mask


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Only the last symbol may be 0.

    Each pass sorts only the suffixes that are still tied, so only repeated passages require many passes.
    """
    size = len(symbols)
    bits_per_symbol = max(1, int(symbols.max()).bit_length())
    prefix_length = 63 // bits_per_symbol
    padded = np.concatenate([symbols, np.zeros(prefix_length, symbols.dtype)])
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << bits_per_symbol | padded[offset : offset + size]

    suffix_array = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    while tied.size:
        key_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied[key_order]]
        is_run_start = run_start_mask(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        still_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


class BitVector:
    """A bit vector with constant-time access and rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_bits_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level (the wavelet matrix layout of Claude and Navarro, 2012).

    It branches on the least significant bit first, so its leaves are in ascending order. A traversal therefore ends
    at the number of smaller symbols plus the symbol's own rank, which is the LF-mapping that an FM-index needs.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels: list[tuple[BitVector, int]] = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            zeros = symbols.compress(~bits)
            ones = symbols.compress(bits)
            self._levels.append((BitVector(bits), len(zeros)))
            symbols = np.concatenate([zeros, ones])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus equal ones before each position. ``symbols`` defaults to those at ``positions``."""
        for level, (bits, num_zeros) in enumerate(self._levels):
            is_bit_set = (
                bits.get(positions) if symbols is None else symbols >> level & 1 == 1
            )
            ones_before = bits.rank(positions)
            positions = np.where(
                is_bit_set, num_zeros + ones_before, positions - ones_before
            )
        return positions


class FmIndex:
    """A phrase index over a sequence of positive integers that samples every ``sample_step``-th suffix position."""

    def __init__(self, symbols: np.ndarray, sample_step: int = 16) -> None:
        terminated = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(terminated)
        is_sampled = suffix_array % sample_step == 0
        self._size = len(terminated)
        self._preceding = WaveletTree(terminated[suffix_array - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for phrases given as spans of ``symbols``, where -1 marks an out-of-vocabulary symbol.

        Returns the start of each phrase's suffix array interval and its number of occurrences.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        active = np.arange(len(starts))
        cursor = starts + lengths - 1
        while active.size:
            in_vocabulary = symbols[cursor] >= 0
            high[active[~in_vocabulary]] = low[active[~in_vocabulary]]
            active = active[in_vocabulary]
            cursor = cursor[in_vocabulary]
            for bound in low, high:
                bound[active] = self._preceding.sorted_rank(
                    bound[active], symbols[cursor]
                )
            still_active = (low[active] < high[active]) & (cursor > starts[active])
            active = active[still_active]
            cursor = cursor[still_active] - 1
        return low, high - low

    def locate(self, suffix_ranks: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array index by applying the LF-mapping until a sample is reached."""
        positions = np.empty(len(suffix_ranks), np.int64)
        pending = np.arange(len(suffix_ranks))
        steps = 0
        while pending.size:
            is_sampled = self._is_sampled.get(suffix_ranks)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(suffix_ranks[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            suffix_ranks = self._preceding.sorted_rank(suffix_ranks[~is_sampled])
            steps += 1
        return positions
