"""An FM-index over one shard of integer symbols, with vectorized search for batches of phrases.

Based on Ferragina and Manzini (2000). Rank queries on the Burrows-Wheeler transform (BWT) use a wavelet matrix
(Claude and Navarro, 2012), and occurrences are located using a sampled suffix array.
"""

import numpy as np

from millwright.llm.arrays import lengths_to_offsets


class RankedBits:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next level of the wavelet matrix, which orders zeros before ones."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


class FmIndex:
    """A phrase index over a sequence of positive symbols. Stores neither the sequence nor its full suffix array."""

    def __init__(self, symbols: np.ndarray, sample_interval: int = 8):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % sample_interval == 0
        self._sampled = RankedBits(is_sampled)
        self._samples = suffixes[is_sampled]

        bwt, self._levels = symbols[suffixes - 1], []
        for shift in reversed(range(int(symbols.max()).bit_length())):
            bits = bwt & (1 << shift) != 0
            self._levels.append((shift, RankedBits(bits)))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])
        # After the last level each symbol forms one contiguous run, so a leaf position is the run start plus the rank.
        run_starts = np.flatnonzero(np.diff(bwt, prepend=-1))
        self._leaf_to_row = lengths_to_offsets(np.bincount(symbols))
        self._leaf_to_row[bwt[run_starts]] -= run_starts

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backward-search the phrases at ``starts`` in ``symbols``, returning each one's first row and match count.

        Symbol 0 represents a symbol that does not occur in the shard.
        """
        missing_before = lengths_to_offsets(symbols == 0)
        active = np.flatnonzero(
            (missing_before[starts + lengths] == missing_before[starts]) & (lengths > 0)
        )
        bounds = np.zeros((2, len(starts)), np.int64)
        bounds[1, active] = self._leaf_to_row[-1]
        matched_len = 0
        while len(active):
            matched_len += 1
            query_symbols = symbols[starts[active] + lengths[active] - matched_len]
            positions = bounds[:, active]
            for shift, level in self._levels:
                positions = level.descend(positions, query_symbols & (1 << shift))
            bounds[:, active] = positions + self._leaf_to_row[query_symbols]
            active = active[
                (positions[0] < positions[1]) & (lengths[active] > matched_len)
            ]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's position in the sequence by stepping back to the nearest sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._step_back(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions

    def _step_back(self, rows: np.ndarray) -> np.ndarray:
        """Apply the LF mapping: return the rows of the suffixes that start one symbol earlier."""
        symbols = np.zeros(len(rows), np.int64)
        for _, level in self._levels:
            bits = level.at(rows)
            rows = level.descend(rows, bits)
            symbols = 2 * symbols + bits
        return rows + self._leaf_to_row[symbols]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only ties. The sequence must end in a unique symbol."""
    length = len(symbols)
    order = np.arange(length)
    ranks = np.empty(length, np.int64)
    tied = np.arange(length)
    keys = symbols
    prefix_len = 1
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = order[tied] = order[tied][key_order]
        is_boundary = np.diff(keys[key_order], prepend=-1, append=-1) != 0
        ranks[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = ranks[suffixes] * length + ranks[suffixes + prefix_len]
        prefix_len = 2 * prefix_len
    return order
