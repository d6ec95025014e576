"""An FM-index over passages of integer symbols, with vectorized search across many query passages.

The index stores neither the text nor its suffix array: only the Burrows-Wheeler transform, compressed in a wavelet
tree, and the ordinal of the passage in which each suffix starts.
"""

from itertools import accumulate

import numpy as np

from viewmart.llm.arrays import lengths_to_offsets, concat_ranges

_LANE_WINDOWS = 48
_LOW_BIT_MASKS = (1 << np.arange(32, dtype=np.int64)) - 1


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    order = np.arange(len(text))
    ranks = np.empty(len(text), np.int64)
    tied, keys, prefix_length = order.copy(), text, 1
    while len(tied):
        key_order = np.argsort(keys)
        keys = keys[key_order]
        suffixes = order[tied][key_order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[tied] = suffixes
        ranks[suffixes] = np.maximum.accumulate(np.where(is_boundary[:-1], tied, 0))
        still_tied = ~(is_boundary[:-1] & is_boundary[1:])
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = ranks[suffixes] * len(text) + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order


def _prefix_code(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol's prefix code (lowest bit first) and code length, which approximates its information content.

    Code lengths are non-decreasing in symbol order, and the codes of each length occupy the first nodes of their level
    in a wavelet matrix. Leaves therefore appear at the start of each level, in symbol order.
    """
    weights = np.maximum.accumulate(np.maximum(counts, 1)[::-1])[::-1]
    lengths = np.ceil(np.log2(weights.sum() / weights)).astype(np.int64)
    leaf_counts = np.bincount(lengths)
    leaf_offsets = lengths_to_offsets(leaf_counts)
    internal_counts = list(
        accumulate(
            leaf_counts[1:],
            lambda num_parents, num_leaves: 2 * num_parents - num_leaves,
            initial=1,
        )
    )
    codes = np.zeros(len(counts), np.int64)
    nodes = np.arange(len(counts)) - leaf_offsets[lengths]
    for level in reversed(range(len(leaf_counts) - 1)):
        deeper_symbols = slice(leaf_offsets[level + 1], None)
        bits, parents = np.divmod(nodes[deeper_symbols], internal_counts[level])
        codes[deeper_symbols] |= bits << level
        nodes[deeper_symbols] = leaf_counts[level] + parents
    return codes, lengths


class WaveletTree:
    """An entropy-coded sequence, in the pointerless matrix layout (Claude, Navarro and Ordóñez, 2015).

    Each level stores one bit of every symbol whose code reaches that level. If symbols are numbered by descending
    frequency, ``bits``, the total size of all levels, is less than one bit per symbol above the sequence's entropy.
    Each 64-bit cell stores 32 bits of a level and the number of ones before them, so a rank query takes one lookup.
    """

    def __init__(self, symbols: np.ndarray):
        counts = np.bincount(symbols, minlength=1)
        self._codes, lengths = _prefix_code(counts)
        self._size = len(symbols)
        self._levels = []
        self.bits = 0
        codes = self._codes[symbols]
        for bit in range(lengths[-1]):
            is_set = (codes >> bit & 1).astype(bool)
            packed = np.packbits(
                np.pad(is_set, (0, 32 - len(is_set) % 32)), bitorder="little"
            ).view("<u4")
            ranks = lengths_to_offsets(np.bitwise_count(packed))
            self._levels.append(
                (
                    ranks[:-1] << 32 | packed,
                    self._size - len(is_set),
                    self._size - ranks[-1],
                )
            )
            self.bits += len(is_set)
            codes = np.concatenate([codes[~is_set], codes[is_set]])[
                counts[lengths == bit + 1].sum() :
            ]

    def sorted_positions(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Compute the LF mapping: the number of smaller symbols plus each symbol's occurrences before its position."""
        codes = self._codes.take(symbols, mode="clip")
        for bit, (cells, level_start, ones_start) in enumerate(self._levels):
            # A symbol whose code has ended lies before the level's start and reads zeros, so its position is unchanged.
            offsets = np.maximum(positions - level_start, 0)
            cell = cells[offsets >> 5]
            ranks = (cell >> 32) + np.bitwise_count(cell & _LOW_BIT_MASKS[offsets & 31])
            positions = np.where(
                codes & 1 << bit, ones_start + ranks, positions - ranks
            )
        return np.where(symbols < len(self._codes), positions, self._size)


class _RangeMinTree:
    """A segment tree of minima that checks whether a range contains a value below a limit."""

    def __init__(self, values: np.ndarray):
        self._levels = [values.astype(np.min_scalar_type(values.max(initial=0)))]
        while len(top_level := self._levels[-1]) > 1:
            self._levels.append(np.minimum(top_level[0:-1:2], top_level[1::2]))

    def any_below(
        self, starts: np.ndarray, ends: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        results = np.zeros(len(starts), bool)
        query_ids = np.arange(len(starts))
        is_pending = starts < ends
        for level in self._levels:
            query_ids = query_ids[is_pending]
            starts = starts[is_pending]
            ends = ends[is_pending]
            if not len(query_ids):
                break
            results[query_ids] = is_below = (
                np.minimum(level[starts], level[ends - 1]) < limits[query_ids]
            )
            starts, ends = (starts + 1) >> 1, ends >> 1
            is_pending = ~is_below & (starts < ends)
        return results


class FmIndex:
    """An FM-index over concatenated passages of the given ``lengths``. Earlier passages have smaller ``ordinals``."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, ordinals: np.ndarray):
        # The most frequent symbols get the lowest ids and thus the shortest codes. The last id is for unseen symbols.
        self._numbers = np.argsort(
            np.argsort(-np.append(np.bincount(symbols), 0), kind="stable")
        )
        # A unique sentinel ends each passage to break suffix ties. The transform collapses them into one symbol.
        num_sentinels = len(lengths)
        text = np.insert(
            self._numbers[symbols] + num_sentinels,
            np.cumsum(lengths),
            np.arange(num_sentinels),
        )
        order = suffix_array(text)
        self._size = len(text)
        self._transform = WaveletTree(
            np.maximum(text[order - 1] - num_sentinels + 1, 0).astype(np.int32)
        )
        self._ages = _RangeMinTree(np.repeat(ordinals, lengths + 1)[order])

    def earlier_matches(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        ordinals: np.ndarray,
        threshold: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of intervals in the query passages that also occur in an earlier indexed passage.

        Every interval has at least ``threshold`` symbols, and every match of that length lies within one of them.

        Backward search from a position, until the suffix range contains no earlier passage, gives its matching
        statistic: the length of the longest match ending there. The next search starts at the last position where a
        long enough match not contained in this one could end. Passages are split into lanes searched in lockstep.
        """
        symbols = self._numbers.take(symbols, mode="clip")
        offsets = lengths_to_offsets(lengths)
        lane_counts = -(-np.maximum(lengths - threshold + 1, 0) // _LANE_WINDOWS)
        lane_start = concat_ranges(offsets[:-1], lane_counts, _LANE_WINDOWS)
        end = np.minimum(
            lane_start + _LANE_WINDOWS + threshold - 1,
            np.repeat(offsets[1:], lane_counts),
        )
        start = end.copy()
        ordinal = np.repeat(ordinals, lane_counts)
        full_range = np.array([[0], [self._size]])
        suffix_ranges = np.repeat(full_range, len(lane_start), axis=1)
        matches = [np.zeros((2, 0), np.int64)]
        while len(lane_start):
            suffix_ranges = self._transform.sorted_positions(
                symbols[start - 1] + 1, suffix_ranges
            )
            can_extend = self._ages.any_below(
                suffix_ranges[0], suffix_ranges[1], ordinal
            )
            start -= can_extend
            stopped = np.flatnonzero(~can_extend | (start == lane_start))
            matched = stopped[end[stopped] - start[stopped] >= threshold]
            matches.append(np.stack([start[matched], end[matched]]))
            start[stopped] = end[stopped] = (
                np.minimum(end[stopped], start[stopped] + threshold) - 1
            )
            suffix_ranges[:, stopped] = full_range
            is_active = end - lane_start >= threshold
            if not is_active.all():
                lane_start = lane_start[is_active]
                start = start[is_active]
                end = end[is_active]
                ordinal = ordinal[is_active]
                suffix_ranges = suffix_ranges.compress(is_active, axis=1)
        starts, ends = np.concatenate(matches, axis=1)
        return starts, ends
