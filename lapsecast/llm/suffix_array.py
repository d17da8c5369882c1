"""An enhanced suffix array for finding maximal repeats in pieces of text.

Follows Abouelhoda, Kurtz and Ohlebusch (2004). Sorted suffixes with a common prefix form a longest common prefix
(LCP) interval. These intervals nest like the internal nodes of a suffix tree and are traversed bottom-up in one pass
with a stack. Every interval's prefix is right-maximal. It is a maximal repeat if it is also left-maximal, meaning
that its suffixes are not all preceded by the same byte.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from lapsecast.llm.arrays import (
    strings_to_buffers,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

# Sentinel for left-diverse suffixes: their preceding bytes differ, or one of them is at the start of its piece.
_DIVERSE = -1


class MaximalRepeats(NamedTuple):
    """The `length` of each maximal repeat and the suffix rank range [`low`, `high`) of its occurrences."""

    length: np.ndarray
    low: np.ndarray
    high: np.ndarray


class EnhancedSuffixArray:
    """Sorted suffixes of at least `min_length` bytes from `pieces`, where `copies` is each piece's occurrence count.

    For each rank, stores the suffix's `piece`, `offset` and `length`, its preceding byte (`before`), and its LCP
    length with the previous rank (`common`). Pieces must be short because every suffix is materialized in full.
    """

    def __init__(self, pieces: pa.Array, copies: np.ndarray, min_length: int):
        self.min_length = min_length
        starts, data = strings_to_buffers(pieces)
        suffix_counts = np.diff(starts) - min_length + 1
        piece_ids = offsets_to_segment_ids(counts_to_offsets(suffix_counts))
        offsets = concat_ranges(0, suffix_counts)
        positions = starts[piece_ids] + offsets
        lengths = starts[piece_ids + 1] - positions

        # Zero-pad suffixes to a fixed width that is a multiple of 8 bytes. On ties, the shorter suffix sorts first.
        width = (int(lengths.max()) // 8 + 1) * 8
        suffixes = sliding_window_view(
            np.append(data, np.zeros(width, np.uint8)), width
        )[positions]
        suffixes *= np.tri(width, width, -1, np.uint8)[lengths]
        suffix_bytes = pa.FixedSizeBinaryArray.from_buffers(
            pa.binary(width), len(suffixes), [None, pa.py_buffer(suffixes)]
        )
        sort_keys = pa.record_batch({"bytes": suffix_bytes, "length": lengths})
        order = pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        ).to_numpy()

        self.piece = piece_ids[order]
        self.offset = offsets[order]
        self.length = lengths[order]
        self.copies = copies[self.piece]
        self.before = np.where(
            self.offset > 0, data[positions[order] - 1].astype(np.int16), _DIVERSE
        )
        suffixes = suffixes[order]
        mismatches = suffixes[1:] != suffixes[:-1]
        mismatches[:, -1] = True
        self.common = np.append(
            0,
            np.minimum.reduce(
                [mismatches.argmax(axis=1), self.length[1:], self.length[:-1]]
            ),
        )

    def _in_diverse_trees(self) -> np.ndarray:
        """Return the ranks in top-level LCP intervals that have differing preceding bytes or the start of a piece.

        Other intervals cannot contain a maximal repeat, so the scan skips the interior of long repeats.
        """
        continues_interval = self.common >= self.min_length
        is_left_diverse = continues_interval & (
            (self.before != np.roll(self.before, 1)) | (self.before == _DIVERSE)
        )
        tree_ids = np.cumsum(~continues_interval)
        return np.flatnonzero(
            np.bincount(tree_ids[is_left_diverse], minlength=tree_ids[-1] + 1)[tree_ids]
        )

    def _scan(self) -> list[tuple[int, int, int]]:
        """Close each interval when the LCP drops below its length, propagating its preceding byte to its parent."""
        ranks = self._in_diverse_trees()
        next_lcps = np.append(self.common[1:], 0)[ranks]
        next_lcps[next_lcps < self.min_length] = 0
        repeats, stack = [], []
        for rank, left_byte, lcp in zip(
            ranks.tolist(), self.before[ranks].tolist(), next_lcps.tolist()
        ):
            low = rank
            while stack and stack[-1][0] >= lcp:
                length, low, interval_left_byte = stack.pop()
                left_byte = left_byte if left_byte == interval_left_byte else _DIVERSE
                if length > lcp and left_byte == _DIVERSE:
                    repeats.append((length, low, rank + 1))
            if lcp:
                stack.append((lcp, low, left_byte))
        return repeats

    def maximal_repeats(self) -> MaximalRepeats:
        """Find repeated strings of at least `min_length` bytes that cannot be extended without losing an occurrence."""
        # A duplicated piece forms a single-rank interval, unless the whole piece is also a prefix of the next suffix.
        is_singleton = (self.common < self.length) & (
            np.append(self.common[1:], 0) < self.length
        )
        duplicate_ranks = np.flatnonzero(
            (self.copies > 1) & (self.offset == 0) & is_singleton
        )
        interval_repeats = np.array(self._scan(), np.int64).reshape(-1, 3).T
        return MaximalRepeats(
            *np.concatenate(
                [
                    interval_repeats,
                    [
                        self.length[duplicate_ranks],
                        duplicate_ranks,
                        duplicate_ranks + 1,
                    ],
                ],
                axis=1,
            )
        )
