"""Compressed bit-sliced index of how often each key occurs in each document of a block.

Bit plane `j` of a key marks the documents whose occurrence count has bit `j` set (O'Neil and Quass, 1997). Only the
non-zero bytes of a plane are stored. Each is packed into a cell, an integer holding the key, plane, byte offset and
byte value, so that sorting makes the cells to be merged adjacent.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from lapsecast.llm.arrays import (
    strings_to_buffers,
    is_run_start,
    offsets_to_segment_ids,
    buffers_to_strings,
)

_PLACE_SHIFT, _PLANE_SHIFT, _KEY_SHIFT = 8, 18, 24
_PLANE_MASK = (1 << _KEY_SHIFT) - (1 << _PLANE_SHIFT)
_STORED_BYTES = _KEY_SHIFT // 8

BLOCK_DOCUMENTS = 8 << (_PLANE_SHIFT - _PLACE_SHIFT)


def _merge_cells_bitwise_or(cells: np.ndarray) -> np.ndarray:
    cells.sort()
    return np.bitwise_or.reduceat(
        cells, np.flatnonzero(is_run_start(cells >> _PLACE_SHIFT))
    )


@dataclass(frozen=True)
class Bitmaps:
    """Bit planes for a set of keys, stored as sorted `cells`. Keys must fit in 39 bits."""

    cells: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, slots: np.ndarray, counts: np.ndarray) -> "Bitmaps":
        """Build bitmaps from distinct (key, document slot) pairs and their occurrence `counts`."""
        cells = keys << _KEY_SHIFT | (slots >> 3) << _PLACE_SHIFT | 1 << (slots & 7)
        planes = []
        while not planes or len(cells):
            planes.append(cells[counts & 1 == 1] | len(planes) << _PLANE_SHIFT)
            cells = cells[counts > 1]
            counts = counts[counts > 1] >> 1
        return cls(_merge_cells_bitwise_or(np.concatenate(planes)))

    @classmethod
    def union(cls, parts: Iterable["Bitmaps"]) -> "Bitmaps":
        """Merge bitmaps that cover disjoint sets of documents."""
        return cls(
            _merge_cells_bitwise_or(np.concatenate([part.cells for part in parts]))
        )

    @classmethod
    def load(cls, serialized: pa.Array) -> "Bitmaps":
        """Deserialize the output of `stored`, using each bitmap's index in the array as its key."""
        offsets, data = strings_to_buffers(serialized)
        cells = offsets_to_segment_ids(offsets // _STORED_BYTES) << _KEY_SHIFT
        cells.view(np.uint8).reshape(-1, 8)[:, :_STORED_BYTES] = data.reshape(
            -1, _STORED_BYTES
        )
        return cls(cells)

    @cached_property
    def _firsts(self) -> np.ndarray:
        return np.flatnonzero(is_run_start(self.cells >> _KEY_SHIFT))

    @property
    def keys(self) -> np.ndarray:
        """The distinct keys, in the order used by all per-key results."""
        return self.cells[self._firsts] >> _KEY_SHIFT

    def _planes(self) -> np.ndarray:
        return (self.cells & _PLANE_MASK) >> _PLANE_SHIFT

    def stored(self) -> pa.Array:
        """Serialize each key's planes to one binary value."""
        data = np.ascontiguousarray(
            self.cells.view(np.uint8).reshape(-1, 8)[:, :_STORED_BYTES]
        )
        return buffers_to_strings(
            np.append(self._firsts, len(self.cells)) * _STORED_BYTES, data.ravel()
        ).view(pa.binary())

    def n_documents(self) -> np.ndarray:
        """Count the documents that contain each key, as the popcount of the OR of its planes."""
        merged_cells = _merge_cells_bitwise_or(self.cells & ~_PLANE_MASK)
        key_starts = np.flatnonzero(is_run_start(merged_cells >> _KEY_SHIFT))
        return np.add.reduceat(
            np.bitwise_count(merged_cells.astype(np.uint8)), key_starts, dtype=np.int64
        )

    def n_occurrences(self) -> np.ndarray:
        """Count the occurrences of each key, as the sum over its planes of popcount * 2**plane."""
        return np.add.reduceat(
            np.bitwise_count(self.cells.astype(np.uint8)) << self._planes(),
            self._firsts,
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of weight * occurrence count over all keys, for each slot in the block."""
        sums_by_byte = np.zeros(1 << _PLANE_SHIFT, np.int64)
        np.add.at(
            sums_by_byte,
            self.cells & (len(sums_by_byte) - 1),
            weights[self.cells >> _KEY_SHIFT] << self._planes(),
        )
        return (
            sums_by_byte.reshape(-1, 256)
            @ (np.arange(256)[:, None] >> np.arange(8) & 1)
        ).ravel()
