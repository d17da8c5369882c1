"""Split texts into overlapping pieces so that identical substrings fall in pieces with the same anchor.

A window is any `length` consecutive bytes of a text. Its anchor, or minimizer, is the k-gram in it with the smallest
hash (winnowing: Schleimer, Wilkerson and Aiken, 2003), so it depends only on the window's contents. Consecutive
windows with the same anchor form a piece, and every window belongs to exactly one piece.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lapsecast.llm.arrays import (
    GOLDEN_RATIO_64,
    strings_to_buffers,
    mix64,
    is_run_start,
)

# Maximum windows per piece, so that a bitmask of them fits in a long.
MAX_WINDOWS = 64

# Each candidate's position is packed into the low bits of its hash, which also breaks ties towards the leftmost.
_POSITION_BITS = 31


class TextPieces(NamedTuple):
    """Parallel arrays with one entry per piece: the `text` index, the piece's `number` and `start` offset in that
    text, its count of `windows`, and its anchor's relative offset (`lead`) and hash (`anchor`).
    """

    text: np.ndarray
    number: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a 32-bit hash of every `width` consecutive bytes, by repeatedly doubling the hashed width."""
    hashes, hashed_width = data.astype(np.uint32), 1
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        hashed_width += step
        hashes = (
            hashes[:-step]
            * (mix64(np.full(1, hashed_width, np.uint64)).astype(np.uint32) | 1)
            + hashes[step:]
        )
    return (hashes ^ (hashes >> 15)) * np.uint32(GOLDEN_RATIO_64 >> np.uint64(32))


def _full_hashes(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of the `width` bytes at each start. `data` needs seven bytes of trailing padding."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = np.full(len(starts), GOLDEN_RATIO_64)
    for offset in range(0, width, 8):
        hashes = mix64(
            hashes
            + (words[starts + offset] << np.uint64(8 * max(offset + 8 - width, 0)))
        )
    return hashes.view(np.int64)


def split_into_pieces(texts: pa.Array, length: int) -> TextPieces:
    """Split non-null texts into pieces. A text shorter than `length` bytes produces no pieces."""
    num_candidates = min(1 << (max(2 * length // 3, 1).bit_length() - 1), MAX_WINDOWS)
    width = length - num_candidates + 1
    offsets, data = strings_to_buffers(texts)
    data = np.append(data, np.zeros(length + 8, np.uint8))

    minimizers = _rolling_hashes(data, width).astype(np.int64) << _POSITION_BITS
    minimizers |= np.arange(len(minimizers))
    for power in range(num_candidates.bit_length() - 1):
        minimizers = np.minimum(minimizers[: -(1 << power)], minimizers[1 << power :])

    window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_boundary = is_run_start(minimizers)
    is_boundary[offsets] = is_boundary[window_ends] = True
    boundaries = np.flatnonzero(is_boundary[: offsets[-1] + 1])
    text_ids = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_ends[text_ids]
    text_ids = text_ids[in_bounds]
    starts = boundaries[:-1][in_bounds]
    window_counts = np.diff(boundaries)[in_bounds]
    anchor_starts = minimizers[starts] & ((1 << _POSITION_BITS) - 1)
    piece_numbers = np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids)
    return TextPieces(
        text_ids,
        piece_numbers,
        starts - offsets[text_ids],
        window_counts,
        anchor_starts - starts,
        _full_hashes(data, anchor_starts, width),
    )
