"""Sort points along a Hilbert curve to preserve spatial locality."""

import numpy as np

_KEY_BITS = 62
_MAX_AXIS_BITS = 8


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each column of `cells`, with `bits` bits per coordinate (Skilling, 2004)."""
    axes = cells.astype(np.uint8)
    for bit in range(bits - 1, 0, -1):
        low_mask = np.uint8((1 << bit) - 1)
        for axis in axes:
            invert_mask = (axis >> bit & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    keys = np.zeros(axes.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (axis >> bit & 1)
    # Convert the keys from Gray code to binary.
    for power in range(6):
        keys ^= keys >> (1 << power)
    return keys


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """Argsort `points` along a Hilbert curve over their bounding box, using at most the first `_KEY_BITS` axes."""
    axes = points.T[:_KEY_BITS].astype(np.int64)
    bits = min(_KEY_BITS // len(axes), _MAX_AXIS_BITS)
    axis_min = axes.min(axis=1, keepdims=True)
    cells = ((axes - axis_min) << bits) // (
        axes.max(axis=1, keepdims=True) - axis_min + 1
    )
    return np.argsort(hilbert_keys(cells, bits), kind="stable")
