"""Vectorised helpers for ragged arrays and 64-bit hashes."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(np.asarray(counts, np.int64), out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and wherever any key differs from its previous value."""
    mask = np.zeros(len(keys[0]), bool)
    mask[:1] = True
    for key in keys:
        mask[1:] |= key[1:] != key[:-1]
    return mask


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def make_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lists_from_segment_ids(
    segment_ids: np.ndarray, num_lists: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group `values` into `num_lists` lists by `segment_ids`, which must be sorted."""
    return make_list_array(
        np.searchsorted(segment_ids, np.arange(num_lists + 1)), values
    )


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data buffer of a string or binary array without nulls. The data is not copied."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def buffers_to_strings(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a string array from buffers, the inverse of `strings_to_buffers`. The data is not validated as UTF-8."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


class HashSet:
    """Sorted, uniformly distributed 64-bit hashes, with a prefilter on the high bits that rejects most non-members."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        prefix_bits = min(len(hashes).bit_length() + 6, 25)
        self._shift = 64 - prefix_bits
        self._taken = np.zeros(1 << prefix_bits, bool)
        self._taken[hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the `hashes` that are in the set, and the index of each one's first match in it."""
        query_indices = np.flatnonzero(
            self._taken[(hashes >> self._shift).view(np.int64)]
        )
        set_indices = np.searchsorted(self.hashes, hashes[query_indices]).clip(
            max=len(self.hashes) - 1
        )
        is_match = self.hashes[set_indices] == hashes[query_indices]
        return query_indices[is_match], set_indices[is_match]
