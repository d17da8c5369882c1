"""Vectorized word tokenization and hashing for batches of texts, without allocating a Python object per word."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from lapsecast.llm.arrays import (
    GOLDEN_RATIO_64,
    strings_to_buffers,
    mix64,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    buffers_to_strings,
)

# Lookup tables marking word bytes. All non-ASCII bytes are included, so multi-byte characters are never split.
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))

_MAX_CONTINUATION_BYTES = 3
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """A batch of texts tokenized into words, with A-Z lowercased and words indexed across the whole batch.

    `starts` and `ends` are byte offsets into `data`, and text `i` contains words `firsts[i]` to `firsts[i + 1]`.
    If `longest` is set, longer words are split every `longest` bytes, rounding down to a character boundary.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes, longest: int | None = None):
        self.text_starts, self.data = strings_to_buffers(texts)
        self._lowered = self.data.tobytes().lower() + b" " * 8
        is_word_byte = np.frombuffer((b" " + self._lowered).translate(word_bytes), bool)
        continues_word = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.text_starts] = False
        self.starts = np.flatnonzero(is_word_byte[1:] & ~continues_word)
        self.ends = np.flatnonzero(is_word_byte[:-1] & ~continues_word)
        if longest:
            self._cut_runs(longest)
        self.lengths = self.ends - self.starts
        self.firsts = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.firsts)

    def _cut_runs(self, longest: int) -> None:
        long_word_idx = np.flatnonzero(self.ends - self.starts > longest)
        n_splits = (
            self.ends[long_word_idx] - self.starts[long_word_idx] - 1
        ) // longest
        word_idx = np.repeat(long_word_idx, n_splits)
        split_offsets = self.starts[word_idx] + concat_ranges(1, n_splits) * longest
        for _ in range(_MAX_CONTINUATION_BYTES):
            split_offsets -= (self.data[split_offsets] & 0xC0) == 0x80
        self.starts, self.ends = np.insert(
            self.starts, word_idx + 1, split_offsets
        ), np.insert(self.ends, word_idx, split_offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_segment_ids(self.firsts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.firsts[1:], self.counts) - np.arange(len(self))

    def _packed(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack up to eight bytes from each offset into a uint64."""
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", self._lowered, strides=1)
        return uint64_view[offsets] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]

    @cached_property
    def _heads(self) -> np.ndarray:
        return self._packed(self.starts, self.lengths)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        hashes = mix64(self._heads) + self.lengths.view(np.uint64)
        long_word_idx = np.flatnonzero(self.lengths > 8)
        n_tail_blocks = (self.lengths[long_word_idx] - 1) // 8
        block_offsets = concat_ranges(1, n_tail_blocks) * 8
        word_idx = np.repeat(long_word_idx, n_tail_blocks)
        tail_blocks = self._packed(
            self.starts[word_idx] + block_offsets,
            self.lengths[word_idx] - block_offsets,
        )
        hashes[long_word_idx] += np.add.reduceat(
            mix64(tail_blocks + block_offsets.view(np.uint64) * GOLDEN_RATIO_64),
            counts_to_offsets(n_tail_blocks)[:-1],
        )
        return mix64(hashes)

    def stem_hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and `length`-byte prefix hashes of words longer than `length` bytes (at most eight)."""
        long_word_idx = np.flatnonzero(self.lengths > length)
        return (
            long_word_idx,
            (self._heads[long_word_idx] & _PREFIX_BYTE_MASKS[length]) * GOLDEN_RATIO_64,
        )

    def window_hashes(self, longest: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each n-gram size up to `longest` with the hash of the n-gram starting at each word.

        A hash is invalid where `remaining` is less than the n-gram size.
        """
        hashes = self.hashes
        yield 1, hashes
        for shift in range(1, longest):
            hashes = (hashes ^ (hashes >> 29)) * GOLDEN_RATIO_64
            hashes[:-shift] += self.hashes[shift:]
            yield shift + 1, hashes

    def phrases(self, start_idx: np.ndarray, width: int) -> pa.Array:
        """Return the n-gram of `width` words starting at each index in `start_idx`, joined by single spaces."""
        word_idx = (start_idx[:, None] + np.arange(width)).ravel()
        has_separator = np.tile(np.arange(width) < width - 1, len(start_idx))
        lengths = self.lengths[word_idx] + has_separator
        offsets = counts_to_offsets(lengths)
        data = np.frombuffer(self._lowered, np.uint8)[
            concat_ranges(self.starts[word_idx], lengths)
        ]
        data[offsets[1:][has_separator] - 1] = ord(" ")
        return buffers_to_strings(offsets[::width], data)

    def spans(
        self, start_idx: np.ndarray, stop_idx: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the `start` and exclusive `end` of each word range as code point offsets within its text."""
        continuation_offsets = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_start, start, end = (
            (byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)).astype(
                np.int32
            )
            for byte_offsets in (
                self.text_starts[self.owners[start_idx]],
                self.starts[start_idx],
                self.ends[stop_idx - 1],
            )
        )
        return {"start": start - text_start, "end": end - text_start}
