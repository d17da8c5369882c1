"""Word shingling, MinHash signatures, and Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, 2012). Two sets match on a MinHash value with probability
equal to their Jaccard similarity, so after m matches in n values a uniform prior becomes Beta(m + 1, n - m + 1).
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from lapsecast.llm.arrays import (
    GOLDEN_RATIO_64,
    make_list_array,
    mix64,
    counts_to_offsets,
    is_run_start,
    offsets_to_segment_ids,
    make_struct_array,
)
from lapsecast.llm.words import NON_WHITESPACE, Words

# MinHash values are truncated to 16 bits, so a band of four packs into one long, used as bucket key and for pruning.
VALUES_PER_BAND = 4
_VALUES_PER_STEP = 16
_BITS_PER_CHUNK = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings. Texts are similar if their shingle sets have a Jaccard similarity of at least `threshold`.

    Words are split on ASCII whitespace, and A-Z are lowercased. A shingle is `shingle_words` consecutive words, or
    all words of a shorter text, represented by a 64-bit hash. `tolerance` is both the probability that a pair exactly
    at the threshold shares no band and the posterior probability below which a pair is pruned.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.tolerance < 1
        ):
            raise ValueError(
                "Expected at least one word, a threshold in (0, 1] and a tolerance in (0, 1)"
            )

    @property
    def _sought(self) -> float:
        """The threshold capped at 0.99, since no finite number of matches makes a similarity of exactly 1 probable."""
        return min(self.threshold, 0.99)

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.tolerance) / math.log1p(-(self._sought**VALUES_PER_BAND))
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and a flat array of each text's sorted, distinct shingle hashes."""
        words = Words(texts, NON_WHITESPACE)
        widths = np.minimum(words.counts, self.shingle_words)
        shingles = np.empty(len(words), np.uint64)
        for width, hashes in words.window_hashes(self.shingle_words):
            window_starts = (
                words.firsts[:-1][widths == width]
                if width < self.shingle_words
                else words.remaining >= width
            )
            shingles[window_starts] = hashes[window_starts]
        is_complete = words.remaining >= widths[words.owners]
        shingles = mix64(shingles[is_complete])
        text_ids = words.owners[is_complete]
        boundary_ids = np.arange(len(texts) + 1)
        for start, stop in pairwise(np.searchsorted(text_ids, boundary_ids).tolist()):
            shingles[start:stop].sort()
        is_distinct = is_run_start(shingles, text_ids)
        return (
            np.searchsorted(text_ids[is_distinct], boundary_ids),
            shingles[is_distinct],
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return the 128-bit `digest`, `size` and MinHash `signature` (one long per band) of each shingle set."""
        offsets, shingles = self.shingle_sets(texts)
        is_nonempty = np.diff(offsets) > 0
        # Multiplying by an odd number permutes the 32-bit values.
        seeds = np.arange(1, self.bands * VALUES_PER_BAND + 1, dtype=np.uint64)
        multipliers = mix64(seeds * GOLDEN_RATIO_64).astype(np.uint32) | 1
        values = shingles.astype(np.uint32)
        starts = offsets[:-1][is_nonempty]
        minhashes = np.stack(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ],
            axis=1,
        )
        digests = [
            xxhash.xxh3_128_digest(shingles[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ]
        signatures = make_list_array(
            counts_to_offsets(is_nonempty * self.bands),
            minhashes.astype(np.uint16).ravel().view(np.int64),
        )
        return make_struct_array(
            digest=pa.array(digests, pa.binary()),
            size=np.diff(offsets),
            signature=signatures,
        )

    def posterior(self, num_compared: int) -> list[float]:
        """Return the probability that a pair is similar for each possible match count among `num_compared` values.

        The tail of Beta(m + 1, n - m + 1) above t equals the binomial CDF at m for n + 1 trials with probability t.
        """
        trials = num_compared + 1
        log_p = math.log(self._sought)
        log_q = math.log1p(-self._sought)
        log_pmf = (
            math.log(math.comb(trials, m)) + m * log_p + (trials - m) * log_q
            for m in range(trials)
        )
        return list(accumulate(map(math.exp, log_pmf)))

    @cached_property
    def _least_agreements(self) -> dict[int, int]:
        num_hashes = self.bands * VALUES_PER_BAND
        steps = [*range(_VALUES_PER_STEP, num_hashes, _VALUES_PER_STEP), num_hashes]
        return {
            num_compared: int(
                np.searchsorted(self.posterior(num_compared), self.tolerance)
            )
            for num_compared in steps
        }

    def plausible(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare pairs of `signatures` rows incrementally and return the pairs that are not pruned."""
        values = signatures.view(np.uint16)
        matches = np.zeros(len(left), np.int64)
        start = 0
        for num_compared, min_matches in self._least_agreements.items():
            chunk = np.ascontiguousarray(values[:, start:num_compared])
            matches += np.count_nonzero(
                chunk.take(left, axis=0) == chunk.take(right, axis=0), axis=1
            )
            keep_mask = matches >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
            start = num_compared
        return left, right


def exact_jaccard(
    offsets: np.ndarray, shingles: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of only the given pairs, over a bounded number of non-empty sets.

    Each shingle found in at least two sets maps to a bit, and a pair's overlap is the popcount of their bitwise AND.
    """
    order = np.argsort(shingles)
    is_first = is_run_start(shingles[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = offsets_to_segment_ids(offsets)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    sizes = np.diff(offsets)
    overlaps = np.zeros(len(left), np.int64)
    for start, stop in pairwise(
        [*np.flatnonzero(is_run_start(columns // _BITS_PER_CHUNK)), len(columns)]
    ):
        bitmap = np.zeros(
            (len(sizes), ((columns[stop - 1] - columns[start]) // 64 + 1) * 64), bool
        )
        bitmap[rows[start:stop], columns[start:stop] - columns[start]] = True
        for packed_bits in np.packbits(bitmap, axis=1).view(np.uint64).T:
            overlaps += np.bitwise_count(packed_bits[left] & packed_bits[right])
    return overlaps / (sizes[left] + sizes[right] - overlaps)
