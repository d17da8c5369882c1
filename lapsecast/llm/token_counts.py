"""Exact token counts for texts of any length, using overlapping chunks.

Tokenizers use about 100 bytes of memory per character and slow down on long input, but per-chunk counts cannot
simply be summed because splitting changes the tokens near the split. Long texts are therefore encoded in overlapping
chunks with offsets. Adjacent chunks are spliced at a shared token boundary in their overlap that is provably
independent of the surrounding text. If none exists, the overlap is doubled, at worst until the chunk reaches the end
of the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lapsecast.llm.arrays import is_run_start, make_struct_array
from lapsecast.llm.piece_model import BPE, SPACE_MARKER, UNIGRAM, PieceModel
from lapsecast.llm.tasks import with_kernel_columns

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 128


class Chunk(NamedTuple):
    """The token IDs of `text[begin:end]`, their start offsets in the full text, and candidate splice boundaries."""

    begin: int
    end: int
    ids: list[int]
    starts: np.ndarray
    boundaries: np.ndarray

    def between(self, start: int, stop: int) -> list[int]:
        return self.ids[slice(*np.searchsorted(self.starts, [start, stop]))]


class PieceEncoder:
    """A SentencePiece model. It segments a whole text at once, but never joins two characters that no piece joins."""

    def __init__(self, content: bytes):
        model = PieceModel.parse(content)
        self._content = content
        self._rewrites_text = model.rewrites_text
        self._has_subwords = model.model_type in (UNIGRAM, BPE)
        self._inner_pairs = {
            pair.replace(" ", SPACE_MARKER) for pair in model.inner_pairs()
        }

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    def count(self, text: str) -> int:
        return len(self._library.encode_as_numpy(text))

    def chunk(self, text: str, begin: int, end: int) -> Chunk:
        encoded = self._library.encode_as_offset_mapping(text[begin:end])
        starts = np.array([start for start, _ in encoded["offsets"]], np.int64) + begin
        return Chunk(
            begin,
            end,
            encoded["ids"],
            starts,
            starts[(starts > begin) & (starts < end - 1)],
        )

    def is_stable(self, text: str, boundary: int) -> bool:
        """Return whether the tokens on each side of `boundary` are independent of the text on the other side.

        If the model normalises text, only printable ASCII is known to be left unchanged.
        """
        context = text[boundary - 1 : boundary + 2]
        if self._rewrites_text and not (
            context.isascii()
            and context.isprintable()
            and context[0] != " " != context[-1]
        ):
            return False
        return (
            self._has_subwords
            and context[:2].replace(" ", SPACE_MARKER) not in self._inner_pairs
        )


class WordEncoder:
    """A Hugging Face `tokenizers` encoder. Splits text into words left to right and encodes each independently."""

    def __init__(self, content: bytes):
        self._content = content

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _margin(self) -> int:
        return max(
            (
                len(token.content)
                for token in self._library.get_added_tokens_decoder().values()
            ),
            default=1,
        )

    def count(self, text: str) -> int:
        return len(self._library.encode(text, add_special_tokens=False))

    def chunk(self, text: str, begin: int, end: int) -> Chunk:
        encoded = self._library.encode(text[begin:end], add_special_tokens=False)
        starts = np.array([start for start, _ in encoded.offsets], np.int64) + begin
        word_starts = starts[is_run_start(np.array(encoded.word_ids))]
        # A chunk edge may split a special token, and the last words may depend on the text that follows.
        safe_boundaries = word_starts[
            (word_starts > begin + self._margin) & (word_starts < end - self._margin)
        ][:-2]
        return Chunk(begin, end, encoded.ids, starts, safe_boundaries)

    def is_stable(self, text: str, boundary: int) -> bool:
        """Return whether `boundary` is a safe splice point.

        Both chunks split identically from a shared word start onward, but offsets are unreliable after whitespace.
        """
        return not text[boundary - 2].isspace()


@dataclass(frozen=True)
class TokenCounter:
    encoder: PieceEncoder | WordEncoder
    chunk_chars: int = CHUNK_CHARS
    overlap_chars: int = OVERLAP_CHARS

    def __post_init__(self):
        if min(self.chunk_chars, self.overlap_chars) < 1:
            raise ValueError("Chunks and overlaps need at least one character")

    def _seam(self, text: str, left: Chunk, right: Chunk) -> int | None:
        left_boundaries = left.boundaries[left.boundaries > right.begin]
        shared_boundaries = np.intersect1d(
            left_boundaries, right.boundaries[right.boundaries < left.end]
        )
        return next(
            (
                boundary
                for boundary in shared_boundaries.tolist()
                if self.encoder.is_stable(text, boundary)
            ),
            None,
        )

    def spliced(self, text: str) -> Iterator[list[int]]:
        """Yield each chunk's token IDs. Concatenated, they equal the encoding of the full text."""
        emitted_end = 0
        left = self.encoder.chunk(text, 0, self.chunk_chars + self.overlap_chars)
        next_start = self.chunk_chars
        overlap = self.overlap_chars
        while left.end < len(text):
            right = self.encoder.chunk(
                text, next_start, left.end + self.chunk_chars + self.overlap_chars
            )
            splice_point = self._seam(text, left, right)
            if splice_point is None:
                overlap *= 2
                left = self.encoder.chunk(text, left.begin, next_start + overlap)
            else:
                yield left.between(emitted_end, splice_point)
                emitted_end, left = splice_point, right
                next_start = right.end - self.overlap_chars
                overlap = self.overlap_chars
        yield left.between(emitted_end, len(text) + 1)

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        counts = [
            (
                self.encoder.count(text)
                if len(text) <= self.chunk_chars
                else sum(map(len, self.spliced(text)))
            )
            for text in texts.to_pylist()
        ]
        return make_struct_array(
            n_bytes=pc.binary_length(texts).cast(pa.int64()),
            n_tokens=pa.array(counts, pa.int64()),
        )


def load_encoder(tokenizer_file: str | Path) -> PieceEncoder | WordEncoder:
    """Load `.json` files with `tokenizers` and all other files with `sentencepiece`."""
    path = Path(tokenizer_file)
    return (WordEncoder if path.suffix == ".json" else PieceEncoder)(path.read_bytes())


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add or replace `n_bytes` (UTF-8) and `n_tokens`, matching the tokenizer's count for each full `text`.

    No BOS, EOS or padding tokens are added and nothing is truncated. Chunk sizes do not affect the counts. Null and
    empty texts have zero bytes and zero tokens. All rows and other columns are preserved, and no shuffle is needed.
    """
    counter = TokenCounter(load_encoder(tokenizer_file), chunk_chars, overlap_chars)
    return with_kernel_columns(docs, counter, "n_bytes long, n_tokens long")
