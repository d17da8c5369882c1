"""SentencePiece encoding and decoding of a corpus.

Texts are encoded in multithreaded batches by the tokenizers library, using a tokenizer rebuilt from the model file.
All output is verified against the sentencepiece library. This is affordable because, where the model allows it, both
libraries encode only the distinct words of a batch. Decoding looks up all pieces in a single Arrow gather.
"""

import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lapsecast.llm.arrays import (
    strings_to_buffers,
    make_list_array,
    counts_to_offsets,
    concat_ranges,
    buffers_to_strings,
    make_struct_array,
)
from lapsecast.llm.piece_model import SPACE_MARKER, PieceType, Piece, PieceModel
from lapsecast.llm.tasks import iter_slices, with_kernel_columns

# Larger batches have a higher share of duplicate words, so deduplication saves more work.
_BATCH_BYTES = 4 * 2**20
_WORDS_PER_LINE = 32
_SPACE = ord(" ")
_MARKER_END = SPACE_MARKER.encode()[-1]


class _WholeTextBatch:
    """Passes each text to the encoder unchanged."""

    def __init__(self, texts: pa.Array):
        self.lines = texts

    def per_text(self, encoded_lines: pa.ListArray) -> pa.ListArray:
        return encoded_lines


class _DistinctWordBatch:
    """Packs distinct words into `lines` so each is encoded once. `marker_counts` gives the space markers per token id.

    Texts are split at the first space after each word, and the model's dummy prefix replaces that space.
    """

    def __init__(self, texts: pa.Array, marker_counts: np.ndarray):
        offsets, data = strings_to_buffers(texts)
        is_nonempty = np.diff(offsets) > 0
        text_starts = offsets[:-1][is_nonempty]
        text_ends = offsets[1:][is_nonempty]
        is_split = data == _SPACE
        is_split[1:] &= (data[:-1] != _SPACE) & (data[:-1] != _MARKER_END)
        is_split[text_starts] = is_split[text_ends - 1] = False
        split_points = np.flatnonzero(is_split)
        word_starts = np.sort(np.concatenate([text_starts, split_points, offsets[-1:]]))
        occurrences = buffers_to_strings(
            word_starts - np.searchsorted(split_points, word_starts), data[~is_split]
        ).dictionary_encode()
        words = occurrences.dictionary
        self._occurrences = occurrences.indices
        self._first_words = np.searchsorted(word_starts, offsets)

        # A text's trailing spaces would merge with the next word's leading space, so such a word must end its line.
        ends_line = pc.or_(
            pc.ends_with(words, " "), pc.ends_with(words, SPACE_MARKER)
        ).to_numpy(zero_copy_only=False)
        ends_line[::-_WORDS_PER_LINE] = True
        self.lines = pc.binary_join(
            make_list_array(np.append(0, np.flatnonzero(ends_line) + 1), words), " "
        )
        self._markers = marker_counts
        inner_marker_counts = pc.add(
            pc.count_substring(words, " "), pc.count_substring(words, SPACE_MARKER)
        )
        self._markers_before_word = counts_to_offsets(
            inner_marker_counts.to_numpy() + 1
        )

    def per_text(self, encoded_lines: pa.ListArray) -> pa.ListArray:
        ids = encoded_lines.flatten()
        word_offsets = np.searchsorted(
            np.cumsum(self._markers[ids]), self._markers_before_word, "right"
        )
        ids_per_occurrence = make_list_array(word_offsets, ids).take(self._occurrences)
        return make_list_array(
            ids_per_occurrence.offsets.to_numpy()[self._first_words],
            ids_per_occurrence.values,
        )


def _to_list_array(sequences: list[list[int]]) -> pa.ListArray:
    return make_list_array(
        counts_to_offsets([len(ids) for ids in sequences]),
        np.fromiter(chain.from_iterable(sequences), np.int32),
    )


class PieceCodec:
    """Encodes and decodes Arrow batches. Instances are picklable until first use."""

    def __init__(self, content: bytes, threads: int = 1):
        model = PieceModel.parse(content)
        self._content = content
        self._rebuilt = model.to_tokenizer().to_str()
        self._threads = threads
        self._markers = np.array(
            [piece.text.count(SPACE_MARKER) for piece in model.pieces]
        )
        self._words_are_independent = (
            model.adds_prefix
            and not model.rewrites_text
            and any(
                piece.text == SPACE_MARKER and piece.matches_text
                for piece in model.pieces
            )
            and all(
                first == SPACE_MARKER or second != SPACE_MARKER
                for first, second in model.inner_pairs()
            )
        )

        def decode_piece(piece: Piece, is_leading: bool) -> bytes:
            if piece.kind == PieceType.BYTE:
                return bytes.fromhex(piece.text[3:-1])
            if piece.kind in (PieceType.UNKNOWN, PieceType.CONTROL):
                return model.unknown_surface if piece.kind == PieceType.UNKNOWN else b""
            strip_space = is_leading and (model.adds_prefix or model.squeezes_spaces)
            return (
                piece.text.removeprefix(SPACE_MARKER * strip_space)
                .replace(SPACE_MARKER, " ")
                .encode()
            )

        # Each piece has two surface forms: the default, and a leading form used while the output is still empty.
        default_forms, leading_forms = (
            [decode_piece(piece, is_leading) for piece in model.pieces]
            for is_leading in (False, True)
        )
        self._surfaces = pa.array(default_forms + leading_forms, pa.binary())
        self._begins_text = np.array(
            [
                bool(text)
                for text in (leading_forms if model.squeezes_spaces else default_forms)
            ]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("RAYON_NUM_THREADS", str(self._threads))
        return Tokenizer.from_str(self._rebuilt)

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Encode non-null texts, returning `token_ids`, `n_tokens`, `parity` and `round_trip` for each."""
        batch = (
            _DistinctWordBatch(texts, self._markers)
            if self._words_are_independent
            else _WholeTextBatch(texts)
        )
        actual = [_to_list_array([])]
        expected = [_to_list_array([])]
        for lines in (chunk.to_pylist() for chunk in iter_slices(batch.lines, 2**17)):
            encodings = self._tokenizer.encode_batch_fast(
                lines, add_special_tokens=False
            )
            actual.append(_to_list_array([encoding.ids for encoding in encodings]))
            expected.append(
                _to_list_array(self._library.encode(lines, num_threads=self._threads))
            )

        ids, parity = batch.per_text(pa.concat_arrays(actual)), np.ones(
            len(texts), bool
        )
        if not all(map(pa.Array.equals, actual, expected)):
            actual_ids, ids = ids, batch.per_text(pa.concat_arrays(expected))
            parity = np.array(
                [
                    actual_row.equals(expected_row)
                    for actual_row, expected_row in zip(actual_ids, ids)
                ]
            )
        decoded = pa.concat_arrays(
            [self.decode(chunk).field("text") for chunk in iter_slices(ids)]
        )
        n_tokens = ids.value_lengths().cast(pa.int64())
        return make_struct_array(
            token_ids=ids,
            n_tokens=n_tokens,
            parity=parity,
            round_trip=pc.equal(decoded, texts),
        )

    def decode(self, sequences: pa.ListArray) -> pa.StructArray:
        """Decode each list of ids to `text`, or to null if the list is null or has a null or out-of-range id."""
        vocab_size = len(self._begins_text)
        offsets = counts_to_offsets(sequences.value_lengths().fill_null(0))
        ids = sequences.flatten().fill_null(-1).to_numpy()
        valid_mask = sequences.is_valid().to_numpy(zero_copy_only=False)
        valid_mask[
            np.searchsorted(
                offsets, np.flatnonzero((ids < 0) | (ids >= vocab_size)), "right"
            )
            - 1
        ] = False
        surface_ids = ids.clip(0, vocab_size - 1)

        nonempty_positions = np.append(
            np.flatnonzero(self._begins_text[surface_ids]), len(ids)
        )
        leading_ends = np.minimum(
            nonempty_positions[np.searchsorted(nonempty_positions, offsets[:-1])] + 1,
            offsets[1:],
        )
        surface_ids[
            concat_ranges(offsets[:-1], leading_ends - offsets[:-1])
        ] += vocab_size
        piece_offsets, data = strings_to_buffers(self._surfaces.take(surface_ids))
        texts = pc.if_else(
            valid_mask, buffers_to_strings(piece_offsets[offsets], data), None
        )
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            # Some byte pieces form invalid UTF-8. Fall back to sentencepiece to match how it replaces them.
            rows = zip(sequences.to_pylist(), valid_mask)
            texts = pa.array(
                [
                    self._library.decode(row) if is_valid else None
                    for row, is_valid in rows
                ],
                pa.string(),
            )
        return make_struct_array(text=texts)


def encode_texts(
    docs: DataFrame, model_file: str | Path, threads: int = 2
) -> DataFrame:
    """Add or replace `token_ids` and `n_tokens` for each full `text`, without BOS or EOS tokens.

    `parity` is true if the rebuilt tokenizer matched the sentencepiece library; on a mismatch, sentencepiece's ids
    are returned. Both encode words already split by this module, so `parity` cannot detect splitting errors.
    `round_trip` is true if decoding reproduces the text, which is impossible if the text contains the U+2581 marker
    or is changed by normalisation. Null and empty texts have no tokens. All rows and other columns are preserved.
    Each task encodes with `threads` threads, so consider raising `spark.task.cpus` to match.
    """
    codec = PieceCodec(Path(model_file).read_bytes(), threads)
    schema = "token_ids array<int>, n_tokens long, parity boolean, round_trip boolean"
    return with_kernel_columns(docs, codec.encode, schema, slice_size=_BATCH_BYTES)


def decode_tokens(df: DataFrame, model_file: str | Path) -> DataFrame:
    """Add or replace `text` by decoding `token_ids`, matching the output of the sentencepiece library.

    An empty list decodes to an empty string. A null list, or one with a null or out-of-range id, decodes to null.
    """
    codec = PieceCodec(Path(model_file).read_bytes())
    return with_kernel_columns(
        df, codec.decode, "text string", col("token_ids").cast("array<long>")
    )
