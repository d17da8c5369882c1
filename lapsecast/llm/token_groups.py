"""Encode texts with two tokenizers and align the token sequences into groups that cover the same byte spans."""

import json
import os
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lapsecast.llm.arrays import (
    strings_to_buffers,
    make_list_array,
    counts_to_offsets,
    is_run_start,
    offsets_to_segment_ids,
    concat_ranges,
    buffers_to_strings,
)
from lapsecast.llm.piece_model import SPACE_MARKER, PieceType, PieceModel
from lapsecast.llm.tasks import iter_slices

# A pair of ids is packed into one integer, with the second id in this many low bits.
ID_BITS = 19

_WORDS_PER_LINE = 32

# Final UTF-8 bytes of whitespace and the space marker. After any other byte, a space starts a token in both models.
_WHITESPACE_CHARS = [SPACE_MARKER, *filter(str.isspace, map(chr, range(0x3001)))]
_IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256), [char.encode()[-1] for char in _WHITESPACE_CHARS]
)


class Tokens(NamedTuple):
    """The token `ids` of consecutive words, and the end byte offset of each token (`ends`)."""

    ids: np.ndarray
    ends: np.ndarray


class Alignment(NamedTuple):
    """Per-text alignment: `counts` (n_a, n_b, n_groups and n_links), serialised token `groups`, and `links`.

    Each link is an index into `pairs` (sorted, packed id pairs) and `weights` (the number of links it represents).
    """

    counts: dict[str, np.ndarray]
    groups: pa.Array
    links: pa.ListArray
    pairs: np.ndarray
    weights: np.ndarray


def _byte_alphabet() -> dict[int, int]:
    """Map the placeholder code points of a byte-level vocabulary (256 and up) back to their bytes.

    Visible Latin-1 bytes represent themselves and need no mapping.
    """
    escaped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return {256 + index: byte for index, byte in enumerate(escaped_bytes)}


def _to_list_array(sequences: list[list[int]]) -> pa.ListArray:
    return make_list_array(
        counts_to_offsets([len(ids) for ids in sequences]),
        np.fromiter(chain.from_iterable(sequences), np.int32),
    )


def _count_distinct_per_group(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each group's distinct ids, their occurrence counts, and the group offsets after deduplication."""
    keys = np.sort(offsets_to_segment_ids(offsets) << ID_BITS | ids)
    run_starts = np.flatnonzero(is_run_start(keys))
    return (
        keys[run_starts] & ((1 << ID_BITS) - 1),
        np.diff(run_starts, append=len(keys)),
        np.searchsorted(run_starts, offsets),
    )


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(counts_to_offsets(values)[offsets])


class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a SentencePiece model (B). It can be pickled until it is first used.

    Both must start a new token at a space that follows a word, as the usual ones do. So each distinct word of a
    batch is encoded and aligned once, and a text's alignment is that of its words.
    """

    def __init__(self, byte_level_file: str | Path, piece_file: str | Path):
        self._description = Path(byte_level_file).read_text("utf-8")
        self._content = Path(piece_file).read_bytes()
        bpe_config = json.loads(self._description)
        piece_model = PieceModel.parse(self._content)
        pre_tokenizer = bpe_config["pre_tokenizer"] or {}
        if (
            bpe_config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
        ):
            raise ValueError(
                f"{byte_level_file} is not a byte-level tokenizer that splits plain text into words"
            )
        merges_across_words = any(
            left != SPACE_MARKER == right for left, right in piece_model.inner_pairs()
        )
        if (
            piece_model.rewrites_text
            or merges_across_words
            or not piece_model.adds_prefix
        ):
            raise ValueError(
                f"{piece_file} must add a leading space, keep texts as they are, and never join words"
            )

        vocab = Tokenizer.from_str(self._description).get_vocab()
        alphabet = _byte_alphabet()
        bytes_by_id = {
            token_id: token.translate(alphabet).encode("latin-1", "replace")
            for token, token_id in vocab.items()
        }
        piece_bytes = [
            (
                bytes.fromhex(piece.text[3:-1])
                if piece.kind == PieceType.BYTE
                else piece.text.replace(SPACE_MARKER, " ").encode()
            )
            for piece in piece_model.pieces
        ]
        bpe_bytes = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]
        if max(len(bpe_bytes), len(piece_bytes)) > 1 << ID_BITS:
            raise ValueError(f"A vocabulary may have at most {1 << ID_BITS} entries")
        self._spellings = pa.array(bpe_bytes, pa.binary()), pa.array(
            piece_bytes, pa.binary()
        )

    @cached_property
    def _encoders(self) -> tuple[Tokenizer, SentencePieceProcessor]:
        os.environ.setdefault("RAYON_NUM_THREADS", "1")
        tokenizer = Tokenizer.from_str(self._description)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer, SentencePieceProcessor(model_proto=self._content)

    def _encode_lines(self, lines: pa.Array) -> tuple[list[pa.ListArray], np.ndarray]:
        """Return both tokenizers' ids for space-prefixed lines, and a mask of the lines that round-trip in both."""
        tokenizer, processor = self._encoders
        a_chunks = [_to_list_array([])]
        b_chunks = [_to_list_array([])]
        for chunk in (chunk.to_pylist() for chunk in iter_slices(lines, 2**16)):
            a_chunks.append(
                _to_list_array(
                    [
                        encoding.ids
                        for encoding in tokenizer.encode_batch_fast(
                            chunk, add_special_tokens=False
                        )
                    ]
                )
            )
            b_chunks.append(
                _to_list_array(
                    processor.encode([line[1:] for line in chunk], num_threads=1)
                )
            )
        encodings = [pa.concat_arrays(a_chunks), pa.concat_arrays(b_chunks)]
        is_lossless = np.ones(len(lines), bool)
        for ids, token_bytes in zip(encodings, self._spellings):
            offsets, data = strings_to_buffers(token_bytes.take(ids.values))
            is_lossless &= pc.equal(
                buffers_to_strings(offsets[ids.offsets], data), lines
            ).to_numpy(zero_copy_only=False)
        return encodings, is_lossless

    def _encode_words(self, words: pa.Array) -> tuple[list[Tokens], np.ndarray]:
        """Return the tokens of the words that round-trip in both tokenizers, and a mask of those words."""
        offsets, data = strings_to_buffers(words)
        is_line_end = _IS_WHITESPACE_END_BYTE[data[offsets[1:] - 1]]
        is_line_end[::-_WORDS_PER_LINE] = True
        while True:
            line_offsets = np.append(0, np.flatnonzero(is_line_end) + 1)
            encodings, is_lossless = self._encode_lines(
                buffers_to_strings(offsets[line_offsets], data)
            )
            in_lossy_line = ~np.repeat(is_lossless, np.diff(line_offsets))
            if is_line_end[in_lossy_line].all():
                break
            is_line_end[in_lossy_line] = True
        valid_ids = [ids.filter(is_lossless).flatten().to_numpy() for ids in encodings]
        token_lengths = [
            pc.binary_length(token_bytes).to_numpy() for token_bytes in self._spellings
        ]
        return [
            Tokens(ids, np.cumsum(lengths[ids], dtype=np.int64))
            for ids, lengths in zip(valid_ids, token_lengths)
        ], ~in_lossy_line

    def _align_words(self, words: pa.Array) -> tuple[Alignment, np.ndarray]:
        (a, b), is_lossless = self._encode_words(words)
        word_byte_offsets = counts_to_offsets(
            pc.binary_length(words).to_numpy() * is_lossless
        )
        shared_boundaries = np.append(0, a.ends[np.isin(a.ends, b.ends, kind="table")])
        a_offsets, b_offsets = (
            np.searchsorted(tokens.ends, shared_boundaries, "right")
            for tokens in (a, b)
        )
        word_group_offsets = np.searchsorted(shared_boundaries, word_byte_offsets)

        id_strings = [
            pc.binary_join(
                make_list_array(offsets, pa.array(tokens.ids).cast(pa.string())), ","
            )
            for tokens, offsets in ((a, a_offsets), (b, b_offsets))
        ]
        groups = pc.binary_join(
            make_list_array(
                word_group_offsets, pc.binary_join_element_wise(*id_strings, "|")
            ),
            ";",
        )

        # A long run of one letter may have no shared token boundary, so deduplicate ids and weight each pair.
        a_ids, a_counts, a_distinct_offsets = _count_distinct_per_group(
            a.ids, a_offsets
        )
        b_ids, b_counts, b_distinct_offsets = _count_distinct_per_group(
            b.ids, b_offsets
        )
        group_ids = offsets_to_segment_ids(a_distinct_offsets)
        fanout = np.diff(b_distinct_offsets)[group_ids]
        left = np.repeat(np.arange(len(a_ids)), fanout)
        right = concat_ranges(b_distinct_offsets[group_ids], fanout)
        pairs = a_ids[left] << ID_BITS | b_ids[right]
        weights = a_counts[left] * b_counts[right]
        word_link_offsets = counts_to_offsets(fanout)[
            a_distinct_offsets[word_group_offsets]
        ]

        order = np.lexsort([weights, pairs])
        is_first = is_run_start(pairs[order], weights[order])
        link_ids = np.empty(len(order), np.int32)
        link_ids[order] = np.cumsum(is_first) - 1
        counts = {
            "n_a": np.diff(a_offsets[word_group_offsets]),
            "n_b": np.diff(b_offsets[word_group_offsets]),
            "n_groups": np.diff(word_group_offsets),
            "n_links": _segment_sums(weights, word_link_offsets),
        }
        return (
            Alignment(
                counts,
                groups,
                make_list_array(word_link_offsets, link_ids),
                pairs[order[is_first]],
                weights[order[is_first]],
            ),
            is_lossless,
        )

    def align(self, texts: pa.Array) -> Alignment:
        """Align non-null texts, each prefixed with a space. Texts that are empty or do not round-trip get no tokens."""
        prefixed = pc.if_else(
            pc.equal(texts, ""),
            "",
            pc.binary_join_element_wise(" ", texts.cast(pa.string()), ""),
        )
        offsets, data = strings_to_buffers(prefixed)
        is_nonempty = np.diff(offsets) > 0
        is_word_start = data == ord(" ")
        is_word_start[1:] &= ~_IS_WHITESPACE_END_BYTE[data[:-1]]
        # Keep a trailing space attached to its word, because B returns no tokens for an empty string.
        (
            is_word_start[offsets[1:][is_nonempty] - 1],
            is_word_start[offsets[:-1][is_nonempty]],
        ) = (False, True)
        word_starts = np.append(np.flatnonzero(is_word_start), len(data))
        words = buffers_to_strings(word_starts, data).dictionary_encode()
        word_alignment, is_lossless = self._align_words(words.dictionary)

        indices, text_offsets = words.indices.to_numpy(), np.searchsorted(
            word_starts, offsets
        )
        is_valid_text = _segment_sums(~is_lossless[indices], text_offsets) == 0
        indices, text_offsets = indices[
            np.repeat(is_valid_text, np.diff(text_offsets))
        ], counts_to_offsets(np.diff(text_offsets) * is_valid_text)
        links = word_alignment.links.take(indices)
        return word_alignment._replace(
            counts={
                name: _segment_sums(count[indices], text_offsets)
                for name, count in word_alignment.counts.items()
            },
            groups=pc.binary_join(
                make_list_array(text_offsets, word_alignment.groups.take(indices)), ";"
            ),
            links=make_list_array(links.offsets.to_numpy()[text_offsets], links.values),
        )
