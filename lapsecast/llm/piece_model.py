"""Reading a SentencePiece model file, and rebuilding it for the tokenizers library."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"

# SentencePiece model types that have an equivalent in the tokenizers library.
UNIGRAM, BPE = 1, 2


class PieceType(IntEnum):
    """Piece types defined by the SentencePiece model format."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType

    @property
    def matches_text(self) -> bool:
        return self.kind in (PieceType.NORMAL, PieceType.USER_DEFINED)


def resolve_tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Resolve `name` in `directory` (default `$TOKENIZER_DIR`). The file is read on the driver and sent to tasks."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def _read_varint(data: bytes, position: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(data[position : position + 10]):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return value, position + index + 1
    raise ValueError("Not a SentencePiece model: a number is cut off")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message: varints as ints, everything else as bytes."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            size, position = (
                _read_varint(message, position)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type), position)
            )
            if size is None or position + size > len(message):
                raise ValueError("Not a SentencePiece model: a field is malformed")
            value = message[position : position + size]
            position = position + size
        yield field_number, value


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and the encoding and decoding settings of a SentencePiece model."""

    pieces: list[Piece]
    model_type: int
    marker_is_suffix: bool
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool
    marks_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialized model. Field numbers and defaults follow the public `sentencepiece_model.proto`."""
        fields = list(_fields(content))
        trainer_spec, normalizer_spec = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (2, 3)
        )
        pieces = [
            Piece(
                piece[1].decode(),
                *struct.unpack("<f", piece.get(2, bytes(4))),
                PieceType(piece.get(3, PieceType.NORMAL)),
            )
            for piece in (
                dict(_fields(value))
                for field_number, value in fields
                if field_number == 1
            )
        ]
        return cls(
            pieces,
            model_type=trainer_spec.get(3, UNIGRAM),
            marker_is_suffix=bool(trainer_spec.get(24)),
            byte_fallback=bool(trainer_spec.get(35)),
            unknown_surface=trainer_spec.get(44, " ⁇ ".encode()),
            character_map=normalizer_spec.get(2, b""),
            adds_prefix=bool(normalizer_spec.get(3, True)),
            squeezes_spaces=bool(normalizer_spec.get(4, True)),
            marks_spaces=bool(normalizer_spec.get(5, True)),
        )

    @property
    def rewrites_text(self) -> bool:
        return bool(self.character_map) or self.squeezes_spaces

    def inner_pairs(self) -> set[str]:
        """Return the character bigrams that occur within any piece. No token can span any other bigram."""
        piece_texts = (
            piece.text
            for piece in self.pieces
            if piece.matches_text or piece.kind == PieceType.UNUSED
        )
        return {
            first + second for text in piece_texts for first, second in pairwise(text)
        }

    def to_tokenizer(self) -> Tokenizer:
        """Build an equivalent tokenizer with the same ids. Strings such as `<s>` are intentionally plain text to it."""
        if (
            self.model_type not in (UNIGRAM, BPE)
            or self.marker_is_suffix
            or not self.marks_spaces
        ):
            raise ValueError(
                "Only unigram and BPE models whose pieces begin with the space marker can be rebuilt"
            )
        unk_id = [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)
        tokenizer = Tokenizer(
            self._unigram(unk_id) if self.model_type == UNIGRAM else self._bpe(unk_id)
        )

        normalizer_steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeezes_spaces:
            normalizer_steps += [
                normalizers.Replace(Regex(" +"), " "),
                normalizers.Replace(Regex(rf"\A |[ {SPACE_MARKER}]+\z"), ""),
            ]
        if self.adds_prefix:
            # Prepend the marker here because Metaspace skips its own prefix when the text starts with a space.
            normalizer_steps.append(normalizers.Prepend(SPACE_MARKER))
        tokenizer.normalizer = normalizers.Sequence(normalizer_steps)
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            SPACE_MARKER, prepend_scheme="never", split=False
        )
        decoder_steps = [
            decoders.Replace(SPACE_MARKER, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
        ]
        tokenizer.decoder = decoders.Sequence(
            [*decoder_steps, decoders.Strip(" ", left=int(self.adds_prefix))]
        )
        return tokenizer

    def _unigram(self, unk_id: int) -> models.Unigram:
        # Spaces never reach the model, so appending one to a piece prevents it from matching any input.
        vocab = [
            (
                (
                    piece.text
                    if piece.matches_text or piece.kind == PieceType.BYTE
                    else f"{piece.text} "
                ),
                piece.score,
            )
            for piece in self.pieces
        ]
        return models.Unigram(vocab, unk_id, self.byte_fallback)

    def _bpe(self, unk_id: int) -> models.BPE:
        """Build a BPE model. The file has no merge list: any two pieces that concatenate to a third merge at its score.

        SentencePiece breaks ties by position, so the leftmost piece keeps growing. Ranking merges with a longer left
        side first reproduces this.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.matches_text
        }
        merges = [
            (text[:split], text[split:])
            for text in scores
            for split in range(1, len(text))
        ]
        merges = [
            (left, right)
            for left, right in merges
            if left in scores and right in scores
        ]
        merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
        vocab = {piece.text: index for index, piece in enumerate(self.pieces)}
        unk_token = self.pieces[unk_id].text
        return models.BPE(
            vocab,
            merges,
            unk_token=unk_token,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )
