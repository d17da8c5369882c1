"""Test helpers for building small corpora and tokenizer models."""

import random
import struct

from pyspark.sql.types import StructType

from lapsecast.llm.piece_model import PieceType
from lapsecast.operators.small import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, *rows):
    """Create a documents DataFrame from strings or dicts. By default, ids start at 0 and all rows share one source."""
    records = [row if isinstance(row, dict) else {"text": row} for row in rows]
    defaults = [
        {"doc_id": i, "source": "s", "n_chars": len(row["text"] or "")}
        for i, row in enumerate(records)
    ]
    return create_local_df(spark, map(dict.__or__, defaults, records), DOCUMENT_SCHEMA)


def make_df(spark, schema, *rows):
    """Create a DataFrame from tuples."""
    column_names = StructType.fromDDL(schema).names
    return create_local_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def prose(seed, words=80):
    """Generate synthetic sentences; texts from different seeds share no word 5-grams."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri bo é de".split()
    random_words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    ]
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(random_words))


def _encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )


def _encode_message(*fields):
    def encode_field(field_number, value):
        if isinstance(value, float):
            return _encode_varint(8 * field_number + 5) + struct.pack("<f", value)
        if isinstance(value, bytes):
            return (
                _encode_varint(8 * field_number + 2)
                + _encode_varint(len(value))
                + value
            )
        return _encode_varint(8 * field_number) + _encode_varint(value)

    return b"".join(encode_field(*field) for field in fields)


def build_unigram_model(
    byte_fallback=True, squeezes_spaces=False, adds_prefix=True, normalizer=b""
):
    """Return a small serialised SentencePiece unigram model with hard-coded pieces and scores."""
    scores = {
        "▁": -3.0,
        "a": -4.25,
        "b": -4.5,
        "c": -5.0,
        "é": -6.0,
        "ab": -5.125,
        "▁a": -4.0625,
        "bc": -4.03125,
    }
    pieces = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        ("<s>", 0.0, PieceType.CONTROL),
        ("</s>", 0.0, PieceType.CONTROL),
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [
        (text, score, PieceType.NORMAL)
        for text, score in (scores | {"▁abc": -8.5}).items()
    ]
    return _encode_message(
        *[
            (1, _encode_message((1, text.encode()), (2, score), (3, piece_type)))
            for text, score, piece_type in pieces
        ],
        (2, _encode_message((35, byte_fallback))),
        (
            3,
            normalizer
            + _encode_message((3, adds_prefix), (4, squeezes_spaces), (5, True)),
        ),
    )
