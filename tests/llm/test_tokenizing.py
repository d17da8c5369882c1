import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from tokenizers import Tokenizer

from lapsecast.llm import queries
from lapsecast.llm.piece_codec import PieceCodec, decode_tokens, encode_texts
from lapsecast.llm.piece_model import PieceModel, resolve_tokenizer_file
from lapsecast.llm.token_counts import (
    PieceEncoder,
    TokenCounter,
    count_tokens,
    load_encoder,
)
from tests.llm.support import documents, make_df, prose, build_unigram_model
from tests.support import collect_by_key

TEXT_FRAGMENTS = [
    "a",
    "b",
    "c",
    "abc",
    "the",
    " ",
    " ",
    "  ",
    " " * 15,
    "\n",
    "\t",
    "\r",
    "▁",
    "é",
    "ﬁ",
    "Ё",
    "語",
]
TEXT_FRAGMENTS += [
    "🦜",
    "\0",
    "<s>",
    "</s>",
    "<unk>",
    "<|endoftext|>",
    "'s",
    "'",
    "12",
    ".",
    "==",
    "aaaaaaaa",
]
TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join)

NFKC = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
UNIGRAM_MODELS = {
    "unigram": build_unigram_model(),
    "no_byte_fallback": build_unigram_model(byte_fallback=False),
    "no_prefix": build_unigram_model(adds_prefix=False),
    "normalising": build_unigram_model(squeezes_spaces=True, normalizer=NFKC),
}


@pytest.fixture(scope="module", params=["bpe", *UNIGRAM_MODELS])
def content(request, piece_model):
    return UNIGRAM_MODELS.get(request.param) or piece_model.read_bytes()


@pytest.fixture(scope="module")
def library(content):
    return SentencePieceProcessor(model_proto=content)


@pytest.fixture(scope="module")
def codec(content):
    return PieceCodec(content)


@pytest.fixture(scope="module")
def piece_encoder(content):
    return PieceEncoder(content)


def test_parsed_model_matches_sentencepiece(content, library):
    expected = [
        (library.id_to_piece(piece_id), library.get_score(piece_id))
        for piece_id in range(len(library))
    ]
    assert [piece[:2] for piece in PieceModel.parse(content).pieces] == expected
    with pytest.raises(ValueError, match="Not a SentencePiece model"):
        PieceModel.parse(content[:-1])


@given(texts=st.lists(TEXT, min_size=1, max_size=5))
@example(
    texts=[
        f"a{' ' * length}{suffix}" for length in range(40) for suffix in ("", "b", "\n")
    ]
)
@example(texts=[""])
def test_encode_matches_sentencepiece(codec, library, texts):
    for text, row in zip(texts, codec.encode(pa.array(texts)).to_pylist(), strict=True):
        ids = library.encode(text)
        round_trips = library.decode(ids) == text
        assert row == {
            "token_ids": ids,
            "n_tokens": len(ids),
            "parity": True,
            "round_trip": round_trips,
        }


@given(data=st.data())
def test_decode_matches_sentencepiece_for_arbitrary_ids(codec, library, data):
    edge_ids = st.sampled_from(
        [0, 1, 2, library.piece_to_id("▁"), library.piece_to_id("▁a")]
    )
    rows = data.draw(
        st.lists(
            st.lists(edge_ids | st.integers(0, len(library) - 1), max_size=6),
            min_size=1,
            max_size=3,
        )
    )
    decoded = codec.decode(pa.array(rows, pa.list_(pa.int64()))).field("text")
    assert decoded.to_pylist() == [library.decode(row) if row else "" for row in rows]


def test_parity_mismatch_is_flagged_and_uses_sentencepiece_ids():
    texts = ["ab <0x41>", "ab"]
    model_proto = UNIGRAM_MODELS["unigram"]
    encoded = PieceCodec(model_proto).encode(pa.array(texts))
    assert encoded.field("parity").to_pylist() == [False, True]
    assert encoded.field("token_ids").to_pylist() == SentencePieceProcessor(
        model_proto=model_proto
    ).encode(texts)


def test_converted_tokenizer_round_trips_text(piece_model):
    tokenizer = PieceModel.parse(piece_model.read_bytes()).to_tokenizer()
    text = " two  spaces,\n🦜 <s>"
    assert tokenizer.decode(tokenizer.encode(text).ids) == text


def test_texts_round_trip_and_invalid_ids_decode_to_null(spark, piece_model):
    texts = [prose(1, 200_000), " 🦜\0 ", "", None]
    decoded_df = decode_tokens(
        encode_texts(documents(spark, *texts), piece_model).drop("text"), piece_model
    )
    assert [
        row["text"] for row in decoded_df.orderBy("doc_id").select("text").collect()
    ] == [*texts[:3], ""]
    invalid_df = make_df(
        spark, "token_ids array<long>", (None,), ([5, None],), ([-1],), ([2**40],)
    )
    assert (
        decode_tokens(invalid_df, piece_model).select("text").collect() == [(None,)] * 4
    )


def spliced_ids(encoder, text, chunk_chars=12, overlap_chars=3):
    return [
        token
        for ids in TokenCounter(encoder, chunk_chars, overlap_chars).spliced(text)
        for token in ids
    ]


@given(text=TEXT)
@example(text="b" + "a" * 300 + " " * 100 + "=" * 100 + "c")
def test_chunked_encoding_matches_full_text_for_sentencepiece(
    piece_encoder, library, text
):
    assert spliced_ids(piece_encoder, text) == library.encode(text)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def word_tokenizer(request):
    path = resolve_tokenizer_file(request.param)
    return load_encoder(path), Tokenizer.from_file(str(path))


@given(text=st.lists(TEXT, min_size=4).map("".join))
def test_chunked_encoding_matches_full_text_for_hugging_face_tokenizers(
    word_tokenizer, text
):
    encoder, tokenizer = word_tokenizer
    assert (
        spliced_ids(encoder, text, 30, 8)
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_chunks_stay_small_for_prose_and_grow_for_runs_without_a_boundary(piece_model):
    counter = TokenCounter(load_encoder(piece_model), 100, 16)
    assert max(map(len, counter.spliced(prose(2, 2_000)))) < 100
    assert max(map(len, counter.spliced(f"{prose(3)} {'a' * 4_000} {prose(4)}"))) > 400


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_token_counts_are_independent_of_chunk_size(spark, name):
    df = documents(spark, prose(5, 20_000), "é", "", None)
    unchunked, chunked = (
        collect_by_key(count_tokens(df, resolve_tokenizer_file(name), size), "doc_id")
        for size in (10**6, 500)
    )
    assert unchunked == chunked and [
        unchunked[doc_id]["n_bytes"] for doc_id in (1, 2, 3)
    ] == [2, 0, 0]
    assert unchunked[2]["n_tokens"] == unchunked[3]["n_tokens"] == 0


def test_reports_match_sentencepiece_on_sample_documents(
    spark, medium_dir, piece_model
):
    processor = SentencePieceProcessor(model_file=str(piece_model))
    encoded = collect_by_key(queries.encoded_documents(spark, medium_dir), "doc_id")
    counts = collect_by_key(queries.token_counts(spark, medium_dir), "doc_id")
    for doc in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist():
        ids = processor.encode(doc["text"])
        assert list(encoded[doc["doc_id"]].values())[1:] == [ids, len(ids), True, True]
        assert list(counts[doc["doc_id"]].values())[1:] == [
            len(doc["text"].encode()),
            len(ids),
            len(ids) > 4096,
        ]
