import hashlib
from collections import Counter
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lapsecast.llm import queries
from lapsecast.llm.alignment import BLOCK_CELLS, COUNT_COLUMNS, AlignmentIndex
from lapsecast.llm.bitmaps import BLOCK_DOCUMENTS, Bitmaps
from lapsecast.llm.piece_model import resolve_tokenizer_file
from lapsecast.llm.token_groups import ID_BITS, TokenizerPair
from tests.llm.support import documents, prose
from tests.support import assert_same_rows, records

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "  ",
        "a",
        "a ",
        " a",
        "a  b   ",
        "x\n y\n\n z",
        "it's 'd <s> <|endoftext|> <0x41>",
    ),
    *("a ▁ marker", "\0", "日本語 の テキスト 😀", "1234567890" * 5),
    *("b" + "a" * 3001, "=" * 999 + " " + "-" * 500),
]


@pytest.fixture(scope="module")
def tokenizers(piece_model):
    return TokenizerPair(resolve_tokenizer_file(queries.BYTE_LEVEL_MODEL), piece_model)


@pytest.fixture(scope="module")
def groups_of(piece_model):
    """Return a reference aligner that maps a whole text to pairs of token ID lists, using both libraries directly."""
    byte_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_file(queries.BYTE_LEVEL_MODEL))
    )
    byte_tokenizer.encode_special_tokens = True
    sp_tokenizer = SentencePieceProcessor(model_file=str(piece_model))

    def piece_to_bytes(token_id):
        piece = sp_tokenizer.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if sp_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text):
        b_ids = sp_tokenizer.encode(text or "")
        if not text or b"".join(map(piece_to_bytes, b_ids)) != f" {text}".encode():
            return []
        encoded = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
        a_ends = {
            end: count
            for count, end in enumerate(accumulate(map(len, encoded.tokens), initial=0))
        }
        b_ends = {
            end: count
            for count, end in enumerate(
                accumulate(map(len, map(piece_to_bytes, b_ids)), initial=0)
            )
        }
        a_ids = encoded.ids
        boundaries = sorted(a_ends.keys() & b_ends.keys())
        return [
            (a_ids[a_ends[i] : a_ends[j]], b_ids[b_ends[i] : b_ends[j]])
            for i, j in pairwise(boundaries)
        ]

    return align_text


def serialize_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def links_in(groups):
    return Counter(link for group in groups for link in product(*group))


def brute_force_scores(corpus):
    links = list(map(links_in, corpus))
    doc_freq = Counter(pair for doc_links in links for pair in doc_links)
    max_doc_freq = Counter()
    for (a_id, _), count in doc_freq.items():
        max_doc_freq[a_id] = max(max_doc_freq[a_id], count)
    return [
        (
            *[sum(len(group[side]) for group in groups) for side in (0, 1)],
            len(groups),
            doc_links.total(),
            sum(
                count
                for pair, count in doc_links.items()
                if doc_freq[pair] == max_doc_freq[pair[0]]
            ),
            sum(count * doc_freq[pair] for pair, count in doc_links.items()),
        )
        for groups, doc_links in zip(corpus, links)
    ]


postings = st.dictionaries(
    st.tuples(st.sampled_from([0, 5, 2**38]), st.integers(0, BLOCK_DOCUMENTS - 1)),
    st.integers(1, 2**40),
    min_size=1,
)


@given(postings)
def test_bitmap_counts_and_scores_match_postings(posting_counts):
    columns = np.array(
        [(*posting, count) for posting, count in posting_counts.items()]
    ).T
    bitmaps = Bitmaps.union(
        Bitmaps.of(*columns[:, columns[1] % 3 == part]) for part in range(3)
    )
    keys = sorted({key for key, _ in posting_counts})
    assert bitmaps.keys.tolist() == keys
    assert bitmaps.n_documents().tolist() == [sum(columns[0] == key) for key in keys]
    assert bitmaps.n_occurrences().tolist() == [
        sum(columns[2, columns[0] == key]) for key in keys
    ]
    weights = np.arange(len(keys)) * 7 + 1
    expected = [0] * BLOCK_DOCUMENTS
    for (key, slot), count in posting_counts.items():
        expected[slot] += count * weights[keys.index(key)]
    assert Bitmaps.load(bitmaps.stored()).scores(weights).tolist() == expected


WHITESPACE_CHARS = " \n\t\x1c\x85\xa0\u2028\u3000▁"
fragments = st.sampled_from(
    [*WHITESPACE_CHARS, *"'sé日1.", "  ", " the", "ing", "<s>"]
) | st.text(max_size=3)


@given(st.lists(st.lists(fragments, max_size=25).map("".join), max_size=12))
def test_per_word_alignment_matches_whole_text_alignment(tokenizers, groups_of, texts):
    aligned = tokenizers.align(pa.array(texts, pa.string()))
    assert aligned.groups.to_pylist() == [
        serialize_groups(groups_of(text)) for text in texts
    ]
    for text, link_indices in zip(texts, aligned.links.to_pylist()):
        links = Counter()
        for link_index in link_indices:
            links[divmod(aligned.pairs[link_index], 1 << ID_BITS)] += aligned.weights[
                link_index
            ]
        assert links == links_in(groups_of(text))


@pytest.fixture
def fresh_tokenizers(piece_model):
    return TokenizerPair(resolve_tokenizer_file(queries.BYTE_LEVEL_MODEL), piece_model)


@pytest.mark.parametrize("block_cells", [BLOCK_CELLS, 50])
def test_scores_match_brute_force_on_edge_cases(
    spark, request, fresh_tokenizers, groups_of, block_cells
):
    if block_cells < BLOCK_CELLS:
        request.getfixturevalue("as_if_huge")
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(20)),
        prose("long", 30_000),
        prose(1),
        prose(1),
    ]
    ids = [*range(len(texts) - 3), None, 3, 3]
    docs = documents(
        spark, *[{"doc_id": doc_id, "text": text} for doc_id, text in zip(ids, texts)]
    ).repartition(2)
    conflicting_df = docs.withColumns(
        dict.fromkeys(["block", "slot", "groups", "n_a", "_salt"], lit("mine"))
    )
    index = AlignmentIndex(conflicting_df, fresh_tokenizers, block_cells=block_cells)
    corpus = list(map(groups_of, texts))
    expected = [
        (i, *row, serialize_groups(groups))
        for i, row, groups in zip(ids, brute_force_scores(corpus), corpus)
    ]
    assert_same_rows(
        index.scores()
        .select("doc_id", *COUNT_COLUMNS, "n_best", "count_sum", "groups")
        .collect(),
        expected,
    )

    totals = sum(map(links_in, corpus), Counter())
    assert {
        (row["a_id"], row["b_id"]): row["n_links"] for row in records(index.pairs)
    } == totals
    pair = links_in(corpus[-1]).most_common(1)[0][0]
    expected_docs = [
        (doc_id, links_in(groups)[pair])
        for doc_id, groups in zip(ids, corpus)
        if pair in links_in(groups)
    ]
    assert_same_rows(index.documents_with(*pair).collect(), expected_docs)


def test_scores_corpus_larger_than_one_block(spark, fresh_tokenizers):
    ids = spark.range(BLOCK_DOCUMENTS + 900, numPartitions=1)
    docs = ids.selectExpr("id AS doc_id", "repeat('a ', id % 3) AS text")
    scores = (
        AlignmentIndex(docs, fresh_tokenizers)
        .scores()
        .groupBy("n_links", "count_sum")
        .count()
    )
    assert sorted(map(tuple, scores.collect())) == [
        (0, 0, 3031),
        (2, 2 * 6061, 3031),
        (3, 3 * 6061, 3030),
    ]


@pytest.mark.parametrize(
    "texts", [[], [None, "", "▁"]], ids=["no_documents", "no_tokens"]
)
def test_corpus_without_links_scores_zero(spark, fresh_tokenizers, texts):
    scores = AlignmentIndex(documents(spark, *texts), fresh_tokenizers).scores()
    assert scores.drop("doc_id").collect() == [(0, 0, 0, 0, "", 0, 0)] * len(texts)


def test_rejects_non_byte_level_tokenizer(piece_model):
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair(resolve_tokenizer_file("word_bpe_49k.json"), piece_model)


def test_token_alignments_query_matches_brute_force(spark, small_dir, groups_of):
    docs = queries.read_table(spark, small_dir, "documents").collect()
    corpus = [groups_of(row["text"]) for row in docs]
    digests = [
        hashlib.sha256(serialize_groups(groups).encode()).hexdigest() if groups else ""
        for groups in corpus
    ]
    expected = [
        (row["doc_id"], *scores, digest)
        for row, scores, digest in zip(docs, brute_force_scores(corpus), digests)
    ]
    assert_same_rows(queries.token_alignments(spark, small_dir).collect(), expected)
