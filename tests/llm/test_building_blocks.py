import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lapsecast.llm.arrays import HashSet, mix64
from lapsecast.llm.components import connected_components, find_component_roots
from lapsecast.llm.learning import SampleLimits, build_labelled_sample
from lapsecast.llm.spans import covered_length, merged, replace_spans
from lapsecast.llm.tasks import iter_slices
from lapsecast.llm.words import ALPHANUMERIC, Words
from tests.llm.support import documents, make_df
from tests.support import collect_by_key

TEXTS = st.lists(st.text("aAb1é語 .\n\0", max_size=40), max_size=6)


@given(TEXTS)
def test_words_spans_and_hashes_match_regex_tokenization(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:], ALPHANUMERIC)
    matches = [match for text in texts for match in re.finditer("[aAb1é語]+", text)]
    indices = np.arange(len(words))
    spans = words.spans(indices, indices + 1)
    assert list(zip(spans["start"], spans["end"])) == [
        match.span() for match in matches
    ]
    tokens = words.phrases(indices, 1).to_pylist()
    assert tokens == [match[0].replace("A", "a") for match in matches]
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )


def test_long_word_hash_depends_on_every_position():
    variants = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    assert len(set(Words(pa.array(variants), ALPHANUMERIC).hashes)) == len(variants)


@given(TEXTS)
def test_iter_slices_preserves_texts_and_order(texts):
    assert [
        text
        for batch in iter_slices(pa.array(texts, pa.string()), 16)
        for text in batch.to_pylist()
    ] == texts


def test_hash_set_finds_exactly_its_members():
    hashes = mix64(np.arange(10_000, dtype=np.uint64))
    hash_set = HashSet(np.sort(hashes[::7]))
    query_indices, set_indices = hash_set.find(hashes)
    assert (
        query_indices.tolist() == list(range(0, 10_000, 7))
        and (hash_set.hashes[set_indices] == hashes[::7]).all()
    )
    assert not len(HashSet(hashes[:0]).find(hashes)[0])


def test_span_merging_coverage_and_replacement(spark):
    rows = [
        (0, "0123456789", [(7, 10), (0, 2), (1, 4), (2, 3), (4, 5)]),
        (1, "é語x", [(1, 2)]),
        (2, None, []),
    ]
    df = make_df(
        spark, "id int, text string, spans array<struct<start int, end int>>", *rows
    )
    spans = col("spans")
    actual = (
        df.orderBy("id")
        .select(
            merged(spans), covered_length(spans), replace_spans(col("text"), spans, "_")
        )
        .collect()
    )
    assert actual == [
        ([(0, 5), (7, 10)], 8, "_56_"),
        ([(1, 2)], 1, "é_x"),
        ([], 0, None),
    ]


def test_connected_components_of_shuffled_chain_star_and_pair(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(99, leaf) for leaf in range(60, 99)],
        (100, 101),
        (101, 100),
        (102, 102),
    ]
    expected = {
        node: 0 if node < 60 else 60 if node < 100 else 100 for node in range(102)
    }
    roots = connected_components(
        make_df(spark, "node long, other long", *edges)
    ).collect()
    assert sorted(roots) == [
        (node, root) for node, root in expected.items() if node != root
    ]
    assert find_component_roots(103, *np.array(edges).T).tolist() == [
        *expected.values(),
        102,
    ]


def test_sample_respects_limits_and_preserves_minority_class_and_prior(spark):
    docs = documents(spark, *[f"text {i:05d}" for i in range(400)], "x" * 10_000)
    labels = make_df(
        spark,
        "doc_id long, flag int",
        *[(doc_id, int(doc_id % 40 == 0)) for doc_id in range(401)],
    )
    for limits, n_negatives in (
        (SampleLimits(60, 2_000), 30),
        (SampleLimits(1_000, 400), 20),
    ):
        sample = collect_by_key(
            build_labelled_sample(docs, labels, "flag", limits), "doc_id"
        )
        weights = [
            [row["weight"] for row in sample.values() if row["label"] == label]
            for label in (0, 1)
        ]
        assert [len(class_weights) for class_weights in weights] == [n_negatives, 10]
        assert np.isclose(sum(weights[0]) / sum(weights[1]), 390 / 11)
    assert (
        collect_by_key(
            build_labelled_sample(
                docs.repartition(5), labels.repartition(3), "flag", limits
            ),
            "doc_id",
        )
        == sample
    )


def test_sample_resolves_conflicts_and_skips_unlabelled_documents(spark):
    docs = documents(
        spark,
        "b",
        {"doc_id": 0, "text": "a"},
        None,
        "c",
        "d",
        {"doc_id": None, "text": "e"},
        "a",
    )
    label_rows = [(0, 0), (0, 1), (2, 0), (3, None), (4, 7), (None, 1), (6, 1), (9, 0)]
    sample = build_labelled_sample(
        docs,
        make_df(spark, "doc_id long, flag int", *label_rows),
        "flag",
        SampleLimits(10, 100),
    )
    assert sorted(sample.select("text", "label").collect()) == [("", 0), ("a", 1)]
