import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from lapsecast.llm import queries
from lapsecast.llm.quality import (
    GatedAttention,
    _byte_class,
    drop_low_quality,
    fit_quality,
    score_quality,
)
from lapsecast.llm.toxicity import (
    Evidence,
    NoisyOr,
    _extract_cues,
    _select_cues,
    fit_toxicity,
    redact_toxic_sentences,
    score_toxicity,
)
from lapsecast.llm.words import ALPHANUMERIC, NON_WHITESPACE, Words
from tests.llm.support import documents, make_df, prose
from tests.support import collect_by_key

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
MENU_TEXT = " | ".join(prose("menu", 70).split())

# Synthetic toxic terms. "pux" is only toxic when it follows "fy".
INSULTS = ["grumwix", "grumwaz", "grumwoq", "fy pux"]


def assert_gradients_match_finite_differences(parameters, build_model, labels, weights):
    def compute_loss():
        scores = build_model(parameters).scores
        return -(weights * np.log(np.where(labels, scores, 1 - scores))).sum()

    for name, gradient in build_model(parameters).gradients(labels, weights).items():
        direction = np.random.default_rng(0).normal(size=gradient.shape)
        base_loss = compute_loss()
        parameters[name] += 1e-7 * direction
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-3
        ), name


def test_gated_attention_gradients():
    rng = np.random.default_rng(1)
    initial_params = GatedAttention.initial_parameters(5, rng)
    parameters = {
        name: rng.normal(0, 0.4, value.shape) for name, value in initial_params.items()
    }
    features = rng.normal(size=(9, 5))
    offsets = np.array([0, 1, 4, 9])
    assert np.add.reduceat(
        GatedAttention(parameters, features, offsets).attention, offsets[:-1]
    ) == pytest.approx(1)
    targets = np.array([1, 0, 1])
    weights = np.array([1.0, 2.0, 0.5])
    assert_gradients_match_finite_differences(
        parameters,
        lambda params: GatedAttention(params, features, offsets),
        targets,
        weights,
    )


def test_noisy_or_scores_and_gradients():
    parameters = {
        "cues": np.array([1.0, 3.0]),
        "bias": np.array([-2.0]),
        "leak": np.array([-3.0]),
    }
    evidence = Evidence(
        np.array([0, 0, 2]), np.array([0, 0, 1, 2]), np.array([0, 1, 0, 1])
    )
    model = NoisyOr(parameters, evidence, 3)
    assert 1 - model.scores[0] == pytest.approx(
        (1 - model.scores[1]) * np.prod(1 - model.sentence_scores[:2])
    )
    targets = np.array([1, 1, 0])
    weights = np.array([1.0, 2.0, 0.5])
    assert_gradients_match_finite_differences(
        parameters, lambda params: NoisyOr(params, evidence, 3), targets, weights
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    texts = [
        f"{prose(seed, 150)} {MENU_TEXT * (seed % 3 == 0)} {prose(-seed, 20 * (seed % 10))}"
        for seed in range(240)
    ]
    labels = make_df(
        spark, LABEL_SCHEMA, *[(seed, int(seed % 3 > 0)) for seed in range(240)]
    )
    return fit_quality(documents(spark, *texts), labels)


def test_attention_locates_low_quality_passage_at_end_of_long_text(
    spark, quality_model
):
    clean_text = prose("long", 3_000)
    docs = documents(spark, clean_text, f"{clean_text} {MENU_TEXT}", None, "", " \n")
    rows = collect_by_key(score_quality(docs, quality_model), "doc_id")
    assert rows[0]["score"] > 0.5 > rows[1]["score"] and rows[1]["focus"]["end"] > len(
        clean_text
    )
    assert [(rows[doc_id]["score"], rows[doc_id]["focus"]) for doc_id in (2, 3, 4)] == [
        (0, None)
    ] * 3
    assert (
        drop_low_quality(docs, quality_model).collect()
        == docs.where("doc_id = 0").collect()
    )


def test_long_words_are_split_losslessly_at_character_boundaries():
    texts = ["", "a" * 8, "b" * 9 + " c", "d" + "é語😀" * 7]
    words = Words(pa.array(texts), NON_WHITESPACE, longest=8)
    chunks = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert (
        chunks[:4] == ["a" * 8, "b" * 8, "b", "c"] and "".join(chunks[4:]) == texts[3]
    )
    assert words.counts.tolist() == [0, 1, 3, 8] and words.lengths.max() <= 8 + 3


def test_passage_length_is_bounded_for_text_without_spaces(quality_model):
    text = "".join(random.Random(0).choices("天地玄黄宇宙洪荒", k=63_000))
    focus = quality_model(pa.array([text]))[0].as_py()["focus"]
    assert 0 < len(text[focus["start"] : focus["end"]].encode()) <= 4096 + 3


def reference_passages(text, vocabulary):
    """Yield the byte span and feature vector of each passage."""
    matches = list(re.finditer(rb"\S{1,64}", text))
    words = [match[0].lower() for match in matches]
    n_passages = math.ceil(len(matches) / 64)
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words))]
    for first, last in pairwise(
        i * len(words) // n_passages for i in range(n_passages + 1)
    ):
        start, end, positions = (
            matches[first].start(),
            matches[last - 1].end(),
            range(first, last),
        )
        class_counts = Counter(map(_byte_class, text[start:end]))
        feature_counts = [
            1,
            sum(i > 0 and words[i] == words[i - 1] for i in positions),
            sum(len(words[i]) == 1 for i in positions),
            sum(len(words[i]) > 20 for i in positions),
            *[
                sum(ngrams[i] in ngrams[offset:i] for i in positions)
                for ngrams in (words, trigrams)
                for offset in (first, 0)
            ],
        ]
        term_counts = Counter(
            Words(pa.array(words[first:last]), NON_WHITESPACE).hashes.tolist()
        )
        yield (start, end), [
            *[
                math.sqrt(class_counts[name] / (end - start))
                for name in sorted(set(map(_byte_class, range(256))))
            ],
            *[count / len(positions) for count in feature_counts],
            *[term_counts[term] / 64 for term in vocabulary.hashes.tolist()],
        ]


def test_quality_scores_and_focus_match_reference_implementation(quality_model):
    weights = quality_model.parameters
    for text in [
        b"A a a",
        f"{prose(3, 200)}\n{MENU_TEXT} {'x' * 30} {'y-z' * 2000}".encode(),
        prose(4, 129).encode(),
    ]:
        passages = []
        for span, features in reference_passages(text, quality_model.terms):
            encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
            gated = np.tanh(encoded @ weights["content"]) / (
                1 + np.exp(-encoded @ weights["gate"])
            )
            passages.append(
                (
                    math.exp(gated @ weights["salience"]),
                    span,
                    encoded @ weights["output"],
                )
            )
        pooled = sum(attention * logit for attention, _, logit in passages) / sum(
            attention for attention, _, _ in passages
        )
        actual = quality_model(pa.array([text.decode()]))[0].as_py()
        assert actual["score"] == pytest.approx(
            1 / (1 + math.exp(-pooled - weights["output_bias"][0])), abs=1e-5
        )
        assert list(actual["focus"].values()) == [
            len(text[:offset].decode()) for offset in max(passages)[1]
        ]


def insulting(seed):
    words = prose(seed, 120).split()
    words.insert(
        random.Random(seed).randrange(120),
        INSULTS[seed // 4 % 4] if seed % 4 == 0 else "pux fy",
    )
    return " ".join(words)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    labels = make_df(
        spark, LABEL_SCHEMA, *[(seed, None, int(seed % 4 == 0)) for seed in range(400)]
    )
    return fit_toxicity(documents(spark, *map(insulting, range(400))), labels)


def test_locates_toxic_sentences_from_document_level_labels(spark, toxicity_model):
    clean_text = prose("long", 50_000)
    docs = documents(
        spark,
        clean_text,
        f"{clean_text}\nLo é Grumwuv ta! Ka mi.",
        "Ne fy pux. Pux fy ne.",
        None,
        "",
    )
    rows = collect_by_key(score_toxicity(docs, toxicity_model), "doc_id")
    flagged = [
        [row["text"][span["start"] : span["end"]] for span in row["offending"]]
        for _, row in sorted(rows.items())
    ]
    assert flagged == [[], ["Lo é Grumwuv ta"], ["Ne fy pux"], [], []]
    assert [row["score"] >= 0.5 for _, row in sorted(rows.items())] == [
        False,
        True,
        True,
        False,
        False,
    ]
    assert 0 < rows[3]["score"] == rows[4]["score"] < rows[0]["score"]
    redacted = collect_by_key(
        redact_toxic_sentences(docs, toxicity_model, "#"), "doc_id"
    )
    assert (redacted[2]["text"], redacted[2]["n_chars"], redacted[3]["text"]) == (
        "#. Pux fy ne.",
        13,
        None,
    )


def test_toxicity_scores_and_spans_match_reference_implementation(toxicity_model):
    parameters = toxicity_model.parameters
    cue_weights = dict(zip(toxicity_model.terms.hashes.tolist(), parameters["cues"]))

    def sum_cue_weights(word, next_word):
        cues = _extract_cues(Words(pa.array([f"{word} {next_word}"]), ALPHANUMERIC))
        return sum(
            cue_weights.get(cue, 0)
            for positions, hashes in cues
            for cue in hashes[positions == 0].tolist()
        )

    for text in ["", "?!", "Ne fy. pux\nGrumwix é!", *map(insulting, range(9))]:
        words = list(re.finditer(r"[0-9A-Za-z\x80-\U0010ffff]+", text))
        sentences = {}
        for word, next_word in zip(words, [*[match[0] for match in words[1:]], ""]):
            sentence_id = len(re.findall(r"[.!?\n]", text[: word.start()]))
            start, _, log_odds = sentences.get(
                sentence_id, (word.start(), 0, parameters["bias"][0])
            )
            sentences[sentence_id] = (
                start,
                word.end(),
                log_odds + sum_cue_weights(word[0], next_word),
            )
        clean_prob = math.prod(
            1 / (1 + math.exp(logit))
            for *_, logit in [*sentences.values(), parameters["leak"]]
        )
        actual = toxicity_model(pa.array([text]))[0].as_py()
        assert actual["score"] == pytest.approx(1 - clean_prob)
        expected_spans = [
            (start, end) for start, end, log_odds in sentences.values() if log_odds >= 0
        ]
        assert [
            (span["start"], span["end"]) for span in actual["offending"]
        ] == expected_spans


def test_cue_selection_does_not_cap_eligible_cues(spark):
    text = " ".join(f"w{i}" for i in range(30_000))
    cues, _ = _select_cues(
        make_df(spark, "text string, label int", (text, 1), (text, 1), ("calm", 0)),
        2,
        1,
    )
    assert len(cues.hashes) > 2 * 30_000


def test_scores_are_independent_of_batching(quality_model, toxicity_model):
    texts = pa.array(["", *map(insulting, range(20)), MENU_TEXT, " x"])
    for model in (quality_model, toxicity_model):
        assert model(texts).to_pylist() == [
            model(texts[row : row + 1])[0].as_py() for row in range(len(texts))
        ]


def test_save_load_round_trip_preserves_scores(
    spark, quality_model, toxicity_model, tmp_path
):
    texts = pa.array([insulting(0), MENU_TEXT])
    for model in (quality_model, toxicity_model):
        path = f"{tmp_path}/{type(model).__name__}.json"
        model.save(spark, path)
        assert type(model).load(spark, path)(texts) == model(texts)


def test_models_fit_without_labels_reject_no_documents(spark):
    docs = documents(spark, prose(1), MENU_TEXT)
    labels = make_df(spark, LABEL_SCHEMA, (0, None, None))
    assert {
        row["score"] for row in score_quality(docs, fit_quality(docs, labels)).collect()
    } == {0.5}
    assert (
        score_toxicity(docs, fit_toxicity(docs, labels)).where("score > 0.1").isEmpty()
    )


REPORTS = {
    "quality": (queries.quality_scores, 3, 1),
    "toxic": (queries.toxicity_scores, 5, 0),
}


@pytest.mark.parametrize(
    ("label", "least_accuracy"), [("quality", 0.97), ("toxic", 0.9)]
)
def test_held_out_per_class_accuracy_meets_threshold(spark, label, least_accuracy):
    (query, n_folds, test_fold), data_dir = REPORTS[label], os.path.join(
        os.environ["TEST_DATA_DIR"], "sf0.1"
    )
    scores = (
        query(spark, data_dir)
        .select("doc_id", "held_out", "score", "predicted")
        .toPandas()
    )
    assert scores["held_out"].tolist() == [
        zlib.crc32(b"%d" % doc_id) % n_folds == test_fold for doc_id in scores["doc_id"]
    ]
    assert len(scores) == 10_000 and scores["score"].between(0, 1).all()
    held_out = scores[scores["held_out"]].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    assert (held_out["predicted"] == held_out[label]).groupby(
        held_out[label]
    ).mean().min() >= least_accuracy


def test_concatenating_clean_texts_increases_score_without_toxic_sentences(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity(docs, labels)
    clean_df = (
        docs.join(labels.where("toxic = 0"), "doc_id")
        .dropna(subset="text")
        .orderBy("doc_id")
        .limit(400)
    )
    texts = [
        row["text"]
        for row in clean_df.collect()
        if model(pa.array([row["text"]]))[0].as_py()["score"] < 0.5
    ]
    results = model(
        pa.array(["\n".join(texts[:count]) for count in (1, 20, 400)])
    ).to_pylist()
    assert results[0]["score"] < results[1]["score"] < results[2]["score"]
    assert all(sentence["score"] < 0.5 for sentence in results[2]["offending"])


@pytest.mark.parametrize("label", REPORTS)
def test_scores_ignore_held_out_labels_and_extra_columns(
    spark, small_dir, tmp_path, label
):
    query, n_folds, test_fold = REPORTS[label]
    flipped_label = expr(
        f"IF(crc32(string(doc_id)) % {n_folds} = {test_fold}, 1 - {label}, {label})"
    )
    labels = queries.read_table(spark, small_dir, "labels")
    labels.withColumn(label, flipped_label).write.parquet(f"{tmp_path}/labels.parquet")
    docs = queries.read_table(spark, small_dir, "documents").select("doc_id", "text")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_by_key(query(spark, str(tmp_path)), "doc_id") == collect_by_key(
        query(spark, small_dir), "doc_id"
    )
