"""Toxicity classification using multiple-instance learning with noisy-OR pooling.

A single toxic sentence makes a document toxic, regardless of its length. Each sentence gets a logistic score from its
cues (unigram, stem and bigram features), and a document is clean only if all its sentences are. Training on
document-level labels attributes each label to the sentences that explain it, so those sentences can be located.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, log

from lapsecast.llm.arrays import (
    HashSet,
    lists_from_segment_ids,
    is_run_start,
    make_struct_array,
)
from lapsecast.llm.learning import (
    Adam,
    SampleLimits,
    TextModel,
    collect_sample,
    build_labelled_sample,
    sigmoid,
)
from lapsecast.llm.spans import replace_spans
from lapsecast.llm.tasks import (
    iter_slices,
    with_kernel_columns,
    with_kernel_struct,
    replace_text,
)
from lapsecast.llm.words import ALPHANUMERIC, Words
from lapsecast.operators.reshape import temp_column_name

DEFAULT_SAMPLE_LIMITS = SampleLimits(documents=8_000, text_bytes=24 * 2**20)

_STEM_BYTES = range(3, 9)
_IS_SENTENCE_END_BYTE = bytes(byte in b".!?\n" for byte in range(256))

# Feature selection thresholds: a cue's minimum toxic document count, and its minimum lift over clean documents.
_LEAST_TOXIC_DOCUMENTS, _LEAST_LIFT = 2, 3

_STEPS, _RATE = 300, 0.3

# A toxic text has several cues, and a sparse model would keep only one of them. To prevent that, the L1 penalty decays
# for cues with a highly significant log-likelihood ratio, and each step applies sentence-level dropout.
_PENALTY, _BEYOND_DOUBT, _DROPOUT = 0.3, 6, 0.25


def _extract_cues(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the starting word positions and hashes of each cue type: unigrams, bigrams and stems."""
    (_, unigrams), (_, bigrams) = words.window_hashes(2)
    yield np.arange(len(words)), unigrams
    bigram_starts = np.flatnonzero(words.remaining > 1)
    yield bigram_starts, bigrams[bigram_starts]
    yield from map(words.stem_hashes, _STEM_BYTES)


def _extract_distinct_cues(texts: pa.Array) -> pa.StructArray:
    words = Words(texts, ALPHANUMERIC)
    positions, hashes = map(np.concatenate, zip(*_extract_cues(words)))
    text_ids = words.owners[positions]
    distinct_indices = np.unique(hashes + text_ids.view(np.uint64), return_index=True)[
        1
    ]
    distinct_indices = distinct_indices[np.argsort(text_ids[distinct_indices])]
    return make_struct_array(
        cues=lists_from_segment_ids(
            text_ids[distinct_indices],
            len(texts),
            hashes[distinct_indices].view(np.int64),
        )
    )


def _sentence_offsets(words: Words) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the end offset of the last sentence."""
    terminators = np.flatnonzero(
        np.frombuffer(words.data.tobytes().translate(_IS_SENTENCE_END_BYTE), bool)
    )
    offsets = np.sort(
        np.concatenate([words.firsts, np.searchsorted(words.starts, terminators)])
    )
    return offsets[is_run_start(offsets)]


class Evidence(NamedTuple):
    """Sparse sentence features.

    `owners` holds each sentence's text index. `sentences` and `cues` hold the sentence index and cue index of every
    occurrence of an in-vocabulary cue.
    """

    owners: np.ndarray
    sentences: np.ndarray
    cues: np.ndarray

    @classmethod
    def find(
        cls, words: Words, sentence_offsets: np.ndarray, vocabulary: HashSet
    ) -> "Evidence":
        matches = [
            (positions, *vocabulary.find(hashes))
            for positions, hashes in _extract_cues(words)
        ]
        word_positions = np.concatenate(
            [positions[hits] for positions, hits, _ in matches]
        )
        sentence_ids = np.searchsorted(sentence_offsets, word_positions, "right") - 1
        return cls(
            words.owners[sentence_offsets[:-1]],
            sentence_ids,
            np.concatenate([cues for _, _, cues in matches]),
        )

    def without(self, drop_mask: np.ndarray) -> "Evidence":
        """Return the evidence without the cues of the sentences flagged in `drop_mask`."""
        keep_mask = ~drop_mask[self.sentences]
        return Evidence(self.owners, self.sentences[keep_mask], self.cues[keep_mask])


class NoisyOr:
    """Noisy-OR forward pass over the evidence in `count` texts. The leak is the log-odds of a text with no sentences."""

    def __init__(
        self, parameters: dict[str, np.ndarray], evidence: Evidence, count: int
    ):
        self._parameters = parameters
        self._evidence = evidence
        cue_weight_sums = np.bincount(
            evidence.sentences, parameters["cues"][evidence.cues], len(evidence.owners)
        )
        log_odds = cue_weight_sums + parameters["bias"]
        self.sentence_scores = sigmoid(log_odds)
        # A hazard is -log P(clean), so hazards are additive across sentences.
        hazards = np.bincount(
            evidence.owners, np.logaddexp(0, log_odds), count
        ) + np.logaddexp(0, parameters["leak"])
        self.scores = -np.expm1(-hazards)

    def gradients(
        self, labels: np.ndarray, weights: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradients of the weighted cross-entropy loss, summed over texts."""
        evidence = self._evidence
        hazard_grad = weights * (1 - labels / self.scores)
        sentence_grad = hazard_grad[evidence.owners] * self.sentence_scores
        return {
            "cues": np.bincount(
                evidence.cues,
                sentence_grad[evidence.sentences],
                len(self._parameters["cues"]),
            ),
            "bias": sentence_grad.sum(keepdims=True),
            "leak": hazard_grad.sum() * sigmoid(self._parameters["leak"]),
        }


class ToxicityModel(TextModel):
    """A trained toxicity classifier. `terms` is the cue vocabulary, whose size is bounded by the sample limits."""

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words = Words(texts, ALPHANUMERIC)
        offsets = _sentence_offsets(words)
        evidence = Evidence.find(words, offsets, self.terms)
        model = NoisyOr(self.parameters, evidence, len(texts))

        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, evidence.owners, model.sentence_scores)
        thresholds = np.where(model.scores >= 0.5, np.minimum(max_scores, 0.5), np.inf)
        candidates = np.unique(evidence.sentences)
        flagged = candidates[
            model.sentence_scores[candidates] >= thresholds[evidence.owners[candidates]]
        ]
        spans = make_struct_array(
            **words.spans(offsets[flagged], offsets[flagged + 1]),
            score=model.sentence_scores[flagged],
        )
        return make_struct_array(
            score=model.scores,
            offending=lists_from_segment_ids(
                evidence.owners[flagged], len(texts), spans
            ),
        )


def _select_cues(
    sample: DataFrame, n_toxic: int, n_clean: int
) -> tuple[HashSet, np.ndarray]:
    """Return all cues that are strongly over-represented in toxic documents, with their log-likelihood ratios."""
    cues_df = with_kernel_columns(sample, _extract_distinct_cues, "cues array<long>")
    by_cue = cues_df.select("label", explode("cues").alias("cue")).groupBy("cue")
    toxic, total = col("toxic"), col("total")
    clean = total - toxic
    prior = (n_toxic + 1) / (n_toxic + n_clean + 2)
    llr = toxic * log(toxic / total / prior) + coalesce(
        clean * log(clean / total / (1 - prior)), lit(0)
    )
    eligible = (
        by_cue.agg(F.sum("label").alias("toxic"), F.count("*").alias("total"))
        .filter(
            (toxic >= _LEAST_TOXIC_DOCUMENTS)
            & (toxic * n_clean >= _LEAST_LIFT * clean * n_toxic)
        )
        .select("cue", llr.alias("surprise"))
        .toArrow()
    )
    hashes, order = np.unique(
        eligible["cue"].to_numpy().view(np.uint64), return_index=True
    )
    return HashSet(hashes), eligible["surprise"].to_numpy()[order]


def _extract_sample_evidence(texts: pa.Array, cues: HashSet) -> Evidence:
    results = [Evidence(*np.empty((3, 0), np.int64))]
    text_offset = 0
    sentence_offset = 0
    for chunk in iter_slices(texts):
        words = Words(chunk, ALPHANUMERIC)
        evidence = Evidence.find(words, _sentence_offsets(words), cues)
        results.append(
            Evidence(
                evidence.owners + text_offset,
                evidence.sentences + sentence_offset,
                evidence.cues,
            )
        )
        text_offset = text_offset + len(chunk)
        sentence_offset = sentence_offset + len(evidence.owners)
    return Evidence(*map(np.concatenate, zip(*results)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    limits: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    seed: int = 0,
) -> ToxicityModel:
    """Train on a sample, capped by `limits`, of the documents whose `doc_id` is labelled 1 (toxic) or 0 (clean).

    See `build_labelled_sample` for how the sample is drawn and how invalid rows are handled. Features come from the
    text only. Cue weights are non-negative, and an L1 penalty prunes spurious cues. A model trained without toxic
    examples classifies nothing as toxic.
    """
    sample = build_labelled_sample(docs, labels, label_col, limits)
    texts, targets, weights = collect_sample(sample)
    cues, llrs = _select_cues(sample, int(targets.sum()), int((1 - targets).sum()))
    evidence = _extract_sample_evidence(texts, cues)
    penalties = _PENALTY * sigmoid(_BEYOND_DOUBT - llrs)

    parameters = {
        "cues": np.ones(len(cues.hashes)),
        "bias": np.array([-8.0]),
        "leak": np.array([-5.0]),
    }
    optimiser = Adam(parameters, memory=0.9)
    rng = np.random.default_rng(seed)
    for step in range(_STEPS):
        masked_evidence = evidence.without(rng.random(len(evidence.owners)) < _DROPOUT)
        gradients = NoisyOr(parameters, masked_evidence, len(targets)).gradients(
            targets, weights
        )
        # Regularise the bias downwards with a prior equivalent to one clean text of 100,000 sentences without cues.
        gradients["bias"] += 1e5 * sigmoid(parameters["bias"])
        optimiser.step(
            gradients | {"cues": gradients["cues"] + penalties},
            _RATE * (1 - step / _STEPS),
        )
        np.maximum(parameters["cues"], 0, out=parameters["cues"])
    is_nonzero = parameters["cues"] > 0
    return ToxicityModel(
        HashSet(cues.hashes[is_nonzero]),
        parameters | {"cues": parameters["cues"][is_nonzero]},
    )


_SCORE_SCHEMA = (
    "score double, offending array<struct<start int, end int, score double>>"
)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `score`, the probability that the whole `text` is toxic, and `offending`, its toxic sentences.

    Each offending sentence has its own score and a span, in code points, from its first word to its last. A text
    scoring below 0.5 has none. Otherwise they are the sentences with cues that score at least 0.5, falling back to the
    highest-scoring ones. Null or empty texts get the minimum score. All rows and other columns are preserved, and no
    shuffle is needed.

    With noisy-OR pooling every sentence contributes a little, so the score never decreases as a text grows, and a few
    thousand harmless sentences can reach 0.5 together. For book-length texts, use the sentence-level scores.
    """
    return with_kernel_columns(docs, model, _SCORE_SCHEMA)


def redact_toxic_sentences(
    docs: DataFrame, model: ToxicityModel, replacement: str = "[REMOVED]"
) -> DataFrame:
    """Replace the sentences flagged by `score_toxicity`, preserving all rows and columns. Null texts stay null."""
    toxicity_col = temp_column_name("toxicity")
    redacted_text = replace_spans(
        col("text"), col(toxicity_col)["offending"], replacement
    )
    return replace_text(
        with_kernel_struct(docs, toxicity_col, model, _SCORE_SCHEMA), redacted_text
    ).drop(toxicity_col)
