"""A quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Labels are per document, but low quality is often confined to one part, so each document is modelled as a bag of
passages. Each passage is encoded from character, repetition and common-word features. Gated attention, learnt from
the document labels alone, assigns a weight to each passage, and the weighted mean of the encodings is scored.
"""

from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lapsecast.llm.arrays import (
    GOLDEN_RATIO_64,
    HashSet,
    mix64,
    counts_to_offsets,
    is_run_start,
    offsets_to_segment_ids,
    concat_ranges,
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
from lapsecast.llm.tasks import iter_slices, with_kernel_columns, with_kernel_struct
from lapsecast.llm.words import NON_WHITESPACE, Words
from lapsecast.operators.reshape import temp_column_name

DEFAULT_SAMPLE_LIMITS = SampleLimits(documents=4_000, text_bytes=12 * 2**20)
PASSAGE_WORDS = 64
VOCABULARY_WORDS = 128

# Maximum word length. Longer runs without whitespace, such as Chinese or encoded data, are split into several words.
WORD_BYTES = 64

_ENCODING_SIZE, _ATTENTION_SIZE = 32, 16
_RATE, _WEIGHT_DECAY = 0.02, 1e-4

# Minimum training epochs and steps. Small samples run extra epochs to reach the minimum step count.
_LEAST_EPOCHS, _LEAST_STEPS = 20, 500


def _byte_class(byte: int) -> str:
    """Return the character class of a UTF-8 byte. Each ASCII punctuation mark has its own class."""
    character = chr(byte)
    if byte > 127:
        return "wide" if byte >= 0xE0 else "accented" if byte >= 0xC0 else "trailing"
    if character.isalpha():
        return (
            "upper"
            if character.isupper()
            else "vowel" if character in "aeiouy" else "consonant"
        )
    return (
        "digit"
        if character.isdigit()
        else character if character.isprintable() or byte == 10 else "control"
    )


_CLASS_NAMES, _CLASS_OF_BYTE = np.unique(
    [_byte_class(byte) for byte in range(256)], return_inverse=True
)
_NUM_SURFACE_FEATURES = len(_CLASS_NAMES) + 8


class PassageBags(NamedTuple):
    """The `features` of all passages, the `offsets` of each text's passages, and the `word_offsets` of each passage."""

    features: np.ndarray
    offsets: np.ndarray
    word_offsets: np.ndarray


def _split_words(texts: pa.Array) -> Words:
    return Words(texts, NON_WHITESPACE, WORD_BYTES)


def _repeats(
    hashes: np.ndarray, words: Words, passage_ids: np.ndarray, n_passages: int
) -> list[np.ndarray]:
    """Count, per passage, the hashes already seen in the same passage and those already seen in the same text."""
    id_bits = n_passages.bit_length()
    keys = np.sort(
        mix64(hashes + words.owners.view(np.uint64) * GOLDEN_RATIO_64) << id_bits
        | passage_ids.view(np.uint64)
    )
    duplicate_keys = keys[~is_run_start(keys)], keys[~is_run_start(keys >> id_bits)]
    return [
        np.bincount(
            (duplicates & (1 << id_bits) - 1).view(np.int64), minlength=n_passages
        )
        for duplicates in duplicate_keys
    ]


def _row_histograms(
    rows: np.ndarray, columns: np.ndarray, height: int, width: int
) -> np.ndarray:
    return np.bincount(rows * width + columns, minlength=height * width).reshape(
        height, width
    )


def build_passage_bags(words: Words, vocabulary: HashSet) -> PassageBags:
    """Split each text evenly into passages of at most `PASSAGE_WORDS` words and compute their frequency features."""
    passages_per_text = -(-words.counts // PASSAGE_WORDS)
    offsets = counts_to_offsets(passages_per_text)
    text_ids = offsets_to_segment_ids(offsets)
    n_passages = int(offsets[-1])
    first_words = (
        words.firsts[text_ids]
        + concat_ranges(0, passages_per_text)
        * words.counts[text_ids]
        // passages_per_text[text_ids]
    )
    word_offsets = np.append(first_words, len(words))
    passage_ids = offsets_to_segment_ids(word_offsets)
    n_words = np.diff(word_offsets)

    # Byte segments alternate between the whitespace around passages (even rows) and the passages (odd rows).
    byte_bounds = np.stack(
        [words.starts[first_words], words.ends[word_offsets[1:] - 1]], axis=1
    )
    segment_ids = offsets_to_segment_ids(
        np.concatenate([[0], byte_bounds.ravel(), [len(words.data)]])
    )
    class_counts = _row_histograms(
        segment_ids,
        _CLASS_OF_BYTE.take(words.data),
        2 * n_passages + 1,
        len(_CLASS_NAMES),
    )
    class_freqs = class_counts[1::2] / np.diff(byte_bounds)
    *_, (_, trigram_hashes) = words.window_hashes(3)
    trigram_hashes = np.where(
        words.remaining < 3, words.remaining.view(np.uint64), trigram_hashes
    )
    word_masks = [
        ~is_run_start(words.hashes, words.owners),
        words.lengths == 1,
        words.lengths > 20,
    ]
    count_features = [
        np.ones(n_passages),
        *[np.bincount(passage_ids[mask], minlength=n_passages) for mask in word_masks],
        *_repeats(words.hashes, words, passage_ids, n_passages),
        *_repeats(trigram_hashes, words, passage_ids, n_passages),
    ]
    positions, vocab_ids = vocabulary.find(words.hashes)
    vocab_freqs = (
        _row_histograms(passage_ids[positions], vocab_ids, n_passages, VOCABULARY_WORDS)
        / PASSAGE_WORDS
    )
    features = np.hstack(
        [
            np.sqrt(class_freqs),
            np.stack(count_features, axis=1) / n_words[:, None],
            vocab_freqs,
        ]
    )
    return PassageBags(features.astype(np.float32), offsets, word_offsets)


class GatedAttention:
    """A forward pass of the network over non-empty bags, caching the activations needed for backpropagation."""

    def __init__(
        self,
        parameters: dict[str, np.ndarray],
        features: np.ndarray,
        offsets: np.ndarray,
    ):
        self._parameters = parameters
        self._features = features
        self._bags = offsets_to_segment_ids(offsets)
        self._encoded = np.tanh(
            features @ parameters["encoder"] + parameters["encoder_bias"]
        )
        self._content = np.tanh(self._encoded @ parameters["content"])
        self._gate = sigmoid(self._encoded @ parameters["gate"])
        logits = (self._content * self._gate) @ parameters["salience"]
        exp_logits = np.exp(
            logits - np.maximum.reduceat(logits, offsets[:-1])[self._bags]
        )
        self.attention = (
            exp_logits / np.add.reduceat(exp_logits, offsets[:-1])[self._bags]
        )
        self._pooled = np.add.reduceat(
            self.attention[:, None] * self._encoded, offsets[:-1]
        )
        self.scores = sigmoid(
            self._pooled @ parameters["output"] + parameters["output_bias"]
        )

    @staticmethod
    def initial_parameters(
        features: int, rng: np.random.Generator
    ) -> dict[str, np.ndarray]:
        """Initialise the parameters so that attention is uniform and every score is 0.5."""
        parameters = {
            "encoder": rng.normal(0, 0.3, (features, _ENCODING_SIZE)),
            "encoder_bias": np.zeros(_ENCODING_SIZE),
            "content": rng.normal(0, 0.3, (_ENCODING_SIZE, _ATTENTION_SIZE)),
            "gate": rng.normal(0, 0.3, (_ENCODING_SIZE, _ATTENTION_SIZE)),
            "salience": np.zeros(_ATTENTION_SIZE),
            "output": np.zeros(_ENCODING_SIZE),
            "output_bias": np.zeros(1),
        }
        return {name: value.astype(np.float32) for name, value in parameters.items()}

    def gradients(
        self, labels: np.ndarray, weights: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradients of the weighted sum of the per-bag cross-entropy losses."""
        parameters = self._parameters
        errors = (weights * (self.scores - labels)).astype(self.scores.dtype)
        passage_errors = errors[self._bags] * self.attention
        grad_logits = passage_errors * (
            (self._encoded - self._pooled[self._bags]) @ parameters["output"]
        )
        grad_product = np.outer(grad_logits, parameters["salience"]) * self._gate
        grad_content = grad_product * (1 - self._content**2)
        grad_gate = grad_product * self._content * (1 - self._gate)
        grad_via_attention = (
            grad_content @ parameters["content"].T + grad_gate @ parameters["gate"].T
        )
        grad_encoder = (
            np.outer(passage_errors, parameters["output"]) + grad_via_attention
        ) * (1 - self._encoded**2)
        return {
            "encoder": self._features.T @ grad_encoder,
            "encoder_bias": grad_encoder.sum(axis=0),
            "content": self._encoded.T @ grad_content,
            "gate": self._encoded.T @ grad_gate,
            "salience": grad_logits @ (self._content * self._gate),
            "output": errors @ self._pooled,
            "output_bias": errors.sum(keepdims=True),
        }


class QualityModel(TextModel):
    """A trained quality classifier whose `terms` are the common words. It has a fixed size of tens of kilobytes."""

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words = _split_words(texts)
        bags = build_passage_bags(words, self.terms)
        has_words = words.counts > 0
        offsets = np.unique(bags.offsets)
        network = GatedAttention(
            self.parameters, bags.features.astype(np.float64), offsets
        )
        scores = np.zeros(len(texts))
        # Round off floating-point noise: the last bits of the matrix products depend on the other texts in the batch.
        scores[has_words] = network.scores.round(9)

        top_passages = np.lexsort(
            (-network.attention.round(9), offsets_to_segment_ids(offsets))
        )[offsets[:-1]]
        spans = make_struct_array(
            **words.spans(
                bags.word_offsets[top_passages], bags.word_offsets[top_passages + 1]
            )
        )
        return make_struct_array(
            score=scores,
            focus=spans.take(pa.array(np.cumsum(has_words) - 1, mask=~has_words)),
        )


def _build_vocabulary(texts: pa.Array) -> HashSet:
    """Return the hashes of the `VOCABULARY_WORDS` words with the highest document frequency."""
    hash_chunks = [np.empty(0, np.uint64)]
    for chunk in iter_slices(texts):
        words = _split_words(chunk)
        hash_chunks.append(
            words.hashes[
                np.unique(
                    words.hashes + words.owners.view(np.uint64), return_index=True
                )[1]
            ]
        )
    hashes, counts = np.unique(np.concatenate(hash_chunks), return_counts=True)
    return HashSet(
        np.sort(hashes[np.argsort(-counts, kind="stable")[:VOCABULARY_WORDS]])
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    limits: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    seed: int = 0,
) -> QualityModel:
    """Train a quality model on a sample, capped by `limits`, of documents whose `doc_id` is labelled 1 (good) or 0.

    See `build_labelled_sample` for how rows are sampled and edge cases are handled. Features come only from the text.
    If no labelled text contains words, the model scores every text that contains words as 0.5.
    """
    texts, targets, weights = collect_sample(
        build_labelled_sample(docs, labels, label, limits)
    )
    vocabulary = _build_vocabulary(texts)
    batches = []
    row_offset = 0
    for chunk in iter_slices(texts):
        bags = build_passage_bags(_split_words(chunk), vocabulary)
        rows = row_offset + np.flatnonzero(np.diff(bags.offsets))
        batches.append((bags.features, np.unique(bags.offsets), rows))
        row_offset += len(chunk)

    parameters = GatedAttention.initial_parameters(
        _NUM_SURFACE_FEATURES + VOCABULARY_WORDS, np.random.default_rng(seed)
    )
    optimiser = Adam(parameters)
    n_steps = max(_LEAST_EPOCHS * len(batches), _LEAST_STEPS)
    for step, (features, offsets, rows) in zip(range(n_steps), cycle(batches)):
        batch_weights = weights[rows] * len(batches) / weights.sum()
        gradients = GatedAttention(parameters, features, offsets).gradients(
            targets[rows], batch_weights
        )
        regularised_gradients = {
            name: gradient + _WEIGHT_DECAY * parameters[name]
            for name, gradient in gradients.items()
        }
        optimiser.step(regularised_gradients, _RATE * (1 - step / n_steps))
    return QualityModel(vocabulary, parameters)


_SCORE_SCHEMA = "score double, focus struct<start int, end int>"


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace `score`, the probability that the whole `text` is good, and `focus`, the code point span of the
    passage with the highest attention weight (the first on a tie).

    Null, empty or blank texts get a score of 0 and a null focus. Preserves all rows and other columns, with no shuffle.
    Words end at ASCII whitespace or after `WORD_BYTES`, so a passage has at most about 4 KiB of words in any script.
    """
    return with_kernel_columns(docs, model, _SCORE_SCHEMA)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose `score_quality` score is at least `threshold`, with their columns unchanged."""
    result_col = temp_column_name("quality")
    return (
        with_kernel_struct(docs, result_col, model, _SCORE_SCHEMA)
        .filter(col(result_col)["score"] >= threshold)
        .drop(result_col)
    )
