"""A fastText-style quality classifier using learned subword embeddings.

A document is represented by the mean embedding of its hashed words, word bigrams and character n-grams, and a
softmax layer predicts the label from that mean (Joulin et al., "Bag of Tricks for Efficient Text
Classification"). Case and punctuation are preserved, since all-caps text and symbols are quality signals.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daybook.llm.samples import Sample, draw_stratified_sample, sigmoid
from daybook.llm.text import (
    Words,
    character_ngrams,
    chunks,
    mix64,
    segment_sums,
    to_buckets,
    with_text_columns,
    word_hashes,
)

MIN_QUALITY_SCORE = 0.3

_BUCKET_BITS = 19
_NGRAM_ORDERS = (3, 4)
_LEARNING_RATE = 0.5
# The bias is updated by every document, so its learning rate is scaled down by this factor.
_BIAS_LEARNING_RATE = 0.02
# Small samples are trained for extra epochs to reach at least this many steps.
_MIN_TRAINING_STEPS = 4000


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket, plus the softmax weights and biases for labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 3000,
    max_bytes: int = 10 << 20,
    dimensions: int = 8,
    epochs: int = 4,
    seed: int = 0,
) -> QualityModel:
    """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id`` and the 0/1 column ``label_col``).

    Training uses a stratified sample of full texts, bounded by ``max_rows`` and ``max_bytes``, and reweights each
    class to its proportion of all labelled documents. If either class is missing, the model predicts the smoothed
    prior of label 1 for every text, which is 0.5 when there are no examples.
    """
    sample = draw_stratified_sample(docs, labels, label_col, max_rows, max_bytes)
    rng = np.random.default_rng(seed)
    model = QualityModel(
        embeddings=np.zeros((1 << _BUCKET_BITS, dimensions), np.float32),
        output=rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32),
        bias=np.array([0, sample.prior_log_odds], np.float32),
    )
    if sample.has_both_labels:
        _run_sgd(model, sample, epochs, rng)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``quality_score``, the probability of label 1 given the full ``text``.

    Null or blank text has no features and is scored by the bias alone. All rows, including duplicates, and all
    other columns are preserved. Empty input returns no rows. Task memory scales with the longest text.
    """
    # The layers are linear, so the embeddings and softmax weights reduce to one log-odds weight per bucket.
    bucket_log_odds = model.embeddings @ (model.output[:, 1] - model.output[:, 0])
    bias = float(model.bias[1] - model.bias[0])

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [sigmoid(_Features.of(texts).means(bucket_log_odds) + bias)]

    return with_text_columns(docs, score_batch, "quality_score double")


@dataclass(frozen=True)
class _Features:
    """Hash buckets for each distinct word, its character n-grams, and the bigram starting at each word."""

    words: Words
    word_buckets: np.ndarray
    ngram_buckets: np.ndarray
    ngram_offsets: np.ndarray
    pair_buckets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Features":
        words = Words.split(texts)
        hashes = word_hashes(words.distinct)
        # Subtracting hashes maps every doubled word to one bucket, so repetition is detected for unseen words too.
        bigram_hashes = mix64(
            hashes[words.codes] - np.append(hashes, np.uint64(1))[words.ahead(1)]
        )
        ngrams = character_ngrams(words.distinct, _NGRAM_ORDERS, _BUCKET_BITS)
        return cls(
            words,
            to_buckets(hashes, _BUCKET_BITS),
            *ngrams,
            to_buckets(bigram_hashes, _BUCKET_BITS)
        )

    def means(self, values: np.ndarray) -> np.ndarray:
        """Return the mean of ``values[bucket]`` over each text's features."""
        codes = self.words.codes
        offsets = self.words.offsets
        word_sums = values[self.word_buckets] + segment_sums(
            values[self.ngram_buckets], self.ngram_offsets
        )
        n_features = segment_sums(np.diff(self.ngram_offsets)[codes] + 2, offsets)
        return segment_sums(
            word_sums[codes] + values[self.pair_buckets], offsets
        ) / np.maximum(n_features, 1)

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct feature buckets and their relative frequencies."""
        ngrams = pa.LargeListArray.from_arrays(self.ngram_offsets, self.ngram_buckets)
        for start, end in pairwise(self.words.offsets):
            codes = self.words.codes[start:end]
            features = [
                self.word_buckets[codes],
                self.pair_buckets[start:end],
                ngrams.take(codes).flatten().to_numpy(),
            ]
            buckets, counts = np.unique(np.concatenate(features), return_counts=True)
            yield buckets, (counts / max(counts.sum(), 1)).astype(np.float32)


def _run_sgd(
    model: QualityModel, sample: Sample, epochs: int, rng: np.random.Generator
) -> None:
    """Minimise the weighted cross-entropy with per-document SGD, decaying the learning rate linearly to zero."""
    bags = [bag for texts in chunks(sample.texts) for bag in _Features.of(texts).bags()]
    weights = sample.weights
    epochs = max(epochs, -(-_MIN_TRAINING_STEPS // len(bags)))
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    learning_rates = (
        np.linspace(_LEARNING_RATE, 0, len(order)) * weights[order]
    ).astype(np.float32)
    for lr, index in zip(learning_rates, order, strict=True):
        buckets, freqs = bags[index]
        vectors = model.embeddings.take(buckets, axis=0)
        hidden = freqs @ vectors
        grad_hidden, grad_output, grad_bias = _compute_gradients(
            model, hidden, sample.labels[index]
        )
        # Divide by the squared norm of the frequencies so the update to the mean is independent of text length.
        model.embeddings[buckets] = vectors - np.outer(
            freqs * (lr / (freqs @ freqs or 1)), grad_hidden
        )
        model.output[:] -= grad_output * (lr / (1 + hidden @ hidden))
        model.bias[:] -= grad_bias * (lr * _BIAS_LEARNING_RATE)


def _compute_gradients(
    model: QualityModel, hidden: np.ndarray, label: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a document's cross-entropy gradients for its mean embedding, the softmax weights and the biases."""
    logits = hidden @ model.output + model.bias
    error = np.exp(logits - np.logaddexp(*logits))
    error[label] -= 1
    return model.output @ error, np.outer(hidden, error), error
