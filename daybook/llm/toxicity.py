"""A convolutional toxicity classifier.

Filters of several widths are applied to hashed word embeddings and max-pooled over the whole text
(Kim, "Convolutional Neural Networks for Sentence Classification"). A single insult therefore counts
as much in a long document as in a short one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from daybook.llm.convolution import BUCKET_BITS, ROWS_PER_WORD, Network, fit
from daybook.llm.samples import draw_stratified_sample, sigmoid
from daybook.llm.stop_words import STOP_WORDS
from daybook.llm.text import (
    Words,
    chunks,
    mix64,
    segment_sums,
    to_buckets,
    with_text_columns,
    word_hashes,
)

TOXICITY_THRESHOLD = 0.5

# Each word maps to four embedding rows: two for the full word, so a single hash collision with an insult does not
# make it toxic, and two for stems shared with its inflected forms: a fixed prefix, and the word minus its suffix.
_STEM_ENDS = (6, -2)
_CALIBRATION_FOLDS = 3
# Prior standard deviation, in log odds, of a per-language threshold around the global threshold.
_THRESHOLD_SPREAD = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A network and its log-odds thresholds for 50% toxicity: one per language, then one for unknown languages."""

    network: Network
    stop_words: Mapping[str, Sequence[str]]
    thresholds: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 10_000,
    max_bytes: int = 32 << 20,
    widths: Sequence[int] = (1, 2, 3),
    filters_per_width: int = 4,
    epochs: int = 2,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id`` and the 0/1 column ``label_col``).

    The final network is trained on an entire sample of untruncated texts, limited by ``max_rows`` and
    ``max_bytes``. Thresholds are calibrated by cross-validation on the same sample. Each text is assigned
    the language with the most ``stop_words`` matches, so no metadata is read. If either class is missing,
    the model scores every text with the smoothed positive rate, or 0 if there are no positive examples.
    """
    sample = draw_stratified_sample(docs, labels, label_col, max_rows, max_bytes)
    filter_widths = np.repeat(widths, filters_per_width)
    if not sample.has_both_labels:
        threshold = -sample.prior_log_odds if sample.population[1] else np.inf
        return ToxicityModel(
            Network.silent(filter_widths),
            stop_words,
            np.full(len(stop_words) + 1, threshold),
        )

    features, languages = [], []
    for words in map(Words.folded, chunks(sample.texts)):
        features += _buckets_by_text(words)
        languages += _detect_languages(words, stop_words).tolist()
    targets = sample.labels

    def fit_network(indices: np.ndarray) -> Network:
        return fit(
            [features[i] for i in indices],
            targets[indices],
            filter_widths,
            epochs,
            np.random.default_rng(seed),
        )

    # Stratify the folds by assigning examples round-robin in label order.
    fold_ids = np.argsort(np.argsort(targets, kind="stable")) % _CALIBRATION_FOLDS
    cv_log_odds = np.zeros(len(features))
    for fold in range(_CALIBRATION_FOLDS):
        holdout = np.flatnonzero(fold_ids == fold)
        cv_log_odds[holdout] = fit_network(np.flatnonzero(fold_ids != fold)).log_odds(
            [features[i] for i in holdout]
        )
    thresholds = calibrate(
        cv_log_odds, targets, sample.weights, np.array(languages), len(stop_words) + 1
    )
    return ToxicityModel(fit_network(np.arange(len(features))), stop_words, thresholds)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``toxicity_score`` (0 to 1) for the full ``text``, where 0.5 is the language's threshold.

    A null text, or one without words, is scored as if no filter activated. All rows and other columns are
    preserved, including duplicates, and empty input returns no rows. Task memory scales with the longest
    text.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        words = Words.folded(texts)
        thresholds = model.thresholds[_detect_languages(words, model.stop_words)]
        return [sigmoid(model.network.log_odds(_buckets_by_text(words)) - thresholds)]

    return with_text_columns(docs, score_batch, "toxicity_score double")


def calibrate(
    log_odds: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    languages: np.ndarray,
    n_languages: int,
) -> np.ndarray:
    """Find the threshold for each language at which its weighted scores sum to its weighted count of toxic texts.

    Languages with few examples are regularised towards the global threshold.
    """

    def bisect_threshold(mask: np.ndarray, prior_mean: float) -> float:
        low, high = prior_mean - 50, prior_mean + 50
        while high - low > 1e-6:
            mid = (low + high) / 2
            residual = weights[mask] @ (sigmoid(log_odds[mask] - mid) - targets[mask])
            low, high = (
                (mid, high)
                if residual > (mid - prior_mean) / _THRESHOLD_SPREAD**2
                else (low, mid)
            )
        return low

    global_threshold = bisect_threshold(np.full(len(targets), True), 0.0)
    return np.array(
        [
            bisect_threshold(languages == language, global_threshold)
            for language in range(n_languages)
        ]
    )


def _buckets_by_text(words: Words) -> list[np.ndarray]:
    """Return a matrix of embedding indices for each text, with one row per word."""
    full_hashes = word_hashes(words.distinct)
    stem_hashes = (
        word_hashes(pc.utf8_slice_codeunits(words.distinct, 0, end))
        for end in _STEM_ENDS
    )
    hashes = mix64(
        np.column_stack([full_hashes, full_hashes, *stem_hashes])
        + np.arange(ROWS_PER_WORD, dtype=np.uint64)
    )
    buckets = to_buckets(hashes, BUCKET_BITS).take(words.codes, axis=0)
    return [buckets[start:end] for start, end in pairwise(words.offsets)]


def _detect_languages(
    words: Words, stop_words: Mapping[str, Sequence[str]]
) -> np.ndarray:
    """Return each text's language as an index into ``stop_words``, or ``len(stop_words)`` if none matches."""
    masks = [
        pc.is_in(words.distinct, pa.array(terms, words.distinct.type))
        for terms in stop_words.values()
    ]
    match_counts = [
        segment_sums(mask.to_numpy(zero_copy_only=False)[words.codes], words.offsets)
        for mask in masks
    ]
    return np.argmax([*match_counts, np.full(len(words.counts), 0.5)], axis=0)
