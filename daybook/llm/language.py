"""Language identification for documents that may mix languages.

Each word is assumed to come from one language, with a likelihood given by its character n-grams.
Expectation-maximisation estimates a document's language proportions, and a language is added to the mixture
only if it raises the log likelihood by more than a penalty (after Lui, Lau and Baldwin, "Automatic Detection
and Language Identification of Multilingual Documents").
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.text import (
    CHUNK_BYTES,
    Words,
    character_ngrams,
    chunks,
    offsets_of,
    segment_sums,
    sanitize_text,
    with_text_columns,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_NGRAM_ORDERS = (1, 2, 3, 4)
# The weight of the uniform distribution in each language's n-gram probabilities.
_SMOOTHING = 0.01
# Limit how much one word can count against a language, since names and loanwords occur in any language.
_MIN_LOG_RATIO = -12.0
_TOLERANCE = 1e-4
_NEW_LANGUAGE_SHARE = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """The log probability of each n-gram bucket (columns) in each language (rows, in alphabetical order)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def word_log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return log likelihoods of shape (languages, words), relative to each word's most likely language."""
        buckets, offsets = character_ngrams(words, _NGRAM_ORDERS, _BUCKET_BITS)
        # Each n-gram order covers the whole word, so average over orders to avoid overcounting.
        scores = np.array(
            [segment_sums(row[buckets], offsets) for row in self.log_probabilities]
        ) / len(_NGRAM_ORDERS)
        return np.maximum(scores - scores.max(axis=0), _MIN_LOG_RATIO).astype(
            np.float32
        )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train an n-gram model on the full ``text`` of rows with a non-null ``lang``. Duplicate rows are each counted.

    Counts are pre-aggregated per task, so a dominant language does not become a hot key. The model has a
    fixed size per language. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    ).filter("lang IS NOT NULL")
    languages = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(1 << _BUCKET_BITS, np.int64))
        for batch in batches:
            for language in batch["lang"].unique():
                for texts in chunks(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    totals[languages.index(language.as_py())] += _count_ngrams(texts)
        for language_index, counts in totals.items():
            buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "cell": (language_index << _BUCKET_BITS) + buckets,
                    "n": counts[buckets],
                }
            )

    partial_counts = labelled.mapInArrow(count_ngrams, "cell long, n long")
    cell_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), 1 << _BUCKET_BITS))
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING / counts.shape[1]
    return LanguageModel(tuple(languages), np.log(smoothed).astype(np.float32))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    penalty: float = 6.0,
    penalty_per_word: float = 0.02,
) -> DataFrame:
    """Add or replace ``lang_pred``, ``lang_score`` and ``lang_shares``, computed only from the full ``text``.

    ``lang_shares`` maps each detected language to its share of the words. ``lang_pred`` is the language with
    the largest share, with ties broken alphabetically. ``lang_score`` is that share, discounted when the
    text is too short to rule out undetected languages. Each additional language must raise the log
    likelihood of ``n`` words by ``penalty + log(n) / 2 + penalty_per_word * n``.

    The result is ``und``, a score of 0 and an empty map if the text is null or has no letters, or if the model
    has no languages. All rows, including duplicates, and all other columns are preserved. Empty input gives an
    empty result. Task memory scales with the word count of the longest text times the number of languages.
    """
    labels = pa.array([*model.languages, UNDETERMINED])

    def identify(texts: pa.Array) -> list:
        words = Words.folded(texts)
        shares = np.zeros((len(labels), len(texts)))
        confidence = np.zeros(len(texts))
        nonempty = np.flatnonzero(words.counts)
        if model.languages and len(nonempty):
            log_likelihoods = model.word_log_likelihoods(words.distinct).take(
                words.codes, axis=1
            )
            counts = words.counts[nonempty]
            penalties = penalty + np.log(counts) / 2 + penalty_per_word * counts
            shares[:-1, nonempty], confidence[nonempty] = select_mixtures(
                log_likelihoods, counts, penalties
            )
        predicted = np.where(
            shares.any(axis=0), shares.argmax(axis=0), len(model.languages)
        )
        text_indices, lang_indices = np.nonzero(shares.T)
        offsets = offsets_of(np.count_nonzero(shares, axis=0))
        lang_shares = pa.MapArray.from_arrays(
            offsets, labels.take(lang_indices), shares[lang_indices, text_indices]
        )
        return [
            labels.take(predicted),
            np.clip(shares.max(axis=0) * confidence, 0, 1),
            lang_shares,
        ]

    # A chunk needs one value per word and language, so use smaller chunks when there are many languages.
    chunk_bytes = min(CHUNK_BYTES, 16 * CHUNK_BYTES // len(labels))
    ddl = "lang_pred string, lang_score double, lang_shares map<string, double>"
    return with_text_columns(docs, identify, ddl, chunk_bytes)


def select_mixtures(
    log_likelihoods: np.ndarray, counts: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select each text's languages and return their shares (languages by texts) and a confidence per text.

    ``log_likelihoods`` has shape (languages, words), and ``counts`` gives the word count of each text.
    Selection starts with the best single language and greedily adds the most promising candidate for as
    long as the gain in log likelihood exceeds the penalty.
    """
    monolingual_scores = segment_sums(log_likelihoods, offsets_of(counts))
    best_scores = monolingual_scores.max(axis=0)
    shares = np.eye(len(log_likelihoods))[:, monolingual_scores.argmax(axis=0)]
    active = np.arange(len(counts))
    likelihoods = np.exp(log_likelihoods)
    for _ in range(len(log_likelihoods) - 1):
        offsets = offsets_of(counts[active])
        ratios = likelihoods / _mixture_likelihoods(
            likelihoods, counts[active], shares[:, active]
        )
        potential_gains = np.where(
            shares[:, active] > 0,
            -1,
            segment_sums(np.log(np.maximum(ratios, 1)), offsets),
        )
        initial_shares = shares[:, active] * (1 - _NEW_LANGUAGE_SHARE)
        initial_shares[potential_gains.argmax(axis=0), np.arange(len(active))] = (
            _NEW_LANGUAGE_SHARE
        )
        fitted_shares = estimate_shares(likelihoods, counts[active], initial_shares)
        scores = segment_sums(
            np.log(_mixture_likelihoods(likelihoods, counts[active], fitted_shares)),
            offsets,
        )
        accepted = scores - best_scores[active] > penalties[active]
        active, likelihoods = active[accepted], likelihoods.compress(
            np.repeat(accepted, counts[active]), axis=1
        )
        shares[:, active], best_scores[active] = (
            fitted_shares[:, accepted],
            scores[accepted],
        )
        if not len(active):
            break
    posterior = np.exp(monolingual_scores - monolingual_scores.max(axis=0))
    return shares, (posterior * (shares > 0)).sum(axis=0) / posterior.sum(axis=0)


def estimate_shares(
    likelihoods: np.ndarray, counts: np.ndarray, initial_shares: np.ndarray
) -> np.ndarray:
    """Run expectation-maximisation on each text until its language shares converge. A share of 0 stays 0."""
    shares = initial_shares.copy()
    active = np.arange(len(counts))
    while len(active):
        previous = shares[:, active]
        n_words = counts[active]
        expected = previous * segment_sums(
            likelihoods / _mixture_likelihoods(likelihoods, n_words, previous),
            offsets_of(n_words),
        )
        shares[:, active] = expected / expected.sum(axis=0)
        unconverged = np.abs(shares[:, active] - previous).max(axis=0) > _TOLERANCE
        if not unconverged.all():
            active = active[unconverged]
            likelihoods = likelihoods.compress(np.repeat(unconverged, n_words), axis=1)
    return shares


def _mixture_likelihoods(
    likelihoods: np.ndarray, counts: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    """Return the likelihood of each word under its text's language mixture."""
    return (likelihoods * np.repeat(shares.astype(np.float32), counts, axis=1)).sum(
        axis=0
    )


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    words = Words.folded(texts)
    buckets, offsets = character_ngrams(words.distinct, _NGRAM_ORDERS, _BUCKET_BITS)
    occurrences = np.repeat(
        np.bincount(words.codes, minlength=len(words.distinct)), np.diff(offsets)
    )
    return np.bincount(buckets, occurrences, 1 << _BUCKET_BITS).astype(np.int64)
