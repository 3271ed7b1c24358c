"""Select documents that match a target distribution using importance resampling.

The corpus and target are modelled as bags of hashed word n-grams. A document's weight is its log likelihood
ratio under the two models. Taking the top weights after adding Gumbel noise samples without replacement in
proportion to that ratio (Xie et al., "Data Selection for Language Models via Importance Resampling").
Logarithms are stored as integer thousandths so that sums do not depend on summation order.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.frames import (
    broadcast_if_small,
    unused_column_name,
    stage,
    unwrap_rows,
)
from daybook.llm.span_crc import span_crc32
from daybook.llm.text import chunks, offsets_of, sanitize_text, with_text_columns
from daybook.operators.ranking import with_cumulative_counts

LOG_SCALE = 1000

_SPACE = ord(" ")
# Words consist of digits, ASCII letters and any non-ASCII bytes.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_QUANTILE_ACCURACY = 1000


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that maps n-grams of 1 to ``max_words`` words into ``n_buckets`` using CRC-32.

    ASCII letters are lowercased and words are joined by a single space before hashing.
    """

    max_words: int = 1
    n_buckets: int = 10_000

    def __post_init__(self):
        if min(self.max_words, self.n_buckets) < 1:
            raise ValueError("max_words and n_buckets must be at least 1")

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word count of each text, and the text index and bucket of each feature."""
        joined = b" ".join([*texts.cast(pa.large_binary()).to_pylist(), b""])
        normalized = np.frombuffer(joined.translate(_NORMALIZATION_TABLE), np.uint8)
        in_word = normalized != _SPACE
        is_word_end = np.roll(in_word, 1) & ~in_word
        text_starts = offsets_of(pc.binary_length(texts).to_numpy() + 1)
        n_words = np.diff(np.searchsorted(np.flatnonzero(is_word_end), text_starts))

        # Keep exactly one space after each word so that every n-gram is a slice of the same buffer.
        data = normalized[in_word | is_word_end]
        ends = np.flatnonzero(data == _SPACE)
        starts = np.append(0, ends + 1)
        word_to_text = np.repeat(np.arange(len(texts)), n_words)
        text_indices, checksums = [], []
        for shift in range(self.max_words):
            first_words = np.flatnonzero(
                word_to_text[shift:]
                == word_to_text[: max(len(word_to_text) - shift, 0)]
            )
            text_indices.append(word_to_text[first_words])
            checksums.append(
                span_crc32(data, starts[first_words], ends[first_words + shift])
            )
        return (
            n_words,
            np.concatenate(text_indices),
            np.concatenate(checksums) % self.n_buckets,
        )


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios of smoothed target to corpus frequency, scaled by ``LOG_SCALE`` and rounded down."""

    features: HashedNgrams
    gains: np.ndarray


def fit_importance(
    docs: DataFrame, target: DataFrame, features: HashedNgrams = HashedNgrams()
) -> ImportanceModel:
    """Fit an importance model on the full ``text`` of ``docs`` and ``target``, with add-one smoothing.

    Null texts have no features, and duplicate rows are each counted. A table without features gets a
    uniform distribution.
    """
    corpus_counts, target_counts = (
        _count_buckets(df, features) + 1.0 for df in (docs, target)
    )
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return ImportanceModel(
        features, np.floor(LOG_SCALE * np.log(ratios)).astype(np.int64)
    )


def add_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add or replace ``n_words``, ``n_features`` and ``weight``, the sum of log ratios over the full ``text``.

    All three are 0 if the text is null or has no words. All rows, including duplicates, and all other columns
    are preserved. Empty input gives an empty result. Task memory scales with the longest text.
    """

    def compute_weights(texts: pa.Array) -> list[np.ndarray]:
        n_words, text_indices, buckets = model.features.of(texts)
        return [
            n_words,
            *(
                np.bincount(text_indices, weights, len(texts))
                for weights in (None, model.gains[buckets])
            ),
        ]

    return with_text_columns(
        docs, compute_weights, "n_words bigint, n_features bigint, weight bigint"
    )


def sample_by_weight(
    weighted_docs: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Add or replace ``score`` and ``rank`` in ``weighted_docs`` (``doc_id``, ``n_words``, ``weight``).

    The score is the weight plus Gumbel noise derived from a hash of ``seed`` and ``doc_id``. The top ``percent``
    (rounded down) of rows with at least ``min_words`` words are ranked from 1; all other rows get a null rank.
    Ties go to the smaller id. A null id is hashed as an empty string and sorts first, and duplicate rows are
    ranked separately. Rows are staged with all their columns, so drop any unneeded text columns first.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100")
    hash_expr = f"conv(left(sha2(concat('{seed:d}:', coalesce(string(doc_id), '')), 256), 8), 16, 10)"
    noise_expr = (
        f"floor(-{LOG_SCALE} * ln(-ln((double({hash_expr}) + 0.5D) / {2**32}D)))"
    )
    scored = weighted_docs.selectExpr(
        "struct(*) AS row",
        "monotonically_increasing_id() AS row_id",
        "doc_id",
        f"coalesce(weight, 0) + {noise_expr} AS score",
        f"coalesce(n_words, 0) >= {min_words:d} AS is_eligible",
    )
    staged = stage(scored, "importance-scores")
    eligible = staged.filter("is_eligible")
    # Sort only the rows that reach an approximate cutoff. The margin is twice the quantile sketch's maximum
    # error, so the cutoff never excludes a row that belongs in the sample.
    quantile = max(1 - percent / 100 - 2 / _QUANTILE_ACCURACY, 0.0)
    n_eligible, cutoff = eligible.agg(
        F.count("*"), F.percentile_approx("score", quantile, _QUANTILE_ACCURACY)
    ).first()
    candidates = eligible.filter(F.col("score") >= cutoff).selectExpr(
        "is_eligible",
        "struct(-score AS shortfall, doc_id, row_id) AS place",
        "1 AS n_equal",
    )
    ranks = with_cumulative_counts(candidates, "is_eligible", "place").selectExpr(
        "place.row_id", "n_below + 1 AS rank"
    )
    sampled = ranks.filter(F.col("rank") <= percent * n_eligible // 100)
    return unwrap_rows(
        staged.join(sampled, "row_id", "left"),
        "row",
        {name: F.col(name) for name in ("score", "rank")},
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgrams = HashedNgrams(),
    **options: int,
) -> DataFrame:
    """Return the rows of ``docs`` whose ids are sampled to match ``target``, preserving all columns.

    ``options`` are passed to ``sample_by_weight``.
    """
    weighted = add_importance_weights(
        docs, fit_importance(docs, target, features)
    ).select("doc_id", "n_words", "weight")
    id_col = unused_column_name(docs)
    ids = stage(
        sample_by_weight(weighted, **options)
        .filter("rank IS NOT NULL")
        .select("doc_id")
        .toDF(id_col),
        "drawn",
    )
    return docs.join(
        broadcast_if_small(ids, ids.count()),
        F.col("doc_id").eqNullSafe(F.col(id_col)),
        "left_semi",
    )


def _count_buckets(docs: DataFrame, features: HashedNgrams) -> np.ndarray:
    """Count features per bucket across all texts. Each task emits at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.n_buckets, np.int64)
        for texts in (chunk for batch in batches for chunk in chunks(batch["text"])):
            counts += np.bincount(features.of(texts)[2], minlength=features.n_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        totals["bucket"].to_numpy(), totals["n"].to_numpy(), features.n_buckets
    )
