"""Vectorised word splitting and hashing over size-limited chunks of untruncated documents."""

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from daybook.llm.frames import unused_column_name

CHUNK_BYTES = 1 << 20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_BYTES = 64
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to a few chunks, unless a limit is already configured.

    Spark's default is 64 MB, and an executor holds several times that for each task. Only entry points
    call this; operators do not modify the session configuration.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 4 * CHUNK_BYTES)


def with_text_columns(
    docs: DataFrame,
    compute: Callable[[pa.Array], Sequence],
    ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``ddl`` by applying ``compute`` to each chunk of texts in an Arrow UDF.

    Only the text column is sent to Python; the other columns stay in the JVM.
    """
    schema = StructType.fromDDL(ddl)
    struct_type = to_arrow_type(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunks(texts, chunk_bytes):
                yield pa.StructArray.from_arrays(compute(chunk), schema.names).cast(
                    struct_type
                )

    result_col = unused_column_name(docs)
    # Mark the UDF as nondeterministic so the optimiser does not re-evaluate it for a filter on its result.
    with_result = docs.withColumn(
        result_col,
        F.arrow_udf(process_batches, schema).asNondeterministic()(sanitize_text()),
    )
    return with_result.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about ``chunk_bytes`` each. A single text is never split, even if it is larger."""
    return (
        texts[span]
        for span in iter_chunk_slices(
            pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes
        )
    )


def iter_chunk_slices(
    sizes: np.ndarray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive rows whose ``sizes`` sum to about ``chunk_bytes``."""
    offsets = offsets_of(sizes + _ROW_BYTES)
    chunk_ids = (
        offsets[:-1] * max(round(offsets[-1] / chunk_bytes), 1) // max(offsets[-1], 1)
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``.

    Most words repeat, so features that depend only on the word are computed once on ``distinct``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, without normalising the words."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        words = cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            offsets_of(word_lists.value_lengths().to_numpy()),
        )
        return words.only(pc.not_equal(words.distinct, ""))

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Split texts into lowercase words without punctuation or symbols, keeping those that contain a letter."""
        cleaned = [
            text.translate(_PUNCTUATION_TO_SPACE)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        words = cls.split(pc.ascii_lower(pa.array(cleaned, pa.large_string())))
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(words.distinct), r"[^\pL\pM\pN]+", ""
        )
        return cls(normalized, words.codes, words.offsets).only(
            pc.match_substring_regex(normalized, r"\pL")
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def only(self, mask: pa.BooleanArray) -> "Words":
        """Filter each text to the words selected by ``mask``, a boolean mask over ``distinct``."""
        keep = mask.to_numpy(zero_copy_only=False)[self.codes]
        dropped_before = np.searchsorted(np.flatnonzero(~keep), self.offsets)
        return Words(self.distinct, self.codes[keep], self.offsets - dropped_before)

    def ahead(self, distance: int) -> np.ndarray:
        """Return the code ``distance`` positions after each word, like SQL ``lead``, or -1 past the end of its text."""
        codes = np.roll(self.codes, -distance)
        for from_end in range(1, distance + 1):
            codes[(self.offsets[1:] - from_end)[self.counts >= from_end]] = -1
        return codes


def offsets_of(counts: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the last axis in double precision. Empty segments sum to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((*values.shape[:-1], len(offsets) - 1))
    sums[..., non_empty] = np.add.reduceat(
        values, offsets[non_empty], axis=-1, dtype=np.float64
    )
    return sums


def concat_segments(
    parts: pa.Array, codes: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.Array:
    """Concatenate the byte strings ``parts[code]`` for each segment of ``codes``."""
    segments = pa.LargeListArray.from_arrays(offsets, parts.take(codes))
    return pc.binary_join(segments, pa.scalar(b"", parts.type))


def binary_to_numpy(strings: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Concatenate byte strings, skipping nulls, and interpret the result as an array of ``dtype``."""
    list_array = pa.LargeListArray.from_arrays(
        [0, len(strings)], strings.fill_null(b"")
    )
    return np.frombuffer(
        pc.binary_join(list_array, pa.scalar(b"", strings.type))[0].as_buffer(), dtype
    )


def numpy_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert each segment of ``values`` to a byte string."""
    buffers = [
        np.asarray(offsets, np.int64) * values.itemsize,
        np.ascontiguousarray(values).view(np.uint8),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to indices into a table of ``2 ** bits`` buckets."""
    return ((hashes * _ODD_MULTIPLIER) >> (64 - bits)).astype(np.int32)


def character_ngrams(
    words: pa.Array, orders: Sequence[int], bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash buckets of each word, padded with a space on both sides, and the per-word offsets."""
    padded = "".join(f" {word} " for word in words.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64) + 2
    remaining_chars = np.repeat(np.cumsum(lengths), lengths) - np.arange(
        len(code_points)
    )
    hashes = np.ones(len(code_points), np.uint64)
    buckets = {}
    for order in range(1, max(orders) + 1):
        hashes = hashes * _ODD_MULTIPLIER + np.roll(code_points, 1 - order)
        buckets[order] = to_buckets(hashes ^ (hashes >> 29), bits)
    fits_in_word = remaining_chars[:, None] >= np.array(orders)
    counts = sum(np.maximum(lengths - order + 1, 0) for order in orders)
    return np.column_stack([buckets[order] for order in orders])[
        fits_in_word
    ], offsets_of(counts)
