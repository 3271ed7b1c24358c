"""Byte-level byte-pair encoding (BPE) and decoding, vectorized with numpy.

Each chunk of texts is pre-tokenized, and its distinct pieces are bucketed by length into padded matrices. In each
iteration every row merges its leftmost lowest-ranked pair, looked up in a hash table; the matrix then shrinks
by one column and drops its finished rows. Pieces too long for one row are split into overlapping windows.
Token ids are stored as little-endian unsigned 32-bit integers.
"""

import base64
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.text import (
    CHUNK_BYTES,
    binary_to_numpy,
    numpy_to_binary,
    chunks,
    concat_segments,
    offsets_of,
    to_buckets,
    with_text_columns,
)

# Pre-tokenization pattern of the public 50k vocabularies: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TOKEN_ID_DTYPE = np.dtype("<u4")

# Used both as padding and as the rank of an unmergeable pair; sorts after every valid rank.
_SENTINEL = np.iinfo(np.int32).max
_EMPTY_SLOT = np.iinfo(np.uint64).max
_MATRIX_WIDTHS = (0, 4, 8, 12, 16, 24, *(1 << power for power in range(5, 32)))
_WINDOW_BYTES, _WINDOW_STRIDE = 127, 96


@dataclass(frozen=True)
class PairTable:
    """An open-addressing hash table mapping a pair of adjacent tokens to the rank of the merged token."""

    keys: np.ndarray
    ranks: np.ndarray
    bits: int

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> "PairTable":
        entries = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        bits = len(entries).bit_length() + 2
        table = cls(
            np.full(1 << bits, _EMPTY_SLOT, np.uint64),
            np.full(1 << bits, _SENTINEL, np.int32),
            bits,
        )
        slots = to_buckets(
            np.array([key for key, _ in entries], np.uint64), bits
        ).tolist()
        for slot, (key, rank) in zip(slots, entries, strict=True):
            while table.keys[slot] != _EMPTY_SLOT:
                slot = (slot + 1) % len(table.keys)
            table.keys[slot], table.ranks[slot] = key, rank
        return table

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, resolving collisions with vectorized linear probing."""
        query_keys = (left.astype(np.uint64) << 32 | right.astype(np.uint64)).ravel()
        slots = to_buckets(query_keys, self.bits)
        pending = np.arange(len(query_keys))
        while len(pending):
            slot_keys = self.keys[slots[pending]]
            pending = pending[
                (slot_keys != query_keys[pending]) & (slot_keys != _EMPTY_SLOT)
            ]
            slots[pending] = (slots[pending] + 1) % len(self.keys)
        return self.ranks[slots].reshape(left.shape)


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by rank, which is also the token id, and the pre-tokenization pattern."""

    tokens: pa.Array
    ranks: Mapping[bytes, int]
    pairs: PairTable
    pattern: str

    @classmethod
    def of(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        by_rank = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(map(by_rank.get, range(max(by_rank) + 2)), pa.large_binary())
        return cls(tokens, dict(ranks), PairTable.of(ranks), pattern)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a vocabulary file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Add or replace ``token_ids``, the packed token ids of the full ``text``. There are no special tokens.

    With ``round_trip``, the same pass also decodes the ids into the binary column ``decoded``. Null or empty
    text produces no ids. All rows, including duplicates, and all other columns are preserved; empty input gives
    empty output. Task memory scales with the longest text.
    """

    def encode_chunk(texts: pa.Array) -> list[pa.Array]:
        ids = _encode(texts, vocabulary)
        return [ids, _decode(ids, vocabulary)] if round_trip else [ids]

    ddl = "token_ids binary, decoded binary" if round_trip else "token_ids binary"
    return with_text_columns(docs_df, encode_chunk, ddl, 2 * CHUNK_BYTES)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded``, the bytes decoded from the packed ``token_ids``.

    The result is null if ``token_ids`` is null, ends in a truncated id, or contains an out-of-vocabulary id.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in chain.from_iterable(map(chunks, batches)):
            yield _decode(ids, vocabulary).cast(pa.binary())

    aligned_ids = F.when(
        F.length("token_ids") % TOKEN_ID_DTYPE.itemsize == 0, F.col("token_ids")
    )
    return df.withColumn("decoded", F.arrow_udf(decode_batches, "binary")(aligned_ids))


def token_count(ids_col: str) -> Column:
    return (F.length(ids_col) / TOKEN_ID_DTYPE.itemsize).cast("long")


def _encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    pattern = regex.compile(vocabulary.pattern)
    pretokenize = (
        (lambda text: [match[0] for match in pattern.finditer(text)])
        if pattern.groups
        else pattern.findall
    )
    pieces_by_text = [
        pa.array(pretokenize(text), pa.large_string()) for text in texts.to_pylist()
    ]
    pieces = pa.concat_arrays(pieces_by_text).dictionary_encode()
    ids = _encode_pieces(pieces.dictionary.cast(pa.large_binary()), vocabulary)
    return concat_segments(
        ids,
        pieces.indices,
        offsets_of([len(text_pieces) for text_pieces in pieces_by_text]),
    )


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Return the packed token ids of each piece. Pieces already in the vocabulary skip merging."""
    ids = pc.index_in(pieces, vocabulary.tokens).fill_null(-1).to_numpy()
    fits_window = pc.binary_length(pieces).to_numpy() <= _WINDOW_BYTES
    known, short, long = map(
        np.flatnonzero, (ids >= 0, (ids < 0) & fits_window, (ids < 0) & ~fits_window)
    )
    merged = _merge(pieces.take(short), vocabulary), _merge_in_windows(
        pieces.take(long).to_pylist(), vocabulary
    )
    encoded = pa.concat_arrays([_pack_ids(ids[known, None]), *merged])
    return encoded.take(np.argsort(np.concatenate([known, short, long])))


def _merge(pieces: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Apply BPE merges using one padded matrix per length bucket, and return the packed ids of each piece."""
    lengths = pc.binary_length(pieces).to_numpy()
    byte_ids = np.array(
        [vocabulary.ranks[bytes([byte])] for byte in range(256)], np.int32
    )
    indices, encoded = [lengths[:0]], [pieces[:0]]
    for min_length, width in pairwise(_MATRIX_WIDTHS):
        if len(bucket := np.flatnonzero((min_length <= lengths) & (lengths < width))):
            matrix = np.full((len(bucket), width), _SENTINEL, np.int32)
            matrix[np.arange(width) < lengths[bucket, None]] = byte_ids[
                binary_to_numpy(pieces.take(bucket), np.uint8)
            ]
            indices.append(bucket)
            encoded.append(_pack_ids(_merge_rows(matrix, vocabulary.pairs)))
    return pa.concat_arrays(encoded).take(np.argsort(np.concatenate(indices)))


def _merge_rows(ids: np.ndarray, pairs: PairTable) -> np.ndarray:
    """Merge each row until no mergeable pair remains. Rows must end in padding, which index -1 wraps around to."""
    merged, rows = np.full_like(ids, _SENTINEL), np.arange(len(ids))
    ranks = pairs.look_up(ids, np.roll(ids, -1, axis=1))
    while len(rows):
        width, merge_pos = ids.shape[1], ranks.argmin(axis=1)
        new_ids = ranks[np.arange(len(rows)), merge_pos]
        is_active = new_ids != _SENTINEL
        merged[rows[~is_active], :width] = ids[~is_active]
        keep_mask = is_active[:, None] & (np.arange(width) != merge_pos[:, None] + 1)
        rows, merge_pos, new_ids = (
            rows[is_active],
            merge_pos[is_active],
            new_ids[is_active],
        )
        ids, ranks = (
            matrix[keep_mask].reshape(len(rows), width - 1) for matrix in (ids, ranks)
        )
        row_idx = np.arange(len(rows))
        ids[row_idx, merge_pos] = new_ids
        ranks[row_idx, merge_pos] = pairs.look_up(new_ids, ids[row_idx, merge_pos + 1])
        ranks[row_idx, merge_pos - 1] = pairs.look_up(
            ids[row_idx, merge_pos - 1], new_ids
        )
    return merged


def _merge_in_windows(pieces: list[bytes], vocabulary: Vocabulary) -> pa.Array:
    """Encode long pieces in linear time; ``_merge`` takes one iteration per merge and would be quadratic.

    A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is, so the encodings of two
    overlapping windows can be spliced at any shared token. If they share none, as in a run of one repeated
    character, the second window is re-encoded from progressively earlier offsets in the first.
    """
    pending = {
        piece[pos : pos + _WINDOW_BYTES]
        for piece in pieces
        for pos in range(0, len(piece), _WINDOW_STRIDE)
    }
    cache, encoded, lengths = (
        {},
        dict.fromkeys(pieces),
        pc.binary_length(vocabulary.tokens).fill_null(0).to_numpy(),
    )
    while pending:
        for windows in chunks(pa.array(list(pending), pa.large_binary())):
            cache.update(
                zip(
                    windows.to_pylist(),
                    _merge(windows, vocabulary).to_pylist(),
                    strict=True,
                )
            )
        pending = set()
        encoded = {
            piece: ids or _join_windows(piece, cache, lengths, pending)
            for piece, ids in encoded.items()
        }
    return pa.array(map(encoded.get, pieces), pa.large_binary())


def _join_windows(
    piece: bytes, cache: Mapping[bytes, bytes], lengths: np.ndarray, pending: set[bytes]
) -> bytes | None:
    """Splice cached windows into the piece's packed ids, or add the missing windows to ``pending`` and return None.

    After a cache miss, scanning continues as if the piece started there, so many misses can be encoded in one batch.
    """
    ids, offsets = [], [0]
    for window_start in range(0, len(piece), _WINDOW_STRIDE):
        start = window_start
        end = min(window_start + _WINDOW_BYTES, len(piece))
        lookback = 4
        while offsets[-1] < end:
            if piece[start:end] not in cache:
                pending.add(piece[start:end])
                ids = []
                offsets = [window_start]
                start = window_start
            window_ids = np.frombuffer(cache[piece[start:end]], TOKEN_ID_DTYPE)
            window_offsets = list(
                accumulate(lengths[window_ids].tolist(), initial=start)
            )
            for i, span in enumerate(pairwise(window_offsets)):
                splice_idx = bisect_left(offsets, span[0])
                if (
                    start == offsets[0]
                    or tuple(offsets[splice_idx : splice_idx + 2]) == span
                ):
                    ids[splice_idx:], offsets[splice_idx:] = (
                        window_ids[i:].tolist(),
                        window_offsets[i:],
                    )
                    break
            start = offsets[max(len(ids) - lookback, 0)]
            lookback = 2 * lookback
    return None if offsets[0] else np.array(ids, TOKEN_ID_DTYPE).tobytes()


def _decode(packed: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    counts = pc.binary_length(packed).fill_null(0).to_numpy() // TOKEN_ID_DTYPE.itemsize
    # Clamp out-of-range ids to the last token, which is null and so makes the whole decoded text null.
    ids = np.minimum(
        binary_to_numpy(packed, TOKEN_ID_DTYPE), len(vocabulary.tokens) - 1
    )
    return pc.if_else(
        packed.is_valid(),
        concat_segments(vocabulary.tokens, ids, offsets_of(counts)),
        None,
    )


def _pack_ids(matrix: np.ndarray) -> pa.Array:
    """Strip the padding and serialize each row's token ids into one byte string."""
    is_token = matrix != _SENTINEL
    return numpy_to_binary(
        matrix[is_token].astype(TOKEN_ID_DTYPE), offsets_of(is_token.sum(axis=1))
    )
