"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import re
import struct
from collections.abc import Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from daybook.llm.text import (
    CHUNK_BYTES,
    Words,
    concat_segments,
    iter_chunk_slices,
    sanitize_text,
)

PIECE_DDL = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"

_ID_BYTES = 4
_MAX_CACHED_WORDS = 300_000
# A plain word is a sequence of Latin-1 letters with optional trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, (*range(0x80), *range(0xC0, 0x100)))))
_PUNCTUATION = '.,;:!?#$%&*)"'
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]*)")
# If this encodes the same whole and word by word, assume the tokenizer is uncased and encodes words independently.
_PROBE_TEXT = f" The quick,  brown\tfox's\r\n\n{_LETTERS}{_PUNCTUATION} don't\x0bcost $12.50;\x0cDéjà vu... \u0301 ΟΔΟΣ 中文 it?! "


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, eos_token_id: int
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) into ``PIECE_DDL`` rows using a ``tokenizers`` JSON file.

    Each text is encoded in full without special tokens, then ``eos_token_id`` is appended. Only documents
    longer than ``max_tokens`` are split, into full pieces and a remainder. ``start`` is the piece's token
    offset in its document, and ``token_ids`` are little-endian unsigned 32-bit integers.

    A null or empty text yields only the EOS token. Null ids are preserved, and duplicate rows produce
    duplicate pieces. Other columns are dropped, and empty input returns no rows. Task memory scales with
    the longest text.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    schema = to_arrow_schema(StructType.fromDDL(PIECE_DDL))

    def split_into_pieces(doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        for piece_index, start in enumerate(
            range(0, len(ids) // _ID_BYTES, max_tokens)
        ):
            piece = ids[start * _ID_BYTES : (start + max_tokens) * _ID_BYTES]
            yield doc_id, piece_index, start, len(piece) // _ID_BYTES, piece

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        packed_eos = pack_ids([eos_token_id])
        for batch in batches:
            encoder = encoder or _Encoder(tokenizer_json)
            for span in iter_chunk_slices(
                pc.binary_length(batch["text"]).to_numpy(), 4 * CHUNK_BYTES
            ):
                encoded = zip(
                    batch["doc_id"][span].to_pylist(),
                    encoder.encode(batch["text"][span]),
                    strict=True,
                )
                rows = [
                    row
                    for doc_id, ids in encoded
                    for row in split_into_pieces(doc_id, ids + packed_eos)
                ]
                yield pa.record_batch(list(zip(*rows, strict=True)), schema)

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(tokenize_batches, PIECE_DDL)


class _Encoder(dict):
    """Tokenizer wrapper that returns identical ids, caching them per word if the tokenizer discards whitespace."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._model = tokenizer.model
        self._by_word = False
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        if (
            tokenizer.normalizer
            and tokenizer.pre_tokenizer
            and not any(map(_PLAIN_WORD.fullmatch, added_tokens))
        ):
            pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
            self._alphabet = {
                ord(letter): pre_tokenize(letter)[0][0] for letter in _LETTERS
            }
            self._by_word = b"".join(
                self[word] for word in _PROBE_TEXT.split()
            ) == self._text(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self._by_word:
            return [self._text(text) for text in texts.to_pylist()]
        if len(self) > _MAX_CACHED_WORDS:
            self.clear()
        words = Words.split(texts)
        ids = pa.array(
            list(map(self.__getitem__, words.distinct.to_numpy(zero_copy_only=False))),
            pa.large_binary(),
        )
        return concat_segments(ids, words.codes, words.offsets).to_pylist()

    def __missing__(self, word: str) -> bytes:
        """Encode a word on a cache miss.

        Normalisation and pre-tokenization take two thirds of the tokenizer's time. Both are trivial for
        plain words, so those go directly to the model.
        """
        plain_match = _PLAIN_WORD.fullmatch(word)
        if plain_match and plain_match[2]:
            return self[plain_match[1]] + self[plain_match[2]]
        if plain_match and not word.islower():
            return self[word.lower()]
        if plain_match:
            tokens = self._model.tokenize(
                word if word.isascii() else word.translate(self._alphabet)
            )
            ids = pack_ids([token.id for token in tokens])
        else:
            ids = self._text(word)
        self[word] = ids
        return ids

    def _text(self, text: str) -> bytes:
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)
