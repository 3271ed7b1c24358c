"""Encode texts with a byte-level tokenizer (A) and a SentencePiece model (B), encoding each distinct word once.

Texts are split into segments at boundaries that are safe for both tokenizers: A's split pattern ends a piece
there, and no token of B spans the two adjacent bytes. Concatenating the segments' token ids therefore gives
the same result as encoding the whole text.
"""

import string
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from daybook.llm.text import concat_segments, offsets_of
from daybook.llm.tokenizing import pack_ids

_MAX_CACHED_SEGMENTS = 400_000
_MAX_CACHED_SEGMENT_BYTES = 64
_SPACE_MARK = "\u2581"
# B prepends a space to its input. This sentinel, which never merges with other characters, absorbs that space.
_BUFFER = "\n"
# Bytes that a byte-level vocabulary maps to themselves; the rest map to U+0100 and up, in order.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class TokenizerPair:
    """Two serialised tokenizers, their token bytes by id, and a lookup table of byte pairs that are safe to split."""

    a_definition: str
    b_definition: bytes
    a_tokens: pa.Array
    b_tokens: pa.Array
    may_cut: np.ndarray

    @classmethod
    def from_files(
        cls, byte_level_file: str, sentencepiece_file: str
    ) -> "TokenizerPair":
        """Load a ``tokenizers`` JSON file and a SentencePiece model. Neither may normalise its input."""
        definitions = (
            Path(byte_level_file).read_text(encoding="utf-8"),
            Path(sentencepiece_file).read_bytes(),
        )
        a, b = _load(*definitions)
        unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_decoder = dict(enumerate(unprintable, start=0x100))
        a_tokens = [
            a.id_to_token(token_id).translate(byte_decoder).encode("latin-1", "replace")
            for token_id in range(a.get_vocab_size())
        ]
        b_tokens = [
            (
                bytes.fromhex(piece[3:5])
                if b.is_byte(token_id)
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for token_id, piece in enumerate(b.id_to_piece(list(range(len(b)))))
        ]
        regular_tokens = [
            token
            for i, token in enumerate(b_tokens)
            if not (b.is_control(i) or b.is_unknown(i))
        ]
        if b.normalize(
            f"{_BUFFER}  \ufb01"
        ) != f"{_SPACE_MARK}{_BUFFER}{_SPACE_MARK * 2}\ufb01" or any(
            len(token) > 1 and _BUFFER.encode() in token for token in regular_tokens
        ):
            raise ValueError(
                "the SentencePiece model must add a space, change nothing else and keep line feeds apart"
            )
        token_arrays = (
            pa.array(tokens, pa.large_binary()) for tokens in (a_tokens, b_tokens)
        )
        return cls(*definitions, *token_arrays, _build_safe_split_table(regular_tokens))


class PairEncoder(dict):
    """Per-task encoder that holds both loaded tokenizers and a bounded cache of packed ids for short segments."""

    def __init__(self, pair: TokenizerPair):
        self._may_cut = pair.may_cut.ravel()
        self._a, self._b = _load(pair.a_definition, pair.b_definition)
        self._a_token, self._b_token = (
            tokens.to_pylist().__getitem__ for tokens in (pair.a_tokens, pair.b_tokens)
        )
        self._n_buffer_ids = len(self._b.encode(_BUFFER))

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the packed token ids from A and B for each text, prefixed with a space.

        Both results are empty if the text is empty or either tokenizer fails to round-trip its bytes.
        """
        if len(self) > _MAX_CACHED_SEGMENTS:
            self.clear()
        prefixed = [
            text and b" " + text for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        text_starts = offsets_of(list(map(len, prefixed)))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        encoded = list(
            map(self.__getitem__, segments.dictionary.to_numpy(zero_copy_only=False))
        )
        codes_and_offsets = segments.indices, np.searchsorted(boundaries, text_starts)
        id_arrays = (
            pa.array([ids[side] for ids in encoded], pa.large_binary())
            for side in (0, 1)
        )
        a_ids, b_ids = (
            concat_segments(id_array, *codes_and_offsets).fill_null(b"")
            for id_array in id_arrays
        )
        return a_ids, b_ids

    def __missing__(self, segment: str) -> tuple[bytes | None, bytes | None]:
        a_ids = self._a.encode(segment, add_special_tokens=False).ids
        b_ids = self._b.encode(_BUFFER + segment)[self._n_buffer_ids :]
        data = segment.encode()
        is_lossless = (
            b"".join(map(self._a_token, a_ids))
            == data
            == b"".join(map(self._b_token, b_ids))
        )
        ids = (pack_ids(a_ids), pack_ids(b_ids)) if is_lossless else (None, None)
        if len(data) <= _MAX_CACHED_SEGMENT_BYTES:
            self[segment] = ids
        return ids


def _load(
    a_definition: str, b_definition: bytes
) -> tuple[Tokenizer, SentencePieceProcessor]:
    a = Tokenizer.from_str(a_definition)
    if a.normalizer or not (
        isinstance(a.pre_tokenizer, ByteLevel) and a.pre_tokenizer.use_regex
    ):
        raise ValueError(
            "the first tokenizer must be byte-level, with the usual split pattern and no normaliser"
        )
    a.pre_tokenizer, a.encode_special_tokens = ByteLevel(add_prefix_space=False), True
    a.no_truncation()
    a.no_padding()
    return a, SentencePieceProcessor(model_proto=b_definition)


def _build_safe_split_table(b_tokens: list[bytes]) -> np.ndarray:
    """Build a table of safe split points, indexed by the previous byte and the next byte.

    A splits where whitespace starts and between a letter and punctuation. Byte pairs in a token of B are excluded.
    """
    can_split = np.zeros((256, 256), bool)
    can_split[:, list(b" \n")] = True
    can_split[
        [
            chr(code_point).encode()[-1]
            for code_point in range(0x3001)
            if chr(code_point).isspace()
        ]
    ] = False
    can_split[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    for token in b_tokens:
        can_split[list(token[:-1]), list(token[1:])] = False
    return can_split
