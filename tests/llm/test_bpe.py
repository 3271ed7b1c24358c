"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import hashlib
import os
import random
import struct

import pytest
import tiktoken

from daybook.llm import bpe, queries
from daybook.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_column_operator_contract,
    collect_by_id,
    make_documents,
)

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def expected_ids(vocabulary, texts):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return [packed(encoding.encode_ordinary(text or "")) for text in texts]


def assert_round_trip(spark, vocabulary, texts):
    actual = (
        bpe.decode(bpe.encode(make_documents(spark, texts), vocabulary), vocabulary)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.token_ids for row in actual] == expected_ids(vocabulary, texts)
    assert [row.decoded for row in actual] == [(text or "").encode() for text in texts]


def test_edge_case_texts_round_trip(spark, vocabulary):
    rng = random.Random(1)
    runs = [
        unit * length
        for unit in ("a", " ", "ab", "=", "é", "\n")
        for length in (*range(1, 35), 1023, 1024, 3001)
    ]
    characters = [
        chr(code_point)
        for code_point in (
            *range(0x370),
            *range(0x2000, 0x2070),
            *range(0x1F600, 0x1F620),
        )
    ]
    noise = ["".join(rng.choices(characters, k=200)) for _ in range(200)]
    runs.append("".join(rng.choice("-=_*.#") * rng.randint(1, 300) for _ in range(40)))
    assert_round_trip(
        spark,
        vocabulary,
        [*EDGE_CASE_TEXTS, *runs, *noise, "".join(rng.choices("etaoin", k=200_000))],
    )


def test_merges_leftmost_lowest_rank_pair_first(spark):
    vocabulary = bpe.Vocabulary.of(
        BYTE_VOCABULARY | {b"bc": 256, b"ab": 257, b"aa": 258, b"xyz": 300}, r"(\S)+| "
    )
    texts = ["abc", "aaa", "aaab", "xyz", "xyzx"]
    expected = [[97, 256], [258, 97], [258, 257], [300], [120, 121, 122, 120]]
    assert collect_by_id(
        bpe.encode(make_documents(spark, texts), vocabulary), "token_ids"
    ) == list(map(packed, expected))
    assert_round_trip(spark, vocabulary, texts)


def test_supports_arbitrary_rank_order(spark):
    rng = random.Random(2)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(150)
    )
    vocabulary = bpe.Vocabulary.of(
        BYTE_VOCABULARY | {token: rank for rank, token in enumerate(tokens, start=256)}
    )
    assert_round_trip(
        spark,
        vocabulary,
        ["".join(rng.choices("abc", k=length)) for length in range(1, 1500, 7)],
    )


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    values = [
        None,
        b"",
        b"\x01\x00\x00",
        packed([0, 50256]),
        packed([2**32 - 1]),
        packed([0]),
    ]
    tokens_df = create_local_df(
        spark, enumerate(values), "doc_id bigint, token_ids binary"
    )
    for df in (tokens_df, tokens_df.coalesce(1)):
        assert collect_by_id(bpe.decode(df, vocabulary), "decoded") == [
            None,
            b"",
            None,
            None,
            None,
            b"!",
        ]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256"):
        bpe.Vocabulary.of({b"a": 0})


def test_encode_satisfies_column_operator_contract(spark, vocabulary):
    assert_column_operator_contract(
        spark, lambda docs: bpe.encode(docs, vocabulary, True), ["token_ids", "decoded"]
    )


def test_sample_documents_match_tiktoken(spark, data_dir, vocabulary):
    texts = collect_by_id(queries.read_documents(spark, data_dir), "text")
    expected = [
        (
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in zip(texts, expected_ids(vocabulary, texts), strict=True)
    ]
    assert (
        queries.token_round_trips(spark, data_dir)
        .orderBy("doc_id")
        .drop("doc_id")
        .collect()
        == expected
    )
