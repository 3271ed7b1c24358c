"""Tests for tokenization against the tokenizers library and for best-two-fit bin packing against brute force."""

import math
import os
import random
import struct
import zlib
from itertools import combinations, groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daybook.llm import queries
from daybook.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from daybook.llm.tokenizing import tokenize_into_pieces
from daybook.sources.tables import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, make_documents

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECES_DDL = "doc_id bigint, piece int, length bigint"


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows, tokenizer_name, max_length):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(token_ids), max_length):
            piece = token_ids[start : start + max_length]
            yield doc_id, start // max_length, start, len(piece), struct.pack(
                f"<{len(piece)}I", *piece
            )


def reference_best_two_fit(sizes, capacity):
    remaining = sorted(sizes, reverse=True)
    while remaining:
        current_bin = []
        for size in list(remaining):
            if sum(current_bin) + size <= capacity:
                current_bin.append(size)
                remaining.remove(size)
        swap_capacity = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= swap_capacity
        ]
        if pairs and len(current_bin) > 1:
            remaining.append(current_bin.pop())
            for size in max(pairs, key=sum):
                current_bin.append(size)
                remaining.remove(size)
            remaining.sort(reverse=True)
        yield current_bin


def packed_sizes(sizes, capacity):
    return [
        [sizes[item] for item in bin_items]
        for bin_items in best_two_fit(sizes, capacity)
    ]


def count_sequences(rows, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sorted_rows = sorted(
        rows, key=lambda row: (row.sequence_id, row.offset, row.length or 0)
    )
    for _, pieces in groupby(sorted_rows, key=lambda row: row.sequence_id):
        end_offset = 0
        for piece in pieces:
            assert piece.offset == end_offset
            end_offset += piece.length or 0
        assert end_offset <= capacity
    return len({row.sequence_id for row in rows})


def test_swap_uses_fewer_bins_than_greedy_packing():
    assert packed_sizes([4, 4, 3, 3, 3, 3], 10) == [[4, 3, 3], [4, 3, 3]]


@given(st.lists(st.integers(1, 30), max_size=25))
@settings(max_examples=400, derandomize=True, database=None)
def test_bins_match_reference_implementation(sizes):
    assert packed_sizes(sizes, 30) == list(reference_best_two_fit(sizes, 30))
    assert sorted(
        item for bin_items in best_two_fit(sizes, 30) for item in bin_items
    ) == list(range(len(sizes)))


@pytest.mark.parametrize("size", [-1, 11])
def test_rejects_out_of_range_lengths(size):
    with pytest.raises(ValueError, match="from 0 to 10"):
        packed_sizes([size], 10)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_piece_token_ids_match_tokenizer(spark, name):
    rng = random.Random(3)
    fragments = [
        *"abstdZé.,;:!?' \n1\xa0́İΣ-",
        "the",
        "'s",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    fuzz_texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        *("a " * n_words for n_words in (126, 127, 128, 255)),
    ]
    actual = (
        tokenize_into_pieces(
            make_documents(spark, texts), get_tokenizer_path(name), 128, 1
        )
        .orderBy("doc_id", "piece")
        .collect()
    )
    assert actual == list(expected_pieces(enumerate(texts), name, 128))


def test_packing_is_near_optimal_on_sample_documents(spark, data_dir):
    actual = (
        queries.packed_sequences(spark, data_dir).orderBy("doc_id", "piece").collect()
    )
    doc_rows = sorted(
        queries.read_documents(spark, data_dir).select("doc_id", "text").collect()
    )
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(doc_rows, WORD_TOKENIZER, 4096)
    ]
    assert [row[:5] for row in actual] == expected
    assert (
        count_sequences(actual, 4096)
        <= math.ceil(sum(row.length for row in actual) / 4096) + 1
    )


def test_packing_is_independent_of_partitioning_with_skewed_lengths(spark):
    pieces_df = spark.range(6000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 3 = 0, 37, id % 60 + 1) AS length"
    )
    first, second = (
        sorted(pack_pieces(pieces_df.repartition(n), 100, pool_size=500).collect())
        for n in (2, 7)
    )
    assert (
        first == second
        and len(first) == 6000
        and len({row.sequence_id >> 32 for row in first}) == 12
    )
    assert count_sequences(first, 100) < 1.04 * sum(row.length for row in first) / 100


def test_handles_nulls_duplicate_rows_and_column_name_collisions(spark):
    pieces_df = create_local_df(
        spark, [(1, 0, 6), (1, 0, 6), (None, None, 4), (2, 0, None)], PIECES_DDL
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr(
            "*", "'mine' AS pool", "'mine' AS row_id", "'stale' AS OFFSET"
        ),
        10,
    )
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        "pool",
        "row_id",
        "sequence_id",
        "offset",
    ]
    assert packed_df.count() == 4 and count_sequences(packed_df.collect(), 10) == 2
    assert pack_pieces(pieces_df.limit(0), 10).isEmpty()


def test_sequences_contain_each_piece_at_its_offset(spark):
    docs = make_documents(
        spark, ["one two three " * n for n in range(12)], [None, 1, 1, *range(2, 11)]
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(docs, get_tokenizer_path(WORD_TOKENIZER), 16, 1), 16
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.token_ids[4 * piece.offset :].startswith(piece.token_ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
    assert sum(len(row.token_ids) for row in sequences.values()) == 4 * sum(
        3 * n + 1 for n in range(12)
    )
