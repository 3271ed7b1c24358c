"""Tests for importance resampling against a reference implementation that uses zlib's CRC-32."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from daybook.llm import queries, queries_sql
from daybook.llm.importance import (
    HashedNgrams,
    sample_by_weight,
    fit_importance,
    resample,
    add_importance_weights,
)
from daybook.llm.span_crc import BLOCK_BYTES, span_crc32
from daybook.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_column_operator_contract,
    connect,
    make_documents,
    random_text,
    write_corpus,
)
from tests.support import assert_matches_sql


def reference_buckets(text, features):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    ngrams = (
        words[start : start + n]
        for n in range(1, features.max_words + 1)
        for start in range(len(words) - n + 1)
    )
    return [zlib.crc32(b" ".join(ngram)) % features.n_buckets for ngram in ngrams]


def reference_gumbel_noise(doc_id):
    hash_value = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 2**32)))


def test_span_crc32_matches_zlib_for_overlapping_spans_of_any_length():
    data = random.Random(1).randbytes(300_000)
    lengths = np.array([*range(1, 5 * BLOCK_BYTES + 2), 1024 * BLOCK_BYTES, 299_000])
    starts = np.arange(len(lengths))
    expected = [
        zlib.crc32(data[start : start + length])
        for start, length in zip(starts, lengths, strict=True)
    ]
    assert (
        span_crc32(np.frombuffer(data, np.uint8), starts, starts + lengths).tolist()
        == expected
    )
    assert span_crc32(np.zeros(9, np.uint8), starts[:0], starts[:0]).tolist() == []


def test_ranks_match_sql_on_sample_documents(spark, data_dir):
    ranks_df = queries.importance_ranks(spark, data_dir)
    assert_matches_sql(ranks_df, connect(data_dir), queries_sql.IMPORTANCE_RANKS)
    assert ranks_df.filter("rank IS NOT NULL").count() > 50


def test_ranks_match_sql_on_edge_cases_with_empty_target(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        documents=enumerate(
            [*EDGE_CASE_TEXTS, *(random_text(n, n) for n in range(15, 50))], -3
        ),
    )
    assert_matches_sql(
        queries.importance_ranks(spark, data_dir),
        connect(data_dir),
        queries_sql.IMPORTANCE_RANKS,
    )


@pytest.mark.parametrize(
    "features", [HashedNgrams(), HashedNgrams(3, 97)], ids=["words", "trigrams"]
)
def test_weights_match_reference_implementation(spark, features):
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(map(chr, range(300))),
        "A_b-C9 É",
        *(random_text(n, 40) for n in range(20)),
    ]
    target_texts = [None, random_text(1, 40), "long TEXT"]
    buckets = [reference_buckets(text, features) for text in texts]
    source_counts = Counter(sum(buckets, []))
    target_counts = Counter(
        sum((reference_buckets(text, features) for text in target_texts), [])
    )
    source_total = source_counts.total() + features.n_buckets
    target_total = target_counts.total() + features.n_buckets
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1)
                * source_total
                / ((source_counts[bucket] + 1) * target_total)
            )
        )
        for bucket in source_counts
    }
    docs = make_documents(spark, texts)
    model = fit_importance(docs, make_documents(spark, target_texts), features)
    for df in (docs, docs.coalesce(1)):
        actual = (
            add_importance_weights(df, model)
            .orderBy("doc_id")
            .select("n_features", "weight")
            .collect()
        )
        assert actual == [
            (len(doc_buckets), sum(map(log_ratios.get, doc_buckets)))
            for doc_buckets in buckets
        ]


def test_sampling_handles_ties_null_ids_duplicate_rows_and_extra_columns(spark):
    rows = [
        (doc_id, 20, -reference_gumbel_noise("" if doc_id is None else doc_id))
        for doc_id in (None, 1, 1, *range(2, 19))
    ]
    weighted_df = create_local_df(
        spark,
        [*rows, (99, 19, 10**9), (98, None, None)],
        "doc_id long, n_words long, weight long",
    )
    ranked_rows = sample_by_weight(
        weighted_df.selectExpr(
            "*", "'mine' AS row", "'mine' AS row_id", "'stale' AS rank"
        ),
        percent=24,
    ).collect()
    assert sorted((row.rank, row.doc_id) for row in ranked_rows if row.rank) == [
        (1, None),
        (2, 1),
        (3, 1),
        (4, 2),
    ]
    assert len(ranked_rows) == 22 and {
        (row.row, row.row_id) for row in ranked_rows
    } == {("mine", "mine")}
    assert [
        sample_by_weight(weighted_df, percent).filter("rank > 0").count()
        for percent in (0, 100)
    ] == [0, 20]


def test_resample_selects_documents_similar_to_target(spark):
    target_syllables = ("zu", "fa", "lo")
    texts = [
        random_text(n, 60, target_syllables) if n % 10 == 0 else random_text(n, 60)
        for n in range(200)
    ]
    docs = make_documents(spark, texts).selectExpr("*", "'mine' AS weight")
    sampled_df = resample(
        docs, make_documents(spark, [random_text("target", 5000, target_syllables)])
    )
    assert sorted(sampled_df.collect()) == [
        (n, texts[n], "mine") for n in range(0, 200, 10)
    ]


def test_add_importance_weights_satisfies_column_operator_contract(spark):
    model = fit_importance(
        make_documents(spark, ["some words"]), make_documents(spark, ["the same"])
    )
    assert_column_operator_contract(
        spark, lambda docs: add_importance_weights(docs, model), ["n_words", "weight"]
    )
