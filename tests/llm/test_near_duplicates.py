"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from daybook.llm import mixed_buckets, prefix_index, queries, queries_sql, verification
from daybook.llm.components import connected_components
from daybook.llm.minhash import MinHash, prune_candidate_pairs
from daybook.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from daybook.llm.text import with_text_columns
from daybook.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    connect,
    make_documents,
    random_text,
    split_words,
)
from tests.support import assert_matches_sql, setting


def shingles(text):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def reference_connected_components(n_nodes, edges):
    roots = list(range(n_nodes))
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots


def brute_force_edges(texts):
    pairs = combinations(enumerate(map(shingles, texts)), 2)
    return [
        (a, b)
        for (a, shingles_a), (b, shingles_b) in pairs
        if shingles_a
        and 4 * len(shingles_a & shingles_b) >= 3 * len(shingles_a | shingles_b)
    ]


def brute_force_clusters(texts):
    roots = reference_connected_components(len(texts), brute_force_edges(texts))
    return [
        (doc_id, len(shingles(texts[doc_id])), root, doc_id == root)
        for doc_id, root in enumerate(roots)
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(["this", "that", "other"])
    return " ".join(words)


def make_near_duplicate_texts():
    """Return edited copies above and below the threshold, texts with a shared prefix, and a chain of overlapping texts."""
    rng = random.Random(4)
    chain_words = random_text("chain", 400).split()
    texts = [
        apply_random_edits(random_text("base", 150), rng.randint(1, 8), rng)
        for _ in range(150)
    ]
    texts += [
        f"{random_text('passage', 80)} {random_text(n, rng.randint(8, 60))}"
        for n in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 74]) for start in range(0, 320, 10)]
    rng.shuffle(texts)
    return texts


def make_numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def test_near_duplicates_match_sql_on_sample_documents(spark, data_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, data_dir),
        connect(data_dir),
        queries_sql.NEAR_DUPLICATES,
    )


def test_large_groups_edge_cases_and_threshold_match_brute_force_across_batches(spark):
    at_threshold = [make_numbered_words(0, 304), make_numbered_words(0, 404)]
    below_threshold = [make_numbered_words(1000, 1303), make_numbered_words(1000, 1404)]
    short_texts = ["A b", "a  B\n", "a b c", "É", "é", "a b a b a b a", "b a b a b a"]
    texts = [
        *make_near_duplicate_texts(),
        *at_threshold,
        *below_threshold,
        *short_texts,
        *EDGE_CASE_TEXTS * 2,
        *["copy of a copy"] * 150,
    ]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "25"):
        actual = (
            near_duplicate_groups(make_documents(spark, texts))
            .orderBy("doc_id")
            .collect()
        )
    assert actual == brute_force_clusters(texts)
    assert [
        actual[texts.index(text)].kept for text in (*at_threshold, *below_threshold)
    ] == [True, False, True, True]


def test_tiled_comparison_alone_finds_all_edges(spark, monkeypatch):
    monkeypatch.setattr(mixed_buckets, "_TILE_SIDE", 8)
    texts = list(dict.fromkeys(make_near_duplicate_texts()))
    minhash = MinHash()
    docs = make_documents(spark, texts)
    sketches_df = with_text_columns(
        docs, minhash.sketch, "n_shingles bigint, fingerprint binary, signature binary"
    )
    empty_roots_df = create_local_df(spark, [], "node bigint, root bigint")
    docs_with_duplicates = docs.union(docs.filter("doc_id % 3 = 0"))
    edges_df = mixed_buckets.find_cross_group_links(
        sketches_df.drop("text", "fingerprint"),
        empty_roots_df,
        docs_with_duplicates,
        minhash,
    )
    assert sorted(
        tuple(sorted(edge)) for edge in edges_df.collect()
    ) == brute_force_edges(texts)


def test_verifies_few_pairs_for_large_group_with_near_misses(spark, monkeypatch):
    rng = random.Random(5)
    base_text = random_text("base", 200)
    pair_counts = []
    original_in_cells = verification._in_cells

    def spy_in_cells(pairs_df, df):
        if "text" in df.columns:
            pair_counts.append(pairs_df.count())
        return original_in_cells(pairs_df, df)

    monkeypatch.setattr(verification, "_in_cells", spy_in_cells)
    texts = [apply_random_edits(base_text, 1, rng) + f" {n}" for n in range(1500)] + [
        apply_random_edits(base_text, 10, rng) for _ in range(200)
    ]
    group_rows = (
        near_duplicate_groups(make_documents(spark, texts))
        .filter("doc_id < 1500")
        .collect()
    )
    assert {row.component_id for row in group_rows} == {0} and sum(
        pair_counts
    ) < 15 * len(texts)


def test_comparisons_scale_linearly_with_group_size_and_near_misses(spark, monkeypatch):
    minhash = MinHash()
    base_words = random_text("base", 200).split()
    pair_counts = []

    def count_pairs(tiles_df, *_):
        side_counts = F.expr("count_if(block = low) AS n"), F.expr(
            "count_if(block = high) AS m"
        )
        tile_sizes_df = tiles_df.groupBy("bucket", "low", "high").agg(*side_counts)
        pair_counts.append(
            tile_sizes_df.selectExpr(
                "sum(if(low = high, n * (n - 1) div 2, n * m))"
            ).first()[0]
        )

    monkeypatch.setattr(mixed_buckets, "_surviving_parcels", count_pairs)
    monkeypatch.setattr(mixed_buckets, "confirm", lambda *_: None)
    for group_size in (300, 600):
        # Texts with 36 unique words have 0.69 similarity to the group and to each other. The last text does match the group.
        unique_word_counts = [2] * group_size + [36] * group_size + [26]
        texts = [
            " ".join(
                [
                    *base_words[:-n_unique],
                    make_numbered_words(50 * n, 50 * n + n_unique),
                ]
            )
            for n, n_unique in enumerate(unique_word_counts)
        ]
        docs = make_documents(spark, texts)
        sketches_df = with_text_columns(
            docs,
            minhash.sketch,
            "n_shingles bigint, fingerprint binary, signature binary",
        )
        roots_df = spark.range(1, group_size).selectExpr("id AS node", "0L AS root")
        mixed_buckets.find_cross_group_links(
            sketches_df.drop("text", "fingerprint"), roots_df, docs, minhash
        )
    assert 300 <= pair_counts[0] < 10 * 300 and pair_counts[1] <= 2.1 * pair_counts[0]


def test_common_shingle_does_not_cause_partition_skew(spark):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "id AS component_id", "concat('a b c d e ', id) AS text"
    )
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "500"),
    ):
        partition_counts = (
            prefix_index._shared_shingles(docs, MinHash())
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert (
        sum(row[1] for row in partition_counts) == 40_000
        and max(row[1] for row in partition_counts) < 12_000
    )


def test_pruning_thresholds_match_beta_posterior():
    minhash = MinHash(miss_probability=1e-3)
    min_matches = minhash.fewest_matches()
    similarity = np.linspace(0, 1, 400_001)

    def mass_above_threshold(matches, n):
        density = similarity**matches * (1 - similarity) ** (n - matches)
        return density[similarity >= 0.75].sum() / density.sum()

    for n, matches in min_matches.items():
        assert (
            mass_above_threshold(matches - 1, n)
            < 1e-3 / 2 / len(min_matches)
            <= mass_above_threshold(matches, n)
        )
    assert (
        max(min_matches) == minhash.n_hashes
        and (1 - 0.75**5) ** minhash.n_bands <= 1e-3 / 2
    )


@pytest.mark.parametrize(
    ("n_shared", "least", "most"), [(60, 0.95, 1), (25, 0, 0.01)], ids=["linked", "far"]
)
def test_banding_and_pruning_pass_rate_is_within_bounds(n_shared, least, most):
    minhash = MinHash(miss_probability=0.05)
    starts = range(0, 200_000, 200)
    texts = [
        make_numbered_words(start + shift, start + shift + 74)
        for shift in (0, 70 - n_shared)
        for start in starts
    ]
    signatures = minhash.matrix(minhash.sketch(pa.array(texts))[2])
    candidates = np.flatnonzero(
        np.equal(*minhash.buckets(signatures).reshape(2, len(starts), -1)).any(axis=1)
    )
    retained_pairs = prune_candidate_pairs(
        signatures, candidates, candidates + len(starts), minhash.fewest_matches()
    )
    assert least <= len(retained_pairs) / len(starts) <= most
    match_rate = np.equal(*signatures.reshape(2, -1)).mean()
    assert math.isclose(match_rate, n_shared / (140 - n_shared), abs_tol=0.01)


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    chain_nodes = random.Random(6).sample(range(200), 200)
    edges = [
        *zip(chain_nodes, chain_nodes[1:], strict=False),
        *((299, leaf) for leaf in range(200, 299)),
        (301, 300),
        (300, 301),
    ]
    actual = connected_components(
        create_local_df(spark, [*edges, (302, 302), (None, 5)], "a bigint, b bigint")
    ).collect()
    assert sorted(actual) == [
        (node, root)
        for node, root in enumerate(reference_connected_components(303, edges))
        if node != root
    ]


def test_drop_near_duplicates_preserves_extra_columns_null_ids_and_repeated_rows(spark):
    docs = make_documents(
        spark, ["same text"] * 5 + [None, None], [-3, -3, 2, 2, None, 8, 9]
    )
    deduplicated_df = drop_near_duplicates(
        docs.selectExpr("*", "false AS kept", "'mine' AS signature", "0 AS spare_0")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "kept", "signature", "spare_0"]
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        -3,
        -3,
        8,
        9,
    ]


def test_rejects_invalid_miss_probability():
    with pytest.raises(ValueError, match="between 0 and 1"):
        MinHash(miss_probability=0)
