"""Tests for graph-based nearest neighbour search against brute force."""

import math
from itertools import batched
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from daybook.llm import neighbour_graph, neighbour_search, queries
from daybook.llm.blocks import (
    BlockStore,
    exchange_messages,
    filter_by_kind,
    pack_messages,
    unpack_messages,
)
from daybook.llm.neighbour_graph import build_graph
from daybook.llm.neighbour_search import (
    measure_recall,
    search_exact,
    search_graph,
    search_with_recall,
)
from daybook.llm.walking import CALLS, VISITS, GraphSearch
from daybook.sources.tables import create_local_df
from tests.llm.support import TABLE_SCHEMAS, get_executed_plan


def embeddings(spark, rows):
    return create_local_df(spark, rows, TABLE_SCHEMAS["embeddings"])


def brute_force_neighbours(vectors, query_ids):
    for query_id in sorted(query_ids):
        distances = (
            (math.dist(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
        )
        top_k = sorted(pair for pair in distances if pair[1] != query_id)[:10]
        for rank, (distance, vec_id) in enumerate(top_k, start=1):
            yield query_id, rank, vec_id, pytest.approx(distance, rel=1e-12)


def collect_sorted(neighbours_df):
    return [tuple(row) for row in neighbours_df.orderBy("query_id", "rank").collect()]


@pytest.fixture(scope="module")
def clusters(spark):
    """Return points in six clusters far from the origin, a three-block graph of the first 3000, and the held-out rows."""
    rng = np.random.default_rng(7)
    points = (
        1000
        + 30 * rng.normal(size=(6, 8))[np.arange(3050) % 6]
        + rng.normal(size=(3050, 8))
    ).astype(np.float32)
    embeddings_df = embeddings(spark, enumerate(points.tolist()))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(neighbour_graph, "BLOCK_NUMBERS", 8000)
        return (
            points,
            build_graph(embeddings_df.filter("vec_id < 3000"), degree=12),
            embeddings_df.filter("vec_id >= 3000"),
        )


def test_recall_and_scores_on_sample_embeddings(spark, large_data_dir):
    vectors = dict(
        spark.read.parquet(f"{large_data_dir}/embeddings.parquet")
        .select("vec_id", "embedding")
        .collect()
    )
    exact_pairs = {
        (row[0], row[2])
        for row in brute_force_neighbours(
            vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
        )
    }
    neighbours = queries.nearest_neighbours(spark, large_data_dir).collect()
    recall = len(
        exact_pairs & {(row.query_id, row.vec_id) for row in neighbours}
    ) / len(exact_pairs)
    assert recall >= 0.95 and neighbours[0].sample_recall == recall
    for row in neighbours:
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id]), rel=1e-12
        )


def test_nn_descent_converges_to_true_neighbours_mostly_in_same_block(clusters):
    points, graph, _ = clusters
    nodes = unpack_messages(graph.blocks.toArrow(), "nodes", graph.layout.node)
    adjacency = dict(
        zip(nodes["first_id"], nodes["first_id"][nodes["links"]], strict=True)
    )
    true_neighbours = {
        node: np.argsort(np.linalg.norm(points[:3000] - points[node], axis=1))[1:6]
        for node in range(300)
    }
    assert len(adjacency) == 3000 and max(map(len, adjacency.values())) <= 2 * 12 + 2
    assert (
        np.mean(
            [
                np.isin(nearest, adjacency[node])
                for node, nearest in true_neighbours.items()
            ]
        )
        > 0.9
    )
    assert min(graph.changed_shares[:-1]) > 0.02 >= graph.changed_shares[-1]
    assert (
        graph.layout.n_blocks == 3
        and np.mean(nodes["links"] // 1000 == np.arange(3000)[:, None] // 1000) > 0.7
    )


def test_narrow_beam_never_revisits_nodes_across_lanes_or_block_replicas(
    clusters, monkeypatch
):
    monkeypatch.setattr(neighbour_search, "_BEAM_PLACES_IN_A_LANE", 400)
    monkeypatch.setattr(neighbour_search, "_CALL_BYTES_IN_A_TASK", 7000)
    (_, graph, queries_df), visits, original_keep = clusters, [], BlockStore.keep

    def spy_keep(store, messages_df):
        stored_df = original_keep(store, messages_df)
        for calls_row, visits_row in batched(
            sorted(filter_by_kind(stored_df, CALLS, VISITS).collect()), 2
        ):
            call_records = np.frombuffer(
                calls_row.records, GraphSearch(graph.layout, 8, 20, 11)._call
            )
            pairs = zip(
                call_records["walker"].repeat(call_records["n_visits"]),
                np.frombuffer(visits_row.records, "<u2"),
                strict=True,
            )
            visits.extend((calls_row.sender, calls_row.block, *pair) for pair in pairs)
        return stored_df

    monkeypatch.setattr(BlockStore, "keep", spy_keep)
    exact_df = search_exact(graph, queries_df)
    assert measure_recall(search_graph(graph, queries_df, beam=20), exact_df) >= 0.95
    assert measure_recall(exact_df.filter("rank <= 4"), exact_df) == 0.4
    assert 50 * 20 < len(set(visits)) == len(visits) < 50 * 500


def test_beam_widens_until_sample_reaches_target_recall(spark):
    points = np.random.default_rng(8).normal(size=(300, 40)).astype(np.float32)
    embeddings_df = embeddings(spark, enumerate(points.tolist()))
    result = search_with_recall(
        build_graph(embeddings_df, degree=2, settled_share=1),
        embeddings_df.filter("vec_id < 12"),
        beam=11,
    )
    *earlier_recalls, final_recall = result.recall_by_beam.values()
    exact_pairs = {
        (row[0], row[2])
        for row in brute_force_neighbours(dict(enumerate(points.tolist())), range(12))
    }
    assert (
        max(earlier_recalls)
        < 0.95
        <= final_recall
        == len(exact_pairs & {row[::2] for row in result.neighbours.collect()}) / 120
    )


def test_stored_blocks_join_without_shuffle_and_replace_previous_version(spark):
    def emit_message(block, _):
        return [pack_messages(block, "note", np.zeros(1, np.uint8))]

    store = BlockStore("successive", 3)
    initial_df = store.pack(spark.range(3).selectExpr("id AS block"), emit_message)
    superseded_file = initial_df.inputFiles()[0]
    blocks_df = store.keep(initial_df)
    assert (
        get_executed_plan(exchange_messages(blocks_df, blocks_df, emit_message)).count(
            "Exchange"
        )
        == 1
        and blocks_df.count() == 3
    )
    assert [
        Path(urlparse(file).path).exists()
        for file in (superseded_file, blocks_df.inputFiles()[0])
    ] == [False, True]
    assert spark.catalog.listTables() == []


def test_handles_invalid_vectors_duplicate_vectors_ties_and_duplicate_rows(spark):
    valid_vectors = {
        0: [1.0, 1.0],
        1: [1.0, 2.0],
        2: [2.0, 1.0],
        3: [1.0],
        -4: [2.0**100, 1.0],
    }
    valid_vectors |= dict.fromkeys(range(100, 400), [5.0, 5.0])
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        (0, [1.0, 1.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    embeddings_df = embeddings(spark, rows).selectExpr(
        "*", "0 AS node", "0 AS vector", "0 AS score"
    )
    queries_df = embeddings_df.filter("vec_id < 101 OR vec_id = 399")
    graph = build_graph(embeddings_df)
    expected = list(
        brute_force_neighbours(
            valid_vectors | {3: [1.0, 0.0]}, [-4, 0, 1, 2, 3, 100, 399]
        )
    )
    assert (
        graph.layout.n_nodes == 6
        and collect_sorted(search_graph(graph, queries_df)) == expected
    )
    assert collect_sorted(search_exact(graph, queries_df)) == expected
    with pytest.raises(ValueError, match="k must"):
        search_graph(graph, queries_df, k=11)


@pytest.mark.parametrize("n_rows", [1, 3])
def test_returns_all_other_rows_when_fewer_than_k(spark, n_rows):
    vectors = {vec_id: [1.0 + vec_id] for vec_id in range(n_rows)}
    embeddings_df = embeddings(spark, vectors.items())
    assert collect_sorted(
        search_graph(build_graph(embeddings_df), embeddings_df)
    ) == list(brute_force_neighbours(vectors, vectors))
