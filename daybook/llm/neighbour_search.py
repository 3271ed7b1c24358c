"""Batched beam search over a nearest-neighbour graph, widening the beam until a target recall is met.

Queries are hash-partitioned and stored in the same way as the graph's blocks. Each iteration shuffles only the
requests to the blocks and their responses; see the ``walking`` module for both. Neither the graph nor the queries
are collected to the driver, except for the bounded query sample used for exact search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.blocks import BlockStore, exchange_messages, filter_by_kind
from daybook.llm.frames import broadcast_if_small, look_up, stage
from daybook.llm.neighbour_graph import NeighbourGraph
from daybook.llm.vectors import as_matrix, euclidean_distances, filter_valid_vectors
from daybook.llm.walking import CALLS, HITS, LEFT, VISITED, VISITS, WALKERS, GraphSearch
from daybook.sources.tables import create_local_df

MAX_EXACT_QUERIES = 4096

_BEAM_PLACES_IN_A_LANE = 1 << 15
# Number of nodes a query expands in its first iteration, nearest first. Doubles with each iteration.
_INITIAL_STRIDE = 16
# Blocks whose requests exceed this size are replicated, so a hot block is not handled by a single task.
_CALL_BYTES_IN_A_TASK = 64 << 20
_MAX_LISTED_BLOCKS = 1000
_HITS_DDL = "query_id bigint, node bigint, score double"


@dataclass(frozen=True)
class SearchResult:
    """The ``search_graph`` output for the final beam width, and the sampled recall for each width tried."""

    neighbours: DataFrame
    recall_by_beam: dict[int, float]


def search_with_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    sample_size: int = 200,
    beam: int = 256,
) -> SearchResult:
    """Run ``search_graph``, widening the beam until it reaches ``recall`` on ``sample_size`` sampled queries.

    The beam width is not capped. A beam as large as the graph is exhaustive, so the target is always reached.
    """
    if not 0 < recall < 1:
        raise ValueError("recall must lie between 0 and 1")
    entry_points = _starts(graph, queries)
    sample = entry_points.orderBy(F.xxhash64("query_id"), "query_id").limit(sample_size)
    exact = stage(
        search_exact(
            graph, sample.selectExpr("query_id AS vec_id", "vector AS embedding"), k
        ),
        "exact",
    )
    recall_by_beam = {}
    while True:
        neighbours = stage(_search(graph, entry_points, k, beam), "neighbours")
        recall_by_beam[beam] = measure_recall(neighbours, exact)
        if recall_by_beam[beam] >= recall or beam >= graph.layout.n_nodes:
            return SearchResult(neighbours, recall_by_beam)
        # -log(1 - recall) grows roughly in proportion to beam ** (2 / 3).
        log_miss_ratio = math.log1p(-recall) / math.log1p(
            -max(recall_by_beam[beam], 0.5)
        )
        beam = math.ceil(beam * max(1.25 * log_miss_ratio**1.5, 2))


def search_graph(
    graph: NeighbourGraph, queries: DataFrame, k: int = 10, beam: int = 256
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``queries`` must have ``vec_id`` and ``embedding``; other columns are ignored. Only queries that pass
    ``filter_valid_vectors`` are searched, and a query never matches its own id. The score is the double-precision
    Euclidean distance, with ties broken by the smaller id. The search is exhaustive if the graph is no larger than
    ``beam``. The result is empty if the graph or ``queries`` is empty.
    """
    return _search(graph, _starts(graph, queries), k, beam)


def search_exact(graph: NeighbourGraph, queries: DataFrame, k: int = 10) -> DataFrame:
    """Run the brute-force equivalent of ``search_graph`` in one scan, for up to ``MAX_EXACT_QUERIES`` queries."""
    layout = graph.layout
    query_table = filter_valid_vectors(queries).limit(MAX_EXACT_QUERIES + 1).toArrow()
    if len(query_table) > MAX_EXACT_QUERIES:
        raise ValueError(
            f"at most {MAX_EXACT_QUERIES} queries can be searched exactly at once"
        )
    query_ids = query_table["vec_id"].to_numpy()
    query_vectors = as_matrix(query_table["vector"], layout.width)

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            nodes = np.frombuffer(row["records"], layout.node)
            id_order = np.argsort(nodes["first_id"])
            n_best = min(k + 1, len(nodes))
            vectors = nodes["vector"][id_order]
            node_ids = row["block"] * layout.block_size + id_order
            best = np.empty((len(query_vectors), n_best), np.int64)
            scores = np.empty((len(query_vectors), n_best))
            for i, query_vector in enumerate(query_vectors):
                distances = euclidean_distances(vectors, query_vector)
                nearest = np.flatnonzero(
                    distances <= np.partition(distances, n_best - 1)[n_best - 1]
                )
                nearest = nearest[
                    np.argsort(distances[nearest], kind="stable")[:n_best]
                ]
                best[i], scores[i] = node_ids[nearest], distances[nearest]
            yield pa.record_batch(
                {
                    "query_id": query_ids.repeat(n_best),
                    "node": best.ravel(),
                    "score": scores.ravel(),
                }
            )

    return _rank_top_k(
        graph,
        stage(graph.blocks.mapInArrow(scan_blocks, _HITS_DDL), "nearest-nodes"),
        k,
    )


def measure_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the recall of ``approximate`` against ``exact``, counting distance ties as hits; 1 if ``exact`` is empty."""
    expected = exact.groupBy("query_id").agg(
        F.max("score").alias("farthest"), F.count("*").alias("n_wanted")
    )
    hits = F.count_if(F.col("score") <= F.col("farthest")).alias("n_found")
    hit_counts = (
        expected.join(approximate, "query_id", "left")
        .groupBy("query_id", "n_wanted")
        .agg(hits)
    )
    return hit_counts.selectExpr(
        "coalesce(sum(least(n_found, n_wanted)) / sum(n_wanted), 1D)"
    ).first()[0]


def _starts(graph: NeighbourGraph, queries: DataFrame) -> DataFrame:
    """Return ``query_id``, ``vector`` and an entry ``node`` with the same vector hash, if the graph has one."""
    hashed = filter_valid_vectors(queries).selectExpr(
        "vec_id AS query_id", "vector", "xxhash64(vector) AS fingerprint"
    )
    node_by_hash = graph.nodes.groupBy(F.xxhash64("vector").alias("fingerprint")).agg(
        F.min("node").alias("node")
    )
    return stage(
        look_up(hashed, node_by_hash, "fingerprint", "query_id", "left"), "queries"
    )


def _search(graph: NeighbourGraph, queries: DataFrame, k: int, beam: int) -> DataFrame:
    if not 1 <= k <= min(graph.max_results, beam - 1):
        raise ValueError(
            f"k must be at least 1, below the beam, and at most the graph's {graph.max_results}"
        )
    layout = graph.layout
    n_queries, width = queries.selectExpr(
        "count(*)", f"greatest(max(size(vector)), {layout.width})"
    ).first()
    n_partitions = -(-n_queries * min(beam, layout.n_nodes) // _BEAM_PLACES_IN_A_LANE)
    if not n_partitions:
        return _rank_top_k(
            graph, create_local_df(queries.sparkSession, [], _HITS_DDL), k
        )

    search = GraphSearch(layout, width, beam, k + 1)
    store = BlockStore("walks", n_partitions)
    stride = _INITIAL_STRIDE
    partitions = store.pack(
        queries.withColumn(
            "block", F.pmod(F.xxhash64("query_id"), F.lit(n_partitions))
        ),
        search.start,
    )
    while (
        hits := _process_requests(
            graph, filter_by_kind(partitions, CALLS, VISITS), search
        )
    ) is not None:
        state = filter_by_kind(partitions, WALKERS, LEFT, HITS, VISITED)
        partitions = store.keep(
            exchange_messages(state, hits, partial(search.advance, stride=stride))
        )
        stride = min(2 * stride, beam)

    final_state = filter_by_kind(partitions, WALKERS, LEFT).groupBy("sender")
    candidates = stage(
        final_state.applyInArrow(
            lambda partition: search.nearest(partition), _HITS_DDL
        ),
        "nearest-nodes",
    )
    store.release()
    return _rank_top_k(graph, candidates, k)


def _process_requests(
    graph: NeighbourGraph, requests: DataFrame, search: GraphSearch
) -> DataFrame | None:
    """Return the hits for ``requests``, or None if it is empty. If few blocks are requested, only those are read."""
    loads = requests.groupBy("block").agg(
        F.ceil(F.sum(F.length("records")) / _CALL_BYTES_IN_A_TASK).alias("n_copies")
    )
    top_loads = loads.orderBy(F.desc("n_copies")).limit(_MAX_LISTED_BLOCKS).collect()
    blocks = graph.blocks
    if not top_loads:
        return None
    if len(top_loads) < min(graph.layout.n_blocks, _MAX_LISTED_BLOCKS):
        blocks = blocks.filter(F.col("sender").isin([load.block for load in top_loads]))
    if top_loads[0].n_copies == 1:
        return exchange_messages(blocks, requests, search.visit)

    hot_blocks = broadcast_if_small(
        stage(loads.filter("n_copies > 1"), "crowded-blocks"), graph.layout.n_blocks
    )
    replicas = blocks.join(hot_blocks, "block").withColumn(
        "copy", F.explode(F.expr("sequence(0L, n_copies - 1)"))
    )
    salted = requests.join(hot_blocks, "block").withColumn(
        "copy", F.col("sender") % F.col("n_copies")
    )
    unsalted = requests.join(hot_blocks, "block", "left_anti").select(requests.columns)
    return exchange_messages(blocks, unsalted, search.visit).union(
        exchange_messages(replicas, salted, search.visit, "copy")
    )


def _rank_top_k(graph: NeighbourGraph, candidates: DataFrame, k: int) -> DataFrame:
    joined = look_up(
        candidates, graph.nodes.select("node", "vec_ids"), "node", "query_id"
    )
    scored = joined.selectExpr(
        "query_id", "explode(vec_ids) AS vec_id", "score"
    ).filter("vec_id != query_id")
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
        .alias("rank")
    )
    return scored.select("query_id", rank, "vec_id", "score").filter(F.col("rank") <= k)
