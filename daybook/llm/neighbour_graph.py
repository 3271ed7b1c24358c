"""Build a nearest-neighbour graph with NN-descent.

Each iteration uses Spark joins to gather the neighbours and reverse neighbours of every node. These are
compared with one another, since a neighbour's neighbour is likely to be close, and each node keeps its nearest
candidates (Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic
Similarity Measures").

Nodes are numbered by locality and stored in blocks of bounded size, so nearby nodes usually share a block.
Joins never shuffle the blocks; see ``descent`` for the messages exchanged between them.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.blocks import BlockStore, exchange_messages, filter_by_kind
from daybook.llm.descent import ASKS, CHANGES, LISTS, NNDescent, GraphLayout
from daybook.llm.frames import stage
from daybook.llm.text import offsets_of
from daybook.llm.vectors import SplitTree, as_matrix, filter_valid_vectors
from daybook.operators.ranking import with_cumulative_counts

# Approximate number of vector elements per block, and in the sample used to fit the tree that orders the nodes.
BLOCK_NUMBERS = SAMPLE_NUMBERS = 1 << 20
_MAX_BLOCK_NODES = 1 << 14


@dataclass(frozen=True)
class NeighbourGraph:
    """The stored ``blocks`` of linked nodes, and a table with each ``node``'s ``vector`` and smallest ``vec_ids``.

    ``changed_shares`` holds the fraction of neighbours replaced in each iteration.
    """

    blocks: DataFrame
    nodes: DataFrame
    layout: GraphLayout
    max_results: int
    changed_shares: tuple[float, ...]


def build_graph(
    embeddings: DataFrame,
    degree: int = 24,
    settled_share: float = 0.02,
    max_results: int = 10,
) -> NeighbourGraph:
    """Index the ``embeddings`` that pass ``filter_valid_vectors`` for searches with up to ``max_results`` results.

    Identical vectors share one node, and a table with no valid vectors gives an empty graph. Each node gets
    ``degree`` neighbours. Iteration stops once the fraction replaced is at most ``settled_share``. Each node is
    then linked to its neighbours, its nearest ``degree`` other reverse neighbours, and a few random nodes.
    """
    if degree < 2 or settled_share < 0:
        raise ValueError(
            "degree must be at least 2, and settled_share must not be negative"
        )
    nodes, layout = _assign_node_ids(
        stage(_deduplicate_vectors(embeddings, max_results), "vectors"), degree
    )
    descent = NNDescent(layout)
    graph_store = BlockStore("graph", layout.n_blocks)
    list_store = BlockStore("neighbours", layout.n_blocks)
    nodes_by_block = nodes.selectExpr(
        "node", "first_id", "vector", f"node div {layout.block_size} AS block"
    )
    node_blocks = graph_store.pack(nodes_by_block, descent.pack_nodes)
    empty_messages = node_blocks.limit(0)

    state = list_store.keep(
        exchange_messages(node_blocks, empty_messages, descent.start)
    )
    changed_shares = []
    while layout.n_nodes and (not changed_shares or changed_shares[-1] > settled_share):
        neighbour_lists = filter_by_kind(state, LISTS)
        candidates = exchange_messages(
            neighbour_lists, filter_by_kind(state, ASKS), descent.introduce
        )
        updates = exchange_messages(neighbour_lists, candidates, descent.meet)
        state = list_store.keep(
            exchange_messages(neighbour_lists, updates, descent.accept)
        )
        n_changed = (
            filter_by_kind(state, CHANGES).agg(F.sum(F.length("records"))).first()[0]
        )
        changed_shares.append(n_changed / (degree * layout.n_nodes))

    reverse_neighbours = exchange_messages(
        filter_by_kind(state, LISTS), empty_messages, descent.reverse
    )
    blocks = graph_store.keep(
        exchange_messages(node_blocks, reverse_neighbours, descent.link)
    )
    list_store.release()
    return NeighbourGraph(blocks, nodes, layout, max_results, tuple(changed_shares))


def _deduplicate_vectors(embeddings: DataFrame, max_results: int) -> DataFrame:
    """Return one row per distinct valid vector, with its smallest ``max_results + 1`` ids.

    Ties go to the smaller id, so any further duplicates could never appear in the search results.
    """
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    top_rows = (
        filter_valid_vectors(embeddings)
        .withColumn("place", row_number)
        .filter(F.col("place") <= max_results + 1)
    )
    return top_rows.groupBy("vector").agg(
        F.collect_list("vec_id").alias("vec_ids"), F.min("vec_id").alias("first_id")
    )


def _assign_node_ids(vectors: DataFrame, degree: int) -> tuple[DataFrame, GraphLayout]:
    """Add a zero-based ``node`` id, ordered by leaf in a tree fitted on a bounded sample."""
    n_nodes, n_dims = vectors.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)"
    ).first()
    n_sampled = max(SAMPLE_NUMBERS // n_dims, 1)
    sampled = vectors.filter(
        F.pmod(F.xxhash64("first_id"), F.lit(n_nodes + 1)) < n_sampled
    ).limit(2 * n_sampled)
    tree = SplitTree.fit(
        as_matrix(
            sampled.select("first_id", "vector")
            .toArrow()
            .sort_by("first_id")["vector"],
            n_dims,
        )
    )

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["first_id"]).append_column(
                "leaf", tree.leaves(as_matrix(batch["vector"], n_dims))
            )

    leaves = stage(
        vectors.mapInArrow(assign_leaves, "first_id bigint, leaf int"), "leaves"
    )
    leaf_sizes = dict(leaves.groupBy("leaf").count().collect())
    leaf_starts = offsets_of(
        [leaf_sizes.get(leaf, 0) for leaf in range(len(tree.centres))]
    )
    sort_keys = leaves.selectExpr(
        "0 AS everything", "struct(leaf, first_id) AS place", "1 AS n_equal"
    )
    node_ids = with_cumulative_counts(sort_keys, "everything", "place").selectExpr(
        "place.first_id", "n_below AS node"
    )

    n_blocks = -(-n_nodes // min(max(BLOCK_NUMBERS // n_dims, 1), _MAX_BLOCK_NODES))
    block_size = -(-n_nodes // n_blocks) if n_nodes else 1
    dtype = np.dtype(
        np.float32 if dict(vectors.dtypes)["vector"] == "array<float>" else np.float64
    )
    return stage(vectors.join(node_ids, "first_id"), "nodes"), GraphLayout(
        tree, leaf_starts, block_size, degree, dtype
    )
