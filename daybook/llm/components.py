"""Connected components by alternating star contractions.

The algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond") never increases the edge
count, and a long chain converges in a logarithmic number of iterations. To limit skew, each task first contracts its
edges locally, so no node has many parents in a shuffle, and the join between parents and children is salted.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.frames import StagingTables, look_up


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` and its ``root``, the smallest id in its component.

    Root nodes are omitted. Null ids, self-loops and duplicate edges are ignored. The result is a materialized
    table; all intermediate tables are released.
    """
    staging = StagingTables()
    df = staging.supersede(
        _link_to_min_parent(
            staging.stage(pairs_df.toDF("node", "root").dropna(), "links")
        ),
        "edges",
    )
    while not _is_star_forest(df):
        df = staging.supersede(_link_to_min_parent(_compress_paths(df)), "edges")
    return df


def _compress_paths(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    parents = edges_df.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("grandparent")
    )
    return look_up(edges_df, parents, "root", "node", "left").selectExpr(
        "node", "coalesce(grandparent, root) AS root"
    )


def _link_to_min_parent(edges_df: DataFrame) -> DataFrame:
    """Link each node, and its other parents, to its smallest parent."""
    node_window = Window.partitionBy("node").orderBy("root")
    return (
        edges_df.mapInArrow(_contract_batches, "node bigint, root bigint")
        .withColumns(
            {
                "smallest": F.min("root").over(node_window),
                "previous": F.lag("root").over(node_window),
            }
        )
        .filter("root IS DISTINCT FROM previous")
        .selectExpr("if(root = smallest, node, root) AS node", "smallest AS root")
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on each batch of edges, linking every node to the smallest node in its local component."""
    for batch in batches:
        ids, endpoints = np.unique(
            [column.to_numpy() for column in batch.columns], return_inverse=True
        )
        roots = np.arange(len(ids))
        while (roots_differ := np.not_equal(*roots[endpoints])).any():
            lower, higher = np.sort(roots[endpoints[:, roots_differ]], axis=0)
            np.minimum.at(roots, higher, lower)
            while (roots != roots[roots]).any():
                roots = roots[roots]
        is_child = roots != np.arange(len(ids))
        yield pa.record_batch({"node": ids[is_child], "root": ids[roots[is_child]]})


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    roles_df = edges_df.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, as_child, as_parent)"
    )
    role_counts_df = roles_df.groupBy("id").agg(
        F.expr("sum(as_child) + max(as_parent) AS n_roles")
    )
    return role_counts_df.filter("n_roles > 1").isEmpty()
