"""Steps of a greedy beam search over query partitions (lanes) and node blocks, run by ``neighbour_search``.

Each query maintains a beam of the nearest nodes found so far and a visited set. It expands the nearest
unexpanded nodes in its beam by sending its vector to the blocks that hold their neighbours. Each block
responds with the nodes that are no farther than the last beam entry. No query visits a node twice.
"""

import numpy as np
import pyarrow as pa

from daybook.llm.blocks import pack_messages, make_records, get_senders, unpack_messages
from daybook.llm.descent import (
    NODES,
    SLOT_DTYPE,
    GraphLayout,
    distinct,
    seeded_random_ints,
)
from daybook.llm.vectors import as_matrix, euclidean_distances, positions_within_groups

WALKERS = "walkers"
LEFT = "left"
VISITED = "visited"
CALLS = "calls"
VISITS = "visits"
HITS = "hits"

_ENTRY_POINTS = 32
_MAX_BATCH_ELEMENTS = 1 << 17


class GraphSearch:
    """Message-passing beam search. Each step takes a lane or block id and its rows, and returns outgoing messages.

    The ``walker`` field is a query's index in its lane, and a visit is encoded as ``walker * n_nodes + node``.
    The beam is stored as ``LEFT`` messages for expanded nodes and ``HITS`` messages for unexpanded nodes, whose
    adjacency lists are still needed. A finished query retains only its ``n_results`` nearest nodes.
    """

    def __init__(
        self, layout: GraphLayout, width: int, beam: int, n_results: int
    ) -> None:
        self._layout = layout
        self._width = width
        self._beam = beam
        self._n_results = n_results
        vector_field = ("vector", np.float64, (width,))
        self._walker = np.dtype([("query_id", np.int64), vector_field])
        self._call = np.dtype(
            [("walker", "<i4"), ("n_visits", "<i4"), ("bar", np.float64), vector_field]
        )
        candidate_fields = [
            ("walker", "<i4"),
            ("score", np.float64),
            ("first_id", np.int64),
            ("node", layout.node_number),
        ]
        self._seen = np.dtype(candidate_fields)
        self._hit = np.dtype([("seen", self._seen), ("links", layout.node["links"])])

    def start(self, lane: int, rows: pa.Table) -> list[pa.Table]:
        """Send each query (``query_id``, ``vector``) to its entry points.

        These are its own ``node``, if any, and random nodes from both its tree leaf and the whole graph.
        """
        layout = self._layout
        rows = rows.sort_by("query_id")
        ids = rows["query_id"].to_numpy()
        vectors = as_matrix(rows["vector"], self._width)
        if layout.n_nodes <= self._beam:
            entry_points = np.arange(layout.n_nodes)[None]
        else:
            leaves = layout.tree.leaves(vectors)
            starts = layout.leaf_starts[leaves, None]
            sizes = np.maximum(np.diff(layout.leaf_starts)[leaves], 1)
            local_nodes = np.minimum(
                starts + seeded_random_ints(~ids, _ENTRY_POINTS, sizes),
                layout.n_nodes - 1,
            )
            global_nodes = seeded_random_ints(
                ids, max(_ENTRY_POINTS, self._beam // 8), layout.n_nodes
            )
            entry_points = np.column_stack(
                [rows["node"].fill_null(0).to_numpy(), local_nodes, global_nodes]
            )
        visits = distinct(np.arange(len(ids))[:, None] * layout.n_nodes + entry_points)
        return self._send(
            lane,
            make_records(self._walker, ids, vectors),
            np.full(len(ids), np.inf),
            visits,
            visits,
        )

    def visit(self, block: int, messages: pa.Table) -> list[pa.Table]:
        """Score the requested nodes of a block and return those within each query's distance cutoff (``bar``)."""
        nodes = unpack_messages(messages, NODES, self._layout.node)
        requests = unpack_messages(messages, CALLS, self._call)
        slots, request_idx = unpack_messages(messages, VISITS, SLOT_DTYPE), np.repeat(
            np.arange(len(requests)), requests["n_visits"]
        )
        vectors = nodes["vector"].copy()
        targets = requests["vector"].copy()
        scores = np.empty(len(slots))
        batch_size = _MAX_BATCH_ELEMENTS // self._width + 1
        for span in (
            slice(start, start + batch_size)
            for start in range(0, len(slots), batch_size)
        ):
            scores[span] = euclidean_distances(
                vectors.take(slots[span], axis=0),
                targets.take(request_idx[span], axis=0),
            )
        hit_idx = np.flatnonzero(scores <= requests["bar"][request_idx])
        slots, request_idx = slots[hit_idx].astype(np.int64), request_idx[hit_idx]
        id_columns = nodes["first_id"][slots], block * self._layout.block_size + slots
        candidates = make_records(
            self._seen, requests["walker"][request_idx], scores[hit_idx], *id_columns
        )
        hits = make_records(self._hit, candidates, nodes["links"][slots])
        return [
            pack_messages(
                block, HITS, hits, get_senders(messages, CALLS, self._call)[request_idx]
            )
        ]

    def advance(self, lane: int, messages: pa.Table, stride: int) -> list[pa.Table]:
        """Merge the hits into the beams and expand each beam's nearest unexpanded nodes, up to ``stride`` at a time."""
        queries = unpack_messages(messages, WALKERS, self._walker)
        hits = unpack_messages(messages, HITS, self._hit)
        candidates = np.concatenate(
            [hits["seen"], unpack_messages(messages, LEFT, self._seen)]
        )
        order = np.lexsort(
            (candidates["first_id"], candidates["score"], candidates["walker"])
        )
        order = order[positions_within_groups(candidates["walker"][order]) < self._beam]
        query_idx = candidates["walker"][order].astype(np.int64)
        in_frontier = order < len(hits)
        n_nodes = self._layout.n_nodes
        visited = np.cumsum(
            unpack_messages(messages, VISITED, self._gap(queries)), dtype=np.int64
        )
        new_visits = visited[:0]
        while not len(new_visits) and len(frontier := np.flatnonzero(in_frontier)):
            to_expand = frontier[positions_within_groups(query_idx[frontier]) < stride]
            in_frontier[to_expand] = False
            neighbours = distinct(
                query_idx[to_expand, None] * n_nodes + hits["links"][order[to_expand]]
            )
            new_visits = neighbours[
                visited.take(np.searchsorted(visited, neighbours), mode="clip")
                != neighbours
            ]

        ranks = positions_within_groups(query_idx)
        cutoffs = np.full(len(queries), np.inf)
        is_active = np.zeros(len(queries), bool)
        cutoffs[query_idx[ranks == self._beam - 1]] = candidates["score"][
            order[ranks == self._beam - 1]
        ]
        is_active[new_visits // n_nodes] = is_active[query_idx[in_frontier]] = True
        expanded = candidates.take(
            order[~in_frontier & (is_active[query_idx] | (ranks < self._n_results))]
        )
        outgoing = self._send(
            lane,
            queries,
            cutoffs,
            np.append(visited[is_active[visited // n_nodes]], new_visits),
            new_visits,
        )
        return [
            *outgoing,
            pack_messages(lane, LEFT, expanded),
            pack_messages(lane, HITS, hits.take(order[in_frontier])),
        ]

    def nearest(self, messages: pa.Table) -> pa.Table:
        """Return the nearest neighbours (``query_id``, ``node``, ``score``) of the queries in a finished lane."""
        results = unpack_messages(messages, LEFT, self._seen)
        query_ids = unpack_messages(messages, WALKERS, self._walker)["query_id"][
            results["walker"]
        ]
        return pa.table(
            {
                "query_id": query_ids,
                "node": results["node"].astype(np.int64),
                "score": results["score"].copy(),
            }
        )

    def _gap(self, queries: np.ndarray) -> np.dtype:
        """Return the dtype used to delta-encode a lane's sorted visited set."""
        return np.dtype(
            np.uint32 if len(queries) * self._layout.n_nodes < 2**32 else np.int64
        )

    def _send(
        self,
        lane: int,
        queries: np.ndarray,
        cutoffs: np.ndarray,
        visited: np.ndarray,
        new_visits: np.ndarray,
    ) -> list[pa.Table]:
        """Pack the queries, their visited sets, and one request per query and block in the sorted ``new_visits``."""
        query_idx, nodes = np.divmod(new_visits, self._layout.n_nodes)
        blocks, slots = np.divmod(nodes, self._layout.block_size)
        request_starts = np.flatnonzero(
            np.diff(query_idx * self._layout.n_blocks + blocks, prepend=-1)
        )
        requesters = query_idx[request_starts]
        n_visits = np.diff(request_starts, append=len(new_visits))
        requests = make_records(
            self._call,
            requesters,
            n_visits,
            cutoffs[requesters],
            queries["vector"][requesters],
        )
        return [
            pack_messages(lane, WALKERS, queries),
            pack_messages(
                lane,
                VISITED,
                np.diff(np.sort(visited, kind="stable"), prepend=0).astype(
                    self._gap(queries)
                ),
            ),
            pack_messages(lane, CALLS, requests, blocks[request_starts]),
            pack_messages(lane, VISITS, slots.astype(SLOT_DTYPE), blocks),
        ]
