"""Per-block steps of one NN-descent iteration, orchestrated by ``neighbour_graph``.

1. Each block requests the nodes that its own nodes link to (``ASKS``).
2. It sends each other block the nodes it requested and those that link into it (``GUESTS``), plus those ``EDGES``.
3. Local join: each node's neighbours and reverse neighbours are compared. Pairs below a threshold become ``OFFERS``.
4. Each node keeps its nearest candidates, flagged new for one iteration, since old pairs have already been compared.

Vectors are quantized to one byte per dimension, relative to their leaf centroid, and sent once to each block that
needs them. Distances here are squared distances between the quantized vectors; search uses the original vectors.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from daybook.llm.blocks import pack_messages, make_records, get_senders, unpack_messages
from daybook.llm.text import mix64
from daybook.llm.vectors import SplitTree, as_matrix, positions_within_groups

NODES = "nodes"
LISTS = "lists"
ASKS = "asks"
GUESTS = "guests"
EDGES = "edges"
OFFERS = "offers"
CHANGES = "changes"
# A node's index within its block.
SLOT_DTYPE = np.dtype("<u2")

_EDGE_DTYPE = np.dtype(
    [("target", SLOT_DTYPE), ("source", SLOT_DTYPE), ("fresh", bool)]
)
# Half of a node's initial neighbours are the nearest among this many nodes with adjacent ids; the rest are random.
_INITIAL_CANDIDATES = 512
# Random links kept in the search graph so that a search can move between clusters.
_LONG_RANGE_LINKS = 2
_VALUES_PER_CHUNK = 1 << 19


@dataclass(frozen=True)
class GraphLayout:
    """Graph dimensions and partitioning. Node ``n`` has slot ``n % block_size`` in block ``n // block_size``."""

    tree: SplitTree
    leaf_starts: np.ndarray
    block_size: int
    degree: int
    number: np.dtype

    @property
    def n_nodes(self) -> int:
        return int(self.leaf_starts[-1])

    @property
    def n_blocks(self) -> int:
        return max(-(-self.n_nodes // self.block_size), 1)

    @property
    def width(self) -> int:
        return len(self.tree.origin)

    @property
    def node_number(self) -> np.dtype:
        return (
            np.min_scalar_type(self.n_nodes)
            if self.n_nodes < 2**32
            else np.dtype(np.int64)
        )

    @property
    def node(self) -> np.dtype:
        """The record dtype of a search graph node. Unused links are self-loops."""
        links = ("links", self.node_number, (2 * self.degree + _LONG_RANGE_LINKS,))
        return np.dtype(
            [("first_id", np.int64), ("vector", self.number, (self.width,)), links]
        )


def seeded_random_ints(
    seeds: np.ndarray, count: int, bounds: np.ndarray | int
) -> np.ndarray:
    """Return a row of ``count`` deterministic pseudorandom integers in ``[0, bound)`` for each seed."""
    hashes = mix64(
        mix64(seeds.astype(np.uint64))[:, None]
        + np.arange(1, count + 1, dtype=np.uint64)
    )
    return (hashes >> 1).astype(np.int64) % np.reshape(bounds, (-1, 1))


class NNDescent:
    """NN-descent message handlers. Each takes a block id and its messages, and returns the outgoing messages."""

    def __init__(self, layout: GraphLayout) -> None:
        self._layout, shape = layout, (layout.degree,)
        quantized_fields = [
            ("leaf", "<u2"),
            ("scale", "<f4"),
            ("code", np.int8, (layout.width,)),
        ]
        self._guest = np.dtype(
            [("slot", SLOT_DTYPE), ("bar", "<f4"), *quantized_fields]
        )
        knn_fields = [
            ("neighbours", layout.node_number, shape),
            ("distances", "<f4", shape),
            ("fresh", bool, shape),
        ]
        self._list = np.dtype([("guest", self._guest), *knn_fields])
        self._offer = np.dtype(
            [("slot", SLOT_DTYPE), ("other", layout.node_number), ("distance", "<f4")]
        )

    def pack_nodes(self, block: int, rows: pa.Table) -> list[pa.Table]:
        """Build search graph nodes from ``node``, ``first_id`` and ``vector``, setting only their random links."""
        layout, rows = self._layout, rows.sort_by("node")
        node_ids = rows["node"].to_numpy()
        vectors = as_matrix(rows["vector"], layout.width)
        nodes = make_records(
            layout.node, rows["first_id"].to_numpy(), vectors, node_ids[:, None]
        )
        nodes["links"][:, -_LONG_RANGE_LINKS:] = seeded_random_ints(
            ~node_ids, _LONG_RANGE_LINKS, layout.n_nodes
        )
        return [pack_messages(block, NODES, nodes)]

    def start(self, block: int, messages: pa.Table) -> list[pa.Table]:
        layout = self._layout
        vectors = unpack_messages(messages, NODES, self._layout.node)["vector"]
        slots = np.arange(len(vectors))
        leaves = layout.tree.leaves(vectors)
        residuals = layout.tree.points(vectors) - layout.tree.centres[leaves]
        scales = np.maximum(
            np.abs(residuals).max(axis=1) / 127, np.finfo(np.float32).tiny
        )
        quantized = make_records(
            self._guest,
            slots,
            np.inf,
            leaves,
            scales,
            np.rint(residuals / scales[:, None]),
        )
        ids = block * layout.block_size + slots
        knn = make_records(
            self._list,
            quantized,
            seeded_random_ints(ids, layout.degree, layout.n_nodes),
            np.inf,
            True,
        )
        points = self._points(quantized)
        for chunk in np.array_split(slots, -(-len(slots) // _INITIAL_CANDIDATES)):
            dists = np.maximum(
                _squared_distances(points, chunk[None], len(chunk))[0], 0
            )
            np.fill_diagonal(dists, np.inf)
            order = np.argsort(dists, axis=1)[:, : layout.degree]
            top_dists = np.take_along_axis(dists, order, axis=1)
            n_nearest = min(layout.degree // 2, len(chunk))
            knn["neighbours"][chunk, :n_nearest] = ids[chunk][order[:, :n_nearest]]
            knn["distances"][chunk, :n_nearest], knn["guest"]["bar"][chunk] = (
                top_dists[:, :n_nearest],
                top_dists[:, -1],
            )
        return self._with_asks(block, knn)

    def introduce(self, block: int, messages: pa.Table) -> list[pa.Table]:
        size = self._layout.block_size
        knn = unpack_messages(messages, LISTS, self._list)
        sources, targets = self._edges(knn)
        # Sample before sending, so a hub node is sent only as many reverse edges as its local join can use.
        sampled = self._lottery(
            np.unique(targets, return_inverse=True)[1], targets, block * size + sources
        )
        blocks, slots = np.divmod(targets[sampled], size)
        edges = make_records(
            _EDGE_DTYPE, slots, sources[sampled], knn["fresh"].ravel()[sampled]
        )
        requests = get_senders(messages, ASKS, SLOT_DTYPE) * size + unpack_messages(
            messages, ASKS, SLOT_DTYPE
        )
        dest_blocks, source_slots = np.divmod(
            distinct(np.append(requests, blocks * size + sources[sampled])), size
        )
        is_remote = dest_blocks != block
        nodes = knn["guest"].take(source_slots[is_remote])
        return [
            pack_messages(block, EDGES, edges, blocks),
            pack_messages(block, GUESTS, nodes, dest_blocks[is_remote]),
        ]

    def meet(self, block: int, messages: pa.Table) -> list[pa.Table]:
        layout = self._layout
        knn = unpack_messages(messages, LISTS, self._list)
        source_blocks = np.append(
            np.full(len(knn), block), get_senders(messages, GUESTS, self._guest)
        )
        nodes = np.concatenate(
            [knn["guest"], unpack_messages(messages, GUESTS, self._guest)]
        )
        ids = source_blocks * layout.block_size + nodes["slot"]
        ids, nodes = np.sort(ids), nodes.take(np.argsort(ids))
        candidates, n_new = self._seating(block, knn, messages, ids)
        points = self._points(nodes)
        thresholds = nodes["bar"].copy()
        pairs = []
        chunk_size = (
            _VALUES_PER_CHUNK
            // (candidates.shape[1] * max(layout.width, candidates.shape[1]))
            + 1
        )
        for chunk in np.array_split(
            np.argsort(n_new, kind="stable"), -(-len(candidates) // chunk_size)
        ):
            pairs.append(
                _find_closer_pairs(
                    points,
                    thresholds,
                    candidates[chunk],
                    n_new[chunk].max(),
                    layout.degree,
                )
            )
        sources, targets, dists = map(np.concatenate, zip(*pairs, strict=True))
        best = _top_k_distinct_indices(sources, targets, dists, layout.degree)
        blocks, slots = np.divmod(ids[sources[best]], layout.block_size)
        return [
            pack_messages(
                block,
                OFFERS,
                make_records(self._offer, slots, ids[targets[best]], dists[best]),
                blocks,
            )
        ]

    def accept(self, block: int, messages: pa.Table) -> list[pa.Table]:
        """Merge candidates into the neighbour lists, and emit one ``CHANGES`` byte per replaced neighbour."""
        knn = unpack_messages(messages, LISTS, self._list).copy()
        updates = unpack_messages(messages, OFFERS, self._offer)
        updates = updates.take(np.flatnonzero(~self._is_listed(knn, updates)))
        sources, targets = self._edges(knn)
        candidates = np.append(targets, updates["other"])
        dists = np.append(knn["distances"], updates["distance"])
        # Ties keep the existing neighbour, so every change is a strict improvement and the iteration converges.
        best = _top_k_indices(
            np.append(sources, updates["slot"]), dists, self._layout.degree, "stable"
        )
        best = best.reshape(len(knn), -1)
        knn["neighbours"], knn["distances"], knn["fresh"] = (
            candidates[best],
            dists[best],
            best >= len(sources),
        )
        knn["guest"]["bar"] = np.minimum(knn["guest"]["bar"], knn["distances"][:, -1])
        return [
            *self._with_asks(block, knn),
            pack_messages(block, CHANGES, np.zeros(knn["fresh"].sum(), np.uint8)),
        ]

    def reverse(self, block: int, messages: pa.Table) -> list[pa.Table]:
        """After convergence, send each node its nearest reverse neighbours from this block."""
        layout = self._layout
        knn = unpack_messages(messages, LISTS, self._list)
        (sources, targets), dists = self._edges(knn), knn["distances"].ravel()
        best = _top_k_indices(
            np.unique(targets, return_inverse=True)[1], dists, 2 * layout.degree
        )
        blocks, slots = np.divmod(targets[best], layout.block_size)
        updates = make_records(
            self._offer, slots, block * layout.block_size + sources[best], dists[best]
        )
        return [
            pack_messages(block, OFFERS, updates, blocks),
            pack_messages(block, LISTS, knn),
        ]

    def link(self, block: int, messages: pa.Table) -> list[pa.Table]:
        """Link each search graph node to its neighbours and to its nearest remaining reverse neighbours."""
        degree = self._layout.degree
        nodes = unpack_messages(messages, NODES, self._layout.node).copy()
        knn = unpack_messages(messages, LISTS, self._list)
        updates = unpack_messages(messages, OFFERS, self._offer)
        updates = updates.take(np.flatnonzero(~self._is_listed(knn, updates)))
        updates = updates.take(
            _top_k_indices(updates["slot"], updates["distance"], degree)
        )
        nodes["links"][:, :degree] = knn["neighbours"]
        nodes["links"][
            updates["slot"], degree + positions_within_groups(updates["slot"])
        ] = updates["other"]
        return [pack_messages(block, NODES, nodes)]

    def _with_asks(self, block: int, knn: np.ndarray) -> list[pa.Table]:
        blocks, slots = np.divmod(
            distinct(self._edges(knn)[1]), self._layout.block_size
        )
        return [
            pack_messages(block, LISTS, knn),
            pack_messages(block, ASKS, slots.astype(SLOT_DTYPE), blocks),
        ]

    def _edges(self, knn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the source slot and target node id of each edge in a block."""
        return (
            np.repeat(np.arange(len(knn)), self._layout.degree),
            knn["neighbours"].astype(np.int64).ravel(),
        )

    def _points(self, quantized: np.ndarray) -> np.ndarray:
        return (
            self._layout.tree.centres[quantized["leaf"]]
            + quantized["scale"][:, None] * quantized["code"]
        )

    def _lottery(
        self, groups: np.ndarray, targets: np.ndarray, sources: np.ndarray
    ) -> np.ndarray:
        """Sample up to ``degree`` edge indices per target. Sampling is hash-based, so senders and receivers agree."""
        hashes = mix64(mix64(targets.astype(np.uint64)) + sources.astype(np.uint64))
        return _top_k_indices(
            groups, (hashes >> 40).astype(np.float32), self._layout.degree
        )

    def _is_listed(self, knn: np.ndarray, updates: np.ndarray) -> np.ndarray:
        """Flag candidates that are already neighbours, ignoring random initial neighbours with no computed distance."""
        sources, targets = self._edges(knn)
        existing_keys = np.sort(
            np.append(
                (sources << 40 | targets)[np.isfinite(knn["distances"]).ravel()],
                1 << 62,
            )
        )
        update_keys = updates["slot"].astype(np.int64) << 40 | updates["other"]
        return existing_keys[np.searchsorted(existing_keys, update_keys)] == update_keys

    def _seating(
        self, block: int, knn: np.ndarray, messages: pa.Table, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node and its candidates as a row of ``ids`` indices (new first, -1 padded) and the new counts."""
        size = self._layout.block_size
        edges = unpack_messages(messages, EDGES, _EDGE_DTYPE)
        slots = np.arange(len(knn))
        in_dst = edges["target"].astype(np.int64)
        in_src = get_senders(messages, EDGES, _EDGE_DTYPE) * size + edges["source"]
        sampled = self._lottery(in_dst, block * size + in_dst, in_src)
        sources, targets = self._edges(knn)
        rows = np.concatenate([slots, sources, in_dst[sampled]])
        candidate_idx = np.searchsorted(
            ids, np.concatenate([block * size + slots, targets, in_src[sampled]])
        )
        is_old = ~np.concatenate(
            [np.zeros(len(knn), bool), knn["fresh"].ravel(), edges["fresh"][sampled]]
        )
        keys = np.sort(rows << 32 | candidate_idx << 1 | is_old)
        keys = keys[np.diff(keys >> 1, prepend=-1) != 0]
        keys = np.sort(keys >> 32 << 32 | (keys & 1) << 31 | keys >> 1 & 0x7FFFFFFF)
        rows = keys >> 32
        columns = positions_within_groups(keys >> 32)
        candidates = np.full((len(knn), columns.max() + 1), -1, np.int32)
        candidates[rows, columns] = keys & 0x7FFFFFFF
        return candidates, np.bincount(rows[keys >> 31 & 1 == 0], minlength=len(knn))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate non-negative integers."""
    values = np.sort(values, axis=None)
    return values[np.diff(values, prepend=-1) != 0]


def _squared_distances(
    points: np.ndarray, candidates: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return squared distances from the first ``n_rows`` members of each candidate set to all; infinite for padding."""
    # Centre on the first candidate to avoid catastrophic cancellation from a large common offset.
    centred = points.take(candidates, axis=0)
    centred -= points[candidates[:, :1]]
    sq_norms = np.where(
        candidates < 0, np.inf, np.einsum("msd,msd->ms", centred, centred)
    )
    dists = (centred[:, :n_rows] * -2) @ centred.transpose(0, 2, 1)
    dists += sq_norms[:, :n_rows, None]
    dists += sq_norms[:, None, :]
    return dists


def _find_closer_pairs(
    points: np.ndarray,
    thresholds: np.ndarray,
    candidates: np.ndarray,
    n_new: int,
    k: int,
) -> list[np.ndarray]:
    """Return sources, targets and distances for up to ``k`` pairs per source that fall below its distance threshold."""
    dists = _squared_distances(points, candidates, n_new)
    limits = thresholds[candidates]
    n_candidates = candidates.shape[1]
    row_matches = np.flatnonzero(dists < limits[:, :n_new, None])
    limits[:, :n_new] = -np.inf
    matches = np.append(row_matches, np.flatnonzero(dists < limits[:, None, :]))
    rows, columns = np.divmod(matches, n_candidates)
    endpoints = np.array(
        [
            candidates[:, :n_new].ravel()[rows],
            candidates[rows // max(n_new, 1), columns],
        ]
    )
    endpoints[:, len(row_matches) :] = endpoints[::-1, len(row_matches) :]
    non_loops = np.flatnonzero(endpoints[0] != endpoints[1])
    (sources, targets), dists = endpoints[:, non_loops], np.abs(
        dists.ravel()[matches[non_loops]]
    )
    best = _top_k_distinct_indices(sources, targets, dists, k)
    return [sources[best], targets[best], dists[best]]


def _top_k_distinct_indices(
    sources: np.ndarray, targets: np.ndarray, dists: np.ndarray, k: int
) -> np.ndarray:
    """Apply ``_top_k_indices`` after deduplicating (source, target) pairs."""
    pair_keys = sources.astype(np.int64) << 32 | targets
    order = np.argsort(pair_keys)
    order = order[np.diff(pair_keys[order], prepend=-1) != 0]
    return order[_top_k_indices(sources[order], dists[order], k)]


def _top_k_indices(
    groups: np.ndarray, values: np.ndarray, k: int, sort_kind: str | None = None
) -> np.ndarray:
    """Return the indices of each group's ``k`` smallest values, in order. Non-negative floats sort by bit pattern."""
    order = np.argsort(
        groups.astype(np.int64) << 32 | values.view(np.uint32), kind=sort_kind
    )
    return order[positions_within_groups(groups[order]) < k]
