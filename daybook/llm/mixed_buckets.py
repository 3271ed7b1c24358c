"""Find the remaining near-duplicate links in MinHash buckets that span multiple groups."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.sql import exprs
from daybook.llm.frames import join_salted, salt_bitmask, stage, with_group_aggregates
from daybook.llm.minhash import MinHash, prune_candidate_pairs
from daybook.llm.prefix_index import prefix_postings
from daybook.llm.text import offsets_of, iter_chunk_slices
from daybook.llm.verification import CELL_WEIGHT, WEIGHTED_PAIR_DDL, confirm
from daybook.runtime import get_parallelism

# Buckets with more members than this use prefix filtering instead of all-pairs comparison.
_LARGE_BUCKET_THRESHOLD = 16
_TILE_SIDE = 512
# Bit flags for a member's role in its bucket. Members that share a flag do not need to be compared.
_PASSIVE, _IN_LARGEST_GROUP, _N_ROLES = 1, 2, 4
_TILE_ROWS_PER_GROUP = 50_000
_PAIRS_PER_CHUNK = 1 << 17


def find_cross_group_links(
    sketches: DataFrame, roots: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return links between the groups in ``roots`` that are connected by a matching candidate pair.

    One link is enough to merge two groups, so candidate pairs are deduplicated by subgroup (``parcel``).
    A document similar to every member of another large group produces one row per subgroup, not per member.
    """
    grouped = stage(_assign_subgroups(sketches, roots), "parcels")
    members = stage(
        _filter_mixed_buckets(_stage_bucket_members(grouped, minhash)), "mixed-buckets"
    )
    # Large buckets, such as those of documents sharing a passage, produce too many pairs. Use prefix
    # filtering to re-bucket their members by each shingle that could be the first shared one in a match.
    large_by_doc = grouped.join(
        members.filter("is_crowded"), "doc_id", "left_semi"
    ).groupBy("doc_id")
    prefix_docs = stage(
        large_by_doc.agg(
            *(F.min(name).alias(name) for name in ("component_id", "n_shingles"))
        ),
        "crowd",
    )
    postings = prefix_postings(prefix_docs, texts, minhash)
    shingle_buckets = postings.withColumnsRenamed(
        {"shingle": "bucket", "larger_only": "is_passive"}
    )
    # The prefix index covers all pairs of its documents, so in small buckets compare them only with unindexed ones.
    flagged = members.filter("NOT is_crowded").join(
        prefix_docs.selectExpr("doc_id", "true AS is_passive"), "doc_id", "left"
    )
    small_buckets = flagged.drop("is_crowded").fillna(False, ["is_passive"])
    tiles = stage(
        _build_tiles(stage(shingle_buckets.unionByName(small_buckets), "candidates")),
        "tiles",
    )
    subgroup_texts = texts.join(grouped, "doc_id").selectExpr(
        "parcel AS doc_id", "text", "component_id AS node"
    )
    return confirm(_surviving_parcels(tiles, grouped, minhash), subgroup_texts, minhash)


def _assign_subgroups(sketches: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each document's ``component_id`` and ``parcel``, the id of a subgroup of about ``CELL_WEIGHT`` shingles."""
    joined = sketches.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    grouped = joined.selectExpr(
        "* EXCEPT (root)", "coalesce(root, doc_id) AS component_id"
    )
    n_subgroups = f"ceil(weight / {CELL_WEIGHT})"
    return with_group_aggregates(
        grouped, "component_id", "doc_id", F.sum("n_shingles").alias("weight")
    ).selectExpr(
        "* EXCEPT (weight)",
        f"xxhash64(component_id, pmod(xxhash64(doc_id), {n_subgroups})) AS parcel",
        f"weight div {n_subgroups} AS parcel_weight",
    )


def _stage_bucket_members(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    def explode_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.select(["doc_id", "component_id"]).append_column(
                "most_shared", batch["n_shingles"]
            )
            rows = members.take(np.repeat(np.arange(len(batch)), minhash.n_bands))
            yield rows.append_column(
                "bucket",
                pa.array(minhash.buckets(minhash.matrix(batch["signature"])).ravel()),
            )

    ddl = "doc_id bigint, component_id bigint, most_shared bigint, bucket bigint"
    return stage(sketches.mapInArrow(explode_buckets, ddl), "buckets")


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple groups, flagging large buckets with ``is_crowded``."""
    flag_exprs = exprs(
        "min(component_id) < max(component_id) AS is_mixed",
        f"count(*) > {_LARGE_BUCKET_THRESHOLD} AS is_crowded",
    )
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(*flag_exprs, salt_bitmask("doc_id"))
        .filter("is_mixed")
        .drop("is_mixed")
    )
    return join_salted(members, mixed_buckets, "bucket", "doc_id")


def _build_tiles(members: DataFrame) -> DataFrame:
    """Assign the documents of each ``bucket`` to comparison tiles, one per pair of blocks (``low``, ``high``).

    All members of a block have the same role, given by the block id modulo ``_N_ROLES``. Tiles are built
    only for pairs of roles that need to be compared.
    """
    count_exprs = (
        "count_if(NOT is_passive) AS n_active",
        "count_if(is_passive) AS n_passive",
    )
    total_exprs = (
        "sum(n_active) AS n_active",
        "sum(n_passive) AS n_passive",
        "bit_or(salt_bits) AS salt_bits",
    )
    largest_group_expr = "max(struct(n_active + n_passive, component_id, n_active, n_passive)) AS largest"
    role_counts = "array(n_active - largest.n_active, n_passive - largest.n_passive, largest.n_active, largest.n_passive)"
    buckets = (
        members.groupBy("bucket", "component_id")
        .agg(*exprs(*count_exprs), salt_bitmask("doc_id"))
        .groupBy("bucket")
        .agg(*exprs(*total_exprs, largest_group_expr))
        .selectExpr(
            "bucket",
            "salt_bits",
            "largest.component_id AS largest_id",
            f"transform({role_counts}, n -> ceil(n / {_TILE_SIDE})) AS n_blocks",
        )
    )
    role_expr = f"if(is_passive, {_PASSIVE}, 0) + if(component_id = largest_id, {_IN_LARGEST_GROUP}, 0)"
    other_roles = f"filter(sequence(0, {_N_ROLES - 1}), other -> (other & role) = 0 AND n_blocks[other] > 0)"
    other_blocks = (
        f"sequence(bigint(other), {_N_ROLES} * n_blocks[other] - 1, {_N_ROLES}L)"
    )
    return (
        join_salted(members, buckets, "bucket", "doc_id")
        .selectExpr("*", f"{role_expr} AS role")
        .selectExpr(
            "doc_id",
            "most_shared",
            "bucket",
            f"role + {_N_ROLES} * pmod(xxhash64(doc_id), n_blocks[role]) AS block",
            f"explode(flatten(transform({other_roles}, other -> {other_blocks}))) AS partner",
        )
        .selectExpr(
            "* EXCEPT (partner)",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
    )


def _surviving_parcels(
    tiles: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the subgroup pairs, lower weight first, for which a document pair in a tile passes the Bayesian test."""
    min_matches = minhash.fewest_matches()
    tile_keys = ["bucket", "low", "high"]

    def prune_tile_pairs(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in [*tile_keys, "block"]])
        columns = {
            name: table[name].to_numpy()
            for name in table.column_names
            if name != "signature"
        }
        signatures = minhash.matrix(table["signature"])
        pair_keys = []
        subgroups, ranks = np.unique(
            [columns["parcel_weight"], columns["parcel"]], axis=1, return_inverse=True
        )
        for pairs in _iter_tile_pairs(
            np.array([columns[name] for name in tile_keys]), columns["block"]
        ):
            sizes = columns["n_shingles"][pairs]
            max_overlap = columns["most_shared"][pairs].min(axis=0)
            is_cross_group = np.not_equal(*columns["component_id"][pairs])
            pairs = pairs[
                :, is_cross_group & minhash.is_similar(max_overlap, sizes.sum(axis=0))
            ]
            smaller, larger = np.sort(
                ranks[pairs[:, prune_candidate_pairs(signatures, *pairs, min_matches)]],
                axis=0,
            )
            pair_keys.append(np.unique(smaller * len(table) + larger))
        (weights, ids), (smaller, larger) = subgroups, np.divmod(
            np.unique(np.concatenate(pair_keys)), len(table)
        )
        return pa.table(
            {
                "doc_id": ids[smaller],
                "other_id": ids[larger],
                "weight": weights[smaller],
            }
        )

    n_groups = max(
        tiles.count() // _TILE_ROWS_PER_GROUP, get_parallelism(sketches.sparkSession)
    )
    group_key = F.pmod(F.xxhash64(*tile_keys), F.lit(n_groups))
    tile_sketches = tiles.join(sketches, "doc_id").withColumn("group", group_key)
    return (
        tile_sketches.groupBy("group")
        .applyInArrow(prune_tile_pairs, WEIGHTED_PAIR_DDL)
        .distinct()
    )


def _iter_tile_pairs(tiles: np.ndarray, blocks: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row index pairs to compare, in bounded chunks. Rows must be sorted by tile and block."""
    row_indices, (_, low, high) = np.arange(len(blocks)), tiles
    tile_ids = np.concatenate(
        [[0], np.cumsum((tiles[:, 1:] != tiles[:, :-1]).any(axis=0))]
    )
    tile_end = np.searchsorted(tile_ids, tile_ids, side="right")
    high_start = np.searchsorted(2 * tile_ids + (blocks == high), 2 * tile_ids + 1)
    right_start = np.where(
        low == high, row_indices + 1, np.where(blocks == low, high_start, tile_end)
    )
    for chunk in iter_chunk_slices(tile_end - right_start, _PAIRS_PER_CHUNK):
        counts = tile_end[chunk] - right_start[chunk]
        offsets = offsets_of(counts)
        right_indices = np.arange(offsets[-1]) + np.repeat(
            right_start[chunk] - offsets[:-1], counts
        )
        yield np.array([np.repeat(row_indices[chunk], counts), right_indices])
