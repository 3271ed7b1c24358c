"""Group near-duplicate documents using banded MinHash with sequential Bayesian verification.

Documents that share a band form a candidate pair. Their signatures are compared batch by batch until the
posterior rules out a match, and the remaining pairs are verified on their full shingle sets. To keep the
cost linear in the size of a duplicate group, candidates are processed in three steps:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each representative is compared with the leaders of its buckets, which connects almost every group.
3. Buckets that still span multiple groups are compared across groups, in tiles of bounded size.
   Members of large buckets are paired through a prefix index of their rarest shingles.

A pair is skipped only if it is already connected, or if an upper bound on its shingle overlap rules out
a match. The resulting groups are therefore the same as if every candidate pair were compared.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.components import connected_components
from daybook.llm.frames import (
    StagingTables,
    broadcast_if_small,
    join_salted,
    salt_bitmask,
    unused_column_name,
    stage,
)
from daybook.llm.minhash import MinHash
from daybook.llm.mixed_buckets import find_cross_group_links
from daybook.llm.text import sanitize_text, with_text_columns
from daybook.llm.verification import PAIR_DDL, confirm, prune


def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest id in the connected component, and that document is the one kept. A text
    that is null or has no words has no shingles and matches nothing. Rows with a null id are kept, with a null
    component. Duplicate rows count as one document, but each gets an output row. Other columns are ignored,
    and empty input gives an empty result. Task memory scales with the longest text.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    sketched = with_text_columns(
        texts, minhash.sketch, "n_shingles bigint, fingerprint binary, signature binary"
    )
    sketches = stage(sketched.drop("text"), "sketches")
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    min_exprs = (
        F.min(name).alias(name) for name in ("doc_id", "n_shingles", "signature")
    )
    distinct = stage(
        sketches.filter(is_eligible)
        .groupBy("fingerprint")
        .agg(*min_exprs, salt_bitmask("doc_id")),
        "sets",
    )

    roots = _find_components(
        distinct.select("doc_id", "n_shingles", "signature"), texts, minhash
    ).toDF("doc_id", "root")
    grouped = distinct.join(roots, "doc_id", "left")
    component_lookup = grouped.selectExpr(
        "fingerprint", "coalesce(root, doc_id) AS component_id", "salt_bits"
    )
    members = join_salted(
        sketches.filter(is_eligible), component_lookup, "fingerprint", "doc_id"
    )
    ineligible = sketches.filter(~is_eligible).withColumn(
        "component_id", F.col("doc_id")
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return members.unionByName(ineligible).select(
        "doc_id", "n_shingles", "component_id", is_kept
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows of ``docs`` whose ids ``near_duplicate_groups`` marks as ``kept``, preserving all columns."""
    id_col = unused_column_name(docs)
    ids = stage(
        near_duplicate_groups(docs, minhash)
        .filter("NOT kept")
        .select("doc_id")
        .toDF(id_col),
        "dropped",
    )
    return docs.join(
        broadcast_if_small(ids, ids.count()),
        F.col("doc_id") == F.col(id_col),
        "left_anti",
    )


def _find_components(
    representatives: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compute the connected components of the representatives, then release the staged candidate tables."""
    tables = StagingTables()
    leader_pairs = tables.stage(
        _pair_with_leaders(representatives, minhash), "leader-pairs"
    )
    # Every document that shares a bucket appears in a leader pair, so other texts and signatures can be dropped.
    candidate_ids = leader_pairs.select(
        F.explode(F.array("doc_id", "other_id")).alias("doc_id")
    ).distinct()
    sketches = tables.stage(
        representatives.join(candidate_ids, "doc_id", "left_semi"), "candidate-sketches"
    )
    ids = broadcast_if_small(sketches.select("doc_id"), sketches.count())
    texts = tables.stage(texts.join(ids, "doc_id", "left_semi"), "candidate-texts")

    candidate_pairs = prune(leader_pairs, sketches, minhash)
    roots = connected_components(
        confirm(candidate_pairs, texts.selectExpr("*", "doc_id AS node"), minhash)
    )
    components = connected_components(
        roots.union(find_cross_group_links(sketches, roots, texts, minhash))
    )
    tables.release()
    return components


def _pair_with_leaders(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return pairs forming a spanning tree of each bucket around its leaders, the members that share the most bands.

    Leaders are selected within each batch first, and only they are shuffled by bucket, which avoids hot keys.
    """

    def select_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("doc_id")
            ids = batch["doc_id"].to_numpy()
            buckets = minhash.buckets(minhash.matrix(batch["signature"]))
            keys, bucket_indices, sizes = np.unique(
                buckets, return_inverse=True, return_counts=True
            )
            n_unshared_bands = (sizes[bucket_indices] == 1).sum(axis=1)
            order = np.argsort(n_unshared_bands, kind="stable")
            leaders = order[
                np.unique(bucket_indices[order], return_index=True)[1]
                // minhash.n_bands
            ]
            members, bands = np.nonzero(
                leaders[bucket_indices] != np.arange(len(ids))[:, None]
            )
            pair_keys = np.unique(
                members * len(ids) + leaders[bucket_indices[members, bands]]
            )
            for columns in (
                {
                    "doc_id": ids[leaders],
                    "bucket": keys,
                    "lone_bands": n_unshared_bands[leaders],
                },
                {
                    "doc_id": ids[pair_keys // len(ids)],
                    "other_id": ids[pair_keys % len(ids)],
                    "bucket": ~pair_keys,
                },
            ):
                nulls = pa.nulls(len(columns["doc_id"]), pa.int64())
                yield pa.record_batch(
                    dict.fromkeys(("doc_id", "other_id", "bucket", "lone_bands"), nulls)
                    | columns
                )

    local_results = sketches.mapInArrow(
        select_local_leaders, f"{PAIR_DDL}, bucket bigint, lone_bands bigint"
    )
    # Pairs formed within a batch pass through the window unchanged. Their negative keys never collide with a bucket.
    leader = F.first("doc_id").over(
        Window.partitionBy("bucket").orderBy("lone_bands", "doc_id")
    )
    pairs = local_results.select(
        "doc_id", F.coalesce("other_id", leader).alias("other_id")
    )
    return pairs.filter("doc_id != other_id").distinct()
