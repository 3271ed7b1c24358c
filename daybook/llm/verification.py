"""Verify candidate pairs in two stages: Bayesian pruning on signatures, then comparison of full shingle sets."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from daybook.llm.frames import stage, with_group_aggregates
from daybook.llm.minhash import MinHash, prune_candidate_pairs
from daybook.runtime import get_parallelism

PAIR_DDL = "doc_id bigint, other_id bigint"
# Weights are measured in shingles. Other data counts as the number of shingles whose text takes as many bytes.
WEIGHTED_PAIR_DDL = f"{PAIR_DDL}, weight bigint"
CELL_WEIGHT = 100_000

_PAIR = ["doc_id", "other_id"]


def prune(pairs: DataFrame, sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Drop candidate pairs ruled out by their shingle counts or by the posterior of their similarity."""
    min_matches = minhash.fewest_matches()

    def prune_cell(pairs: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("signature", "ascending")])
        indices = _pair_indices(pairs, rows["doc_id"].to_numpy())
        sizes = rows["n_shingles"].to_numpy()[indices]
        selected = np.flatnonzero(
            minhash.is_similar(sizes.min(axis=0), sizes.sum(axis=0))
        )
        selected = selected[
            prune_candidate_pairs(
                minhash.matrix(rows["signature"]), *indices[:, selected], min_matches
            )
        ]
        return pairs.select(_PAIR).append_column("weight", [sizes[0]]).take(selected)

    cell = F.pmod(F.xxhash64("doc_id"), _n_cells(pairs, F.lit(minhash.n_bands)))
    return _in_cells(pairs.withColumn("cell", cell), sketches).applyInArrow(
        prune_cell, WEIGHTED_PAIR_DDL
    )


def confirm(pairs: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Verify pairs on their full shingle sets and return an edge between the ``node`` values of each match.

    An id may have several rows in ``texts``; a pair matches if any text of one id is similar to any text of
    the other. Pairs with the same ``other_id`` share a cell unless their total weight exceeds ``CELL_WEIGHT``.
    """

    def verify_cell(pairs: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        ids, group_starts = np.unique(rows["doc_id"].to_numpy(), return_index=True)
        indices = _pair_indices(pairs, ids)
        matches = minhash.linked(
            rows["text"].combine_chunks(), np.append(group_starts, len(rows)), indices
        )
        return pa.table(
            list(rows["node"].to_numpy()[group_starts[indices[:, matches]]]), _PAIR
        )

    pairs = stage(pairs, "surviving-pairs")
    with_n_parts = with_group_aggregates(
        pairs,
        "other_id",
        "doc_id",
        F.ceil(F.sum("weight") / CELL_WEIGHT).alias("n_parts"),
    )
    cell = F.pmod(
        F.xxhash64("other_id", F.pmod(F.hash("doc_id"), "n_parts")),
        _n_cells(pairs, F.col("weight")),
    )
    return _in_cells(with_n_parts.withColumn("cell", cell), texts).applyInArrow(
        verify_cell, PAIR_DDL
    )


def _n_cells(pairs: DataFrame, weight: Column) -> Column:
    return F.lit(
        max(
            (pairs.agg(F.sum(weight)).first()[0] or 0) // CELL_WEIGHT,
            get_parallelism(pairs.sparkSession),
        )
    )


def _in_cells(pairs: DataFrame, table: DataFrame) -> PandasCogroupedOps:
    """Cogroup the pairs in each hash bucket (``cell``) with one copy of the ``table`` rows they reference."""
    referenced_ids = pairs.selectExpr(
        "cell AS cell", "explode(array(doc_id, other_id)) AS doc_id"
    ).distinct()
    return (
        pairs.select("cell", *_PAIR)
        .groupBy("cell")
        .cogroup(referenced_ids.join(table, "doc_id").groupBy("cell"))
    )


def _pair_indices(pairs: pa.Table, ids: np.ndarray) -> np.ndarray:
    """Return the indices of each pair's ids in the sorted ``ids``, with shape ``(2, n_pairs)``."""
    return np.searchsorted(ids, [pairs[id_col].to_numpy() for id_col in _PAIR])
