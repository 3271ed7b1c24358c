"""Vector validation for search, and a space-partitioning tree that maps nearby vectors to nearby leaf ids."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_TREE_DEPTH = 10
_MIN_LEAF_SIZE = 16
_POWER_ITERATIONS = 4
# Clipping bound for scaled coordinates. Its square still fits in float32.
_MAX_MAGNITUDE = 1e12


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for the valid rows of ``embeddings`` (``vec_id``, ``embedding``).

    Drops rows with a null id and vectors that are null, empty, all zeros, or contain a null or non-finite
    value. Deduplicates by id, keeping the lexicographically smallest vector. Shorter vectors are treated
    as zero-padded, and other columns are ignored.
    """
    is_finite = (
        "forall(embedding, number -> coalesce(abs(number) < double('inf'), false))"
    )
    valid = embeddings.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, number -> number != 0)"
    )
    return valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("vector")
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to the rows of a zero-padded float64 matrix with at least ``width`` columns."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def euclidean_distances(vectors: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance from each vector to its own target, or to a single shared target.

    Vectors are zero-padded if the targets have more dimensions.
    """
    if pad_width := targets.shape[-1] - vectors.shape[1]:
        vectors = np.pad(vectors, ((0, 0), (0, pad_width)))
    return np.sqrt(np.square(vectors - targets).sum(axis=1))


def positions_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group. ``group_ids`` must be sorted."""
    indices = np.arange(len(group_ids))
    return indices - np.maximum.accumulate(
        np.where(group_ids != np.roll(group_ids, 1), indices, 0)
    )


@dataclass(frozen=True)
class SplitTree:
    """A binary tree that recursively bisects a sample along its principal component.

    Leaves are numbered from left to right. The tree operates on float32 points: vectors centred on the
    sample median and scaled by a typical deviation from it.
    """

    origin: np.ndarray
    unit: float
    directions: np.ndarray
    thresholds: np.ndarray
    centres: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray) -> "SplitTree":
        sample = sample if len(sample) else np.zeros((1, sample.shape[1]))
        n_leaves = 1 << min(
            (len(sample) // (2 * _MIN_LEAF_SIZE)).bit_length(), _MAX_TREE_DEPTH
        )
        origin = _lower_median(sample)
        scale = float(_lower_median(np.abs(sample / 2 - origin / 2).max(axis=1))) or 1.0
        directions, centres = np.zeros((2, n_leaves, sample.shape[1]), np.float32)
        tree = cls(origin, scale, directions, np.zeros(n_leaves), centres)
        rng, points_by_node = np.random.default_rng(0), {
            1: tree.points(sample).astype(np.float64)
        }
        for node in range(1, n_leaves):
            points, direction = points_by_node.pop(node), rng.normal(
                size=sample.shape[1]
            )
            centred = points - points.mean(axis=0)
            for _ in range(_POWER_ITERATIONS):
                direction = centred.T @ (centred @ direction)
                direction /= np.linalg.norm(direction) or 1
            projected = points @ direction
            lower, upper = np.array_split(np.argsort(projected), 2)
            tree.directions[node], tree.thresholds[node] = (
                direction,
                (projected[lower[-1]] + projected[upper[0]]) / 2,
            )
            points_by_node |= {2 * node: points[lower], 2 * node + 1: points[upper]}
        tree.centres[:] = [_lower_median(points) for points in points_by_node.values()]
        return tree

    def points(self, vectors: np.ndarray) -> np.ndarray:
        centred = vectors[:, : len(self.origin)] - self.origin
        return np.clip(centred / self.unit, -_MAX_MAGNITUDE, _MAX_MAGNITUDE).astype(
            np.float32
        )

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        points = self.points(vectors)
        nodes = np.ones(len(vectors), np.int32)
        for _ in range(len(self.centres).bit_length() - 1):
            nodes = 2 * nodes + (
                np.einsum("nd,nd->n", points, self.directions[nodes])
                > self.thresholds[nodes]
            )
        return nodes - len(self.centres)


def _lower_median(values: np.ndarray) -> np.ndarray:
    return np.sort(values, axis=0)[(len(values) - 1) // 2]
