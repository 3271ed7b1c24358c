"""Find overlapping tokens in two tokenisations of the same bytes using merge-path partitioning.

Merging the two sorted lists of token end offsets traces a path through the grid of A and B tokens, and the
cells on that path are the overlaps. A binary search along a grid diagonal finds where the path crosses it
(Odeh et al., "Merge Path: Parallel Merging Made Simple"). This splits the merge into independent partitions
with equal step counts, regardless of text and token lengths. Each step is vectorised across all partitions.
"""

from dataclasses import dataclass

import numpy as np

from daybook.llm.text import offsets_of

PIECE_STEPS = 64


@dataclass(frozen=True)
class Overlaps:
    """The two token indices and the group id of each overlap, in byte order."""

    a: np.ndarray
    b: np.ndarray
    group: np.ndarray


def find_overlaps(
    a_ends: np.ndarray, b_ends: np.ndarray, partition_size: int = PIECE_STEPS
) -> Overlaps:
    """Return overlapping token pairs, given strictly increasing end offsets. Groups end at shared boundaries."""
    n_steps = len(a_ends) + len(b_ends)
    sentinel = np.iinfo(np.int64).max
    diagonals = np.arange(0, n_steps, partition_size)
    a_pos = split_diagonals(a_ends, b_ends, diagonals)
    a_bounds = np.concatenate([[0], a_ends, np.full(partition_size, sentinel)])
    b_ends = np.append(b_ends, sentinel)

    a_indices, groups = np.empty((2, partition_size, len(diagonals)), np.int32)
    is_overlap = np.empty(a_indices.shape, bool)
    n_closed = np.zeros(len(diagonals), np.int32)
    for step in range(partition_size):
        a_end = a_bounds[a_pos + 1]
        b_end = b_ends[diagonals + step - a_pos]
        # A shared boundary takes two steps, A first. On the second, the tokens are adjacent but do not overlap.
        a_indices[step], groups[step], is_overlap[step] = (
            a_pos,
            n_closed,
            a_bounds[a_pos] < b_end,
        )
        n_closed += a_end == b_end
        a_pos += a_end <= b_end

    # Convert partition-local group ids to global ids. Local group 0 continues the previous partition's open group.
    groups += offsets_of(n_closed)[:-1].astype(np.int32)
    steps = np.flatnonzero(is_overlap.T.ravel()[:n_steps])
    overlapping_a = a_indices.T.ravel()[steps]
    return Overlaps(overlapping_a, steps - overlapping_a, groups.T.ravel()[steps])


def split_diagonals(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal ``d``, count how many of the first ``d`` merged offsets come from A. A sorts first on ties."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        is_before = a_ends[middle] <= b_ends[diagonals[active] - middle - 1]
        low[active[is_before]], high[active[~is_before]] = (
            middle[is_before] + 1,
            middle[~is_before],
        )
    return low
