"""Pack document pieces into training sequences using the best-two-fit bin packing heuristic.

Best-two-fit (Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm") fills one
sequence at a time with the longest pieces that fit, then swaps its shortest piece for the two
unpacked pieces that leave the least free space.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.frames import stage, unwrap_rows

_PLACEMENT_DDL = "row_id bigint, sequence_id bigint, offset bigint"


def pack_pieces(pieces: DataFrame, capacity: int, pool_size: int = 20_000) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` in ``pieces`` (``doc_id``, ``piece``, ``length``).

    Pieces are hash-partitioned into pools of about ``pool_size``, which are packed in parallel using only the
    lengths; the overhead is at most one partially filled sequence per pool. Length ties are broken by the smaller
    ``doc_id``, so the result is independent of input partitioning. Duplicate rows are each packed. A null length
    is treated as 0, and a length that is negative or above ``capacity`` raises an error. Other columns are
    preserved, and empty input returns no rows.
    """
    indexed = stage(
        pieces.selectExpr(
            "struct(*) AS row", "monotonically_increasing_id() AS row_id"
        ),
        "pieces",
    )
    n_pools = max(-(-indexed.count() // pool_size), 1)
    lengths = indexed.selectExpr(
        "row_id", "row.doc_id", "row.piece", "coalesce(row.length, 0) AS length"
    )
    pooled = lengths.withColumn(
        "pool", F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(n_pools))
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        sizes = pool["length"].to_pylist()
        sequence_ids = np.empty(len(pool), np.int64)
        offsets = np.empty(len(pool), np.int64)
        for sequence_id, indices in enumerate(
            best_two_fit(sizes, capacity), pool["pool"][0].as_py() << 32
        ):
            offset = 0
            for index in indices:
                sequence_ids[index], offsets[index] = sequence_id, offset
                offset += sizes[index]
        return pa.table(
            {"row_id": pool["row_id"], "sequence_id": sequence_ids, "offset": offsets}
        )

    packed = indexed.join(
        pooled.groupBy("pool").applyInArrow(pack_pool, _PLACEMENT_DDL), "row_id"
    )
    return unwrap_rows(
        packed, "row", {name: F.col(name) for name in ("sequence_id", "offset")}
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with the concatenated ``token_ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def best_two_fit(sizes: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield each packed bin as a list of indices into ``sizes``."""
    if not all(0 <= size <= capacity for size in sizes):
        raise ValueError(
            f"every length must be from 0 to {capacity}; cut longer documents first"
        )
    unpacked = _UnpackedItems(sizes)
    while unpacked.sizes:
        bin_items, free_space = [], capacity
        while n_fitting := bisect_right(unpacked.sizes, free_space):
            bin_items.append(unpacked.take(unpacked.sizes[n_fitting - 1]))
            free_space -= sizes[bin_items[-1]]
        # Never swap out a bin's only item, since it is the hardest remaining one to place.
        if free_space and len(bin_items) > 1:
            smallest = sizes[bin_items[-1]]
            pair = unpacked.best_pair(free_space + smallest)
            if sum(pair) > smallest:
                replacements = [unpacked.take(size) for size in pair]
                unpacked.put(bin_items.pop(), smallest)
                bin_items += replacements
        yield bin_items


class _UnpackedItems:
    """Unpacked items grouped by size. ``sizes`` holds the distinct sizes in ascending order."""

    def __init__(self, sizes: Sequence[int]):
        self.sizes: list[int] = []
        self._items: dict[int, list[int]] = defaultdict(list)
        for item in reversed(range(len(sizes))):
            self.put(item, sizes[item])

    def put(self, item: int, size: int) -> None:
        if not self._items[size]:
            insort(self.sizes, size)
        self._items[size].append(item)

    def take(self, size: int) -> int:
        if len(self._items[size]) == 1:
            del self.sizes[bisect_left(self.sizes, size)]
        return self._items[size].pop()

    def best_pair(self, capacity: int) -> tuple[int, ...]:
        """Return the sizes of the two items with the largest sum within ``capacity``, or ``()`` if no pair fits."""
        best = ()
        low = 0
        high = bisect_right(self.sizes, capacity) - 1
        while (
            low < high or (low == high and len(self._items[self.sizes[low]]) > 1)
        ) and sum(best) < capacity:
            pair = (self.sizes[high], self.sizes[low])
            if sum(pair) > capacity:
                high -= 1
            else:
                best, low = max(best, pair, key=sum), low + 1
        return best
