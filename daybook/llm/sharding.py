"""Partition documents into shards of near-equal byte size using a k-d tree over their metadata.

Each shard is a leaf covering a bounding box in metadata space, so a reader filtering by language, source or length
opens only a few shards. Only the few heaviest groups of rows may fall outside their shard's bounds, when balancing
requires it. The implementation uses only DataFrame functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from daybook.functions.sql import UNBOUNDED_FRAME, PRECEDING_FRAME, exprs, over
from daybook.llm.frames import (
    StagingTables,
    broadcast_if_small,
    look_up,
    stage,
    unwrap_rows,
    with_group_aggregates,
)
from daybook.operators.ranking import with_cumulative_counts

# Lower weight bound of each heavy class, as a fraction of the mean shard size, heaviest class first.
HEAVY_WEIGHT_FRACTIONS = (1 / 2, 1 / 8, 1 / 32)
FILE_BYTES = 256 << 20

_LIGHT_WEIGHT_CLASS = len(HEAVY_WEIGHT_FRACTIONS)
_LEFT_FRACTION = "((leaves >> 1) / leaves)"
_GOES_LEFT = f"n_below + weight / 2 < n_total * {_LEFT_FRACTION} - coalesce(surplus, 0)"
_SURPLUS = f"sum(weight * (int(goes_left) - {_LEFT_FRACTION}))"
_ORDERED_TYPES = (NumericType, DateType, TimestampType, TimestampNTZType)


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one byte for a separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int | None = None,
    n_shards: int | None = None,
    size: Column | None = None,
    group: str = "text",
) -> DataFrame:
    """Add or replace ``size``, ``shard`` and ``slot``, the zero-based row number within a shard by ``doc_id``.

    Pass either ``n_shards`` or ``target_bytes``, the maximum mean shard size. Each tree node is split at the
    weighted median of the dimension with the largest spread relative to the whole table; with an odd number
    of leaves, the split point shifts proportionally. Spread is the range for numeric and temporal columns,
    and the cardinality for other columns. ``size`` defaults to ``text_size()``.

    Rows with the same ``group`` value are co-located as one indivisible point if they fit in a shard of the
    mean size. A node splits its points by weight class, heaviest first, and each class shifts its median to
    offset the imbalance left by the previous classes.

    Ties in a dimension are broken by hash, so a dominant source is split like any other. Null, NaN and
    infinite metadata sort first, and a size that is null or below 1 counts as 1. Duplicate rows get
    separate slots, and other columns are preserved. With too few rows some shards stay empty, and empty
    input gives empty output. Texts of any length are only measured and hashed.
    """
    if (
        not dimensions
        or (target_bytes is None) == (n_shards is None)
        or (target_bytes or n_shards or 0) < 1
    ):
        raise ValueError(
            "give at least one dimension, and either target_bytes or n_shards as a positive number"
        )
    axes = {
        f"axis_{i}": isinstance(docs.schema[name].dataType, _ORDERED_TYPES)
        for i, name in enumerate(dimensions)
    }
    indexed = docs.select(
        F.struct("*").alias("row"),
        F.monotonically_increasing_id().alias("row_id"),
        "doc_id",
        F.greatest(text_size() if size is None else size.cast("long"), F.lit(1)).alias(
            "size"
        ),
        F.xxhash64(group).alias("group"),
        *(
            _coordinate(docs, name).alias(axis)
            for name, axis in zip(dimensions, axes, strict=True)
        ),
    )
    rows = stage(indexed, "shard-rows")
    total_bytes = rows.agg(F.sum("size")).first()[0] or 0
    n_shards = n_shards or max(-(-total_bytes // target_bytes), 1)

    with_group_bytes = with_group_aggregates(
        rows.drop("row"), "group", "row_id", F.sum("size").alias("group_bytes")
    )
    fits_in_shard = F.col("group_bytes") <= total_bytes // n_shards
    point_id = F.when(fits_in_shard, F.col("group")).otherwise(
        F.xxhash64("group", "doc_id")
    )
    members = stage(
        with_group_bytes.select(
            "row_id", "doc_id", "size", point_id.alias("point"), *axes
        ),
        "shard-members",
    )
    points = members.groupBy("point").agg(
        F.sum("size").alias("weight"), *(F.min(axis).alias(axis) for axis in axes)
    )
    threshold_flags = (
        (F.col("weight") <= fraction * total_bytes / n_shards).cast("int")
        for fraction in HEAVY_WEIGHT_FRACTIONS
    )
    classified = points.withColumn("weight_class", sum(threshold_flags))
    assigned = look_up(
        members.drop(*axes),
        _build_partition_tree(classified, axes, n_shards),
        "point",
        "row_id",
    )

    sort_keys = assigned.select(
        "shard", F.struct("doc_id", "row_id").alias("place"), F.lit(1).alias("n_equal")
    )
    slots = with_cumulative_counts(sort_keys, "shard", "place").selectExpr(
        "place.row_id", "shard", "n_below AS slot"
    )
    return unwrap_rows(
        rows.join(slots, "row_id"),
        "row",
        {name: F.col(name) for name in ("size", "shard", "slot")},
    )


def write_shards(
    sharded: DataFrame, output_dir: str, file_bytes: int = FILE_BYTES
) -> None:
    """Write the result of ``assign_shards`` as Parquet, partitioned by shard. ``output_dir`` must not exist.

    Each shard is split into enough equal slot ranges to keep their mean ``size`` within ``file_bytes``. Each
    range is written by one task to one file, so a shard may be of any size. Reading a shard's files in
    filename order yields its rows in slot order. Empty input produces no data files.
    """
    if file_bytes < 1:
        raise ValueError("file_bytes must be at least 1")
    staging = StagingTables()
    totals = staging.stage(
        sharded.groupBy("shard").agg(
            *exprs("count(*) AS n_rows", "sum(size) AS n_bytes")
        ),
        "shards",
    )
    max_shard_id, max_shard_bytes = totals.agg(F.max("shard"), F.max("n_bytes")).first()
    n_shards = (max_shard_id or 0) + 1
    files_per_shard = -(-(max_shard_bytes or 1) // file_bytes)
    rows = sharded.select(F.struct("*").alias("row"), "shard", "slot").join(
        broadcast_if_small(totals, n_shards), "shard"
    )
    partitioned = rows.repartitionById(
        n_shards * files_per_shard,
        F.expr(f"int(shard * {files_per_shard} + slot * {files_per_shard} div n_rows)"),
    )
    unwrap_rows(partitioned, "row", {}).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(output_dir)
    staging.release()


def _coordinate(docs: DataFrame, col_name: str) -> Column:
    """Map a column to a finite coordinate or null. Categorical values are hashed, so equal values stay together."""
    value = docs[f"`{col_name}`"]
    data_type = docs.schema[col_name].dataType
    if not isinstance(data_type, _ORDERED_TYPES):
        return F.when(value.isNotNull(), F.xxhash64(value).cast("double"))
    number = (
        value if isinstance(data_type, NumericType) else value.cast("timestamp")
    ).cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def _build_partition_tree(
    points: DataFrame, axes: dict[str, bool], n_shards: int
) -> DataFrame:
    """Assign each ``point`` a ``shard``. A node is represented by its first ``shard`` and its number of ``leaves``.

    ``axes`` maps each coordinate column to whether its type is ordered. All nodes of a level are split together.
    Their medians come from running totals over ranges of the sorted points, so no task processes a whole node.
    """
    extents = [
        (
            F.max(axis) - F.min(axis)
            if is_ordered
            else F.approx_count_distinct(axis) - 1.0
        ).alias(axis)
        for axis, is_ordered in axes.items()
    ]
    staging = StagingTables()
    nodes = staging.stage(
        points.withColumns({"shard": F.lit(0), "leaves": F.lit(n_shards)}), "tree-root"
    )
    global_stats = nodes.agg(
        *extents, F.collect_set("weight_class").alias("classes")
    ).first()
    heavy_classes = sorted(set(global_stats.classes) - {_LIGHT_WEIGHT_CLASS})
    spreads = F.array(
        *(
            F.coalesce(F.col(axis) / (global_stats[axis] or 1.0), F.lit(0.0))
            for axis in axes
        )
    )
    widest_axis = (
        (F.array_position(spreads, F.array_max(spreads)) - 1)
        .cast("int")
        .alias("widest")
    )

    for level in range((n_shards - 1).bit_length()):
        split_axes = nodes.groupBy("shard").agg(*extents).select("shard", widest_axis)
        sort_key = F.struct(
            F.array(*axes)[F.col("widest")].alias("coordinate"), "point"
        )
        keyed = nodes.join(
            broadcast_if_small(split_axes, 2**level), "shard"
        ).withColumn("along", sort_key)
        light = keyed.filter(f"weight_class = {_LIGHT_WEIGHT_CLASS}").withColumn(
            "n_equal", F.col("weight")
        )
        light = with_cumulative_counts(light, "shard", "along")
        if heavy_classes:
            heavy = staging.stage(
                _split_heavy_points(
                    keyed.filter(f"weight_class < {_LIGHT_WEIGHT_CLASS}"), heavy_classes
                ),
                "heavy-points",
            )
            surpluses = broadcast_if_small(
                heavy.groupBy("shard").agg(F.expr(f"{_SURPLUS} AS surplus")), 2**level
            )
            light_assigned = light.join(surpluses, "shard", "left").withColumn(
                "goes_left", F.expr(_GOES_LEFT)
            )
            assigned = heavy.unionByName(light_assigned.select(heavy.columns))
        else:
            assigned = light.withColumn("surplus", F.lit(0)).withColumn(
                "goes_left", F.expr(_GOES_LEFT)
            )
        child_columns = {
            "shard": F.expr("if(goes_left, shard, shard + (leaves >> 1))"),
            "leaves": F.expr("if(goes_left, leaves >> 1, leaves - (leaves >> 1))"),
        }
        nodes = staging.supersede(
            assigned.withColumns(child_columns).select(nodes.columns), "tree-level"
        )
    return nodes.select("point", "shard")


def _split_heavy_points(points: DataFrame, weight_classes: Sequence[int]) -> DataFrame:
    """Add ``goes_left`` to heavy points. A window per node is safe because only a few such points fit in each leaf."""
    preceding_window, node_window = (
        over(["shard"], frame, "along") for frame in (PRECEDING_FRAME, UNBOUNDED_FRAME)
    )
    points = points.withColumn("goes_left", F.lit(None).cast("boolean"))
    for weight_class in weight_classes:
        class_sum = f"sum(if(weight_class = {weight_class}, weight, 0))"
        sums = (
            f"coalesce({class_sum} {preceding_window}, 0) AS n_below",
            f"{class_sum} {node_window} AS n_total",
        )
        points = points.selectExpr(
            "*", *sums, f"{_SURPLUS} {node_window} AS surplus"
        ).selectExpr(
            "* EXCEPT (goes_left, n_below, n_total, surplus)",
            f"if(weight_class = {weight_class}, {_GOES_LEFT}, goes_left) AS goes_left",
        )
    return points
