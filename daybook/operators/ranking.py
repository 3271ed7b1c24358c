"""Exact distributed ranking that avoids shuffling a whole group into one partition."""

from pyspark.sql import DataFrame

from daybook.functions.sql import PRECEDING_FRAME, UNBOUNDED_FRAME, exprs, over
from daybook.runtime import checkpoint

N_SALT_BUCKETS = 64


def with_cumulative_counts(
    counts_df: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Add ``n_below`` and ``n_total`` to rows that each hold a distinct value and its count ``n_equal``.

    Values are range-partitioned and summed within each partition, so the group-wide window only sees
    partition totals. The checkpoint pins the sampled range boundaries across both reads and any retries.
    """
    partitioned_df = checkpoint(
        counts_df.repartitionByRange(group_col, value_col).selectExpr(
            "*", "spark_partition_id() AS range_no"
        )
    )
    offsets_df = (
        partitioned_df.groupBy(group_col, "range_no")
        .agg(*exprs("sum(n_equal) AS in_range"))
        .selectExpr(
            group_col,
            "range_no",
            f"coalesce(sum(in_range) {over([group_col], PRECEDING_FRAME, 'range_no')}, 0) AS below_range",
            f"sum(in_range) {over([group_col], UNBOUNDED_FRAME, 'range_no')} AS n_total",
        )
    )
    prefix_sum_sql = f"coalesce(sum(n_equal) {over([group_col, 'range_no'], PRECEDING_FRAME, value_col)}, 0)"
    return (
        partitioned_df.join(offsets_df, [group_col, "range_no"])
        .selectExpr("*", f"below_range + {prefix_sum_sql} AS n_below")
        .drop("range_no", "below_range")
    )


def with_rank_counts(
    df: DataFrame, group_col: str, value_col: str, weight: str = "1L"
) -> DataFrame:
    """Add each row's weighted ``n_below``, ``n_equal`` and ``n_total`` counts within its group.

    ``df`` is read twice, so checkpoint it first. Frequent values would skew the join, so rows are
    salted, and each value's counts are replicated only to the salt buckets in which it occurs.
    """
    salted_df = df.selectExpr("*", f"pmod(hash(*), {N_SALT_BUCKETS}) AS salt")
    counts_df = salted_df.groupBy(group_col, value_col).agg(
        *exprs(f"sum({weight}) AS n_equal", "bit_or(1L << salt) AS salt_bits")
    )
    salts_sql = f"explode(filter(sequence(0, {N_SALT_BUCKETS - 1}), bit -> bit_get(salt_bits, bit) = 1)) AS salt"
    rank_counts_df = with_cumulative_counts(counts_df, group_col, value_col).selectExpr(
        "* EXCEPT (salt_bits)", salts_sql
    )
    return salted_df.join(rank_counts_df, [group_col, value_col, "salt"]).drop("salt")
