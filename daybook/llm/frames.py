"""DataFrame helpers for salted joins on skewed keys, staging tables, and avoiding column name collisions."""

from collections.abc import Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.runtime import ScratchDir, new_work_path

# Each salt takes one bit of a 64-bit mask.
N_SALTS = 64
MAX_BROADCAST_ROWS = 1_000_000


def stage(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    Unlike a checkpoint, the staged table supports column pruning and gives later plans accurate size statistics.
    """
    return _materialize(df, new_work_path(df.sparkSession, label), compression)


class StagingTables:
    """Tracks staging tables and releases them once the result derived from them is materialized."""

    def __init__(self) -> None:
        self._held: list[ScratchDir] = []

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize ``df``, keeping the existing staging tables."""
        self._held.append(ScratchDir(df.sparkSession, label))
        return _materialize(df, self._held[-1].path)

    def supersede(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize ``df``, which may depend on the existing staging tables, then release those tables."""
        scratch = ScratchDir(df.sparkSession, label)
        staged_df = _materialize(df, scratch.path)
        self.release()
        self._held.append(scratch)
        return staged_df

    def release(self) -> None:
        """Release all staging tables. They must not be read afterwards."""
        while self._held:
            self._held.pop().release()


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows``, an upper bound on the row count, is within the limit. Assumes narrow rows."""
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def with_group_aggregates(
    df: DataFrame, key: str, salt_col: str, *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` per ``key`` and join them back to each row. The key must not be null."""
    agg_df = df.groupBy(key).agg(*aggregates, salt_bitmask(salt_col))
    return join_salted(df, agg_df, key, salt_col)


def look_up(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_col: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be heavily skewed on ``key``, to a lookup table with few rows per key."""
    key_salts_df = df.groupBy(key).agg(salt_bitmask(salt_col))
    return join_salted(df, lookup_df.join(key_salts_df, key), key, salt_col, how)


def salt_bitmask(salt_col: str) -> Column:
    """Return the aggregate ``salt_bits``, a bitmask of the salts present in a group."""
    return F.expr(f"bit_or(1L << pmod(hash({salt_col}), {N_SALTS})) AS salt_bits")


def join_salted(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_col: str, how: str = "inner"
) -> DataFrame:
    """Join on ``key`` and a salt hashed from ``salt_col``, replicating lookup rows only for salts in ``salt_bits``."""
    salt_expr = f"explode(filter(sequence(0, {N_SALTS - 1}), bit -> bit_get(salt_bits, bit) = 1)) AS salt"
    salted_df = df.withColumn("salt", F.pmod(F.hash(salt_col), F.lit(N_SALTS)))
    return salted_df.join(
        lookup_df.selectExpr("* EXCEPT (salt_bits)", salt_expr), [key, "salt"], how
    ).drop("salt")


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"spare_{suffix}") not in existing_names
    )


def unwrap_rows(
    df: DataFrame, struct: str, new_cols: Mapping[str, Column]
) -> DataFrame:
    """Expand the original row stored in ``struct`` and append ``new_cols``, which take precedence on name conflicts."""
    fields = {
        name: F.col(struct)[name]
        for name in df.schema[struct].dataType.names
        if name.lower() not in new_cols
    }
    return df.select(
        *(column.alias(name) for name, column in {**fields, **new_cols}.items())
    )


def _materialize(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
