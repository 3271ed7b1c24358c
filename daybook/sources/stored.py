"""Parquet tables that are updated in numbered batches.

Each batch is a partitioned write to its own folder and is committed by creating a marker file.
Partial writes are therefore invisible to readers, and replayed batches are skipped. Rows are bucketed
and sorted within each bucket, so a batch reads and compacts only the buckets that it touches.
A table supports only one writer at a time.
"""

from collections import defaultdict
from collections.abc import Collection, Container, Sequence
from contextlib import ExitStack
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.columns import Keys
from daybook.functions.sql import exprs, over
from daybook.runtime import get_parallelism
from daybook.sources import storage
from daybook.sources.tables import create_local_df

BUCKETS_CONF_KEY = "spark.daybook.buckets"
COMPACT_AFTER_BATCHES = 32
PERIOD_DAYS = 28

# A bucket is fully rewritten only once its later parts reach this fraction of the size of its base (first) part.
_COMPACTION_RATIO = 0.25
_NUM_SALTS = 16

# Each broadcast key uses about 130 bytes of memory on every executor and cannot spill to disk.
_MOST_BROADCAST_KEYS = 500_000

# A delta supersedes all parts of its buckets except the base part. A snapshot supersedes all of them.
_KINDS = ("batch", "delta", "snapshot")


class AppendTable:
    """An append-only table, bucketed by date range if a ``time`` column is given."""

    def __init__(
        self, spark: SparkSession, path: str, ddl: str, time: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.time = time
        self.schema = StructType.fromDDL(ddl)
        self._order = [time] if time else []
        self._buckets_of: dict[str, list[int]] = {}

    @cached_property
    def n_buckets(self) -> int:
        """The bucket count, fixed on first use from ``spark.daybook.buckets`` or, if unset, the cluster parallelism."""
        if not storage.list_names(self.spark, f"{self.path}/_buckets"):
            n_buckets = self.spark.conf.get(BUCKETS_CONF_KEY, None) or get_parallelism(
                self.spark
            )
            storage.touch(self.spark, f"{self.path}/_buckets/{int(n_buckets)}")
        return int(storage.list_names(self.spark, f"{self.path}/_buckets")[0])

    def batches(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        return [batch for batch, kind in self._finished() if kind == "batch"]

    def next_batch(self) -> int:
        """Return the batch number that follows the last committed batch."""
        return max(self.batches(), default=-1) + 1

    def write(self, df: DataFrame, batch: int) -> DataFrame:
        """Write ``df`` as a batch, unless that batch is already committed, and return its stored rows."""
        if batch not in self.batches():
            self._store(df, f"batch-{batch}")
        return self.read_batch(batch)

    def read_batch(self, batch: int) -> DataFrame:
        """Read the rows written by one committed batch."""
        return self._scan([f"batch-{batch}"])

    def read(self, before: int | None = None, days: range | None = None) -> DataFrame:
        """Read the table, optionally as it was ``before`` a batch or pruned to the buckets covering epoch ``days``."""
        buckets = days and range(
            days[0] // self._bucket_days, days[-1] // self._bucket_days + 1
        )
        return self._current(self._folders(before, buckets).values())

    def compact(self, max_parts: int = 1) -> None:
        """Compact each bucket that has more than ``max_parts`` parts, so later reads open fewer files.

        This can run concurrently with the writer. Nothing is deleted, as readers may still be active; see
        ``superseded_folders``.
        """
        last_batch = self.next_batch() - 1
        to_compact = defaultdict(list)
        for folders in self._folders(last_batch + 1).values():
            if len(folders) > max_parts:
                base_size, *later_sizes = (
                    storage.get_folder_size(self.spark, f"{self.path}/{folder}")
                    for folder in folders
                )
                if sum(later_sizes) >= _COMPACTION_RATIO * base_size:
                    to_compact["snapshot"].append(folders)
                elif len(later_sizes) > 1:
                    to_compact["delta"].append(folders[1:])
        for kind, bucket_folders in to_compact.items():
            if (last_batch, kind) not in self._finished():
                self._store(self._current(bucket_folders), f"{kind}-{last_batch}")

    def compact_if_due(self) -> None:
        """Compact the buckets that have more than ``COMPACT_AFTER_BATCHES`` parts."""
        self.compact(COMPACT_AFTER_BATCHES)

    def superseded_folders(self) -> list[str]:
        """List the folders superseded by compaction, which a retention job may delete.

        The last batch and the folders it depends on are excluded, because a restarted job reads them again.
        """
        last_batch = self.next_batch() - 1
        retained = {
            folder
            for before in (None, last_batch)
            for folders in self._folders(before).values()
            for folder in folders
        }
        parts = (
            f"{kind}-{batch}" for batch, kind in self._finished() if batch < last_batch
        )
        folders = (
            f"{part}/bucket={bucket}"
            for part in parts
            for bucket in self._buckets(part)
        )
        return [f"{self.path}/{folder}" for folder in folders if folder not in retained]

    @property
    def _bucket_days(self) -> int:
        return max(365 // self.n_buckets, 1)

    def _bucket(self) -> str:
        return (
            f"coalesce(floor(unix_date(date({self.time})) / {self._bucket_days}), 0)"
            if self.time
            else "0"
        )

    def _finished(self) -> list[tuple[int, str]]:
        markers = (
            name.partition("-")
            for name in storage.list_names(self.spark, f"{self.path}/_finished")
        )
        return sorted(
            (int(batch), kind) for kind, _, batch in markers if kind in _KINDS
        )

    def _buckets(self, part: str) -> list[int]:
        if part not in self._buckets_of:
            names = (
                name.partition("bucket=")
                for name in storage.list_names(self.spark, f"{self.path}/{part}")
            )
            self._buckets_of[part] = sorted(
                int(bucket) for _, _, bucket in names if bucket
            )
        return self._buckets_of[part]

    def _folders(
        self, before: int | None = None, buckets: Container[int] | None = None
    ) -> dict[int, list[str]]:
        """Return the active folders of each bucket, oldest first."""
        folders = defaultdict(list)
        for batch, kind in self._finished():
            for bucket in (
                self._buckets(f"{kind}-{batch}")
                if before is None or batch < before
                else ()
            ):
                if buckets is None or bucket in buckets:
                    n_retained = {"batch": None, "delta": 1, "snapshot": 0}[kind]
                    folders[bucket] = [
                        *folders[bucket][:n_retained],
                        f"{kind}-{batch}/bucket={bucket}",
                    ]
        return folders

    def _current(self, bucket_folders: Collection[list[str]]) -> DataFrame:
        return self._scan([folder for folders in bucket_folders for folder in folders])

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], self.schema.toDDL())
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _store(self, df: DataFrame, part: str, is_partitioned: bool = False) -> None:
        df = (
            df.select(*self.schema.names)
            .to(self.schema)
            .withColumn("bucket", F.expr(self._bucket()))
        )
        if self._order:
            # Unlike a plain repartition, a rebalance splits a skewed bucket across several tasks.
            df = (
                df if is_partitioned else df.hint("rebalance", "bucket")
            ).sortWithinPartitions("bucket", *self._order)
        df.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/{part}")
        storage.touch(self.spark, f"{self.path}/_finished/{part}")


class UpsertTable(AppendTable):
    """A table with one current row per key that supports batch inserts, updates and deletes.

    A batch contains each key at most once and deletes a key by setting ``removed`` (a tombstone).
    A key's current version is the one with the highest ``precedence`` values, with ties broken by
    the latest batch. With ``precedence`` set, batches may therefore be applied in any order. Rows are
    bucketed by the lookup keys, ``found_by``, which default to all keys. If one of those is the
    ``time`` column, each period of ``PERIOD_DAYS`` has its own buckets, so a batch of recent
    dates scans no older periods, regardless of how many users it covers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        keys: Keys,
        precedence: Sequence[str] = (),
        found_by: Keys = (),
        time: str | None = None,
    ) -> None:
        super().__init__(spark, path, f"{ddl}, removed boolean, batch_no bigint", time)
        self.keys = list(keys)
        self._order += [key for key in keys if key != time]
        self._found_by = list(found_by or keys)
        self._rank = [*precedence, "batch_no"]

    def write(self, df: DataFrame, batch: int) -> DataFrame:
        return super().write(self._stamped(df, batch), batch)

    def merge(
        self, versions: DataFrame, batch: int, scope: ExitStack | None = None
    ) -> DataFrame:
        """Deduplicate and write a batch, keeping the highest-precedence version of each key.

        With a ``scope``, newly written rows are persisted to executor disk until it closes. They remain
        partitioned by key, so joining or ranking them by key needs no further shuffle.
        """
        # Buckets use the same hash as Spark's partitioner, so the write can reuse the deduplication shuffle.
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        is_partitioned = (
            self._found_by == self.keys
            and not self.time
            and n_partitions % self.n_buckets == 0
        )
        if batch in self.batches():
            return self.read_batch(batch)
        df = self._newest(self._stamped(versions, batch))
        if scope:
            df = (
                df.select(*self.schema.names)
                .to(self.schema)
                .persist(StorageLevel.DISK_ONLY)
            )
            scope.callback(df.unpersist)
        self._store(df, f"batch-{batch}", is_partitioned)
        return df if scope else self.read_batch(batch)

    def replace(self, affected_keys: DataFrame, df: DataFrame, batch: int) -> DataFrame:
        """Upsert the rows of ``df`` for the distinct ``affected_keys``, deleting keys with no matching row."""
        replacements = df.selectExpr("*", "true AS found")
        return self.write(
            affected_keys.join(replacements, self.keys, "left").selectExpr(
                "*", "found IS NULL AS removed"
            ),
            batch,
        )

    def read(self, before: int | None = None) -> DataFrame:
        return self._visible(super().read(before))

    def lookup(
        self, keys_df: DataFrame, before: int | None = None, keys: Keys = ()
    ) -> DataFrame:
        """Return the current rows matching ``keys_df`` on ``found_by``, or on a superset given as ``keys``.

        ``keys_df`` is evaluated twice. Only matching buckets are read, and key ranges are pushed down to the
        Parquet scan. One-to-many lookups are salted to avoid skew. Large key sets use a sort-merge join,
        because Spark's size estimate ignores exploded rows and it would otherwise broadcast them all.
        """
        return self._visible(self.newest_versions(keys_df, before, keys))

    def newest_versions(
        self, keys_df: DataFrame, before: int | None = None, keys: Keys = ()
    ) -> DataFrame:
        """Return the ``lookup`` rows plus tombstones, including the ``removed`` and ``batch_no`` columns."""
        keys = list(keys or self._found_by)
        keys_df = keys_df.select(
            *(F.col(key).cast(self.schema[key].dataType) for key in keys)
        )
        pruning_aggs = exprs(
            f"collect_set({self._bucket()})",
            *(f"array(min({key}), max({key}))" for key in keys),
        )
        n_keys, buckets, *key_ranges = (
            keys_df.agg(F.count("*"), *pruning_aggs).first()
            if self._folders(before)
            else (0, ())
        )
        versions = super()._current(self._folders(before, set(buckets)).values())
        for key, bounds in zip(keys, key_ranges, strict=False):
            versions = versions.filter(F.col(key).between(*bounds))
        if keys != self.keys:
            versions = versions.withColumn(
                "salt", F.pmod(F.hash(*self.keys), F.lit(_NUM_SALTS))
            )
            n_keys *= _NUM_SALTS
            keys_df = self._salted(keys_df.distinct(), n_keys, versions)
        if n_keys > _MOST_BROADCAST_KEYS:
            keys_df = keys_df.hint("merge")
        return self._newest(
            versions.join(keys_df, keys_df.columns, "left_semi").select(
                self.schema.names
            )
        )

    def _bucket(self) -> str:
        hash_expr = (
            f"hash({', '.join(key for key in self._found_by if key != self.time)})"
        )
        if not self.time:
            return f"pmod({hash_expr}, {self.n_buckets})"
        # One year of data spans about as many buckets as a table with no time column.
        buckets_per_period = -(-self.n_buckets * PERIOD_DAYS // 365)
        return f"floor(unix_date({self.time}) / {PERIOD_DAYS}) * {buckets_per_period} + pmod({hash_expr}, {buckets_per_period})"

    def _current(self, bucket_folders: Collection[list[str]]) -> DataFrame:
        """Merge parts on read. The base part, usually the largest, is never sorted and only its keys are rescanned."""
        base = self._scan([folders[0] for folders in bucket_folders])
        if all(len(folders) == 1 for folders in bucket_folders):
            return base
        updates = self._scan(
            [folder for folders in bucket_folders for folder in folders[1:]]
        )
        latest_updates = (
            self._newest(updates)
            if self._rank == ["batch_no"]
            else self._unbeaten(self._newest(updates), base)
        )
        return self._unbeaten(base, updates).union(latest_updates)

    def _unbeaten(self, versions: DataFrame, other_versions: DataFrame) -> DataFrame:
        rank, other_rank = (
            f"struct({', '.join(f'{side}.{name}' for name in self._rank)})"
            for side in ("own", "rival")
        )
        is_superseded = " AND ".join(
            [
                *(f"own.{key} = rival.{key}" for key in self.keys),
                f"{rank} < {other_rank}",
            ]
        )
        return versions.alias("own").join(
            other_versions.alias("rival"), F.expr(is_superseded), "left_anti"
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        order_by = ", ".join(f"{column} DESC NULLS LAST" for column in self._rank)
        ranked = versions.selectExpr(
            "*", f"row_number() {over(self.keys, order=order_by)} AS recency"
        )
        return ranked.filter("recency = 1").drop("recency")

    @staticmethod
    def _salted(
        keys_df: DataFrame, n_salted_keys: int, versions: DataFrame
    ) -> DataFrame:
        """Replicate each key per salt, using only existing salts if too many to broadcast and more than ``versions``."""
        if n_salted_keys <= _MOST_BROADCAST_KEYS or n_salted_keys <= versions.count():
            return keys_df.selectExpr(
                "*", f"explode(sequence(0, {_NUM_SALTS - 1})) AS salt"
            )
        salts_by_key = versions.groupBy(keys_df.columns).agg(
            F.collect_set("salt").alias("salts")
        )
        matched = salts_by_key.join(keys_df.hint("merge"), keys_df.columns)
        return matched.selectExpr(*keys_df.columns, "explode(salts) AS salt")

    @staticmethod
    def _stamped(df: DataFrame, batch: int) -> DataFrame:
        removed_expr = "removed" if "removed" in df.columns else "false"
        return df.withColumns(
            {"removed": F.expr(removed_expr), "batch_no": F.expr(f"{batch:d}L")}
        )

    @staticmethod
    def _visible(df: DataFrame) -> DataFrame:
        return df.filter("NOT removed").drop("removed", "batch_no")
