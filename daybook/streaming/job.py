"""Base class and helpers for starting, resuming and backfilling streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daybook.limits import DEFAULT_LIMITS, Limits
from daybook.operators.extractors import STRICT, Extractor
from daybook.sources.deliveries import DEFAULT_NUM_BATCHES, split_by_arrival_time
from daybook.sources.stored import AppendTable
from daybook.sources.tables import SCHEMAS, read_table

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """A streaming job whose micro-batches update stored tables in ``folder``.

    On restart, Spark replays the uncommitted micro-batch with the same batch ID. Tables skip IDs they
    have already committed, and prior state is read as of before that ID, so each row takes effect
    exactly once. No watermarks are used, because notes may arrive arbitrarily late.
    """

    inputs: tuple[str, ...] = ("diary_notes",)
    output_mode = "append"
    needs_arrival_order = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        limits: Limits = DEFAULT_LIMITS,
        extractor: Extractor = STRICT,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.limits = limits
        self.extractor = extractor

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Combine the ``inputs`` into a single streaming DataFrame for micro-batch processing."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, such as ``1 minute``. By default, stop once caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._process_and_compact)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
        )
        with _stream_defaults(self.spark):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process everything that has arrived since the last run."""
        self.start(*streams).awaitTermination()

    def backfill(
        self, data_dir: str, n_deliveries: int = DEFAULT_NUM_BATCHES
    ) -> DataFrame:
        """Backfill a new job from the stored input tables in several batches and return the result.

        An order-independent job streams the source files directly if there are enough to split into batches.
        Otherwise, rows are staged in the job's inbox directory in arrival order.
        """
        n_files = {
            name: len(read_table(self.spark, data_dir, name).inputFiles())
            for name in self.inputs
        }
        if not self.needs_arrival_order and min(n_files.values()) >= max(
            n_deliveries, 2
        ):
            max_files = {
                name: -(-count // n_deliveries) for name, count in n_files.items()
            }
            self.catch_up(
                *(
                    read_table_stream(
                        self.spark, f"{data_dir}/{name}.parquet", name, max_files[name]
                    )
                    for name in max_files
                )
            )
            return self.result()
        inbox_dirs = {name: f"{self.folder}/inbox/{name}" for name in self.inputs}
        for batch_dfs in zip_longest(
            *(
                split_by_arrival_time(self.spark, data_dir, name, n_deliveries)
                for name in inbox_dirs
            )
        ):
            for batch_df, inbox_dir in zip(batch_dfs, inbox_dirs.values(), strict=True):
                if batch_df is not None:
                    batch_df.write.mode("append").parquet(inbox_dir)
            self.catch_up(
                *(
                    read_table_stream(self.spark, inbox_dir, name)
                    for name, inbox_dir in inbox_dirs.items()
                )
            )
        return self.result()

    def _process_and_compact(self, batch_df: DataFrame, batch_id: int) -> None:
        self.process(batch_df, batch_id)
        for table in vars(self).values():
            if isinstance(table, AppendTable):
                table.compact_if_due()


def read_table_stream(
    spark: SparkSession, folder: str, table_name: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the schema of the given input table."""
    options = {"maxFilesPerTrigger": max_files} if max_files else {}
    return (
        spark.readStream.schema(SCHEMAS[table_name]).options(**options).parquet(folder)
    )


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so that a query copies them on startup.

    State is stored off-heap in RocksDB. State partitions cannot be coalesced at runtime, so the
    shuffle partition count follows the cluster's parallelism instead of Spark's fixed default.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
