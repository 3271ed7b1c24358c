"""Block-partitioned storage of packed records, with message passing between blocks.

Iterative algorithms over many small items, such as graph nodes, process them one block at a time. The state table
is bucketed by block, so joining it with the messages shuffles only the messages. Each row holds the records of one
kind sent from ``sender`` to ``block``; a block stores its own state as messages addressed to itself.
"""

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.text import binary_to_numpy, numpy_to_binary, offsets_of
from daybook.runtime import ScratchDir

MESSAGE_DDL = "sender int, block int, kind string, records binary"

_MAX_BUCKETS = 100_000


class BlockStore:
    """Persists each iteration's state as a bucketed table in shared storage, replacing the previous table."""

    def __init__(self, label: str, n_blocks: int) -> None:
        # Extra buckets reduce the chance that two blocks hash to the same task.
        self._n_buckets = min(2 * n_blocks - 1, _MAX_BUCKETS)
        self._label = label
        self._scratch: ScratchDir | None = None

    def pack(
        self, df: DataFrame, pack_block: Callable[[int, pa.Table], list[pa.Table]]
    ) -> DataFrame:
        """Group rows by ``block``, convert each group to messages with ``pack_block``, and persist the result."""

        def pack_group(group: pa.Table) -> pa.Table:
            return pa.concat_tables(pack_block(group["block"][0].as_py(), group))

        partitioned_df = df.withColumn("block", F.col("block").cast("int")).repartition(
            self._n_buckets, "block"
        )
        return self.keep(
            partitioned_df.groupBy("block").applyInArrow(pack_group, MESSAGE_DDL)
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Persist ``MESSAGE_DDL`` rows bucketed by sender. The catalog entry is dropped once the table is loaded."""
        spark = df.sparkSession
        name = f"daybook_{uuid.uuid4().hex}"
        scratch = ScratchDir(df.sparkSession, self._label)
        df.write.bucketBy(self._n_buckets, "sender").saveAsTable(
            name, "parquet", path=scratch.path
        )
        stored_df = spark.table(name)
        spark.sql(f"DROP TABLE {name}")
        self.release()
        self._scratch = scratch
        return stored_df

    def release(self) -> None:
        """Release the scratch directory of the most recently persisted table."""
        if self._scratch:
            self._scratch.release()


def exchange_messages(
    blocks_df: DataFrame,
    messages_df: DataFrame,
    handler: Callable[[int, pa.Table], list[pa.Table]],
    *extra_keys: str,
) -> DataFrame:
    """Call ``handler`` with each block's id and its state plus incoming messages, and return the outgoing messages."""

    def process_block(state: pa.Table, incoming: pa.Table) -> pa.Table:
        rows = pa.concat_tables([state, incoming], promote_options="permissive")
        return pa.concat_tables(handler(state["sender"][0].as_py(), rows))

    # Re-alias the columns so that Spark can distinguish the two sides of the cogroup.
    grouped_messages = messages_df.toDF(*messages_df.columns).groupBy(
        "block", *extra_keys
    )
    grouped_blocks = blocks_df.toDF(*blocks_df.columns).groupBy("sender", *extra_keys)
    return grouped_blocks.cogroup(grouped_messages).applyInArrow(
        process_block, MESSAGE_DDL
    )


def filter_by_kind(messages_df: DataFrame, *kinds: str) -> DataFrame:
    return messages_df.filter(F.col("kind").isin(*kinds))


def pack_messages(
    sender: int, kind: str, records: np.ndarray, blocks: np.ndarray | None = None
) -> pa.Table:
    """Pack ``records`` into one row per destination block, preserving order. ``blocks`` defaults to the sender."""
    if blocks is None:
        destinations, counts = [sender], [len(records)]
    else:
        destinations, counts = np.unique(blocks, return_counts=True)
        records = records.take(np.argsort(blocks, kind="stable"))
    return pa.table(
        {
            "sender": np.full(len(counts), sender, np.int32),
            "block": np.array(destinations, np.int32),
            "kind": pa.repeat(kind, len(counts)),
            "records": numpy_to_binary(records, offsets_of(counts)).cast(pa.binary()),
        }
    )


def unpack_messages(messages: pa.Table, kind: str, dtype: np.dtype) -> np.ndarray:
    """Deserialize the records of the given kind, ordered by sender."""
    return binary_to_numpy(
        _get_sorted_messages(messages, kind)["records"].combine_chunks(), dtype
    )


def get_senders(messages: pa.Table, kind: str, dtype: np.dtype) -> np.ndarray:
    """Return the sender of each record returned by ``unpack_messages``."""
    rows = _get_sorted_messages(messages, kind)
    counts = pc.binary_length(rows["records"]).to_numpy() // dtype.itemsize
    return np.repeat(rows["sender"].to_numpy().astype(np.int64), counts)


def make_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array or scalar per field, in order. The first field sets the length."""
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def _get_sorted_messages(messages: pa.Table, kind: str) -> pa.Table:
    return messages.filter(pc.equal(messages["kind"], kind)).sort_by("sender")
