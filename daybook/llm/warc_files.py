"""List WARC files and split large ones into byte ranges that tasks can read independently.

Tasks open the files directly through Arrow file systems: local or mounted directories, HDFS, S3, GCS and Azure.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.sql import PRECEDING_FRAME, over
from daybook.llm.frames import stage
from daybook.llm.paging import Paged
from daybook.llm.warc_format import find_valid_span
from daybook.sources import storage
from daybook.sources.tables import create_local_df

# Allows extra extensions such as .gz or .open, but excludes Hadoop's .crc checksum files.
_ARCHIVE_NAME = re.compile(r"\.warc(?:\.\w+)*(?<!\.crc)$", re.IGNORECASE)
_SHORTEST_RANGE = 128 << 20
_LONGEST_RANGE = 2 << 30
_TASKS_PER_CORE = 2


def resolve_location(spark: SparkSession, location: str) -> tuple[FileSystem, str]:
    """Resolve a location to a file system and path the same way Spark would."""
    uri_match = re.fullmatch(
        "(?s)([^:]+):(?://([^/]*))?(.*)", storage.qualify_path(spark, location)
    )
    scheme, authority, path = uri_match.groups("")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
    )


@contextmanager
def open_paged(files: FileSystem, path: str, size: int) -> Iterator[Paged]:
    """Open the first ``size`` bytes of a file, so all tasks see the same data even if it is still being written."""
    with files.open_input_file(path) as file:
        yield Paged(size, file.read_at)


def plan_ranges(
    spark: SparkSession, files: FileSystem, path: str, range_bytes: int | None
) -> DataFrame:
    """Return byte ranges covering all archives under ``path``, partitioned across tasks.

    The columns are ``archive``, ``size``, ``start`` and ``stop``. Finding safe split points takes an extra scan,
    so by default an archive is split only if it is very large or there are too few to keep the cluster busy.
    """
    path_info = files.get_file_info(path)
    file_infos = (
        [path_info]
        if path_info.is_file
        else files.get_file_info(FileSelector(path, recursive=True))
    )
    archive_files = (
        file
        for file in file_infos
        if file is path_info or _ARCHIVE_NAME.search(file.path)
    )
    sizes = [(file.path, file.size) for file in archive_files if file.size]
    total_bytes = sum(size for _, size in sizes)
    n_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    range_bytes = range_bytes or min(
        max(total_bytes // n_tasks, _SHORTEST_RANGE), _LONGEST_RANGE
    )
    n_ranges = sum(-(-size // range_bytes) for _, size in sizes)
    n_tasks = max(min(n_ranges, max(total_bytes // _SHORTEST_RANGE, n_tasks)), 1)

    archives_df = create_local_df(spark, sizes, "archive string, size bigint")
    ranges_df = archives_df.filter(F.col("size") <= range_bytes).selectExpr(
        "*", "0L AS start", "size AS stop"
    )
    if n_ranges > len(sizes):
        ranges_df = ranges_df.union(
            _split_at_record_boundaries(
                archives_df.filter(F.col("size") > range_bytes),
                files,
                range_bytes,
                n_tasks,
            )
        )
    return ranges_df.repartition(n_tasks)


def _split_at_record_boundaries(
    archives_df: DataFrame, files: FileSystem, range_bytes: int, n_tasks: int
) -> DataFrame:
    """Split archives into ranges aligned with the record boundaries a sequential reader would find.

    Each range is probed from its first byte. That byte may be inside a record, and a record may contain a nested
    archive, so if a range's first match starts before an earlier match ends, it is probed again from that end offset.
    """

    def probe_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                with open_paged(files, row["archive"], row["size"]) as archive:
                    row["found_from"], row["found_to"] = find_valid_span(
                        archive, row["entry"], row["stop"]
                    )
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    pending_df = archives_df.selectExpr(
        "*", f"explode(sequence(0L, size - 1, {range_bytes}L)) AS start"
    ).selectExpr(
        "*",
        f"least(start + {range_bytes}, size) AS stop",
        "start AS entry",
        "bigint(NULL) AS found_from",
        "bigint(NULL) AS found_to",
    )
    resolved_df = pending_df.limit(0)
    ddl = pending_df.schema.toDDL()
    entry_offset = F.expr(
        f"greatest(start, max(found_to) {over(['archive'], PRECEDING_FRAME, 'start')})"
    )
    is_resolved = F.expr(
        "true_entry BETWEEN entry AND coalesce(found_from, true_entry)"
    )
    while not pending_df.isEmpty():
        probed_df = stage(
            resolved_df.union(
                pending_df.repartition(n_tasks).mapInArrow(probe_ranges, ddl)
            ),
            "archive-ranges",
        )
        with_entry_df = probed_df.withColumn("true_entry", entry_offset)
        resolved_df = with_entry_df.filter(is_resolved).drop("true_entry")
        pending_df = (
            with_entry_df.filter(~is_resolved)
            .withColumn("entry", F.col("true_entry"))
            .drop("true_entry")
        )
    boundaries_df = probed_df.selectExpr(
        "archive", "size", "if(start = 0, 0, found_from) AS start"
    ).dropna()
    return boundaries_df.selectExpr(
        "*", f"coalesce(lead(start) {over(['archive'], order='start')}, size) AS stop"
    )
