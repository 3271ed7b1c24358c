"""Write pages as WARC archives, and recover valid records from potentially corrupt archives."""

import datetime as dt
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.llm.frames import look_up, stage, with_group_aggregates
from daybook.llm.text import CHUNK_BYTES, iter_chunk_slices
from daybook.llm.warc_files import resolve_location, open_paged, plan_ranges
from daybook.llm.warc_format import (
    Gap,
    Record,
    gzip_member,
    format_sha1_digest,
    serialize_record,
    salvage_records,
)

ENTRY_DDL = (
    "archive string, offset bigint, length bigint, gap_reason string, fields map<string, string>, payload binary, "
    "member_fault string"
)

_HEADER_BYTES = 512
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    crawled_at: dt.datetime | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 32 << 20,
    gzip_level: int | None = 1,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to ``output_dir``, which must not exist.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as the response and the others as revisits of it. Each archive holds up to about ``archive_bytes``,
    with one gzip member per record unless ``gzip_level`` is None. ``crawled_at`` defaults to now. Archives are
    written to temporary files and renamed when complete, and task retries write identical bytes. The
    ``_manifest`` table is written last.

    A null html becomes an empty payload and a null url becomes ``about:blank``. A page with a null id is always
    a response and is never referenced by a revisit. Duplicate rows each produce a record, other columns are
    ignored, and empty input produces no archives.
    """
    fs, path = resolve_location(pages.sparkSession, output_dir)
    if fs.get_file_info(path).type != FileType.NotFound:
        raise FileExistsError(f"{output_dir} already exists")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    url = F.make_valid_utf8(
        F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
    )
    rows = pages.select(
        F.col("page_id").cast("long"), url.alias("url"), payload.alias("payload")
    )
    rows = rows.withColumn("digest", F.sha1("payload"))
    sizes = stage(
        rows.select("page_id", "digest", F.length("payload").alias("size")),
        "payload-sizes",
    )
    dedup_candidates = sizes.where(
        F.col("page_id").isNotNull() & (F.col("size") >= min_revisit_bytes)
    )
    with_response_id = with_group_aggregates(
        dedup_candidates, "digest", "page_id", F.max("page_id").alias("refers_to")
    )
    revisits = with_response_id.where("page_id < refers_to").select(
        "page_id", "digest", "refers_to"
    )

    total_bytes = sizes.agg(F.sum(F.col("size") + _HEADER_BYTES)).first()[0] or 0
    min_parallelism = min(
        pages.sparkSession.sparkContext.defaultParallelism, total_bytes // CHUNK_BYTES
    )
    n_archives = max(total_bytes // archive_bytes + 1, min_parallelism)
    archive = F.pmod(
        F.xxhash64("page_id", "digest", F.when(F.isnull("page_id"), F.col("url"))),
        F.lit(n_archives),
    )
    # Match revisits to their pages in the shuffle that partitions by archive, so payloads are shuffled only once.
    page_key = ("archive", "page_id", "digest")
    partitioned = (
        rows.unionByName(revisits, allowMissingColumns=True)
        .withColumn("archive", archive)
        .repartition(2 * n_archives, "archive")
        .sortWithinPartitions(*page_key, "url")
        .withColumn("refers_to", F.max("refers_to").over(Window.partitionBy(*page_key)))
        .where("payload IS NOT NULL")
        .sortWithinPartitions(*page_key, "url")
    )
    date = f"{(crawled_at or dt.datetime.now()).astimezone(dt.UTC):%Y-%m-%dT%H:%M:%SZ}"
    extension = "warc" if gzip_level is None else "warc.gz"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[span]
            for batch in batches
            for span in iter_chunk_slices(pc.binary_length(batch["payload"]).to_numpy())
        )
        sorted_rows = (row for chunk in chunks for row in chunk.to_pylist())
        for archive_id, archive_rows in groupby(
            sorted_rows, key=lambda row: row.pop("archive")
        ):
            temp_path = f"{path}/_unfinished-{uuid.uuid4().hex}"
            filename = f"part-{archive_id:05}.{extension}"
            with fs.open_output_stream(temp_path, None, CHUNK_BYTES) as file:
                for record in (
                    _serialize_page_record(date, **row) for row in archive_rows
                ):
                    file.write(
                        record
                        if gzip_level is None
                        else gzip_member(record, gzip_level)
                    )
                size = file.tell()
            fs.move(temp_path, f"{path}/{filename}")
            yield pa.record_batch({"archive": [filename], "size": [size]})

    fs.create_dir(path)
    partitioned.mapInArrow(
        write_partition, "archive string, size bigint"
    ).write.parquet(f"{output_dir}/_manifest")


def read_archives(
    spark: SparkSession, path: str, range_bytes: int | None = None
) -> DataFrame:
    """Read a file or a directory of archives into one ``ENTRY_DDL`` row per valid record or corrupt byte range.

    Any file with ``.warc`` among its extensions (case-insensitive) is an archive, including hidden files. Empty
    archives produce no rows. Corrupt ranges (gaps) have a ``gap_reason``. Records have header ``fields`` keyed
    by lowercase name, a ``payload`` without HTTP headers, and a ``member_fault`` if another part of their gzip
    member is corrupt. Tasks read ranges of about ``range_bytes`` through a small buffer, so memory scales with
    the largest record regardless of archive or range size.
    """
    (fs, root), schema = resolve_location(spark, path), to_arrow_schema(
        StructType.fromDDL(ENTRY_DDL)
    )

    def iter_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, Record | Gap]]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with open_paged(fs, row["archive"], row["size"]) as archive:
                yield from (
                    (row["archive"], entry)
                    for entry in salvage_records(archive, row["start"], row["stop"])
                )

    ranges = plan_ranges(spark, fs, root, range_bytes)
    return ranges.mapInArrow(
        lambda batches: _to_record_batches(iter_entries(batches), schema), ENTRY_DDL
    )


def salvage_archives(files: DataFrame) -> DataFrame:
    """Parse archives in a DataFrame (``path``, ``content``) like ``read_archives``. Null content produces no rows."""
    schema = to_arrow_schema(StructType.fromDDL(ENTRY_DDL))

    def iter_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, Record | Gap]]:
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                yield from (
                    (path, entry) for entry in salvage_records(content.as_py() or b"")
                )

    return files.select("path", "content").mapInArrow(
        lambda batches: _to_record_batches(iter_entries(batches), schema), ENTRY_DDL
    )


def select_gaps(entries: DataFrame) -> DataFrame:
    """Return the quarantine log: the unreadable byte ranges of each archive, with the reason for each."""
    return entries.where("gap_reason IS NOT NULL").select(
        "archive", "offset", "length", "gap_reason"
    )


def index_archives(entries: DataFrame) -> DataFrame:
    """Extract the main header fields of ``entries`` into columns and replace each payload with its size and SHA-1."""
    fields = F.col("fields")
    return entries.select(
        "archive",
        "offset",
        "length",
        "gap_reason",
        "member_fault",
        fields["warc-type"].alias("record_type"),
        fields["warc-record-id"].alias("record_id"),
        fields["warc-refers-to"].alias("original_id"),
        fields["warc-target-uri"].alias("url"),
        fields["warc-page-id"].try_cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )


def resolve_revisits(index: DataFrame) -> DataFrame:
    """Return the responses and revisits in a persisted index, with the size and digest of the full payload.

    For a revisit, ``refers_to`` is the page id of the referenced response. If that response is missing, the
    size, digest and ``refers_to`` are all null.
    """
    responses = index.where("record_type = 'response'")
    payload_cols = ("payload_bytes", "payload_digest")
    originals = responses.selectExpr(
        "record_id AS original_id", "page_id AS refers_to", *payload_cols
    )
    revisits = index.where("record_type = 'revisit'").drop(*payload_cols)
    resolved = look_up(
        revisits, originals.distinct(), "original_id", "record_id", "left"
    )
    pages = resolved.unionByName(responses, allowMissingColumns=True)
    return pages.select("page_id", *payload_cols, "record_type", "refers_to", "url")


def _serialize_page_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: str,
    refers_to: int | None,
) -> bytes:
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(url if page_id is None else page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": format_sha1_digest(bytes.fromhex(digest)),
        "Content-Type": "application/http;msgtype=response",
    }
    if page_id is not None:
        fields["WARC-Page-ID"] = str(page_id)
    if refers_to is not None:
        fields["WARC-Refers-To"] = _record_id(refers_to, digest)
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return serialize_record(
        fields, http_headers.encode() + (payload if refers_to is None else b"")
    )


def _record_id(page_key: int | str, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_key} {digest}').urn}>"


def _to_record_batches(
    entries: Iterable[tuple[str, Record | Gap]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for archive, entry in entries:
        rows.append(
            {
                "archive": archive,
                "gap_reason": getattr(entry, "reason", None),
                **vars(entry),
            }
        )
        buffered_bytes += _HEADER_BYTES + len(rows[-1].get("payload", b""))
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
