"""Tests for WARC round trips and recovery from corruption. All pages are synthetic."""

import base64
import datetime as dt
import email
import gzip
import hashlib
import io
import random
import tracemalloc
import zlib
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import paging, queries, queries_sql, warc
from daybook.llm.__main__ import main
from daybook.llm.paging import Paged
from daybook.llm.warc_format import (
    Gap,
    Record,
    gzip_member,
    serialize_record,
    salvage_records,
)
from daybook.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    connect,
    random_text,
    write_corpus,
)
from tests.support import assert_matches_sql

parametrize_compression = pytest.mark.parametrize(
    "zipped", [False, True], ids=["plain", "gzip"]
)


def record(number, zipped=False, block=None, **fields):
    required_fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{number}>",
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    serialized = serialize_record(
        required_fields | fields,
        random.Random(number).randbytes(300) if block is None else block,
    )
    return gzip_member(serialized, 6) if zipped else serialized


def get_parse_outcomes(archive):
    """Return each entry's record number or gap reason, asserting that the distinct ranges cover every byte exactly once."""
    entries = list(salvage_records(archive))
    ranges = list(
        dict.fromkeys((entry.offset, entry.offset + entry.length) for entry in entries)
    )
    assert [start for start, _ in ranges] + [len(archive)] == [0] + [
        end for _, end in ranges
    ]
    return [
        (
            entry.reason
            if isinstance(entry, Gap)
            else int(entry.fields["warc-record-id"][10:-1])
        )
        for entry in entries
    ]


def read_resolved_records(spark, archive_dir):
    return warc.resolve_revisits(
        warc.index_archives(warc.read_archives(spark, archive_dir))
    )


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"noise", "no_version_line"),
        (record(1).replace(b"Length: 300", b"Length: 700"), "bad_length"),
        (record(1).replace(b"Length: 300", b"Length: 99999"), "truncated_block"),
        (record(1).replace(b"Length: 300", b"Length: -3"), "bad_header"),
        (record(1).replace(b"WARC-Date", b"Date"), "bad_header"),
        (record(1)[:25], "bad_header"),
        (record(1, block=b"good").replace(b"good", b"evil"), "bad_block_digest"),
        (record(1, **{"WARC-Payload-Digest": "sha256:00"}), "bad_payload_digest"),
        (record(1, True)[:10] + b"\xff" * 40, "bad_member"),
        (record(1)[:45], "bad_header"),
        (gzip_member(b"a sound member without a record", 6), "no_version_line"),
        (b"WARC/1.1\r\n\x1f\x8b\x08" * 50, "bad_header"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
@parametrize_compression
def test_parser_resumes_after_each_corruption_type(damaged, reason, zipped):
    assert get_parse_outcomes(
        record(0, zipped) + damaged + record(2) + record(3, zipped)
    ) == [0, reason, 2, 3]


def test_truncated_archives():
    assert get_parse_outcomes(b"") == []
    assert get_parse_outcomes(record(0) + record(1)[:30]) == [0, "truncated_header"]
    assert get_parse_outcomes(record(0, True) + record(1, True)[:-20]) == [
        0,
        "truncated_member",
    ]
    assert get_parse_outcomes(record(0, True)[:-8] + record(1, True)) == [
        0,
        "bad_member",
        1,
    ]


def test_flags_record_with_bad_gzip_member_checksum():
    archive = record(0, True)[:-8] + bytes(8) + record(1, True)
    assert get_parse_outcomes(archive) == [0, "bad_member", 1]
    assert [
        entry.member_fault
        for entry in salvage_records(archive)
        if isinstance(entry, Record)
    ] == ["bad_member", None]


@pytest.mark.parametrize("share", [0.1, 0.5, 0.9, 1])
def test_single_member_gzip_recovers_records_before_corrupt_byte(share, monkeypatch):
    monkeypatch.setattr(paging, "PAGE_BYTES", 3000)
    records = [
        record(number, block=random_text(number, 40).encode()) for number in range(300)
    ]
    archive = bytearray(gzip.compress(b"".join(records)))
    corrupt_offset = int(share * (len(archive) - 6))
    decompressed = zlib.decompressobj(wbits=31).decompress(archive[:corrupt_offset])
    archive[corrupt_offset] ^= 0xFF
    *recovered, last_entry = salvage_records(bytes(archive))
    expected = [
        entry.payload
        for serialized in records
        if serialized in decompressed
        for entry in salvage_records(serialized)
    ]
    assert [entry.payload for entry in recovered[: len(expected)]] == expected and len(
        expected
    ) > 200 * share
    assert all(
        entry.member_fault for entry in recovered
    ) and last_entry.reason.endswith("_member")


@pytest.mark.parametrize("level", [0, 6], ids=["stored", "deflated"])
def test_single_member_gzip_recovers_records_before_any_truncation(level):
    records = [record(number) for number in range(4)]
    archive = gzip_member(b"".join(records), level)
    for length in range(3, len(archive)):
        decompressed = zlib.decompressobj(wbits=31).decompress(archive[:length])
        intact_numbers = [
            number
            for number, serialized in enumerate(records)
            if serialized in decompressed
        ]
        assert get_parse_outcomes(archive[:length]) == [
            *intact_numbers,
            "truncated_member",
        ]


@pytest.mark.parametrize(
    "false_start",
    [
        b"WARC/1.1\r\n",
        b"a:WARC/1.0\r\n",
        b"\x1f\x8b\x08\x08",
        b"\x1f\x8b\x08\x1e",
        # Each of these gzip members is a chain of DEFLATE stored blocks spanning all subsequent members.
        b"\x1f\x8b\x08" + bytes(8) + b"\x0a\x00\xf5\xff",
    ],
    ids=["version", "field", "name", "options", "stored"],
)
@pytest.mark.parametrize("ending", [b"", b"\r\n"], ids=["open", "closed"])
def test_repeated_false_start_markers_yield_one_gap_in_linear_time(
    false_start, ending, monkeypatch
):
    bytes_read, original_read = [], Paged.read

    def read_and_count(data, start, end):
        chunk = original_read(data, start, end)
        bytes_read[-1] += len(chunk)
        return chunk

    monkeypatch.setattr(Paged, "read", read_and_count)
    for n_starts in (5000, 10_000):
        bytes_read.append(0)
        first, gap, last = get_parse_outcomes(
            record(0) + false_start * n_starts + ending + record(1)
        )
        assert (first, type(gap), last) == (0, str, 1)
    assert bytes_read[1] < 2.5 * bytes_read[0]


@parametrize_compression
@given(
    start=st.integers(0, 2800), n_lost=st.integers(0, 700), noise=st.binary(max_size=40)
)
@settings(max_examples=150, deadline=None, derandomize=True, database=None)
def test_recovers_all_intact_records(zipped, start, n_lost, noise):
    records = [record(number, zipped) for number in range(6)]
    archive = b"".join(records)
    corrupted = archive[:start] + noise + archive[start + n_lost :]
    assert set(get_parse_outcomes(corrupted)) >= {
        number for number, serialized in enumerate(records) if serialized in corrupted
    }
    payloads = {
        entry.payload
        for entry in salvage_records(corrupted)
        if isinstance(entry, Record)
    }
    assert payloads <= {entry.payload for entry in salvage_records(archive)}


def test_parses_third_party_format_variants():
    nested = record(0, block=record(7) + record(8, True))
    hex_digest = f"MD5:{hashlib.md5(b'x').hexdigest()}"
    folded = record(
        1, block=b"x", **{"Note": "two\r\n lines", "WARC-Payload-Digest": hex_digest}
    )
    assert get_parse_outcomes(nested + folded.replace(b"WARC/1.1", b"WARC/1.0")) == [
        0,
        1,
    ]
    assert next(salvage_records(folded)).fields["note"] == "two lines"
    assert get_parse_outcomes(gzip.compress(record(0) + b"noise" + record(1))) == [
        0,
        "no_version_line",
        1,
    ]


def test_parses_gzip_header_with_all_optional_fields():
    member = record(0, True)
    header = (
        b"\x1f\x8b\x08\x1e"
        + member[4:10]
        + b"\x04\x00sl\x00\x00"
        + b"name\x00"
        + b"comment" * 999
        + b"\x00"
    )
    assert get_parse_outcomes(
        header
        + (zlib.crc32(header) & 0xFFFF).to_bytes(2, "little")
        + member[10:]
        + record(1)
    ) == [0, 1]


@parametrize_compression
def test_peak_memory_scales_with_largest_record_not_archive_size_or_bad_length(
    zipped, monkeypatch
):
    monkeypatch.setattr(paging, "PAGE_BYTES", 1 << 18)
    bad_length_record = record(0).replace(b"Length: 300", b"Length: 5000000")
    archive = bad_length_record + record(1, block=bytes(300_000)) * 200
    archive = gzip_member(archive, 1) if zipped else archive
    tracemalloc.start()
    outcomes = [
        getattr(entry, "reason", "record") for entry in salvage_records(archive)
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert outcomes == ["bad_length", *["record"] * 200] and peak_bytes < 5_000_000


def test_byte_range_reads_match_sequential_read(spark, tmp_path):
    nested = record(
        50, block=b"".join(record(number, number % 2) for number in range(51, 70))
    )
    multi_record_member = gzip_member(b"".join(map(record, range(30, 40))), 0)
    parts = [
        record(0),
        nested,
        record(1, True),
        b"noise" * 900,
        record(2)[:-9],
        multi_record_member,
        record(3),
        nested,
        b"cut",
    ]
    (tmp_path / "mixed.warc").write_bytes(archive := b"".join(parts))
    expected = [
        (entry.offset, entry.length, getattr(entry, "payload", b""))
        for entry in salvage_records(archive)
    ]
    actual = warc.read_archives(spark, str(tmp_path), range_bytes=1500).collect()
    assert sorted(
        (row.offset, row.length, row.payload or b"") for row in actual
    ) == sorted(expected)
    assert get_parse_outcomes(archive) == [
        0,
        50,
        1,
        "no_version_line",
        *range(30, 40),
        3,
        50,
        "no_version_line",
    ]


def test_cli_reads_or_quarantines_every_archive_in_directory(spark, tmp_path, folder):
    crawl_dir = tmp_path / "a crawl" / "_hidden"
    crawl_dir.mkdir(parents=True)
    names = [
        "a.warc",
        "_b.warc",
        ".c.warc.gz",
        "d.WARC.GZ",
        "e%20.warc.gz.open",
        "notes.txt",
        ".a.warc.crc",
    ]
    for number, name in enumerate(names):
        (crawl_dir / name).write_bytes(record(number, ".gz" in name.lower()))
    (crawl_dir / "f.warc.zst").write_bytes(b"another compression")
    (crawl_dir / "empty.warc").touch()
    main(["salvage", "--input", str(crawl_dir.parent), "--output", folder])
    outputs = (
        spark.read.parquet(f"{folder}/{name}").collect()
        for name in ("records", "quarantine")
    )
    assert [{Path(row.archive).name for row in rows} for rows in outputs] == [
        set(names[:5]),
        {"f.warc.zst"},
    ]


def test_written_archives_are_readable_by_reference_parser(spark, data_dir, folder):
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    warc.write_archives(pages, folder, archive_bytes=200_000)
    stream = io.BytesIO(
        b"".join(
            gzip.decompress(file.read_bytes())
            for file in Path(folder).glob("*.warc.gz")
        )
    )
    records = {}
    while version := stream.readline():
        fields = email.message_from_bytes(b"".join(iter(stream.readline, b"\r\n")))
        block = stream.read(int(fields["Content-Length"]))
        assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
        assert (
            base64.b32decode(fields["WARC-Block-Digest"].removeprefix("sha1:"))
            == hashlib.sha1(block).digest()
        )
        records[fields["WARC-Record-ID"]] = (
            fields,
            block.partition(b"\r\n\r\n")[2].decode(),
        )
    parsed_pages = [
        (
            int(fields["WARC-Page-ID"]),
            fields["WARC-Target-URI"],
            records[fields.get("WARC-Refers-To", record_id)][1],
        )
        for record_id, (fields, _) in records.items()
    ]
    assert sorted(parsed_pages) == sorted(pages.collect())
    assert {file.name.partition("-")[0] for file in Path(folder).iterdir()} == {
        "part",
        "_manifest",
    }


def test_sample_pages_round_trip(spark, data_dir):
    assert_matches_sql(
        queries.archived_pages(spark, data_dir),
        connect(data_dir),
        queries_sql.ARCHIVED_PAGES,
    )


def test_edge_case_pages_and_revisit_size_threshold(spark, tmp_path):
    htmls = [*EDGE_CASE_TEXTS, "x" * 999, "é" * 500, "\r\n\r\nWARC/1.1\r\n"] * 2 + [
        "hot" * 400
    ] * 300
    urls = [
        None,
        "",
        "http://a.example/ b\r\nWARC-Type: forged",
        "http://ไทย.example/ ",
    ]
    data_dir = write_corpus(
        tmp_path, pages=[(n - 5, urls[n % 4], html) for n, html in enumerate(htmls)]
    )
    assert_matches_sql(
        queries.archived_pages(spark, data_dir),
        connect(data_dir),
        queries_sql.ARCHIVED_PAGES,
    )


@pytest.mark.parametrize("gzip_level", [None, 1])
def test_writes_valid_archives_for_null_ids_duplicate_rows_and_large_pages(
    spark, folder, gzip_level
):
    rows = [
        (1, "u", "a" * 1000),
        (1, "u", "a" * 1000),
        (2, "u", "a" * 1000),
        (None, "u", "a" * 1000),
    ]
    pages = create_local_df(
        spark, [*rows, (3, "u", "b" * 2**24)], TABLE_SCHEMAS["pages"]
    ).selectExpr("*", "0 AS digest")
    warc.write_archives(
        pages, folder, dt.datetime(2024, 5, 1, tzinfo=dt.UTC), gzip_level=gzip_level
    )
    content = b"".join(
        file.read_bytes()
        for file in Path(folder).glob("*.warc.gz" if gzip_level else "*.warc")
    )
    assert (gzip.decompress(content) if gzip_level else content).count(
        b"WARC-Date: 2024-05-01T00:00:00Z\r\n"
    ) == 5
    actual = (
        read_resolved_records(spark, folder)
        .orderBy("page_id")
        .select("page_id", "payload_bytes", "refers_to")
        .collect()
    )
    assert actual == [
        (None, 1000, None),
        (1, 1000, 2),
        (1, 1000, 2),
        (2, 1000, None),
        (3, 2**24, None),
    ]
    assert warc.select_gaps(warc.read_archives(spark, folder)).isEmpty()
    with pytest.raises(FileExistsError, match="already exists"):
        warc.write_archives(pages.filter("page_id = 1"), folder)


def test_corrupt_record_is_reported_as_gap_and_its_revisits_stay_unresolved(
    spark, folder
):
    pages = create_local_df(
        spark,
        [(n, "u", "copy" * 300 if n < 2 else f"page {n}") for n in range(40)],
        TABLE_SCHEMAS["pages"],
    )
    warc.write_archives(pages, folder, archive_bytes=5000)
    assert len(list(Path(folder).glob("*.warc.gz"))) >= 4
    target_record = (
        warc.index_archives(warc.read_archives(spark, folder))
        .filter("page_id = 1")
        .first()
    )
    corrupt_dir = Path(f"{folder}-damaged")
    corrupt_dir.mkdir()
    for file in Path(folder).glob("part-*"):
        content = bytearray(file.read_bytes())
        if target_record.archive.endswith(file.name):
            content[target_record.offset + 10] = 0xFF
        (corrupt_dir / file.name).write_bytes(content)
    assert warc.select_gaps(warc.read_archives(spark, str(corrupt_dir))).select(
        "offset", "length"
    ).collect() == [target_record[1:3]]
    rows_by_page_id = {
        row.page_id: row
        for row in read_resolved_records(spark, str(corrupt_dir)).collect()
    }
    assert set(rows_by_page_id) == set(range(40)) - {1} and rows_by_page_id[0][1:5] == (
        None,
        None,
        "revisit",
        None,
    )


def test_null_or_empty_files_return_no_rows(spark):
    files_df = create_local_df(
        spark, [("a", None), (None, b"")], "path string, content binary"
    )
    assert warc.salvage_archives(files_df).isEmpty()
