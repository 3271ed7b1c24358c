"""Serialize and parse WARC records (ISO 28500), and recover valid records from corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from daybook.llm.paging import GZIP_FORMAT, Inflater, PagedGzipMember, Paged

RECORD_END = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
# Gzip header flags (RFC 1952).
_HEADER_CRC = 0x02
_EXTRA = 0x04
_NAME = 0x08
_COMMENT = 0x10
_RESERVED = 0xE0
_VERSION_LINE = re.compile(rb"WARC/[01]\.\d{1,2}\r\n")
_VERSION_BYTES = len(b"WARC/0.18\r\n")
_CANDIDATE_RECORD_START = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_NEWLINE_BEFORE_NON_FIELD = re.compile(rb"\n(?![^\s:]{1,500}+:|[ \t])")
_LINE_FEED = re.compile(b"\n")
_NUL = re.compile(b"\0")
_FIELD = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)", re.ASCII)
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_PEEK_BYTES = 1 << 10


@dataclass(frozen=True)
class Record:
    """A validated record with its byte range, or that of its enclosing gzip member. Field names are lowercase.

    ``member_fault`` is set if the member was truncated or failed its integrity check. In that case the header
    fields are unverified, since a record's digests cover only its block.
    """

    offset: int
    length: int
    fields: Mapping[str, str]
    payload: bytes
    member_fault: str | None = None


@dataclass(frozen=True)
class Gap:
    """A byte range with no valid record (or its enclosing gzip member), and the first validation failure."""

    offset: int
    length: int
    reason: str
    member_fault: str | None = None


class _ArchiveUnit(NamedTuple):
    """An uncompressed record or a gzip member, with the failure reason for the following bytes if already known."""

    start: int
    end: int
    entries: Iterable[Record | Gap]
    fault: str | None = None


class _RecordValidationError(Exception):
    pass


def serialize_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a complete record, adding the content length and block digest to its header fields."""
    computed_fields = {
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in {**fields, **computed_fields}.items()
    )
    return b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, RECORD_END])


def gzip_member(data: bytes, level: int) -> bytes:
    return zlib.compress(data, level, GZIP_FORMAT)


def format_sha1_digest(sha1: bytes) -> str:
    """Format a SHA-1 hash as a WARC digest field value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def salvage_records(
    archive: Paged | bytes, start: int = 0, stop: int | None = None
) -> Iterator[Record | Gap]:
    """Yield every valid record that starts in a byte range of an archive, and gaps for all other bytes.

    The archive may be uncompressed, gzipped or a mix. After a validation failure, scanning resumes at the
    next byte rather than at the record's declared end, so a wrong length cannot skip later records. The
    trade-off is that an archive nested in a corrupt uncompressed record is parsed as top-level records.
    A gzip member of any size yields all its valid records, even if it is truncated or corrupt.

    Memory use scales with the largest record or run of header lines. Time is linear, except that each complete
    header with a consistent length costs one read of its block, whether or not the digest matches.
    """
    data = archive if isinstance(archive, Paged) else Paged.of(archive)
    for unit in _Scanner(data).units(start, data.size if stop is None else stop):
        yield from [unit] if isinstance(unit, Gap) else unit.entries


def find_valid_span(
    archive: Paged, start: int, stop: int
) -> tuple[int | None, int | None]:
    """Return the start and end offsets spanning the records and members ``salvage_records`` finds in a range."""
    span_start = span_end = None
    for unit in _Scanner(archive).units(start, stop):
        if isinstance(unit, _ArchiveUnit):
            span_start = unit.start if span_start is None else span_start
            span_end = unit.end
    return span_start, span_end


class _Scanner:
    """Scans candidate record offsets, tracking ranges ruled out by earlier failures to avoid rescanning them."""

    def __init__(self, data: Paged) -> None:
        self._data = data
        self._is_inflated = isinstance(data, PagedGzipMember)
        self._no_header_before = self._overrun_to = 0
        self._failed_body = None
        self._long_strings = deque(maxlen=8)

    def units(self, position: int, stop: int) -> Iterator[_ArchiveUnit | Gap]:
        gap_start, reason = position, None
        while position < stop:
            self._data.slide_to(position)
            is_gzip = (
                not self._is_inflated
                and self._data.read(position, position + len(_GZIP_MAGIC))
                == _GZIP_MAGIC
            )
            try:
                unit = (
                    self._member_at(position) if is_gzip else self._record_at(position)
                )
            except _RecordValidationError as error:
                reason = reason or str(error)
                position = self._data.find(
                    _VERSION_LINE if self._is_inflated else _CANDIDATE_RECORD_START,
                    position + 1,
                    stop,
                )
                continue
            if reason:
                yield Gap(gap_start, position - gap_start, reason)
            yield unit
            position = unit.end
            gap_start = unit.end
            reason = unit.fault
        if reason:
            yield Gap(gap_start, position - gap_start, reason)

    def _member_at(self, start: int) -> _ArchiveUnit:
        body_start = self._body_of(start)
        # Decompress bytes already consumed by a failed member only if they appear to start a record.
        if body_start == self._failed_body or (
            start < self._overrun_to and not self._opens_a_record(body_start)
        ):
            raise _RecordValidationError("bad_member")
        member = PagedGzipMember(self._data, body_start)
        size, end = member.size, member.end
        if member.fault:
            self._overrun_to = max(self._overrun_to, end)
            records = (
                entry for entry in salvage_records(member) if isinstance(entry, Record)
            )
            size = max((record.offset + record.length for record in records), default=0)
            if not size:
                self._failed_body = body_start
                raise _RecordValidationError(member.fault)
            end = member.end_of(size)
        member_info = {
            "offset": start,
            "length": end - start,
            "member_fault": member.fault,
        }
        return _ArchiveUnit(
            start,
            end,
            (
                replace(entry, **member_info)
                for entry in salvage_records(member, 0, size)
            ),
            member.fault,
        )

    def _body_of(self, start: int) -> int:
        """Return the offset of the compressed data, skipping the gzip header and its optional fields."""
        header = self._data.read(start, start + 12).ljust(12, b"\0")
        flags, position = header[3], start + 10
        if flags & _RESERVED:
            raise _RecordValidationError("bad_member")
        if flags & _EXTRA:
            position += 2 + int.from_bytes(header[10:], "little")
        for _ in range((flags & (_NAME | _COMMENT)).bit_count()):
            position = self._string_end(position) + 1
        return position + (2 if flags & _HEADER_CRC else 0)

    def _string_end(self, start: int) -> int:
        for cached_start, end in self._long_strings:
            if cached_start <= start <= end:
                return end
        end = self._data.find(_NUL, start)
        if end - start > _PEEK_BYTES:
            self._long_strings.append((start, end))
        return end

    def _opens_a_record(self, body_start: int) -> bool:
        prefix = Inflater(
            Paged.of(self._data.read(body_start, body_start + _PEEK_BYTES)), 0
        ).take(_VERSION_BYTES)
        return _VERSION_LINE.match(prefix) is not None

    def _record_at(self, start: int) -> _ArchiveUnit:
        data = self._data
        version = _VERSION_LINE.match(data.read(start, start + _VERSION_BYTES))
        if not version or start < self._no_header_before:
            raise _RecordValidationError("bad_header" if version else "no_version_line")
        # Any other version line within this run of field lines would have the same header end offset.
        self._no_header_before = header_end = (
            data.find(_NEWLINE_BEFORE_NON_FIELD, start) - 1
        )
        block_start = header_end + len(RECORD_END)
        if data.read(header_end, block_start) != RECORD_END:
            is_truncated = data.find(_LINE_FEED, header_end + 2) == data.size
            raise _RecordValidationError(
                "truncated_header" if is_truncated else "bad_header"
            )
        header = data.read(start + version.end(), header_end)
        try:
            fields = _parse_header_fields(header)
            end = block_start + int(fields["content-length"]) + len(RECORD_END)
            if data.read(end - len(RECORD_END), end) != RECORD_END:
                raise _RecordValidationError(
                    "truncated_block" if end > data.size else "bad_length"
                )
            payload = _extract_verified_payload(
                fields, data.read(block_start, end - len(RECORD_END))
            )
        except _RecordValidationError:
            self._no_header_before = (
                start + version.end() + _find_last_complete_header(header)
            )
            raise
        return _ArchiveUnit(start, end, [Record(start, end - start, fields, payload)])


def _find_last_complete_header(header: bytes) -> int:
    """Return the offset of the last version line followed by all mandatory fields, or ``len(header)`` if none.

    Such a line occurs when a new record follows a truncated header.
    """
    header_lower = header.lower()
    limit = min(header_lower.rfind(f"\n{name}:".encode()) for name in _MANDATORY_FIELDS)
    return max(
        (match.start() for match in _VERSION_LINE.finditer(header, 0, limit + 1)),
        default=len(header),
    )


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse header fields, unfolding continuation lines and joining repeated field values with commas."""
    values = defaultdict(list)
    for line in re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    ):
        field = _FIELD.fullmatch(line)
        if not field:
            raise _RecordValidationError("bad_header")
        values[field[1].lower()].append(field[2].strip(" \t"))
    is_complete = all(
        len(values[name]) == 1 and values[name][0] for name in _MANDATORY_FIELDS
    )
    if not is_complete or not re.fullmatch("[0-9]{1,18}", values["content-length"][0]):
        raise _RecordValidationError("bad_header")
    return {name: ", ".join(field_values) for name, field_values in values.items()}


def _extract_verified_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise _RecordValidationError("bad_block_digest")
    payload = block
    if fields.get("content-type", "").lower().startswith("application/http"):
        blank_line = re.search(rb"\r?\n\r?\n", block)
        payload = block[blank_line.end() :] if blank_line else b""
    # These records do not contain the full payload that their payload digest covers.
    is_partial = (
        fields["warc-type"] == "revisit"
        or "warc-truncated" in fields
        or "warc-segment-number" in fields
    )
    if not is_partial and not _matches_digest(
        payload, fields.get("warc-payload-digest", "")
    ):
        raise _RecordValidationError("bad_payload_digest")
    return payload


def _matches_digest(data: bytes, expected_digest: str) -> bool:
    """Check ``data`` against a base16 or base32 digest. A missing digest or unknown algorithm passes."""
    algorithm, _, value = expected_digest.lower().rstrip("=").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, data).digest()
    return value in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
