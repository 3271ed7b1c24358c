"""Paged, sliding-window access to data that may not fit in memory: a file or a decompressed gzip member."""

import copy
import re
import zlib
from collections.abc import Callable

PAGE_BYTES = 1 << 20
GZIP_FORMAT = 31
# Patterns passed to ``find`` must not look more than this many bytes past the start of a match.
PATTERN_BYTES = 512

_MAX_CACHED_PAGES = 4
_INITIAL_READ_BYTES = 1 << 10
_INFLATE_BYTES = 1 << 14
# A gzip header with no optional fields. Prepending it to a member's body makes zlib validate the trailer too.
_MINIMAL_GZIP_HEADER = b"\x1f\x8b\x08" + bytes(7)


class Paged:
    """Random-access reader over ``size`` bytes, with a small LRU page cache."""

    def __init__(self, size: int, read_at: Callable[[int, int], bytes] | None) -> None:
        self.size = size
        self._read_at = read_at
        self._held: dict[int, bytes] = {}

    @classmethod
    def of(cls, data: bytes) -> "Paged":
        return cls(len(data), lambda count, start: data[start : start + count])

    def read(self, start: int, end: int) -> bytes:
        """Return the bytes in ``[start, end)``, truncated at the end of the data."""
        end = min(end, self.size)
        page_numbers = (
            range(start // PAGE_BYTES, -(-end // PAGE_BYTES)) if start < end else ()
        )
        return b"".join(
            [
                self._page(n)[max(start - n * PAGE_BYTES, 0) : end - n * PAGE_BYTES]
                for n in page_numbers
            ]
        )

    def find(self, pattern: re.Pattern, start: int, end: int | None = None) -> int:
        """Return the offset of the first match from ``start``, or ``end`` if none. Cost scales with the distance."""
        end = self.size if end is None else end
        read_size = _INITIAL_READ_BYTES
        while start < end:
            match = pattern.search(self.read(start, start + read_size + PATTERN_BYTES))
            if match and match.start() < read_size:
                return min(start + match.start(), end)
            start = start + read_size
            read_size = min(2 * read_size, PAGE_BYTES)
        return end

    def slide_to(self, position: int) -> None:
        """Hint that the bytes before ``position`` are unlikely to be read again."""

    def _page(self, number: int) -> bytes:
        self._held[number] = self._held.pop(number, None) or self._load(number)
        if len(self._held) > _MAX_CACHED_PAGES:
            del self._held[next(iter(self._held))]
        return self._held[number]

    def _load(self, number: int) -> bytes:
        return self._read_at(
            min(PAGE_BYTES, self.size - number * PAGE_BYTES), number * PAGE_BYTES
        )


class Inflater:
    """Decompresses a gzip member from ``body_offset`` to its end, or to the last byte before an error (``fault``)."""

    def __init__(self, archive: Paged, body_offset: int) -> None:
        self.position, self.fault = body_offset, None
        self._archive = archive
        self._piece_bytes = _INFLATE_BYTES
        self._state = zlib.decompressobj(GZIP_FORMAT)
        self._state.decompress(_MINIMAL_GZIP_HEADER)

    def take(self, count: int) -> bytes:
        """Return the next ``count`` decompressed bytes, or fewer if no more are available."""
        parts = []
        while count and not (self._state.eof or self.fault):
            chunk = self._archive.read(self.position, self.position + self._piece_bytes)
            state = self._state.copy()
            try:
                parts.append(state.decompress(chunk, count))
            except zlib.error:
                # zlib discards all output from a failed call, so retry with smaller chunks to locate the corruption.
                self._piece_bytes, self.fault = len(chunk) // 2, (
                    None if len(chunk) > 1 else "bad_member"
                )
                continue
            self.position += len(chunk) - len(
                state.unused_data if state.eof else state.unconsumed_tail
            )
            self.fault = None if chunk or parts[-1] or state.eof else "truncated_member"
            self._state, count = state, count - len(parts[-1])
        return b"".join(parts)


class PagedGzipMember(Paged):
    """Paged reader over a decompressed gzip member. An initial pass determines its ``end`` and any ``fault``.

    That pass caches only the first page. Later pages are decompressed again on demand, from inflater checkpoints
    saved between the window position and the farthest byte read.
    """

    def __init__(self, archive: Paged, body_offset: int) -> None:
        self._origin = Inflater(archive, body_offset)
        inflater = copy.copy(self._origin)
        first_page = inflater.take(PAGE_BYTES)
        super().__init__(
            len(first_page)
            + sum(map(len, iter(lambda: inflater.take(PAGE_BYTES), b""))),
            None,
        )
        self.end = inflater.position
        self.fault = inflater.fault
        self._held[0], self._first_saved, self._saved = first_page, 0, [self._origin]

    def end_of(self, size: int) -> int:
        """Estimate the archive offset where the first ``size`` decompressed bytes end. Never overestimates."""
        inflater = copy.copy(self._origin)
        for start in range(0, size - 1, PAGE_BYTES):
            inflater.take(min(PAGE_BYTES, size - 1 - start))
        return inflater.position

    def slide_to(self, position: int) -> None:
        n_to_evict = min(
            position // PAGE_BYTES - self._first_saved, len(self._saved) - 1
        )
        if n_to_evict > 0:
            self._first_saved, self._saved = (
                self._first_saved + n_to_evict,
                self._saved[n_to_evict:],
            )

    def _load(self, number: int) -> bytes:
        if number < self._first_saved:
            self._first_saved, self._saved = 0, [self._origin]
        target_index = number - self._first_saved
        for index in range(min(target_index, len(self._saved) - 1), target_index + 1):
            inflater = copy.copy(self._saved[index])
            page = inflater.take(PAGE_BYTES)
            self._saved[index + 1 : index + 2] = [inflater]
        return page
