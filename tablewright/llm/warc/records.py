"""Read and write WARC records, each made of header fields, a blank line, and a block of `Content-Length` bytes."""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

MAX_HEADER_LINE = 16 << 20
# A gzip header whose only extra field is "sl" (skip lengths), which stores the compressed and uncompressed member size.
_SIZED_HEADER_FORMAT = "<4s6s6sII"
_HEADER_BYTES = struct.calcsize(_SIZED_HEADER_FORMAT)
_MAGIC = b"\x1f\x8b\x08\x04"
_SKIP_LENGTHS = b"\x0c\x00sl\x08\x00"
_RECORD_SEPARATOR = b"\r\n\r\n"
_SEARCH_BYTES = 1 << 20
_IRREGULAR_FIELDS = {
    "record_type": "WARC-Type",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}

RecordPredicate = Callable[[dict[str, str]], bool]


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated mid-record or has invalid data where a record should start."""


def field_name(column: str) -> str:
    """The header field that a column stands for: `target_uri` is `WARC-Target-URI`."""
    words = (
        word.upper() if word in ("id", "ip", "uri") else word.title()
        for word in column.split("_")
    )
    return _IRREGULAR_FIELDS.get(column) or "-".join(["WARC", *words])


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting null fields and percent-encoding control characters in field values."""
    non_null_fields = {
        name: str(value) for name, value in fields.items() if value is not None
    }
    lines = [
        f"{name}: "
        + re.sub(r"[\x00-\x1f\x7f]", lambda match: f"%{ord(match[0]):02X}", value)
        for name, value in (
            non_null_fields | {"Content-Length": str(len(block))}
        ).items()
    ]
    return (
        "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + _RECORD_SEPARATOR
    )


def gzip_member(record: bytes) -> bytes:
    """Compress a record into a gzip member with its size in the header, so that readers can skip it."""
    body = zlib.compress(record, 3, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    size = _HEADER_BYTES + len(body) + len(trailer)
    return (
        struct.pack(
            _SIZED_HEADER_FORMAT,
            _MAGIC,
            bytes(5) + b"\xff",
            _SKIP_LENGTHS,
            size,
            len(record),
        )
        + body
        + trailer
    )


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Return the HTTP body if the block is an HTTP message, otherwise the whole block."""
    if not fields.get("content-type", "").startswith("application/http"):
        return block
    blank_line = re.search(rb"\r?\n\r?\n", block)
    return block[blank_line.end() :] if blank_line else b""


def _read_fields(stream: BinaryIO) -> dict[str, str] | None:
    """Parse the next record's header fields, keyed by lowercase name. Return None at the end of the stream."""
    while (line := stream.readline(MAX_HEADER_LINE)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"expected a record, found {line[:40]!r}")
    fields, name = {}, None
    while (line := stream.readline(MAX_HEADER_LINE)) not in (b"\r\n", b"\n"):
        if not line.endswith(b"\n"):
            raise CorruptArchiveError("a header is cut off")
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            fields[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a record states no length")
    return fields


def _scan_records(
    stream: BinaryIO,
    predicate: RecordPredicate,
    with_blocks: bool,
    single: bool = False,
) -> Iterator[tuple[dict, bytes]]:
    while (fields := _read_fields(stream)) is not None:
        length = int(fields["content-length"])
        is_match = predicate(fields)
        block = b""
        if is_match and with_blocks:
            block = stream.read(length)
            is_complete = len(block) == length
        elif length and not single:
            stream.seek(length - 1, io.SEEK_CUR)
            is_complete = bool(stream.read(1))
        else:
            is_complete = True
        if not is_complete:
            raise CorruptArchiveError("a block is cut off")
        if is_match:
            yield fields, block
        if single:
            # Reading to the end of a member makes zlib verify its checksum.
            if block:
                stream.read()
            return


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(
                max(4096, len(buffer))
            )
            if data := self._inflater.decompress(compressed, len(buffer)):
                buffer[: len(data)] = data
                return len(data)
            if not compressed and not self._inflater.eof:
                raise CorruptArchiveError("a gzip member is cut off")
        return 0


class _BoundedReader(io.RawIOBase):
    """A file wrapper that reports EOF at offset `size`."""

    def __init__(self, file: BinaryIO, size: int) -> None:
        self._file, self._size = file, size

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer) -> int:
        return self._file.readinto(
            memoryview(buffer)[: max(0, self._size - self._file.tell())]
        )


def _is_record_start(file: BinaryIO, offset: int, gzipped: bool) -> bool:
    file.seek(offset)
    try:
        return "warc-type" in (
            _read_fields(
                io.BufferedReader(_GzipMemberReader(file), 512) if gzipped else file
            )
            or {}
        )
    except (CorruptArchiveError, zlib.error):
        return False


def _find_first_record(file: BinaryIO, start: int, stop: int) -> int:
    """Return the offset of the first record (or its gzip member) in `[start, stop)`, or `stop` if there is none."""
    if start == 0:
        return 0
    file.seek(0)
    gzipped = file.read(2) == _MAGIC[:2]
    prefix, signature = (b"", _MAGIC[:3]) if gzipped else (_RECORD_SEPARATOR, b"WARC/")
    for offset in range(max(start, len(prefix)), stop, _SEARCH_BYTES):
        file.seek(offset - len(prefix))
        chunk = file.read(
            min(_SEARCH_BYTES, stop - offset) + len(prefix + signature) - 1
        )
        for match in re.finditer(re.escape(prefix + signature), chunk):
            if _is_record_start(file, offset + match.start(), gzipped):
                return offset + match.start()
    return stop


def read_records(
    file: BinaryIO,
    predicate: RecordPredicate,
    with_blocks: bool,
    start: int = 0,
    stop: int | None = None,
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the fields, and optionally the block, of each record that starts in `[start, stop)` and matches `predicate`.

    Unneeded blocks are skipped without being read in uncompressed files and in gzip members that store their size. Any
    other gzip stream must be decompressed to find the next record, but its skipped blocks are never kept in memory.

    A range ends exactly where the next range's reader starts. If that boundary is a record embedded in another record's
    block, this range fails with a truncation error, so a bad split never silently drops or adds records.
    """
    size = file.seek(0, io.SEEK_END)
    stop = size if stop is None else stop
    if (start := _find_first_record(file, start, stop)) == stop:
        return
    size = _find_first_record(file, stop, size)
    file = io.BufferedReader(_BoundedReader(file, size))
    try:
        while start < size:
            file.seek(start)
            magic, _, extra, length, _ = struct.unpack(
                _SIZED_HEADER_FORMAT, file.read(_HEADER_BYTES).ljust(_HEADER_BYTES)
            )
            file.seek(start)
            if (magic, extra) != (
                _MAGIC,
                _SKIP_LENGTHS,
            ) or not 0 < length <= size - start:
                yield from _scan_records(
                    gzip.GzipFile(fileobj=file) if magic[:2] == _MAGIC[:2] else file,
                    predicate,
                    with_blocks,
                )
                return
            yield from _scan_records(
                io.BufferedReader(_GzipMemberReader(file), 512),
                predicate,
                with_blocks,
                single=True,
            )
            start += length
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise CorruptArchiveError(str(error)) from error
