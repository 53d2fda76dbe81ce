"""Read and serialize WARC 1.1 records (ISO 28500), uncompressed or with one gzip member per record."""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
# Gzip member header with the "sl" extra field, where crawlers store the compressed and uncompressed sizes.
_SIZED_GZIP_HEADER = struct.Struct("<4s6x6sII")
_WITH_EXTRA_FIELD = b"\x1f\x8b\x08\x04"
_SKIP_LENGTH_FIELD = b"\x0c\x00sl\x08\x00"
_LINE_BREAK = re.compile(r"[\r\n]")
_MAX_LINE_BYTES = 1 << 24
_SKIP_CHUNK_BYTES = 1 << 20


class MalformedArchiveError(ValueError):
    """Raised when a file is truncated or is not a valid WARC file."""


class WarcRecord:
    """A record with parsed headers. Its content block is read lazily and is only available until the next record is read."""

    def __init__(self, headers: dict[str, str], stream: BinaryIO):
        self.headers, self._stream = headers, stream
        if not headers.get("content-length", "").isdecimal():
            raise MalformedArchiveError("A record has no valid Content-Length")
        self.unread = int(headers["content-length"])

    def block(self) -> bytes:
        return self._take(self.unread)

    def skip(self) -> None:
        if self.unread > 1 and self._stream.seekable():
            self._stream.seek(self.unread - 1, io.SEEK_CUR)
            self.unread = 1
        while self.unread:
            self._take(min(self.unread, _SKIP_CHUNK_BYTES))

    def _take(self, size: int) -> bytes:
        data = self._stream.read(size)
        if len(data) < size:
            raise MalformedArchiveError("A record is cut off")
        self.unread -= size
        return data


def read_records(file: io.BufferedReader) -> Iterator[WarcRecord]:
    """Yield the records in a file, with lowercased header names.

    Unread blocks are skipped by seeking, and are not decompressed if the gzip member header includes its length.
    """
    while (
        len(header_bytes := file.read(_SIZED_GZIP_HEADER.size))
        == _SIZED_GZIP_HEADER.size
    ):
        flags, extra_field, member_size, _ = _SIZED_GZIP_HEADER.unpack(header_bytes)
        if (flags, extra_field) != (
            _WITH_EXTRA_FIELD,
            _SKIP_LENGTH_FIELD,
        ) or member_size < len(header_bytes):
            break
        member = header_bytes + file.read(member_size - len(header_bytes))
        if len(member) < member_size:
            raise MalformedArchiveError("A record is cut off")
        stream = io.BufferedReader(_LazyGzipReader(member), 1024)
        record = WarcRecord(_read_headers(stream) or {}, stream)
        yield record
        if not record.unread:
            # Read to the end of the member to trigger checksum verification.
            stream.read()

    file.seek(-len(header_bytes), io.SEEK_CUR)
    stream = (
        gzip.GzipFile(fileobj=file, mode="rb")
        if header_bytes.startswith(_GZIP_MAGIC)
        else file
    )
    while (headers := _read_headers(stream)) is not None:
        record = WarcRecord(headers, stream)
        yield record
        record.skip()


def serialize_record(
    headers: Mapping[str, str | None], block: bytes, compression_level: int | None
) -> bytes:
    """Serialize a record, as a gzip member unless the level is None. Omit null headers and escape line breaks in the rest."""
    all_headers = {**headers, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}" for name, value in all_headers.items() if value is not None
    ]
    lines = [
        _LINE_BREAK.sub(lambda match: f"%{ord(match[0]):02X}", line) for line in lines
    ]
    record = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"
    if compression_level is None:
        return record
    body = zlib.compress(record, compression_level, -zlib.MAX_WBITS)
    body += struct.pack("<II", zlib.crc32(record), len(record))
    return (
        _SIZED_GZIP_HEADER.pack(
            _WITH_EXTRA_FIELD,
            _SKIP_LENGTH_FIELD,
            _SIZED_GZIP_HEADER.size + len(body),
            len(record),
        )
        + body
    )


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """Parse the next record's headers, or return None at the end of the stream."""
    while (line := stream.readline(_MAX_LINE_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise MalformedArchiveError(f"Expected a record, found {line[:40]!r}")
    headers, name = {}, None
    while (line := stream.readline(_MAX_LINE_BYTES)) not in (b"\r\n", b"\n"):
        if not line.endswith(b"\n"):
            raise MalformedArchiveError("A header is cut off")
        if name and line.startswith((b" ", b"\t")):
            headers[name] += " " + line.strip().decode(errors="replace")
        else:
            name, value = (
                part.strip().decode(errors="replace")
                for part in line.partition(b":")[::2]
            )
            headers[name := name.lower()] = value
    return headers


class _LazyGzipReader(io.RawIOBase):
    """A stream that decompresses a gzip member incrementally as it is read."""

    def __init__(self, member: bytes):
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self._compressed = member

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self._inflater.decompress(self._compressed, len(buffer))
        if not data and not self._inflater.eof:
            raise MalformedArchiveError("A gzip member is damaged")
        self._compressed, buffer[: len(data)] = self._inflater.unconsumed_tail, data
        return len(data)
