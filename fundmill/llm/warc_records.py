"""Parsing WARC records (ISO 28500) at given offsets of a file, inside tasks."""

import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem

_MAGIC, _GZIP_MAGIC = b"WARC/1.", b"\x1f\x8b\x08"
_HEADER_TERMINATOR = b"\r\n\r\n"
_HEADER_LINES = re.compile(rb"WARC/1\.[01]\r\n((?:(?:[\w-]+:|[ \t])[^\r\n]*+\r\n)*+)")
_FIELD = re.compile(r"([\w-]+):((?:[^\r]++|\r\n[ \t])*+)")
_READ_AHEAD_BYTES = 1 << 14


class WarcRecord(NamedTuple):
    """A record's ``fields`` by lower-case name, and the offsets of its content block."""

    fields: dict[str, str]
    start: int
    end: int


class WarcArchive:
    """A file of which one range is held in memory. Reads beyond the range go to the file."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self._start = start
        self._end = end
        self._size = file.size()
        self._held = file.read_at(end - start + _READ_AHEAD_BYTES, start)
        self._gzipped = self._read(0, len(_GZIP_MAGIC)) == _GZIP_MAGIC

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Each offset in the range at which something looks like a whole record, and the offset after it."""
        magic = _GZIP_MAGIC if self._gzipped else _MAGIC
        for found in re.compile(re.escape(magic)).finditer(
            self._held, 0, self._end - self._start + len(magic) - 1
        ):
            offset = self._start + found.start()
            if self._gzipped:
                if member := self._member(offset):
                    yield offset, member[1]
            elif record := self._record(offset):
                yield offset, record.end + len(_HEADER_TERMINATOR)

    def records(
        self, offset: int
    ) -> Iterator[tuple[int, dict[str, str] | None, bytes | None]]:
        """Offset, fields and block of each record from a true boundary on that starts in the range.

        If the chain breaks, the last item has the offset of the break and nothing else.
        """
        while offset < self._end:
            if self._gzipped and (member := self._member(offset)):
                inflated = WarcArchive(pa.BufferReader(member[0]), 0, len(member[0]))
                yield from (
                    (offset, fields, block) for _, fields, block in inflated.records(0)
                )
                offset = member[1]
            elif not self._gzipped and (record := self._record(offset)):
                yield offset, record.fields, self._read(
                    record.start, record.end - record.start
                )
                offset = record.end + len(_HEADER_TERMINATOR)
            else:
                yield offset, None, None
                return

    def _read(self, offset: int, length: int) -> bytes:
        length = min(length, self._size - offset)
        at = offset - self._start
        if length <= 0:
            return b""
        if 0 <= at <= len(self._held) - length:
            return self._held[at : at + length]
        return self._file.read_at(length, offset)

    def _record(self, offset: int, peek: int = 1024) -> WarcRecord | None:
        data = self._read(offset, peek)
        if not (lines := _HEADER_LINES.match(data)):
            return None
        if not data.startswith(b"\r\n", lines.end()):
            cut_off = len(data) == peek and data.find(b"\n", lines.end()) < 0
            return self._record(offset, 8 * peek) if cut_off else None
        header = lines[1].decode(errors="replace")
        fields = {
            name.lower(): value.replace("\r\n", "").strip(" \t")
            for name, value in _FIELD.findall(header)
        }
        if not re.fullmatch("[0-9]{1,18}", length := fields.get("content-length", "")):
            return None
        start = offset + lines.end() + 2
        record = WarcRecord(fields, start, start + int(length))
        return (
            record
            if self._read(record.end, len(_HEADER_TERMINATOR)) == _HEADER_TERMINATOR
            else None
        )

    def _member(self, offset: int) -> tuple[bytes, int] | None:
        """What the gzip member at an offset holds, and the offset after it."""
        inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
        parts = []
        while not inflater.eof and (data := self._read(offset, _READ_AHEAD_BYTES)):
            try:
                parts.append(inflater.decompress(data))
            except zlib.error:
                return None
            offset += len(data) - len(inflater.unused_data)
        return (b"".join(parts), offset) if inflater.eof else None


@contextmanager
def open_archive(uri: str, start: int, end: int) -> Iterator[WarcArchive]:
    """A range of a file on any file system that Arrow can reach."""
    files, path = FileSystem.from_uri(uri)
    with files.open_input_file(path) as file:
        yield WarcArchive(file, start, min(end, file.size()))


def extract_payload(fields: dict[str, str], block: bytes) -> bytes:
    """A record's block without the HTTP header, if it holds an HTTP message."""
    return (
        block.partition(_HEADER_TERMINATOR)[2]
        if fields.get("content-type", "").startswith("application/http")
        else block
    )
