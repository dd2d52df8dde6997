"""Read a ZIP file's central directory and members using byte-range reads.

Record layouts follow PKWARE's APPNOTE, sections 4.3 and 4.5.3.
"""

import io
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8
CHUNK_BYTES = 1 << 20

# (signature, layout) for each record type. The layouts skip unused fields.
_EOCD = b"PK\x05\x06", struct.Struct("<12xIIH")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<8xQ4x")
_ZIP64_EOCD = b"PK\x06\x06", struct.Struct("<40xQQ")
_CENTRAL_HEADER = b"PK\x01\x02", struct.Struct("<8xHH4xIIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<26xHH")

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_ID = 0x0001
_UTF8_NAME_FLAG = 0x0800


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or its format does not support reading in place."""


@dataclass(frozen=True)
class Member:
    name: str
    method: int
    crc32: int
    size: int
    stored_size: int
    header_offset: int


class ZipDirectory:
    """The central directory of an open, seekable ZIP file, with ``members`` keyed by name."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        size, offset = self._locate()
        self.members = {
            member.name: member
            for member in _parse_central_directory(self._read(offset, size))
        }

    def data_offset(self, member: Member) -> int:
        """Return the offset of a member's data, which requires reading its local header."""
        header_size = _LOCAL_HEADER[1].size
        lengths = _unpack(_LOCAL_HEADER, self._read(member.header_offset, header_size))
        return member.header_offset + header_size + sum(lengths)

    def open(self, member: Member) -> io.BufferedReader:
        """Open a member of any size as a stream. The CRC is verified at the end of the stream."""
        if member.method not in (STORED, DEFLATED):
            raise ArchiveError(
                f"{member.name} is compressed with method {member.method}"
            )
        return io.BufferedReader(_ChunkStream(self._pieces(member)))

    def read(self, member: Member) -> bytes:
        """Read a small member fully into memory and verify its CRC."""
        return self.open(member).read()

    def _pieces(self, member: Member) -> Iterator[bytes]:
        start = self.data_offset(member)
        end, crc32 = start + member.stored_size, 0
        offsets = range(start, end, CHUNK_BYTES)
        chunks = (
            self._read(offset, min(CHUNK_BYTES, end - offset)) for offset in offsets
        )
        try:
            for chunk in _inflate(chunks) if member.method == DEFLATED else chunks:
                crc32 = zlib.crc32(chunk, crc32)
                yield chunk
        except zlib.error as error:
            raise ArchiveError(
                f"{member.name} cannot be decompressed: {error}"
            ) from error
        if crc32 != member.crc32:
            raise ArchiveError(f"{member.name} fails its checksum")

    def _locate(self) -> tuple[int, int]:
        """Return the size and offset of the central directory."""
        length = min(
            self._file.size(),
            _ZIP64_LOCATOR[1].size + _EOCD[1].size + _MAX_COMMENT_BYTES,
        )
        tail = self._read(self._file.size() - length, length)
        eocd_pos = _find_end_record(tail)
        locator_pos = eocd_pos - _ZIP64_LOCATOR[1].size
        if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR[0], locator_pos):
            (offset,) = _unpack(_ZIP64_LOCATOR, tail, locator_pos)
            return _unpack(_ZIP64_EOCD, self._read(offset, _ZIP64_EOCD[1].size))
        return _unpack(_EOCD, tail, eocd_pos)[:2]

    def _read(self, offset: int, length: int) -> bytes:
        if offset + length > self._file.size():
            raise ArchiveError("the file ends too early")
        return self._file.read_at(length, offset)


class _ChunkStream(io.RawIOBase):
    """A readable stream over an iterator of byte chunks that keeps one chunk in memory at a time."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = filter(None, chunks)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if bytes_read := self._current.readinto(buffer):
            return bytes_read
        self._current = io.BytesIO(next(self._pieces, b""))
        return self._current.readinto(buffer)


def _inflate(chunks: Iterator[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    for chunk in chunks:
        while chunk and not decompressor.eof:
            yield decompressor.decompress(chunk, CHUNK_BYTES)
            chunk = decompressor.unconsumed_tail
    yield decompressor.flush()


def _find_end_record(tail: bytes) -> int:
    """Return the position of the end of central directory (EOCD) record in ``tail``.

    The archive comment may itself contain the signature, so a match is accepted only if its
    comment ends exactly at the end of the file.
    """
    signature, layout = _EOCD
    pos = len(tail) - layout.size + 1
    while pos > 0 and (pos := tail.rfind(signature, 0, pos + len(signature) - 1)) >= 0:
        if pos + layout.size + layout.unpack_from(tail, pos)[-1] == len(tail):
            return pos
    raise ArchiveError("there is no ZIP end record")


def _parse_central_directory(directory: bytes) -> Iterator[Member]:
    pos = 0
    while pos < len(directory):
        flags, method, crc32, stored_size, size, *lengths, offset = _unpack(
            _CENTRAL_HEADER, directory, pos
        )
        name_pos = pos + _CENTRAL_HEADER[1].size
        extra_pos = name_pos + lengths[0]
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME_FLAG else "cp437"
        )
        extra = directory[extra_pos : extra_pos + lengths[1]]
        yield Member(
            name,
            method,
            crc32,
            *_resolve_zip64_values((size, stored_size, offset), extra),
        )
        pos = name_pos + sum(lengths)


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> tuple[int, ...]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field, in order."""
    if _ZIP64_SENTINEL not in values:
        return values
    pos = 0
    while pos + 4 <= len(extra):
        header_id, length = struct.unpack_from("<HH", extra, pos)
        if header_id == _ZIP64_EXTRA_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, pos + 4)
            )
            return tuple(
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            )
        pos += 4 + length
    raise ArchiveError("an entry lacks its ZIP64 sizes")


def _unpack(
    record_type: tuple[bytes, struct.Struct], data: bytes, pos: int = 0
) -> tuple[int, ...]:
    signature, layout = record_type
    if not data.startswith(signature, pos) or pos + layout.size > len(data):
        raise ArchiveError(f"a record with the signature {signature!r} is missing")
    return layout.unpack_from(data, pos)
