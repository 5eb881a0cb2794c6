"""Locate ZIP archive members using range reads. Follows the ZIP specification (APPNOTE) and supports ZIP64."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Signatures and fixed-size layouts of the ZIP records. Unused fields are skipped as padding.
_END_SIGNATURE = b"PK\x05\x06"
_END = struct.Struct("<4s6xHIIH")
_LOCATOR_SIGNATURE = b"PK\x06\x07"
_LOCATOR = struct.Struct("<4s4xQ4x")
_END64_SIGNATURE = b"PK\x06\x06"
_END64 = struct.Struct("<4s28xQQQ")
_ENTRY_SIGNATURE = b"PK\x01\x02"
_ENTRY = struct.Struct("<4s4xHH8xIIHHH8xI")
_LOCAL_SIGNATURE = b"PK\x03\x04"
_LOCAL = struct.Struct("<4s22xHH")
_EXTRA = struct.Struct("<HH")

_MAX_COMMENT = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA = 1
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x0001, 0x0800
_READ_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when an archive is malformed or uses an unsupported feature."""


@dataclass(frozen=True)
class Member:
    """A central directory entry. `size` is the compressed size in bytes."""

    name: str
    method: int
    size: int
    header_offset: int

    def data_offset(self, archive: pa.NativeFile) -> int:
        """Return the offset of the member's data. Reads the local header because it has its own extra fields."""
        header = archive.read_at(_LOCAL.size, self.header_offset)
        return (
            self.header_offset
            + _LOCAL.size
            + sum(_unpack(_LOCAL, _LOCAL_SIGNATURE, header))
        )

    def chunks(self, archive: pa.NativeFile) -> Iterator[bytes]:
        """Return an iterator over chunks of the member's uncompressed content."""
        if self.method not in (STORED, DEFLATED):
            raise CorruptArchiveError(
                f"{self.name} is compressed by the unknown method {self.method}"
            )
        start = self.data_offset(archive)
        raw = (
            archive.read_at(min(_READ_BYTES, self.size - i), start + i)
            for i in range(0, self.size, _READ_BYTES)
        )
        return raw if self.method == STORED else inflate(raw, -zlib.MAX_WBITS)


def inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Incrementally decompress one or more concatenated zlib streams."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk, _READ_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if decompressor is not None and not decompressor.eof:
        yield decompressor.flush()
        if not decompressor.eof:
            raise CorruptArchiveError("Compressed data ends too early")


def read_directory(archive: pa.NativeFile) -> list[Member]:
    """List the members of an archive, reading only its tail and central directory."""
    count, size, offset = _locate_directory(archive)
    directory = archive.read_at(size, offset)
    pos = 0
    members = []
    for _ in range(count):
        flags, method, comp_size, file_size, *lengths, header_offset = _unpack(
            _ENTRY, _ENTRY_SIGNATURE, directory, pos
        )
        name_start = pos + _ENTRY.size
        extra_start = name_start + lengths[0]
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise CorruptArchiveError(f"{name} is encrypted")
        extra = directory[extra_start : extra_start + lengths[1]]
        _, comp_size, header_offset = _resolve_zip64_values(
            [file_size, comp_size, header_offset], extra
        )
        members.append(Member(name, method, comp_size, header_offset))
        pos = name_start + sum(lengths)
    return members


def _unpack(
    layout: struct.Struct, signature: bytes, data: bytes, pos: int = 0
) -> tuple:
    if len(data) < pos + layout.size or not data.startswith(signature, pos):
        raise CorruptArchiveError(
            f"A ZIP record with the signature {signature!r} is missing"
        )
    return layout.unpack_from(data, pos)[1:]


def _locate_directory(archive: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset.

    An end of central directory (EOCD) record is accepted only if its comment ends exactly at the end of the file.
    """
    tail_size = min(archive.size(), _LOCATOR.size + _END.size + _MAX_COMMENT)
    tail = archive.read_at(tail_size, archive.size() - tail_size)
    eocd_pos = max(len(tail) - _END.size + len(_END_SIGNATURE), 0)
    while (eocd_pos := tail.rfind(_END_SIGNATURE, 0, eocd_pos)) >= 0:
        count, size, offset, comment_length = _unpack(
            _END, _END_SIGNATURE, tail, eocd_pos
        )
        if eocd_pos + _END.size + comment_length != len(tail):
            continue
        if eocd_pos >= _LOCATOR.size and tail.startswith(
            _LOCATOR_SIGNATURE, eocd_pos - _LOCATOR.size
        ):
            (eocd64_offset,) = _unpack(
                _LOCATOR, _LOCATOR_SIGNATURE, tail, eocd_pos - _LOCATOR.size
            )
            return _unpack(
                _END64, _END64_SIGNATURE, archive.read_at(_END64.size, eocd64_offset)
            )
        return count, size, offset
    raise CorruptArchiveError("The end of the ZIP directory is missing")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Resolve values that overflow 32 bits from the ZIP64 extra field, which stores only those values, in order."""
    pos = 0
    while _ZIP64_SENTINEL in values and pos + _EXTRA.size <= len(extra):
        header_id, size = _EXTRA.unpack_from(extra, pos)
        pos += _EXTRA.size
        if header_id == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, pos)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        pos += size
    return values
