"""Write ZIP archives from precompressed chunks, which :mod:`zipfile` would compress again."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Sequence
from typing import BinaryIO

# ZIP format constants: the deflate method, the DOS date for 1980-01-01, and the versions without and with ZIP64.
_DEFLATED = 8
_EARLIEST_DAY = 33
_PLAIN_VERSION = 20
_WIDE_VERSION = 45
# Marks a field whose actual value is stored in a ZIP64 record.
_ZIP64_SENTINEL = 0xFFFFFFFF


def compress(text: str, *, last: bool = False) -> dict:
    """Compress one chunk of a member. Independently compressed chunks concatenate into a valid deflate stream."""
    raw = text.encode()
    compressor = zlib.compressobj(3, wbits=-zlib.MAX_WBITS)
    data = compressor.compress(raw) + compressor.flush(
        zlib.Z_FINISH if last else zlib.Z_SYNC_FLUSH
    )
    return {"data": data, "checksum": zlib.crc32(raw), "size": len(raw)}


def write_archive(
    stream: BinaryIO,
    members: Iterable[tuple[str, Sequence[dict]]],
    zip64_threshold: int = 2**31,
) -> None:
    """Write (ASCII name, chunks) pairs as a ZIP archive. Sizes and offsets of ``zip64_threshold`` or more use ZIP64."""
    offset, central_directory = 0, []
    for name, chunks in members:
        local_header, directory_entry = _build_member_headers(
            name.encode("ascii"), chunks, offset, zip64_threshold
        )
        central_directory.append(directory_entry)
        for data in (local_header, *(chunk["data"] for chunk in chunks)):
            stream.write(data)
            offset += len(data)
    count = len(central_directory)
    size = sum(map(len, central_directory))
    if offset + size >= zip64_threshold or count >= 0xFFFF:
        versions = _WIDE_VERSION, _WIDE_VERSION
        central_directory.append(
            struct.pack(
                "<4sQ2H2L4Q", b"PK\6\6", 44, *versions, 0, 0, count, count, size, offset
            )
        )
        central_directory.append(struct.pack("<4sLQL", b"PK\6\7", 0, offset + size, 1))
        count = 0xFFFF
        size = _ZIP64_SENTINEL
        offset = _ZIP64_SENTINEL
    stream.write(
        b"".join(central_directory)
        + struct.pack("<4s4H2LH", b"PK\5\6", 0, 0, count, count, size, offset, 0)
    )


def _build_member_headers(
    name: bytes, chunks: Sequence[dict], offset: int, zip64_threshold: int
) -> tuple[bytes, bytes]:
    """Build a member's local file header and central directory entry."""
    size = sum(chunk["size"] for chunk in chunks)
    compressed_size = sum(len(chunk["data"]) for chunk in chunks)
    version = _PLAIN_VERSION
    header_extra = b""
    entry_extra = b""
    if max(size, compressed_size, offset) >= zip64_threshold:
        header_extra = struct.pack("<2H2Q", 1, 16, size, compressed_size)
        entry_extra = struct.pack("<2H3Q", 1, 24, size, compressed_size, offset)
        version = _WIDE_VERSION
        size = _ZIP64_SENTINEL
        compressed_size = _ZIP64_SENTINEL
        offset = _ZIP64_SENTINEL
    common_fields = struct.pack(
        "<5H3LH",
        version,
        0,
        _DEFLATED,
        0,
        _EARLIEST_DAY,
        _combine_checksums(chunks),
        compressed_size,
        size,
        len(name),
    )
    entry_fields = struct.pack("<4H2L", len(entry_extra), 0, 0, 0, 0, offset)
    return (
        b"PK\3\4"
        + common_fields
        + struct.pack("<H", len(header_extra))
        + name
        + header_extra,
        b"PK\1\2"
        + struct.pack("<H", version)
        + common_fields
        + entry_fields
        + name
        + entry_extra,
    )


def _combine_checksums(chunks: Sequence[dict]) -> int:
    """Combine per-chunk checksums. CRC-32 is linear, so only each chunk's length and checksum are needed."""
    checksum = 0
    for chunk in chunks:
        zeros = bytes(chunk["size"])
        checksum = zlib.crc32(zeros, checksum) ^ zlib.crc32(zeros) ^ chunk["checksum"]
    return checksum
