"""Resumable decompression of archives inside a task.

A gzip, bzip2 or zstandard file is a sequence of independently decompressible *members* (streams, frames), and grows by
appending more of them. Reading therefore resumes at the last member boundary.
"""

import bz2
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from typing import NamedTuple

import pyarrow as pa
import zstandard

# Magic bytes pattern and decompressor factory for each file suffix. Parallel zstandard writers add skippable frames.
_CODECS = {
    "gz": (
        re.compile(rb"\x1f\x8b\x08"),
        lambda: zlib.decompressobj(zlib.MAX_WBITS | 16),
    ),
    "bz2": (re.compile(rb"BZh"), bz2.BZ2Decompressor),
    "zst": (
        re.compile(rb"\x28\xb5\x2f\xfd|[\x50-\x5f]\x2a\x4d\x18"),
        lambda: zstandard.ZstdDecompressor(max_window_size=1 << 31).decompressobj(),
    ),
}

_MAGIC_LENGTH = 4
_READ_CHUNK_BYTES = 1 << 17

# A false-positive magic bytes match fails to decompress long before it produces this much output.
_PROBE_BYTES = 1 << 19

# A bzip2 block starts with this magic number, at any bit offset, and is under a megabyte. A member may have no blocks.
_BLOCK_MARK, _BLOCK_BYTES = b"1AY&SY", 1 << 20
_EMPTY_MEMBERS_PATTERN = re.compile(rb"(BZh.\x17rE8P\x90\x00{4})+\Z")


class MemberBoundary(NamedTuple):
    """The start of a member, as a compressed (``packed``) and an uncompressed (``plain``) byte offset."""

    packed: int = 0
    plain: int = 0


class CorruptMemberError(ValueError):
    """Raised when a member of a compressed file cannot be decompressed."""


def unpack(
    file: pa.NativeFile,
    suffix: str,
    size: int,
    block_bytes: int,
    start: int = 0,
    boundary: MemberBoundary = MemberBoundary(),
    stop: int | None = None,
) -> Iterator[tuple[bytes, MemberBoundary]]:
    """Decompress a file's first ``size`` bytes, yielding output ``start`` to ``stop`` as (block, last boundary) pairs.

    A partially written member is read as far as possible. If no member starts at ``boundary``, e.g. after recompression,
    the file is read from the beginning. Only the last block can be shorter than ``block_bytes``, and it may be empty.
    """
    if not is_member_start(file, suffix, size, boundary.packed):
        boundary = MemberBoundary()
    uncompressed_offset = boundary.plain
    block = bytearray()
    for chunk, boundary in _iter_decompressed_chunks(file, suffix, size, boundary):
        block += chunk[
            max(start - uncompressed_offset, 0) : (
                None if stop is None else stop - uncompressed_offset
            )
        ]
        uncompressed_offset += len(chunk)
        if stop is not None and uncompressed_offset >= stop:
            break
        if len(block) >= block_bytes:
            yield bytes(block), boundary
            block.clear()
    yield bytes(block), boundary


def is_member_start(file: pa.NativeFile, suffix: str, size: int, offset: int) -> bool:
    """Return whether the codec's magic bytes appear at ``offset``."""
    return offset < size and bool(
        _CODECS[suffix][0].match(file.read_at(_MAGIC_LENGTH, offset))
    )


def find_member(
    file: pa.NativeFile, suffix: str, size: int, start: int, stop: int
) -> int | None:
    """Return the first likely member offset in ``[start, stop)``, based on magic bytes and a trial decompression."""
    window = file.read_at(min(stop + _MAGIC_LENGTH, size) - start, start)
    for match in _CODECS[suffix][0].finditer(window):
        offset = start + match.start()
        with suppress(CorruptMemberError):
            if (
                offset < stop
                and next(
                    unpack(
                        file,
                        suffix,
                        size,
                        _PROBE_BYTES,
                        boundary=MemberBoundary(offset),
                    )
                )[0]
            ):
                return offset
    return None


def measure_members(
    file: pa.NativeFile, suffix: str, size: int, start: int, stop: int
) -> MemberBoundary | None:
    """Return the first boundary at or after ``stop``, or None. Its uncompressed offset is counted from ``start``."""
    with suppress(CorruptMemberError):
        return next(
            (
                end
                for _, end in _iter_decompressed_chunks(
                    file, suffix, size, MemberBoundary(start)
                )
                if end.packed >= stop
            ),
            None,
        )
    return None


def read_last_bzip2_block(file: pa.NativeFile, size: int) -> bytes:
    """Decompress the last block of a bzip2 file of ``size`` bytes."""
    tail = _EMPTY_MEMBERS_PATTERN.sub(
        b"", file.read_at(min(size, _BLOCK_BYTES), max(size - _BLOCK_BYTES, 0))
    )
    shifted_tails = (
        (int.from_bytes(tail) << bits).to_bytes(len(tail) + 1) for bits in range(8)
    )
    block = min(
        (
            data[data.rindex(_BLOCK_MARK) :]
            for data in shifted_tails
            if _BLOCK_MARK in data
        ),
        key=len,
        default=b"",
    )
    # Drop the trailing checksum, because it also covers the earlier blocks.
    return bz2.BZ2Decompressor().decompress(b"BZh9" + block[:-4])


def _iter_decompressed_chunks(
    file: pa.NativeFile, suffix: str, size: int, boundary: MemberBoundary
) -> Iterator[tuple[bytes, MemberBoundary]]:
    """Decompress from ``boundary`` onward, yielding (chunk, last boundary) pairs. Chunks never span members."""
    new_decompressor = _CODECS[suffix][1]
    (position, uncompressed_offset), decompressor = boundary, new_decompressor()
    while position < size and (
        compressed := file.read_at(min(_READ_CHUNK_BYTES, size - position), position)
    ):
        position += len(compressed)
        while compressed:
            try:
                chunk, compressed = decompressor.decompress(compressed), b""
            except (OSError, zlib.error, zstandard.ZstdError) as error:
                raise CorruptMemberError(
                    f"The {suffix} member at byte {boundary.packed} is damaged: {error}"
                ) from error
            uncompressed_offset += len(chunk)
            if decompressor.eof:
                compressed = decompressor.unused_data
                decompressor = new_decompressor()
                boundary = MemberBoundary(
                    position - len(compressed), uncompressed_offset
                )
            yield chunk, boundary
