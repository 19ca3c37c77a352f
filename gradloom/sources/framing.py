"""Encode and read the frames of a record file.

The frame layout is little-endian: a uint64 payload length, a uint32 checksum of those eight bytes,
the payload, and a uint32 checksum of the payload.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa

from gradloom.sources.checksums import compute_checksum, compute_checksums
from gradloom.sources.files import resolve_arrow_file_system

_HEADER_BYTES = 12
_TRAILER_BYTES = 4
FRAME_OVERHEAD = _HEADER_BYTES + _TRAILER_BYTES

_READ_BYTES = 4 << 20


def encode_frames(payloads: pa.BinaryArray) -> Iterator[bytes]:
    """Yield one encoded frame per payload."""
    for payload, payload_checksum in zip(
        payloads.to_pylist(), compute_checksums(payloads).tolist()
    ):
        length = struct.pack("<Q", len(payload))
        yield length + struct.pack(
            "<I", compute_checksum(length)
        ) + payload + struct.pack("<I", payload_checksum)


class FrameReader:
    """Reads length-prefixed frames from one file. The caller must verify payload checksums."""

    def __init__(self, stream: BinaryIO, size: int) -> None:
        self._stream = stream
        self._size = size
        self._sound_headers: dict[bytes, int] = {}

    @classmethod
    @contextmanager
    def open(cls, content: bytes | None, uri: str | None) -> Iterator[FrameReader]:
        """Open a reader over ``content``, or stream the file at ``uri`` if ``content`` is None."""
        if content is not None:
            yield cls(io.BytesIO(content), len(content))
        else:
            file_system, path = resolve_arrow_file_system(uri)
            with file_system.open_input_file(path) as file:
                yield cls(io.BufferedReader(file, _READ_BYTES), file.size())

    def frames(self, offset: int, end: int) -> Iterator[tuple[int, str, bytes, int]]:
        """Yield (offset, status, payload, stored payload checksum) for each frame starting in ``[offset, end)``.

        Iteration stops after a ``truncated`` or ``bad_length`` frame, because the next one cannot be located.
        """
        read = self._stream.read
        for start, status, length in self.headers(offset, end):
            yield start, status, read(length), int.from_bytes(
                read(_TRAILER_BYTES), "little"
            )

    def headers(self, offset: int, end: int) -> Iterator[tuple[int, str, int]]:
        """Yield (offset, status, payload length) for each frame starting in ``[offset, end)``, skipping payloads."""
        seek, read = self._stream.seek, self._stream.read
        while offset < end:
            seek(offset)
            if offset + _HEADER_BYTES > self._size:
                status = "truncated"
            elif (length := self._payload_length(read(_HEADER_BYTES))) is None:
                status = "bad_length"
            elif offset + FRAME_OVERHEAD + length > self._size:
                status = "truncated"
            else:
                yield offset, "ok", length
                offset += FRAME_OVERHEAD + length
                continue
            yield offset, status, 0
            return

    def guess_frame_start(self, offset: int, end: int) -> int:
        """Return the first position from ``offset`` with a valid header for a payload under 4 GB, else ``end``."""
        zero_high_bytes = bytes(4)
        for start in range(offset, end, _READ_BYTES):
            self._stream.seek(start)
            block = self._stream.read(min(_READ_BYTES, end - start) + _HEADER_BYTES - 1)
            position = block.find(zero_high_bytes, 4) - 4
            while 0 <= position <= len(block) - _HEADER_BYTES:
                if (
                    self._payload_length(block[position : position + _HEADER_BYTES])
                    is not None
                ):
                    return start + position
                position = block.find(zero_high_bytes, position + 5) - 4
        return end

    def _payload_length(self, header: bytes) -> int | None:
        """Return the payload length stored in a header, or None on a checksum mismatch."""
        if header not in self._sound_headers:
            length, stored_checksum = struct.unpack("<QI", header)
            if stored_checksum != compute_checksum(header[:8]):
                return None
            self._sound_headers[header] = length
        return self._sound_headers[header]
