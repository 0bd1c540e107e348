"""Read and write files of independent Zstandard frames with a trailing seek table.

This is the public Zstandard seekable format. The table lists each frame's compressed size,
decompressed size and content checksum, so a reader can fetch and verify any single frame. It is
stored in a skippable frame, so any Zstandard tool can still decompress the whole file.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Constants and struct layouts from the format specification.
SKIPPABLE_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
HEADER = "<II"  # magic, content size
ENTRY = "<III"  # compressed size, decompressed size, checksum
FOOTER = "<IBI"  # frame count, flags, magic


class FrameWriter:
    """Appends frames to a stream. The file is complete after ``finish``."""

    def __init__(self, stream: BinaryIO, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._table = bytearray()

    def add(self, content: bytes) -> None:
        """Compress the content and append it as an independent frame."""
        self._append(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Write the metadata as a skippable frame, followed by the seek table."""
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(metadata)
        self._append(
            struct.pack(HEADER, SKIPPABLE_MAGIC, len(compressed)) + compressed, b""
        )
        n_frames = len(self._table) // struct.calcsize(ENTRY)
        table = self._table + struct.pack(FOOTER, n_frames, HAS_CHECKSUMS, FOOTER_MAGIC)
        self._stream.write(struct.pack(HEADER, SEEK_TABLE_MAGIC, len(table)) + table)

    def _append(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._table += struct.pack(ENTRY, len(frame), len(content), _checksum(content))


class FrameReader:
    """Provides random access to a file's frames. Reading corrupt data raises ``ValueError``."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_size = struct.calcsize(FOOTER)
        entry_size = struct.calcsize(ENTRY)
        footer_start = stream.seek(0, 2) - footer_size
        n_frames, flags, magic = struct.unpack(
            FOOTER, self._read(footer_start, footer_size)
        )
        if magic != FOOTER_MAGIC or flags != HAS_CHECKSUMS:
            raise ValueError("the file does not end in a seek table with checksums")
        table = self._read(footer_start - n_frames * entry_size, n_frames * entry_size)
        entries = np.frombuffer(table, "<u4").reshape(n_frames, 3).astype(np.int64)
        self._sizes, decompressed_sizes, self._checksums = entries.T
        self._starts = np.cumsum(self._sizes) - self._sizes
        self.plain_sizes = decompressed_sizes[:-1]

    def content(self, index: int) -> bytes:
        """Return one frame's decompressed content without reading any other frame."""
        content = self._decompress(self._read(self._starts[index], self._sizes[index]))
        if (
            len(content) != self.plain_sizes[index]
            or _checksum(content) != self._checksums[index]
        ):
            raise ValueError(f"frame {index} is damaged: its checksum does not match")
        return content

    def metadata(self) -> bytes:
        """Return the metadata passed to ``FrameWriter.finish``."""
        frame = self._read(self._starts[-1], self._sizes[-1])
        return self._decompress(frame[struct.calcsize(HEADER) :])

    def _decompress(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise ValueError(f"a frame is damaged: {error}") from error

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise ValueError("the file is too short for its seek table")
        self._stream.seek(int(offset))
        return self._stream.read(int(size))


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
