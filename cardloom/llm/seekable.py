"""Read and write the seekable Zstandard format: independent frames followed by a seek table.

The seek table is stored in a skippable frame, so standard Zstandard readers see only the content.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import xxhash
import zstandard

# Magic numbers, and struct formats for the skippable frame header, seek table entry, and footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HEAD, ENTRY, FOOTER = "<II", "<III", "<IBI"
CHECKSUM_FLAG = 0x80


class FrameWriter:
    """Appends frames to a stream; :meth:`finish` writes the seek table."""

    def __init__(self, stream: BinaryIO, level: int = 3):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries: list[bytes] = []

    def append(self, content: bytes) -> int:
        """Write ``content`` as one frame and return the frame's index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(
            struct.pack(ENTRY, len(frame), len(content), _checksum(content))
        )
        return len(self._entries) - 1

    def finish(self) -> None:
        footer = struct.pack(FOOTER, len(self._entries), CHECKSUM_FLAG, SEEKABLE_MAGIC)
        seek_table = b"".join(self._entries) + footer
        self._stream.write(
            struct.pack(HEAD, SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class FrameReader:
    """Reads individual frames from a stream using its seek table."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        footer_offset = stream.seek(0, 2) - struct.calcsize(FOOTER)
        footer = self._read(max(footer_offset, 0), struct.calcsize(FOOTER))
        if footer_offset < 0 or struct.unpack(FOOTER, footer)[1:] != (
            CHECKSUM_FLAG,
            SEEKABLE_MAGIC,
        ):
            raise ValueError("The file does not end in a seek table with checksums.")
        table_size = struct.unpack(FOOTER, footer)[0] * struct.calcsize(ENTRY)
        seek_table = self._read(footer_offset - table_size, table_size)
        self._entries = list(struct.iter_unpack(ENTRY, seek_table))
        self._starts = [0, *accumulate(size for size, _, _ in self._entries)]

    def frame(self, index: int) -> bytes:
        """Return a frame's decompressed content, verified against its seek table checksum."""
        compressed_size, content_size, checksum = self._entries[index]
        content = zstandard.decompress(
            self._read(self._starts[index], compressed_size), content_size
        )
        if _checksum(content) != checksum:
            raise ValueError(f"Frame {index} does not match its checksum.")
        return content

    def _read(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
