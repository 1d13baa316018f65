"""The Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard reader can also read the file sequentially.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER_FORMAT = "<II"  # magic, seek table size excluding this header
_ENTRY_FORMAT = "<II"  # compressed frame size, uncompressed frame size
_FOOTER_FORMAT = "<IBI"  # number of frames, flags, magic


class SeekableWriter:
    """Builds a file in memory, closing frames at record boundaries once they reach ``frame_bytes``."""

    def __init__(self, frame_bytes: int, level: int) -> None:
        self.plain_bytes = 0
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._frames: list[bytes] = []
        self._entries: list[bytes] = []
        self._open = bytearray()

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset within the uncompressed frame."""
        position = len(self._frames), len(self._open)
        self._open += record
        self.plain_bytes += len(record)
        if len(self._open) >= self._frame_bytes:
            self._close_frame()
        return position

    def finish(self) -> bytes:
        if self._open:
            self._close_frame()
        footer = struct.pack(_FOOTER_FORMAT, len(self._frames), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join([*self._entries, footer])
        return b"".join(
            [
                *self._frames,
                struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table)),
                seek_table,
            ]
        )

    def _close_frame(self) -> None:
        self._frames.append(self._compressor.compress(self._open))
        self._entries.append(
            struct.pack(_ENTRY_FORMAT, len(self._frames[-1]), len(self._open))
        )
        self._open = bytearray()


class SeekableReader:
    """Provides random access to a file's frames through its seek table."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        table_end = file.size() - footer_size
        footer = (
            file.read_at(footer_size, table_end)
            if table_end > 0
            else bytes(footer_size)
        )
        self.frame_count, flags, magic = struct.unpack(_FOOTER_FORMAT, footer)
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError("the file does not end in a plain seek table")
        table_size = self.frame_count * struct.calcsize(_ENTRY_FORMAT)
        entries = struct.iter_unpack(
            _ENTRY_FORMAT, file.read_at(table_size, table_end - table_size)
        )
        self._starts = list(accumulate((size for size, _ in entries), initial=0))
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def frame(self, index: int) -> bytes:
        """Read and decompress one frame. A corrupt frame fails its checksum and raises."""
        start, end = self._starts[index : index + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
