"""Zstandard seekable format: independent frames, followed by a seek table of their sizes in a skippable frame.

Any Zstandard decoder can read the file sequentially. Decoders that support the seek table get random access to frames.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

# Magic numbers for the skippable frame that holds the seek table, and for the end of the file.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
# Seek table footer: frame count, descriptor and magic number.
_FOOTER, _FOOTER_BYTES = "<IBI", 9
# Descriptor bit indicating that each entry has a checksum after its compressed and decompressed sizes.
_CHECKSUM_FLAG = 0x80


class SeekableWriter:
    """Writes compressed frames to a stream, followed by their seek table."""

    def __init__(self, stream: pa.NativeFile, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []
        self.n_bytes = 0

    def write_frame(self, content: bytes) -> int:
        """Compress and write `content` as an independent frame, and return the frame index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self.n_bytes += len(frame)
        self._entries.append(struct.pack("<II", len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        """Append the seek table."""
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack("<II", _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class SeekableReader:
    """Reads individual frames by index. Raises an error if the file is truncated or corrupted."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - _FOOTER_BYTES
        n_frames, descriptor, magic = struct.unpack(
            _FOOTER, file.read_at(_FOOTER_BYTES, footer_offset)
        )
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("the file does not end with a seek table")
        n_fields = 3 if descriptor & _CHECKSUM_FLAG else 2
        seek_table = file.read_at(
            4 * n_fields * n_frames, footer_offset - 4 * n_fields * n_frames
        )
        self._file = file
        self._entries = (
            np.frombuffer(seek_table, "<u4").reshape(-1, n_fields).astype(np.int64)
        )
        self._ends = np.cumsum(self._entries[:, 0])
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self._entries)

    def read_frame(self, frame_index: int) -> bytes:
        compressed_size, decompressed_size = self._entries[frame_index, :2].tolist()
        frame = self._file.read_at(
            compressed_size, int(self._ends[frame_index]) - compressed_size
        )
        return self._decompressor.decompress(frame, max_output_size=decompressed_size)
