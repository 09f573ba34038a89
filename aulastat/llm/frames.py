"""Reader and writer for token id files in the Zstandard seekable format.

    data frame ... data frame | document index | seek table

Data frames are independent and hold a fixed number of little-endian ids each. The last two sections
are skippable frames, so any zstd tool decompresses the file to the raw ids. The seek table stores
the compressed size, decompressed size and checksum of every frame. The document index stores the
bytes per id, then each document's id and token count, then its own checksum.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from aulastat.llm.arrays import sizes_to_offsets

# Magic numbers, flag and layouts of the seekable format. The index uses an unused skippable magic.
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _HEADER_BYTES = "<II", 8
_FOOTER, _FOOTER_BYTES = "<IBI", 9
_FRAME_DTYPE = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4")])


class CorruptFileError(OSError):
    """Raised when a token file is truncated or fails checksum validation."""


class FrameWriter:
    """Appends documents to an open file. The file is incomplete until `finish` is called."""

    def __init__(self, sink: BinaryIO, id_bytes: int, frame_tokens: int):
        self._sink = sink
        self._id_bytes = id_bytes
        self._frame_bytes = frame_tokens * id_bytes
        self._compressor = zstandard.ZstdCompressor(level=3)
        self._pending = bytearray()
        self._index = bytearray([id_bytes])
        self._frames: list[tuple[int, int, int]] = []

    def add(
        self, doc_ids: np.ndarray, token_counts: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their `token_counts` and concatenated `token_ids`."""
        self._index += np.rec.fromarrays(
            [doc_ids, token_counts], _DOCUMENT_DTYPE
        ).tobytes()
        self._pending += token_ids.astype(f"<u{self._id_bytes}").tobytes()
        while len(self._pending) >= self._frame_bytes:
            self._write_frame()

    def finish(self) -> np.ndarray:
        """Write the last frame, index and seek table. Return (`doc_id`, `n_tokens`) records."""
        if self._pending:
            self._write_frame()
        index = self._index + xxhash.xxh64_digest(self._index)
        self._sink.write(struct.pack(_HEADER, _INDEX_MAGIC, len(index)) + index)
        frames = np.array(
            [*self._frames, (_HEADER_BYTES + len(index), 0, _checksum(b""))],
            _FRAME_DTYPE,
        )
        footer = struct.pack(_FOOTER, len(frames), _HAS_CHECKSUMS, _SEEKABLE_MAGIC)
        seek_table = frames.tobytes() + footer
        self._sink.write(
            struct.pack(_HEADER, _SEEK_TABLE_MAGIC, len(seek_table)) + seek_table
        )
        return np.frombuffer(self._index, _DOCUMENT_DTYPE, offset=1)

    def _write_frame(self) -> None:
        uncompressed = self._pending[: self._frame_bytes]
        del self._pending[: self._frame_bytes]
        compressed = self._compressor.compress(uncompressed)
        self._sink.write(compressed)
        self._frames.append(
            (len(compressed), len(uncompressed), _checksum(uncompressed))
        )


class FrameReader:
    """Random access to an open file. Document `doc_ids[i]` has tokens `bounds[i]:bounds[i + 1]`."""

    def __init__(self, source: BinaryIO):
        self._source = source
        footer_offset = source.seek(0, 2) - _FOOTER_BYTES
        num_frames, _, magic = struct.unpack(
            _FOOTER, self._bytes(footer_offset, _FOOTER_BYTES)
        )
        if magic != _SEEKABLE_MAGIC:
            raise CorruptFileError("the file does not end in a seek table")
        table_size = num_frames * _FRAME_DTYPE.itemsize
        self._frames = np.frombuffer(
            self._bytes(footer_offset - table_size, table_size), _FRAME_DTYPE
        )
        self._places = sizes_to_offsets(self._frames["stored"])
        index = self._stored(num_frames - 1)[_HEADER_BYTES:]
        if xxhash.xxh64_digest(index[:-8]) != index[-8:]:
            raise CorruptFileError("the document index does not match its checksum")
        self._id_type = np.dtype(f"<u{index[0]}")
        self._frame_bounds = (
            sizes_to_offsets(self._frames["plain"]) // self._id_type.itemsize
        )
        documents = np.frombuffer(index[1:-8], _DOCUMENT_DTYPE)
        self.doc_ids = documents["doc_id"].copy()
        self.bounds = sizes_to_offsets(documents["n_tokens"])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in `[start, stop)`, reading and verifying only overlapping frames."""
        first_frame = np.searchsorted(self._frame_bounds, start, "right") - 1
        frames = range(first_frame, np.searchsorted(self._frame_bounds, stop))
        token_ids = np.frombuffer(b"".join(map(self._plain, frames)), self._id_type)
        return token_ids[start - self._frame_bounds[first_frame] :][: stop - start]

    def _plain(self, frame: int) -> bytes:
        try:
            decompressed = zstandard.decompress(self._stored(frame))
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"frame {frame} cannot be decompressed") from error
        if _checksum(decompressed) != self._frames["checksum"][frame]:
            raise CorruptFileError(f"frame {frame} does not match its checksum")
        return decompressed

    def _stored(self, frame: int) -> bytes:
        return self._bytes(int(self._places[frame]), int(self._frames["stored"][frame]))

    def _bytes(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFileError("the file is too short")
        self._source.seek(offset)
        return self._source.read(size)


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
