"""Binary file format for token shards. All numbers are little-endian.

    planes       one zstandard frame per plane, for each chunk of `chunk_ids` ids (the last may be shorter)
    chunk index  uint64: the start offset of each plane, followed by the end offset of the last
    documents    three zstandard frames: int64 ids, uint8 null flags for the ids, int64 token counts
    trailer      see `_TRAILER`

Plane k of a chunk holds bit k (or byte k) of each of its 32-bit ids. The high-order planes of small ids
are nearly constant, so planes compress better than raw ids. All-zero planes are omitted. The chunk
index lets a reader fetch any token range without scanning the preceding chunks.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

from ticketlake.errors import StorageError, UsageError

_MAGIC = b"TKPLANE1"
# Ids per chunk, bits per plane, chunk index offset, offsets of the three document frames, magic bytes.
_TRAILER = struct.Struct("<IIQQQQ8s")
_ID_BITS = 32


@dataclass(frozen=True)
class ShardLayout:
    """Shard encoding parameters: token ids per chunk and plane width (1 or 8 bits per id)."""

    chunk_ids: int = 1 << 18
    plane_bits: int = 8

    def __post_init__(self) -> None:
        if self.chunk_ids < 1 or self.plane_bits not in (1, 8):
            raise UsageError(
                "a chunk holds at least one id, and a plane 1 or 8 bits of each"
            )

    @property
    def plane_count(self) -> int:
        """The number of planes per chunk."""
        return _ID_BITS // self.plane_bits

    def to_planes(self, token_ids: np.ndarray) -> np.ndarray:
        """Transpose a chunk of token ids into one row of bytes per plane."""
        id_bytes = token_ids.astype("<u4").view(np.uint8).reshape(len(token_ids), -1)
        if self.plane_bits == 1:
            return np.packbits(
                np.unpackbits(id_bytes, axis=1, bitorder="little").T,
                axis=1,
                bitorder="little",
            )
        return np.ascontiguousarray(id_bytes.T)

    def to_ids(self, planes: np.ndarray, count: int) -> np.ndarray:
        """Reconstruct a chunk of `count` token ids from its planes. Inverse of :meth:`to_planes`."""
        if self.plane_bits == 1:
            bits = np.unpackbits(planes, axis=1, count=count, bitorder="little")
            planes = np.packbits(bits, axis=0, bitorder="little")
        return np.stack(planes, axis=1).view("<u4").ravel()


class ShardWriter:
    """Writes documents to a stream incrementally, buffering less than one chunk of token ids."""

    def __init__(self, stream: BinaryIO, layout: ShardLayout) -> None:
        self._stream, self._layout = stream, layout
        self._compress = zstandard.ZstdCompressor(level=1, write_checksum=True).compress
        self._offsets = [0]
        self._pending = np.empty(0, np.uint32)
        self._doc_ids: list[pa.Array] = []
        self._lengths: list[np.ndarray] = []

    def add(
        self, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their token counts and concatenated token ids."""
        # Copy the column, since a reference to it would keep the whole batch in memory.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(lengths.astype("<i8"))
        self._pending = np.concatenate([self._pending, token_ids])
        while len(self._pending) >= self._layout.chunk_ids:
            self._write_chunk()

    def finish(self) -> tuple[pa.Array, np.ndarray]:
        """Finalize the file and return its document ids and lengths."""
        if len(self._pending):
            self._write_chunk()
        doc_ids = pa.concat_arrays(self._doc_ids)
        lengths = np.concatenate(self._lengths)
        null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
        columns = (doc_ids.fill_null(0).to_numpy().astype("<i8"), null_mask, lengths)
        self._write(np.array(self._offsets, "<u8").tobytes())
        for column in columns:
            self._write(self._compress(column.tobytes()))
        section_offsets = self._offsets[-5:-1]
        self._stream.write(
            _TRAILER.pack(
                self._layout.chunk_ids,
                self._layout.plane_bits,
                *section_offsets,
                _MAGIC,
            )
        )
        return doc_ids, lengths

    def _write_chunk(self) -> None:
        chunk, self._pending = np.split(self._pending, [self._layout.chunk_ids])
        for plane in self._layout.to_planes(chunk):
            self._write(self._compress(plane.tobytes()) if plane.any() else b"")

    def _write(self, content: bytes) -> None:
        self._stream.write(content)
        self._offsets.append(self._offsets[-1] + len(content))


class ShardReader:
    """Random-access shard reader. Document i has id `doc_ids[i]` and token range `[starts[i], starts[i + 1])`."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decompress = zstandard.ZstdDecompressor().decompress
        end = stream.seek(0, 2) - _TRAILER.size
        if end < 0 or not (trailer := self._read(end, end + _TRAILER.size)).endswith(
            _MAGIC
        ):
            raise StorageError("this is not a complete token shard")
        chunk_ids, plane_bits, index_start, *offsets, _ = _TRAILER.unpack(trailer)
        self._layout = ShardLayout(chunk_ids, plane_bits)
        self._offsets = np.frombuffer(
            self._read(index_start, offsets[0]), "<u8"
        ).tolist()
        ids, null_mask, lengths = (
            self._decompress(self._read(*span))
            for span in zip(offsets, [*offsets[1:], end])
        )
        self.doc_ids = pa.array(
            np.frombuffer(ids, "<i8"), mask=np.frombuffer(null_mask, bool)
        )
        self.starts = np.append(0, np.frombuffer(lengths, "<i8").cumsum())

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in `[start, end)`, reading only the chunks that cover the range."""
        chunk_size = self._layout.chunk_ids
        chunks = [
            self._chunk(index)
            for index in range(start // chunk_size, -(-end // chunk_size))
        ]
        return np.concatenate([np.empty(0, "<u4"), *chunks])[start % chunk_size :][
            : end - start
        ]

    def _chunk(self, index: int) -> np.ndarray:
        layout = self._layout
        count = min(layout.chunk_ids, self.starts[-1] - index * layout.chunk_ids)
        offsets = self._offsets[
            index * layout.plane_count : (index + 1) * layout.plane_count + 1
        ]
        frames = self._read(offsets[0], offsets[-1])
        planes = np.zeros(
            (layout.plane_count, -(-count * layout.plane_bits // 8)), np.uint8
        )
        for plane, start, end in zip(planes, offsets, offsets[1:]):
            if end > start:
                plane[:] = np.frombuffer(
                    self._decompress(frames[start - offsets[0] : end - offsets[0]]),
                    np.uint8,
                )
        return layout.to_ids(planes, count)

    def _read(self, start: int, end: int) -> bytes:
        self._stream.seek(start)
        return self._stream.read(end - start)
