"""Token id file format: fixed-size blocks of ids, transposed into separately compressed byte or bit planes.

The high bits of ids vary far less than the low bits, but zstandard can only exploit this when they are
stored contiguously. A file contains the following sections, all little-endian:

1. the blocks: one zstandard frame per plane, least significant first; only the last block may be partial,
2. the chunk index: the 64-bit offset of every frame, followed by the end offset of the last frame,
3. the document index: one ``DOCUMENT_DTYPE`` record per document, in the order their token ids are stored,
4. the trailer (``TRAILER_FORMAT``): the three ``Layout`` fields, the id and document counts, and ``MAGIC``.
"""

import math
import struct
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

MAGIC = b"PLANES01"
TRAILER_FORMAT = "<IBBQQ8s"
TRAILER_BYTES = struct.calcsize(TRAILER_FORMAT)
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
TOKEN_ID_DTYPE = np.dtype("<u4")


class Layout(NamedTuple):
    """Block layout: ids per block, bytes per id, and plane width in bits (8 or 1)."""

    block_ids: int
    id_bytes: int
    plane_bits: int

    @property
    def planes(self) -> int:
        return 8 * self.id_bytes // self.plane_bits

    def transpose(self, ids: np.ndarray) -> list[bytes]:
        planes = np.ascontiguousarray(
            ids.astype(TOKEN_ID_DTYPE)
            .view(np.uint8)
            .reshape(-1, TOKEN_ID_DTYPE.itemsize)
            .T[: self.id_bytes]
        )
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        return [plane.tobytes() for plane in planes]

    def restore(self, planes: list[bytes], n_ids: int) -> np.ndarray:
        rows = np.stack([np.frombuffer(plane, np.uint8) for plane in planes])
        if self.plane_bits == 1:
            rows = np.packbits(
                np.unpackbits(rows, axis=1, count=n_ids), axis=0, bitorder="little"
            )
        return sum(
            row.astype(TOKEN_ID_DTYPE) << 8 * byte_index
            for byte_index, row in enumerate(rows)
        )


class PlaneWriter:
    """Token file writer. Buffers less than one block of ids between calls, and both indexes until ``finish``."""

    def __init__(self, sink: pa.NativeFile, layout: Layout, level: int):
        self._sink, self._layout = sink, layout
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = np.zeros(0, TOKEN_ID_DTYPE)
        self._positions = [0]
        self._documents = []
        self.n_ids = self.n_documents = 0

    def append(self, documents: np.ndarray, ids: np.ndarray) -> None:
        self._documents.append(documents.tobytes())
        self.n_ids, self.n_documents = self.n_ids + len(ids), self.n_documents + len(
            documents
        )
        self._pending = np.concatenate([self._pending, ids])
        while len(self._pending) >= self._layout.block_ids:
            self._write_block()

    def finish(self) -> None:
        if len(self._pending):
            self._write_block()
        self._sink.write(np.array(self._positions, "<i8").tobytes())
        self._sink.write(b"".join(self._documents))
        self._sink.write(
            struct.pack(
                TRAILER_FORMAT, *self._layout, self.n_ids, self.n_documents, MAGIC
            )
        )

    def _write_block(self) -> None:
        block, self._pending = np.split(self._pending, [self._layout.block_ids])
        for plane in self._layout.transpose(block):
            self._positions.append(
                self._positions[-1] + self._sink.write(self._compressor.compress(plane))
            )


class PlaneReader:
    """Random-access token file reader. ``documents`` is the document index; ``ids`` reads only the blocks it needs."""

    def __init__(self, source: pa.NativeFile):
        trailer_offset = source.size() - TRAILER_BYTES
        if trailer_offset < 0 or not (
            trailer := source.read_at(TRAILER_BYTES, trailer_offset)
        ).endswith(MAGIC):
            raise ValueError("This is not a whole token file.")
        *layout, self.n_ids, n_documents, _ = struct.unpack(TRAILER_FORMAT, trailer)
        self._source = source
        self.layout = Layout(*layout)
        n_frames = math.ceil(self.n_ids / self.layout.block_ids) * self.layout.planes
        index_bytes = 8 * (n_frames + 1) + n_documents * DOCUMENT_DTYPE.itemsize
        indexes = source.read_at(index_bytes, trailer_offset - index_bytes)
        self._positions = np.frombuffer(indexes, "<i8", n_frames + 1)
        self.documents = np.frombuffer(
            indexes, DOCUMENT_DTYPE, offset=self._positions.nbytes
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the ids at token offsets ``[start, stop)``, relative to the start of the file."""
        block_size = self.layout.block_ids
        blocks = [
            self._block(i)
            for i in range(
                start // block_size, math.ceil(min(stop, self.n_ids) / block_size)
            )
        ]
        return np.concatenate([np.zeros(0, TOKEN_ID_DTYPE), *blocks])[
            start % block_size :
        ][: stop - start]

    def _block(self, block_index: int) -> np.ndarray:
        block_size = self.layout.block_ids
        n_planes = self.layout.planes
        offsets = self._positions[
            block_index * n_planes : (block_index + 1) * n_planes + 1
        ].tolist()
        frames = self._source.read_at(offsets[-1] - offsets[0], offsets[0])
        spans = pairwise(offset - offsets[0] for offset in offsets)
        planes = [zstandard.decompress(frames[start:end]) for start, end in spans]
        return self.layout.restore(
            planes, min(block_size, self.n_ids - block_index * block_size)
        )
