"""Token id file format with patched frame-of-reference (PFOR) blocks. Numbers are little-endian.

::

    file   = block*  index  footer
    block  = minimum u32, width u8, exception bytes u8, exception count u16,
             the low ``width`` bits of 256 ids minus the minimum, bit-packed LSB first,
             per exception: its position u8, then its remaining high bits in ``exception bytes``
    index  = the start offset of each block and the end offset of the last, u64 each,
             per document: doc_id i64, has_id u8, end offset in tokens u64
    footer = block count u64, document count u64, "PFORIDS1"

The last block is padded with its last id. Any range of ids can be read without a full scan.
"""

from typing import BinaryIO

import numpy as np
import pyarrow as pa

from rollcall.llm.batches import Ragged, lengths_to_offsets

BLOCK_SIZE = 256
BLOCKS_PER_BATCH = 512
MAGIC = b"PFORIDS1"
_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("high_bytes", "u1"), ("count", "<u2")]
)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<u8")])
_FOOTER_DTYPE = np.dtype([("blocks", "<u8"), ("documents", "<u8"), ("magic", "S8")])


def pack(blocks: np.ndarray, percentile: float) -> Ragged:
    """Encode each row of ``BLOCK_SIZE`` ids with a bit width that fits ``percentile``% of them."""
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    residuals = (blocks - headers["minimum"][:, None]).astype("<u4")
    kth = max(int(np.ceil(BLOCK_SIZE * percentile / 100)) - 1, 0)
    headers["width"] = _bit_length(np.partition(residuals, kth, axis=1)[:, kth])
    high_bits = residuals >> headers["width"][:, None]
    headers["high_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8
    headers["count"] = np.count_nonzero(high_bits, axis=1)

    low_sizes, exception_sizes = _section_sizes(headers)
    offsets = lengths_to_offsets(
        _HEADER_DTYPE.itemsize + low_sizes + exception_sizes * headers["count"]
    )
    data = np.zeros(offsets[-1], np.uint8)
    _sliding_windows(data, _HEADER_DTYPE.itemsize)[offsets[:-1]] = headers.view(
        np.uint8
    ).reshape(len(blocks), -1)
    low_starts = offsets[:-1] + _HEADER_DTYPE.itemsize
    for width in set(headers["width"].tolist()) - {0}:
        has_width = headers["width"] == width
        narrowed = residuals[has_width].astype(_smallest_uint_dtype(width))
        bits = np.unpackbits(narrowed.view(np.uint8), bitorder="little").reshape(
            narrowed.size, -1
        )
        low_bits = np.packbits(bits[:, :width], bitorder="little").reshape(
            has_width.sum(), -1
        )
        _sliding_windows(data, low_bits.shape[1])[low_starts[has_width]] = low_bits

    block_indices, starts = _locate_exceptions(headers, low_starts + low_sizes)
    exception_indices = np.flatnonzero(high_bits)
    data[starts] = exception_indices % BLOCK_SIZE
    for byte in range(headers["high_bytes"].max()):
        has_byte = headers["high_bytes"][block_indices] > byte
        data[starts[has_byte] + 1 + byte] = (
            high_bits.ravel()[exception_indices[has_byte]] >> 8 * byte & 0xFF
        )
    return Ragged(data, offsets)


def unpack(packed: Ragged) -> np.ndarray:
    """Decode the output of ``pack`` back into rows of ids."""
    data, offsets = packed
    headers = (
        _sliding_windows(data, _HEADER_DTYPE.itemsize)[offsets[:-1]]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    residuals = np.zeros((len(headers), BLOCK_SIZE), np.uint32)
    low_starts = offsets[:-1] + _HEADER_DTYPE.itemsize
    for width in set(headers["width"].tolist()) - {0}:
        has_width = headers["width"] == width
        low_bits = _sliding_windows(data, BLOCK_SIZE * width // 8)[
            low_starts[has_width]
        ]
        bits = np.zeros(
            (len(low_bits) * BLOCK_SIZE, 8 * _smallest_uint_dtype(width).itemsize),
            np.uint8,
        )
        bits[:, :width] = np.unpackbits(low_bits, bitorder="little").reshape(-1, width)
        narrowed = np.packbits(bits, bitorder="little").view(
            _smallest_uint_dtype(width)
        )
        residuals[has_width] = narrowed.reshape(-1, BLOCK_SIZE)

    block_indices, starts = _locate_exceptions(
        headers, low_starts + _section_sizes(headers)[0]
    )
    high_bits = np.zeros(len(starts), np.uint32)
    for byte in range(headers["high_bytes"].max()):
        has_byte = headers["high_bytes"][block_indices] > byte
        high_bits[has_byte] |= (
            data[starts[has_byte] + 1 + byte].astype(np.uint32) << 8 * byte
        )
    residuals[block_indices, data[starts]] |= (
        high_bits << headers["width"][block_indices]
    )
    return residuals + headers["minimum"][:, None]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _smallest_uint_dtype(width: int) -> np.dtype:
    return np.min_scalar_type((1 << width) - 1).newbyteorder("<")


def _sliding_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Return a view whose row ``i`` is the ``length`` bytes starting at offset ``i``."""
    return np.lib.stride_tricks.sliding_window_view(
        data, length, writeable=data.flags.writeable
    )


def _section_sizes(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, per block, the size in bytes of the low-bits section and of a single exception."""
    return headers["width"].astype(np.int64) * BLOCK_SIZE // 8, headers[
        "high_bytes"
    ] + np.int64(1)


def _locate_exceptions(
    headers: np.ndarray, list_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each exception's block index and byte offset, given where each block's list starts."""
    block_indices = np.repeat(np.arange(len(headers)), headers["count"])
    ranks = (
        np.arange(len(block_indices))
        - lengths_to_offsets(headers["count"])[block_indices]
    )
    return (
        block_indices,
        list_starts[block_indices] + ranks * _section_sizes(headers)[1][block_indices],
    )


class TokenFileWriter:
    """Appends documents to a stream, buffering only the index and one partial block in memory."""

    def __init__(self, stream: BinaryIO, percentile: float):
        self.tokens = 0
        self._stream = stream
        self._percentile = percentile
        self._unfinished = np.zeros(0, np.uint32)
        self._block_sizes = [np.zeros(0, np.int64)]
        self._documents = [np.zeros(0, _DOCUMENT_DTYPE)]

    def append(self, doc_ids: pa.Array, token_ids: Ragged) -> None:
        documents = np.zeros(len(doc_ids), _DOCUMENT_DTYPE)
        documents["doc_id"] = doc_ids.fill_null(0)
        documents["has_id"] = doc_ids.is_valid()
        documents["end"] = self.tokens + token_ids.bounds[1:]
        self._documents.append(documents)
        self.tokens += len(token_ids.values)
        pending = np.concatenate([self._unfinished, token_ids.values.astype(np.uint32)])
        aligned_length = len(pending) // BLOCK_SIZE * BLOCK_SIZE
        self._write_blocks(pending[:aligned_length])
        self._unfinished = pending[aligned_length:].copy()

    def finish(self) -> None:
        """Write the last block, the index and the footer."""
        if len(self._unfinished):
            self._write_blocks(
                np.pad(self._unfinished, (0, -self.tokens % BLOCK_SIZE), "edge")
            )
        block_offsets = lengths_to_offsets(np.concatenate(self._block_sizes)).astype(
            "<u8"
        )
        documents = np.concatenate(self._documents)
        footer = np.array(
            (len(block_offsets) - 1, len(documents), MAGIC), _FOOTER_DTYPE
        )
        self._stream.write(
            block_offsets.tobytes() + documents.tobytes() + footer.tobytes()
        )

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        blocks = token_ids.reshape(-1, BLOCK_SIZE)
        for batch_start in range(0, len(blocks), BLOCKS_PER_BATCH):
            packed = pack(
                blocks[batch_start : batch_start + BLOCKS_PER_BATCH], self._percentile
            )
            self._stream.write(packed.values.tobytes())
            self._block_sizes.append(packed.lengths())


class TokenFileReader:
    """Random-access reader for a seekable file. Document ``i`` starts at token ``bounds[i]``."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        footer_start = stream.seek(0, 2) - _FOOTER_DTYPE.itemsize
        footer = (
            self._read(footer_start, _FOOTER_DTYPE.itemsize)
            if footer_start >= 0
            else b""
        )
        if not footer.endswith(MAGIC):
            raise ValueError("this is not a complete token file")
        num_blocks, num_docs, _ = np.frombuffer(footer, _FOOTER_DTYPE).item()
        index_size = 8 * (num_blocks + 1) + _DOCUMENT_DTYPE.itemsize * num_docs
        index = self._read(footer_start - index_size, index_size)
        self._block_bounds = np.frombuffer(index, "<u8", num_blocks + 1).astype(
            np.int64
        )
        documents = np.frombuffer(index, _DOCUMENT_DTYPE, offset=8 * (num_blocks + 1))
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.bounds = np.append(0, documents["end"].astype(np.int64))

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in [``start``, ``stop``), reading only the blocks that contain them."""
        first_block = start // BLOCK_SIZE
        end_block = -(-stop // BLOCK_SIZE)
        parts = [np.zeros(0, np.uint32)]
        for batch_start in range(first_block, end_block, BLOCKS_PER_BATCH):
            offsets = self._block_bounds[
                batch_start : min(batch_start + BLOCKS_PER_BATCH, end_block) + 1
            ]
            data = np.frombuffer(
                self._read(offsets[0], offsets[-1] - offsets[0]), np.uint8
            )
            parts.append(unpack(Ragged(data, offsets - offsets[0])).ravel())
        return np.concatenate(parts)[
            start - first_block * BLOCK_SIZE : stop - first_block * BLOCK_SIZE
        ]

    def _read(self, start: int, size: int) -> bytes:
        self._stream.seek(start)
        return self._stream.read(size)
