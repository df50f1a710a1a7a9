"""Patched frame-of-reference (PFOR) coding of uint32 values (Zukowski et al., 2006), vectorized across blocks.

Each block of 256 values has the following little-endian layout::

    minimum u32 | width u8 | exceptions u8 | high bytes u8
    the low ``width`` bits of each delta (value - minimum), in 8 interleaved lanes of 32-bit words
    the position of each exception, u8
    the exceptions' high bits, one byte plane at a time
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from clicktraits.llm.batches import lengths_to_offsets

BLOCK_SIZE = 256

_WORD_BITS = 32
_LANES = BLOCK_SIZE // _WORD_BITS
_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _pack_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    rows = np.ascontiguousarray(
        (blocks & ((1 << width) - 1)).reshape(-1, _WORD_BITS, _LANES).swapaxes(0, 1)
    )
    words = np.zeros((width, len(blocks), _LANES), "<u4")
    for index, row in enumerate(rows):
        word, shift = divmod(index * width, _WORD_BITS)
        words[word] |= row << shift
        if shift + width > _WORD_BITS:
            words[word + 1] |= row >> (_WORD_BITS - shift)
    return words.swapaxes(0, 1).reshape(len(blocks), -1).view(np.uint8)


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(
        packed.view("<u4").reshape(-1, width, _LANES).swapaxes(0, 1)
    )
    rows = np.empty((_WORD_BITS, len(packed), _LANES), np.uint32)
    for index in range(_WORD_BITS):
        word, shift = divmod(index * width, _WORD_BITS)
        rows[index] = words[word] >> shift
        if shift + width > _WORD_BITS:
            rows[index] |= words[word + 1] << (_WORD_BITS - shift)
    return rows.swapaxes(0, 1).reshape(-1, BLOCK_SIZE) & ((1 << width) - 1)


def _locate_exceptions(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each exception's block index, the offset of its position byte, and the stride between its bytes."""
    counts = headers["exceptions"].astype(np.int64)
    exception_starts = (
        starts
        + _HEADER_DTYPE.itemsize
        + headers["width"].astype(np.int64) * (BLOCK_SIZE // 8)
    )
    block_ids = np.repeat(np.arange(len(headers)), counts)
    return (
        block_ids,
        (exception_starts - lengths_to_offsets(counts)[:-1])[block_ids]
        + np.arange(len(block_ids)),
        counts[block_ids],
    )


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Encode one or more full blocks of ``values``, returning the encoded bytes and each block's size.

    Each block uses the smallest bit width that fits ``percentile`` percent of its deltas. The rest become exceptions.
    """
    blocks = values.reshape(-1, BLOCK_SIZE)
    minimums = blocks.min(axis=1)
    deltas = blocks - minimums[:, None]
    rank = math.ceil(BLOCK_SIZE * percentile / 100) - 1
    widths = _bit_length(np.partition(deltas, rank, axis=1)[:, rank])
    exception_indices = np.flatnonzero(
        deltas > ((1 << widths) - 1).astype(np.uint32)[:, None]
    )
    counts = np.bincount(exception_indices // BLOCK_SIZE, minlength=len(blocks))
    high_bytes = (_bit_length(deltas.max(axis=1)) - widths + 7) // 8

    headers = np.rec.fromarrays(
        [minimums, widths, counts, high_bytes], dtype=_HEADER_DTYPE
    ).view(np.ndarray)
    sizes = (
        _HEADER_DTYPE.itemsize + widths * (BLOCK_SIZE // 8) + counts * (1 + high_bytes)
    )
    starts = lengths_to_offsets(sizes)[:-1]
    data = np.empty(sizes.sum(), np.uint8)
    sliding_window_view(data, _HEADER_DTYPE.itemsize, writeable=True)[starts] = headers[
        :, None
    ].view(np.uint8)
    for width in np.unique(widths[widths > 0]).tolist():
        payloads = sliding_window_view(data, width * BLOCK_SIZE // 8, writeable=True)
        payloads[starts[widths == width] + _HEADER_DTYPE.itemsize] = _pack_bits(
            deltas[widths == width], width
        )

    block_ids, offsets, strides = _locate_exceptions(headers, starts)
    data[offsets] = exception_indices % BLOCK_SIZE
    high_bits = deltas.ravel()[exception_indices] >> widths[block_ids]
    for byte in range(high_bytes.max()):
        has_byte = high_bytes[block_ids] > byte
        data[(offsets + (byte + 1) * strides)[has_byte]] = (
            high_bits[has_byte] >> 8 * byte
        ) & 255
    return data, sizes


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode one or more blocks from ``data`` at the byte offsets in ``starts``."""
    headers = (
        sliding_window_view(data, _HEADER_DTYPE.itemsize)[starts]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    widths = headers["width"]
    deltas = np.zeros((len(starts), BLOCK_SIZE), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        payloads = sliding_window_view(data, width * BLOCK_SIZE // 8)
        deltas[widths == width] = _unpack_bits(
            payloads[starts[widths == width] + _HEADER_DTYPE.itemsize], width
        )

    block_ids, offsets, strides = _locate_exceptions(headers, starts)
    high_bits = np.zeros(len(block_ids), np.uint32)
    for byte in range(headers["high_bytes"].max()):
        has_byte = headers["high_bytes"][block_ids] > byte
        high_bits[has_byte] |= (
            data[(offsets + (byte + 1) * strides)[has_byte]].astype(np.uint32)
            << 8 * byte
        )
    deltas[block_ids, data[offsets]] |= high_bits << widths[block_ids]
    return (deltas + headers["minimum"][:, None]).ravel()
