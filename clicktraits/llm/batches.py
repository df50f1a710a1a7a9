"""Task-side helpers for Arrow text batches: slicing, byte buffers and tokenization without a Python object per word."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_SPACE, _WORD, _PUNCTUATION = range(3)
_BYTE_KINDS = np.array(
    [
        (
            _SPACE
            if byte <= 32
            else _WORD if byte > 127 or chr(byte).isalnum() else _PUNCTUATION
        )
        for byte in range(256)
    ],
    np.uint8,
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_chunk_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive ranges of whole segments totalling at most ``max_size``. An oversized segment gets its own."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array with no nulls."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one element per segment of ``values``; the inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def fast_to_pylist(values: pa.Array) -> list:
    """Convert a string or binary array to a list at a tenth of the cost of ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def release_memory() -> None:
    """Return unused memory to the OS. Workers are reused across tasks, and allocators would retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``size`` bytes of ``column``, to bound the size of derived arrays."""
    for batch in batches:
        release_memory()
        for start, stop in iter_chunk_ranges(to_byte_buffer(batch[column])[1], size):
            yield batch.slice(start, stop - start)
    release_memory()


def split_words(
    texts: pa.Array, punctuation: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """Tokenize ``texts`` into lowercase alphanumeric words. Return all tokens and the offset of each text's first.

    With ``punctuation``, runs of ASCII punctuation are also emitted as tokens.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\p{L}\p{M}\p{N}]", " "
    )
    data, offsets = to_byte_buffer(normalized)
    kinds = _BYTE_KINDS.take(data)
    in_token = kinds != _SPACE if punctuation else kinds == _WORD
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = kinds[1:] != kinds[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_token)
    ends = np.flatnonzero(is_boundary[1:] & in_token) + 1
    return from_byte_buffer(
        data[in_token], lengths_to_offsets(ends - starts)
    ), np.searchsorted(starts, offsets)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values uniformly using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
