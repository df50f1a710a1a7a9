"""Shard sizing, and matrix conversion between Arrow and NumPy without creating a Python object per value."""

import math

import numpy as np
import pyarrow as pa

MIN_SHARDS = 8


def compute_shard_count(total: int, per_shard: int) -> int:
    """Return a shard count that limits each shard to about ``per_shard``, independent of cluster size."""
    return MIN_SHARDS * max(1, math.ceil(total / (MIN_SHARDS * per_shard)))


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row to an Arrow binary value."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def binary_array_to_matrix(column: pa.Array, dtype: type, width: int) -> np.ndarray:
    """Deserialize binary values into matrix rows; the inverse of ``matrix_to_binary_array``."""
    packed = column.cast(pa.binary(width * np.dtype(dtype).itemsize))
    values = np.frombuffer(
        packed.buffers()[1], dtype, (packed.offset + len(packed)) * width
    )
    return values.reshape(-1, width)[packed.offset :]
