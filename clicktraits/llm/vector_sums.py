"""Blockwise tree aggregation that sums one large vector per shard, so no task holds many full vectors in memory."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clicktraits.llm.batches import from_byte_buffer, to_byte_buffer

BLOCK_SCHEMA = "block BIGINT, shard BIGINT, numbers BINARY"

_BLOCK_BYTES = 1 << 17
_SUMMED_TOGETHER = 256


def split_into_blocks(vector: np.ndarray, shard: int) -> pa.Table:
    blocks = from_byte_buffer(
        vector, np.r_[0 : len(vector) : _BLOCK_BYTES // vector.itemsize, len(vector)]
    )
    return pa.table(
        {
            "block": np.arange(len(blocks)),
            "shard": np.full(len(blocks), shard),
            "numbers": blocks,
        }
    )


def sum_blocks(blocks: DataFrame, num_shards: int) -> np.ndarray:
    """Sum the shards' float32 vectors in a deterministic order.

    Shard ids must be less than ``num_shards``. Return an empty array if there are no blocks.
    """

    def sum_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("shard")
        total = (
            to_byte_buffer(group["numbers"].combine_chunks())[0]
            .view(np.float32)
            .reshape(len(group), -1)
            .sum(axis=0)
        )
        parent_shard = group["shard"][0].as_py() // _SUMMED_TOGETHER
        return pa.table(
            {
                "block": group["block"][:1],
                "shard": [parent_shard],
                "numbers": [total.tobytes()],
            }
        )

    while num_shards > 1:
        blocks = blocks.groupBy(
            "block", expr(f"shard DIV {_SUMMED_TOGETHER}")
        ).applyInArrow(sum_group, BLOCK_SCHEMA)
        num_shards = math.ceil(num_shards / _SUMMED_TOGETHER)
    return np.frombuffer(
        b"".join(data for _, _, data in sorted(blocks.collect())), np.float32
    )
