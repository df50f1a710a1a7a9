"""Embedding lookup for *packed* histories: rows with one token array per feature, all of the same bounded length.

Rows are hash-partitioned into blocks of bounded size. Each block's distinct tokens are joined to their vectors, which
are then cogrouped with the block. A history is therefore shuffled once, as a single row, and a vector once per block
that uses it. The join has no hot keys, since tokens are deduplicated within each block.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

import clicktraits
from clicktraits.functions.tokens import array_length
from clicktraits.operators.skew import HotKeys

if TYPE_CHECKING:
    from clicktraits.operators.embedding import Channels

# Pickle the few definitions that UDFs use by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(clicktraits)

_VALUES_PER_BLOCK = 32_000_000
_VALUES_AT_ONCE = 4_000_000

# Approximate memory cost of a token (in vector values) and of a row's other columns (in sequence positions).
_TOKEN_WEIGHT, _ROW_WEIGHT = 4, 4


class EmbeddedBatch(NamedTuple):
    """A batch of histories: their position ``offsets``, flattened embedding ``values`` and ``unknown`` token mask."""

    offsets: np.ndarray
    values: pa.Array
    unknown: np.ndarray


def to_list_array(values: pa.Array, width: int) -> pa.Array:
    """Split flat ``values`` into lists of length ``width``."""
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, width, dtype=np.int32), values
    )


def _dictionary_encode_tokens(
    block: pa.Table, feature: str
) -> tuple[pa.Array, pa.Array]:
    """Return a feature's distinct tokens as strings, including null, and the dictionary index of each position."""
    encoded = (
        block[feature]
        .combine_chunks()
        .flatten()
        .dictionary_encode(null_encoding="encode")
    )
    return encoded.dictionary.cast(pa.string()), encoded.indices


def _iter_embedded_slices(
    block: pa.Table, lookup: pa.Table, features: Sequence[str], width: int
) -> Iterator[tuple[pa.Table, EmbeddedBatch]]:
    """Yield slices of ``block``, each paired with its tokens' embeddings from ``lookup``."""
    lookup_indices = []
    for channel, name in enumerate(features):
        row_indices, (tokens, token_indices) = np.flatnonzero(
            lookup["channel"].to_numpy() == channel
        ), _dictionary_encode_tokens(block, name)
        lookup_indices.append(
            row_indices[
                pc.index_in(tokens, lookup["token"].take(row_indices).combine_chunks())
                .take(token_indices)
                .to_numpy()
            ]
        )
    index_matrix = np.column_stack(lookup_indices)
    vectors = lookup["vector"].combine_chunks()
    is_unknown = ~lookup["known"].to_numpy()
    lengths = pc.list_value_length(block[features[0]]).fill_null(0).to_numpy()
    offsets = np.append(0, np.cumsum(lengths))
    batch_size = math.ceil(_VALUES_AT_ONCE / width / lengths.max(initial=1))
    for start in range(0, len(block), batch_size):
        bounds = offsets[start : start + batch_size + 1]
        row_indices = index_matrix[bounds[0] : bounds[-1]]
        yield block.slice(start, batch_size), EmbeddedBatch(
            bounds - bounds[0],
            vectors.take(row_indices.ravel()).flatten(),
            is_unknown[row_indices],
        )


def map_embedded(
    histories: DataFrame,
    key: str,
    channels: "Channels",
    map_fn: Callable[[EmbeddedBatch], Sequence[pa.Array]],
    output_ddl: str,
    buckets: int | None = None,
) -> DataFrame:
    """Embed ``histories`` and replace the token columns with the output of ``map_fn``, described by ``output_ddl``.

    Tokens must be integers or strings, and ``histories`` should be cheap to rescan. If ``buckets`` is set, each output
    partition falls within a single one of that many hash buckets of ``key``.
    """
    features = channels.features
    width = channels.total_width
    schema = StructType(
        [*histories.drop(*features).schema, *StructType.fromDDL(output_ddl)]
    )

    def get_distinct_tokens(block: pa.Table) -> pa.Table:
        tokens = [_dictionary_encode_tokens(block, name)[0] for name in features]
        channel = np.repeat(
            np.arange(len(features), dtype=np.int32),
            [len(dictionary) for dictionary in tokens],
        )
        block_ids = pa.repeat(block["_block"][0], len(channel))
        return pa.table(
            {"_block": block_ids, "channel": channel, "token": pa.concat_arrays(tokens)}
        )

    def transform_block(block: pa.Table, lookup: pa.Table) -> pa.Table:
        return pa.concat_tables(
            pa.table(
                [*rows.drop_columns([*features, "_block"]).columns, *map_fn(batch)],
                names=schema.names,
            )
            for rows, batch in _iter_embedded_slices(block, lookup, features, width)
        )

    size_in_positions = (
        histories.selectExpr(
            f"sum({array_length(features[0])} + {_ROW_WEIGHT})"
        ).first()[0]
        or 1
    )
    min_blocks = buckets or histories.sparkSession.sparkContext.defaultParallelism
    num_blocks = min_blocks * math.ceil(
        size_in_positions
        * (width + _TOKEN_WEIGHT * len(features))
        / (min_blocks * _VALUES_PER_BLOCK)
    )
    with_block_id = histories.selectExpr(
        "*", f"pmod(hash({key}), {num_blocks}) AS _block"
    )
    blocks = with_block_id.repartitionById(num_blocks, "_block").groupBy("_block")
    block_tokens = blocks.applyInArrow(
        get_distinct_tokens, "_block INT, channel INT, token STRING"
    )
    vectors = replace(
        channels, hot=HotKeys.none(block_tokens, ["channel", "token"])
    ).embed(block_tokens, "_block")
    return blocks.cogroup(
        vectors.repartitionById(num_blocks, "_block").groupBy("_block")
    ).applyInArrow(transform_block, schema)
