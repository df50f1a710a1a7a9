"""Token embedding lookup, with output as pooled vectors or matrices.

The input is a *positions* table: one row per key and ``pos``, with a column per feature, already truncated to the
model's sequence length. Every per-key group in this module is therefore bounded by that length.

A shuffle join scatters a key's tokens across all partitions, where partial aggregation would only increase the data
size, so they are repartitioned by key unaggregated. The broadcast size check is per channel: tokens of a channel
whose vectors can be broadcast stay in their key's partition.

Packed histories, which have one array per feature, are not exploded into rows. See ``operators.blocks``.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from clicktraits.functions.sql import array_of, to_columns, listed, literal, stack
from clicktraits.functions.tokens import array_length, zeros
from clicktraits.operators.blocks import EmbeddedBatch, to_list_array, map_embedded
from clicktraits.operators.bloom import BYTES_PER_WORD, bloom_semi_join
from clicktraits.operators.joins import (
    lookup_join,
    lookup_join_by_group,
    join_grouped_features,
)
from clicktraits.operators.sequences import collect_sorted_arrays
from clicktraits.operators.sizing import broadcast_threshold, fits_broadcast
from clicktraits.operators.skew import HotKeys, HotKeySample
from clicktraits.operators.vocabulary import (
    UNKNOWN_ID,
    channel_index_expr,
    feature_name_expr,
)
from clicktraits.session import eager_shuffle_cleanup
from clicktraits.sources.scratch import materialize

POOLINGS = ("mean", "max")

# Wide vectors are pooled in chunks, since Spark disables codegen for an aggregate with hundreds of columns.
_DIMENSIONS_PER_ROW = 16

# Every pass scans the whole vector table, so beyond this limit the passes get larger rather than more numerous.
_MAX_PASSES = 32
_VALUES_PER_WAVE = 4_000_000_000

_TOKEN_KEY = ("channel", "token")


def _cast_tokens_to_string(tokens_df: DataFrame) -> DataFrame:
    return tokens_df.withColumn("token", expr("string(token)"))


def _channel_width_expr(widths: Sequence[int]) -> str:
    return f"get(CAST({literal(widths)} AS ARRAY<INT>), channel)"


@dataclass(frozen=True)
class Channels:
    """A model's ordered input features, their embedding ``widths`` and a ``channel, token, vector`` lookup table.

    ``hot`` optionally provides the hot ``channel, token`` keys. Otherwise, lookups detect them as needed.
    """

    features: tuple[str, ...]
    table: DataFrame
    widths: tuple[int, ...]
    unknown: str
    hot: HotKeys | None = None

    @classmethod
    def of_vectors(
        cls, vectors: DataFrame, features: Sequence[str], width: int | Sequence[int]
    ) -> "Channels":
        """Create channels from a ``feature, token, vector`` table, with a shared or per-feature ``width``.

        Unknown tokens map to zero vectors. Raises ``ValueError`` if a vector has the wrong width.
        """
        widths = (width,) * len(features) if isinstance(width, int) else tuple(width)
        if len(widths) != len(set(features)):
            raise ValueError(
                f"need distinct features and a width for each, got {features} and {widths}"
            )
        selected_vectors = vectors.selectExpr(
            "*", f"{channel_index_expr(features) if features else -1} AS channel"
        ).where("channel >= 0")
        if invalid_row := selected_vectors.where(
            f"size(vector) != {_channel_width_expr(widths)}"
        ).first():
            detail = (
                f"{len(invalid_row.vector)} values, not {widths[invalid_row.channel]}"
            )
            raise ValueError(
                f"the vector of {invalid_row.feature} {invalid_row.token!r} has {detail}"
            )
        return cls(
            tuple(features),
            selected_vectors.select("channel", "token", "vector"),
            widths,
            zeros(_channel_width_expr(widths)),
        )

    @classmethod
    def of_ids(cls, vocabulary: DataFrame, features: Sequence[str]) -> "Channels":
        """Create channels of width 1 that map each token to its ``token_id``."""
        table = vocabulary.selectExpr(
            f"{channel_index_expr(features)} AS channel",
            "token",
            "array(token_id) AS vector",
        )
        return cls(
            tuple(features), table, (1,) * len(features), f"array({UNKNOWN_ID}L)"
        )

    @property
    def total_width(self) -> int:
        return sum(self.widths)

    def cells(self, positions: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Unpivot to one row per position and channel, so that a single join covers all features."""
        stack_expr = stack(
            {"channel": str(channel), "token": name}
            for channel, name in enumerate(self.features)
        )
        return positions.selectExpr(*keep, stack_expr)

    def skewed_like(
        self, events: HotKeySample, enrich: Callable[[DataFrame], DataFrame]
    ) -> "Channels":
        """Return a copy with hot tokens detected from sampled ``events``, to which ``enrich`` adds all features."""
        hot = HotKeys(
            events,
            _TOKEN_KEY,
            enrich=lambda sample: _cast_tokens_to_string(
                self.cells(enrich(sample), [])
            ),
        )
        return replace(self, hot=hot)

    def used_by(self, events: DataFrame) -> "Channels":
        """Return channels for looking up only the tokens in ``events``, which must have a column per feature.

        A lookup table too large to broadcast is pruned with a broadcast Bloom filter. This keeps most unused vectors
        out of the shuffle, and the pruned table is checked against the broadcast threshold again.
        """
        num_words = broadcast_threshold(self.table) // BYTES_PER_WORD
        if num_words < 1 or not self.features or fits_broadcast(self.table):
            return self
        tokens_df = _cast_tokens_to_string(self.cells(events, []))
        return replace(
            self,
            table=materialize(
                bloom_semi_join(self.table, tokens_df, _TOKEN_KEY, num_words)
            ),
        )

    def _filled(self, joined: DataFrame, columns: Sequence[str]) -> DataFrame:
        return joined.selectExpr(
            *columns,
            "vector IS NOT NULL AS known",
            f"coalesce(vector, {self.unknown}) AS vector",
        )

    def embed(self, tokens_df: DataFrame, key: str) -> DataFrame:
        """Add ``known`` and ``vector`` columns by joining on ``channel`` and ``token``."""
        return self._filled(
            lookup_join(
                _cast_tokens_to_string(tokens_df),
                self.table,
                _TOKEN_KEY,
                [key],
                self.hot,
            ),
            tokens_df.columns,
        )

    def embed_by_key(self, tokens_df: DataFrame, key: str) -> DataFrame:
        """Like ``embed``, with the result partitioned by ``key``."""
        joined_dfs = lookup_join_by_group(
            _cast_tokens_to_string(tokens_df), self.table, _TOKEN_KEY, key, self.hot
        )
        return self._filled(reduce(DataFrame.union, joined_dfs), tokens_df.columns)

    def embed_distinct(self, positions: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Like ``embed_by_key``, but deduplicate each key's tokens and record their occurrences in ``count``."""
        return self.embed_by_key(
            self.cells(positions, keys).groupBy(*keys, "channel", "token").count(),
            keys[0],
        )


def pool(
    positions: DataFrame,
    key: str,
    channels: Channels,
    poolings: Sequence[str] = POOLINGS,
    count_unknown: bool = False,
) -> DataFrame:
    """Return one row per key with ``pooled_mean`` and ``pooled_max``, each concatenated across channels.

    Both include the zero vectors of unknown tokens. ``count_unknown`` adds their count as ``unknown_tokens``.
    """
    templates = {
        "mean": "sum(count * double({})) / sum(count)",
        "max": "double(max({}))",
    }
    pooled_cols = [f"pooled_{pooling}" for pooling in poolings]
    chunk_size = min(max(channels.widths), _DIMENSIONS_PER_ROW)
    element_exprs = [
        f"get(vector, first_dim + {offset})" for offset in range(chunk_size)
    ]
    chunk_starts = literal(range(0, width, chunk_size) for width in channels.widths)
    pooling_exprs = (
        f"{array_of(map(templates[pooling].format, element_exprs))} AS pooled_{pooling}"
        for pooling in poolings
    )
    chunks = (
        channels.embed_distinct(positions, [key])
        .selectExpr("*", f"explode({chunk_starts}[channel]) AS first_dim")
        .groupBy(key, "channel", "first_dim")
        .agg(
            *to_columns(
                *pooling_exprs, "sum(IF(known OR first_dim > 0, 0, count)) AS lacking"
            )
        )
    )
    # The last chunk may extend past the end of the vector, which produces nulls.
    has_partial_chunk = any(width % chunk_size for width in channels.widths)
    flatten_template = (
        "array_compact(flatten({0})) AS {0}"
        if has_partial_chunk
        else "flatten({0}) AS {0}"
    )
    output_exprs = {name: flatten_template.format(name) for name in pooled_cols}
    if count_unknown:
        output_exprs["lacking"] = (
            "aggregate(lacking, 0L, (total, own) -> total + own) AS unknown_tokens"
        )
    return collect_sorted_arrays(
        chunks, [key], list(output_exprs), ["channel", "first_dim"]
    ).selectExpr(key, *output_exprs.values())


def _pool_packed(
    histories: DataFrame,
    key: str,
    channels: Channels,
    poolings: Sequence[str],
    count_unknown: bool,
) -> DataFrame:
    reducers = {"mean": (np.add, 0.0), "max": (np.maximum, -np.inf)}
    width = channels.total_width

    def pool_batch(batch: EmbeddedBatch) -> list[pa.Array]:
        lengths, columns = np.diff(batch.offsets), []

        def reduce_per_history(
            ufunc: np.ufunc, rows: np.ndarray, dtype: type
        ) -> np.ndarray:
            result = np.zeros((len(lengths), rows.shape[1]), dtype)
            result[lengths > 0] = ufunc.reduceat(
                rows, batch.offsets[:-1][lengths > 0], dtype=dtype
            )
            return result

        # Match SQL semantics: nulls are ignored, and a dimension is null only if all its values are null.
        null_mask = None
        if batch.values.null_count:
            null_mask = reduce_per_history(
                np.logical_and,
                np.asarray(batch.values.is_null()).reshape(-1, width),
                bool,
            ).ravel()
        for pooling in poolings:
            ufunc, identity = reducers[pooling]
            pooled = reduce_per_history(
                ufunc,
                np.asarray(batch.values.fill_null(identity)).reshape(-1, width),
                np.float64,
            )
            if pooling == "mean":
                pooled /= np.maximum(lengths, 1)[:, None]
            columns.append(
                to_list_array(pa.array(pooled.ravel(), mask=null_mask), width)
            )
        if count_unknown:
            columns.append(
                pa.array(
                    reduce_per_history(np.add, batch.unknown, np.int64).sum(axis=1)
                )
            )
        return columns

    fields = [f"pooled_{pooling} ARRAY<DOUBLE>" for pooling in poolings] + [
        "unknown_tokens BIGINT"
    ] * count_unknown
    return map_embedded(histories, key, channels, pool_batch, listed(fields))


def with_pooled_embeddings(
    members: DataFrame,
    positions: DataFrame | None,
    key: str,
    channels: Channels,
    poolings: Sequence[str] = POOLINGS,
    count_unknown: bool = False,
) -> DataFrame:
    """Add the output columns of ``pool`` to ``members``, filled with zeros for members without positions.

    If ``positions`` is None, ``members`` must hold packed histories, and the pooled columns replace the token columns.
    """
    if positions is None:
        return _pool_packed(members, key, channels, poolings, count_unknown)
    pooled = pool(positions, key, channels, poolings, count_unknown)
    zero_vector = zeros(channels.total_width, "DOUBLE")
    defaults = {
        name: 0 if name == "unknown_tokens" else zero_vector
        for name in pooled.columns[1:]
    }
    fill_exprs = (
        f"coalesce({name}, {default}) AS {name}" for name, default in defaults.items()
    )
    return join_grouped_features(members, pooled, key).selectExpr(
        *members.columns, *fill_exprs
    )


def materialize_pooled_embeddings(
    members: DataFrame,
    positions: DataFrame | None,
    key: str,
    channels: Channels,
    poolings: Sequence[str] = POOLINGS,
    count_unknown: bool = False,
    element_type: str = "DOUBLE",
) -> DataFrame:
    """Materialize ``with_pooled_embeddings`` with ``element_type`` values. ``positions`` should be cheap to rescan.

    A shuffle join moves one vector for every token of every key. With wide vectors that is many times the output
    size, so the keys are then pooled in multiple passes, with shuffle files cleaned up after each pass.
    """
    num_passes, pass_results = 1, []
    if max(channels.widths) > _DIMENSIONS_PER_ROW and not fits_broadcast(
        channels.table
    ):
        source_df, length_expr = (
            (members, array_length(channels.features[0]))
            if positions is None
            else (positions, 1)
        )
        num_positions = source_df.selectExpr(
            f"coalesce(sum({length_expr}), 0)"
        ).first()[0]
        num_passes = (
            min(
                math.ceil(num_positions * channels.total_width / _VALUES_PER_WAVE),
                _MAX_PASSES,
            )
            or 1
        )
    members = (
        materialize(members) if num_passes > 1 and positions is not None else members
    )
    casts = {
        f"pooled_{name}": expr(f"CAST(pooled_{name} AS ARRAY<{element_type}>)")
        for name in poolings
    }
    for pass_index in range(num_passes):
        pass_filter = (
            f"pmod(xxhash64({key}), {num_passes}) = {pass_index}"
            if num_passes > 1
            else "true"
        )
        pass_positions = None if positions is None else positions.where(pass_filter)
        pooled = with_pooled_embeddings(
            members.where(pass_filter),
            pass_positions,
            key,
            channels,
            poolings,
            count_unknown,
        )
        values_per_row = len(pooled.columns) + len(poolings) * channels.total_width
        with eager_shuffle_cleanup(pooled.sparkSession):
            pass_results.append(
                materialize(pooled.withColumns(casts), values_per_row=values_per_row)
            )
    return reduce(DataFrame.union, pass_results)


def build_embedding_matrices(
    positions: DataFrame,
    key: str,
    channels: Channels,
    raw: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Build an unpadded ``matrix`` per key, concatenating the channel vectors and ``raw`` values at each position.

    Input without a ``pos`` column is treated as packed histories, which keep their other columns and may produce an
    empty matrix. If ``buckets`` is set, the result can be written to that many ``key`` buckets with one file per task.
    """
    raw_cols = {f"_{name}": col(name) for name in raw}
    width = channels.total_width
    histories = positions.withColumns(raw_cols)
    if "pos" in positions.columns:
        histories = materialize(
            collect_sorted_arrays(
                histories, [key], [*channels.features, *raw_cols], ["pos"]
            )
        )

    def to_matrices(batch: EmbeddedBatch) -> list[pa.Array]:
        return [
            pa.ListArray.from_arrays(
                batch.offsets.astype(np.int32), to_list_array(batch.values, width)
            )
        ]

    vector_type = channels.table.selectExpr(
        f"coalesce(vector, {channels.unknown})"
    ).dtypes[0][1]
    embedded = map_embedded(
        histories, key, channels, to_matrices, f"matrix ARRAY<{vector_type}>", buckets
    )
    if not raw:
        return embedded
    raw_values = (
        f"CAST({array_of(f'{name}[pos]' for name in raw_cols)} AS ARRAY<FLOAT>)"
    )
    matrix_with_raw = expr(
        f"transform(matrix, (vectors, pos) -> concat(vectors, {raw_values}))"
    )
    return embedded.withColumn("matrix", matrix_with_raw).drop(*raw_cols)


def compute_coverage(
    positions: DataFrame, key: str, group_col: str, channels: Channels
) -> DataFrame:
    """Count out-of-vocabulary positions and distinct tokens, and keys with no known token, per feature and group."""
    embedded = channels.embed_distinct(positions, [key, group_col])
    # Grouping sets produce per-token and per-key rows in one pass. Per-key rows have a null token.
    grouped = embedded.groupingSets(
        [["channel", group_col, "token"], ["channel", group_col, key]],
        "channel",
        group_col,
        "token",
        key,
    )
    report = (
        grouped.agg(*to_columns("sum(count) AS count", "max(known) AS known"))
        .groupBy("channel", group_col)
        .agg(
            *to_columns(
                "sum(IF(token IS NOT NULL, count, 0)) AS positions",
                "sum(IF(token IS NOT NULL AND NOT known, count, 0)) AS unknown_positions",
                "count(token) AS distinct_tokens",
                "count_if(token IS NOT NULL AND NOT known) AS unknown_tokens",
                "count_if(token IS NULL AND NOT known) AS blind_keys",
            )
        )
    )
    return report.selectExpr(
        f"{feature_name_expr(channels.features)} AS feature", "* EXCEPT (channel)"
    )
