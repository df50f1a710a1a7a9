"""Vector compression by product quantisation, using LAESA search (Micó, Oncina and Vidal, 1994).

Each vector is scaled to integers and split into subvectors (parts), and each subvector is replaced by the nearest
entry in the codebook for its position. Distances from each subvector to a few fixed *pivots* are precomputed. By the
triangle inequality, the difference between a subvector's and an entry's distance to any pivot is a lower bound on the
distance between them. Entries are evaluated in order of that bound, until it exceeds the best exact distance so far.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, struct

from clicktraits.learning.shards import matrix_to_binary_array, binary_array_to_matrix
from clicktraits.sources.scratch import materialize

# Pivot distances are stored as float32. Relax bounds by this relative tolerance so rounding never prunes a tie.
_DISTANCE_TOLERANCE = 1e-6

_SEARCH_BATCH_SIZE = 2048


@dataclass(frozen=True)
class QuantizerSettings:
    """Product quantisation settings.

    A component ``x`` is scaled to ``floor(scale * x)``. Vectors are split into ``parts`` subvectors, each with its
    own codebook of size ``entries`` and its own set of ``pivots``.
    """

    scale: int = 256
    parts: int = 16
    entries: int = 64
    rounds: int = 2
    pivots: int = 6

    def __post_init__(self) -> None:
        if (
            min(self.scale, self.parts, self.entries, self.pivots) < 1
            or self.entries > 256
            or self.rounds < 0
        ):
            raise ValueError(f"code settings out of range: {self}")


class CompressedVectors(NamedTuple):
    """Integer ``codebooks`` of shape (parts, entries, subvector length) and the DataFrame of ``codes``."""

    codebooks: np.ndarray
    codes: DataFrame


class NearestEntryResult(NamedTuple):
    """Per subvector: the nearest entry's ``index``, its squared ``error``, and the number of entries ``evaluated``."""

    index: np.ndarray
    error: np.ndarray
    evaluated: np.ndarray


def pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(((points[:, None] - pivots) ** 2).sum(axis=2)).astype(np.float32)


def choose_pivots(entries: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting with the entry farthest from the first one."""
    pivot_indices = [pairwise_distances(entries, entries[:1]).argmax()]
    while len(pivot_indices) < num_pivots:
        pivot_indices.append(
            pairwise_distances(entries, entries[pivot_indices]).min(axis=1).argmax()
        )
    return entries[pivot_indices]


def find_nearest_entries(
    parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray
) -> NearestEntryResult:
    """Find the exact nearest entry for each integer subvector in ``parts``, breaking ties by lowest index.

    ``to_pivots`` holds the precomputed distances from ``parts`` to ``pivots``.
    """
    from_pivots = pairwise_distances(pivots, entries)
    bounds = np.zeros((len(parts), len(entries)), np.float32)
    for part_distances, entry_distances in zip(to_pivots.T, from_pivots, strict=True):
        np.maximum(
            bounds, np.abs(part_distances[:, None] - entry_distances), out=bounds
        )
    tolerance = _DISTANCE_TOLERANCE * (to_pivots.max(axis=1) + from_pivots.max())

    index, evaluated = np.zeros((2, len(parts)), np.int64)
    error = np.full(len(parts), np.iinfo(np.int64).max)
    rows = np.arange(len(parts))
    candidates = bounds.argmin(axis=1)
    while len(rows):
        sq_distances = ((parts[rows] - entries[candidates]) ** 2).sum(axis=1)
        is_better = (sq_distances < error[rows]) | (
            (sq_distances == error[rows]) & (candidates < index[rows])
        )
        error[rows[is_better]], index[rows[is_better]] = (
            sq_distances[is_better],
            candidates[is_better],
        )
        evaluated[rows] += 1
        bounds[rows, candidates] = np.inf
        candidates = bounds[rows].argmin(axis=1)
        is_pending = bounds[rows, candidates] <= np.sqrt(error[rows]) + tolerance[rows]
        rows = rows[is_pending]
        candidates = candidates[is_pending]
    return NearestEntryResult(index, error, evaluated)


def _to_integer_subvectors(
    vectors: pa.Array, width: int, settings: QuantizerSettings
) -> np.ndarray:
    """Scale vectors to integers, zero-pad them to ``width`` and reshape to (rows, parts, subvector length)."""
    values = np.zeros((len(vectors), width), np.int64)
    has_value = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    values[has_value] = np.floor(vectors.flatten().to_numpy() * settings.scale)
    return values.reshape(len(vectors), settings.parts, width // settings.parts)


def _padded_width(vectors: DataFrame, settings: QuantizerSettings) -> int:
    """Return the padded vector length. Raise ``ValueError`` if squared errors could overflow a 64-bit integer."""
    magnitude_expr = "max(greatest(array_max(vector), -array_min(vector)))"
    max_length, max_abs = vectors.selectExpr(
        "max(size(vector))", magnitude_expr
    ).first()
    width = settings.parts * math.ceil((max_length or 1) / settings.parts)
    if settings.scale * (max_abs or 0) + 1 >= math.sqrt(2**61 / width):
        raise ValueError(
            f"a component of {max_abs} is too large for exact distances at the scale {settings.scale}"
        )
    return width


def _with_pivot_distances(
    vectors: DataFrame, pivots: np.ndarray, settings: QuantizerSettings
) -> DataFrame:
    """Materialize each vector's integer ``parts`` and their ``to_pivots`` distances for reuse across rounds."""
    width = settings.parts * pivots.shape[2]

    def compute_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            parts = _to_integer_subvectors(batch["vector"], width, settings)
            yield pa.record_batch(
                {
                    "carried": batch["carried"],
                    "parts": matrix_to_binary_array(
                        parts.reshape(len(parts), -1).astype(np.int32)
                    ),
                    "to_pivots": matrix_to_binary_array(
                        np.hstack(
                            list(map(pairwise_distances, parts.swapaxes(0, 1), pivots))
                        )
                    ),
                }
            )

    schema = (
        vectors.select("carried")
        .schema.add("parts", "binary")
        .add("to_pivots", "binary")
    )
    return materialize(
        vectors.mapInArrow(compute_distances, schema),
        values_per_row=width + settings.parts * settings.pivots,
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _SEARCH_BATCH_SIZE)
            for start in range(0, len(batch), _SEARCH_BATCH_SIZE)
        )


def _assign_to_entries(
    batch: pa.RecordBatch, codebooks: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, NearestEntryResult]:
    """Return a batch's subvectors and their nearest codebook entries, both indexed by row and part."""
    num_parts, num_pivots, width = pivots.shape
    parts = (
        binary_array_to_matrix(batch["parts"], np.int32, num_parts * width)
        .astype(np.int64)
        .reshape(-1, num_parts, width)
    )
    to_pivots = binary_array_to_matrix(
        batch["to_pivots"], np.float32, num_parts * num_pivots
    ).reshape(-1, num_parts, num_pivots)
    results = map(
        find_nearest_entries,
        parts.swapaxes(0, 1),
        to_pivots.swapaxes(0, 1),
        codebooks,
        pivots,
    )
    return parts, NearestEntryResult(*map(np.column_stack, zip(*results, strict=True)))


def _update_codebooks(
    parts_df: DataFrame, codebooks: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    """Recompute each entry as the floored mean of its assigned subvectors. Tasks emit only fixed-size partial sums."""
    shape = (*codebooks.shape[:2], 1 + codebooks.shape[2])

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for batch in _split_batches(batches):
            parts, nearest = _assign_to_entries(batch, codebooks, pivots)
            np.add.at(
                totals,
                (np.arange(len(codebooks)), nearest.index),
                np.insert(parts, 0, 1, axis=2),
            )
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "total": totals.ravel()[cells]})

    partial_df = parts_df.drop("carried").mapInArrow(
        sum_partition, "cell BIGINT, total BIGINT"
    )
    totals = np.zeros(shape, object)
    for cell, total in (
        partial_df.groupBy("cell")
        .agg(expr("sum(CAST(total AS DECIMAL(28)))"))
        .collect()
    ):
        totals.flat[cell] = int(total)
    counts, sums = totals[..., :1], totals[..., 1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks).astype(
        np.int64
    )


def compress_vectors(
    vectors: DataFrame,
    settings: QuantizerSettings | None = None,
    column: str = "embedding",
    carry: Sequence[str] = (),
) -> CompressedVectors:
    """Train codebooks on all ``vectors``, seeded from those with the lowest ``vec_id``, and encode each vector.

    The codes contain ``vec_id``, the pass-through ``carry`` columns, a ``code`` with one byte per subvector, its
    squared ``error``, and the number of exact distances ``evaluated``. Other input columns are never read.

    Vectors that are null or have a null or non-finite component are dropped. Empty or short vectors are zero-padded.
    Rows are not deduplicated. When seeding, null ids sort last and ties are broken by vector. With fewer vectors than
    ``entries``, the codebooks shrink to match. An entry with no assigned subvectors is left unchanged.
    """
    settings = settings or QuantizerSettings()
    input_df = vectors.select(
        struct("vec_id", *carry), col(column).cast("array<double>")
    ).toDF("carried", "vector")
    valid_df = input_df.where(
        "forall(vector, x -> (abs(x) < double('Infinity')) IS TRUE)"
    )
    seed_df = valid_df.orderBy(asc_nulls_last("carried.vec_id"), "vector").limit(
        settings.entries
    )
    seed_vectors = seed_df.select("vector").toArrow()["vector"].combine_chunks()
    codebooks = _to_integer_subvectors(
        seed_vectors, _padded_width(valid_df, settings), settings
    ).swapaxes(0, 1)
    result_exprs = "binary('') AS code", "0L AS error", "0L AS evaluated"
    if not len(seed_vectors):
        return CompressedVectors(
            codebooks, valid_df.selectExpr("carried.*", *result_exprs)
        )

    pivots = np.stack(
        [choose_pivots(entries, settings.pivots) for entries in codebooks]
    )
    parts_df = _with_pivot_distances(valid_df, pivots, settings)
    for _ in range(settings.rounds):
        codebooks = _update_codebooks(parts_df, codebooks, pivots)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            index, error, evaluated = _assign_to_entries(batch, codebooks, pivots)[1]
            yield pa.record_batch(
                {
                    "carried": batch["carried"],
                    "code": matrix_to_binary_array(index.astype(np.uint8)),
                    "error": error.sum(axis=1),
                    "evaluated": evaluated.sum(axis=1),
                }
            )

    codes_df = parts_df.mapInArrow(
        encode, parts_df.selectExpr("carried", *result_exprs).schema
    )
    return CompressedVectors(
        codebooks, codes_df.selectExpr("carried.*", "* EXCEPT (carried)")
    )
