"""Toxicity classifier: FTRL-Proximal logistic regression (McMahan et al., 2013) on hashed word n-grams and skip-grams."""

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from clicktraits.llm.batches import (
    fast_to_pylist,
    from_byte_buffer,
    lengths_to_offsets,
    to_byte_buffer,
    release_memory,
    splitmix64,
    slice_batches,
    iter_chunk_ranges,
    split_words,
)
from clicktraits.llm.broadcasts import broadcast
from clicktraits.llm.documents import (
    select_id_and_text,
    filter_by_text,
    sample_labelled_texts,
)
from clicktraits.sources.files import TemporaryFolder
from clicktraits.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from clicktraits.sources.tables import write_table

# Hash text in small slices, since feature extraction uses roughly 30x the memory of its input.
_SLICE_BYTES = 1 << 19

# Approximate number of features per example, used to size row groups.
_TYPICAL_FEATURE_COUNT = 1000

# Coordinates are stored as 16-bit deltas. The maximum value is an escape: it is added to the next delta.
_GAP_ESCAPE = 0xFFFF

# Number of coordinates per row of the learner's checkpoint.
_BLOCK_SIZE = 1 << 15

# Sentinel ``turn`` value for checkpoint rows, which precede all shards in a training step.
_RESUME_MARKER = -1


@dataclass(frozen=True)
class FtrlSettings:
    """Feature hashing and FTRL training settings.

    Each of the ``patterns`` lists word offsets relative to a feature's first word: ``(2,)`` skips one word. Each
    pattern hashes into its own ``2 ** hash_bits`` coordinates, so the many rare pairs do not collide with unigrams.
    A unigram that is present has value 1, and a multi-word feature has ``phrase_value``. The per-coordinate
    learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.

    Training uses at most ``max_examples`` labelled documents, in shards of about ``shard_bytes`` of text. Each task
    trains on ``shards_per_step`` shards; this setting does not affect the resulting model.
    """

    patterns: tuple[tuple[int, ...], ...] = ((), (1,), (2,), (3,))
    hash_bits: int = 22
    phrase_value: float = 0.3
    alpha: float = 10.0
    beta: float = 3.0
    l1: float = 3.0
    l2: float = 0.0
    epochs: int = 4
    max_examples: int = 200_000
    shard_bytes: int = 24 << 20
    shards_per_step: int = 8
    seed: int = 0

    @property
    def bias(self) -> int:
        """The coordinate of the bias term, which is present in every document."""
        return len(self.patterns) << self.hash_bits


def hash_features(
    texts: pa.Array, settings: FtrlSettings, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, coordinate) pairs as two arrays.

    If ``feature_mask`` is given, only the coordinates it selects and the bias are included.
    """
    words, offsets = split_words(texts)
    words = words.dictionary_encode()
    hashes = splitmix64(
        np.fromiter(map(zlib.crc32, fast_to_pylist(words.dictionary)), np.uint64)
    )[words.indices.to_numpy()]
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    pairs = [np.arange(len(texts)) << 32 | settings.bias]
    for index, distances in enumerate(settings.patterns):
        count = max(len(text_indices) - max(distances, default=0), 0)
        combined = hashes[:count]
        for distance in distances:
            combined = splitmix64(
                combined * np.uint64(3) + hashes[distance : distance + count]
            )
        coordinates = (combined >> 64 - settings.hash_bits).view(np.int64) + (
            index << settings.hash_bits
        )
        is_valid = text_indices[:count] == text_indices[len(text_indices) - count :]
        if feature_mask is not None:
            is_valid &= feature_mask[coordinates]
        pairs.append(text_indices[:count][is_valid] << 32 | coordinates[is_valid])
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs.astype(np.int32)


def _feature_values(coordinates: np.ndarray, settings: FtrlSettings) -> np.ndarray:
    pattern_values = [
        settings.phrase_value if distances else 1.0 for distances in settings.patterns
    ]
    return np.array([*pattern_values, 1.0], np.float32)[
        coordinates >> settings.hash_bits
    ]


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def _proximal_weights(
    z: np.ndarray, root_n: np.ndarray, settings: FtrlSettings
) -> np.ndarray:
    """Compute the FTRL weights, which are exactly 0 where the accumulated gradient ``z`` is within the L1 penalty."""
    return (z.clip(-settings.l1, settings.l1) - z) / (
        (settings.beta + root_n) / settings.alpha + settings.l2
    )


class _FtrlLearner:
    """Online FTRL learner that tracks the ``z`` and ``root_n`` accumulators for each coordinate."""

    def __init__(self, settings: FtrlSettings):
        self.settings = settings
        # Pack both accumulators into one complex number, so a lookup costs one index operation and one cache miss.
        self.state = np.zeros(settings.bias + 1, np.complex64)

    def update(self, coordinates: np.ndarray, label: int) -> None:
        values = _feature_values(coordinates, self.settings)
        accumulators = self.state.take(coordinates)
        z = accumulators.real.copy()
        old_root_n = accumulators.imag.copy()
        weights = _proximal_weights(z, old_root_n, self.settings)
        gradient = (_sigmoid(weights @ values) - label) * values
        accumulators.imag = root_n = np.sqrt(old_root_n**2 + gradient**2)
        accumulators.real = (
            z + gradient - (root_n - old_root_n) / self.settings.alpha * weights
        )
        self.state[coordinates] = accumulators

    def active(self) -> dict[str, np.ndarray]:
        indices = np.flatnonzero(
            (self.state.real > self.settings.l1) | (self.state.real < -self.settings.l1)
        )
        return {
            "coordinate": indices.astype(np.int32),
            "z": self.state.real[indices],
            "root_n": self.state.imag[indices],
        }

    def save(self) -> Iterator[pa.RecordBatch]:
        """Serialize each non-empty block as a bitmap of the coordinates seen, followed by their accumulators."""
        for start in range(0, len(self.state), _BLOCK_SIZE):
            block = self.state[start : start + _BLOCK_SIZE]
            if (mask := block != 0).any():
                yield pa.record_batch(
                    {
                        "place": [start],
                        "data": [np.packbits(mask).tobytes() + block[mask].tobytes()],
                    }
                )

    def restore(self, batches: Iterable[pa.RecordBatch]) -> None:
        for batch in batches:
            for start, serialized in zip(
                batch["place"].to_pylist(), batch["data"], strict=True
            ):
                block = self.state[start : start + _BLOCK_SIZE]
                data = serialized.as_buffer()
                mask = np.unpackbits(
                    np.frombuffer(data, np.uint8), count=len(block)
                ).view(bool)
                block[mask] = np.frombuffer(
                    data, np.complex64, offset=math.ceil(len(block) / 8)
                )


def train_ftrl(
    examples: list[np.ndarray], labels: list[int], settings: FtrlSettings
) -> dict[str, np.ndarray]:
    """Train one example at a time and return ``z`` and ``root_n`` for each ``coordinate`` with a nonzero weight."""
    learner = _FtrlLearner(settings)
    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.epochs):
        for index in rng.permutation(len(examples)):
            learner.update(examples[index], labels[index])
    return learner.active()


def _delta_encode(coordinates: np.ndarray, bias: int) -> pa.Array:
    """Delta-encode coordinates from ``hash_features`` at about two bytes each. ``bias`` marks the end of each text."""
    previous = np.append(0, coordinates[:-1] % bias)
    escape_counts, remainders = np.divmod(coordinates - previous, _GAP_ESCAPE)
    ends = np.cumsum(escape_counts + 1)
    deltas = np.full(ends[-1], _GAP_ESCAPE, np.uint16)
    deltas[ends - 1] = remainders
    return from_byte_buffer(deltas, np.append(0, ends[coordinates == bias]))


def _hash_shard(
    batches: Iterable[pa.RecordBatch], settings: FtrlSettings
) -> Iterator[pa.RecordBatch]:
    """Deduplicate a shard's examples and hash their features.

    Each output row has the ``label``, the delta-encoded coordinates as ``data``, and a position ``place`` that is
    independent of input order. To keep only one full copy of the texts in memory, rows are reordered, deduplicated
    and hashed one slice at a time.
    """
    if not (batches := list(batches)):
        return
    shard = pa.Table.from_batches(batches)
    sort_keys = [(name, "ascending") for name in ("doc_id", "text", "label")]
    batches.clear()
    shard, order, row_offset = (
        shard.combine_chunks(),
        pc.sort_indices(shard, sort_keys).to_numpy(),
        0,
    )
    release_memory()
    for start, stop in iter_chunk_ranges(
        lengths_to_offsets(pc.binary_length(shard["text"]).to_numpy()[order]),
        _SLICE_BYTES,
    ):
        # Include the preceding row to deduplicate across the slice boundary, then drop it.
        rows = shard.take(order[max(start - 1, 0) : stop]).group_by(
            shard.column_names, use_threads=False
        )
        if len(rows := rows.aggregate([]).sort_by(sort_keys).slice(min(start, 1))):
            deltas = _delta_encode(
                hash_features(rows["text"].combine_chunks(), settings)[1], settings.bias
            )
            columns = [
                rows["shard"],
                row_offset + np.arange(len(rows)),
                rows["label"],
                deltas,
            ]
            yield from pa.table(
                columns, names=["shard", "place", "label", "data"]
            ).to_batches()
            row_offset += len(rows)
    release_memory()


def _iter_shuffled_examples(
    batches: Iterable[pa.RecordBatch], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the coordinates and label of each example in a shard, shuffled independently of the read order."""
    shard = pa.Table.from_batches(batches)
    examples = []
    for chunk in shard["data"].chunks:
        data, offsets = to_byte_buffer(chunk)
        examples += [
            data[start:stop].view(np.uint16)
            for start, stop in zip(offsets, offsets[1:])
        ]
    labels = shard["label"].to_pylist()
    for index in np.argsort(shard["place"].to_numpy())[rng.permutation(len(shard))]:
        yield np.cumsum(examples[index], dtype=np.intp)[
            examples[index] != _GAP_ESCAPE
        ], labels[index]


def _split_batches_by_turn(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, starts, counts = np.unique(
            batch["turn"].to_numpy(), return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts.tolist(), counts.tolist())


def _run_training_step(
    input_dfs: list[DataFrame],
    prior_sizes: list[int],
    is_last: bool,
    settings: FtrlSettings,
) -> DataFrame:
    """Train on ``input_dfs`` in order in one task. Return a checkpoint, or the active coordinates on the last step."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = _FtrlLearner(settings)
        rng = np.random.default_rng(settings.seed)
        # Replay the RNG draws for earlier shards so the model does not depend on step boundaries.
        for size in prior_sizes:
            rng.permutation(size)
        for turn, turn_batches in groupby(
            _split_batches_by_turn(batches), lambda batch: batch["turn"][0].as_py()
        ):
            if turn == _RESUME_MARKER:
                learner.restore(turn_batches)
            else:
                for coordinates, label in _iter_shuffled_examples(turn_batches, rng):
                    learner.update(coordinates, label)
            release_memory()
        yield from [pa.record_batch(learner.active())] if is_last else learner.save()

    schema = (
        "coordinate INT, z FLOAT, root_n FLOAT"
        if is_last
        else "place BIGINT, data BINARY"
    )
    return reduce(DataFrame.union, input_dfs).coalesce(1).mapInArrow(train, schema)


def _train_in_steps(hashed_df: DataFrame, settings: FtrlSettings) -> pa.Table:
    """Train like ``train_ftrl`` over the materialized shards, keeping each checkpoint until the next is complete."""
    sizes = dict(hashed_df.groupBy("shard").count().collect()) or {0: 0}
    order = sorted(sizes) * settings.epochs
    root = create_scratch_folder(hashed_df.sparkSession)
    state_dfs = []
    prev_folder = None
    for start in range(0, len(order), settings.shards_per_step):
        shard_dfs = [
            hashed_df.where(f"shard = {shard}")
            for shard in order[start : start + settings.shards_per_step]
        ]
        input_dfs = [
            df.selectExpr(f"{turn} AS turn", "place", "label", "data")
            for turn, df in enumerate(shard_dfs)
        ]
        is_last = start + len(shard_dfs) == len(order)
        result_df = _run_training_step(
            state_dfs + input_dfs,
            [sizes[shard] for shard in order[:start]],
            is_last,
            settings,
        )
        if not is_last:
            folder = TemporaryFolder(hashed_df.sparkSession, root)
            state_df = write_table(
                result_df, folder.path, "state", values_per_row=_BLOCK_SIZE
            )
            if prev_folder:
                prev_folder.discard()
            state_dfs = [
                state_df.selectExpr(
                    f"{_RESUME_MARKER} AS turn", "place", "0 AS label", "data"
                )
            ]
            prev_folder = folder
    return result_df.selectExpr("coordinate", "double(z)", "double(root_n)").toArrow()


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model holding only the nonzero weights: typically a few thousand, and at most one per coordinate."""

    coordinates: np.ndarray
    weights: np.ndarray
    settings: FtrlSettings

    def score(self, spark: SparkSession, text_column: str) -> Column:
        """Return the toxicity probability for ``text_column``, which must not contain nulls."""
        broadcast_model = broadcast(spark, self)

        def predict_proba(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = broadcast_model.value
            is_active = np.zeros(model.settings.bias + 1, bool)
            is_active[model.coordinates] = True
            for column in columns:
                margins = []
                for batch in slice_batches([pa.record_batch({"text": column})], "text"):
                    row_indices, coords = hash_features(
                        batch["text"], model.settings, is_active
                    )
                    row_indices = row_indices[is_active[coords]]
                    coords = coords[is_active[coords]]
                    terms = model.weights[
                        np.searchsorted(model.coordinates, coords)
                    ] * _feature_values(coords, model.settings)
                    margins.append(np.bincount(row_indices, terms, len(batch)))
                yield pa.array(_sigmoid(np.concatenate(margins)))

        return arrow_udf(predict_proba, "DOUBLE")(text_column)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    settings: FtrlSettings | None = None,
) -> ToxicityModel:
    """Train a toxicity model on the full texts from ``sample_labelled_texts``. Duplicate rows count once.

    Shards are hashed in parallel and then trained on sequentially, so evidence for a feature accumulates across
    shards. Each task trains on a few shards and checkpoints its state, so losing an executor reruns only that step.
    Sharding depends only on the data, so the model is reproducible on any cluster. With no labels, all scores are 0.5.
    """
    settings = settings or FtrlSettings()
    examples_df = sample_labelled_texts(
        docs, labels, label_column, settings.max_examples
    )
    num_shards = math.ceil(
        (examples_df.agg(expr("sum(1 + octet_length(text))")).first()[0] or 1)
        / settings.shard_bytes
    )
    sharded_df = examples_df.selectExpr(
        "*", f"pmod(hash(doc_id, text), {num_shards}) AS shard"
    )
    partitioned_df = sharded_df.repartitionById(num_shards, "shard")
    schema = "shard INT, place BIGINT, label INT, data BINARY"
    with scratch_scope():
        hashed_df = partitioned_df.mapInArrow(
            lambda batches: _hash_shard(batches, settings), schema
        )
        active_state = _train_in_steps(
            materialize(hashed_df, values_per_row=_TYPICAL_FEATURE_COUNT), settings
        )
    coordinates, z, root_n = (column.to_numpy() for column in active_state.columns)
    return ToxicityModel(coordinates, _proximal_weights(z, root_n, settings), settings)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` between 0 and 1 for each row.

    Null or empty texts are scored on the bias alone. Identical texts get identical scores.
    """
    return select_id_and_text(docs).select(
        "doc_id", model.score(docs.sparkSession, "text").alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows of ``docs`` scoring below ``threshold``, without a shuffle. A model with no weights keeps all rows."""
    if not len(model.weights):
        return docs
    return filter_by_text(
        docs, lambda df: df.where(model.score(docs.sparkSession, "text") < threshold)
    )
