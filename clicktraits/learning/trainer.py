"""Training and scoring of multiple classifiers per pass over the data.

*Examples* are rows with ``user_id``, ``split``, the 0-based labels, ``cv_fold``, the array ``inputs`` and, for
networks with convolutions, an unpadded ``matrix``.

In each epoch, every shard runs mini-batch Adam from the same parameters, and the results are averaged
(McMahan et al., 2017). Sharding depends only on the data, and only the parameters carry over between epochs.
Results are therefore reproducible on any cluster and after a restart from any checkpoint.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clicktraits.learning.adam import Adam, init_optimizer_state
from clicktraits.learning.network import Examples, Model
from clicktraits.learning.shards import matrix_to_list_array, compute_shard_count
from clicktraits.schema import TARGETS
from clicktraits.session import cached
from clicktraits.settings import TrainingSettings

logger = logging.getLogger(__name__)

VALUES_PER_SHARD = 32_000_000

_SCORING_BATCH_SIZE = 256

# Branching factor of the tree aggregation that sums shard results.
_FAN_IN = 32

SHARD_RESULT_SCHEMA = "shard INT, totals BINARY"
_PASSTHROUGH_COLUMNS = ("user_id", "split", *TARGETS, "cv_fold")


def count_input_values(examples_df: DataFrame) -> int:
    """Count the scalar input values across all examples. Used to size shards."""
    size_expr = "size(inputs)" + (
        " + size(flatten(matrix))" if "matrix" in examples_df.columns else ""
    )
    return examples_df.selectExpr(f"coalesce(sum({size_expr}), 0)").first()[0]


def compute_training_shard_count(num_values: int) -> int:
    """Return the shard count used by ``train``. Examples bucketed by user into this many buckets need no shuffle."""
    return compute_shard_count(num_values, VALUES_PER_SHARD)


def train(
    examples_df: DataFrame, models: Sequence[Model], settings: TrainingSettings
) -> Iterator[list[Model]]:
    """Train ``models`` up to ``settings.epochs``, yielding them after each epoch. All must start at the same epoch.

    Training loss is logged after each epoch as the mean cross-entropy over users, measured before each batch's update.
    """
    if not models or models[0].epoch >= settings.epochs:
        return
    train_df = examples_df.where("cv_fold IS NOT NULL")
    num_shards = compute_training_shard_count(count_input_values(train_df))
    with cached(train_df.repartition(num_shards, "user_id")) as sharded_df:
        for _ in range(models[0].epoch, settings.epochs):
            totals = sum_shard_results(
                sharded_df.mapInArrow(
                    _make_shard_trainer(models, settings), SHARD_RESULT_SCHEMA
                ),
                num_shards,
            )
            models = list(_average_shard_models(models, totals))
            yield models


def score(
    examples_df: DataFrame, models: Sequence[Model], unseen_only: bool = False
) -> DataFrame:
    """Return ``logits`` per example, ``model`` (an index into ``models``) and ``target``, dropping the input features.

    With ``unseen_only``, each model scores only the examples it was not trained on.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples, folds = unpack_examples(batch)
            for model_idx, model in enumerate(models):
                rows = np.flatnonzero(
                    (folds == model.held_out) | np.isnan(folds) | (not unseen_only)
                )
                if len(rows) == 0:
                    continue
                chunks = np.array_split(
                    rows, math.ceil(len(rows) / _SCORING_BATCH_SIZE)
                )
                logits = np.vstack(
                    [
                        model.network.logits(model.parameters, examples.take(chunk))
                        for chunk in chunks
                    ]
                )
                output = batch.select(_PASSTHROUGH_COLUMNS).take(rows)
                output = output.append_column(
                    "model", pa.repeat(pa.scalar(model_idx, pa.int32()), len(rows))
                )
                for target, classes in model.network.outputs.items():
                    target_output = output.append_column(
                        "target", pa.repeat(target, len(rows))
                    )
                    yield target_output.append_column(
                        "logits", matrix_to_list_array(logits[:, classes])
                    )

    passthrough_ddl = examples_df.select(*_PASSTHROUGH_COLUMNS).schema.toDDL()
    return examples_df.mapInArrow(
        score_batches,
        f"{passthrough_ddl}, model INT, target STRING, logits ARRAY<DOUBLE>",
    )


def unpack_examples(batch: pa.RecordBatch) -> tuple[Examples, np.ndarray]:
    """Convert an Arrow batch to ``Examples`` and an array of fold IDs, with NaN for null folds."""
    inputs = batch["inputs"].flatten().to_numpy().reshape(batch.num_rows, -1)
    labels = {target: batch[target].to_numpy() for target in TARGETS}
    clicks = np.zeros((0, 0))
    lengths = np.zeros(batch.num_rows, int)
    if "matrix" in batch.schema.names:
        lengths = batch["matrix"].value_lengths().to_numpy()
        clicks = (
            batch["matrix"].flatten().flatten().to_numpy().reshape(lengths.sum(), -1)
        )
    examples = Examples(inputs, labels, clicks, np.cumsum(lengths) - lengths, lengths)
    return examples, batch["cv_fold"].to_numpy(zero_copy_only=False)


def _make_shard_trainer(models: Sequence[Model], settings: TrainingSettings):
    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Train one shard and yield a row with each model's example count, count-weighted parameters and loss sums."""
        batches = list(batches)
        if not batches:
            return
        shard = pa.concat_batches(batches).sort_by("user_id")
        examples, folds = unpack_examples(shard)
        totals = {}
        for group in _group_compatible_models(models):
            first_model = models[group[0]]
            group_models = [models[model_idx] for model_idx in group]
            rows = np.flatnonzero(folds != first_model.held_out)
            rng = np.random.default_rng(
                [settings.seed, first_model.epoch, TaskContext.get().partitionId()]
            )
            results = _run_epoch(
                group_models if len(group) > 1 else first_model,
                examples,
                rows,
                settings,
                rng,
            )
            for model_idx, parameters, losses in zip(
                group, *np.atleast_2d(*results), strict=True
            ):
                totals[model_idx] = np.concatenate(
                    [[len(rows)], len(rows) * parameters.astype(np.float64), losses]
                )
        yield build_shard_result(
            TaskContext.get().partitionId(),
            np.concatenate([totals[i] for i in range(len(models))]),
        )

    return train_shard


def _group_compatible_models(models: Sequence[Model]) -> list[list[int]]:
    """Group the indices of models that share the same batches and whose network supports vectorized training."""
    groups = {}
    for model_idx, model in enumerate(models):
        group_key = (
            model_idx
            if model.network.filter_widths
            else (model.network, model.held_out)
        )
        groups.setdefault(group_key, []).append(model_idx)
    return list(groups.values())


def _run_epoch(
    models: Model | Sequence[Model],
    examples: Examples,
    rows: np.ndarray,
    settings: TrainingSettings,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Train for one pass over ``rows`` and return the updated parameters and summed cross-entropy per target.

    A sequence of ``models`` is trained with vectorized updates, and both results then have one row per model.
    """
    if isinstance(models, Sequence):
        model = models[0]
        state = np.stack([init_optimizer_state(m) for m in models], axis=1)
    else:
        model = models
        state = init_optimizer_state(models)
    adam = Adam(models, settings, state.astype(examples.inputs.dtype))
    steps = math.ceil(len(rows) / settings.batch_size)
    losses = np.zeros((*state.shape[1:-1], len(model.network.targets)))
    for step, batch in enumerate(
        np.array_split(rng.permutation(rows), steps) if steps else ()
    ):
        progress = (model.epoch + step / steps) / settings.epochs
        losses += len(batch) * adam.step(examples.take(batch), step + 1, progress, rng)
    return adam.state[0], losses


def build_shard_result(shard_id: int, totals: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"shard": pa.array([shard_id], pa.int32()), "totals": [totals.tobytes()]}
    )


def _sum_results_locally(results: pa.Table) -> np.ndarray | None:
    """Sum shard results in a deterministic order."""
    shard_totals = [
        np.frombuffer(totals)
        for totals in results.sort_by("shard")["totals"].to_pylist()
    ]
    return sum(shard_totals) if shard_totals else None


def sum_shard_results(results_df: DataFrame, num_shards: int) -> np.ndarray | None:
    def sum_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [
                build_shard_result(
                    group["parent"][0].as_py(), _sum_results_locally(group)
                )
            ]
        )

    while num_shards > _FAN_IN:
        grouped = results_df.withColumn(
            "parent", expr(f"int(shard DIV {_FAN_IN})")
        ).groupBy("parent")
        results_df = grouped.applyInArrow(sum_group, SHARD_RESULT_SCHEMA)
        num_shards = math.ceil(num_shards / _FAN_IN)
    return _sum_results_locally(results_df.toArrow())


def _average_shard_models(
    models: Sequence[Model], totals: np.ndarray | None
) -> Iterator[Model]:
    """Advance each model one epoch using the weighted mean of its shard parameters, or its own if it had no data."""
    ends = np.cumsum(
        [1 + model.network.size + len(model.network.targets) for model in models]
    )
    for model, sums in zip(
        models,
        np.split(np.zeros(ends[-1]) if totals is None else totals, ends[:-1]),
        strict=True,
    ):
        (num_users,), parameters, losses = np.split(sums, [1, 1 + model.network.size])
        for target, loss in zip(
            model.network.targets, losses / max(num_users, 1), strict=True
        ):
            logger.info(
                "fold %d, epoch %d, %s: training loss %.4f",
                model.held_out,
                model.epoch + 1,
                target,
                loss,
            )
        yield replace(
            model,
            epoch=model.epoch + 1,
            parameters=parameters / num_users if num_users else model.parameters,
        )
