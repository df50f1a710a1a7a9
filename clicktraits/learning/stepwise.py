"""Step-based training that produces a synchronized model every few steps instead of only after each epoch.

Each epoch shuffles the users into equal-sized steps. A *sync interval* (``stretch`` in ``StepSchedule``) is the steps
between two merges. Each step's users are assigned to shards round-robin, so every shard runs every step. After each
interval, the shards' parameters and moments are averaged (Stich, 2019) to initialize the next one.

Only user IDs are sorted to determine an epoch's order. The examples are then shuffled once into one partition per
interval and shard, and each interval reads only its own partitions.
"""

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from clicktraits.learning.adam import Adam, init_optimizer_state
from clicktraits.learning.network import Model
from clicktraits.learning.trainer import (
    count_input_values,
    compute_training_shard_count,
    unpack_examples,
)
from clicktraits.operators.ordering import ordinal_scope
from clicktraits.session import cached
from clicktraits.settings import StepSettings, TrainingSettings


@dataclass(frozen=True)
class StepSchedule:
    """Step schedule for one epoch over the given number of ``users``. Steps are 1-based."""

    users: int
    settings: StepSettings

    @property
    def steps(self) -> int:
        return math.ceil(self.users / self.settings.users_per_step)

    @property
    def interval(self) -> int:
        return min(
            self.settings.validation_steps,
            math.ceil(self.steps / self.settings.fewest_validations),
        )

    def validates(self, step: int) -> bool:
        return step == self.steps or step % self.interval == 0

    def users_after(self, step: int) -> int:
        return min(step * self.settings.users_per_step, self.users)

    def stretch_after(self, step: int) -> range:
        """Return the steps after ``step``, up to and including the next merge."""
        next_merges = (
            step + period - step % period
            for period in (self.interval, self.settings.merge_steps)
        )
        return range(step + 1, min(*next_merges, self.steps) + 1)

    @property
    def merge_periods(self) -> tuple[int, int, int]:
        """Periods, in steps, of validation merges, regular merges and merges where the two coincide."""
        return (
            self.interval,
            self.settings.merge_steps,
            math.lcm(self.interval, self.settings.merge_steps),
        )

    def stretch_number(self, step: int) -> int:
        """Return the 0-based index, within the epoch, of the sync interval containing ``step + 1``."""
        validation_merges, regular_merges, shared_merges = (
            step // period for period in self.merge_periods
        )
        return validation_merges + regular_merges - shared_merges


class Progress(NamedTuple):
    """State needed to resume training after a given ``epoch`` and ``step``.

    ``states`` holds each model's optimizer state, and ``loss_sums`` the epoch's cumulative loss per model and target.
    """

    epoch: int
    step: int
    states: Sequence[np.ndarray]
    loss_sums: np.ndarray

    @classmethod
    def before(cls, epoch: int, states: Sequence[np.ndarray]) -> "Progress":
        return cls(epoch, 0, states, np.zeros(1))

    @classmethod
    def at_start(cls, models: Sequence[Model]) -> "Progress":
        return cls.before(1, [init_optimizer_state(model) for model in models])


def train_in_steps(
    train_df: DataFrame,
    models: Sequence[Model],
    schedule: StepSchedule,
    settings: TrainingSettings,
    progress: Progress,
) -> Iterator[tuple[Progress, np.ndarray]]:
    """Resume training on ``train_df`` from ``progress``. ``schedule.users`` must equal the number of examples.

    After each sync interval, yield the updated progress and the mean cross-entropy per step and target. Results
    depend on the data and the seed, not on the cluster or on where an earlier run stopped.
    """
    if not schedule.steps:
        return
    num_values = count_input_values(train_df)
    values_per_interval = num_values * len(schedule.stretch_after(0)) // schedule.steps
    partitions = compute_training_shard_count(num_values)
    shards = min(
        compute_training_shard_count(values_per_interval),
        schedule.settings.users_per_step,
    )
    # The hash is never null, and (key, repeat) uniquely identifies each row.
    keyed_df = train_df.selectExpr("*", "xxhash64(user_id) AS key").repartition(
        partitions, "key"
    )
    repeat_expr = (
        "row_number() OVER (PARTITION BY key ORDER BY user_id, cv_fold) - 1 AS repeat"
    )
    with cached(keyed_df.selectExpr("*", repeat_expr)) as cached_df:
        for epoch in range(
            progress.epoch + (progress.step == schedule.steps), settings.epochs + 1
        ):
            progress = (
                progress
                if epoch == progress.epoch
                else Progress.before(epoch, progress.states)
            )
            with _partition_batches(
                cached_df,
                partitions,
                schedule,
                shards,
                f"xxhash64({settings.seed}L, {epoch}, user_id)",
            ) as batch_rdd:
                while progress.step < schedule.steps:
                    partition_ids = [
                        schedule.stretch_number(progress.step) * shards + shard
                        for shard in range(shards)
                    ]
                    results = batch_rdd.context.runJob(
                        batch_rdd,
                        _make_interval_trainer(models, schedule, settings, progress),
                        partition_ids,
                    )
                    progress, losses = _merge_shard_results(
                        progress, schedule, sum(results)
                    )
                    yield progress, losses


@contextmanager
def _partition_batches(
    held: DataFrame, partitions: int, schedule: StepSchedule, shards: int, draw: str
) -> Iterator[RDD]:
    """Yield an RDD of batches partitioned by sync interval and shard, with ``turn``, ``shard`` and ``step`` columns.

    ``turn`` is a row's position when ordered by the SQL expression ``draw``. ``held`` must already be hash-partitioned
    by ``key`` into ``partitions`` partitions, so the join shuffles only the positions.
    """

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch({"chunk": [pickle.dumps(batch)]}) for batch in batches)

    step_index = f"(turn DIV {schedule.settings.users_per_step})"
    validation_merges, regular_merges, shared_merges = (
        f"{step_index} DIV {period}" for period in schedule.merge_periods
    )
    partition_id = expr(
        f"int(({validation_merges} + {regular_merges} - {shared_merges}) * {shards} + shard)"
    )
    with ordinal_scope(
        held.select("key", "user_id"), [draw, "user_id"], "turn"
    ) as ranked_df:
        by_key = ranked_df.repartition(partitions, "key").groupBy("key")
        ranks_df = by_key.agg(expr("sort_array(collect_list(turn)) AS turns")).hint(
            "merge"
        )
        joined_df = held.join(ranks_df, "key").selectExpr(
            "* EXCEPT (key, repeat, turns)", "turns[repeat] AS turn"
        )
        assigned_df = joined_df.selectExpr(
            "*", f"int(turn % {shards}) AS shard", f"{step_index} + 1 AS step"
        )
        num_intervals = schedule.stretch_number(schedule.steps - 1) + 1
        batch_rdd = (
            assigned_df.repartitionById(num_intervals * shards, partition_id)
            .mapInArrow(serialize_batches, "chunk BINARY")
            .rdd
        )
        try:
            yield batch_rdd
        finally:
            batch_rdd.cleanShuffleDependencies()


def _make_interval_trainer(
    models: Sequence[Model],
    schedule: StepSchedule,
    settings: TrainingSettings,
    start: Progress,
):
    interval_steps = schedule.stretch_after(start.step)
    step_offset = (start.epoch - 1) * schedule.steps
    total_steps = settings.epochs * schedule.steps

    def train_shard(rows: Iterable[Row]) -> Iterator[np.ndarray]:
        """Train one shard and yield a flat array: user count, count-weighted optimizer states and summed losses."""
        if not (batches := [pickle.loads(row.chunk) for row in rows]):
            return
        shard = pa.concat_batches(batches).sort_by("turn")
        examples = unpack_examples(shard)[0]
        shard_id = shard["shard"][0].as_py()
        states = []
        losses = []
        steps, step_starts = np.unique(shard["step"].to_numpy(), return_index=True)
        for model, state in zip(models, start.states, strict=True):
            adam = Adam(model, settings, state.astype(examples.inputs.dtype))
            rng = np.random.default_rng(
                [settings.seed, start.epoch, start.step, shard_id]
            )
            losses.append(np.zeros((len(interval_steps), len(model.network.targets))))
            for step, indices in zip(
                steps.tolist(),
                np.split(np.arange(len(shard)), step_starts[1:]),
                strict=True,
            ):
                completed_steps = step_offset + step - 1
                mean_losses = adam.step(
                    examples.take(indices),
                    completed_steps + 1,
                    completed_steps / total_steps,
                    rng,
                )
                losses[-1][interval_steps.index(step)] = len(indices) * mean_losses
            states.append(len(shard) * adam.state.ravel().astype(np.float64))
        yield np.concatenate([[len(shard)], *states, np.hstack(losses).ravel()])

    return train_shard


def _merge_shard_results(
    start: Progress, schedule: StepSchedule, totals: np.ndarray
) -> tuple[Progress, np.ndarray]:
    interval_steps = schedule.stretch_after(start.step)
    num_users, *states, losses = np.split(
        totals, np.cumsum([1, *(state.size for state in start.states)])
    )
    batch_sizes = np.diff(
        [schedule.users_after(step) for step in (start.step, *interval_steps)]
    )
    losses = losses.reshape(len(interval_steps), -1) / batch_sizes[:, None]
    states = [state.reshape(3, -1) / num_users for state in states]
    return (
        Progress(
            start.epoch,
            interval_steps[-1],
            states,
            start.loss_sums + losses.sum(axis=0),
        ),
        losses,
    )
