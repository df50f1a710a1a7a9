"""Monitored training of one fold: log running losses, validate within each epoch, and save each new best model."""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import asdict, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from clicktraits.jobs import training
from clicktraits.jobs.examples import ExampleTable, supplied_examples
from clicktraits.learning.network import Model, Network
from clicktraits.learning.stepwise import Progress, StepSchedule, train_in_steps
from clicktraits.learning.trainer import score
from clicktraits.operators import metrics
from clicktraits.operators.folds import train_dev_split
from clicktraits.session import cached
from clicktraits.settings import StepSettings, TrainingSettings
from clicktraits.sources.model_store import ModelStore
from clicktraits.sources.scratch import create_local_table, create_scratch_folder

logger = logging.getLogger(__name__)

_REPORT_SCHEMA = """target STRING, epoch INT, step INT, labelled_users BIGINT, dev_users BIGINT, users_seen BIGINT,
    train_loss DOUBLE, accuracy DOUBLE, log_loss DOUBLE, saved BOOLEAN"""


class _Checkpoint(NamedTuple):
    """The training ``progress`` at a validation step, and each target's dev accuracy and log loss."""

    progress: Progress
    results: dict[str, Sequence[float]]

    def as_record(self) -> dict:
        epoch, step, states, loss_sums = self.progress
        arrays = {
            "states": [state.tolist() for state in states],
            "loss_sums": loss_sums.tolist(),
        }
        return {"epoch": epoch, "step": step, "results": self.results} | arrays

    @classmethod
    def from_record(cls, record: dict) -> "_Checkpoint":
        arrays = [np.array(state) for state in record["states"]], np.array(
            record["loss_sums"]
        )
        return cls(
            Progress(record["epoch"], record["step"], *arrays), record["results"]
        )


def _models_from_progress(progress: Progress, runs: Sequence[Model]) -> list[Model]:
    position = {"epoch": progress.epoch, "step": progress.step}
    return [
        replace(run, parameters=state[0], **position)
        for run, state in zip(runs, progress.states, strict=True)
    ]


def _log_losses(progress: Progress, losses: np.ndarray, log_interval: int) -> None:
    total = progress.loss_sums.sum() - losses.sum()
    for step, loss in enumerate(losses.sum(axis=1), progress.step - len(losses) + 1):
        total += loss
        if step % log_interval == 0:
            logger.info(
                "epoch %d, step %d: loss %.4f, mean so far %.4f",
                progress.epoch,
                step,
                loss,
                total / step,
            )


def _iter_checkpoints(
    examples: DataFrame,
    runs: Sequence[Model],
    schedule: StepSchedule,
    settings: TrainingSettings,
    store: ModelStore,
) -> Iterator[_Checkpoint]:
    """Yield a checkpoint per validation: first those saved by an earlier attempt, then new ones as training resumes."""
    run_name = training.run_name(examples, runs, (settings, schedule))
    progress = Progress.at_start(runs)
    count = 0
    for record in store.load_checkpoints(run_name):
        checkpoint = _Checkpoint.from_record(record)
        progress, count = checkpoint.progress, count + 1
        yield checkpoint
    train_df, dev_df = train_dev_split(examples, settings.fold_index)
    with cached(dev_df):
        for current, losses in train_in_steps(
            train_df, runs, schedule, settings, progress
        ):
            _log_losses(current, losses, schedule.settings.report_steps)
            if schedule.validates(current.step):
                scores = score(dev_df, _models_from_progress(current, runs)).selectExpr(
                    "*", f"{metrics.LABEL_EXPR} AS label"
                )
                metric_rows = metrics.evaluate(scores, ["target"]).collect()
                checkpoint = _Checkpoint(
                    current,
                    {row.target: (row.accuracy, row.log_loss) for row in metric_rows},
                )
                store.save_checkpoint(
                    run_name, count := count + 1, checkpoint.as_record()
                )
                yield checkpoint


def train_with_monitoring(
    examples: ExampleTable,
    networks: Sequence[Network],
    folder: str,
    settings: TrainingSettings,
    steps: StepSettings,
) -> DataFrame:
    """Train ``networks``, which together cover each target once, and return a row per target and validation.

    A target's model is ``saved`` under the fold index as soon as its dev accuracy exceeds both 0 and its previous
    best, and the last such row is flagged ``is_best``. ``train_loss`` is the running mean of the epoch's step losses.
    Every validation is checkpointed, so a restarted run resumes after the latest one without repeating any.
    """
    spark = examples.rows.sparkSession
    fold = settings.fold_index
    store = ModelStore(spark, folder)
    runs = [Model.untrained(network, fold, settings.seed) for network in networks]
    labelled_count, dev_count = examples.rows.selectExpr(
        "count(cv_fold)", f"count_if(cv_fold = {fold})"
    ).first()
    schedule = StepSchedule(labelled_count - dev_count, steps)
    rows = []
    best_accuracy = {}
    for progress, results in _iter_checkpoints(
        examples.rows, runs, schedule, settings, store
    ):
        epoch, step, _, loss_sums = progress
        outputs = [
            (model, target)
            for model in _models_from_progress(progress, runs)
            for target in model.network.targets
        ]
        for (model, target), train_loss in zip(outputs, loss_sums / step, strict=True):
            validation = training.Validation(
                model, target, dev_count, *results.get(target, ())
            )
            logger.info(
                "epoch %d, step %d, %s: accuracy %s, log loss %s",
                epoch,
                step,
                target,
                *validation[3:5],
            )
            if improved := (validation.accuracy or 0) > best_accuracy.get(target, 0):
                best_accuracy[target] = validation.accuracy
                store.save(
                    fold,
                    target,
                    model,
                    training.notes_on(validation, examples, settings)
                    | {"steps": asdict(steps)},
                )
            counts = labelled_count, dev_count, schedule.users_after(step)
            rows.append(
                (
                    target,
                    epoch,
                    step,
                    *counts,
                    train_loss,
                    validation.accuracy,
                    validation.log_loss,
                    improved,
                )
            )
        logger.info(
            "epoch %d, step %d: the best accuracies sum to %.4f",
            epoch,
            step,
            sum(best_accuracy.values()),
        )
    return metrics.mark_best_checkpoints(
        create_local_table(spark, rows, _REPORT_SCHEMA), ["target"], "(epoch, step)"
    ).drop("times_saved")


def train_with_step_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
    steps: StepSettings = StepSettings(),
) -> DataFrame:
    """Train a softmax classifier per target, validating several times an epoch so mid-epoch models can be selected."""
    examples = supplied_examples(spark, data_dir, settings)
    folder = output_dir or create_scratch_folder(spark)
    return train_with_monitoring(
        examples, training.per_target(examples.span()), folder, settings, steps
    )
