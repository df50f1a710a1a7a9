"""Tests for mid-epoch validation and hyperparameter grid search."""

import logging
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from clicktraits.jobs import monitoring, tuning
from clicktraits.jobs.examples import ExampleTable
from clicktraits.jobs.layout import Layout
from clicktraits.learning import trainer
from clicktraits.learning.adam import Adam, init_optimizer_state
from clicktraits.learning.network import Model, Network
from clicktraits.learning.stepwise import Progress, StepSchedule, train_in_steps
from clicktraits.operators import metrics
from clicktraits.plans.click_data import PROFILE_COLUMNS
from clicktraits.settings import StepSettings, TrainingSettings
from clicktraits.sources.model_store import ModelStore
from clicktraits.sources.scratch import create_local_table, materialize
from tests.comparing import rows_of
from tests.event_log import capture_event_log

FAST_TRAINING_SETTINGS = TrainingSettings(folds=4, epochs=2)
STEP_SETTINGS = StepSettings(users_per_step=70, fewest_validations=2, report_steps=2)


@pytest.fixture(scope="module")
def examples(spark) -> ExampleTable:
    """Build 600 labelled users and 20 with no fold. The first feature predicts age and the second predicts gender."""
    rng = np.random.default_rng(0)
    dense_columns = PROFILE_COLUMNS[:2]
    labels = np.column_stack([rng.choice([0, 4, 9], 620), rng.integers(2, size=620)])
    inputs = (labels - [4, 0.5]) / [3, 0.5] + rng.normal(0, 0.7, labels.shape)
    rows = [
        (
            n,
            "train",
            *labels[n].tolist(),
            n % 4 if n < 600 else None,
            *inputs[n].tolist(),
        )
        for n in range(620)
    ]
    schema = "user_id BIGINT, split STRING, age SMALLINT, gender SMALLINT, cv_fold INT, {} DOUBLE, {} DOUBLE"
    examples_df = materialize(
        create_local_table(spark, rows, schema.format(*dense_columns)).coalesce(2)
    )
    return ExampleTable(
        examples_df, Layout({}, dense_columns), dict.fromkeys(dense_columns, [0.0, 1.0])
    )


def evaluate_saved_model(spark, examples, folder, target):
    model, metadata = ModelStore(spark, str(folder)).require(0, target)
    scores_df = trainer.score(examples.rows.where("cv_fold = 0"), [model]).selectExpr(
        "*", f"{target} AS label"
    )
    return metrics.evaluate(scores_df, []).first().accuracy, model, metadata


@pytest.mark.parametrize(
    ("users", "validated"), [(1, [1]), (1025, [1, 2, 3]), (12_700, [7, 14, 21, 25])]
)
def test_short_epoch_is_validated_up_to_four_times(users, validated):
    schedule = StepSchedule(users, StepSettings())
    assert [
        step for step in range(1, schedule.steps + 1) if schedule.validates(step)
    ] == validated
    assert StepSchedule(10**7, StepSettings()).interval == 1000


def test_stepwise_training_matches_single_pass_reference_loop(examples):
    train_df = examples.rows.where("cv_fold > 0")
    settings = replace(FAST_TRAINING_SETTINGS, epochs=1)
    model = Model.untrained(Network(("age", "gender"), (0, 2)), 0, settings.seed)
    schedule = StepSchedule(
        450,
        StepSettings(
            users_per_step=89, validation_steps=3, fewest_validations=1, merge_steps=4
        ),
    )
    sync_rounds = list(
        train_in_steps(
            train_df, [model], schedule, settings, Progress.at_start([model])
        )
    )

    shuffled = (
        train_df.selectExpr("*", f"xxhash64({settings.seed}L, 1, user_id) AS draw")
        .toArrow()
        .sort_by("draw")
    )
    data, indices, state = (
        trainer.unpack_examples(shuffled.combine_chunks().to_batches()[0])[0],
        np.arange(450),
        init_optimizer_state(model),
    )
    for (progress, losses), steps in zip(
        sync_rounds, [[1, 2, 3], [4], [5, 6]], strict=True
    ):
        optimizers, expected_losses = [
            Adam(model, settings, state.astype(np.float32)) for _ in range(8)
        ], np.zeros_like(losses)
        for (shard, optimizer), step in product(enumerate(optimizers), steps):
            batch = indices[(step - 1) * 89 : step * 89]
            if len(shard_batch := batch[batch % 8 == shard]):
                mean_losses = optimizer.step(
                    data.take(shard_batch), step, (step - 1) / 6, None
                )
                expected_losses[step - steps[0]] += (
                    mean_losses * len(shard_batch) / len(batch)
                )
        shard_sizes = np.bincount(indices[(steps[0] - 1) * 89 : steps[-1] * 89] % 8)
        state = np.average(
            [optimizer.state for optimizer in optimizers], axis=0, weights=shard_sizes
        )
        np.testing.assert_allclose(progress.states[0], state, atol=1e-5)
        np.testing.assert_allclose(losses, expected_losses, atol=1e-5)
    np.testing.assert_allclose(sync_rounds[0][1][0], np.log([10, 2]), atol=1e-6)


def test_examples_are_shuffled_once_per_epoch_with_duplicate_or_null_ids(
    spark, tmp_path
):
    n_users = 2000
    n_features = 200
    settings = replace(FAST_TRAINING_SETTINGS, epochs=3)
    inputs_expr = f"transform(sequence(1, {n_features}), dim -> float(sin(id * {n_features} + dim))) AS inputs"
    train_df = spark.range(n_users).selectExpr(
        "nullif(id DIV 2, 0) user_id", "0 age", "1 gender", "1 cv_fold", inputs_expr
    )
    models = [Model.untrained(Network(("gender",), (0, n_features)), 0, settings.seed)]
    schedule = StepSchedule(n_users, StepSettings(users_per_step=n_users))
    with capture_event_log(spark, tmp_path / "log") as event_log:
        sync_rounds = list(
            train_in_steps(
                train_df, models, schedule, settings, Progress.at_start(models)
            )
        )
    assert sync_rounds[0][1].item() == pytest.approx(np.log(2))
    assert (
        sum(event_log.shuffled_bytes())
        < (settings.epochs + 2) * n_users * n_features * 4
    )


def test_step_validation_and_tuning_queries_train_on_input_tables(spark, small_dir):
    steps_pdf = monitoring.train_with_step_validation(
        spark, small_dir, settings=TrainingSettings(epochs=1)
    ).toPandas()
    assert steps_pdf.groupby("target")["step"].agg(sorted).tolist() == [[1, 2, 3]] * 2
    assert steps_pdf.query("target == 'age' and step == 3")["log_loss"].item() < np.log(
        10
    )
    grid_pdf = tuning.tune_training_settings(
        spark, small_dir, settings=TrainingSettings(epochs=2)
    ).toPandas()
    assert len(grid_pdf) == 18 and grid_pdf["is_best"].sum() == 2
