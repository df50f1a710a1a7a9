"""Grid search over learning rate and weight decay, selecting the best pair per target by dev accuracy."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from clicktraits.jobs import training
from clicktraits.jobs.examples import ExampleTable, supplied_examples
from clicktraits.learning.network import Model, Network
from clicktraits.schema import TARGETS
from clicktraits.settings import TrainingSettings
from clicktraits.sources.model_store import ModelStore
from clicktraits.sources.scratch import create_local_table, create_scratch_folder

LEARNING_RATES = (0.0001, 0.001, 0.01)
DECAYS = (0.0001, 0.01, 1.0)

_REPORT_SCHEMA = """target STRING, candidate INT, learning_rate DOUBLE, l2_decay DOUBLE, labelled_users BIGINT,
    dev_users BIGINT, best_epoch INT, accuracy DOUBLE, log_loss DOUBLE, weight_norm DOUBLE, is_best BOOLEAN"""


def tune(
    examples: ExampleTable,
    networks: Sequence[Network],
    folder: str,
    settings: TrainingSettings,
    learning_rates: Sequence[float],
    decays: Sequence[float],
) -> DataFrame:
    """Train ``networks`` with every learning rate and decay pair, and save each target's best model and its settings.

    Candidates are numbered by rate, then decay. They share their initialization and every pass over the examples, and
    each gives the same result as if trained alone. Returns a row per target and candidate, at its earliest epoch of
    highest dev accuracy. Ties go to the lowest candidate number, and ``is_best`` requires an accuracy above 0.
    """
    grid = list(product(map(float, learning_rates), map(float, decays)))
    if (
        not grid
        or len(set(grid)) < len(grid)
        or min(learning_rates) <= 0
        or min(decays) < 0
    ):
        raise ValueError(
            f"need distinct positive rates and decays of 0 or more, got {learning_rates} and {decays}"
        )
    spark = examples.rows.sparkSession
    initial_models = [
        Model.untrained(network, settings.fold_index, settings.seed)
        for network in networks
    ]
    runs = [
        replace(model, learning_rate=rate, weight_decay=decay)
        for rate, decay in grid
        for model in initial_models
    ]
    store = ModelStore(spark, folder)
    history = training.fit_runs(examples.rows, runs, settings, store)

    def select_best(validations: Sequence[training.Validation]) -> training.Validation:
        return max(validations, key=lambda validation: validation.accuracy or 0)

    def get_hyperparams(model: Model) -> tuple[float, float]:
        return model.learning_rate, model.weight_decay

    labelled_count = examples.rows.where("cv_fold IS NOT NULL").count()
    rows = []
    for target in TARGETS:
        best_per_candidate = [
            select_best(
                [
                    v
                    for v in history
                    if (v.target, get_hyperparams(v.model)) == (target, pair)
                ]
            )
            for pair in grid
        ]
        best = select_best(best_per_candidate)
        best_settings = replace(
            settings,
            learning_rate=best.model.learning_rate,
            weight_decay=best.model.weight_decay,
        )
        store.save(
            settings.fold_index,
            target,
            best.model,
            training.notes_on(best, examples, best_settings),
        )
        for candidate, (model, _, dev_count, accuracy, log_loss, _) in enumerate(
            best_per_candidate
        ):
            weight_norm = np.linalg.norm(model.parameters[model.network.weight_mask()])
            results = (
                model.epoch,
                accuracy,
                log_loss,
                weight_norm,
                model is best.model and bool(accuracy),
            )
            rows.append(
                (
                    target,
                    candidate,
                    *get_hyperparams(model),
                    labelled_count,
                    dev_count,
                    *results,
                )
            )
    return create_local_table(spark, rows, _REPORT_SCHEMA)


def tune_training_settings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learning_rates: Sequence[float] = LEARNING_RATES,
    decays: Sequence[float] = DECAYS,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Grid-search learning rate and decay for a softmax classifier per target, save the best and return dev metrics."""
    examples = supplied_examples(spark, data_dir, settings)
    folder = output_dir or create_scratch_folder(spark)
    return tune(
        examples,
        training.per_target(examples.span()),
        folder,
        settings,
        learning_rates,
        decays,
    )
