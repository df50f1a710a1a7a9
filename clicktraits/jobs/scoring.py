"""Linear heads over mean-pooled embeddings: score with saved heads, fit new ones, or continue training saved ones."""

import hashlib
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import asdict
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from clicktraits.functions.labels import IS_LABELLED
from clicktraits.functions.probabilities import cross_entropy
from clicktraits.functions.sql import to_columns
from clicktraits.jobs.features import Histories
from clicktraits.learning.heads import (
    Heads,
    apply_heads,
    fit_head,
    iter_class_parameters,
    load_heads,
)
from clicktraits.learning.network import Model
from clicktraits.learning.trainer import score, train
from clicktraits.operators import metrics
from clicktraits.operators.embedding import Channels, with_pooled_embeddings
from clicktraits.plans.click_data import ClickData
from clicktraits.plans.model_inputs import load_pretrained_channels
from clicktraits.schema import TABLE_SCHEMAS, TARGETS
from clicktraits.session import run_concurrently
from clicktraits.settings import TrainingSettings
from clicktraits.sources import files
from clicktraits.sources.model_store import ModelStore
from clicktraits.sources.scratch import (
    create_local_table,
    materialize,
    create_scratch_folder,
)
from clicktraits.sources.tables import table_path, write_table


def _with_mean_vectors(
    users: DataFrame, histories: Histories, channels: Channels, max_len: int
) -> DataFrame:
    pooled = with_pooled_embeddings(
        users,
        histories.positions(channels.features, max_len),
        "user_id",
        channels,
        ["mean"],
    )
    return pooled.withColumnRenamed("pooled_mean", "inputs")


def build_head_examples(
    histories: Histories, channels: Channels, settings: TrainingSettings
) -> DataFrame:
    """Build a training example per labelled user, all in one fold, with mean-pooled embeddings as ``inputs``."""
    features = channels.features
    max_len = settings.max_len
    labelled = histories.beginnings(features, max_len).where(IS_LABELLED)
    sequences = labelled.selectExpr(
        "user_id", "split", *TARGETS, "0 AS cv_fold", *features
    )
    materialized = materialize(sequences, values_per_row=max_len * len(features))
    pooled = with_pooled_embeddings(materialized, None, "user_id", channels, ["mean"])
    return materialize(pooled.withColumnRenamed("pooled_mean", "inputs"))


def score_users(
    histories: Histories,
    channels: Channels,
    heads: DataFrame,
    folder: str,
    settings: TrainingSettings,
) -> DataFrame:
    """Score every user with the heads of ``settings.fold_index``, and write ``scores`` partitioned by split."""
    loaded_heads = load_heads(heads, settings.fold_index, channels.total_width)
    users = _with_mean_vectors(
        histories.users.select("user_id", "split"),
        histories,
        channels,
        settings.max_len,
    )
    return write_table(
        apply_heads(users, "inputs", loaded_heads, ["user_id", "split"]),
        folder,
        "scores",
        ["split"],
    )


def save_heads(
    spark: SparkSession, heads: Sequence[Model], folder: str, fold_index: int
) -> None:
    """Write ``heads`` to the ``head_weights`` table in ``folder``, overwriting only the ``fold_index`` partition."""
    rows = [
        (fold_index, *head.network.targets, *row)
        for head in heads
        for row in iter_class_parameters(head)
    ]
    path = files.join(table_path(folder, "head_weights"), f"fold_index={fold_index}")
    create_local_table(spark, rows, TABLE_SCHEMAS["head_weights"]).drop(
        "fold_index"
    ).write.parquet(path, mode="overwrite")


def describe_heads(examples: DataFrame, heads: Sequence[Model]) -> DataFrame:
    """Return a row per head and class: its parameters and the head's mean cross-entropy ``loss`` on ``examples``."""
    loss_expr = f"avg({cross_entropy('logits', metrics.LABEL_EXPR)})"
    losses = (
        score(examples, heads).groupBy("model").agg(*to_columns("count(1)", loss_expr))
    )
    metrics_by_head = {head_index: results for head_index, *results in losses.collect()}
    return create_local_table(
        examples.sparkSession,
        [
            (
                *head.network.targets,
                head.epoch,
                *parameters,
                *metrics_by_head.get(head_index, (0, None)),
            )
            for head_index, head in enumerate(heads)
            for parameters in iter_class_parameters(head)
        ],
        "target STRING, epoch INT, class_index INT, bias DOUBLE, weights ARRAY<DOUBLE>, labelled_users BIGINT, "
        "loss DOUBLE",
    )


def continue_training(
    examples: DataFrame, heads: Heads, folder: str, settings: TrainingSettings
) -> Iterator[list[Model]]:
    """Yield ``heads``, then the models after each further epoch, checkpointing them in ``folder`` before yielding.

    Epochs that an earlier run completed from the same heads and settings are loaded instead of retrained.
    """
    store, models = ModelStore(examples.sparkSession, folder), list(heads.values())
    initial_params_hash = hashlib.sha256(
        b"".join(model.parameters.tobytes() for model in models)
    ).hexdigest()
    metadata = {"origin": initial_params_hash, "settings": asdict(settings)}
    yield models

    for epoch in range(1, settings.epochs + 1):
        checkpoints = [
            store.load(settings.fold_index, f"{target}_epoch_{epoch}")
            for target in heads
        ]
        if not all(
            checkpoint and checkpoint[1] == metadata for checkpoint in checkpoints
        ):
            break
        models = [model for model, _ in checkpoints]
        yield models

    for trained in train(examples, models, settings):
        for target, model in zip(heads, trained, strict=True):
            store.save(
                settings.fold_index, f"{target}_epoch_{model.epoch}", model, metadata
            )
        yield trained


def score_with_saved_heads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Score every user for age and gender with the pretrained heads and embeddings, without any training."""
    data = ClickData.load(spark, data_dir)
    folder = output_dir or create_scratch_folder(spark)
    return score_users(
        data, load_pretrained_channels(data), data.raw("head_weights"), folder, settings
    ).drop("split")


def fit_softmax_heads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Fit both heads to convergence on all labelled users, and save them as a ``head_weights`` table.

    Returns each class's parameters and the final ``objective``: mean cross-entropy plus the L2 penalty.
    """
    data = ClickData.load(spark, data_dir)
    channels = load_pretrained_channels(data)
    examples = build_head_examples(data, channels, settings)
    heads = run_concurrently(
        spark,
        [
            partial(
                fit_head, examples, target, channels.total_width, settings.weight_decay
            )
            for target in TARGETS
        ],
    )
    save_heads(
        spark, heads, output_dir or create_scratch_folder(spark), settings.fold_index
    )

    squared_norm = "sum(aggregate(weights, 0D, (total, w) -> total + w * w)) OVER (PARTITION BY target)"
    objective = f"loss + {settings.weight_decay / 2}D * {squared_norm} AS objective"
    return describe_heads(examples, heads).selectExpr(
        "* EXCEPT (epoch, loss)", objective
    )


def continue_head_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
    epochs_per_run: int = 5,
) -> DataFrame:
    """Fine-tune the pretrained heads on all labelled users. Returns every epoch's parameters and loss.

    Training stops after every ``epochs_per_run`` epochs and resumes using only the saved checkpoints.
    """
    data = ClickData.load(spark, data_dir)
    folder = output_dir or create_scratch_folder(spark)
    channels = load_pretrained_channels(data)
    heads = load_heads(
        data.raw("head_weights"), settings.fold_index, channels.total_width
    )
    examples = build_head_examples(data, channels, settings)
    for completed_epochs in range(0, settings.epochs, epochs_per_run):
        with closing(continue_training(examples, heads, folder, settings)) as run:
            heads_by_epoch = list(islice(run, 1 + completed_epochs + epochs_per_run))
    return describe_heads(
        examples, [head for epoch_heads in heads_by_epoch for head in epoch_heads]
    )
