"""The command line: one subcommand per job, and ``query`` for any named query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from clicktraits.incremental import replays
from clicktraits.incremental.project import StoredTables
from clicktraits.jobs import (
    chain,
    embeddings,
    examples,
    experiments,
    features,
    monitoring,
    prepare,
    scoring,
    serving,
    training,
    tuning,
    user_log,
    weekly,
)
from clicktraits.jobs.layout import Layout
from clicktraits.plans import (
    audits,
    encodings,
    estimates,
    evaluation,
    folds,
    model_inputs,
    preparation,
    profiles,
    sequences,
)
from clicktraits.plans.click_data import PROFILE_COLUMNS, ClickData
from clicktraits.schema import EMBEDDING_CHANNELS
from clicktraits.session import build_session
from clicktraits.settings import EmbeddingSettings, StepSettings, TrainingSettings
from clicktraits.sources import files
from clicktraits.sources.raw_csv import RawFolder
from clicktraits.sources.tables import read_table, write_table
from clicktraits.streaming import activity, counts, histories
from clicktraits.streaming.clicks import ClickStream

Settings = TypeVar("Settings", EmbeddingSettings, TrainingSettings, StepSettings)

_QUERY_MODULES = (
    preparation,
    audits,
    profiles,
    folds,
    encodings,
    sequences,
    model_inputs,
    estimates,
    evaluation,
    features,
    embeddings,
    examples,
    experiments,
    scoring,
    monitoring,
    tuning,
    serving,
    user_log,
    weekly,
    replays,
    activity,
    counts,
    histories,
)

STREAMS = {
    "enrich_clicks": histories.start_enrichment,
    "user_profile": activity.start_user_profiles,
    "first_clicks": counts.start_first_clicks,
    "user_sequences": histories.start_user_sequences,
    "class_counts": counts.start_class_counts,
    "daily_counts": counts.start_daily_counts,
    "score_users": histories.start_scoring,
}

# Prefix the embedding options so they don't collide with the training options for epochs and seed.
_PREFIXES = {EmbeddingSettings: "embedding_", TrainingSettings: "", StepSettings: ""}


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _build_settings(
    settings_cls: type[Settings], options: argparse.Namespace
) -> Settings:
    return settings_cls(
        **{
            field.name: getattr(options, _PREFIXES[settings_cls] + field.name)
            for field in fields(settings_cls)
        }
    )


def _build_raw_folder(options: argparse.Namespace) -> RawFolder:
    return RawFolder(
        options.raw,
        options.train_folder,
        options.test_folder,
        options.strict,
        options.quoted_newlines,
    )


def _parse_channel(text: str) -> tuple[str, int | None]:
    feature, _, width = text.partition("=")
    return feature, int(width) if width else None


def _build_layout(options: argparse.Namespace) -> Layout:
    widths = {
        name: options.embedding_dimensions if width is None else width
        for name, width in options.channels
    }
    return Layout(widths, tuple(options.dense))


def _build_model_inputs(
    spark: SparkSession, options: argparse.Namespace
) -> chain.ModelInputs:
    return chain.ModelInputs(
        spark,
        options.folder,
        _build_settings(EmbeddingSettings, options),
        _build_layout(options),
    )


def _load_examples(spark: SparkSession, options: argparse.Namespace):
    return _build_model_inputs(spark, options).examples(
        _build_settings(TrainingSettings, options), options.classifier
    )


def _run_chain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run every stage from the raw CSV files to the exported predictions, skipping finished ones."""
    settings = _build_settings(EmbeddingSettings, options), _build_settings(
        TrainingSettings, options
    )
    config = chain.ChainConfig(
        _build_raw_folder(options),
        options.folder,
        *settings,
        options.classifier,
        _build_layout(options),
    )
    chain.run_chain(spark, config, options.from_scratch)


def _run_prepare(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn the six raw CSV files into the labelled log and the user tables."""
    prepare.prepare(spark, _build_raw_folder(options), options.folder)


def _run_features(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn the prepared tables into the user feature table."""
    features.extract(spark, options.folder)


def _run_store_by_user(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the prepared log by user, and write the users' profiles and sequence segments from it."""
    data = prepare.PreparedData.load(spark, options.folder)
    bucketed_log = user_log.UserLog.store(data, options.folder, options.buckets)
    user_log.write_user_tables(bucketed_log, data.users, options.folder)


def _run_histories(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the clicks of some users from the log that is stored by user into the table chosen_histories."""
    clicks_df = user_log.UserLog.load(spark, options.folder).histories(options.users)
    write_table(clicks_df, options.folder, "chosen_histories", measures=())


def _run_add_weeks(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add a delivered click_log table to the stored weekly summaries, unless its number has been added before."""
    dimension_tables = {
        name: read_table(spark, options.data, name) for name in ("ads", "users")
    }
    delivery = ClickData.of(
        click_log=read_table(spark, options.delivery, "click_log"), **dimension_tables
    )
    weekly.append_delivery(delivery, options.folder, options.number)


def _run_week_profiles(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the profiles of a span of weeks, from the summaries of weekly_profile_snapshots and add-weeks."""
    summaries_df = weekly.read_summaries(spark, options.folder)
    profiles_df = weekly.build_profiles_for_weeks(
        summaries_df, options.first, options.last
    )
    write_table(
        profiles_df,
        options.folder,
        f"profiles_of_weeks_{options.first}_to_{options.last}",
        measures=(),
    )


def _run_embed(spark: SparkSession, options: argparse.Namespace) -> None:
    """Learn token vectors from the stored sequences."""
    _build_model_inputs(spark, options).embed()


def _run_examples(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write padded examples for an outside network from the stored features and vectors."""
    _build_model_inputs(spark, options).assemble(options.max_len)


def _run_train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train one fold on the stored features and vectors, and save the best model per target."""
    training.train_best(
        *_load_examples(spark, options),
        options.folder,
        _build_settings(TrainingSettings, options),
    )


def _run_train_steps(spark: SparkSession, options: argparse.Namespace) -> None:
    """Like train, with running losses and validation inside each epoch. The validations are stored as a table."""
    settings = _build_settings(TrainingSettings, options), _build_settings(
        StepSettings, options
    )
    history_df = monitoring.train_with_monitoring(
        *_load_examples(spark, options), options.folder, *settings
    )
    write_table(history_df, options.folder, f"step_validations_{options.fold_index}")


def _run_tune(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train one fold under a grid of rates and decays. The results and each target's winner go below ``tuning``."""
    settings = _build_settings(TrainingSettings, options)
    output_dir = files.join(options.folder, "tuning")
    results_df = tuning.tune(
        *_load_examples(spark, options),
        output_dir,
        settings,
        options.rates,
        options.decays,
    )
    write_table(results_df, output_dir, "candidates")


def _run_fit_model(spark: SparkSession, options: argparse.Namespace) -> None:
    """Learn vectors, scaling and classifiers from the input tables, and save them as one model."""
    settings = (
        _build_settings(EmbeddingSettings, options),
        _build_settings(TrainingSettings, options),
        _build_layout(options),
    )
    serving.TraitModel.fit(
        ClickData.load(spark, options.data), options.folder, *settings
    ).save(spark, options.model)


def _run_score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score the users of the input tables with a saved model, into a table and one CSV file per target."""
    serving.score_users(
        ClickData.load(spark, options.data), options.model, options.folder
    )


def _run_export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score all users with one fold's saved models, and export the test users' predictions."""
    training.export(
        _load_examples(spark, options)[0],
        options.folder,
        _build_settings(TrainingSettings, options),
    )


def _run_fit_final(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train on every labelled user, without a dev set, and export the test users' predictions below ``final``."""
    settings = _build_settings(TrainingSettings, options)
    output_dir = files.join(options.folder, "final")
    example_table, networks = _load_examples(spark, options)
    training.train_final(example_table, networks, output_dir, settings)
    training.export(example_table, output_dir, settings, final=True)


def _run_cross_validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train every unfinished fold, and store each user's predictions by the models that were not fitted on them."""
    settings = _build_settings(TrainingSettings, options)
    example_table, networks = _load_examples(spark, options)
    output_dir = files.join(options.folder, "cross_validation")
    predictions_df = training.cross_validate(
        example_table, networks, output_dir, settings, options.folds_at_once
    )
    write_table(predictions_df, output_dir, "predictions")


def _run_ensemble(spark: SparkSession, options: argparse.Namespace) -> None:
    """Average the exports of all folds into one submission."""
    evaluation.ensemble_exports(spark, files.join(options.folder, training.EXPORTS))


def _run_merge_ads(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a delivered ads table into the stored dimension, and repair the log, histories and profiles with it."""
    StoredTables(spark, options.folder).add_ads(
        read_table(spark, options.delivery, "ads"), options.number
    )


def _run_load_clicks(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append a delivered click_log table to the stored log, and update the profiles and histories of its users."""
    clicks_df = read_table(spark, options.delivery, "click_log")
    users_df = read_table(spark, options.data, "users")
    StoredTables(spark, options.folder).add_clicks(clicks_df, users_df, options.number)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a table current from arriving click files."""
    STREAMS[options.name](
        ClickStream(spark, options.data, options.inbox),
        options.folder,
        options.interval,
    ).wait()


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query over the input tables, and store its result as a Parquet table of that name."""
    query = get_named_queries()[options.name]
    query_kwargs = (
        {"output_dir": options.folder}
        if "output_dir" in inspect.signature(query).parameters
        else {}
    )
    write_table(
        query(spark, options.data, **query_kwargs), options.folder, options.name
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clicktraits", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *settings_classes: type
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        command_parser.add_argument(
            "--folder", required=True, help="the project folder, where all output goes"
        )
        for settings_cls in settings_classes:
            for field in fields(settings_cls):
                flag = f"--{_PREFIXES[settings_cls]}{field.name}".replace("_", "-")
                arg_type = float if field.default is None else type(field.default)
                command_parser.add_argument(
                    flag,
                    type=arg_type,
                    default=field.default,
                    help="default: %(default)s",
                )
        if settings_classes:
            default_channels = [(name, None) for name in EMBEDDING_CHANNELS]
            command_parser.add_argument(
                "--channels",
                nargs="*",
                type=_parse_channel,
                default=default_channels,
                metavar="FEATURE[=WIDTH]",
            )
            command_parser.add_argument(
                "--dense",
                nargs="*",
                default=PROFILE_COLUMNS,
                metavar="COLUMN",
                help="default: all",
            )
        return command_parser

    model_settings = EmbeddingSettings, TrainingSettings
    chain_parser = add_command("chain", _run_chain, *model_settings)
    chain_parser.add_argument(
        "--from-scratch", action="store_true", help="run finished stages again"
    )
    for raw_parser in (chain_parser, add_command("prepare", _run_prepare)):
        raw_parser.add_argument(
            "--raw",
            required=True,
            help="the folder that holds the train and test folders",
        )
        raw_parser.add_argument("--train-folder", default=RawFolder.train_folder)
        raw_parser.add_argument("--test-folder", default=RawFolder.test_folder)
        raw_parser.add_argument(
            "--strict", action="store_true", help="stop on text that is not a number"
        )
        raw_parser.add_argument(
            "--quoted-newlines",
            action="store_true",
            help="allow line breaks in quoted fields",
        )
    add_command("features", _run_features)
    add_command("store-by-user", _run_store_by_user).add_argument(
        "--buckets", type=int, help="default: shuffle partitions"
    )
    add_command("histories", _run_histories).add_argument("users", nargs="+", type=int)
    weeks_parser = add_command("week-profiles", _run_week_profiles)
    for week_flag in ("--first", "--last"):
        weeks_parser.add_argument(
            week_flag,
            type=int,
            required=True,
            help="a week, from 1; clicks without a day are in week -1",
        )
    add_command("embed", _run_embed, EmbeddingSettings)
    add_command("examples", _run_examples, *model_settings)
    cv_parser = add_command("cross-validate", _run_cross_validate, *model_settings)
    cv_parser.add_argument("--folds-at-once", type=int, help="default: all")
    single_run_handlers = {
        "train": _run_train,
        "export": _run_export,
        "fit-final": _run_fit_final,
    }
    steps_parser = add_command(
        "train-steps", _run_train_steps, *model_settings, StepSettings
    )
    tune_parser = add_command("tune", _run_tune, *model_settings)
    tune_parser.add_argument(
        "--rates",
        nargs="+",
        type=float,
        default=tuning.LEARNING_RATES,
        help="default: %(default)s",
    )
    tune_parser.add_argument(
        "--decays",
        nargs="+",
        type=float,
        default=tuning.DECAYS,
        help="default: %(default)s",
    )
    for training_parser in (
        chain_parser,
        cv_parser,
        steps_parser,
        tune_parser,
        *(
            add_command(name, handler, *model_settings)
            for name, handler in single_run_handlers.items()
        ),
    ):
        training_parser.add_argument(
            "--classifier", choices=chain.CLASSIFIERS, default=chain.CLASSIFIERS[0]
        )
    add_command("ensemble", _run_ensemble)
    model_parsers = add_command(
        "fit-model", _run_fit_model, *model_settings
    ), add_command("score", _run_score)
    for model_parser in model_parsers:
        model_parser.add_argument(
            "--model", required=True, help="the folder of the self-contained model"
        )

    click_load_parsers = add_command("load-clicks", _run_load_clicks), add_command(
        "add-weeks", _run_add_weeks
    )
    for load_parser in (add_command("merge-ads", _run_merge_ads), *click_load_parsers):
        load_parser.add_argument(
            "--delivery",
            required=True,
            help="the folder that holds the delivered table",
        )
        load_parser.add_argument(
            "--number",
            type=int,
            required=True,
            help="recorded with what this delivery writes",
        )
    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox", help="where click files arrive; default: the click_log table"
    )
    stream_parser.add_argument(
        "--interval", help="such as '1 minute'; default: stop when all files are read"
    )
    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name",
        choices=sorted(get_named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    for data_parser in (
        *model_parsers,
        *click_load_parsers,
        stream_parser,
        query_parser,
    ):
        data_parser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.run(build_session(), options)
