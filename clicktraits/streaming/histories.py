"""Streaming jobs that apply batch operators to each micro-batch to enrich clicks and maintain user histories.

A user's state is their earliest clicks, stored in the output table itself. Each micro-batch is truncated to the same
per-user length before merging, so neither a bot's clicks nor its state can grow too large for one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clicktraits.functions.sql import to_columns, listed
from clicktraits.functions.tokens import to_string_tokens
from clicktraits.incremental.log import log_table
from clicktraits.incremental.users import user_table
from clicktraits.learning.heads import apply_heads, load_heads
from clicktraits.operators.embedding import Channels, pool
from clicktraits.operators.joins import join_grouped_features
from clicktraits.operators.ordering import first_n_per_key
from clicktraits.operators.sequences import unnest
from clicktraits.operators.sizing import repartition_by_key
from clicktraits.plans.click_data import USER_KEY, with_labels
from clicktraits.schema import EMBEDDING_CHANNELS, CLICK_ORDER
from clicktraits.settings import MAX_LEN, PRETRAINED_EMBEDDING_DIM, TrainingSettings
from clicktraits.sources.keyed_table import BatchId, KeyedTable
from clicktraits.sources.scratch import materialize, create_scratch_folder
from clicktraits.streaming.clicks import ClickStream, MicroBatch, RunningJob, start


def _merge_histories(
    table: KeyedTable, batch: MicroBatch, features: Sequence[str], max_len: int
) -> DataFrame:
    """Merge the clicks of each listed user in ``batch`` with their stored history.

    Return the running click count as ``_clicks`` and the first ``max_len`` clicks as ``_earliest``.
    """
    click_struct = f"struct({listed([*CLICK_ORDER, *features])})"
    earliest_df = batch.listed(
        first_n_per_key(
            batch.events(features), USER_KEY, CLICK_ORDER, max_len, batch.hot_users
        )
    )
    incoming_df = earliest_df.groupBy("user_id").agg(
        *to_columns(f"sort_array(collect_list({click_struct})) AS arrived")
    )
    incoming_df = join_grouped_features(
        incoming_df, batch.clicks.groupBy("user_id").count(), "user_id"
    )
    if not table.exists():
        return incoming_df.selectExpr(
            "user_id", "count AS _clicks", "arrived AS _earliest"
        )
    existing_df = table.rows_of(batch.active_users).select(
        "user_id", "_clicks", "_earliest"
    )
    return join_grouped_features(incoming_df, existing_df, "user_id").selectExpr(
        "user_id",
        "count + coalesce(_clicks, 0) AS _clicks",
        f"slice(sort_array(concat(coalesce(_earliest, array()), arrived)), 1, {max_len}) AS _earliest",
    )


def start_enrichment(
    stream: ClickStream, folder: str, interval: str | None = None
) -> RunningJob:
    """Start the ``stream_enrich_clicks`` job, storing its table and checkpoint in ``folder``."""
    table = log_table(stream.spark, folder)

    def write_batch(clicks: DataFrame, batch_id: BatchId) -> None:
        batch = MicroBatch(stream, clicks.drop("delivery"))
        table.append(with_labels(batch.log, batch.users, batch.hot_users), batch_id)

    return start(stream.clicks, table, write_batch, folder, interval)


def start_user_sequences(
    stream: ClickStream,
    folder: str,
    interval: str | None = None,
    max_len: int = MAX_LEN,
) -> RunningJob:
    """Start the ``stream_user_sequences`` job, storing its table and checkpoint in ``folder``."""
    table = user_table(stream.spark, folder)

    def write_batch(clicks: DataFrame, batch_id: BatchId) -> None:
        histories_df = _merge_histories(
            table, MicroBatch(stream, clicks), ["creative_id"], max_len
        )
        tokens_expr = to_string_tokens("_earliest.creative_id")
        table.upsert(
            histories_df.selectExpr(
                "*", "_clicks AS click_count", f"{tokens_expr} AS tokens"
            ),
            batch_id,
        )

    return start(stream.clicks, table, write_batch, folder, interval)


def start_scoring(
    stream: ClickStream,
    folder: str,
    interval: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> RunningJob:
    """Start the ``stream_score_users`` job, storing its table and checkpoint in ``folder``."""
    table = user_table(stream.spark, folder)
    channels = Channels.of_vectors(
        stream.raw("token_vectors"), EMBEDDING_CHANNELS, PRETRAINED_EMBEDDING_DIM
    )
    heads = load_heads(
        stream.raw("head_weights"), settings.fold_index, channels.total_width
    )

    def write_batch(clicks: DataFrame, batch_id: BatchId) -> None:
        histories_df = materialize(
            _merge_histories(
                table, MicroBatch(stream, clicks), EMBEDDING_CHANNELS, settings.max_len
            )
        )
        positions_df = unnest(
            repartition_by_key(histories_df, "user_id"),
            USER_KEY,
            {name: f"_earliest.{name}" for name in EMBEDDING_CHANNELS},
        )
        pooled_df = join_grouped_features(
            histories_df,
            pool(positions_df, "user_id", channels.used_by(positions_df), ["mean"]),
            "user_id",
        )
        table.upsert(
            apply_heads(pooled_df, "pooled_mean", heads, histories_df.columns), batch_id
        )

    return start(stream.clicks, table, write_batch, folder, interval)


def stream_enrich_clicks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the click log enriched with ad attributes and labels. Each incoming click is appended exactly once."""
    return start_enrichment(
        ClickStream(spark, data_dir), output_dir or create_scratch_folder(spark)
    ).result()


def stream_user_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each active user's click count and creative sequence, truncated to the model's input length.

    Late-arriving clicks are inserted in event-time order.
    """
    return start_user_sequences(
        ClickStream(spark, data_dir), output_dir or create_scratch_folder(spark)
    ).result()


def stream_score_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each active user's latest age and gender scores from the supplied heads, recomputed on new clicks."""
    return start_scoring(
        ClickStream(spark, data_dir), output_dir or create_scratch_folder(spark)
    ).result()
