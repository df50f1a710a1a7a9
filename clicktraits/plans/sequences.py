"""Click histories as token sequences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clicktraits.functions.sql import to_columns, literal, stack
from clicktraits.functions.tokens import (
    to_string_tokens,
    array_length,
    padding_mask,
    split_tokens,
)
from clicktraits.operators.joins import join_grouped_features
from clicktraits.operators.sequences import (
    collect_sorted_arrays,
    sequence_segments,
    token_columns,
    collect_full_sequences,
    with_shuffled_copies,
)
from clicktraits.operators.sizing import repartition_small_scan
from clicktraits.plans.click_data import USER_KEY, ClickData
from clicktraits.schema import (
    EMBEDDING_CHANNELS,
    CLICK_ORDER,
    NUMERIC_FEATURES,
    SEQUENCE_FEATURES,
)
from clicktraits.settings import MAX_LEN, EmbeddingSettings
from clicktraits.sources.tables import read_table

CANDIDATE_LENGTHS = (16, 32, 64, 128, 256, 512)


def _token_sequences(data: ClickData, features: Sequence[str]) -> DataFrame:
    sequences = collect_full_sequences(
        data.events(features), USER_KEY, features, CLICK_ORDER, data.hot_users
    )
    return join_grouped_features(data.users, sequences, "user_id").selectExpr(
        "user_id", *token_columns("user_id", features)
    )


def user_id_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's full history as six aligned token sequences in click order, or null if they have no clicks."""
    return _token_sequences(ClickData.load(spark, data_dir), SEQUENCE_FEATURES)


def user_numeric_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's days and click counts as token sequences in click order, or null if they have no clicks."""
    return _token_sequences(ClickData.load(spark, data_dir), NUMERIC_FEATURES)


def user_sequence_segments(
    spark: SparkSession, data_dir: str, max_len: int = MAX_LEN
) -> DataFrame:
    """Split each user's full history into consecutive segments of up to ``max_len`` clicks, numbered from 0.

    Unlike ``user_id_sequences``, this still works when a bot has more clicks than fit in a single row.
    """
    data = ClickData.load(spark, data_dir)
    clicks = data.events(SEQUENCE_FEATURES)
    segments = sequence_segments(
        clicks, USER_KEY, SEQUENCE_FEATURES, CLICK_ORDER, max_len, data.hot_users
    )
    return data.listed(segments).selectExpr(
        "user_id", "segment", *token_columns("user_id", SEQUENCE_FEATURES)
    )


def truncate_and_mask(
    spark: SparkSession, data_dir: str, max_len: int = MAX_LEN
) -> DataFrame:
    """Truncate the six sequences to ``max_len``, adding the number of dropped clicks and a padding mask."""
    data = ClickData.load(spark, data_dir)
    truncated = collect_sorted_arrays(
        data.positions(SEQUENCE_FEATURES, max_len), USER_KEY, SEQUENCE_FEATURES, ["pos"]
    )
    return join_grouped_features(
        data.history_lengths(data.users), truncated, "user_id"
    ).selectExpr(
        "user_id",
        *token_columns("user_id", SEQUENCE_FEATURES),
        f"greatest(length - {max_len}, 0) AS dropped_tokens",
        f"{padding_mask(array_length('creative_id'), max_len)} AS mask",
    )


def split_sequence_text(
    spark: SparkSession, data_dir: str, max_len: int = MAX_LEN
) -> DataFrame:
    """Tokenize whitespace-separated documents, returning the total token count and the first ``max_len`` tokens."""
    documents = repartition_small_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )
    return documents.selectExpr(
        "doc_id", f"{split_tokens('text')} AS tokens"
    ).selectExpr(
        "doc_id",
        "bigint(size(tokens)) AS token_count",
        f"slice(tokens, 1, {max_len}) AS tokens",
    )


def sequence_length_report(
    spark: SparkSession, data_dir: str, candidates: Sequence[int] = CANDIDATE_LENGTHS
) -> DataFrame:
    """Report truncation and padding counts per split and candidate maximum sequence length."""
    data = ClickData.load(spark, data_dir)
    histogram = data.history_lengths(data.users).groupBy("split", "length").count()
    return (
        histogram.selectExpr("*", f"explode({literal(candidates)}) AS max_len")
        .groupBy("split", "max_len")
        .agg(
            *to_columns(
                "sum(count) AS user_count",
                "sum(IF(length = 0, count, 0)) AS empty_users",
                "sum(IF(length > max_len, count, 0)) AS cut_users",
                "sum(count * least(length, max_len)) AS kept_tokens",
                "sum(count * greatest(length - max_len, 0)) AS dropped_tokens",
                "sum(count * greatest(max_len - length, 0)) AS padding_slots",
            )
        )
    )


def shuffled_corpus(
    spark: SparkSession,
    data_dir: str,
    settings: EmbeddingSettings = EmbeddingSettings(),
) -> DataFrame:
    """Build the embedding corpus per feature: each history in click order (copy 0) plus seeded random permutations.

    Each feature is trained as a separate model, so all six can share one permutation per copy.
    """
    data = ClickData.load(spark, data_dir)
    clicks = with_shuffled_copies(
        data.events(EMBEDDING_CHANNELS), ["event_id"], settings.shuffles, settings.seed
    )
    sequences = collect_full_sequences(
        clicks,
        ["user_id", "copy_no"],
        EMBEDDING_CHANNELS,
        ["draw", *CLICK_ORDER],
        data.hot_users,
    )
    stack_expr = stack(
        {"feature": literal(name), "ids": name} for name in EMBEDDING_CHANNELS
    )
    return (
        data.listed(sequences)
        .selectExpr("user_id", "copy_no", stack_expr)
        .selectExpr(
            "feature",
            "user_id",
            "copy_no",
            "bigint(size(ids)) AS token_count",
            f"{to_string_tokens('ids')} AS tokens",
        )
    )
