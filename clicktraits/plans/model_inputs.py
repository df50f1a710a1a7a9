"""Token vocabularies, and user sequences encoded as vectors and matrices using pretrained embeddings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clicktraits.functions.sql import to_columns, literal
from clicktraits.functions.tokens import array_length, pad_matrix, padding_mask, zeros
from clicktraits.operators.embedding import (
    Channels,
    compute_coverage,
    build_embedding_matrices,
    with_pooled_embeddings,
)
from clicktraits.operators.joins import join_grouped_features
from clicktraits.operators.sampling import TokenSampler
from clicktraits.operators.sequences import collect_sorted_arrays
from clicktraits.operators.sizing import estimated_bytes, fits_broadcast
from clicktraits.operators.vocabulary import (
    PADDING_ID,
    feature_name_expr,
    index_tokens,
    assign_token_ids,
    token_counts,
)
from clicktraits.plans.click_data import ClickData
from clicktraits.schema import EMBEDDING_CHANNELS, NUMERIC_FEATURES
from clicktraits.settings import (
    MAX_LEN,
    NOISE_POWER,
    PRETRAINED_EMBEDDING_DIM,
    EmbeddingSettings,
)
from clicktraits.sources.embedding_store import EmbeddingStore
from clicktraits.sources.scratch import materialize, create_scratch_folder
from clicktraits.sources.tables import write_table

CANDIDATE_MIN_COUNTS = (1, 5, 10, 20, 50, 100)

# Above this log-to-vectors size ratio, shuffling the whole vector table is cheaper than pruning unused tokens.
_LOG_TO_VECTORS_RATIO = 50


def with_hot_token_source(channels: Channels, data: ClickData) -> Channels:
    """Configure ``channels`` to detect hot tokens cheaply from a sample of the click log."""
    return channels.skewed_like(
        data.sample, lambda sample: data.having(sample, channels.features)
    )


def load_pretrained_channels(
    data: ClickData, features: Sequence[str] = EMBEDDING_CHANNELS
) -> Channels:
    """Load channels from the dataset's ``token_vectors`` table, which may contain many unused vectors."""
    vectors = data.raw("token_vectors")
    channels = with_hot_token_source(
        Channels.of_vectors(vectors, features, PRETRAINED_EMBEDDING_DIM), data
    )
    if fits_broadcast(vectors) or estimated_bytes(
        data.clicks
    ) > _LOG_TO_VECTORS_RATIO * estimated_bytes(vectors):
        return channels
    distinct_clicks = data.clicks.select(
        "creative_id", *(name for name in NUMERIC_FEATURES if name in features)
    ).distinct()
    return channels.used_by(
        data.having(
            distinct_clicks.selectExpr("*", "creative_id AS event_id"), features
        )
    )


def _corpus_counts(data: ClickData, settings: EmbeddingSettings) -> DataFrame:
    return token_counts(
        data.listed_events(EMBEDDING_CHANNELS), EMBEDDING_CHANNELS, settings.copies
    )


def token_vocabulary(
    spark: SparkSession,
    data_dir: str,
    settings: EmbeddingSettings = EmbeddingSettings(),
) -> DataFrame:
    """Return each id column's tokens that meet ``min_count`` in the corpus, ranked by descending frequency."""
    return index_tokens(
        _corpus_counts(ClickData.load(spark, data_dir), settings), settings.min_count
    )


def draw_negative_tokens(
    spark: SparkSession,
    data_dir: str,
    settings: EmbeddingSettings = EmbeddingSettings(),
    power: float = NOISE_POWER,
) -> DataFrame:
    """Sample skip-gram negatives from the full ``token_vocabulary`` for each id column and click by a known user.

    Each negative is a token's ``idx``, sampled independently in proportion to its frequency raised to ``power``.
    """
    data = ClickData.load(spark, data_dir)
    sampler = TokenSampler.of(
        index_tokens(_corpus_counts(data, settings), settings.min_count),
        EMBEDDING_CHANNELS,
        power,
    )
    clicks = data.listed_events([]).select("event_id", "user_id")
    return sampler.with_negatives(clicks, "event_id", settings.negatives, settings.seed)


def min_count_report(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[int] = CANDIDATE_MIN_COUNTS,
    settings: EmbeddingSettings = EmbeddingSettings(),
) -> DataFrame:
    """Report the vocabulary size and out-of-vocabulary click rate per feature and candidate minimum count."""
    histogram = (
        _corpus_counts(ClickData.load(spark, data_dir), settings)
        .groupBy("feature", "freq")
        .count()
    )
    return (
        histogram.selectExpr("*", f"explode({literal(candidates)}) AS min_count")
        .groupBy("feature", "min_count")
        .agg(
            *to_columns(
                "sum(IF(freq >= min_count, count, 0)) AS kept_tokens",
                "sum(IF(freq < min_count, count, 0)) AS dropped_tokens",
                "sum(IF(freq < min_count, count * freq, 0)) / sum(count * freq) AS unknown_click_share",
            )
        )
    )


def _packed_histories(
    data: ClickData, features: Sequence[str], max_len: int
) -> DataFrame:
    """Collect each user's earliest tokens. Users without clicks are joined here to avoid shuffling matrices later."""
    sequences = collect_sorted_arrays(
        data.positions(features, max_len), ["user_id"], features, ["pos"]
    )
    return materialize(
        join_grouped_features(data.users.select("user_id"), sequences, "user_id"),
        values_per_row=max_len * len(features),
    )


def token_id_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: EmbeddingSettings = EmbeddingSettings(),
    max_len: int = MAX_LEN,
) -> DataFrame:
    """Encode each user's history as a padded matrix of token ids, for a network with its own embedding layer.

    Id 0 is padding and id 1 is the unknown token. All other ids are written to the ``numbered_vocabulary`` table.
    """
    data = ClickData.load(spark, data_dir)
    vocabulary = assign_token_ids(
        _corpus_counts(data, settings), EMBEDDING_CHANNELS, settings.min_count
    )
    vocabulary = write_table(
        vocabulary, output_dir or create_scratch_folder(spark), "numbered_vocabulary"
    )
    channels = with_hot_token_source(
        Channels.of_ids(vocabulary, EMBEDDING_CHANNELS), data
    )
    id_matrices = build_embedding_matrices(
        _packed_histories(data, EMBEDDING_CHANNELS, max_len), "user_id", channels
    )
    padding = f"array_repeat({PADDING_ID}L, {len(EMBEDDING_CHANNELS)})"
    return id_matrices.selectExpr(
        "user_id", f"{pad_matrix('matrix', max_len, padding)} AS token_ids"
    )


def publish_embedding_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: EmbeddingSettings = EmbeddingSettings(),
) -> DataFrame:
    """Rank pretrained vectors by token frequency in the corpus and save them to an embedding store."""
    data = ClickData.load(spark, data_dir)
    store = EmbeddingStore(spark, output_dir or create_scratch_folder(spark), settings)
    vectors_with_freq = data.raw("token_vectors").join(
        _corpus_counts(data, settings), ["feature", "token"], "left"
    )
    vectors = store.only(vectors_with_freq, EMBEDDING_CHANNELS).selectExpr(
        "feature", "token", "coalesce(freq, 0) AS freq", "vector"
    )
    return store.save(index_tokens(vectors), EMBEDDING_CHANNELS)


def embedding_lookup(
    spark: SparkSession, data_dir: str, max_len: int = MAX_LEN
) -> DataFrame:
    """Return one row per model input position with the creative's embedding, or zeros if it has none."""
    data = ClickData.load(spark, data_dir)
    channels = load_pretrained_channels(data, ["creative_id"])
    tokens = channels.cells(
        data.positions(channels.features, max_len), ["user_id", "pos"]
    )
    return channels.embed(tokens, "user_id").drop("channel")


def embedding_coverage(
    spark: SparkSession, data_dir: str, max_len: int = MAX_LEN
) -> DataFrame:
    """Report how much of the model input the pretrained embeddings cover, per feature and split."""
    data = ClickData.load(spark, data_dir)
    positions = data.positions(EMBEDDING_CHANNELS, max_len).join(
        data.users.select("user_id", "split"), "user_id"
    )
    report = compute_coverage(
        positions, "user_id", "split", load_pretrained_channels(data)
    )
    return report.withColumnRenamed("blind_keys", "blind_users")


def value_channel_matrix(
    spark: SparkSession, data_dir: str, max_len: int = MAX_LEN
) -> DataFrame:
    """Build a padded matrix and mask per user from each click's category embedding, day and click count."""
    data = ClickData.load(spark, data_dir)
    channels = load_pretrained_channels(data, ["product_category"])
    histories = _packed_histories(
        data, [*channels.features, *NUMERIC_FEATURES], max_len
    )
    return build_embedding_matrices(
        histories, "user_id", channels, NUMERIC_FEATURES
    ).selectExpr(
        "user_id",
        f"{pad_matrix('matrix', max_len, zeros(channels.total_width + len(NUMERIC_FEATURES)))} AS matrix",
        f"{padding_mask(array_length('matrix'), max_len)} AS mask",
    )


def pooled_user_vectors(
    spark: SparkSession, data_dir: str, max_len: int = MAX_LEN
) -> DataFrame:
    """Return each user's mean- and max-pooled embeddings, one row per feature and dimension."""
    data = ClickData.load(spark, data_dir)
    channels = load_pretrained_channels(data)
    pooled = with_pooled_embeddings(
        data.users.select("user_id"),
        data.positions(EMBEDDING_CHANNELS, max_len),
        "user_id",
        channels,
    )
    return (
        pooled.selectExpr(
            "user_id", "pooled_max", "posexplode(pooled_mean) AS (slot, mean_value)"
        )
        .selectExpr("*", f"int(slot DIV {PRETRAINED_EMBEDDING_DIM}) AS channel")
        .selectExpr(
            "user_id",
            f"{feature_name_expr(EMBEDDING_CHANNELS)} AS feature",
            f"slot % {PRETRAINED_EMBEDDING_DIM} AS dim",
            "mean_value",
            "pooled_max[slot] AS max_value",
        )
    )
