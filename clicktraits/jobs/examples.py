"""Build classifier examples: one row per user, with labels, validation fold and model inputs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, SparkSession

from clicktraits.functions.sql import array_of, listed, literal
from clicktraits.functions.tokens import array_length, pad_matrix, zeros
from clicktraits.jobs.features import Histories, StoredFeatures, write_features
from clicktraits.jobs.layout import Layout
from clicktraits.learning.trainer import compute_training_shard_count
from clicktraits.operators.embedding import (
    POOLINGS,
    Channels,
    build_embedding_matrices,
    materialize_pooled_embeddings,
)
from clicktraits.operators.encoding import encoding_columns, encoding_names
from clicktraits.operators.folds import train_dev_split
from clicktraits.operators.joins import join_grouped_features
from clicktraits.operators.scaling import Scaling, fit_scaling, z_score
from clicktraits.operators.vocabulary import channel_index_expr
from clicktraits.plans.click_data import PROFILE_COLUMNS, ClickData
from clicktraits.plans.encodings import encode_users, hold_out_dev_users
from clicktraits.plans.folds import validation_folds
from clicktraits.plans.model_inputs import (
    with_hot_token_source,
    load_pretrained_channels,
)
from clicktraits.schema import PIVOT_COLUMNS, TARGETS
from clicktraits.settings import MAX_LEN, TrainingSettings
from clicktraits.sources import files
from clicktraits.sources.scratch import materialize, create_scratch_folder
from clicktraits.sources.tables import SPLIT_COUNT_EXPRS, BucketSpec, write_table

EXAMPLE_LAYOUTS = {
    "mixed": Layout(
        {"industry": 4, "creative_id": 8, "product_category": 2},
        ("user_id_click_times_mean", "user_id__size"),
    ),
    "sequence_only": Layout({"advertiser_id": 6, "product_id": 3}, ()),
    "dense_only": Layout({}),
}

_USER_COLUMNS = ("user_id", "split", *TARGETS)


def _z_scores(columns: Sequence[str], scaling: Scaling) -> str:
    return (
        f"CAST({array_of(z_score(name, scaling) for name in columns)} AS ARRAY<DOUBLE>)"
    )


@dataclass(frozen=True)
class ExampleTable:
    """Materialised per-user features (``stored``) and the metadata needed to assemble model inputs.

    The input vector has three feature groups: ``dense`` (the dense columns in ``layout``), ``pooled`` (its embedding
    channels, aggregated by each method in ``poolings``) and ``encoded``. Dense and encoded features are stored
    unscaled and standardised with ``scaling`` on read.
    """

    stored: DataFrame
    layout: Layout
    scaling: Scaling
    poolings: Sequence[str] = ()
    encodings: Sequence[str] = ()

    @property
    def dense(self) -> str:
        """SQL expression for the array of standardised dense features."""
        return _z_scores(self.layout.dense, self.scaling)

    @cached_property
    def rows(self) -> DataFrame:
        """The examples, projected to the schema expected by training and scoring."""
        group_exprs = [
            self.dense,
            *(f"pooled_{name}" for name in self.poolings),
            _z_scores(self.encodings, self.scaling),
        ]
        matrix_columns = ["matrix"] if "matrix" in self.stored.columns else []
        inputs_expr = f"CAST(concat({listed(group_exprs)}) AS ARRAY<FLOAT>) AS inputs"
        return self.stored.selectExpr(
            *_USER_COLUMNS, *matrix_columns, "cv_fold", inputs_expr
        )

    @property
    def recipe(self) -> dict:
        """The feature configuration and scaling parameters to save with a model so its inputs can be reproduced."""
        layout_config = {
            "channels": [list(item) for item in self.layout.channels.items()],
            "dense": list(self.layout.dense),
        }
        feature_config = layout_config | {
            "poolings": list(self.poolings),
            "encodings": list(self.encodings),
        }
        return {"features": feature_config, "scaling": self.scaling}

    def as_in(self, recipe: Mapping) -> "ExampleTable":
        """Return a copy that uses the scaling from a saved ``recipe``, whose feature configuration must match."""
        if recipe["features"] != self.recipe["features"]:
            raise ValueError(
                f"the saved model was trained on other features: {recipe['features']}"
            )
        return replace(self, scaling=recipe["scaling"])

    def where(self, condition: str) -> "ExampleTable":
        return replace(self, stored=self.stored.where(condition))

    def span(self, *groups: str) -> tuple[int, int]:
        """Return the ``[start, end)`` input offsets of the given adjacent feature groups, or of all by default."""
        widths = (
            len(self.layout.dense),
            len(self.poolings) * sum(self.layout.widths),
            len(self.encodings),
        )
        offsets = dict(
            zip(
                ("dense", "pooled", "encoded"),
                pairwise(accumulate(widths, initial=0)),
                strict=True,
            )
        )
        group_names = groups or tuple(offsets)
        return offsets[group_names[0]][0], offsets[group_names[-1]][1]


def build_user_summaries(
    histories: Histories, features: Sequence[str], max_len: int
) -> DataFrame:
    """Return one materialised, bounded-size row per user, with profile features and truncated sequences."""
    summaries_df = histories.profiles_and_beginnings(features, max_len)
    if isinstance(histories, StoredFeatures) and histories.long_histories.isEmpty():
        return summaries_df
    return materialize(summaries_df, values_per_row=max_len * len(features))


def build_user_summaries_with_folds(
    histories: Histories,
    features: Sequence[str],
    settings: TrainingSettings,
    encode_from: ClickData | None = None,
) -> DataFrame:
    """Like ``build_user_summaries``, but add ``cv_fold`` and, if ``encode_from`` is given, target encodings."""
    folds_df = validation_folds(histories.users, settings).select("user_id", "cv_fold")
    summaries_df = histories.profiles_and_beginnings(features, settings.max_len)
    summaries_df = summaries_df.select(
        *_USER_COLUMNS, *PROFILE_COLUMNS, *features
    ).join(folds_df, "user_id", "left")
    if encode_from:
        encoding_users_df = hold_out_dev_users(
            encode_from.folded_users, train_dev_split(folds_df, settings.fold_index)[1]
        )
        encodings_df = encode_users(encode_from, encoding_users_df).selectExpr(
            "user_id", *encoding_columns(PIVOT_COLUMNS)
        )
        summaries_df = join_grouped_features(summaries_df, encodings_df, "user_id")
    return materialize(
        summaries_df,
        values_per_row=len(summaries_df.columns) + settings.max_len * len(features),
    )


def _build_layout(channels: Channels, dense: Sequence[str]) -> Layout:
    return Layout(dict(zip(channels.features, channels.widths, strict=True)), dense)


def build_pooled_examples(
    histories: Histories,
    channels: Channels,
    settings: TrainingSettings,
    encode_from: ClickData | None = None,
    dense: Sequence[str] = PROFILE_COLUMNS,
    poolings: Sequence[str] = POOLINGS,
    pooled_type: str = "FLOAT",
    users: DataFrame | None = None,
) -> ExampleTable:
    """Build examples with ``dense`` and ``pooled`` features, plus ``encoded`` features if ``encode_from`` is given.

    Target encodings are recomputed with dev users treated as unlabelled, since stored encodings would leak their
    labels. Pooled values are stored as ``pooled_type``, but models always read them as floats. Pass ``users`` to
    reuse the materialised output of ``build_user_summaries_with_folds``.
    """
    layout = _build_layout(channels, dense)
    encodings = encoding_names(PIVOT_COLUMNS) if encode_from else []
    users = (
        build_user_summaries_with_folds(
            histories, channels.features, settings, encode_from
        )
        if users is None
        else users
    )
    if not channels.features:
        examples_df = users.selectExpr(
            "*", *(f"{zeros(0, pooled_type)} AS pooled_{name}" for name in poolings)
        )
        materialized_df = materialize(
            examples_df, values_per_row=len(examples_df.columns)
        )
    else:
        materialized_df = materialize_pooled_embeddings(
            users, None, "user_id", channels, poolings, element_type=pooled_type
        )
    return ExampleTable(
        materialized_df,
        layout,
        fit_scaling(materialized_df, [*dense, *encodings]),
        poolings,
        encodings,
    )


def supplied_examples(
    spark: SparkSession, folder: str, settings: TrainingSettings, encoded: bool = False
) -> ExampleTable:
    """Run ``build_pooled_examples`` on the input tables in ``folder``, using their pretrained embeddings."""
    data = ClickData.load(spark, folder)
    return build_pooled_examples(
        data,
        load_pretrained_channels(data),
        settings,
        encode_from=data if encoded else None,
    )


def build_sequence_examples(
    histories: Histories,
    channels: Channels,
    settings: TrainingSettings,
    dense: Sequence[str] = PROFILE_COLUMNS,
    users: DataFrame | None = None,
) -> ExampleTable:
    """Build examples with ``dense`` features and an unpadded ``matrix`` of click embeddings.

    For users without clicks, the matrix is a single zero row. The output has one bucket per training shard to avoid
    shuffling the matrices. See ``build_pooled_examples`` for the ``users`` parameter.
    """
    if not channels.features:
        raise ValueError("a click matrix needs at least one channel")
    layout = _build_layout(channels, dense)
    width = channels.total_width
    users = (
        build_user_summaries_with_folds(histories, channels.features, settings)
        if users is None
        else users
    )
    value_count_expr = f"coalesce(sum({len(dense)} + {width} * greatest({array_length(channels.features[0])}, 1)), 0)"
    num_shards = compute_training_shard_count(
        users.where("cv_fold IS NOT NULL").selectExpr(value_count_expr).first()[0]
    )
    matrix_expr = f"IF(size(matrix) > 0, matrix, array({zeros(width)})) AS matrix"
    examples_df = build_embedding_matrices(
        users, "user_id", channels, buckets=num_shards
    ).selectExpr("* EXCEPT (matrix)", matrix_expr)
    scratch_dir = create_scratch_folder(examples_df.sparkSession)
    bucket_spec = BucketSpec(num_shards, "user_id", ["user_id"])
    bucketed_df = write_table(
        examples_df,
        scratch_dir,
        "rows",
        values_per_row=settings.max_len * width,
        buckets=bucket_spec,
    )
    return ExampleTable(bucketed_df, layout, fit_scaling(bucketed_df, dense))


def _write_examples(
    summaries_df: DataFrame,
    folder: str,
    channels: Channels,
    dense: Sequence[str],
    max_len: int,
) -> DataFrame:
    features_df = summaries_df
    matrix_expr = "CAST(array() AS ARRAY<ARRAY<FLOAT>>)"
    if channels.features:
        projected_df = summaries_df.select(
            *_USER_COLUMNS,
            *dict.fromkeys(_build_layout(channels, dense).dense),
            *channels.features,
        )
        # Sort by the partition column before padding; otherwise the writer would sort the larger, padded rows.
        features_df = build_embedding_matrices(
            projected_df, "user_id", channels
        ).sortWithinPartitions("split")
        matrix_expr = pad_matrix("matrix", max_len, zeros(channels.total_width))
    dense_expr = _z_scores(
        _build_layout(channels, dense).dense, fit_scaling(summaries_df, dense)
    )
    examples_df = features_df.selectExpr(
        *_USER_COLUMNS, f"{dense_expr} AS dense", f"{matrix_expr} AS matrix"
    )
    matrix_size = max_len * channels.total_width
    return write_table(
        examples_df,
        folder,
        "examples",
        ["split"],
        values_per_row=matrix_size,
        measures=SPLIT_COUNT_EXPRS,
        compression="zstd",
    )


def assemble(
    histories: Histories,
    folder: str,
    channels: Channels,
    dense: Sequence[str] = PROFILE_COLUMNS,
    max_len: int = MAX_LEN,
) -> DataFrame:
    """Write the ``examples`` table for an external model, with labels, a dense vector and an embedding matrix.

    An empty feature group is written as an empty array.
    """
    return _write_examples(
        build_user_summaries(histories, channels.features, max_len),
        folder,
        channels,
        dense,
        max_len,
    )


def assemble_training_examples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one example per user: labels, standardised dense features and a padded matrix of pretrained embeddings."""
    data = ClickData.load(spark, data_dir)
    folder = output_dir or create_scratch_folder(spark)
    channels = load_pretrained_channels(data)
    return assemble(
        write_features(data, folder, groups=["dense"]), folder, channels
    ).drop("split")


def assemble_chosen_examples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layouts: Mapping[str, Layout] | None = None,
) -> DataFrame:
    """Write examples for each of ``layouts`` to a subfolder named after it, using a single pass over the log.

    Pretrained embeddings that are wider than their channel are truncated to their leading dimensions.
    """
    data = ClickData.load(spark, data_dir)
    folder = output_dir or create_scratch_folder(spark)
    layouts = layouts or EXAMPLE_LAYOUTS
    summaries_df = build_user_summaries(
        data,
        sorted({name for layout in layouts.values() for name in layout.channels}),
        MAX_LEN,
    )

    def write_layout_examples(name: str, layout: Layout) -> DataFrame:
        width_expr = (
            f"get({literal(layout.widths)}, {channel_index_expr(layout.features)})"
            if layout.channels
            else 0
        )
        vectors_df = data.raw("token_vectors").selectExpr(
            "feature", "token", f"slice(vector, 1, {width_expr}) AS vector"
        )
        channels = with_hot_token_source(
            Channels.of_vectors(vectors_df, layout.features, layout.widths), data
        )
        examples_df = _write_examples(
            summaries_df, files.join(folder, name), channels, layout.dense, MAX_LEN
        )
        return examples_df.selectExpr(f"{literal(name)} AS layout", "* EXCEPT (split)")

    return reduce(
        DataFrame.union, (write_layout_examples(*item) for item in layouts.items())
    )
