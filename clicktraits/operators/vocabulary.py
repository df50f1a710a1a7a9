"""Token counts and frequency-ranked vocabularies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clicktraits.functions.sql import literal, stack
from clicktraits.operators.ordering import with_ordinal

# Reserved token IDs in the vocabulary shared by all channels.
PADDING_ID, UNKNOWN_ID = 0, 1


def channel_index_expr(features: Sequence[str]) -> str:
    """Return SQL for the 0-based index of the ``feature`` column's value in ``features``, or -1 if not found."""
    return f"CAST(array_position({literal(features)}, feature) - 1 AS INT)"


def feature_name_expr(features: Sequence[str]) -> str:
    """Return SQL that maps the ``channel`` index column to its feature name."""
    return f"{literal(features)}[channel]"


def token_counts(
    df: DataFrame, features: Sequence[str], num_copies: int = 1
) -> DataFrame:
    """Return token frequencies as ``feature, token, freq``, counting each row ``num_copies`` times.

    Rows are pre-aggregated by value combination. Functionally dependent IDs have few distinct combinations, which
    keeps the unpivot small.
    """
    stack_expr = stack(
        {"feature": literal(name), "token": f"string({name})"} for name in features
    )
    unpivoted = df.groupBy(*features).count().selectExpr(stack_expr, "count")
    return unpivoted.groupBy("feature", "token").agg(
        expr(f"sum(count) * {num_copies} AS freq")
    )


def index_tokens(counts: DataFrame, min_count: int = 0) -> DataFrame:
    """Keep tokens seen at least ``min_count`` times and add ``idx``, their per-feature rank by descending frequency."""
    indexed = with_ordinal(
        counts.where(f"freq >= {min_count}"),
        ["-freq", "token"],
        "idx",
        within=["feature"],
    )
    return indexed.selectExpr(
        "feature", "token", "idx", *counts.drop("feature", "token").columns
    )


def assign_token_ids(
    counts: DataFrame, features: Sequence[str], min_count: int
) -> DataFrame:
    """Like ``index_tokens``, but assign a ``token_id`` unique across ``features``, starting after the reserved IDs."""
    ranked = with_ordinal(
        counts.where(f"freq >= {min_count}"),
        [channel_index_expr(features), "-freq", "token"],
        "_rank",
    )
    return ranked.selectExpr(
        "feature", "token", f"_rank + {UNKNOWN_ID + 1} AS token_id", "freq"
    )
