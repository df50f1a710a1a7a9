"""Out-of-fold target encoding.

For each fold, the class shares of a pivot value are computed from the events of all *other* training folds, which
prevents target leakage. Events carry ``fold`` and the 0-based labels. Fold number ``folds`` holds the unlabelled
users: it is excluded from the counts and encoded using all of them. Events with a null fold count towards every fold.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from clicktraits.functions.sql import array_of, to_columns, listed, literal, stack
from clicktraits.operators.joins import (
    lookup_join,
    lookup_join_by_group,
    join_grouped_features,
)
from clicktraits.operators.sizing import repartition_by_key, materialize_for_reuse
from clicktraits.operators.skew import HotKeys
from clicktraits.schema import CLASS_COLUMNS, CLASSES, MISSING, TARGETS
from clicktraits.sources.scratch import materialize

ENCODING_KEY = ("pivot", "pivot_value", "fold")

# Sort key that puts similar visits next to each other, so shuffles on the encoding key compress well. It is packed
# into a single integer so that sorting needs no full row comparisons.
_LOCALITY_KEY = (
    "shiftleft(bigint(pivot), 56) | shiftleft(shiftrightunsigned(xxhash64(pivot_value), 24), 16)"
    f" | shiftleft(coalesce(fold, -1) & 255, 8) | (hash({listed(TARGETS)}) & 255)"
)


def encoding_names(pivots: Sequence[str]) -> list[str]:
    return [f"{column}_{pivot}_mean" for pivot in pivots for column in CLASS_COLUMNS]


def encoding_columns(pivots: Sequence[str]) -> list[str]:
    """Return expressions that expand the ``{pivot}_mean`` arrays into one column per pivot and class."""
    element_exprs = (
        f"{pivot}_mean[{index}]" for pivot in pivots for index in range(len(CLASSES))
    )
    return [
        f"{expr} AS {name}"
        for expr, name in zip(element_exprs, encoding_names(pivots), strict=True)
    ]


def unpivot_events(
    events: DataFrame, pivots: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Return one row per event and pivot column, with ``id_cols``, the column index ``pivot``, and ``pivot_value``."""
    return events.selectExpr(
        *id_cols,
        stack({"pivot": str(i), "pivot_value": name} for i, name in enumerate(pivots)),
    )


def with_pivot_names(df: DataFrame, pivots: Sequence[str]) -> DataFrame:
    """Replace the ``pivot`` index column with ``pivot_name``."""
    return df.selectExpr(
        f"{literal(pivots)}[pivot] AS pivot_name", *df.drop("pivot").columns
    )


def class_counts(visits: DataFrame, folds: int, weight: str = "1") -> DataFrame:
    """Count total and per-class events by pivot value and fold, excluding the unlabelled fold. Supports streaming."""
    class_count_exprs = (
        f"sum(IF({target} = {index}, {weight}, 0)) AS {target}_{index}"
        for target, index in CLASSES
    )
    training_visits = visits.where(f"fold IS DISTINCT FROM {folds}")
    return training_visits.groupBy(*ENCODING_KEY).agg(
        *to_columns(f"sum({weight}) AS click_count", *class_count_exprs)
    )


def out_of_fold_shares(counts: DataFrame, folds: int) -> DataFrame:
    """Compute out-of-fold event counts and class shares from ``class_counts``, omitting folds with no such events."""
    replicated = counts.repartition("pivot", "pivot_value").selectExpr(
        "*", f"explode(sequence(0, {folds})) AS viewer"
    )
    share_exprs = (
        f"sum({column}) / sum(click_count) AS {column}" for column in CLASS_COLUMNS
    )
    return (
        replicated.where("fold IS DISTINCT FROM viewer")
        .groupBy("pivot", "pivot_value", "viewer")
        .agg(*to_columns("sum(click_count) AS evidence_count", *share_exprs))
        .withColumnRenamed("viewer", "fold")
    )


def build_share_table(
    events: DataFrame, pivots: Sequence[str], folds: int
) -> DataFrame:
    """Compute ``out_of_fold_shares`` for all pivots in one pass over ``events``."""
    return out_of_fold_shares(
        class_counts(unpivot_events(events, pivots, ["fold", *TARGETS]), folds), folds
    )


def _count_visits(
    non_hot_df: DataFrame,
    hot_df: DataFrame | None,
    members: DataFrame,
    key: str,
    pivots: Sequence[str],
    count_unknown: bool,
    hot: HotKeys | None,
) -> DataFrame:
    """Count events per key and pivot value, and attach each key's fold and labels."""
    members = members.select(key, "fold", *TARGETS)
    join_type = "left" if count_unknown else "inner"

    def count_by_pivot_value(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        return (
            unpivot_events(df, pivots, id_cols)
            .groupBy(*id_cols, "pivot", "pivot_value")
            .count()
        )

    visits = count_by_pivot_value(
        non_hot_df.select(key, *pivots).join(members, key, join_type), members.columns
    )
    if hot_df is None:
        return visits
    return visits.unionByName(
        lookup_join(
            count_by_pivot_value(hot_df, [key]),
            members,
            [key],
            ["pivot_value"],
            hot,
            join_type,
        )
    )


def _out_of_fold_counts(visits: DataFrame, folds: int, hot: HotKeys) -> DataFrame:
    """Compute the out-of-fold ``evidence_count`` and class counts for each observed (pivot value, fold) pair.

    Pairs with no out-of-fold events are omitted. Most values occur in only one or two folds, so this is far smaller
    than the full share table. Only ``hot`` keys are pre-aggregated before the shuffle: doing so for all keys would
    make every task hold counters for nearly every value.
    """
    count_cols = ["evidence_count", *CLASS_COLUMNS]
    class_count_exprs = (
        f"sum(IF({target} = {index}, weight, 0)) AS {target}_{index}"
        for target, index in CLASSES
    )
    weighted_df, hot_df = hot.split(
        visits.selectExpr(
            *ENCODING_KEY, *TARGETS, f"IF(fold <=> {folds}, 0, count) AS weight"
        )
    )
    if hot_df is not None:
        weighted_df = weighted_df.unionByName(
            hot_df.groupBy(*ENCODING_KEY, *TARGETS).agg(
                *to_columns("sum(weight) AS weight")
            )
        )
    grouped = repartition_by_key(weighted_df, "pivot", "pivot_value").groupBy(
        *ENCODING_KEY
    )
    in_fold_counts = grouped.agg(
        *to_columns("sum(weight) AS evidence_count", *class_count_exprs)
    )
    oof_exprs = (
        f"sum({name}) OVER (PARTITION BY pivot, pivot_value) - {name} AS {name}"
        for name in count_cols
    )
    return in_fold_counts.selectExpr(*ENCODING_KEY, *oof_exprs).where(
        "evidence_count > 0 AND fold IS NOT NULL"
    )


def target_encode_keys(
    events: DataFrame,
    members: DataFrame,
    key: str,
    pivots: Sequence[str],
    folds: int,
    count_unknown: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a ``{pivot}_mean`` column per pivot to ``members``, with the mean class shares over each member's events.

    ``members`` has one row per ``key`` with ``fold`` and the labels. Events without out-of-fold counts are skipped,
    and a member with no remaining events gets -1 for every class. With ``count_unknown``, events whose key is not in
    ``members`` count towards the total but not towards any class, which lowers the shares.
    """
    hot = HotKeys(events, [key]) if hot is None else hot
    non_hot_df, hot_df = hot.split(events.select(key, *pivots))
    return target_encode_partitioned(
        repartition_by_key(non_hot_df, key),
        hot_df,
        members,
        key,
        pivots,
        folds,
        count_unknown,
        hot,
    )


def target_encode_partitioned(
    non_hot_df: DataFrame,
    hot_df: DataFrame | None,
    members: DataFrame,
    key: str,
    pivots: Sequence[str],
    folds: int,
    count_unknown: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Like ``target_encode_keys``, for events pre-split into ``non_hot_df`` (partitioned by ``key``) and ``hot_df``."""
    visits = _count_visits(non_hot_df, hot_df, members, key, pivots, count_unknown, hot)
    visits = materialize_for_reuse(
        visits.sortWithinPartitions(*to_columns(_LOCALITY_KEY))
    )
    hot_encoding_keys = HotKeys(visits, ENCODING_KEY)
    oof_counts = materialize(_out_of_fold_counts(visits, folds, hot_encoding_keys))
    joined = reduce(
        DataFrame.union,
        lookup_join_by_group(
            visits, oof_counts, ENCODING_KEY, key, hot_encoding_keys, "inner"
        ),
    )

    means_expr = array_of(
        f"sum(count / evidence_count * {column}) / sum(count)"
        for column in CLASS_COLUMNS
    )
    per_pivot = joined.groupBy(key, "pivot").agg(*to_columns(f"{means_expr} AS means"))
    per_key = per_pivot.groupBy(key).agg(
        *to_columns("map_from_entries(collect_list(struct(pivot, means))) AS _means")
    )
    default_means = literal([float(MISSING)] * len(CLASSES))
    return join_grouped_features(members, per_key, key).selectExpr(
        *members.columns,
        *(
            f"coalesce(_means[{i}], {default_means}) AS {pivot}_mean"
            for i, pivot in enumerate(pivots)
        ),
    )
