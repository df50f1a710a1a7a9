"""Skew-aware joins between fact and dimension tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from clicktraits.functions.sql import listed
from clicktraits.operators.sizing import (
    repartition_by_key,
    fits_broadcast,
    broadcastable_groups,
    materialize_for_reuse,
    task_count,
)
from clicktraits.operators.skew import HotKeys
from clicktraits.session import get_shuffle_partitions


def _shuffled_join(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join with enough partitions to bound how much of ``facts`` each task sorts.

    Spark coalesces excess shuffle partitions, but does not add more when the session setting is too low.
    """
    if not facts.isStreaming and (
        num_tasks := task_count(facts)
    ) > get_shuffle_partitions(facts.sparkSession):
        facts = facts.repartition(num_tasks, *on)
        dimension = dimension.repartition(num_tasks, *on)
    return facts.join(dimension, list(on), how)


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    hot_keys: HotKeys | None = None,
    how: str = "left",
) -> DataFrame:
    """Join ``dimension`` to ``facts``. A fact row is duplicated only if its key has multiple rows in ``dimension``.

    The dimension is broadcast if it fits the broadcast threshold. Otherwise both sides are shuffled: fact rows with
    a hot key are salted by the hash of ``salt_by``, and the matching dimension row is replicated for each salt value.
    ``hot_keys`` may cover a subset of the join keys. If omitted, hot keys are estimated from ``facts``.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup keeps or drops facts; it cannot be a {how!r} join")
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), list(on), how)
    if hot_keys is None:
        facts = materialize_for_reuse(facts)
        hot_keys = HotKeys(facts, on)
    if not hot_keys:
        return _shuffled_join(facts, dimension, on, how)

    # Cast the dimension's join keys to the fact table's types, since equal numbers of different types hash differently.
    cast_keys = {
        key: expr(f"try_cast({key} AS {facts.schema[key].dataType.simpleString()})")
        for key in on
    }
    all_salts_expr = "explode(sequence(0, _parts - 1))"
    salt_expr = f"int(pmod(xxhash64({listed(salt_by)}), _parts))"
    replicated = hot_keys.with_parts(dimension.withColumns(cast_keys), on).selectExpr(
        "*", f"{all_salts_expr} AS _salt"
    )
    salted = hot_keys.with_parts(facts, salt_by).selectExpr(
        "*", f"{salt_expr} AS _salt"
    )
    return _shuffled_join(
        salted.drop("_parts"), replicated.drop("_parts"), [*on, "_salt"], how
    ).drop("_salt")


def lookup_join_by_group(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    key: str,
    hot_keys: HotKeys | None = None,
    how: str = "left",
) -> list[DataFrame]:
    """Like ``lookup_join``, for a dimension that is a union of tables identified by the group number in ``on[0]``.

    Returns a list of DataFrames, each partitioned by ``key``. Groups that fit the broadcast threshold are broadcast,
    so their fact rows need no shuffle if already partitioned by ``key``. Only the remaining fact rows are shuffled
    on the join keys and then repartitioned by ``key``.
    """
    small_groups = broadcastable_groups(dimension, on[0])
    if small_groups is None:
        return [
            repartition_by_key(facts, key).join(broadcast(dimension), list(on), how)
        ]
    if not small_groups:
        return [
            repartition_by_key(
                lookup_join(facts, dimension, on, [key], hot_keys, how), key, like=facts
            )
        ]
    is_small = f"{on[0]} IN ({listed(map(str, small_groups))})"
    large_joined = lookup_join(
        facts.where(f"NOT {is_small}"),
        dimension.where(f"NOT {is_small}"),
        on,
        [key],
        hot_keys,
        how,
    )
    return [
        repartition_by_key(facts.where(is_small), key).join(
            broadcast(dimension.where(is_small)), list(on), how
        ),
        repartition_by_key(large_joined, key, like=facts),
    ]


def join_grouped_features(df: DataFrame, features: DataFrame, key: str) -> DataFrame:
    """Left-join ``features`` that were just grouped by ``key``, reusing their existing partitioning.

    Uses a sort-merge join because the optimizer sizes an array as one value and might broadcast entire histories.
    """
    return df.join(features.hint("merge"), key, "left")


def attach_features(
    df: DataFrame,
    features: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join per-key ``features`` to ``df``, replacing columns with the same names so the operation is idempotent."""
    feature_cols = [name for name in features.columns if name not in on]
    base_cols = [name for name in df.columns if name not in feature_cols]
    return lookup_join(
        df.selectExpr(*base_cols), features, on, salt_by, hot_keys
    ).selectExpr(*base_cols, *feature_cols)
