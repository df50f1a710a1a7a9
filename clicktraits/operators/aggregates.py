"""Exact per-key aggregates with generated column names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType

from clicktraits.functions.sql import to_columns
from clicktraits.operators.bitmaps import (
    unpivot_columns,
    bitmap_cardinalities,
    to_bitmaps,
)
from clicktraits.operators.ordering import with_running_total
from clicktraits.operators.sizing import repartition_by_key
from clicktraits.operators.skew import HotKeys

# A (value column, aggregate name) pair. "size" counts rows, so its value column may be empty.
AggregateSpec = tuple[str, str]

# Aggregates with fixed-size state, which Spark partially aggregates before the shuffle.
_ALGEBRAIC_AGGREGATES = {
    "size": "count(1)",
    "count": "count({})",
    "mean": "avg({})",
    "max": "max({})",
    "min": "min({})",
    "sum": "coalesce(sum({}), 0)",
    "std": "stddev_samp({})",
}

# Aggregates that need all of a key's values. These expressions buffer them in memory and are never used for hot keys.
_HOLISTIC_AGGREGATES = {
    "unique": "CAST(size(collect_set({})) AS BIGINT)",
    "median": "median({})",
}

AGGREGATES = (*_ALGEBRAIC_AGGREGATES, *_HOLISTIC_AGGREGATES)


def feature_name(keys: Sequence[str], column: str, agg: str) -> str:
    return f"{'_'.join(keys)}_{column}_{agg}"


def feature_names(keys: Sequence[str], specs: Sequence[AggregateSpec]) -> list[str]:
    return [feature_name(keys, column, agg) for column, agg in specs]


def in_memory_aggregate_exprs(
    keys: Sequence[str], specs: Sequence[AggregateSpec]
) -> list[str]:
    """Return aliased aggregate expressions that may buffer a key's values in memory. Not suitable for hot keys."""
    return _aliased_aggregate_exprs(
        keys, specs, _ALGEBRAIC_AGGREGATES | _HOLISTIC_AGGREGATES
    )


def aggregate(
    df: DataFrame,
    keys: Sequence[str],
    specs: Sequence[AggregateSpec],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Aggregate to one row per non-null key, with one ``{keys}_{column}_{agg}`` column per spec.

    Nulls and NaNs are ignored. ``std`` is the sample standard deviation, and ``sum`` is 0 if there are no values.

    Multiple distinct counts would each shuffle a separate copy of the input. To avoid that, rows of non-hot keys are
    shuffled once and aggregated within their partition, while hot keys are reduced to bitmaps map-side.
    """
    unknown_aggs = [agg for _, agg in specs if agg not in AGGREGATES]
    if unknown_aggs or not specs:
        raise ValueError(
            f"unknown aggregates {unknown_aggs}; choose at least one of {', '.join(AGGREGATES)}"
        )

    dtypes = dict(df.dtypes)
    nan_to_null = {
        column: expr(f"nanvl({column}, NULL)")
        for column, _ in specs
        if dtypes.get(column) in ("float", "double")
    }
    df = df.dropna(subset=list(keys)).withColumns(nan_to_null)
    if all(agg in _ALGEBRAIC_AGGREGATES for _, agg in specs):
        return _group_and_aggregate(df, keys, specs, _ALGEBRAIC_AGGREGATES)

    non_hot_df, hot_df = (HotKeys(df, keys) if hot is None else hot).split(df)
    result = _group_and_aggregate(
        repartition_by_key(non_hot_df, *keys),
        keys,
        specs,
        _ALGEBRAIC_AGGREGATES | _HOLISTIC_AGGREGATES,
    )
    return (
        result
        if hot_df is None
        else result.unionByName(aggregate_hot_keys(hot_df, keys, specs))
    )


def _aliased_aggregate_exprs(
    keys: Sequence[str], specs: Sequence[AggregateSpec], templates: dict[str, str]
) -> list[str]:
    return [
        f"{templates[agg].format(column)} AS {feature_name(keys, column, agg)}"
        for column, agg in specs
    ]


def _group_and_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    specs: Sequence[AggregateSpec],
    templates: dict[str, str],
) -> DataFrame:
    agg_exprs = _aliased_aggregate_exprs(keys, specs, templates)
    return (
        df.groupBy(*keys).agg(*to_columns(*agg_exprs))
        if agg_exprs
        else df.select(*keys).distinct()
    )


def aggregate_hot_keys(
    df: DataFrame, keys: Sequence[str], specs: Sequence[AggregateSpec]
) -> DataFrame:
    """Compute the result of ``aggregate`` for a DataFrame that contains only hot keys."""
    integer_cols = {
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    }
    bitmap_cols = {
        column: feature_name(keys, column, agg)
        for column, agg in specs
        if agg == "unique" and column in integer_cols
    }
    other_specs = [
        (column, agg)
        for column, agg in specs
        if agg != "median" and not (agg == "unique" and column in bitmap_cols)
    ]
    result = _group_and_aggregate(
        df, keys, other_specs, _ALGEBRAIC_AGGREGATES | {"unique": "count(DISTINCT {})"}
    )
    if bitmap_cols:
        distinct_counts = bitmap_cardinalities(
            to_bitmaps(unpivot_columns(df, keys, list(bitmap_cols)), keys),
            keys,
            list(bitmap_cols.values()),
        )
        result = result.join(distinct_counts, list(keys), "left").fillna(
            0, list(bitmap_cols.values())
        )
    for column in (column for column, agg in specs if agg == "median"):
        result = result.join(
            _range_partitioned_median(df, keys, column), list(keys), "left"
        )
    return result


def _range_partitioned_median(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Compute the exact median per key from cumulative counts of its distinct values, at any cardinality."""
    histogram = (
        df.where(f"{column} IS NOT NULL")
        .groupBy(*keys, expr(f"{column} AS _value"))
        .count()
    )
    cumulative_counts = with_running_total(histogram, "count", ["_value"], within=keys)
    median_rows = cumulative_counts.where(
        "2 * running_total >= total AND 2 * (running_total - count) <= total"
    )
    return median_rows.groupBy(*keys).agg(
        expr(f"avg(double(_value)) AS {feature_name(keys, column, 'median')}")
    )
