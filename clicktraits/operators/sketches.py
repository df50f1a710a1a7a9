"""Approximate aggregates. Sketches have a fixed size and are merged map-side, so they are unaffected by skew."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from clicktraits.functions.sql import to_columns, literal, stack
from clicktraits.operators.aggregates import feature_name

# HyperLogLog with 2**13 registers has a standard error of about 1%, and is nearly exact for a few hundred values.
HLL_PRECISION = 13

# The relative rank error of an approximate median is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 1000

# Number of intermediate groups used to merge frequent-item sketches before the final merge.
_MERGE_GROUPS = 256


def approx_distincts(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Compute the exact row count and approximate distinct counts of ``value_cols`` per key.

    Output columns follow the same naming convention as ``aggregate``.
    """
    estimate_exprs = (
        f"hll_sketch_estimate(hll_sketch_agg({column}, {HLL_PRECISION})) AS {feature_name(keys, column, 'unique')}"
        for column in value_cols
    )
    return df.groupBy(*keys).agg(
        *to_columns(f"count(1) AS {feature_name(keys, '', 'size')}", *estimate_exprs)
    )


def build_distinct_sketches(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ``row_count`` and a HyperLogLog ``sketch`` of ``value_col`` (at most a few kilobytes) per key."""
    sketch_expr = f"hll_sketch_agg({value_col}, {HLL_PRECISION}) AS sketch"
    return df.groupBy(*keys).agg(*to_columns("count(1) AS row_count", sketch_expr))


def merge_distinct_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``build_distinct_sketches`` output, to roll up to coarser keys or incrementally update stored sketches."""
    return sketches.groupBy(*keys).agg(
        *to_columns("sum(row_count) AS row_count", "hll_union_agg(sketch) AS sketch")
    )


def approx_medians(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Compute ``row_count`` and an approximate ``{column}_median`` (always an observed value) per non-null key."""
    median_exprs = (
        f"approx_percentile({column}, 0.5, {MEDIAN_ACCURACY}) AS {column}_median"
        for column in value_cols
    )
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(*to_columns("count(1) AS row_count", *median_exprs))
    )


def frequent_values(
    df: DataFrame, features: Sequence[str], min_support: float
) -> DataFrame:
    """Find values with a relative frequency of at least ``min_support``, in a single pass.

    Returns ``feature, token, estimate, total``. Sketches are sized to keep the error below ``min_support / 20``, so
    filtering at ``0.75 * min_support`` gives no false negatives and includes no value below ``min_support / 2``.
    """
    max_tracked = math.ceil(80 / min_support)
    top_k = math.ceil(2 / min_support)
    partial_sketches = (
        df.selectExpr(*features, f"spark_partition_id() % {_MERGE_GROUPS} AS _group")
        .groupBy("_group")
        .agg(
            *to_columns(
                "count(1) AS total",
                *(
                    f"approx_top_k_accumulate({name}, {max_tracked}) AS {name}"
                    for name in features
                ),
            )
        )
    )
    feature_sketches = (
        partial_sketches.selectExpr(
            "total",
            stack({"feature": literal(name), "summary": name} for name in features),
        )
        .groupBy("feature")
        .agg(
            *to_columns(
                "sum(total) AS total",
                f"approx_top_k_combine(summary, {max_tracked}) AS summary",
            )
        )
    )
    items = feature_sketches.selectExpr(
        "feature", "total", f"inline(approx_top_k_estimate(summary, {top_k}))"
    )
    frequent_items = items.where(f"count >= {literal(0.75 * min_support)} * total")
    return frequent_items.selectExpr(
        "feature", "string(item) AS token", "count AS estimate", "total"
    )
