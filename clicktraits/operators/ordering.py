"""Operators with explicit ordering: first and top-N rows per key, consecutive row numbers and running totals."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from clicktraits.functions.sql import to_columns, listed
from clicktraits.operators.sizing import repartition_by_key, partition_count
from clicktraits.operators.skew import HotKeys
from clicktraits.session import cached
from clicktraits.sources.scratch import (
    create_local_table,
    materialize,
    materialize_summary,
)

# The lower 33 bits of monotonically_increasing_id() hold the row's position within its partition.
_POSITION_IN_PARTITION = f"monotonically_increasing_id() & {(1 << 33) - 1}"
_RANK = "_before + _row - _first_row"

_CANDIDATE_POOLS = 1024


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the first row per key by ``order_by``, with optional named aggregates over all of the key's rows.

    Map-side partial aggregation means that a hot key shuffles only one row per task.
    """
    fields = [
        *order_by,
        *(name for name in rows.columns if name not in (*keys, *order_by)),
    ]
    agg_exprs = (f"{expr} AS {name}" for name, expr in aggregates.items())
    first_rows = rows.groupBy(*keys).agg(
        *to_columns(f"min(struct({listed(fields)})) AS _first", *agg_exprs)
    )
    return first_rows.selectExpr(*keys, "_first.*", *aggregates)


def first_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, with their 0-based position in ``pos``.

    Only the first ``limit`` rows of any subset can appear in the result. For hot keys, the limit is therefore
    applied within each input task, then within buckets of tasks, before the final per-key ranking.
    """

    def limit_per_group(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        rank_expr = f"row_number() OVER (PARTITION BY {listed(group_cols)} ORDER BY {listed(order_by)}) AS _rank"
        return df.selectExpr("*", rank_expr).where(f"_rank <= {limit}")

    hot_keys = HotKeys(rows, keys) if hot_keys is None else hot_keys
    candidates, hot_rows = hot_keys.split(rows)
    if hot_rows is not None:
        bucketed = hot_rows.selectExpr(
            "*", f"spark_partition_id() % {_CANDIDATE_POOLS} AS _pool"
        )
        candidates = candidates.unionByName(
            limit_per_group(bucketed, [*keys, "_pool"]).drop("_pool", "_rank")
        )
    return limit_per_group(repartition_by_key(candidates, *keys), keys).selectExpr(
        *rows.columns, "_rank - 1 AS pos"
    )


def _global_offsets(sizes: DataFrame) -> DataFrame:
    """Compute run offsets on the driver and broadcast them. Safe to collect, as there is one run per partition."""
    runs = sorted(sizes.collect())
    *starts, total = accumulate((size for *_, size in runs), initial=0)
    offsets = [
        (run, first_row, start, total)
        for (run, first_row, _), start in zip(runs, starts, strict=True)
    ]
    schema = (
        "_run STRUCT<_slice: INT>, _first_row BIGINT, _before BIGINT, _total BIGINT"
    )
    return broadcast(create_local_table(sizes.sparkSession, offsets, schema))


def _group_offsets(sizes: DataFrame, within: Sequence[str]) -> DataFrame:
    """Compute run offsets within each group using window functions.

    A group has at most one run per partition, so the windows stay small regardless of the number of groups.
    """
    partition = f"PARTITION BY {listed(f'_run.{name}' for name in within)}"
    offset_expr = (
        f"sum(_size) OVER ({partition} ORDER BY _run._slice) - _size AS _before"
    )
    return materialize_summary(
        sizes.selectExpr(
            "_run",
            "_first_row",
            offset_expr,
            f"sum(_size) OVER ({partition}) AS _total",
        )
    )


@contextmanager
def _range_partition_with_offsets(
    rows: DataFrame, order_by: Sequence[str], within: Sequence[str], weight: str
) -> Iterator[DataFrame]:
    """Range-partition and sort ``rows``, adding each group's cumulative offset from preceding partitions.

    ``_run`` identifies a group's rows within one partition. Also adds ``_row`` (position in the partition),
    ``_first_row`` (the run's first position), ``_before`` (the group's sum of ``weight`` before the run) and
    ``_total`` (the group's total weight). A lost partition is recomputed with the same range bounds, so the offsets
    stay valid.
    """
    sort_cols = to_columns(*within, *order_by)
    ordered = rows.repartitionByRange(
        partition_count(rows), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    run_expr = f"struct({listed(['spark_partition_id() AS _slice', *within])}) AS _run"
    with cached(
        ordered.selectExpr("*", run_expr, f"{_POSITION_IN_PARTITION} AS _row")
    ) as runs:
        sizes = runs.groupBy("_run").agg(
            *to_columns("min(_row) AS _first_row", f"sum({weight}) AS _size")
        )
        yield runs.join(
            _group_offsets(sizes, within) if within else _global_offsets(sizes), "_run"
        )


@contextmanager
def ordinal_scope(
    rows: DataFrame, order_by: Sequence[str], name: str, within: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Yield ``rows`` with consecutive 0-based row numbers in ``name``. Write the result inside the ``with`` block.

    Each task processes only one range of rows. The ``order_by`` expressions must define a total order. Numbering
    restarts for each ``within`` group; without ``within``, the partitions are in row number order.
    """
    with _range_partition_with_offsets(rows, order_by, within, "1") as partitioned:
        yield partitioned.selectExpr(*rows.columns, f"{_RANK} AS {name}")


def with_ordinal(
    rows: DataFrame, order_by: Sequence[str], name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add row numbers using ``ordinal_scope`` and materialize the result."""
    with ordinal_scope(rows, order_by, name, within) as ranked:
        return materialize(ranked)


def with_running_total(
    rows: DataFrame, weight: str, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add the ``running_total`` and ``total`` of ``weight``, using range partitioning as in ``ordinal_scope``."""
    running_total_expr = f"_before + sum({weight}) OVER (PARTITION BY _run ORDER BY _row) AS running_total"
    with _range_partition_with_offsets(rows, order_by, within, weight) as partitioned:
        return materialize(
            partitioned.selectExpr(*rows.columns, running_total_expr, "_total AS total")
        )


def with_window_position(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the ``with_position`` columns using a window. For non-hot keys, as one task sorts all of a key's rows."""
    partition = f"PARTITION BY {listed(keys)}"
    position_expr = (
        f"row_number() OVER ({partition} ORDER BY {listed(order_by)}) - 1L AS pos"
    )
    return rows.selectExpr("*", position_expr, f"count(1) OVER ({partition}) AS length")


@contextmanager
def range_position_scope(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield ``rows`` with the ``with_position`` columns. Write the result inside the ``with`` block.

    Intended for hot keys: each task processes only one range of a key's rows.
    """
    with _range_partition_with_offsets(rows, order_by, keys, "1") as partitioned:
        yield partitioned.selectExpr(
            *rows.columns, f"{_RANK} AS pos", "_total AS length"
        )


def with_position(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add ``pos`` (the 0-based position within the key by ``order_by``) and ``length`` (the key's row count)."""
    regular_rows, hot_rows = (
        HotKeys(rows, keys) if hot_keys is None else hot_keys
    ).split(rows)
    regular_ranked = with_window_position(regular_rows, keys, order_by)
    if hot_rows is None:
        return regular_ranked
    with range_position_scope(hot_rows, keys, order_by) as hot_ranked:
        return regular_ranked.union(materialize(hot_ranked))
