"""Size-based heuristics for broadcasting, partitioning and materialization. They affect plans, not results."""

from itertools import accumulate

from pyspark.sql import DataFrame

from clicktraits.session import get_shuffle_partitions
from clicktraits.sources.scratch import materialize

# Roughly 500,000 click records in Parquet.
_INPUT_BYTES_PER_TASK = 4 << 20
_MAX_TASKS = 100_000


def _plan_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``. Reliable for table scans, but far too high after a join."""
    return _plan_size_bytes(rows._jdf.queryExecution().optimizedPlan())


def broadcast_threshold(rows: DataFrame) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return _get_sql_conf(rows).autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    return estimated_bytes(rows) <= broadcast_threshold(rows)


def broadcastable_groups(rows: DataFrame, group_col: str) -> list[int] | None:
    """Return the smallest groups that together fit the broadcast threshold, or None if the whole DataFrame fits.

    ``group_col`` must have low cardinality.
    """
    size = estimated_bytes(rows)
    threshold = broadcast_threshold(rows)
    if size <= threshold:
        return None
    counts = (
        sorted(rows.groupBy(group_col).count().collect(), key=lambda row: row[::-1])
        if threshold > 0
        else []
    )
    totals = list(accumulate(count for _, count in counts))
    return [
        group
        for (group, _), total in zip(counts, totals, strict=True)
        if size * total <= threshold * totals[-1]
    ]


def _input_sizes(rows: DataFrame) -> list[int]:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [_plan_size_bytes(leaves.apply(index)) for index in range(leaves.size())]


def _has_small_inputs(rows: DataFrame) -> bool:
    """Return whether the inputs of ``rows`` total at most a quarter of ``spark.sql.files.maxPartitionBytes``."""
    return 4 * sum(_input_sizes(rows)) <= _get_sql_conf(rows).filesMaxPartitionBytes()


def materialize_for_reuse(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for repeated reads, unless the inputs are small enough that recomputing is cheaper."""
    return rows if _has_small_inputs(rows) else materialize(rows)


def partition_count(rows: DataFrame) -> int:
    """Return the shuffle partition count for ``rows`` when Spark will not coalesce partitions, e.g. in cached plans."""
    spark = rows.sparkSession
    configured = get_shuffle_partitions(spark)
    return (
        min(configured, spark.sparkContext.defaultParallelism)
        if _has_small_inputs(rows)
        else configured
    )


def task_count(rows: DataFrame) -> int:
    """Return ``partition_count``, increased as needed to bound the bytes per task from the largest input table."""
    unknown_size = _get_sql_conf(rows).defaultSizeInBytes()
    max_input_size = max(
        (size for size in _input_sizes(rows) if size < unknown_size), default=0
    )
    return max(
        partition_count(rows), min(max_input_size // _INPUT_BYTES_PER_TASK, _MAX_TASKS)
    )


def repartition_by_key(
    rows: DataFrame, *keys: str, like: DataFrame | None = None
) -> DataFrame:
    """Repartition ``rows`` by ``keys`` before an operation that expands them or buffers them in memory.

    Spark coalesces partitions by compressed size, a poor predictor of their expanded size. Unless the input is
    small, the partition count is therefore set to the ``task_count`` of ``rows``, or of ``like`` if given.
    """
    source = rows if like is None else like
    return (
        rows.repartition(*keys)
        if _has_small_inputs(source)
        else rows.repartition(task_count(source), *keys)
    )


def repartition_small_scan(rows: DataFrame, *id_cols: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. ``id_cols`` should identify a row."""
    if not _has_small_inputs(rows):
        return rows
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *id_cols)
