"""Streaming jobs that maintain running totals. Each micro-batch upserts only the rows that changed.

Aggregates over clicks alone use Spark's state store. Those that need a join keep their state in the output table
instead: a streaming query's plan is fixed at startup, whereas each micro-batch can split its own hot keys.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from clicktraits.functions.cleaning import day_to_week
from clicktraits.functions.sql import to_columns
from clicktraits.operators.encoding import (
    unpivot_events,
    class_counts,
    with_pivot_names,
)
from clicktraits.plans.click_data import ClickData
from clicktraits.plans.encodings import with_folds
from clicktraits.plans.preparation import first_clicks
from clicktraits.schema import PIVOT_COLUMNS, TARGETS
from clicktraits.settings import ENCODING_FOLDS
from clicktraits.sources.keyed_table import BatchId, KeyedTable
from clicktraits.sources.scratch import materialize_summary, create_scratch_folder
from clicktraits.streaming.clicks import ClickStream, MicroBatch, RunningJob, start


def _start_running_totals(
    stream: ClickStream,
    count: Callable[[ClickData], DataFrame],
    key: Sequence[str],
    folder: str,
    interval: str | None,
    maxima: Sequence[str] = (),
) -> RunningJob:
    """Start a job that aggregates each micro-batch with ``count`` and merges the result into the stored totals.

    Existing rows are looked up by the first ``key`` column. Aggregates in ``maxima`` keep the maximum, and the
    rest are summed.
    """
    table = KeyedTable(stream.spark, folder, key)

    def build_merge_expr(name: str) -> str:
        return (
            f"greatest({name}, stored.{name})"
            if name in maxima
            else f"{name} + coalesce(stored.{name}, 0)"
        )

    def write_batch(clicks: DataFrame, batch_id: BatchId) -> None:
        totals_df = count(MicroBatch(stream, clicks))
        if table.exists():
            increments_df = materialize_summary(totals_df)
            existing_df = table.rows_of(
                increments_df.select(key[0]).distinct()
            ).selectExpr(*key, "struct(*) AS stored")
            exprs = (
                name if name in key else f"{build_merge_expr(name)} AS {name}"
                for name in increments_df.columns
            )
            totals_df = increments_df.join(existing_df, list(key), "left").selectExpr(
                *exprs
            )
        table.upsert(totals_df, batch_id)

    return start(stream.clicks, table, write_batch, folder, interval)


def _compute_class_counts(batch: ClickData) -> DataFrame:
    unpivoted_df = unpivot_events(
        with_folds(batch.log, batch, "inner"), PIVOT_COLUMNS, ["fold", *TARGETS]
    )
    return with_pivot_names(class_counts(unpivoted_df, ENCODING_FOLDS), PIVOT_COLUMNS)


def _compute_daily_counts(batch: ClickData) -> DataFrame:
    return batch.log.groupBy("time", "industry").agg(
        *to_columns(
            "count(1) AS click_count",
            "sum(click_times) AS click_times_sum",
            f"count_if(time >= 1 AND delivery > {day_to_week('time')}) AS late_count",
            "max(delivery) AS last_delivery",
        )
    )


def start_first_clicks(
    stream: ClickStream, folder: str, interval: str | None = None
) -> RunningJob:
    """Start the ``stream_first_clicks`` job, storing its table and checkpoint in ``folder``."""
    table = KeyedTable(stream.spark, folder, ["user_id", "creative_id"])
    return start(
        first_clicks(stream.clicks.drop("delivery")),
        table,
        table.upsert,
        folder,
        interval,
    )


def start_class_counts(
    stream: ClickStream, folder: str, interval: str | None = None
) -> RunningJob:
    """Start the ``stream_class_counts`` job, storing its table and checkpoint in ``folder``."""
    return _start_running_totals(
        stream,
        _compute_class_counts,
        ["pivot_value", "pivot_name", "fold"],
        folder,
        interval,
    )


def start_daily_counts(
    stream: ClickStream, folder: str, interval: str | None = None
) -> RunningJob:
    """Start the ``stream_daily_counts`` job, storing its table and checkpoint in ``folder``."""
    return _start_running_totals(
        stream,
        _compute_daily_counts,
        ["time", "industry"],
        folder,
        interval,
        maxima=["last_delivery"],
    )


def stream_first_clicks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the earliest click per user and creative, updated when an earlier click arrives late."""
    return start_first_clicks(
        ClickStream(spark, data_dir), output_dir or create_scratch_folder(spark)
    ).result()


def stream_class_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the click counts per pivot value, fold and class that are used for target encoding."""
    return start_class_counts(
        ClickStream(spark, data_dir), output_dir or create_scratch_folder(spark)
    ).result()


def stream_daily_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return total and late click counts per day and industry. Late-arriving rows update earlier days."""
    return start_daily_counts(
        ClickStream(spark, data_dir), output_dir or create_scratch_folder(spark)
    ).result()
