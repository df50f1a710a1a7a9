"""Streaming computation of dense user features.

Exact distinct counts require tracking every value seen for each user. A per-user set would put all of a bot's values
in one state row, and streaming deduplication would send all duplicates of a value to one task. The values are
therefore stored as table rows. Each micro-batch is deduplicated, then anti-joined against the stored rows of only
the users in that batch.
"""

from pyspark.sql import DataFrame, SparkSession

from clicktraits.functions.sql import to_columns, stack
from clicktraits.incremental.users import user_table
from clicktraits.operators.aggregates import feature_name
from clicktraits.operators.joins import join_grouped_features
from clicktraits.plans.click_data import USER_KEY
from clicktraits.schema import DISTINCT_COUNT_COLUMNS, MISSING
from clicktraits.sources import files
from clicktraits.sources.keyed_table import BatchId, KeyedTable
from clicktraits.sources.scratch import create_scratch_folder
from clicktraits.streaming.clicks import ClickStream, MicroBatch, RunningJob, start

_SEEN_VALUE_KEY = ["user_id", "column_no", "value"]
_SIZE_COLUMN = feature_name(USER_KEY, "", "size")
_SUM, _MEAN, _STD = (
    feature_name(USER_KEY, "click_times", agg) for agg in ("sum", "mean", "std")
)
_DISTINCT_COUNT_FEATURES = [
    feature_name(USER_KEY, column, "unique") for column in DISTINCT_COUNT_COLUMNS
]


def _find_unseen_values(seen_table: KeyedTable, batch: MicroBatch) -> DataFrame:
    unpivot_expr = stack(
        {"column_no": str(index), "value": name}
        for index, name in enumerate(DISTINCT_COUNT_COLUMNS)
    )
    clicks = batch.listed_events(DISTINCT_COUNT_COLUMNS)
    distinct_df = batch.hot_users.reduce(
        clicks, lambda df: df.selectExpr("user_id", unpivot_expr).distinct()
    )
    return (
        distinct_df.join(
            seen_table.rows_of(batch.active_users), _SEEN_VALUE_KEY, "left_anti"
        )
        if seen_table.exists()
        else distinct_df
    )


def _update_profiles(
    profile_table: KeyedTable, batch: MicroBatch, unseen_df: DataFrame
) -> DataFrame:
    """Return updated profiles for the users in ``batch``.

    All running totals are integers, so the result does not depend on batch boundaries.
    """
    click_aggs = to_columns(
        f"count(1) AS {_SIZE_COLUMN}",
        f"sum(click_times) AS {_SUM}",
        "sum(CAST(click_times AS DECIMAL(19, 0)) * click_times) AS _squares",
    )
    distinct_count_aggs = to_columns(
        *(
            f"count_if(column_no = {index}) AS {name}"
            for index, name in enumerate(_DISTINCT_COUNT_FEATURES)
        )
    )
    increments_df = (
        batch.listed_events(["click_times"]).groupBy("user_id").agg(*click_aggs)
    )
    increments_df = increments_df.join(
        unseen_df.groupBy("user_id").agg(*distinct_count_aggs), "user_id", "left"
    )
    total_exprs = {name: f"coalesce({name}, 0)" for name in increments_df.columns[1:]}
    if profile_table.exists():
        existing_df = profile_table.rows_of(batch.active_users).selectExpr(
            "user_id", "struct(*) AS stored"
        )
        increments_df = join_grouped_features(increments_df, existing_df, "user_id")
        total_exprs = {
            name: f"{expr} + coalesce(stored.{name}, 0)"
            for name, expr in total_exprs.items()
        }

    variance_expr = f"double({_SIZE_COLUMN} * _squares - CAST({_SUM} AS DECIMAL(19, 0)) * {_SUM}) / {_SIZE_COLUMN} / ({_SIZE_COLUMN} - 1)"
    return increments_df.selectExpr(
        "user_id", *(f"{expr} AS {name}" for name, expr in total_exprs.items())
    ).selectExpr(
        "user_id",
        _SIZE_COLUMN,
        *_DISTINCT_COUNT_FEATURES,
        _SUM,
        f"{_SUM} / {_SIZE_COLUMN} AS {_MEAN}",
        f"IF({_SIZE_COLUMN} > 1, sqrt({variance_expr}), {MISSING}) AS {_STD}",
        "_squares",
    )


def start_user_profiles(
    stream: ClickStream, folder: str, interval: str | None = None
) -> RunningJob:
    """Start the ``stream_user_profile`` job, storing its tables and checkpoint in ``folder``."""
    profile_table = user_table(stream.spark, folder)
    seen_table = KeyedTable(
        stream.spark, files.join(folder, "seen_values"), _SEEN_VALUE_KEY
    )

    def write_batch(clicks: DataFrame, batch_id: BatchId) -> None:
        batch = MicroBatch(stream, clicks)
        # Values are tagged with the batch that first saw them, so a failure between the two commits is safe to retry.
        if not seen_table.has(batch_id):
            seen_table.append(
                _find_unseen_values(seen_table, batch).selectExpr(
                    "*", f"{batch_id.number}L AS batch_no"
                ),
                batch_id,
            )
        unseen_df = seen_table.rows_of(batch.active_users).where(
            f"batch_no = {batch_id.number}"
        )
        profile_table.upsert(
            _update_profiles(profile_table, batch, unseen_df), batch_id
        )

    return start(stream.clicks, profile_table, write_batch, folder, interval)


def stream_user_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the ten dense features for each listed user with at least one click so far."""
    return start_user_profiles(
        ClickStream(spark, data_dir), output_dir or create_scratch_folder(spark)
    ).result()
