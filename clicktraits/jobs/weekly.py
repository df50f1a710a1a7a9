"""Weekly per-user summaries for computing the dense features of any week range without rereading the clicks.

A summary holds integer totals and the distinct values of each counted column, so summaries can be merged exactly.
A user may therefore have several for one week: a hot user's is stored in parts, and late-arriving data is appended.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from clicktraits.functions.cleaning import day_to_week
from clicktraits.functions.sql import to_columns
from clicktraits.operators.aggregates import feature_name
from clicktraits.operators.bitmaps import (
    unpivot_columns,
    bitmap_cardinalities,
    to_bitmaps,
)
from clicktraits.operators.skew import HotKeys
from clicktraits.plans.click_data import USER_KEY, ClickData
from clicktraits.schema import DISTINCT_COUNT_COLUMNS, MISSING
from clicktraits.sources import files
from clicktraits.sources.scratch import create_scratch_folder
from clicktraits.sources.tables import (
    read_table,
    read_table_stats,
    table_path,
    write_table,
)

SUMMARY_TABLE = "weekly_summaries"

_TOTAL_AGGS = {
    "clicks": "count(1)",
    "click_times_sum": "sum(click_times)",
    "click_times_squares": "sum(CAST(click_times AS DECIMAL(19, 0)) * click_times)",
}
_SET_AGGS = {
    f"{name}_values": f"sort_array(collect_set({name}))"
    for name in DISTINCT_COUNT_COLUMNS
}
_DISTINCT_COUNT_COLUMNS = [
    feature_name(USER_KEY, name, "unique") for name in DISTINCT_COUNT_COLUMNS
]

_VARIANCE_NUMERATOR = "double(clicks * click_times_squares - CAST(click_times_sum AS DECIMAL(19, 0)) * click_times_sum)"
_PROFILE_EXPRS = (
    f"clicks AS {feature_name(USER_KEY, '', 'size')}",
    *_DISTINCT_COUNT_COLUMNS,
    f"click_times_sum AS {feature_name(USER_KEY, 'click_times', 'sum')}",
    f"click_times_sum / clicks AS {feature_name(USER_KEY, 'click_times', 'mean')}",
    f"IF(clicks > 1, sqrt({_VARIANCE_NUMERATOR} / clicks / (clicks - 1)), {MISSING}) AS {feature_name(USER_KEY, 'click_times', 'std')}",
)


def summarize_weeks(data: ClickData) -> DataFrame:
    """Summarize the clicks of each user in the user table by ``week``, which is -1 for clicks with a missing day."""

    def summarize(clicks: DataFrame, salt_expr: str) -> DataFrame:
        grouped = clicks.groupBy(
            "user_id",
            *to_columns(f"{day_to_week('time')} AS week", f"{salt_expr} AS part"),
        )
        return grouped.agg(
            *to_columns(
                *(
                    f"{expr} AS {name}"
                    for name, expr in (_TOTAL_AGGS | _SET_AGGS).items()
                )
            )
        ).drop("part")

    regular_clicks, hot_clicks = data.hot_users.split(
        data.events([*DISTINCT_COUNT_COLUMNS, "click_times"])
    )
    summaries = summarize(data.listed(regular_clicks.repartition(*USER_KEY)), "0")
    if hot_clicks is None:
        return summaries
    return summaries.union(
        summarize(hot_clicks, f"pmod(hash(creative_id), {data.hot_users.tasks})")
    )


def write_summaries(data: ClickData, folder: str) -> DataFrame:
    """Write the summaries of ``data`` partitioned by week, superseding earlier ones and their appended deliveries."""
    return write_table(
        summarize_weeks(data), folder, SUMMARY_TABLE, ["week"], measures=()
    )


def _delivery_marker_path(folder: str, place: int) -> str:
    """Return the path of the marker naming a delivery table. It is inside the base table, so an overwrite clears it."""
    return files.join(table_path(folder, SUMMARY_TABLE), f"_added_{place}.json")


def _list_delivery_tables(spark: SparkSession, folder: str) -> list[str]:
    if not read_table_stats(spark, folder, SUMMARY_TABLE):
        raise FileNotFoundError(f"{folder} holds no completely stored weekly summaries")
    names = []
    while marker := files.read_json(spark, _delivery_marker_path(folder, len(names))):
        names.append(marker["table"])
    return names


def append_delivery(delivery: ClickData, folder: str, number: int) -> None:
    """Append the summaries of a batch of clicks, for new or existing weeks, without reading or rewriting stored ones.

    A delivery is committed only once it is fully written, and an already committed ``number`` is skipped, so loads
    are idempotent. Loads must not run concurrently.
    """
    spark = delivery.users.sparkSession
    name = f"{SUMMARY_TABLE}_of_delivery_{number}"
    if name not in (committed := _list_delivery_tables(spark, folder)):
        write_table(summarize_weeks(delivery), folder, name, ["week"], measures=())
        files.write_json(
            spark, _delivery_marker_path(folder, len(committed)), {"table": name}
        )


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Union the base summaries with all committed deliveries. A filter on ``week`` prunes each table's partitions."""
    names = SUMMARY_TABLE, *_list_delivery_tables(spark, folder)
    return reduce(
        DataFrame.unionByName, (read_table(spark, folder, name) for name in names)
    )


def _aggregate_per_user(
    summaries: DataFrame, keys: list[str], count: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Sum the totals of ``summaries`` and ``count`` their values, grouped by ``keys`` and partitioned by user.

    A regular user's values are shuffled as arrays, before exploding. A hot user's are spread over all tasks.
    """

    def explode_values(df: DataFrame) -> DataFrame:
        value_sets = unpivot_columns(
            df, ["user_id", "week"], _SET_AGGS, "ARRAY<BIGINT>"
        )
        return value_sets.selectExpr(
            "user_id", "week", "column_no", "explode(value) AS value"
        )

    counts = HotKeys(explode_values(summaries), USER_KEY).reduce(
        summaries, lambda df: count(explode_values(df))
    )
    combined = counts.unionByName(
        summaries.select(*keys, *_TOTAL_AGGS), allowMissingColumns=True
    ).repartition(*USER_KEY)
    return combined.groupBy(*keys).agg(
        *to_columns(
            *(
                f"coalesce(sum({name}), 0) AS {name}"
                for name in (*_TOTAL_AGGS, *_DISTINCT_COUNT_COLUMNS)
            )
        )
    )


def build_cumulative_snapshots(summaries: DataFrame) -> DataFrame:
    """For each user and week with clicks, return ``week_clicks`` and cumulative dense features through that week."""

    def count_new_values(values: DataFrame) -> DataFrame:
        first_seen = values.groupBy("user_id", "column_no", "value").agg(
            *to_columns("min(week) AS week")
        )
        count_exprs = (
            f"count_if(column_no = {i}) AS {name}"
            for i, name in enumerate(_DISTINCT_COUNT_COLUMNS)
        )
        return first_seen.groupBy("user_id", "week").agg(*to_columns(*count_exprs))

    running_sums = (
        f"sum({name}) OVER (PARTITION BY user_id ORDER BY week) AS {name}"
        for name in (*_TOTAL_AGGS, *_DISTINCT_COUNT_COLUMNS)
    )
    weekly = _aggregate_per_user(summaries, ["user_id", "week"], count_new_values)
    cumulative = weekly.selectExpr(
        "user_id", "week", "clicks AS week_clicks", *running_sums
    )
    return cumulative.selectExpr("user_id", "week", "week_clicks", *_PROFILE_EXPRS)


def build_profiles_for_weeks(
    summaries: DataFrame, first_week: int, last_week: int
) -> DataFrame:
    """Compute dense features over an inclusive week range, for users with clicks in it. Other weeks are not read."""

    def count_distinct(values: DataFrame) -> DataFrame:
        return bitmap_cardinalities(
            to_bitmaps(values, USER_KEY), USER_KEY, _DISTINCT_COUNT_COLUMNS
        )

    in_range = summaries.where(f"week BETWEEN {first_week} AND {last_week}")
    return _aggregate_per_user(in_range, ["user_id"], count_distinct).selectExpr(
        "user_id", *_PROFILE_EXPRS
    )


def weekly_profile_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the weekly summaries, and use them to compute each user's dense features as of the end of each week."""
    return build_cumulative_snapshots(
        write_summaries(
            ClickData.load(spark, data_dir), output_dir or create_scratch_folder(spark)
        )
    )
