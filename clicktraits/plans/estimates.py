"""Approximate statistics in bounded memory, for logs where exact computation is too expensive."""

from pyspark.sql import DataFrame, SparkSession

from clicktraits.functions.cleaning import day_to_week
from clicktraits.operators.sketches import (
    approx_distincts,
    approx_medians,
    build_distinct_sketches,
    frequent_values,
    merge_distinct_sketches,
)
from clicktraits.plans.click_data import USER_KEY, ClickData, join_and_fill_missing
from clicktraits.schema import EMBEDDING_CHANNELS, DISTINCT_COUNT_COLUMNS
from clicktraits.sources.scratch import create_scratch_folder
from clicktraits.sources.tables import read_table, write_table

# The week number under which an advertiser's totals are reported.
ALL_WEEKS = 0


def approx_user_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's exact click count and six approximate distinct counts, all -1 for users with no clicks."""
    data = ClickData.load(spark, data_dir)
    estimates = data.hot_users.reduce(
        data.log,
        lambda clicks: approx_distincts(clicks, USER_KEY, DISTINCT_COUNT_COLUMNS),
    )
    return join_and_fill_missing(data.users.select("user_id"), estimates)


def weekly_audiences(clicks: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of distinct users per advertiser and week."""
    weekly_clicks = clicks.selectExpr(
        "advertiser_id", f"{day_to_week('time')} AS week", "user_id"
    )
    return build_distinct_sketches(weekly_clicks, ["advertiser_id", "week"], "user_id")


def reach_report(weekly_sketches: DataFrame) -> DataFrame:
    """Report each advertiser's weekly and overall clicks and estimated distinct users from ``weekly_audiences``."""
    overall_sketches = merge_distinct_sketches(
        weekly_sketches, ["advertiser_id"]
    ).selectExpr("*", f"{ALL_WEEKS}L AS week")
    return weekly_sketches.unionByName(overall_sketches).selectExpr(
        "advertiser_id",
        "week",
        "row_count AS click_count",
        "hll_sketch_estimate(sketch) AS reach",
    )


def approx_advertiser_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``weekly_audiences`` sketches and report reach. Use ``merge_distinct_sketches`` to add later deliveries."""
    weekly_sketches = weekly_audiences(ClickData.load(spark, data_dir).log)
    return reach_report(
        write_table(
            weekly_sketches,
            output_dir or create_scratch_folder(spark),
            "weekly_audiences",
        )
    )


def approx_creative_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each creative's click count and approximate median day and ``click_times`` from the raw log."""
    medians = approx_medians(
        read_table(spark, data_dir, "click_log"),
        ["creative_id"],
        ["time", "click_times"],
    )
    return medians.withColumnRenamed("row_count", "click_count")


def approx_frequent_tokens(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Return the tokens that make up at least ``min_share`` of an ID column, with their estimated click counts."""
    frequent_tokens = frequent_values(
        ClickData.load(spark, data_dir).log, EMBEDDING_CHANNELS, min_share
    )
    return frequent_tokens.withColumnsRenamed(
        {"estimate": "click_estimate", "total": "total_clicks"}
    )
