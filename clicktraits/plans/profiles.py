"""Exact aggregate features of users, creatives and advertisers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clicktraits.functions.cleaning import finite_or_null
from clicktraits.functions.sql import to_columns, literal, stack
from clicktraits.operators.aggregates import AggregateSpec, aggregate
from clicktraits.operators.joins import attach_features, join_grouped_features
from clicktraits.operators.scaling import standardize
from clicktraits.operators.sequences import sequence_name, collect_full_sequences
from clicktraits.operators.skew import HotKeys
from clicktraits.plans.click_data import PROFILE_COLUMNS, USER_KEY, ClickData
from clicktraits.schema import MISSING, SPLITS
from clicktraits.sources.scratch import materialize
from clicktraits.sources.tables import read_table

ROW_COUNT_SPEC = ("", "size")


def aggregate_log(
    data: ClickData, keys: Sequence[str], specs: Sequence[AggregateSpec]
) -> DataFrame:
    """Group the enriched log by ``keys`` and compute the aggregates in ``specs``."""
    hot_keys = HotKeys(
        data.sample, keys, enrich=lambda sample: data.having(sample, keys)
    )
    return aggregate(data.log, keys, specs, hot_keys)


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten dense features of click volume and diversity per user. All are -1 for users without clicks."""
    return (
        ClickData.load(spark, data_dir).profiles().select("user_id", *PROFILE_COLUMNS)
    )


def standardize_dense_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ``user_profile`` to z-scores, using statistics computed over train and test users combined."""
    return standardize(materialize(user_profile(spark, data_dir)), PROFILE_COLUMNS)


def split_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure train/test drift by comparing each dense feature's mean and standard deviation across splits.

    ``shift`` is the difference in means divided by the standard deviation over all users, which equals the shift in
    the standardized model input.
    """
    stack_expr = stack(
        {"feature": literal(name), "value": f"double({name})"}
        for name in PROFILE_COLUMNS
    )
    moment_exprs = (
        f"{function}(IF(split = '{split}', value, NULL)) AS {split}_{name}"
        for split in SPLITS
        for function, name in (("avg", "mean"), ("stddev_pop", "std"))
    )
    features = (
        ClickData.load(spark, data_dir)
        .profiles()
        .selectExpr("split", stack_expr)
        .groupBy("feature")
    )
    return features.agg(
        *to_columns(*moment_exprs, "stddev_pop(value) AS deviation")
    ).selectExpr(
        "* EXCEPT (deviation)", "try_divide(test_mean - train_mean, deviation) AS shift"
    )


def user_click_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user count, min, max and exact median of days and click counts in the raw log, ignoring nulls."""
    specs = [
        (column, agg)
        for column in ("time", "click_times")
        for agg in ("count", "min", "max", "median")
    ]
    stats = aggregate(
        read_table(spark, data_dir, "click_log"),
        USER_KEY,
        [ROW_COUNT_SPEC, *specs, ("click_times", "sum")],
    )
    return join_grouped_features(
        read_table(spark, data_dir, "users").select("user_id"), stats, "user_id"
    )


def user_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all supported aggregates of click counts per user and product category."""
    specs = [
        ("click_times", agg)
        for agg in ("count", "mean", "unique", "max", "min", "sum", "std", "median")
    ]
    return aggregate_log(
        ClickData.load(spark, data_dir),
        ["user_id", "product_category"],
        [ROW_COUNT_SPEC, *specs],
    )


def advertiser_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click volume and distinct user and creative counts per advertiser and day."""
    specs = [
        ROW_COUNT_SPEC,
        ("user_id", "unique"),
        ("creative_id", "unique"),
        ("click_times", "sum"),
    ]
    return aggregate_log(
        ClickData.load(spark, data_dir), ["advertiser_id", "time"], specs
    )


def attach_creative_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each raw click with its creative's row count, distinct user count, mean click count and median day."""
    clicks = read_table(spark, data_dir, "click_log")
    keys = ["creative_id"]
    hot_keys = HotKeys(clicks, keys)
    stats = aggregate(
        clicks,
        keys,
        [
            ROW_COUNT_SPEC,
            ("user_id", "unique"),
            ("click_times", "mean"),
            ("time", "median"),
        ],
        hot_keys,
    )
    return attach_features(
        clicks.select("event_id", "creative_id"),
        materialize(stats),
        keys,
        ["event_id"],
        hot_keys,
    )


def event_log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute aggregate and sequence features for a generic event log of timestamps, text tokens and float values."""
    events = (
        read_table(spark, data_dir, "events")
        .where("user_id IS NOT NULL")
        .selectExpr(
            "user_id",
            "ts",
            "event_id",
            "event_type",
            f"{finite_or_null('value')} AS value",
            f"coalesce(event_type, '{MISSING}') AS token",
        )
    )
    hot_keys = HotKeys(events, USER_KEY)
    specs = [
        ROW_COUNT_SPEC,
        ("event_type", "unique"),
        ("value", "sum"),
        ("value", "mean"),
        ("value", "std"),
    ]
    tokens = collect_full_sequences(
        events, USER_KEY, ["token"], ["ts", "event_id", "token"], hot_keys
    )
    features = join_grouped_features(
        aggregate(events, USER_KEY, specs, hot_keys), tokens, "user_id"
    )
    return features.withColumnRenamed("token", sequence_name("user_id", "event_type"))
