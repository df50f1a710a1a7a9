"""Out-of-fold age and gender target encodings of click features."""

from pyspark.sql import DataFrame, SparkSession

from clicktraits.operators.encoding import (
    target_encode_partitioned,
    target_encode_keys,
    build_share_table,
    with_pivot_names,
)
from clicktraits.operators.joins import lookup_join
from clicktraits.operators.sizing import repartition_by_key, materialize_for_reuse
from clicktraits.plans.click_data import USER_KEY, ClickData
from clicktraits.schema import CLASS_COLUMNS, PIVOT_COLUMNS, TARGETS, TRAIN
from clicktraits.settings import ENCODING_FOLDS
from clicktraits.sources.scratch import materialize

PIVOT_MEANS = tuple(f"{pivot}_mean" for pivot in PIVOT_COLUMNS)


def with_folds(clicks: DataFrame, data: ClickData, how: str = "left") -> DataFrame:
    """Join each user's encoding fold and labels onto their clicks."""
    users = data.folded_users.select("user_id", "fold", *TARGETS)
    return lookup_join(clicks, users, USER_KEY, ["event_id"], data.hot_users, how)


def hold_out_dev_users(user_folds: DataFrame, dev_users: DataFrame) -> DataFrame:
    """Move the train users among ``dev_users`` to the unlabelled fold, and flag them with ``is_dev``."""
    flagged_users = user_folds.join(
        dev_users.selectExpr("user_id", "true AS named").distinct(), "user_id", "left"
    )
    is_dev = f"named IS NOT NULL AND split = '{TRAIN}'"
    fold_expr = f"IF({is_dev}, {ENCODING_FOLDS}, fold) AS fold"
    return flagged_users.selectExpr(
        "* EXCEPT (named, fold)", fold_expr, f"{is_dev} AS is_dev"
    )


def encode_users(
    data: ClickData, members: DataFrame, count_unknown: bool = False
) -> DataFrame:
    """Add the mean class shares for each of the five pivot columns to ``members`` (users with an assigned fold)."""
    return target_encode_keys(
        data.log,
        members,
        "user_id",
        PIVOT_COLUMNS,
        ENCODING_FOLDS,
        count_unknown,
        data.hot_users,
    )


def oof_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the encoding table of out-of-fold age and gender class shares per pivot value and fold."""
    data = ClickData.load(spark, data_dir)
    return with_pivot_names(
        build_share_table(
            with_folds(data.log, data, "inner"), PIVOT_COLUMNS, ENCODING_FOLDS
        ),
        PIVOT_COLUMNS,
    )


def oof_click_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every click with its user's fold and its creative's out-of-fold class shares, where available."""
    data = ClickData.load(spark, data_dir)
    clicks = materialize_for_reuse(
        with_folds(data.clicks.select("event_id", "user_id", "creative_id"), data)
    )
    shares = build_share_table(
        clicks.where("fold IS NOT NULL"), ["creative_id"], ENCODING_FOLDS
    )
    shares = materialize(
        shares.selectExpr("pivot_value AS creative_id", "fold", *CLASS_COLUMNS)
    )
    encoded = lookup_join(
        clicks, shares, ["creative_id", "fold"], ["event_id"], data.hot_creatives
    )
    return encoded.select("event_id", "user_id", "creative_id", "fold", *CLASS_COLUMNS)


def oof_user_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 60 target encodings per user by averaging each pivot's out-of-fold class shares over their clicks."""
    data = ClickData.load(spark, data_dir)
    return encode_users(data, data.folded_users).select("user_id", "fold", *PIVOT_MEANS)


def oof_first_click_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``oof_user_encoding`` on clicks deduplicated by user and creative, so repeat clickers do not dominate."""
    data = ClickData.load(spark, data_dir)
    # The creative determines the other pivot columns, so it does not matter which duplicate is kept.
    hot_users = data.hot_users
    user_folds = data.folded_users
    regular_clicks, hot_clicks = hot_users.split(
        data.log.select("user_id", *PIVOT_COLUMNS)
    )
    regular_pairs = repartition_by_key(regular_clicks, *USER_KEY).distinct()
    hot_pairs = None if hot_clicks is None else hot_clicks.distinct()
    encoded = target_encode_partitioned(
        regular_pairs,
        hot_pairs,
        user_folds,
        "user_id",
        PIVOT_COLUMNS,
        ENCODING_FOLDS,
        hot=hot_users,
    )
    return encoded.select("user_id", "fold", *PIVOT_MEANS)


def oof_encoding_with_unknown_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``oof_user_encoding`` with unknown users' clicks in every denominator, matching legacy feature tables."""
    data = ClickData.load(spark, data_dir)
    return encode_users(data, data.folded_users, count_unknown=True).select(
        "user_id", "fold", *PIVOT_MEANS
    )


def holdout_safe_encoding(
    spark: SparkSession, data_dir: str, fold_index: int = 0
) -> DataFrame:
    """Compute ``oof_user_encoding`` with one run's dev users treated as unlabelled to prevent target leakage."""
    data = ClickData.load(spark, data_dir)
    run_logits = data.raw("checkpoint_logits").where(f"fold_index = {fold_index}")
    return encode_users(data, hold_out_dev_users(data.folded_users, run_logits)).select(
        "user_id", "fold", "is_dev", *PIVOT_MEANS
    )
