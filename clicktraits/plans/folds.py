"""User fold assignment: five folds for target encoding and twenty for cross-validation."""

from pyspark.sql import DataFrame, SparkSession

from clicktraits.functions.labels import IS_LABELLED
from clicktraits.operators.folds import assign_stratified_folds
from clicktraits.plans.click_data import ClickData
from clicktraits.settings import TrainingSettings


def validation_folds(users: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Return ``user_id, age, cv_fold`` for users with valid labels, with folds stratified by age."""
    labelled_users = users.where(IS_LABELLED).select("user_id", "age")
    return assign_stratified_folds(
        labelled_users, "user_id", "age", settings.folds, settings.seed
    )


def round_robin_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign encoding folds: 0 to 4 round-robin to train users in source file order, and 5 to all other users."""
    return ClickData.load(spark, data_dir).folded_users.select(
        "user_id", "ordinal", "fold"
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Assign each labelled user a validation fold, and flag users in ``settings.fold_index`` with ``is_dev``."""
    folds = validation_folds(ClickData.load(spark, data_dir).users, settings)
    return folds.selectExpr("*", f"cv_fold = {settings.fold_index} AS is_dev")
