"""Evaluate model checkpoints from their stored logits and export the best checkpoints' predictions."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from clicktraits.functions.labels import IS_LABELLED
from clicktraits.functions.probabilities import (
    predicted_class,
    softmax,
    round_probabilities,
)
from clicktraits.functions.sql import to_columns, literal
from clicktraits.operators import metrics
from clicktraits.operators.joins import lookup_join
from clicktraits.operators.skew import HotKeys
from clicktraits.plans.click_data import USER_KEY, ClickData
from clicktraits.schema import CLASSES, MISSING, TARGETS, TEST
from clicktraits.sources import files
from clicktraits.sources.exports import Export, read_exports, write_exports
from clicktraits.sources.scratch import (
    materialize,
    materialize_summary,
    create_scratch_folder,
)
from clicktraits.sources.tables import read_table

CHECKPOINT = ("fold_index", "step", "target")

# Lower bounds of the history length buckets. The last bucket holds users whose sequences are truncated.
LENGTH_GROUPS = (0, 1, 16, 32, 64, 129)


class Checkpoints:
    """Dev and test user logits for each checkpoint (``step``) of each run (``fold_index``)."""

    def __init__(self, logits: DataFrame, users: DataFrame):
        self._logits = logits
        self._users = users
        self._hot_users = HotKeys(logits, USER_KEY)
        self._hot_steps = HotKeys(logits, ["fold_index", "step"])

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Checkpoints":
        return cls(
            read_table(spark, data_dir, "checkpoint_logits"),
            ClickData.load(spark, data_dir).users,
        )

    def _scores(self, user_filter: str) -> DataFrame:
        users = self._users.where(user_filter).select("user_id", *TARGETS)
        user_logits = lookup_join(
            self._logits,
            users,
            USER_KEY,
            ["fold_index", "step"],
            self._hot_users,
            how="inner",
        )
        return metrics.unpivot_logits(user_logits).selectExpr(
            "*", f"{metrics.LABEL_EXPR} AS label"
        )

    def history(self) -> DataFrame:
        return metrics.evaluate(self._scores(IS_LABELLED), CHECKPOINT)

    @cached_property
    def best(self) -> DataFrame:
        """The best checkpoint for each run and target with at least one correct dev prediction."""
        best_rows = metrics.mark_best_checkpoints(
            self.history(), ["fold_index", "target"]
        ).where("is_best")
        summary = best_rows.select(
            "fold_index", "target", "step", "accuracy", "dev_users", "times_saved"
        )
        return materialize_summary(summary)

    def _at_best(self, user_filter: str) -> DataFrame:
        best = self.best.select(*CHECKPOINT, "accuracy")
        return lookup_join(
            self._scores(user_filter),
            best,
            CHECKPOINT,
            USER_KEY,
            self._hot_steps,
            how="inner",
        )

    def best_dev_scores(self) -> DataFrame:
        return self._at_best(IS_LABELLED)

    def best_test_scores(self) -> DataFrame:
        return self._at_best(f"split = '{TEST}'")

    def export(self, folder: str) -> DataFrame:
        """Write the best checkpoints' test predictions to ``folder``, and return them."""
        predictions = materialize(
            self.best_test_scores().selectExpr(
                "fold_index",
                "target",
                "user_id",
                "step",
                "accuracy AS dev_accuracy",
                *(f"{MISSING}S AS {target}" for target in TARGETS),
                f"{predicted_class('logits')} AS predicted",
                f"{round_probabilities(softmax('logits'))} AS probabilities",
            ),
            partition_by=["fold_index", "target"],
        )
        exports = [
            Export(*run)
            for run in self.best.select("fold_index", "target", "accuracy").collect()
        ]
        write_exports(predictions, exports, folder, replace_all=True)
        return predictions


def class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all stored logits to 1-based predictions and unrounded class probabilities."""
    return metrics.logits_to_predictions(
        read_table(spark, data_dir, "checkpoint_logits"),
        ["user_id", "fold_index", "step"],
    )


def validation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dev accuracy and log loss for every checkpoint, per run and target."""
    return Checkpoints.load(spark, data_dir).history()


def best_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the checkpoint with the highest dev accuracy per run and target, breaking ties by earliest step."""
    return Checkpoints.load(spark, data_dir).best


def joint_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the primary metric per run and step: running best accuracy summed over both targets, with total loss."""
    return metrics.joint_scores(
        Checkpoints.load(spark, data_dir).history(), ["fold_index"]
    )


def dev_probability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's dev users with their labels and the best checkpoints' probabilities, one column per class."""
    scores = Checkpoints.load(spark, data_dir).best_dev_scores()
    pivot_exprs = (
        f"max(IF(target = {literal(target)}, p[{index}], NULL)) AS {target}_{index}"
        for target, index in CLASSES
    )
    probabilities = scores.selectExpr(
        "*", f"{round_probabilities(softmax('logits'))} AS p"
    )
    return probabilities.groupBy("fold_index", "user_id", *TARGETS).agg(
        *to_columns(*pivot_exprs)
    )


def mean_test_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean class distribution that each run's best checkpoints predict for the test users."""
    scores = Checkpoints.load(spark, data_dir).best_test_scores()
    return metrics.mean_distribution(
        scores, ["fold_index", "target"]
    ).withColumnRenamed("users", "test_users")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the best checkpoints' confusion matrix over the dev users of all runs."""
    return metrics.compute_confusion_matrix(
        Checkpoints.load(spark, data_dir).best_dev_scores()
    )


def confidence_calibration(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Compare the best checkpoints' confidence with their accuracy. Averaging their exports assumes good calibration."""
    return metrics.compute_calibration(
        Checkpoints.load(spark, data_dir).best_dev_scores(), bins
    )


def accuracy_by_history_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the best checkpoints' dev accuracy, bucketed by user click count."""
    scores = ClickData.load(spark, data_dir).history_lengths(
        Checkpoints.load(spark, data_dir).best_dev_scores()
    )
    bucket_expr = f"array_max(filter({literal(LENGTH_GROUPS)}, bound -> bound <= length)) AS min_clicks"
    agg_columns = to_columns(
        "count(1) AS row_count", f"{metrics.ACCURACY_EXPR} AS accuracy"
    )
    return scores.groupBy("target", *to_columns(bucket_expr)).agg(*agg_columns)


def export_best_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the test predictions of each run's best checkpoint per target, as CSV named after its dev accuracy."""
    return Checkpoints.load(spark, data_dir).export(
        output_dir or create_scratch_folder(spark)
    )


def ensemble_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Average all exports in ``folder`` per user and target, and write the final predictions to ``submission``."""
    ensemble = materialize(
        metrics.ensemble_predictions(read_exports(spark, folder), ["user_id", "target"])
    )
    pivot_exprs = (
        f"max(IF(target = {literal(target)}, predicted, NULL)) AS predicted_{target}"
        for target in TARGETS
    )
    submission = ensemble.groupBy("user_id").agg(*to_columns(*pivot_exprs))
    submission.write.csv(
        files.join(folder, "submission"), mode="overwrite", header=True
    )
    return ensemble


def ensemble_fold_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every run's best predictions, then combine the exports into one prediction per test user and target."""
    output_dir = output_dir or create_scratch_folder(spark)
    export_best_predictions(spark, data_dir, output_dir)
    return ensemble_exports(spark, output_dir)
