"""Fold assignment and sampling. Results depend only on the data and the seed, not on partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clicktraits.operators.ordering import with_ordinal

_SAMPLE_RESOLUTION = 1_000_000


def assign_round_robin_folds(
    df: DataFrame, condition: str, order_by: Sequence[str], num_folds: int
) -> DataFrame:
    """Assign rows matching ``condition`` to ``num_folds`` folds, round-robin in ``order_by`` order.

    Adds ``ordinal`` and ``fold``. All other rows get a null ordinal and go to an extra fold with index ``num_folds``.
    """
    ranked = with_ordinal(df.where(condition), order_by, "ordinal")
    combined = ranked.unionByName(
        df.where(f"({condition}) IS NOT TRUE"), allowMissingColumns=True
    )
    return combined.selectExpr(
        "*", f"CAST(coalesce(ordinal % {num_folds}, {num_folds}) AS INT) AS fold"
    )


def assign_stratified_folds(
    df: DataFrame, key: str, stratify_by: str, num_folds: int, seed: int
) -> DataFrame:
    """Add a seeded random ``cv_fold``. Fold sizes differ by at most 1, both overall and within each stratum.

    Rows are sorted by stratum, randomly ordered within it, and assigned round-robin without resetting between strata.
    """
    ranked = with_ordinal(df, [stratify_by, f"xxhash64({seed}L, {key})", key], "_turn")
    return ranked.selectExpr(
        *df.columns, f"CAST(_turn % {num_folds} AS INT) AS cv_fold"
    )


def train_dev_split(df: DataFrame, fold_index: int) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation sets. Rows with a null ``cv_fold`` are excluded from both."""
    return df.where(f"cv_fold != {fold_index}"), df.where(f"cv_fold = {fold_index}")


def sample_keys(df: DataFrame, key: str, share: float, seed: int) -> DataFrame:
    """Sample a ``share`` of the keys by seeded hash and return all of their rows.

    Tables sampled with the same share and seed retain the same keys, without requiring a join.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must lie between 0 and 1, got {share}")
    bucket_expr = f"pmod(xxhash64('sample', {seed}L, {key}), {_SAMPLE_RESOLUTION})"
    return df.where(
        f"{key} IS NOT NULL AND {bucket_expr} < {round(share * _SAMPLE_RESOLUTION)}"
    )
