"""Classifier evaluation metrics.

A *scores* DataFrame has ``target`` and ``logits`` columns. Evaluation also requires a 0-based ``label`` column.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from clicktraits.functions.probabilities import (
    EXPORT_SCALE,
    predicted_class,
    expand_class_columns,
    clipped_log_loss,
    softmax,
    round_probabilities,
)
from clicktraits.functions.sql import array_of, to_columns, listed, literal, stack
from clicktraits.schema import TARGETS
from clicktraits.sources.scratch import create_local_table

ACCURACY_EXPR = f"avg(double({predicted_class('logits')} = label + 1))"

# Selects the label for a row's target, given one label column per target.
LABEL_EXPR = (
    "CASE target "
    + " ".join(f"WHEN {literal(target)} THEN {target}" for target in TARGETS)
    + " END"
)


def unpivot_logits(df: DataFrame) -> DataFrame:
    """Unpivot the ``{target}_logits`` columns into ``target`` and ``logits``."""
    logit_cols = {target: f"{target}_logits" for target in TARGETS}
    stack_expr = stack(
        {"target": literal(target), "logits": column}
        for target, column in logit_cols.items()
    )
    return df.selectExpr(
        *(column for column in df.columns if column not in logit_cols.values()),
        stack_expr,
    )


def logits_to_predictions(
    df: DataFrame, keep_cols: Sequence[str], rounded: bool = False
) -> DataFrame:
    """Convert each ``{target}_logits`` column to a 1-based ``predict_{target}`` and per-class probability columns."""
    maybe_round = round_probabilities if rounded else str
    scored = df.selectExpr(
        *keep_cols,
        *(
            f"{predicted_class(f'{target}_logits')} AS predict_{target}"
            for target in TARGETS
        ),
        *(
            f"{maybe_round(softmax(f'{target}_logits'))} AS _{target}"
            for target in TARGETS
        ),
    )
    class_cols = (
        column
        for target in TARGETS
        for column in expand_class_columns(target, f"_{target}")
    )
    return scored.selectExpr(*scored.columns[: -len(TARGETS)], *class_cols)


def evaluate(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``dev_users``, ``accuracy`` and ``log_loss``, grouped by ``keys``."""
    loss_expr = clipped_log_loss(f"{softmax('logits')}[label]")
    return scores.groupBy(*keys).agg(
        *to_columns(
            "count(1) AS dev_users",
            f"{ACCURACY_EXPR} AS accuracy",
            f"avg({loss_expr}) AS log_loss",
        )
    )


def mark_best_checkpoints(
    history: DataFrame, run_keys: Sequence[str], step: str = "step"
) -> DataFrame:
    """Add ``is_best`` and ``times_saved`` to a table with one ``accuracy`` per run and ``step`` (a SQL expression).

    A checkpoint is saved when its accuracy exceeds 0 and every earlier accuracy in its run. The last saved
    checkpoint is the best.
    """
    partition = f"PARTITION BY {listed(run_keys)}"
    prev_best = f"max(accuracy) OVER ({partition} ORDER BY {step} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return history.selectExpr(
        "*", f"IF(accuracy > coalesce({prev_best}, 0), {step}, NULL) AS _saved"
    ).selectExpr(
        *history.columns,
        f"{step} <=> max(_saved) OVER ({partition}) AS is_best",
        f"count(_saved) OVER ({partition}) AS times_saved",
    )


def joint_scores(history: DataFrame, run_keys: Sequence[str]) -> DataFrame:
    """Compute joint metrics across targets for each run and ``step``.

    Returns the summed loss, each target's running maximum accuracy, and the sum of those maxima.
    """
    accuracy_exprs = (
        f"max(IF(target = {literal(target)}, accuracy, NULL)) AS {target}"
        for target in TARGETS
    )
    steps = history.groupBy(*run_keys, "step").agg(
        *to_columns("sum(log_loss) AS joint_loss", *accuracy_exprs)
    )
    window = f"OVER (PARTITION BY {listed(run_keys)} ORDER BY step)"
    best = steps.selectExpr(
        *run_keys,
        "step",
        "joint_loss",
        *(f"max({t}) {window} AS best_{t}_accuracy" for t in TARGETS),
    )
    return best.selectExpr(
        "*",
        " + ".join(f"best_{target}_accuracy" for target in TARGETS)
        + " AS joint_accuracy",
    )


def compute_confusion_matrix(scores: DataFrame) -> DataFrame:
    """Compute a dense confusion matrix per target, with 1-based labels and ``label_share`` normalized by true label."""
    cell_keys = ["target", "true_label", "predicted"]
    observed = scores.selectExpr(
        "target",
        "int(label + 1) AS true_label",
        f"{predicted_class('logits')} AS predicted",
        "1 AS n",
    )
    zero_cells = [
        (name, *pair, 0)
        for name, count in TARGETS.items()
        for pair in product(range(1, count + 1), repeat=2)
    ]
    all_cells = observed.union(
        create_local_table(scores.sparkSession, zero_cells, observed.schema)
    )
    counts = all_cells.groupBy(*cell_keys).agg(*to_columns("sum(n) AS row_count"))
    share_expr = "try_divide(row_count, sum(row_count) OVER (PARTITION BY target, true_label)) AS label_share"
    return counts.selectExpr("*", share_expr)


def compute_calibration(scores: DataFrame, num_bins: int) -> DataFrame:
    """Compute the row count, mean confidence and accuracy per target and ``confidence_bin``.

    Confidence is the predicted class's probability as exported, rounded to four decimal places. Bins are
    equal-width over [0, 1].
    """
    with_confidence = scores.selectExpr(
        "*",
        f"bigint(rint(array_max({softmax('logits')}) * {EXPORT_SCALE})) AS confidence",
    )
    bin_expr = f"int(least(confidence * {num_bins} DIV {EXPORT_SCALE}, {num_bins - 1})) AS confidence_bin"
    return with_confidence.groupBy("target", *to_columns(bin_expr)).agg(
        *to_columns(
            "count(1) AS row_count",
            f"avg(confidence) / {EXPORT_SCALE} AS mean_confidence",
            f"{ACCURACY_EXPR} AS accuracy",
        )
    )


def mean_distribution(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``users`` count and ``mean_probability``, grouped by ``keys`` and ``class_index``."""
    class_probs = scores.selectExpr(
        *keys, f"posexplode({softmax('logits')}) AS (class_index, probability)"
    )
    aggregates = to_columns("count(1) AS users", "avg(probability) AS mean_probability")
    return class_probs.groupBy(*keys, "class_index").agg(*aggregates)


def ensemble_predictions(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Average exported ``probabilities`` across runs, returning ``run_count``, ``predicted`` and its ``probability``.

    Probabilities have four decimal places and are summed as scaled integers, so ties are exact and the result does
    not depend on run order.
    """
    sums = (
        f"sum(bigint(rint(get(probabilities, {i}) * {EXPORT_SCALE})))"
        for i in range(max(TARGETS.values()))
    )
    summed = predictions.groupBy(*keys).agg(
        *to_columns(
            "count(1) AS run_count", f"array_compact({array_of(sums)}) AS totals"
        )
    )
    return summed.selectExpr(
        *keys,
        "run_count",
        f"{predicted_class('totals')} AS predicted",
        f"array_max(totals) / ({EXPORT_SCALE} * run_count) AS probability",
    )
