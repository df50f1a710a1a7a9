"""Linear heads: per target and class, a bias and one weight per input, stored as a ``head_weights`` table."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from clicktraits.functions.sql import array_of, literal
from clicktraits.learning.network import Model, Network
from clicktraits.operators.metrics import logits_to_predictions
from clicktraits.schema import TARGETS

Heads = Mapping[str, Model]


def build_linear_head(
    target: str, biases: Sequence[float], weights: Sequence[Sequence[float]]
) -> Model:
    """Build a linear model from one bias and one weight vector per class."""
    layer = np.column_stack([weights, biases]).T
    return Model(Network((target,), (0, len(layer) - 1)), layer.ravel())


def iter_class_parameters(head: Model) -> Iterator[tuple[int, float, list[float]]]:
    """Yield each class's index, bias and weights."""
    (layer,) = head.network.layers(head.parameters)
    for index, (*weights, bias) in enumerate(layer.T.tolist()):
        yield index, bias, weights


def load_heads(table: DataFrame, fold_index: int, width: int) -> Heads:
    """Load the heads saved for ``fold_index``. Each must have exactly one row per class, with ``width`` weights."""
    fold_weights = table.where(
        f"fold_index = {fold_index} AND array_contains({literal(TARGETS)}, target)"
    )
    weight_rows = fold_weights.limit(sum(TARGETS.values()) + 1).collect()
    heads = {}
    for target, num_classes in TARGETS.items():
        rows = sorted(
            (row for row in weight_rows if row.target == target),
            key=lambda row: row.class_index,
        )
        if [row.class_index for row in rows] != list(range(num_classes)):
            raise ValueError(
                f"the {target} head of fold {fold_index} must have the classes 0 to {num_classes - 1}"
            )
        if any(len(row.weights) != width for row in rows):
            raise ValueError(
                f"the {target} head of fold {fold_index} does not take {width} inputs"
            )
        heads[target] = build_linear_head(
            target, [row.bias for row in rows], [row.weights for row in rows]
        )
    return heads


def apply_heads(
    df: DataFrame, input_col: str, heads: Heads, keep: Sequence[str]
) -> DataFrame:
    """Score the array column ``input_col``. Returns ``keep``, 1-based predictions and unrounded class probabilities."""

    def logit_expr(bias: float, weights: list[float]) -> str:
        return f"aggregate(zip_with({input_col}, {literal(weights)}, (x, w) -> x * w), {literal(bias)}, (a, b) -> a + b)"

    logits = (
        f"{array_of(logit_expr(bias, weights) for _, bias, weights in iter_class_parameters(head))} AS {target}_logits"
        for target, head in heads.items()
    )
    return logits_to_predictions(df.selectExpr(*keep, *logits), keep)


def fit_head(
    examples: DataFrame, target: str, width: int, weight_decay: float
) -> Model:
    """Minimise the mean cross-entropy plus ``weight_decay / 2`` times the squared weights, with MLlib's L-BFGS."""
    num_classes = TARGETS[target]
    classes = [row[0] for row in examples.select(target).distinct().collect()]
    if len(classes) < 2:
        # With fewer than two classes the optimal bias is infinite. A bias of 25 gives probability 1 to nine decimals.
        return build_linear_head(
            target,
            [25.0 * (index in classes) for index in range(num_classes)],
            np.zeros((num_classes, width)),
        )

    label = expr(f"double({target})").alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    )
    estimator = LogisticRegression(
        family="multinomial",
        regParam=weight_decay,
        standardization=False,
        maxIter=500,
        tol=1e-4,
    )
    model = estimator.fit(
        examples.select(label, array_to_vector(col("inputs")).alias("features"))
    )
    return build_linear_head(
        target, model.interceptVector.toArray(), model.coefficientMatrix.toArray()
    )
