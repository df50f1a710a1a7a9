"""SQL expressions for label indexing and one-hot encoding."""

from clicktraits.schema import CLASSES, MISSING, TARGETS, TRAIN

# True if all of a user's 0-based labels are in range, making the user eligible for training or validation.
IS_LABELLED = " AND ".join(
    f"{target} BETWEEN 0 AND {num_classes - 1}"
    for target, num_classes in TARGETS.items()
)


def zero_based_label(raw_label: str) -> str:
    """Convert a 1-based label to 0-based. Missing labels and labels outside the train split become -1."""
    return f"coalesce(IF(split = '{TRAIN}', try_cast({raw_label} - 1 AS SMALLINT), NULL), {MISSING}S)"


def one_hot_label_columns() -> list[str]:
    """One-hot encode each target into one 0/1 column per class. Out-of-range labels produce all zeros."""
    return [
        f"CAST({target} = {index} AS SMALLINT) AS {target}_{index}"
        for target, index in CLASSES
    ]
