"""Z-score standardization."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from clicktraits.functions.sql import literal

# Maps each column to its mean and population standard deviation, which is 0 for a constant column.
Scaling = Mapping[str, Sequence[float]]


def fit_scaling(df: DataFrame, columns: Sequence[str]) -> Scaling:
    """Compute the mean and population standard deviation of each column in a single pass."""
    stat_exprs = [
        f"struct(avg(double({name})), stddev_pop({name}), min({name}) < max({name}))"
        for name in columns
    ]
    stats = df.selectExpr(*stat_exprs).first() if columns else ()
    scaling = {}
    for column, (mean, stddev, has_variance) in zip(columns, stats, strict=True):
        if has_variance and not math.isfinite(stddev):
            raise ValueError(
                f"cannot standardize {column}: it holds NaN or infinite values"
            )
        scaling[column] = [mean or 0.0, stddev if has_variance else 0.0]
    return scaling


def z_score(column: str, scaling: Scaling) -> str:
    """Return SQL for the z-score of ``column``, with the fitted statistics as literals. A constant column becomes 0."""
    mean, stddev = scaling[column]
    return f"({column} - ({literal(mean)})) / {literal(stddev)}" if stddev else "0D"


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale ``columns`` to mean 0 and population standard deviation 1.

    ``df`` is evaluated twice: eagerly to fit the statistics, and again when the result is computed.
    """
    scaling = fit_scaling(df, columns)
    scaled_exprs = {column: z_score(column, scaling) for column in columns}
    return df.selectExpr(
        *(f"{scaled_exprs.get(column, column)} AS {column}" for column in df.columns)
    )
