"""Exact distinct counts of integers using bitmaps, which tasks can merge in any order.

A set is stored as one row per non-empty 64-bit word, with its index in ``word`` and its mask in ``bits``. Spark merges
these rows map-side with ``bit_or`` in generated code. Its built-in bitmaps take 4 KB each, and with sparse ids each
would have only a single bit set.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clicktraits.functions.sql import to_columns, stack


def unpivot_columns(
    df: DataFrame, id_cols: Sequence[str], columns: Sequence[str], dtype: str = "BIGINT"
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``id_cols``, the column index ``column_no``, and ``value`` cast to ``dtype``."""
    stack_rows = (
        {"column_no": str(i), "value": f"CAST({name} AS {dtype})"}
        for i, name in enumerate(columns)
    )
    return df.selectExpr(*id_cols, stack(stack_rows))


def to_bitmaps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Encode each non-null ``value`` as a single-bit bitmap, unique for every 64-bit integer including negatives."""
    bitmap_exprs = (
        "shiftright(value, 6) AS word",
        "shiftleft(1L, int(value & 63)) AS bits",
    )
    return df.where("value IS NOT NULL").selectExpr(*keys, "column_no", *bitmap_exprs)


def merge_bitmaps(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union the bitmaps for each key and column. The words of a large bitmap are distributed across all tasks."""
    return bitmaps.groupBy(*keys, "column_no", "word").agg(
        *to_columns("bit_or(bits) AS bits")
    )


def bitmap_cardinalities(
    bitmaps: DataFrame, keys: Sequence[str], output_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key, with the cardinality of its merged bitmap for column ``i`` in ``output_cols[i]``."""
    count_exprs = (
        f"sum(IF(column_no = {i}, bit_count(bits), 0)) AS {name}"
        for i, name in enumerate(output_cols)
    )
    return merge_bitmaps(bitmaps, keys).groupBy(*keys).agg(*to_columns(*count_exprs))
