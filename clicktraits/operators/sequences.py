"""Ordered value sequences per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clicktraits.functions.sql import listed
from clicktraits.functions.tokens import to_string_tokens
from clicktraits.operators.ordering import with_ordinal
from clicktraits.operators.sizing import repartition_by_key
from clicktraits.operators.skew import HotKeys

# Spark rows are limited to 2 GiB, and each value takes up to 32 bytes as a string token.
MOST_VALUES_IN_A_ROW = 60_000_000


def sequence_name(key: str, value_col: str) -> str:
    return f"sequence_text_{key}_{value_col}"


def collect_sorted_arrays(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Collect each of ``value_cols`` into one array per key, sorted by ``order_by``. Group sizes must be bounded.

    Rows are collected as structs and sorted once, so the arrays stay aligned even when values are null.
    """
    fields = dict.fromkeys([*order_by, *value_cols])
    grouped = df.groupBy(*keys).agg(
        expr(f"sort_array(collect_list(struct({listed(fields)}))) AS _rows")
    )
    return grouped.selectExpr(
        *keys, *(f"_rows.{column} AS {column}" for column in value_cols)
    )


def collect_full_sequences(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order_by: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Collect each of ``value_cols`` into one untruncated array per key, sorted by ``order_by``.

    Hot keys are range-partitioned, sorted and collected in parallel, and the resulting segments are concatenated.
    Each key's result must still fit in one row; ``sequence_segments`` has no such limit.
    """
    hot_keys = HotKeys(df, keys) if hot_keys is None else hot_keys
    regular_rows, hot_rows = hot_keys.split(df)
    regular_sequences = collect_sorted_arrays(
        repartition_by_key(regular_rows, *keys), keys, value_cols, order_by
    )
    if hot_rows is None:
        return regular_sequences
    # Use the estimate only to decide whether an exact count is needed.
    if 2 * hot_keys.most_rows * len(value_cols) > MOST_VALUES_IN_A_ROW:
        max_length = (
            hot_rows.groupBy(*keys)
            .count()
            .selectExpr("coalesce(max(count), 0)")
            .first()[0]
        )
        if max_length * len(value_cols) > MOST_VALUES_IN_A_ROW:
            raise ValueError(
                f"a key with {max_length:,} rows does not fit in one row; use sequence_segments"
            )
    partitioned = hot_rows.select(
        *dict.fromkeys([*keys, *order_by, *value_cols])
    ).repartitionByRange(hot_keys.tasks, *keys, *order_by)
    segments = collect_sorted_arrays(
        partitioned.selectExpr("*", "spark_partition_id() AS _range"),
        [*keys, "_range"],
        value_cols,
        order_by,
    )
    return regular_sequences.unionByName(
        concatenate_segments(segments, keys, value_cols, "_range")
    )


def beginnings(value_cols: Sequence[str], order_by: Sequence[str], length: int) -> str:
    """Return a SQL aggregate for the first ``length`` rows by ``order_by``, as structs. Group sizes must be bounded."""
    return f"slice(sort_array(collect_list(struct({listed(dict.fromkeys([*order_by, *value_cols]))}))), 1, {length})"


def concatenate_segments(
    segments: DataFrame, keys: Sequence[str], value_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Concatenate the arrays in ``segments`` in ``order_col`` order, returning one row per key."""
    collected = collect_sorted_arrays(segments, keys, value_cols, [order_col])
    return collected.selectExpr(
        *keys, *(f"flatten({column}) AS {column}" for column in value_cols)
    )


def _hot_key_segments(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order_by: Sequence[str],
    length: int,
) -> DataFrame:
    ranked = with_ordinal(
        df.select(*dict.fromkeys([*keys, *order_by, *value_cols])),
        order_by,
        "pos",
        within=keys,
    )
    return collect_sorted_arrays(
        ranked.selectExpr("*", f"pos DIV {length} AS segment"),
        [*keys, "segment"],
        value_cols,
        ["pos"],
    )


def sequence_segments(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order_by: Sequence[str],
    length: int,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Split each key's full sequence into rows of at most ``length`` values, with a 0-based ``segment`` index.

    Each task holds only one range of a hot key's rows, so sequences can be arbitrarily long.
    """
    regular_rows, hot_rows = (
        HotKeys(df, keys) if hot_keys is None else hot_keys
    ).split(df)
    segments = (
        collect_sorted_arrays(
            repartition_by_key(regular_rows, *keys), keys, value_cols, order_by
        )
        .selectExpr(
            "*",
            f"explode(sequence(0L, (size({value_cols[0]}) - 1) DIV {length})) AS segment",
        )
        .selectExpr(
            *keys,
            "segment",
            *(
                f"slice({c}, int(segment * {length} + 1), {length}) AS {c}"
                for c in value_cols
            ),
        )
    )
    return (
        segments
        if hot_rows is None
        else segments.unionByName(
            _hot_key_segments(hot_rows, keys, value_cols, order_by, length)
        )
    )


def token_columns(key: str, value_cols: Sequence[str]) -> list[str]:
    """Return SQL expressions that convert collected arrays to string tokens, named ``sequence_text_{key}_{column}``."""
    return [
        f"{to_string_tokens(column)} AS {sequence_name(key, column)}"
        for column in value_cols
    ]


def unnest(
    sequences: DataFrame, keep_cols: Sequence[str], arrays: Mapping[str, str]
) -> DataFrame:
    """Explode aligned ``arrays`` into rows with ``keep_cols``, a 0-based ``pos`` and one column per array."""
    projected = sequences.selectExpr(
        *keep_cols, *(f"{array} AS {name}" for name, array in arrays.items())
    )
    keep_names = projected.columns[: len(keep_cols)]
    exploded = projected.selectExpr(
        *keep_names, f"posexplode(arrays_zip({listed(arrays)})) AS (pos, _item)"
    )
    return exploded.selectExpr(*keep_names, "pos", "_item.*")


def with_shuffled_copies(
    df: DataFrame, id_cols: Sequence[str], num_permutations: int, seed: int
) -> DataFrame:
    """Replicate each row for ``copy_no`` 0 through ``num_permutations``, adding ``draw`` as a leading sort key.

    In copy 0, ``draw`` is constant, which preserves the original order. In other copies it is a seeded hash of
    ``id_cols``, giving independent permutations that do not depend on partitioning.
    """
    copies = df.selectExpr("*", f"explode(sequence(0, {num_permutations})) AS copy_no")
    return copies.selectExpr(
        "*",
        f"IF(copy_no = 0, 0L, xxhash64({seed}L, copy_no, {listed(id_cols)})) AS draw",
    )
