"""Parsing of CSV files ingested as numbered lines, where column order can vary between files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clicktraits.functions.cleaning import is_integer, is_missing, fill_missing
from clicktraits.functions.sql import literal
from clicktraits.operators.joins import lookup_join
from clicktraits.operators.sizing import repartition_small_scan
from clicktraits.operators.skew import HotKeys

STATUS_OK = "ok"

# Strip the leading byte order mark and trailing carriage return.
_CLEAN_LINE_EXPR = r"regexp_replace(line, r'\A\x{FEFF}|\r\z', '')"


def _split_fields_expr(num_fields: int) -> str:
    """Return SQL that splits a line into at most ``num_fields + 1`` fields and strips surrounding spaces and quotes."""
    unquoted = """IF(field LIKE '"%"', substr(field, 2, length(field) - 2), field)"""
    trimmed = f"transform(split({_CLEAN_LINE_EXPR}, ',', {num_fields + 1}), field -> trim(field))"
    return f"transform({trimmed}, field -> {unquoted})"


def parse_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``file_id, line_no, line`` rows, adding a ``status`` and the integer ``columns`` to each data line.

    Line 1 of each file must be a header with exactly ``columns``, in any order. The status is the first match among
    ``bad_header``, ``field_count``, ``not_integer`` and ``ok``. Only ``ok`` lines have parsed values, with missing
    values filled with -1. Empty lines are skipped.
    """
    headers = (
        lines.where("line_no = 1")
        .selectExpr("file_id", f"{_split_fields_expr(len(columns))} AS names")
        .where(f"sort_array(names) = {literal(sorted(columns))}")
        .selectExpr(
            "file_id",
            f"transform({literal(columns)}, name -> int(array_position(names, name))) AS places",
        )
    )
    records = repartition_small_scan(
        lines.where(f"line_no != 1 AND {_CLEAN_LINE_EXPR} != ''"), "file_id", "line_no"
    )
    status_expr = f"""
        CASE WHEN places IS NULL THEN 'bad_header'
             WHEN size(fields) != {len(columns)} THEN 'field_count'
             WHEN NOT forall(fields, f -> {is_missing("f")} OR {is_integer("f", signed=True)}) THEN 'not_integer'
             ELSE '{STATUS_OK}' END AS status"""
    value_exprs = (
        fill_missing(f"try_cast(element_at(fields, places[{i}]) AS BIGINT)")
        for i in range(len(columns))
    )
    return (
        lookup_join(
            records, headers, ["file_id"], ["line_no"], HotKeys(lines, ["file_id"])
        )
        .selectExpr("*", f"{_split_fields_expr(len(columns))} AS fields")
        .selectExpr("*", status_expr)
        .selectExpr(
            "file_id",
            "line_no",
            "line",
            "status",
            *(
                f"IF(status = '{STATUS_OK}', {expr}, NULL) AS {name}"
                for expr, name in zip(value_exprs, columns, strict=True)
            ),
        )
    )
