"""Helpers for building SQL expression strings from Python values."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_columns(*exprs: str) -> list[Column]:
    return [F.expr(expr) for expr in exprs]


def listed(exprs: Iterable[str]) -> str:
    return ", ".join(exprs)


def array_of(exprs: Iterable[str]) -> str:
    return f"array({listed(exprs)})"


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks, escaping any backticks it contains."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | Iterable) -> str:
    """Format a string, integer, float or iterable of these as a SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    if isinstance(value, int):
        return str(value)
    return array_of(literal(item) for item in value)


def stack(rows: Iterable[Mapping[str, str]]) -> str:
    """Build a ``stack`` expression that unpivots each input row into ``rows``.

    Each element of ``rows`` maps output column names to SQL expressions.
    """
    rows = list(rows)
    columns = list(rows[0])
    return f"stack({len(rows)}, {listed(row[name] for row in rows for name in columns)}) AS ({listed(columns)})"
