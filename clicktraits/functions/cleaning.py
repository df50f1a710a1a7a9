"""SQL expressions for parsing raw values as integers and handling missing values."""

from pyspark.sql import DataFrame

from clicktraits.schema import MISSING


def is_missing(expr: str) -> str:
    r"""Check whether a string is null, empty or the null marker ``\N``."""
    return rf"({expr} IS NULL OR {expr} IN ('', r'\N'))"


def is_integer(expr: str, signed: bool = False) -> str:
    """Check whether a string is 1 to 18 ASCII digits, with an optional minus sign if ``signed``.

    The length limit guarantees that the value fits in a BIGINT.
    """
    sign = "-?" if signed else ""
    return rf"({expr} RLIKE r'\A{sign}[0-9]{{1,18}}\z')"


def parse_integer(expr: str, signed: bool = False) -> str:
    """Parse a string as a BIGINT, or null if invalid. Unlike a cast, this rejects padding, decimals and exponents."""
    return f"IF({is_integer(expr, signed)}, try_cast({expr} AS BIGINT), NULL)"


def fill_missing(expr: str) -> str:
    return f"coalesce({expr}, {MISSING})"


def parse_integer_column(df: DataFrame, column: str, signed: bool = False) -> str:
    """Convert a column of ``df`` to a nullable BIGINT, parsing strings and casting other types."""
    if df.schema[column].dataType.typeName() == "string":
        return parse_integer(column, signed)
    return f"CAST({column} AS BIGINT)"


def clean_integer_columns(df: DataFrame, columns: tuple[str, ...]) -> list[str]:
    """Build projections that convert ``columns`` to integers, replacing missing or invalid values with -1."""
    return [
        f"{fill_missing(parse_integer_column(df, column))} AS {column}"
        for column in columns
    ]


def finite_or_null(expr: str) -> str:
    """Replace NaN and infinities with null so they don't propagate through sums and means."""
    return f"IF(abs({expr}) < double('Infinity'), {expr}, NULL)"


def day_to_week(day: str) -> str:
    """Convert a 1-based day number to a 1-based week number, or -1 if the day is missing or invalid."""
    return f"IF({day} >= 1, ({day} - 1) DIV 7 + 1, {MISSING})"
