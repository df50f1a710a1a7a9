"""SQL expressions for tokenisation, masking and padding."""

# Token delimiters for sequences stored as strings: Unicode whitespace and the ASCII separator characters.
WHITE_SPACE = (
    r"\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)


def split_tokens(text: str) -> str:
    """Split a string on whitespace into non-empty tokens. Null input produces an empty array.

    Whitespace is normalised to plain spaces first, so the pattern can reject printable ASCII in a single check
    and the split needs no regex matching.
    """
    normalized = (
        f"regexp_replace(coalesce({text}, ''), r'[[^ -~]&&[{WHITE_SPACE}]]', ' ')"
    )
    return f"array_remove(split({normalized}, ' '), '')"


def to_string_tokens(array_expr: str) -> str:
    """Cast an integer array to an array of decimal strings."""
    return f"CAST({array_expr} AS ARRAY<STRING>)"


def array_length(array_expr: str) -> str:
    """Return the length of an array, or 0 if it is null."""
    return f"coalesce(array_size({array_expr}), 0)"


def padding_mask(length: str, max_len: int) -> str:
    """Build a mask of size ``max_len``, with 1 for the first ``length`` positions and 0 for padding."""
    return f"concat(array_repeat(1, {length}), array_repeat(0, {max_len} - {length}))"


def zeros(width: int | str, element_type: str = "FLOAT") -> str:
    return f"array_repeat(CAST(0 AS {element_type}), {width})"


def pad_matrix(matrix: str, max_len: int, pad_value: str) -> str:
    """Right-pad a matrix of at most ``max_len`` rows to that length with ``pad_value``, treating null as empty."""
    return f"concat(coalesce({matrix}, array()), array_repeat({pad_value}, {max_len} - {array_length(matrix)}))"
