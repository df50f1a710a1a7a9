"""Extract visible text from HTML, preserving blocks, lists and table alignment like a text-mode browser."""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct

from clicktraits.llm.batches import fast_to_pylist, slice_batches
from clicktraits.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    parse,
)

# Elements with top and bottom margins in the default HTML style sheet.
_MARGIN_TAGS = (
    HEADINGS | LISTS | {"p", "pre", "blockquote", "figure", "dl", "table", "hr", "xmp"}
)
_BLOCK_DISPLAYS = {"block", "flex", "grid", "list-item", "table", "table-row"}
_INDENT_BY_TAG = {"blockquote": "  ", "dd": "  "}
_WHITE_SPACE_BY_TAG = {"pre": "pre", "textarea": "pre", "xmp": "pre"}
_WHITE_SPACE = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_ROW_GROUP_ORDER = {"thead": -1, "tfoot": 1}
_COLUMN_GAP = 2

# Every cell except the last in its row wraps at this many characters.
_MAX_CELL_WIDTH = 80
_CELL_LINE = re.compile(
    rf"[^ ](?:.{{0,{_MAX_CELL_WIDTH - 2}}}[^ ])?(?= |$)|[^ ]{{{_MAX_CELL_WIDTH}}}"
)

# Cap indentation and padding so a small malicious page cannot produce gigabytes of spaces. Text is never truncated.
_MAX_PADDING = 1000


@dataclass(slots=True)
class _Box:
    """A layout box of strings and nested boxes, each with a line and column offset, ordered left to right."""

    width: int
    height: int
    parts: list[tuple[int, int, "str | _Box"]]

    @classmethod
    def of(cls, line: "str | _Box") -> "_Box":
        return (
            cls(_display_width(line), 1, [(0, 0, line)])
            if isinstance(line, str)
            else line
        )

    def draw(self) -> str:
        lines = [[] for _ in range(self.height)]
        line_ends = [0] * self.height
        stack = [(0, 0, self)]
        while stack:
            top, left, part = stack.pop()
            if isinstance(part, _Box):
                stack += [
                    (top + dy, left + dx, child)
                    for dy, dx, child in reversed(part.parts)
                ]
            elif part:
                lines[top] += " " * min(left - line_ends[top], _MAX_PADDING), part
                line_ends[top] = left + _display_width(part)
        return "\n".join("".join(line).rstrip() for line in lines)


class _TextFlow:
    """A line buffer that defers breaks between blocks until more text is written, so adjacent margins collapse."""

    def __init__(self):
        self._lines: list[list[str] | _Box] = []
        self._breaks, self._space = 1, False
        # A list marker appears on the item's first line only; later lines are indented by its width.
        self._margins, self._unshown = [0], []

    def indent(self, marker: str) -> None:
        self._margins.append(self._margins[-1] + len(marker))
        self._unshown.append(marker)

    def dedent(self) -> None:
        del self._margins[-1], self._unshown[-1:]

    def separate(self, breaks: int) -> None:
        self._breaks = max(self._breaks, breaks)

    def line_break(self) -> None:
        self._breaks += 1

    def _start_line(self) -> None:
        margin = " " * min(self._margins[-1 - len(self._unshown)], _MAX_PADDING)
        self._lines += [[] for _ in range(self._breaks - 1 if self._lines else 0)] + [
            [margin, *self._unshown]
        ]
        self._breaks, self._space, self._unshown = 0, False, []

    def write_exactly(self, text: str) -> None:
        for index, line in enumerate(text.split("\n")):
            self._breaks += bool(index)
            if line and self._breaks:
                self._start_line()
            if line:
                self._lines[-1].append(" " * self._space + line)
                self._space = False

    def write(self, text: str) -> None:
        text = _WHITE_SPACE.sub(" ", text)
        self._space |= text.startswith(" ")
        self.write_exactly(text.strip(" "))
        self._space |= text.endswith(" ")

    def place(self, table: _Box) -> None:
        if table.height:
            self._start_line()
            indent, self._breaks = "".join(self._lines.pop()), 1
            self._lines.append(
                _Box(
                    len(indent) + table.width,
                    table.height,
                    [(0, 0, indent), (0, len(indent), table)],
                )
            )

    def lines(self, wrap: bool = False) -> Iterator[str | _Box]:
        for line in self._lines:
            if isinstance(line, _Box):
                yield line
            else:
                text = "".join(line).replace("\xa0", " ").replace("\xad", "").rstrip()
                yield from (
                    _CELL_LINE.findall(text)
                    if wrap and len(text) > _MAX_CELL_WIDTH
                    else [text]
                )


@dataclass(slots=True)
class _InheritedStyle:
    """Style inherited from an element's ancestors. ``counter`` is shared by the items of an ordered list."""

    visible: bool = True
    exact: bool = False
    in_list: bool = False
    counter: list[int] | None = None


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    value = (element.attributes.get(attribute) or "").strip()
    return int(value) if re.fullmatch(r"-?\d{1,9}", value) else default


def _inherit_style(element: Element, parent_style: _InheritedStyle) -> _InheritedStyle:
    visibility = element.style.get("visibility")
    white_space = element.style.get("white-space", _WHITE_SPACE_BY_TAG.get(element.tag))
    counter = [_get_int_attribute(element, "start", 1)] if element.tag == "ol" else None
    return _InheritedStyle(
        (
            visibility == "visible"
            if visibility in ("visible", "hidden", "collapse")
            else parent_style.visible
        ),
        white_space.startswith("pre") if white_space else parent_style.exact,
        parent_style.in_list or element.tag in LISTS,
        counter if element.tag in LISTS else parent_style.counter,
    )


def _count_line_breaks(element: Element, parent_style: _InheritedStyle) -> int:
    tag = element.tag
    is_block = tag in BLOCKS or tag in CELLS or tag in ("caption", "option")
    if (
        element.style.get("display", "block" if is_block else "inline")
        not in _BLOCK_DISPLAYS
    ):
        return 0
    return (
        2 if tag in _MARGIN_TAGS and not (tag in LISTS and parent_style.in_list) else 1
    )


def _format_list_marker(item: Element, counter: list[int] | None) -> str:
    if counter is None:
        return "* "
    number = _get_int_attribute(item, "value", counter[0])
    counter[0] = number + 1
    return f"{number}. "


def _lay_out(
    node: Element, flow: _TextFlow, parent_style: _InheritedStyle
) -> Iterator[Iterator]:
    """Write a displayed element to ``flow``. Yields child generators, which the caller must exhaust before resuming."""
    style = _inherit_style(node, parent_style)
    breaks = _count_line_breaks(node, parent_style)
    children = node.children
    flow.separate(breaks)
    flow.indent(
        _format_list_marker(node, parent_style.counter)
        if node.tag == "li" and breaks
        else _INDENT_BY_TAG.get(node.tag, "")
    )
    if node.tag == "br":
        flow.line_break()
    elif node.tag == "details" and "open" not in node.attributes:
        children = _get_visible_children(node, {"summary"})[:1]
    elif node.tag in _WHITE_SPACE_BY_TAG and children and isinstance(children[0], str):
        children = [children[0].removeprefix("\n"), *children[1:]]
    if node.style.get("display") == "table-cell":
        children = [" ", *children, " "]
    for child in (
        _get_visible_children(node, {"caption"}) if node.tag == "table" else children
    ):
        if isinstance(child, Element):
            if child.displayed:
                yield _lay_out(child, flow, style)
        elif style.visible and style.exact:
            flow.write_exactly(child)
        else:
            flow.write(child if style.visible else " ")
    if node.tag == "table":
        yield _lay_out_rows(node, rows := [], style)
        flow.place(_align_table(rows))
    flow.dedent()
    flow.separate(breaks)


def _get_visible_children(
    parent: Element, tags: set[str] | frozenset[str]
) -> list[Element]:
    return [
        child
        for child in parent.children
        if isinstance(child, Element) and child.tag in tags and child.displayed
    ]


@dataclass(slots=True)
class _Cell:
    first: int
    stop: int
    lines: list[_Box]
    # Fraction of the padding placed before each line: 0 (left-aligned), 0.5 (centered) or 1 (right-aligned).
    lead: float


def _lay_out_rows(
    group: Element, rows: list[list[_Cell]], group_style: _InheritedStyle
) -> Iterator[Iterator]:
    """Append a table's cells to ``rows``, skipping columns occupied by a rowspan from an earlier row."""
    rowspans: dict[int, tuple[int, int]] = {}
    sorted_rows = sorted(
        _get_visible_children(group, ROW_GROUPS | {"tr"}),
        key=lambda child: _ROW_GROUP_ORDER.get(child.tag, 0),
    )
    for index, row in enumerate(sorted_rows):
        row_style = _inherit_style(row, group_style)
        if row.tag in ROW_GROUPS:
            yield _lay_out_rows(row, rows, row_style)
            continue
        rows.append([])
        cells = _get_visible_children(row, CELLS)
        column = 0
        for cell in cells:
            while (span := rowspans.get(column)) and span[0] > index:
                column = span[1]
            end_column = column + max(_get_int_attribute(cell, "colspan", 1), 1)
            rowspans[column] = (
                index + _get_int_attribute(cell, "rowspan", 1),
                end_column,
            )
            yield _lay_out(cell, flow := _TextFlow(), row_style)
            align = (
                cell.style.get("text-align")
                or (cell.attributes.get("align") or "").lower()
            )
            lines = list(map(_Box.of, flow.lines(wrap=cell is not cells[-1])))
            rows[-1].append(
                _Cell(
                    column, end_column, lines, {"right": 1, "center": 0.5}.get(align, 0)
                )
            )
            column = end_column


def _display_width(text: str) -> int:
    """Return the display width in columns, counting wide characters as two and combining marks as zero."""
    if text.isascii():
        return len(text)
    return sum(
        2 if east_asian_width(char) in ("W", "F") else 1
        for char in text
        if not combining(char)
    )


def _compute_column_starts(rows: list[list[_Cell]]) -> dict[int, int]:
    """Return the offset of each column where a cell starts or ends. A row's last cell may overflow its column."""
    constraints = defaultdict(list)
    starts = {}
    offset = 0
    for row in rows:
        for cell in row:
            width = max((line.width for line in cell.lines), default=0)
            width = min(width, _MAX_CELL_WIDTH) if cell is row[-1] else width
            constraints[cell.stop].append((cell.first, width and width + _COLUMN_GAP))
    for column in (0, *sorted(constraints)):
        starts[column] = offset = max(
            [
                offset,
                *(
                    starts[first] + min_width
                    for first, min_width in constraints[column]
                ),
            ]
        )
    return starts


def _align_table(rows: list[list[_Cell]]) -> _Box:
    starts = _compute_column_starts(rows)
    table = _Box(0, 0, [])
    for row in rows:
        row_top = table.height
        for cell in row:
            top = row_top
            cell_width = starts[cell.stop] - starts[cell.first] - _COLUMN_GAP
            for line in cell.lines:
                left = starts[cell.first] + int(
                    cell.lead * max(cell_width - line.width, 0)
                )
                table.parts.append((top, left, line))
                top += line.height
                table.width, table.height = max(table.width, left + line.width), max(
                    table.height, top
                )
    return table


def render(html: str) -> str:
    """Render the visible text of a page based on its tags, attributes and inline styles. Style sheets are ignored."""
    root, flow = parse(html), _TextFlow()
    stack = [_lay_out(root, flow, _InheritedStyle())] if root.displayed else []
    while stack:
        if child_layout := next(stack[-1], None):
            stack.append(child_layout)
        else:
            stack.pop()
    return "\n".join(
        line if isinstance(line, str) else line.draw() for line in flow.lines()
    ).strip("\n")


def extract_text(
    pages: DataFrame, html_column: str = "html", carry: tuple[str, ...] = ("page_id",)
) -> DataFrame:
    """Return the ``carry`` columns and rendered ``text`` for every row, including duplicates, without a shuffle.

    Null or empty pages produce empty text. Visible text is never truncated, regardless of page length or nesting
    depth. All other columns are dropped, so an existing ``text`` column does not cause a name collision.
    """

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            yield pa.record_batch(
                {
                    "carried": batch["carried"],
                    "text": list(map(render, fast_to_pylist(batch["html"]))),
                }
            )

    html = make_valid_utf8(coalesce(col(html_column).cast("string"), lit("")))
    inputs = pages.select(struct(*carry).alias("carried"), html.alias("html"))
    return inputs.mapInArrow(
        render_batches, inputs.withColumnRenamed("html", "text").schema
    ).select("carried.*", "text")
