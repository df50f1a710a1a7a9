"""Parse real-world HTML into an element tree, inferring omitted optional tags."""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, field
from html.parser import HTMLParser


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories of the HTML standard.
HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
CELLS = _tag_set("td th")
ROW_GROUPS = _tag_set("thead tbody tfoot")
LISTS = _tag_set("ul ol menu dir")
BLOCKS = (
    HEADINGS
    | LISTS
    | _tag_set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
        "header hgroup hr legend li main nav p pre section summary table xmp"
    )
)
_VOID_TAGS = _tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_HIDDEN_TAGS = _tag_set(
    "audio canvas datalist iframe noembed noframes noscript rp script style svg template title video"
)
_TABLE_PARTS = CELLS | ROW_GROUPS | _tag_set("tr caption colgroup col")
_TABLE_CONTAINERS = ROW_GROUPS | _tag_set("table tr")
_SCOPE_TAGS = CELLS | _tag_set("table caption template button object foreignobject")

# Tags self-close only in SVG and MathML. Breakout tags end that foreign content, except in an HTML integration point.
_FOREIGN = _tag_set("svg math")
_HTML_HOSTS = _tag_set("foreignobject desc title mtext")
_FOREIGN_BREAKOUT_TAGS = BLOCKS | _tag_set(
    "b big br code em embed i img nobr ruby s small span strike strong sub sup tt u var"
)

# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": (_tag_set("li"), LISTS | _SCOPE_TAGS),
    "a": (_tag_set("a"), BLOCKS | _SCOPE_TAGS),
    "option": (_tag_set("option"), _tag_set("select datalist")),
    "optgroup": (_tag_set("option optgroup"), _tag_set("select")),
    "tr": (_TABLE_PARTS - ROW_GROUPS, _tag_set("table")),
    **dict.fromkeys(("dt", "dd"), (_tag_set("dt dd"), _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("rt", "rp"), (_tag_set("rt rp"), _tag_set("ruby"))),
    **dict.fromkeys(CELLS, (_TABLE_PARTS - ROW_GROUPS - {"tr"}, _tag_set("table"))),
    **dict.fromkeys(ROW_GROUPS | {"caption"}, (_TABLE_PARTS, _tag_set("table"))),
    **dict.fromkeys(HEADINGS, (HEADINGS, (BLOCKS | _SCOPE_TAGS) - HEADINGS)),
}

_CSS_DECLARATION = re.compile(r"(?:^|;)\s*([\w-]+)\s*:\s*([\w-]+)")

# Eight significant digits already exceed the Unicode range, and int() rejects strings with thousands of digits.
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)

    def add_attributes(self, attrs: list[tuple[str, str | None]]) -> "Element":
        """Merge attributes into the element, keeping the first value for duplicate names."""
        self.attributes = dict(reversed(attrs)) | self.attributes
        self.style = dict(
            _CSS_DECLARATION.findall((self.attributes.get("style") or "").lower())
        )
        return self

    @property
    def displayed(self) -> bool:
        """Whether the element and its content are included in the layout, based on tag, attributes and inline style."""
        is_closed_dialog = self.tag == "dialog" and "open" not in self.attributes
        default_display = (
            "none" if is_closed_dialog or "hidden" in self.attributes else "inline"
        )
        return (
            self.tag not in _HIDDEN_TAGS
            and self.style.get("display", default_display) != "none"
        )


class _TreeBuilder(HTMLParser):
    """Build an element tree. No ``head`` element is created, since its content is invisible wherever it appears.

    Open elements are indexed by tag, so lookups never scan the stack, regardless of its depth. Closing an inline
    element that still contains open blocks leaves a None placeholder on the stack.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._open: list[Element | None] = [Element("body")]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._inline_depths: list[int] = []
        self._table_parents: dict[int, Element] = {}
        self.root = Element("html", children=[self._open[0]])

    def _innermost(self, tags: Collection[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _find(
        self,
        tags: Collection[str],
        scope_tags: Collection[str],
        outermost: bool = False,
    ) -> int:
        """Return the depth of an open element matching ``tags`` with no ``scope_tags`` open inside it, or 0."""
        if self._open[-1].tag in tags and not outermost:
            return len(self._open) - 1
        if not (match_depth := self._innermost(tags)) or match_depth < (
            scope_depth := self._innermost(scope_tags)
        ):
            return 0
        in_scope = (
            depths
            for tag in tags
            if (depths := self._depths.get(tag)) and depths[-1] >= scope_depth
        )
        return (
            min(depths[bisect_left(depths, scope_depth)] for depths in in_scope)
            if outermost
            else match_depth
        )

    def _end(self, depth: int, keep_blocks: bool = False) -> bool:
        """Close the element at ``depth`` and its descendants. Return False for depth 0, which means no element."""
        while depth and self._inline_depths and self._inline_depths[-1] >= depth:
            inline_depth = self._inline_depths.pop()
            self._depths[self._open[inline_depth].tag].pop()
            self._open[inline_depth] = None
        while self._open[-1] is None or (
            0 < depth < len(self._open) and not keep_blocks
        ):
            if element := self._open.pop():
                self._depths[element.tag].pop()
        return depth > 0

    def _attach(self, node: Element | str) -> None:
        """Add a node to the tree. Table content outside any cell is moved before the table (foster parenting)."""
        parent = self._open[-1]
        if (
            parent.tag in _TABLE_CONTAINERS
            and getattr(node, "tag", None) not in _TABLE_PARTS
        ):
            self._table_parents[self._depths["table"][-1]].children.insert(-1, node)
        else:
            parent.children.append(node)

    def _imply_tags(self, tag: str) -> None:
        """Apply the implied end and start tags required before opening ``tag``."""
        if tag in _FOREIGN_BREAKOUT_TAGS:
            self._end(self._find(_FOREIGN, _HTML_HOSTS, outermost=True))
        if tag in BLOCKS:
            self._end(self._find(("p",), _SCOPE_TAGS))
        if tag == "table" and self._open[-1].tag in _TABLE_CONTAINERS:
            self.handle_endtag(tag)
        if tag in _IMPLIED_END_TAGS:
            self._end(self._find(*_IMPLIED_END_TAGS[tag], outermost=True))
        if tag in _TABLE_PARTS:
            self._end(self._innermost(_TABLE_CONTAINERS) + 1)
        if tag in CELLS and self._open[-1].tag != "tr":
            self.handle_starttag("tr", [])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            (self.root if tag == "html" else self._open[0]).add_attributes(attrs)
        if tag in ("html", "head", "body", "colgroup"):
            return
        if tag in _TABLE_PARTS and not self._depths["table"]:
            tag = "div"
        self._imply_tags(tag)
        self._attach(element := Element(tag).add_attributes(attrs))
        if tag == "table":
            self._table_parents[len(self._open)] = self._open[-1]
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            if tag not in BLOCKS:
                self._inline_depths.append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_starttag(tag, [])
        elif tag == "table" or tag in _TABLE_PARTS:
            self._end(self._find((tag,), ("table",)))
        elif tag not in BLOCKS and tag not in _SCOPE_TAGS:
            # Blocks opened inside an inline element stay open, unless it would continue to hide their content.
            inline = self._open[depth := self._find((tag,), _SCOPE_TAGS)]
            self._end(
                depth, keep_blocks=inline.displayed and "visibility" not in inline.style
            )
        elif (
            not self._end(
                self._find(HEADINGS if tag in HEADINGS else (tag,), _SCOPE_TAGS)
            )
            and tag == "p"
        ):
            self._attach(Element("p"))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if self._innermost(_FOREIGN) and tag not in _VOID_TAGS:
            self.handle_endtag(tag)
        elif tag in self.CDATA_CONTENT_ELEMENTS:
            self.set_cdata_mode(tag)

    def handle_data(self, data: str) -> None:
        self._attach(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do. The base class may raise an error instead."""
        return self.parse_bogus_comment(i, report)


def parse(html: str) -> Element:
    """Parse HTML into an element tree, tolerating any malformed input."""
    builder, html = _TreeBuilder(), _OVERLONG_CHAR_REF.sub(
        r"&#\1", html.replace("\0", "")
    )
    builder.feed(html.removeprefix("\ufeff").replace("\r\n", "\n").replace("\r", "\n"))
    builder.close()
    return builder.root
