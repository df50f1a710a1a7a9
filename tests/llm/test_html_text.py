"""Test text extraction from well-formed, malformed and adversarial HTML. All pages are synthetic."""

import random
import re
import time
from itertools import count

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktraits.llm import queries
from clicktraits.llm.html_text import extract_text, render
from clicktraits.sources.scratch import create_local_table
from tests.comparing import assert_rows_equal, run_sql

LAYOUT_CASES = {
    "inline": (
        "<p> a <b>b</b>c\n\t<i> d </i> e&amp;f&nbsp;&nbsp;g&#33;",
        "a bc d e&f  g!",
    ),
    "blocks": (
        "<h1>T</h1><div>a</div><div><p>b</p></div>c<br>d<br><br>e",
        "T\n\na\n\nb\n\nc\nd\n\ne",
    ),
    "implied_paragraphs": ("<p><b>a<br><p>b<div>c</div>d</p>e", "a\n\nb\n\nc\nd\n\ne"),
    "lists": (
        "<ul><li>a<br>b<ol start=9><li>c<li>d<br>e<li value=2>f</ol><li><p>g</ul>h",
        "* a\n  b\n  9. c\n  10. d\n      e\n  2. f\n\n* g\n\nh",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c<dd>d</dl><blockquote>e</blockquote>",
        "a\n  b\nc\n  d\n\n  e",
    ),
    "preformatted": ("<pre>\n a  <b>b</b>\r\n\n  c</pre>d", " a  b\n\n  c\n\nd"),
    "table": (
        "<table><caption>Stock<tr><th>Name<th>Count<tr><td>Fig<td align=right>7<tr><td>Cherry<br>red<td>12</table>",
        "Stock\nName    Count\nFig         7\nCherry  12\nred",
    ),
    "spans": (
        "<table><tbody><tr><td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<td>c<td>y</table>",
        "a  wide cell  z\n   b  c       y",
    ),
    "nested_table": (
        "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f</table>",
        "a  b   c  f\n   dd  e",
    ),
    "stray_table_text": ("<table>x<tr><td>a</td>y</table><td>b", "xy\n\na\n\nb"),
    "table_in_stray_paragraph": ("<table><p>a<table>b", "a\n\nb"),
    "head": (
        "<head><title>t</title><style>p{}</style><script>var p='</p>'</script><body>a<!-- b --><![if x]>",
        "a",
    ),
    "unclosed_head": ("<html><head><meta charset=x><p>a", "a"),
    "hidden": (
        "a<p hidden>b<p>c<i style='color:red; DISPLAY: none'>d<b>e</b></i><template>f</template>",
        "a\n\nc",
    ),
    "visibility": (
        "a<span style='visibility:hidden'>b<b style='visibility:visible'>c</b></span>",
        "a c",
    ),
    "display": (
        "<div style='display:inline'>a</div>b<span style='display:block'>c</span>",
        "ab\nc",
    ),
    "details": (
        "<details><summary>a</summary>b</details><details open><summary>c</summary>d</details>",
        "a\nc\nd",
    ),
    "misnested_inline": (
        "<b><p>un</b>broken</p>a<font><ul><li>b</font><li>c</ul>",
        "unbroken\n\na\n\n* b\n* c",
    ),
    "misnested_hidden": ("a<span><div hidden>b</span>c</div>d", "ad"),
    "footer_before_body": (
        "<table><tfoot><td>sum<tbody><td>a<tr><td>b<thead><td>name</table>",
        "name\na\nb\nsum",
    ),
    "wide_and_combining": (
        "<table><tr><td>東京<td>a<td>x<tr><td>Ze\u0301<td align=right>京<td>y<tr><td>Paris<td>bcd<td>z</table>",
        "東京   a    x\nZe\u0301      京  y\nParis  bcd  z",
    ),
    "styled_cells": (
        "<div style='display:table-cell'>a</div><div style='display:table-cell'>b</div>c",
        "a b c",
    ),
    "overlong_references": (
        f"a&#{'9' * 5000};b&#{'0' * 5000}33;<p title='&#{'1' * 5000}'>c",
        "a\ufffdb!\n\nc",
    ),
    "unclosed_drawing": (
        "<svg><title/><path/><text>x</text></svg>a<svg><path><p>after</p>",
        "a\n\nafter",
    ),
    "ignored_slashes": (
        'a<div hidden/>secret</div><script src="a"/>var x="<p>";</script><br/>b',
        "a\nb",
    ),
    "hidden_body": ('<body style="display:none"><p>a', ""),
    "form_between_rows": (
        "<table><tr><td>a</tr><form><tr><td>b<td>c</tr></form><tr><td>d</table>",
        "a\nb  c\nd",
    ),
    "not_markup": ("1 < 2 & 3 > 2</b></table>", "1 < 2 & 3 > 2"),
}

VISIBLE_TAGS = "p div b a ul ol li dl dd table tbody caption tr td th pre h1 h2 br select option button col".split()


@pytest.mark.parametrize("name", LAYOUT_CASES)
def test_layout(name):
    html, expected = LAYOUT_CASES[name]
    assert render(html) == expected


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["", "/"]), st.sampled_from(VISIBLE_TAGS)),
        max_size=25,
    )
)
def test_tag_soup_renders_each_word_exactly_once(tags):
    html = "".join(
        f"<{slash}{tag}> w{index} " for index, (slash, tag) in enumerate(tags)
    )
    assert sorted(map(int, re.findall(r"w(\d+)", render(html)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize("nesting", ["<div>", "<ul><li>", "<table><td>", "<b>"])
def test_deep_nesting_preserves_text_and_strips_scripts(nesting):
    text = render(f"{nesting}x " * 3000 + "<script>hidden</script>")
    assert text.count("x") == 3000 and "hidden" not in text


@pytest.mark.parametrize("wrapper", ["<div>", "<font>", "<table><td>"])
def test_rendering_is_independent_of_nesting_depth(wrapper):
    fragment = "".join(
        LAYOUT_CASES[name][0]
        for name in ("lists", "preformatted", "table", "visibility", "details")
    )
    assert (
        render(wrapper * 3000 + fragment)
        == render(wrapper * 10 + fragment)
        == render(fragment)
    )


def test_columns_align_for_any_cell_width_and_count():
    widths = [79, 80, 81, 500, *range(1, 100)]
    html = (
        "<table><tr>"
        + "".join(f"<td>{'x' * width}" for width in widths)
        + "<td>y<tr>"
        + "<td>a" * len(widths)
        + "<td>y"
    )
    first, *wrapped, last = render(html).splitlines()
    assert [word.start() for word in re.finditer(r"\w+", first)] == [
        word.start() for word in re.finditer(r"\w+", last)
    ]
    assert "".join([first, *wrapped]).count("x") == sum(widths) and len(wrapped) == 6


def test_oversized_cells_word_wrap_except_in_last_column():
    words = " ".join(["word"] * 16)
    html = f"<table><tr><td>{f'{words} ' * 600}<td colspan=999999999>y<tr><td>a<td>{words} {words}"
    assert render(html).splitlines() == [
        f"{words}  y",
        *[words] * 599,
        f"{'a':81}{words} {words}",
    ]


@pytest.mark.parametrize(
    "units",
    [
        ("x<br>", "<td>y"),
        ("<td>y", "x<br>"),
        ("<b>", "<div>", "</b>"),
        ("<i>", "<p></q>"),
    ],
    ids="".join,
)
def test_long_rows_and_deep_misnesting_take_linear_time(units):
    def time_render(repeats: int) -> float:
        start = time.process_time()
        render("<table><td>" + "".join(unit * repeats for unit in units))
        return time.process_time() - start

    assert time_render(16_000) < 30 * time_render(2000) + 1


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&#;!-[]='\" x1\0",
                "svg",
                "script",
                "table",
                "td",
                "body",
                "p",
                "<![CDATA[",
            ]
        )
    )
)
def test_render_does_not_raise_on_arbitrary_input(fragments):
    render("".join(fragments))


@pytest.mark.parametrize("seed", range(30))
def test_random_page_renders_only_visible_words_in_order(seed):
    rng = random.Random(seed)
    word_ids = count()
    expected = []
    wrappers = [
        "<div {}>|</div>",
        "<i {}>|</i>",
        "<ul><li {}>|</ul>",
        "<dl><dd {}>|</dl>",
        "<table><td {}>|</table>",
    ]
    attrs = [
        "",
        "",
        "",
        "hidden",
        "style=display:none",
        "style=visibility:hidden",
        "style=visibility:visible",
    ]

    def generate_html(depth: int, displayed: bool, visible: bool) -> str:
        if not depth or rng.random() < 0.2:
            word = f"w{next(word_ids)}"
            expected.extend([word] * (displayed and visible))
            return f" {word} "
        (opening, closing), attr = rng.choice(wrappers).split("|"), rng.choice(attrs)
        displayed &= attr not in ("hidden", "style=display:none")
        visible = attr.endswith("visible") if "visibility" in attr else visible
        return (
            opening.format(attr)
            + "".join(generate_html(depth - 1, displayed, visible) for _ in range(3))
            + closing
        )

    assert (
        re.findall(
            r"w\d+", render(generate_html(5, True, True) + generate_html(5, True, True))
        )
        == expected
    )


def test_extract_text_handles_edge_case_pages(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (3, "<p>b"),
        (3, "<p>b"),
        (4, "<p>long</p>" * 50_000),
    ]
    pages_df = create_local_table(
        spark, rows, "page_id BIGINT, html STRING"
    ).selectExpr("*", "1 AS text", "2 AS carried")
    expected = [
        (1, ""),
        (2, ""),
        (None, "a"),
        (3, "b"),
        (3, "b"),
        (4, "\n\n".join(["long"] * 50_000)),
    ]
    assert_rows_equal(extract_text(pages_df), expected)
    assert extract_text(pages_df.limit(0)).isEmpty()


def test_page_texts_preserves_headings_and_strips_markup(spark, tiny_dir):
    texts = {
        row.page_id: row.text for row in queries.page_texts(spark, tiny_dir).collect()
    }
    headings = dict(
        run_sql(
            tiny_dir,
            r"SELECT page_id, regexp_extract(html, '<h1>(\pL*)', 1) FROM pages",
        )
    )
    assert texts.keys() == headings.keys()
    assert all(
        text and headings[page] in text and not re.search("</|margin:", text)
        for page, text in texts.items()
    )
