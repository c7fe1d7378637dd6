import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.html_layout import render
from starmart.llm.html_text import extract_text
from tests.support import make_df, get_physical_plan, to_normalized_rows

# Synthetic HTML pages, many deliberately malformed, mapped to their expected visible text.
PAGES = {
    "<h1>Title</h1>\n<p>One\n two <b>bo</b>ld </p><div>a</div><div><div>b</div></div>": "Title\n\nOne two bold\n\na\nb",
    "<p>a<p><b>b<br>c<br><br>d<div>e</div>f</p>g": "a\n\nb\nc\n\nd\n\ne\nf\n\ng",
    "<head><title>t</title><meta charset=x>shown</head></html>after": "shownafter",
    "\ufeff<!DOCTYPE html><?xml?><!-- <p>no --><SCRIPT>a = '</p>' < 1</Script >x &amp; y&#33; 1 < 2": "x & y! 1 < 2",
    "<a title='a > b' href=\"x>y\">link</a> <img alt=no> <i": "link",
    "<ul><li>a<ol start=9><li>b<li>c<br>d<li value=1>e</ol><li>f</ul>g": (
        "- a\n  9. b\n  10. c\n      d\n  1. e\n- f\n\ng"
    ),
    "<ol><li>a<li hidden>b<li>c": "1. a\n2. c",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>q</blockquote>": "term\n  meaning\nnext\n\n  q",
    "a<pre>\n  x  <b>y</b>\n\n z</pre><textarea><b>&lt;</textarea>": "a\n\n  x  y\n\n z\n\n<b><",
    "<p hidden>a<p style='color: red; DISPLAY : none'>b<p aria-hidden=true>c": "c",
    "<div style='visibility:hidden'>a<span style='visibility:visible'>b</span>c</div>": "b",
    "<template><p>a</template><dialog>b</dialog><noscript>c</noscript><svg><title/><text>d</text></svg>": "d",
    "<details><summary>a</summary>b</details><details open><summary>c</summary>d</details>": "a\nc\nd",
    "<style>.x, #y {display:none} @media print {p {display:none}}</style><p class='w x'>a<p id=y>b<p>c": "c",
    "<span style='display:block'>a</span><div style='display:inline'>b</div>c": "a\nbc",
    "<b><p>a</b>b</p>c<td>d</td></div>": "ab\n\ncd",
    "<table><caption>Cap<tr><th>Name<th>N<tr><td>Al<td>100</table>x": "Cap\nName  N\nAl    100\n\nx",
    "<table>stray<td>a<br>b<td>c<tr><td><td>d<tr hidden><td>e": "stray\na  c\nb\n   d",
    "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td colspan=2>longer<td>f": (
        "a  b    c\n   d    e\nlonger  f"
    ),
    "<table><tr><td>日本<td>x<tr><td>abc<td>y": "日本  x\nabc   y",
    "<table><tr><td><table><tr><td>a<td>b<tr><td>c</table><td>d</table>": "a  b  d\nc",
}

VISIBLE_TAGS = "p div b a ul ol li dl dd table caption tbody tr td th pre h1 br select option button".split()


@pytest.mark.parametrize("html", PAGES)
def test_renders_visible_text(html):
    assert render(html) == PAGES[html]


@pytest.mark.parametrize("wrapper", ["<font>", "<section>", "<span class=w><center>"])
@pytest.mark.parametrize("depth", [127, 2000])
def test_unclosed_wrapper_tags_do_not_affect_output(wrapper, depth):
    assert {
        html: render(wrapper * depth + html.removeprefix("\ufeff")) for html in PAGES
    } == PAGES


def test_hidden_element_ends_at_matching_tag_despite_deep_nesting():
    assert (
        render("<div hidden>" + "<div>" * 2000 + "a" + "</div>" * 2000 + "b</div>c")
        == "c"
    )


@pytest.mark.parametrize("opening", ["<blockquote>", "<table><td>"])
def test_deep_nesting_preserves_cells_list_markers_and_visibility(opening):
    html = "<table><td>a<td>b</table><div hidden><p>x</p></div><ol><li>c<li><li>d</ol>e"
    assert render(opening * 500 + html).split() == ["a", "b", "1.", "c", "3.", "d", "e"]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [f"<{slash}{tag}>" for tag in VISIBLE_TAGS for slash in ("", "/")]
            + ["#"] * 9
        )
    )
)
def test_arbitrary_tag_order_does_not_drop_or_duplicate_text(fragments):
    assert render("".join(fragments)).count("#") == fragments.count("#")


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<ul><li>", "<table><td>", "<b><i><div></b>", "<td colspan=999999>"],
)
def test_extreme_nesting_and_width_preserve_text(opening):
    assert render("<table>" + f"{opening}#" * 3000).count("#") == 3000


def test_extract_text_renders_full_pages_without_shuffle(spark):
    rows = [
        (None, None, "mine"),
        (1, "", "mine"),
        (2, "<p>a" * 20_000, "mine"),
        (3, "<i>b", None),
        (3, "<i>b", None),
    ]
    text_df = extract_text(
        make_df(spark, "page_id bigint, html string, text string", rows)
    ).drop("html")
    assert "Exchange" not in get_physical_plan(text_df)
    assert to_normalized_rows(text_df) == [
        (1, ""),
        (2, "\n\n".join("a" * 20_000)),
        (3, "b"),
        (3, "b"),
        (None, None),
    ]
