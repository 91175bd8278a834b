import random
import re

import pytest

from goalmouth.llm.html_text import extract_text, page_texts, visible_text
from goalmouth.session import create_literal_df
from tests.llm.support import with_conflicting_columns
from tests.support import values

CASES = {
    "<h1>Title</h1><p>One\n  two<p>Three<br>four<br><br>five": "Title\n\nOne two\n\nThree\nfour\n\nfive",
    "<div>a</div><div><div>b</div></div>c <b>d</b>e <i> f </i>": "a\nb\nc de f",
    "<title>T</title><style>p{}</style><script>'</p><p>'</script><!-- <p>x --><template>y</template>z": "z",
    "a &amp; b &lt;c&gt; &copy &#x41; 1 < 2<a title='>' href=x/>!": "a & b <c> © A 1 < 2!",
    "<p hidden>a<p>b<span style='DISPLAY : none'>c</span><dialog>d</dialog><dialog open>e": "b\n\ne",
    "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b>c</div>": "b",
    "<style>.x,#y{display:none}@media print{p{display:none}}</style><p class='w x'>a<p id=y>b<p>c": "c",
    "<a hidden><div>a</a></div>b<span style='display:block'>c</span>": "b\nc",
    "a<ul><li>b<ol start=9><li>c<li><p>d</ol><li>e<br>f<li></ul>g": "a\n\n- b\n  9. c\n  10. d\n\n- e\n  f\n\ng",
    "<ul><li><ul><li>a</ul></ul><dl><dt>b<dd>c<dt>d</dl>": "- - a\n\nb\n  c\nd",
    "<p>a<pre>\n  b\n\n   c</pre>d": "a\n\n  b\n\n   c\n\nd",
    "<table><caption>T<tr><th>Team<th>xG<tr><td>North Town<td>1.5</table>": "T\nTeam        xG\nNorth Town  1.5",
    "<table><td rowspan=2>a<td>b<td>c<tr><td colspan=2>long text<td>d</table>": "a  b  c\n   long text  d",
    "<table><tr><td>漢字<td>a<br>b<tr><td><td>c<tr hidden><td>d</table>": "漢字  a\n      b\n      c",
    "<table>stray<tr><td><p>a<p>b<td>c</table><td>d": "stray\na\n\nb\n\nc\n\nd",
    "<b><p>a</b>b</p>c</p>d</div></table><svg><title/>e</svg><a href='cut off": "ab\n\nc\n\nde",
}


@pytest.mark.parametrize(("page", "text"), CASES.items())
def test_visible_text_matches_rendered_layout(page, text):
    assert visible_text(page) == text


@pytest.mark.parametrize(
    ("sheet", "body", "shown"),
    [
        (
            ".tab.active{display:block} .tab{display:none}",
            "<p class=tab>a<p class='active tab'>b",
            "b",
        ),
        (
            ".off{display:none} .on{display:block}",
            "<p class='on off'>a<p class='off on'>b<p class=off>c",
            "a b",
        ),
        (
            "#x{display:block} P.y{display:none}",
            "<p id=x class=y>a<p class=y>b</p><div class=y>c",
            "a c",
        ),
        (
            "p{display:none !important}",
            "<p style=display:block>a<p style='display:block!important'>b",
            "b",
        ),
        ("nav b{display:none}", "<nav><p>a <b>b</b></nav><b>c</b>", "a c"),
        (
            "nav>*{visibility:hidden} nav > p > i{visibility:visible}",
            "<nav>a<p>b<i>c</i><b><i>d</nav>e",
            "a c e",
        ),
        ("div div{display:none}", "<div>a<div>b</div></div><div>c</div>", "a c"),
        ("p:empty, p[x], h1 + p, > p, p >, {display:none}", "<p>a", "a"),
    ],
)
def test_css_cascade_determines_visibility(sheet, body, shown):
    assert visible_text(f"<style>{sheet}</style>{body}").split() == shown.split()


def test_selector_matching_scales_to_deep_nesting():
    assert (
        visible_text(
            "<style>nav div, div div p{display:none}</style>"
            + "<div>" * 30_000
            + "a<p>b"
        )
        == "a"
    )


def test_malformed_html_does_not_drop_or_duplicate_words():
    rng = random.Random(0)
    tag_names = "p div b a ul ol li dl dt dd table tr td th tbody caption colgroup h1 h2 pre br button option svg".split()
    tags = [
        f"<{name}{suffix}>"
        for name in tag_names
        for suffix in ("", "/", " colspan=2 rowspan=3")
    ]
    tags += [f"</{name}>" for name in tag_names]
    for _ in range(3000):
        page = "".join(f"{rng.choice(tags)} w{i} " for i in range(30))
        assert sorted(re.findall(r"w\d+", visible_text(page))) == sorted(
            f"w{i}" for i in range(30)
        ), page


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<b><p>", "<ul><li>", "<table><td>", "<a x='", "</b>", "<!--", "&#1"],
)
def test_handles_deeply_nested_and_unclosed_markup(opening):
    assert visible_text("start " + opening * 30_000 + "1" * 5000).startswith("start")


def test_extract_text_returns_one_row_per_input_row(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "<p>a"),
        (3, "<p>a"),
        (4, "<p>" + "long " * 500_000),
        (None, "<body hidden>b"),
    ]
    pages = create_literal_df(spark, rows, page_id="bigint", html="string")
    pages = with_conflicting_columns(pages).selectExpr("*", "1 AS text")
    expected = [
        (None, ""),
        (1, ""),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (4, ("long " * 500_000).strip()),
    ]
    assert values(extract_text(pages).orderBy("page_id")) == expected
    assert values(extract_text(pages.limit(0))) == []


def test_strips_markup_from_sample_pages(spark, small_data):
    for text in values(page_texts(spark, small_data), "text"):
        assert "©" in text and not re.search(r"</?p>|track\(|margin:|&copy;", text)
