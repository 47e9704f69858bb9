"""Tests for single-page text extraction and per-host voting on content paths. All pages are synthetic."""

import html
import random
import re

import pytest

from caretally.llm.html_extraction import extract_main_text, select_top_paths
from caretally.llm.html_pages import Page
from tests.llm.support import generate_text
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
BOILERPLATE_HTML = """<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style><script>x="</p><p>no"</script></head>
<body class="has-sidebar"><header><h1>Site name</h1></header><div id="cookieNotice">We use cookies</div>
<main><article><header><h1>Fish &amp; chips</h1></header><!-- <p>no</p> -->
<p title="a > b">One   <b>bold<i>er</b></i>\n<a href=/x>link</a>&#x1F600;<span class=ad>Buy</span><p>1 < 2<br>
<div class="ad-slot"><p>Buy now</div><ul><li>first<li>second</ul><table><tr><td>left<td>right</table>
<ul><li><a>More</a><li><a>Other</a><li><a>Next</a></ul><form><p>Sign up</form><p hidden>secret</p>
<section class="comments"><article><p>A reader has far more to say than the author ever had, and says it.</article>
</section><footer>Tags</footer></article><aside>About us</aside></main><footer>Legal</footer>"""


def own_text(markup):
    page = Page(markup)
    return page.text_of(page.at(path)) if (path := page.best_path()) else ""


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            BOILERPLATE_HTML,
            "Fish & chips\nOne bolder link\U0001f600\n1 < 2\nfirst\nsecond\nleft\nright",
        ),
        ("plain &lt;p&gt; text", "plain <p> text"),
        ("<nav><a>Home</a></nav><footer>Only clutter</footer>", ""),
        ("<FORM><DIV CLASS=content><P>Wrapped</P></DIV><input></FORM>", "Wrapped"),
        ("</div></p><p>Stray ends<script>never closed <p>no", "Stray ends"),
        ("No such &#" + "9" * 5000 + ";", "No such \ufffd"),
        ("<div>" * 50_000 + "Deep", "Deep"),
        ("<p>Open" + "<a " * 50_000, "Open"),
        ("<article>" + "<p>Long" * 50_000, "\n".join(["Long"] * 50_000)),
    ],
    ids=range(9),
)
def test_extracts_only_main_content(markup, text):
    assert own_text(markup) == text


@pytest.mark.parametrize(
    ("layout", "text"),
    [
        (
            '<div class="layout sidebar-left"><div class=col><p>{0}</div><div class=sidebar>About</div></div>',
            "{0}",
        ),
        (
            "<div class=sidebar-right><main><p>{0}</main><aside>About</aside></div><div>Legal</div>",
            "{0}",
        ),
        (
            "<form><div class=x><p>{0}</p><label>Search</label></div><footer>Legal</footer></form>",
            "{0}",
        ),
        ('<article class="post comments-open"><p>{0}</article><div>Legal</div>', "{0}"),
        (
            "<article><p>{0}<pre>x = 1 <span class=comment># why</span></pre></article>",
            "{0}\nx = 1 # why",
        ),
        (
            "<article><h2 id=related-work>Related work</h2><p>{0}<h2 class=related>More</article>",
            "Related work\n{0}",
        ),
        ("<p>&#" + "0" * 5000 + "66;", "B"),
        ("<div class=sidebar><div><p>{0}</div></div><footer>Legal</footer>", ""),
        ("<div class=comments><div><p>{0}</div></div>", ""),
        ("<div hidden class=sidebar-left><div><p>{0}</div></div>", ""),
        ("<form><p>{0}</form>", ""),
        ("<form><div>Your name <input></div></form>", ""),
    ],
    ids=range(12),
)
def test_distinguishes_boilerplate_from_similarly_named_content(layout, text):
    article_text = " ".join(["A sentence of the story."] * 6)
    assert own_text(layout.format(article_text)) == text.format(article_text)


@pytest.mark.parametrize("broadcast", [True, False])
def test_host_majority_path_overrides_outlier_page(request, table, broadcast):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    long_comment = generate_text(random.Random(0), 80).replace("\n", " ")

    def build_page(page_id, article_text, comment_text):
        return f'<div class="k-{page_id} x{page_id}"><p>{article_text}</div><div class="z"><p>{comment_text}</div>'

    rows = [
        (n, f"https://News.example:8/{n}", build_page(n, f"The story number {n}", "ok"))
        for n in range(6)
    ]
    rows += [
        (6, "http://me@news.example/6", build_page(6, "Brief", long_comment)),
        (7, "http://news.example/7", "<section><p>Another template</section>"),
        (8, "http://alone.example/", build_page(8, "Brief", long_comment)),
        (9, None, build_page(9, "Brief", long_comment)),
        (10, "http://news.example/10", None),
    ]
    pages_df = table(rows, PAGES_SCHEMA)
    assert dict(collect_sorted_rows(select_top_paths(pages_df, min_share=0.5)))[
        "news.example"
    ] == ["body>div.k-#"]
    assert collect_sorted_rows(extract_main_text(pages_df), "page_id", "text")[5:] == [
        (5, "The story number 5"),
        (6, "Brief"),
        (7, "Another template"),
        (8, long_comment),
        (9, long_comment),
        (10, ""),
    ]
