"""Main text extraction. All pages are made up for the test, the broken ones on purpose."""

from __future__ import annotations

import html
import re
from string import ascii_lowercase

import pytest

from marketloom.llm import queries
from marketloom.llm.html_extraction import extract_main_text, select_content_paths
from tests.llm.support import (
    preserves_conflicting_columns,
    get_physical_plan,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.comparing import collect_dicts

PROSE = "A sentence of the story that goes on for quite a while."
MENU = (
    "<ul><li><a href=/a>Home</a><li><a href=/b>News</a><li><a href=/c>Contact</a></ul>"
)

SINGLE_PAGES = {
    None: "",
    "": "",
    "\ufeffjust  text, 1 < 2": "just text, 1 < 2",
    f"<nav>{MENU}</nav><div class='ad'>Buy</div><footer>Imprint</footer>": "",
    "<title>T</title><script>'<p>x'</script><style>p{}</style><!-- <p>y --><P>a<B>b</b>\n c<br>d<p>e": "ab c\nd\ne",
    f"<p id='>'>&lt;b&gt; &amp;amp; &eacute;&#x41;&nbsp;&#{'0' * 5000}66; &#{'9' * 5000};": "<b> &amp; éA B \ufffd",
    f"<header><h1>Site</h1></header><div id=cookieNotice>{PROSE * 3}</div><main><article><header><h1>Title</h1>"
    f"<span>Share</span></header><section><p>{PROSE}<div class='ad-slot'>Buy</div></section><section><h2 id=social>"
    f"Social</h2><ul><li>one<li><a href=x>two</a></ul></section><form><label>Mail</label></form></article>"
    f"<section id=comments><article><p>{PROSE * 9}</article></section></main><aside>{PROSE * 5}</aside>": (
        f"Title\n{PROSE}\nSocial\none\ntwo"
    ),
    f"<form><div class='has-sidebar'><div class='sidebar-left'><div class=x><h1>Title</h1><div><p>{PROSE}</div></div>"
    f"<div class=y>Some other words</div></div></div></form>": f"Title\n{PROSE}",
    f"{MENU}<p class=promo>Buy<p>{PROSE}<p hidden>no<p style='display: none'>no<pre><span class=comment># yes</span>": (
        f"{PROSE}\n# yes"
    ),
    f"<form>{MENU}<div><h2>Title</h2>{PROSE}</div></form>": f"Title\n{PROSE}",
    f"<div class=side>{PROSE * 3}</div><div class=side-by-side><h2 class=header>Title</h2>{PROSE}": f"Title\n{PROSE}",
    f"<table><tr><td>{MENU}<td><h1>Title</h1>{PROSE}<td>Weather</table>": f"Title\n{PROSE}",
    f"<article>{PROSE}<a href='cut off": PROSE,
    "<div>" * 20_000 + "deep": "deep",
    "<article>" + f"<p>{PROSE}" * 20_000: "\n".join([PROSE] * 20_000),
}


@pytest.fixture(scope="module")
def pages(table):
    return lambda *rows: table(
        queries.SCHEMAS["pages"], *({"url": url, "html": page} for url, page in rows)
    )


def make_templated_page(article: str, comments: str, page_number: int) -> str:
    """Build a page whose markup gives no hint which block is the article and which is reader comments."""
    return f"<div class='x n{page_number}'><p>{article}</p></div><div class=y><p>{comments}</p></div>"


def test_extracts_main_text_from_standalone_pages(pages):
    pages_df = pages(*((None, page) for page in SINGLE_PAGES))
    extracted_df = extract_main_text(with_conflicting_columns(pages_df, "text", "host"))
    rows = collect_dicts(extracted_df.orderBy("page_id"))
    assert [row["text"] for row in rows] == list(SINGLE_PAGES.values())
    assert preserves_conflicting_columns(rows, "host")
    assert "hashpartitioning" not in get_physical_plan(extracted_df)


def test_consensus_overrides_outliers_only_within_same_host_and_template(
    pages, one_broadcast_key
):
    typical_pages = [
        (f"https://{host}.example/{n}", make_templated_page(PROSE, "Nice.", n))
        for host in "aB"
        for n in range(3)
    ]
    outlier_pages = [
        (f"https://{host}.example/9", make_templated_page("Short.", PROSE, 9))
        for host in "abc"
    ]
    pages_df = pages(
        *typical_pages,
        *outlier_pages,
        *[("https://a.example/other", f"<section>{PROSE}</section>")] * 2,
    )
    texts = [
        row.text for row in extract_main_text(pages_df).orderBy("page_id").collect()
    ]
    assert texts == [PROSE] * 6 + ["Short.", "Short.", PROSE, PROSE, PROSE]
    assert list(
        map(tuple, select_content_paths(pages_df).orderBy("host", "path").collect())
    ) == [
        ("a.example", None, 0, 6),
        ("a.example", "body/div.x", 3, 4),
        ("a.example", "body/section", 2, 2),
        ("b.example", None, 0, 4),
        ("b.example", "body/div.x", 3, 4),
        ("c.example", None, 0, 1),
    ]


def test_host_with_many_templates_keeps_consensus_per_template(
    pages, one_broadcast_key
):
    posts = [(PROSE, "Nice."), (PROSE, "Nice."), ("Short.", PROSE)]
    themed_pages = [
        make_templated_page(*post, 0).replace("'x ", f"'theme-{theme} ")
        for theme in ascii_lowercase
        for post in posts
    ]
    blog_rows = [
        ("https://blogs.example/", page)
        for page in (*themed_pages, None, "<section>Alone</section>")
    ]
    pages_df = pages(
        *blog_rows,
        *(("https://a.example/", make_templated_page(*post, 0)) for post in posts),
    )
    extracted_df = extract_main_text(
        with_conflicting_columns(pages_df, "_layout", "path", "count")
    )
    rows = collect_dicts(extracted_df.orderBy("page_id"))
    assert [row["text"] for row in rows] == [PROSE, PROSE, "Short."] * 26 + [
        "",
        "Alone",
        PROSE,
        PROSE,
        "Short.",
    ]
    assert preserves_conflicting_columns(rows, "_layout", "path", "count")


@pytest.mark.parametrize("carried_paths", [1, 2])
def test_new_page_uses_precomputed_content_path_with_most_votes(pages, carried_paths):
    prior_pages = [
        ("https://a.example/", f"<div class={css_class}>{PROSE}</div>")
        for css_class in "xxyyy"
    ]
    pages_df = pages(
        *(
            (f"https://{host}.example/", make_templated_page(PROSE, "Short.", 0))
            for host in "ab"
        )
    )
    extracted_df = extract_main_text(
        pages_df, select_content_paths(pages(*prior_pages)), carried_paths
    )
    assert [row.text for row in extracted_df.orderBy("page_id").collect()] == [
        "Short.",
        PROSE,
    ]


def test_main_text_of_stored_pages_matches_article_element(spark, medium_dir):
    def extract_article_text(page: str) -> str:
        parts = re.split(
            "</?(?:p|h1)>",
            re.sub("<b>|<br>", "", re.search("(?s)<article>(.*)</article>", page)[1]),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_table_rows(medium_dir, "pages")
    }
    rows = queries.page_main_texts(spark, medium_dir).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)


def test_handles_empty_input(pages):
    assert extract_main_text(pages()).isEmpty()
