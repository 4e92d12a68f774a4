"""The pages in this file are synthetic test data, and some are intentionally malformed."""

import html
import re

import pytest

from shortlist.llm import extraction
from shortlist.llm.extraction import extract_main_text
from shortlist.llm.main_text import Article
from shortlist.llm.queries import page_texts
from shortlist.sources.inputs import create_small_df
from tests.llm.corpus import sort_rows, generate_text
from tests.support import stored

PAGE_SCHEMA = (
    "page_id long, url string, html string, text string, key string, host string"
)


def run_extraction(spark, rows):
    pages_df = create_small_df(
        spark, [(*row, "extra", "extra", "extra") for row in rows], PAGE_SCHEMA
    ).repartition(3)
    return extract_main_text(pages_df).collect()


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("", ""),
        ("plain  1 < 2 &amp;lt; &#x1F600;&eacute;", "plain 1 < 2 &lt; 😀é"),
        (
            "<title>t</title><style>p{}</style><SCRIPT>x='</p>'</SCRIPT><!-- <p>no --><p>a",
            "a",
        ),
        ("<p>a\n <b>b</b>c<p>d<br>e", "a bc\nd\ne"),
        (
            "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f<input></form><footer>f</footer>",
            "a",
        ),
        (
            "<div>outside</div><article><header><h1>T</h1></header><p>a<div class='ad-slot'>buy</div></article>",
            "T\na",
        ),
        (
            "<main><article>a</article><section id=comments><article>nice</article></section></main>",
            "a",
        ),
        (
            "<div class='has-sidebar'><h1>Title</h1><p>the story</p><div class=sidebar>s</div></div>",
            "Title\nthe story",
        ),
        (
            "<div><a href='/a>b'>Home</a> | <a href=/x/>News</a></div><p>see <a href=x>this</a><p hidden>no",
            "see this",
        ),
        (
            "<ul><li class=ad>buy<li>one</ul><table><tr><td>x<td>y</table></div><p>cut <a hre",
            "one\nx\ny\ncut",
        ),
        (
            "<div id=x><h1><a>T</a></h1><div><p>a story</div></div><div id=y><div><p>first!</div></div>",
            "T\na story",
        ),
        (
            "<section><h1>T</h1><p>part one</section><section><p>two</section><div>read on</div>",
            "T\npart one\ntwo",
        ),
        ("<h1>T</h1><p>bare<div>page</div>", "T\nbare\npage"),
        ("<p>a<script>never closed", "a"),
    ],
)
def test_extracts_main_text_from_single_page(markup, text):
    assert Article(markup).text() == text


def test_handles_deeply_nested_and_malformed_html():
    assert Article("<div><b>" * 30_000 + "deep" + "</i>" * 30_000).text() == "deep"
    assert Article("<p>x</p>" + '<a b="' * 50_001).text() == "x"


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_removes_boilerplate_subtrees_per_host(
    spark, as_on_a_cluster, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(extraction, "MAX_BROADCAST_SUBTREES", broadcast_limit)
    boilerplate = "<div><div>Our motto</div><div>Open daily</div></div>"
    rows = [
        (
            n,
            f"https://A.example/{n}",
            f"{boilerplate}<div><p>{generate_text(n, 9)}<p>Thanks!</div>",
        )
        for n in range(300)
    ]
    expected = [(n, url, generate_text(n, 9)) for n, url, _ in rows]
    other_pages = [
        (300, "http://b.example/"),
        (301, None),
        (302, None),
        (303, None),
        (None, "no host"),
    ]
    rows += [(n, url, f"{boilerplate}<p>{n}") for n, url in other_pages]
    expected += [(n, url, f"Our motto\nOpen daily\n{n}") for n, url in other_pages]
    rows += [rows[0], (304, "http://a.example:80/none", None)]
    expected += [expected[0], (304, "http://a.example:80/none", "")]
    assert sort_rows(run_extraction(spark, rows)) == sort_rows(expected)


def test_preserves_duplicate_articles_and_common_sentences(spark):
    def build_page(n):
        return f"<article><p>{generate_text(n, 9)}{'<p>Indeed.' * (n % 2)}<p>Follow us!</article>"

    rows = [(n, "http://a.example/", build_page(n)) for n in range(10)]
    rows += [(n, "http://a.example/", build_page(0)) for n in range(10, 100, 2)]
    for row in run_extraction(spark, rows):
        assert row.text == generate_text(
            row.page_id if row.page_id < 10 else 0, 9
        ) + "\nIndeed." * (row.page_id % 2)


def test_extracts_article_text_from_sample_pages(spark, small):
    def extract_article_text(markup):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", markup, re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in stored(small, "pages").to_pylist()
    }
    rows = page_texts(spark, small).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)


def test_empty_input_returns_no_rows(spark):
    assert run_extraction(spark, []) == []
