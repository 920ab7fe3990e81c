"""All pages here are synthetic, and some are intentionally malformed."""

import html
import re
import time

import pytest

from quayline.llm import queries, steps
from quayline.llm.html_blocks import FURNITURE, page_blocks
from quayline.llm.site_templates import extract_main_text
from tests.llm.support import generate_text, read_sample_rows, with_extra_columns
from tests.support import to_multiset, data_folder, make_df

SCHEMA = "page_id BIGINT, url STRING, html STRING"


def extracted(spark, pages: list[tuple[str, str]]) -> list[str]:
    pages_df = make_df(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], SCHEMA
    )
    return [
        row.text for row in extract_main_text(pages_df).orderBy("page_id").collect()
    ]


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<p>a  <b>b</b>c\n d</p><P>e", ["a bc d", "e"]),
        ("<p>&lt;b&gt; &amp;amp; &#228;&#xE4;&nbsp;x</p>", ["<b> &amp; ää x"]),
        ("<p><b>open<br><p>next</b> on</i></div>more", ["open", "next on", "more"]),
        (
            '<title>t</title><script>var p = "</p>";</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        ('<a title="1 > 0" href=x>a</a> 1 < 2 <3', ["a 1 < 2 <3"]),
        (
            "<ul><li class=ad>x<li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e",
            list("abcde"),
        ),
        (
            "<nav>x</nav><header><h1>x</h1></header><aside>x</aside><form>x</form><footer>x</footer>a",
            ["a"],
        ),
        (
            '<div id="cookieNotice">x</div><div class="has-sidebar shadow">a<span class=ad>x</span></div>',
            ["a"],
        ),
        (
            "<article><header><h1>a</h1><p>x</p></header>b<div id=comments><article>x</article></div>",
            ["a", "b"],
        ),
        ('<p hidden>x<p style="display: none">x<p>a<button>x</button><svg/>b', ["ab"]),
        (
            "<div><a href=1>x</a> | <a href=2>x</a> | <a href=3>x</a></div><p><a href=4>a</a>",
            ["a"],
        ),
        ("<article><ul>" + "<li><a href=1>a</a>" * 3, ["a"] * 3),
        ("<form><main>a</main></form>", ["a"]),
        ("a<!-- never closed <p>x", ["a"]),
        ('a<p class="never closed', ["a"]),
        ("a&#" + "9" * 5000 + ";", ["a�"]),
    ],
)
def test_parses_content_blocks(markup, expected):
    assert [
        block.text for block in page_blocks(markup) if block.zone != FURNITURE
    ] == expected


@pytest.mark.parametrize(
    "markup", ["<div>", "<div><li></li>", "<a x='", "<", "<b><td></td>", "<span></u>"]
)
def test_parses_deep_nesting_in_linear_time(markup):
    start_time = time.process_time()
    assert page_blocks("<u><p>a</p><div>" + markup * 50_000)[0].text == "a"
    assert time.process_time() - start_time < 10


def test_query_extracts_article_text_from_sample_pages(spark):
    expected = []
    for page in read_sample_rows("pages", "sf0.01"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[
            1
        ].replace("<b>", "")
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_multiset(
        queries.page_texts(spark, data_folder("sf0.01")).drop("n_template_blocks")
    ) == to_multiset(expected)


@pytest.mark.parametrize("broadcast_bytes", [0, steps.BROADCAST_BYTES])
def test_removes_unlabelled_boilerplate_per_host(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(steps, "BROADCAST_BYTES", broadcast_bytes)
    render_page = "<div><h2>Our site</h2>Welcome</div><div><h2>Summary</h2><p>{}</p></div><p>All rights reserved".format
    urls = [
        "https://A.example/1",
        "http://a.example:80/2",
        "//user@a.example?3",
        "https://b.example/",
        None,
    ]
    texts = extracted(
        spark,
        [(url, render_page(generate_text(seed, 9))) for seed, url in enumerate(urls)],
    )
    assert texts[:3] == [f"Summary\n{generate_text(seed, 9)}" for seed in range(3)]
    assert texts[3:] == [
        f"Our site\nWelcome\nSummary\n{generate_text(n, 9)}\nAll rights reserved"
        for n in (3, 4)
    ]


def test_removes_unlabelled_template_slot_with_varying_text(spark):
    render_page = '<div class="x1"><p>Offer {}</div><div class="x2"><p>{}<p>Ending {}</div>'.format
    hosts = ["//a.example"] * 3 + ["//b.example"]
    texts = extracted(
        spark,
        [
            (host, render_page(n, generate_text(n, 30), n))
            for n, host in enumerate(hosts)
        ],
    )
    assert texts == [f"{generate_text(n, 30)}\nEnding {n}" for n in range(3)] + [
        f"Offer 3\n{generate_text(3, 30)}\nEnding 3"
    ]


def test_removes_article_blocks_only_if_shared_by_nearly_all_articles(spark):
    bodies = [
        [generate_text(seed, 9), *["A popular quote"] * (seed < 6)]
        for seed in range(10)
    ]
    pages = [
        ("//a.example", f"<article><p>{'<p>'.join(body)}<p>Follow us</article>")
        for body in bodies
    ]
    assert extracted(spark, pages) == ["\n".join(body) for body in bodies]


def test_removes_unlabelled_comments_next_to_titled_article(spark):
    article = f"<div><h1>Title</h1></div><p>{generate_text(1, 30)}<p>End"
    comments = "<div><p>First!</p></div>"
    pages = [
        f"<div>{article}</div>{comments}",
        f"<main><article>{article}</article>{comments}</main>",
    ]
    assert (
        extracted(spark, [(None, page) for page in pages])
        == [f"Title\n{generate_text(1, 30)}\nEnd"] * 2
    )


def test_duplicate_pages_are_not_treated_as_boilerplate(spark):
    pages = [
        ("//a.example", f"<div class=ad>{i}</div><p>The story</p>") for i in range(8)
    ]
    assert extracted(spark, pages) == ["The story"] * 8


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    long_text = generate_text(1, 50_000)
    rows = [
        (None, None, None),
        (1, "", ""),
        (1, "", ""),
        (2, "no address", f"<p>{long_text}"),
    ]
    result_df = extract_main_text(
        with_extra_columns(
            make_df(spark, rows, SCHEMA), "text", "host", "blocks", "row"
        )
    )
    assert to_multiset(result_df.select("page_id", "text", "n_chars")) == to_multiset(
        [(None, "", 0), (1, "", 0), (1, "", 0), (2, long_text, len(long_text))]
    )
    assert extract_main_text(make_df(spark, [], SCHEMA)).collect() == []
