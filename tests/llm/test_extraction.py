"""All pages and hosts in these tests are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from itertools import compress

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starwright.llm import extraction, queries
from starwright.llm.extraction import extract_text, parse_pages
from starwright.llm.templates import (
    TemplateConfig,
    keys_in,
    build_outlines,
    classify_blocks,
)
from starwright.sources.scratch import checkpointed
from tests.llm.corpus import read_input_rows, generate_text, with_colliding_columns
from tests.support import to_multiset, get_test_data_path, get_max_partition_rows

PAGES_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = "< > </ <!-- --> <p> </p> <script> <article> <nav> <a = \" ' &# ; x <header> <h1>".split()


def make_non_semantic_page(article: str, ad_id: int) -> str:
    """Build a page with no semantic markup to identify the article."""
    body = "".join(f"<div>{line}</div>" for line in article.split("\n"))
    header = f"<div>Home</div><div>News</div><div>About us</div><div>{generate_text(-1 - ad_id, 9)}</div>"
    return f"<body>{header}{body}<div>Every right is reserved by Example Press.</div></body>"


def extract_texts_brute_force(*htmls: str) -> list[str]:
    """Extract text from one host's pages, counting the pages per substring by brute force."""
    parsed = parse_pages(
        pa.record_batch({"host": [1] * len(htmls), "html": list(htmls)})
    )
    distinct_pages = pa.table(
        parsed.take(np.unique(parsed["page"], return_index=True)[1])
    )
    outlines = build_outlines(distinct_pages, True, TemplateConfig())
    keys, bounds = keys_in(outlines)
    page_counts = Counter(
        key
        for page_keys in np.split(keys, bounds[1:-1])
        for key in set(page_keys) - {0}
    )
    classified = classify_blocks(
        outlines, np.array([page_counts[key] for key in keys]), TemplateConfig()
    )
    keep_masks = {row["page"]: row["kept"] for row in classified.to_pylist()}
    return [
        "\n".join(
            block["text"] for block in compress(row["blocks"], keep_masks[row["page"]])
        )
        for row in parsed.to_pylist()
    ]


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>a &amp;lt; b &#233;&copy;\n\t c", "a &lt; b é© c"),
        ("<p>one<p>un<b>bro</b>ken<br>next", "one\nunbroken\nnext"),
        ('<SCRIPT>var t="</p>"</script><style>p{}</style>1 < 2', "1 < 2"),
        ("<!-- <p>no --><title>t</title>* * *", "* * *"),
        ('<p title="a > b">text<script>never closed', "text"),
        ("<nav>menu</nav><form>name</form><aside>more</aside>body<footer>end", "body"),
        ("<ul><li><a>Home</a> | <li><a>News</a></ul><p>see <a>this</a>", "see this"),
        (
            '<div class="has-sidebar"><p>body</p><div id="cookie-notice">ok</div></div>',
            "body",
        ),
        (
            "x<article><header><h1>Title</h1>by me</header><p>body</article>y",
            "Title\nbody",
        ),
        ("top<main><p>body<p><a>Read on</a></main>end", "body"),
        ("<main><article>body</article><div>a reader says</div></main>", "body"),
        ("<p>shown<p hidden>not shown", "shown"),
        (
            '<main><p>body<div class="comments"><article>first!</article></div></main>',
            "body",
        ),
        (f"&#{'9' * 5000};", "�"),
    ],
    ids=range(14),
)
def test_extracts_single_page_text_from_markup(html, text):
    assert extract_texts_brute_force(html) == [text]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*HTML_FRAGMENTS, " "])).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_malformed_html_yields_trimmed_blocks(htmls):
    assert all(
        not re.search(r"^\s|\s$|\s\s", text)
        for text in extract_texts_brute_force(*htmls)
    )


def test_removes_repeated_boilerplate_and_ads_but_keeps_duplicates_and_quotations():
    articles = [generate_text(n + 100, 60) for n in range(20)]
    articles += [
        articles[0],
        f"{articles[1]}\nUpdated since.",
        f"{articles[2]} Or so they say.",
    ]
    articles += [
        f"{generate_text(n, 36)}\n{generate_text(200, 12)}\n{generate_text(n + 50, 36)}"
        for n in (201, 202)
    ]
    pages = [
        make_non_semantic_page(article, n % 5) for n, article in enumerate(articles)
    ]
    assert extract_texts_brute_force(*pages) == articles


def test_removes_notice_repeated_in_every_article():
    articles = [generate_text(n, 30, 30) for n in range(6)]
    notice = "<p>Please support our work by becoming a member today.</p>"
    assert (
        extract_texts_brute_force(
            *(f"<article><p>{text}</p>{notice}</article>" for text in articles)
        )
        == articles
    )


def test_splits_skewed_host_and_handles_edge_case_rows(wide_cluster, monkeypatch):
    monkeypatch.setattr(extraction, "_GROUP_BYTES", 30_000)
    texts = [
        (n, f"https://Example.org:80/{n}", generate_text(n + 100, 60))
        for n in range(900)
    ]
    texts += [texts[0], (900, "http://example.org", generate_text(1, 40_000))]
    pages = [
        (page_id, url, make_non_semantic_page(text, 0)) for page_id, url, text in texts
    ]
    edge_cases = [
        (None, None, "no address"),
        (1, "::", ""),
        (2, "ftp://lone.example", "plain text"),
    ]
    pages_df = wide_cluster.createDataFrame(
        [*pages, *edge_cases, (3, None, None)], PAGES_SCHEMA
    )
    result_df = extract_text(with_colliding_columns(pages_df))
    assert to_multiset(result_df.select("page_id", "url", "text")) == Counter(
        [*texts, *edge_cases, (3, None, "")]
    )
    assert get_max_partition_rows(result_df) < len(pages) / 4


@pytest.mark.parametrize("group_bytes", [300, 30_000])
def test_splitting_host_does_not_change_extracted_text(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(extraction, "_GROUP_BYTES", group_bytes)
    notice = "Please support our work by becoming a member today."
    articles = [generate_text(n + 1000, 30, 30) for n in range(200)]
    # Each ad is on two pages; the notice's frequency is at or just below the removal threshold.
    pages = [
        ("plain", make_non_semantic_page(text, n // 2), text)
        for n, text in enumerate(articles)
    ]
    for n, text in enumerate(articles):
        without_notice, with_notice = (
            f"<article><p>{text}</p>{suffix}</article>" for suffix in ("", notice)
        )
        pages.append(("enough", with_notice if n < 160 else without_notice, text))
        pages.append(
            ("few", with_notice, f"{text}\n{notice}")
            if n < 159
            else ("few", without_notice, text)
        )
    pages += [
        (host, f"{html}<!-- a copy -->", text) for host, html, text in pages[:250]
    ]
    rows = [
        (n, f"https://{host}.example/{n}", html)
        for n, (host, html, _) in enumerate(pages)
    ]
    result_df = extract_text(spark.createDataFrame(rows, PAGES_SCHEMA)).select(
        "page_id", "text"
    )
    assert sorted(result_df.collect()) == [
        (n, text) for n, (_, _, text) in enumerate(pages)
    ]


def test_duplicate_pages_are_spread_across_partitions(wide_cluster):
    articles = [generate_text(n if n % 2 else 0, 40) for n in range(600)]
    pages = [
        (n, f"//example.org/{n}", make_non_semantic_page(text, 0))
        for n, text in enumerate(articles)
    ]
    result_df = extract_text(
        checkpointed(wide_cluster.createDataFrame(pages, PAGES_SCHEMA).repartition(8))
    )
    assert dict(result_df.select("page_id", "text").collect()) == dict(
        enumerate(articles)
    )
    assert get_max_partition_rows(result_df) < len(pages) / 4


def test_empty_input_returns_no_rows(spark):
    assert extract_text(spark.createDataFrame([], PAGES_SCHEMA)).isEmpty()


def test_extracts_articles_from_sample_pages(spark):
    def extract_article(html):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    expected = {
        page_id: extract_article(html)
        for page_id, html in read_input_rows("sf0.1", "pages", "page_id", "html")
    }
    rows = queries.page_texts(spark, get_test_data_path("sf0.1")).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows) and any(
        row.n_repeated for row in rows
    )
