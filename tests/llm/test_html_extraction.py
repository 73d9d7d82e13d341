"""Tests for HTML text extraction. All pages and user comments are synthetic, and some are deliberately malformed."""

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundmill.llm.html_extraction import (
    longest_common_subsequence,
    extract_main_text,
    page_texts,
)
from fundmill.llm.html_lines import flag_article_lines, extract_text_lines
from tests.comparing import values
from tests.llm.texts import with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def make_non_semantic_page(*paragraphs):
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    return "".join(
        f"<div>{line}</div>"
        for line in ("The Gazette", "Sign in", *paragraphs, "Since 1901")
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.integers(0, 5), max_size=25), st.lists(st.integers(0, 5), max_size=25)
)
def test_subsequence_is_common_and_longest(left, right):
    lcs_lengths = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            lcs_lengths[i + 1][j + 1] = (
                lcs_lengths[i][j] + 1
                if a == b
                else max(lcs_lengths[i][j + 1], lcs_lengths[i + 1][j])
            )
    positions = longest_common_subsequence(np.array(left), np.array(right)).tolist()
    right_iter = iter(right)
    assert len(positions) == lcs_lengths[-1][-1] and positions == sorted(set(positions))
    assert all(left[position] in right_iter for position in positions)


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        (
            "<p>a<b>b</B> &amp;lt;\n&#x1F642;&nbsp;c<br>d<P>e",
            ["ab &lt; 🙂 c", "d", "e"],
        ),
        (
            '<title>t</title><script>"</p><p>x"</SCRIPT ><!-- <p>y --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        ("<nav><ul><li>x<li>y</nav>z<footer>x", ["z"]),
        (
            '<p class="top-ad">x<p>y <span class=promo>x</span>z<ul><li class="share">x<li>w</ul>',
            ["y z", "w"],
        ),
        (
            '<div id="comments"><article><p>x</article></div><div class="shadow has-sidebar">y</div>',
            ["y"],
        ),
        (
            "<header>x</header><article><header><h1>y</h1></header><aside>x</aside></article>",
            ["y"],
        ),
        (
            '<form><main>y</main>x</form><p hidden>x</p><p style="display: none">x</p><svg/><main>z',
            ["y", "z"],
        ),
        ('<div>x</div><div class="post-body">the story</div>', ["the story"]),
        ('<div>the story</div><div id="content">y</div>', ["the story", "y"]),
        (
            '<div class="layout-sidebar-left"><nav>x</nav><article>y</article></div>',
            ["y"],
        ),
        ('<div class="ad">x</div><article></article>', []),
        (
            "<div>x</div><form><nav>x</nav><article><p>y<form><p>x</form></article></form>",
            ["y"],
        ),
        ("<form><p>Sign up</p></form>", []),
        (
            '<div class="layout sidebar-left"><div class="content">y</div><div class="sidebar">x</div></div>',
            ["y"],
        ),
        (f'<article>y</article><div class="sidebar"><p>{"x" * 900}</div>', ["y"]),
        (f'<div class="page sidebar"><div>{"y" * 200}</div></div>z', ["y" * 200, "z"]),
        (
            "<main><h1>y</h1><p>the story</main><div><article><p>teaser</article></div>",
            ["y", "the story"],
        ),
        ("<main><p>the story</p><article>more</article></main>", ["the story", "more"]),
        (
            '<article><section id="related-work"><p>y</section><h2 id="social-security">z</h2>',
            ["y", "z"],
        ),
        (
            '<article><h2 id="comments">y</h2><div class="related-posts">x</div><div class="ad-slot-9">x',
            ["y"],
        ),
        (
            '<article><pre><code>y <span class="token comment"># z</span></code></pre>',
            ["y # z"],
        ),
        (
            '<main><p>See <a href="/">the whole report</a></p></main>',
            ["See the whole report"],
        ),
        ("<b><nav>x</b>x</nav>y<script>never closed", ["y"]),
        ("<div>" * 20_000 + "deep" + "</p>" * 20_000 + "<a href='", ["deep"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_extracts_non_boilerplate_lines(html, lines):
    extracted = extract_text_lines(html)
    assert [
        line.text
        for line, is_article in zip(
            extracted, flag_article_lines(extracted), strict=True
        )
        if is_article
    ] == lines


def test_removes_lines_shared_with_nearest_page_across_range_partitions(spark, frame):
    rows, expected = [], []
    for page_id in range(120):
        section = ("sport", "trade", "world")[page_id % 3]
        html = make_non_semantic_page(
            f"All about {section}", f"Story {page_id}", "Sign in", f"End {page_id}"
        )
        rows.append(
            (
                page_id,
                f"https://host{page_id % 20}.test/{section}/{page_id}",
                html.replace("Sign in", "Log in", 1),
            )
        )
        expected.append((page_id, f"Story {page_id} End {page_id}", 5))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert (
            values(
                extract_main_text(frame(PAGES_SCHEMA, rows)),
                "page_id",
                "text",
                "n_shared_lines",
            )
            == expected
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_consecutive_near_duplicates_are_diffed_against_pages_outside_the_run(
    spark, frame
):
    story = " ".join(["A long story."] * 100)
    pages = [
        ("a", ["Other news"]),
        *((f"m/{n:02}", ["Our desk", story, f"Visit {n}"]) for n in range(40)),
    ]
    pages += [
        ("m/z", ["Our desk", "More news"]),
        ("x/1", [story, "One view" * 20]),
        ("x/2", [story, "Another" * 20]),
    ]
    rows = [
        (n, f"http://a.test/{path}", make_non_semantic_page(*lines))
        for n, (path, lines) in enumerate(pages)
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = values(extract_main_text(frame(PAGES_SCHEMA, rows)), "page_id", "text")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert actual[1:41] == [(n + 1, f"{story} Visit {n}") for n in range(40)]


def test_distinguishes_short_articles_from_near_duplicates_using_same_host_pages(frame):
    terms = " ".join(["Terms apply."] * 100)
    notes = [f"Note {i}" for i in range(3)]
    hosts = {
        "brief": notes,
        "mixed": [*notes, "Long" * 50, "Longer" * 50],
        "pair": notes[:2],
    }
    pages = {
        f"http://{host}.test/{n}": text
        for host, texts in hosts.items()
        for n, text in enumerate(texts)
    }
    rows = [
        (0, url, make_non_semantic_page(text, terms)) for url, text in pages.items()
    ] + [(0, "http://mixed.test/z", "Gone")]
    # A host with only short articles looks like one with only near-duplicates, so its pages (two or more) stay intact.
    ambiguous_pages = {url: text for url, text in pages.items() if "mixed" not in url}
    full_texts = {
        url: f"The Gazette Sign in {text} {terms} Since 1901"
        for url, text in ambiguous_pages.items()
    }
    expected = pages | full_texts | {"http://mixed.test/z": "Gone"}
    assert (
        dict(values(extract_main_text(frame(PAGES_SCHEMA, rows)), "url", "text"))
        == expected
    )


def test_articles_keep_shared_paragraphs_unless_trust_articles_is_disabled(frame):
    def make_page(page_id):
        return f"<div>Menu {page_id}</div><article><h1>No. {page_id}</h1><div>Print</div><p>Quoted twice</article>"

    pages = frame(
        PAGES_SCHEMA,
        [
            (page_id, f"http://a.test/{page_id}", make_page(page_id))
            for page_id in (1, 2)
        ],
    )
    assert values(extract_main_text(pages), "text") == [
        "No. 1 Quoted twice",
        "No. 2 Quoted twice",
    ]
    assert values(extract_main_text(pages, trust_articles=False), "text") == [
        "No. 1",
        "No. 2",
    ]


def test_near_duplicates_keep_main_content_and_distinct_pages_drop_shared_lines(frame):
    def make_page(story, last_line):
        return f"<nav>Menu</nav><div>The Gazette</div><main><p>{story}</p><p>Follow us</p><div>{last_line}</div></main>"

    rows = [
        (size, f"http://{size}.test/{n}", make_page("The story", f"Views {n}"))
        for size in (2, 3)
        for n in range(size)
    ]
    rows += [
        (9, f"http://news.test/{n}", make_page(f"Story number {n}", "Print"))
        for n in (10, 11)
    ]
    assert values(
        extract_main_text(frame(PAGES_SCHEMA, rows)),
        "page_id",
        "text",
        "n_shared_lines",
    ) == [
        *(
            (size, f"The story Follow us Views {n}", 0)
            for size in (2, 3)
            for n in range(size)
        ),
        *((9, f"Story number {n}", 2) for n in (10, 11)),
    ]


def test_page_texts_match_brute_force_pairing_and_alignment(spark, frame, tmp_path):
    def reference_lcs(left, right):
        lcs_table = [[[]] * (len(right) + 1) for _ in range(len(left) + 1)]
        for i, a in enumerate(left):
            for j, b in enumerate(right):
                lcs_table[i + 1][j + 1] = (
                    [*lcs_table[i][j], a]
                    if a == b
                    else max(lcs_table[i][j + 1], lcs_table[i + 1][j], key=len)
                )
        return lcs_table[-1][-1]

    rng, pages, expected = random.Random(14), {}, {}
    for page_index in range(150):
        lines = [f"Template line {n}" for n in range(12) if rng.random() < 0.7]
        for part in range(3):
            lines.insert(rng.randint(0, len(lines)), f"Story {page_index}, part {part}")
        pages[f"h{page_index % 4}.test", "/" + "".join(rng.choices("ab/", k=6))] = lines
    for (host, path), lines in pages.items():
        paths = sorted(other for other_host, other in pages if other_host == host)
        distances = {
            other: index - paths.index(path)
            for index, other in enumerate(paths)
            if other != path
        }
        nearest = min(
            distances,
            key=lambda p: (
                -len(commonprefix([p, path])),
                abs(distances[p]),
                distances[p],
            ),
        )
        shared = reference_lcs(lines, pages[host, nearest])
        expected[f"http://{host}{path}"] = " ".join(
            line for line in lines if line not in shared
        ), len(shared)

    rows = [
        (0, f"http://{host}{path}", "<div>".join(lines))
        for (host, path), lines in pages.items()
    ]
    frame(PAGES_SCHEMA, rows).write.parquet(str(tmp_path / "pages.parquet"))
    assert {
        url: (text, n)
        for _, url, text, _, n in values(page_texts(spark, str(tmp_path)))
    } == expected


def test_edge_case_rows(frame):
    many_lines = [f"Line {i}" for i in range(20_000)]
    rows = [
        (None, None, None),
        (1, "http://a.test/x", ""),
        (2, "http://a.test/x?print", make_non_semantic_page("Twice 🙂")),
        (2, "http://A.test/x", make_non_semantic_page("Twice 🙂")),
        (3, "http://a.test/y/1", make_non_semantic_page(*many_lines)),
        (4, "http://a.test/y/2", make_non_semantic_page(*many_lines, "Updated")),
        (5, "http://a.test/z", make_non_semantic_page("Last")),
        (6, None, "<nav>x</nav>No host"),
        (7, "http://alone.test/", "<div><a href='/'>Home</a></div>Alone"),
    ]
    texts = [
        "",
        "",
        "Twice 🙂",
        "Twice 🙂",
        " ".join(many_lines),
        " ".join([*many_lines, "Updated"]),
        "Last",
        "No host",
        "Alone",
    ]
    extracted = extract_main_text(
        with_conflicting_columns(
            frame(PAGES_SCHEMA, rows), "text", "host", "lines", "layout"
        )
    )
    expected = [
        (row[0], text, len(text)) for row, text in zip(rows, texts, strict=True)
    ]
    assert values(extracted, "page_id", "text", "n_chars") == expected


def test_empty_table(frame):
    assert values(extract_main_text(frame(PAGES_SCHEMA, []))) == []
