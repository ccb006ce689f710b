"""Content trees of pages and their alignment, on markup and trees made up for these tests."""

from __future__ import annotations

import random
import time

import pytest

from riskforge.llm.html_extraction import _Aligner, align, content_tree, extract_text


@pytest.mark.parametrize(("html", "text"), [
    ('<div class="layout has-sidebar"><article>whole article</article></div>', "whole article"),
    ('<div class="no-sidebar"><p>text</p><p class="share-price">4</p></div>', "text 4"),
    ('<h2 id="search-for-truth">Title</h2><p>text</p>', "Title text"),
    ('<div class="sidebar"><article>in</article></div><p>imprint</p>', "in"),
    ('<div class="main-nav">menu</div><div class="commentList">comment</div>text', "text"),
    ('<div>post</div><div id="comments"><article class="comment-body">comment</article></div>', "post"),
    ("<main><p>The lead of a story</p><article>card</article></main>", "The lead of a story card"),
    ("<main><article>The story itself</article><p>more</p></main>", "The story itself"),
    ("foo<img>bar foo<script>x</script>bar<nav>menu</nav>foo", "foobar foobar foo"),
])
def test_what_counts_as_article(html, text):
    assert " ".join(content_tree(html)[1]) == text


def _plain_score(a, b) -> int:
    if isinstance(a, int) or isinstance(b, int):
        return int(isinstance(a, int) and isinstance(b, int))
    if a[0] != b[0]:
        return 0
    best = [[0] * (len(b[1]) + 1) for _ in range(len(a[1]) + 1)]
    for i, x in enumerate(a[1]):
        for j, y in enumerate(b[1]):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + _plain_score(x, y))
    return 1 + best[-1][-1]


def test_alignment_matches_as_many_nodes_as_possible():
    rng = random.Random(1)

    def tree(depth: int, blocks: list[int]):
        if not depth or rng.random() < 0.3:
            blocks.append(len(blocks))
            return blocks[-1]
        return [rng.choice("ab"), [tree(depth - 1, blocks) for _ in range(rng.randrange(5))]]

    for _ in range(500):
        (a, x), (b, y) = [(["r", [tree(3, blocks) for _ in range(4)]], blocks) for blocks in ([], [])]
        aligner = _Aligner()
        assert aligner.score(aligner.shaped(a)[0], aligner.shaped(b)[0]) == _plain_score(a, b)
        pairs = align(a, b)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))
        assert align(a, a) == [(i, i) for i in x]


def test_long_and_broken_pages_take_seconds():
    rng = random.Random(2)
    kinds = ["<p>a</p>", "<ul><li>x<li>y</ul>", "<div><p>a<p>b</div>", "<h2>x</h2>"]
    pages = [content_tree("".join(rng.choices(kinds, k=5000))) for _ in range(2)]
    start = time.monotonic()
    assert len(align(pages[0][0], pages[1][0])) > 4000
    assert content_tree("<p><div>" + "<b>x" * 30_000 + "</p>" * 30_000)[1] == ["x" * 30_000]
    assert time.monotonic() - start < 30


def test_versions_of_an_article_are_no_template_but_heavy_surroundings_are(spark):
    version = lambda i: f"<article><h1>One article</h1><p>first</p><p>second</p><p>edited {i}</p></article>"
    heavy = lambda i: f"<article><p>Welcome</p><p>Call us</p><p>Open daily</p><h1>Head {i}</h1><p>text {i}</p></article>"
    rows = [(i, "http://versions.example/", version(i)) for i in range(30)] + [(100 + i, "http://heavy.example/", heavy(i)) for i in range(3)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[7] == "One article first second edited 7"
    assert got[101] == "Head 1 text 1"
