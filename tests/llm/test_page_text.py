"""Wrappers of made-up pages, and the article text that is read through them."""

import json
import time

import pytest

from folio.llm import page_text


def read(*pages):
    """Main text of each page by the wrapper of all of them."""
    wrapper = page_text.Wrapper()
    for page in pages:
        wrapper.add(page)
    slots = frozenset(wrapper.article_slots())
    return [page_text.main_text(page, slots) for page in pages]


def test_mismatches_become_optional_repeated_and_slots():
    wrapper = page_text.Wrapper()
    wrapper.add("<div><h1>One</h1><p>a</p><p>b</p><b>Fixed</b></div>")
    wrapper.add("<div><h1>Two</h1><h2>More</h2><p>c</p>Fixed</div>")
    assert wrapper.expression() == "<div><h1>#</>(<h2>More</>)?(<p>#</>)+Fixed</>"


def test_groups_that_come_again():
    wrapper = page_text.Wrapper()
    wrapper.add("<dl><dt>a<dd>b<dt>c<dd>d</dl>")
    assert wrapper.expression() == "<dl>((<dt>#</>)+(<dd>#</>)+)+</>"


def test_joined_parts_equal_one_wrapper():
    pages = [f"<body><nav>Menu</nav><div>{'<p>x</p>' * (i % 3)}<h2>t{i}</h2></div></body>" for i in range(9)]
    whole, parts, joined = page_text.Wrapper(), [page_text.Wrapper() for _ in range(3)], page_text.Wrapper()
    for i, page in enumerate(pages):
        whole.add(page)
        parts[i // 3].add(page)
    for part in parts:
        joined.join(json.loads(json.dumps(part.rows())))
    assert joined.expression() == whole.expression()
    assert joined.article_slots() == whole.article_slots()


@pytest.mark.parametrize("page, text", [
    ('<div class="layout no-sidebar"><article><p>Story</p></article></div>', "Story"),
    ('<div class="sidebar-right"><article>Story</article></div>', "Story"),
    ('<main><div class="post related-posts-off"><p>Story</p></div></main>', "Story"),
    ("<article>Teaser</article><div>The long story of a day</div>", "Teaser\nThe long story of a day"),
    ('<article>Story<div class="share">Share</div></article><div class="comments"><article>Me too</article></div>',
     "Story"),
    ('<nav>Menu</nav><div class="ad">Buy</div><footer>End</footer>', ""),
    ("<article><p>a &lt;\n b<p>c<br>d<script>x</script></article>", "a < b\nc d"),
    ("", ""),
])
def test_article_is_kept_whole(page, text):
    assert read(page) == [text]


def test_template_texts_outside_articles_are_left_out():
    pages = [f"<div class=top>Our site</div><div class=body><p>story {i}</p></div>" for i in range(4)]
    assert read(*pages) == [f"story {i}" for i in range(4)]


def test_copies_of_one_article_are_not_a_template():
    assert read(*["<div><p>The same story</p></div>"] * 5) == ["The same story"] * 5


@pytest.mark.parametrize("page", ["<a " * 100_000, "<p \"" * 80_000, "<p '\" " * 50_000, "<!" * 150_000,
                                  "<div>" * 30_000 + "</p>" * 30_000 + "x",
                                  "".join(f"<p class={'abcdefghij'[i % 10] * (i // 10 % 90 + 1)}>t" for i in range(9000))])
def test_broken_pages_end_soon(page):
    began = time.monotonic()
    read(page)
    assert time.monotonic() - began < 15


def test_pages_of_many_hosts(spark):
    rows = [(i, f"http://h{i % 3}.example/{i}", f"<nav>Menu</nav><article><p>story {i}</p></article>")
            for i in range(30)]
    rows += [(100, None, "<article>no url</article>"), (101, "http://h0.example/x", None), (None, "odd", ""),
             (1, *rows[1][1:])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    got = sorted(((r.page_id, r.text) for r in page_text.extract_main_text(pages).collect()), key=str)
    assert got == sorted([*((i, f"story {i}") for i in range(30)), (100, "no url"), (101, ""), (None, ""),
                          (1, "story 1")], key=str)
    assert page_text.extract_main_text(pages.where("false")).count() == 0
