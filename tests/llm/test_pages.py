"""Operators on web pages."""

from __future__ import annotations

import pytest

from tracksmith.llm import html_text, url_rules

PAGES = "page_id long, url string, html string"
# Made-up pages for the test.
FRAME = ('<html><head><title>T</title></head><body><header>Site</header><nav><a href="/">Home</a></nav>{}'
         '<section id="comments"><p>First!</p></section><footer>&copy; x</footer></body></html>')
MARKED = FRAME.format("<article><h1>Caf&eacute; &amp; b<b>a</b>r</h1><p>one\n two<p>three<script>x('</p>')</script></article>")


def test_main_text_leaves_out_everything_else(spark):
    rows = [(1, "http://a.org/1", MARKED), (2, "http://a.org/2", None), (None, None, "a &lt; b"), (3, "http://b.org", ""),
            (4, "http://b.org/4", FRAME.format("<div><p>plain</p></div><form>search</form><aside>more</aside>"))]
    found = {r.page_id: (r.text, r.n_chars) for r in html_text.main_texts(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {1: ("Café & bar one two three", 24), 2: ("", 0), None: ("a < b", 5), 3: ("", 0), 4: ("plain", 5)}
    assert html_text.main_texts(spark.createDataFrame([], PAGES)).count() == 0


@pytest.mark.parametrize("body, text", [
    ('<p>one <span class="ad">Buy</span> two</p><p>three</p>', "one two three"),
    ('<a id="comments"></a><p>one</p>', "one"),
    ('<p><a class="share"><b>Send</b> <a href="/">one</a></p><p>two', "one two"),
    ('<p class="ad">Buy<p>one<p>two', "one two"),
    ('<ul><li class="ad">Buy<li>one</ul><table><tr><td class="ad">Buy<td>two<tr><td>three</table>', "one two three"),
    ('<div><span class="ad">Buy</div><p>one</p>', "one"),
    ('<a class="share"><div>Send</a>one</div>two', "one two"),
    ('<p class="ad">Buy</p>one</p>two</p>three', "one two three"),
])
def test_marked_elements_end_where_html_ends_them(body, text):
    for page in (f"<article>{body}</article><footer>x</footer>", f"<head><title>T</title><body>{body}"):
        tokens, texts = html_text.page_stream(page)
        stream, places = html_text.fold(tokens)
        assert html_text._article(texts, tokens, places, html_text.slots_inside(stream)) == text


@pytest.mark.parametrize("part, inside", [
    ('div class="social-history"', True), ('p class="related-work"', True), ('section id="legal"', True), ('p class="notice-period"', True),
    ('h2 class="section-header"', True), ('div class="text cookie-recipe"', True), ('div class="notice"', False), ('div id="cookie-notice"', False),
    ('div class="box related-posts"', False), ('div class="social_links"', False), ('ul class="comment-list-2"', False),
    ('section id="comments"', False), ('div class="my-ad"', False), ("div role=navigation", False)])
def test_names_of_topics_lose_no_text(part, inside):
    tokens, texts = html_text.page_stream(f"<article><p>one</p><{part}>two</{part.split()[0]}></article>")
    stream, places = html_text.fold(tokens)
    assert html_text._article(texts, tokens, places, html_text.slots_inside(stream)) == ("one two" if inside else "one")


def test_misleading_article_marks_lose_no_text(spark):
    bodies = ['<h1 class="post-title">Title</h1><div class="text">all</div>', '<div class="post-title">Title</div><div>the whole article</div>',
              '<div class="post-title">Long title</div><div>short</div>',
              "<article><p>marked article</p></article><div>rest</div>", "<section><p>plain</p></section>"]
    rows = [(i, f"http://a.org/{i}", FRAME.format(b)) for i, b in enumerate(bodies)]
    found = {r.page_id: r.text for r in html_text.main_texts(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {0: "Title all", 1: "Title the whole article", 2: "Long title short", 3: "marked article", 4: "plain"}


def test_verdicts_follow_rules_then_aliases(spark):
    rows = [(1, "https://EXAMPLE.com/en/x?q#f"), (2, "http://www.example.com/en/x"), (3, "http://a.net/es/1"), (4, "http://old.org/1"),
            (5, "http://new.org/1#top"), (6, "http://old.org/2"), (7, None), (8, "no scheme"), (9, "http://example.com")]
    pages = spark.createDataFrame([(i, u, None) for i, u in rows], PAGES)
    links = [("http://old.org/1", "http://a.net/es/1"), ("http://new.org/1", "https://old.org/1/"),
             ("http://old.org/2", "http://a.net/fr/2"), ("http://www.example.com/en/x", "http://old.org/2")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict)
             for r in url_rules.judge_urls(pages, spark.createDataFrame(links, "src string, dst string")).collect()}
    assert found[1] == ("example.com", "/en/x", "example.com/en/", "block")
    assert found[2][2:] == ("www.example.com/en/", "allow")
    assert [found[i][3] for i in (3, 4, 5)] == ["block"] * 3
    assert found[6][2:] == (None, "allow")
    assert found[7] == found[8] == ("", "", None, "allow")
    assert found[9] == ("example.com", "", None, "allow")


def test_aliases_from_markup(spark):
    html = '<link href="https://b.org/?a=1&amp;b=2" rel="canonical"><meta http-equiv=refresh content="0; url=https://c.org/">'
    pages = spark.createDataFrame([(1, "http://a.org", html), (2, "http://d.org", None), (3, None, html)], PAGES)
    assert {tuple(r) for r in url_rules.page_aliases(pages).collect()} == {
        ("http://a.org", "https://b.org/?a=1&b=2"), ("http://a.org", "https://c.org/")}


@pytest.mark.parametrize("target, url", [
    ("/es/page", "https://a.net/es/page"), ("//b.net/es/1", "https://b.net/es/1"), ("x?q=/../y", "https://a.net/d/x?q=/../y"),
    ("../es/./x", "https://a.net/es/x"), ("?p=2", "https://a.net/d/e?p=2"), ("mailto:x", None)])
def test_relative_aliases_in_tags_of_any_length(spark, target, url):
    html = f'<link data-x="{"x" * 5000}" rel="canonical" href="{target}"><meta http-equiv="refresh" content="0; url={target}">'
    pages = spark.createDataFrame([(1, "https://a.net/d/e?q=1#f", html)], PAGES)
    assert {r.dst for r in url_rules.page_aliases(pages).collect()} == ({url} if url else set())


def test_blocked_canonical_path_blocks_the_page(spark):
    pages = spark.createDataFrame([(1, "http://a.net/p", '<link rel="canonical" href="/es/page">')], PAGES)
    assert [r.verdict for r in url_rules.judge_urls(pages, url_rules.page_aliases(pages)).collect()] == ["block"]


def test_incomplete_urls_have_no_aliases(spark):
    pages = spark.createDataFrame([(1, "one", None), (2, "two", None), (3, "http://a.net/es/1", None)], PAGES)
    links = spark.createDataFrame([("one", "http://a.net/es/1")], "src string, dst string")
    assert {r.page_id: r.verdict for r in url_rules.judge_urls(pages, links).collect()} == {1: "allow", 2: "allow", 3: "block"}
