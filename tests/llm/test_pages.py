"""Main text of web pages, on made-up pages and against a plain reading of the given ones."""

from __future__ import annotations

import html
import re

import pytest

from tidemark.llm.pages import aligned, extract_pages, main_text, page_texts, parse

# Made-up pages with what surrounds an article on real ones.
FULL = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header><h2>Site</h2><nav><ul><li><a href=/>Home</a><li>News</ul></nav></header>
<div class="cookie-notice">We use cookies</div>
<article><header class="article-header"><h1>A &amp; B &lt;c&gt;</h1></header>
<p>First <b>bold</b>&nbsp;text<br>next   line<p>Second<ul><li>one<li>two <i>and</i> a half</ul>
<div class="ad">Buy</div><script>var x = "<p>no</p>";</script><!-- <p>no</p> -->
<table><tr><td>1<td>2<tr><td>3</table>tail</article>
<section id="comments"><article><p>Nice!</p></article></section>
<aside>More</aside><form><p>Sign up</p></form><footer>&copy; site</footer></body></html>"""


def test_article_without_what_surrounds_it():
    assert main_text(parse(FULL)).split("\n") == [
        "A & B <c>", "First bold text next line", "Second", "one", "two and a half", "1", "2", "3", "tail",
    ]


@pytest.mark.parametrize(
    "page, text",
    [
        (None, ""),
        ("", ""),
        (" \n ", ""),
        ("plain  text & more", "plain text & more"),
        ("<p>a</b></div>b<p>c", "ab\nc"),
        ("<head><title>t</title><p>no body tag", "no body tag"),
        ("<form><h1>t</h1><p>all in a form</form>", "t\nall in a form"),
        ("a < b <3 &unknown; &#65;", "a < b <3 &unknown; A"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>one<script>never closed <p>two", "one"),
    ],
)
def test_broken_pages(page, text):
    assert main_text(parse(page)) == text


def test_trees_are_aligned_in_order():
    page = '[[0, ""], [1, "p"], [1, "ul"], [2, "li"], [2, "li"], [1, "p"], [1, "div"]]'
    wrapper = '[[0, ""], [1, "div"], [1, "ul"], [2, "li"], [1, "p"], [1, "div"]]'
    assert aligned(page, wrapper) == {0: 0, 2: 2, 3: 3, 5: 4, 6: 5}


def test_places_that_hardly_change_become_template(spark):
    # No element says what it is: only comparing pages tells the slogan from the article.
    def page(k, more=""):
        return f"<div><p>Best site ever</p><p>Story {k} about {'x' * k}</p>{more}<div>Rights kept</div></div>"

    rows = [(k, f"http://A.example/{k}", page(k, "<p>Extra</p>" * (k % 3))) for k in range(12)]
    rows += [(20 + k, "http://b.example/", page(k)) for k in range(3)] + [(30, "http://a.EXAMPLE:80/c", None), rows[4]]
    table = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, n_chars int")
    found = [(r["page_id"], r["text"]) for r in extract_pages(table).collect()]
    own = {k: "\n".join([f"Story {k} about {'x' * k}".strip(), *["Extra"] * (k % 3)]) for k in range(12)}
    few = {20 + k: f"Best site ever\nStory {k} about {'x' * k}".strip() + "\nRights kept" for k in range(3)}
    assert sorted(found) == sorted([*own.items(), *few.items(), (30, ""), (4, own[4])])
    assert extract_pages(table.where("false")).count() == 0


def test_given_pages_equal_plain_reading(spark, odd):
    def plain(page):
        body = re.search("<article>(.*)</article>", page or "<article></article>", re.S).group(1)
        blocks = re.split("</?(?:p|h1)>", body.replace("<br>", " ").replace("<b>", "").replace("</b>", ""))
        return "\n".join(filter(None, (" ".join(html.unescape(b).split()) for b in blocks)))

    given = spark.read.parquet(f"{odd}/pages.parquet").collect()
    found = page_texts(spark, odd).collect()
    assert sorted((r["page_id"], r["text"], r["n_chars"]) for r in found) == sorted(
        (r["page_id"], plain(r["html"]), len(plain(r["html"]))) for r in given
    )
