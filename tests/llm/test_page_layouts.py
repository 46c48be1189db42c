"""Articles from made-up sites of many layouts: all of the article and nothing else."""

import pytest
from pyspark.sql import functions as F

from reviewlens.llm import html_extraction

BODY = "<p>First part {n} of the story, told at length.</p><p>Second part, with a <a href='/x'>link</a> in it.</p>"
TEXT = "First part {n} of the story, told at length.\nSecond part, with a link in it."
MENU = "<li><a href='/a'>News</a></li><li><a href='/b'>Sport and more</a></li>"

LAYOUTS = {
    "comments as articles": ("<main><h1>Title {n}</h1>" + BODY + "</main><div id='comments'><article><p>I liked this one a lot, thanks!</p></article></div>", "Title {n}\n" + TEXT),
    "teasers as articles": ("<article><h1>Title {n}</h1>" + BODY + "</article><div class='related'><article><p>Another story you may like</p></article></div>", "Title {n}\n" + TEXT),
    "menu in the wrapper": ("<div class='wrapper'><ul class='categories'>" + MENU + "</ul><div class='story'>" + BODY + "</div></div>", TEXT),
    "title beside the story": ("<div class='post'><h1>Title {n}</h1><p>A lead.</p><div class='entry'>" + BODY + "</div></div>", "Title {n}\nA lead.\n" + TEXT),
    "linked title": ("<div class='post'><h2><a href='/{n}'>Title {n}</a></h2><div class='entry'>" + BODY + "</div></div>", "Title {n}\n" + TEXT),
    "table layout": ("<table><tr><td class='menu'>" + "<a href='/a'>Home</a> " * 9 + "</td><td>" + BODY + "</td></tr></table>", TEXT),
    "sections": ("<header><p>The Site</p></header><section class='s{n}'>" + BODY + "</section><footer>About us</footer>", TEXT),
    "forms and notices": ("<div class='cookie-notice'>We use cookies</div><div id='content'><form>Search<input></form>" + BODY + "</div>", TEXT),
    "long attribute": ("<main data-state=\"" + "a > b; " * 3000 + "\">" + BODY + "</main>", TEXT),
    "long class names": ("<div class='" + "x" * 90 + "a'><p>" + "<a href='/t'>Tag</a> " * 5 + "</p></div><div class='" + "x" * 90 + "b'>" + BODY + "</div>", TEXT),
    "deep nesting": ("<div>" * 200 + BODY + "</div>" * 200, TEXT),
}


@pytest.mark.parametrize("pages_alike", [1, 4])
def test_every_layout_gives_exactly_the_article(spark, pages_alike):
    rows, expected = [], {}
    for site, (page, text) in enumerate(LAYOUTS.values()):
        for n in range(pages_alike):
            key = len(rows)
            html = f"<html><body class='login'>{page.replace('{n}', str(n))}</body></html>"
            rows.append((key, f"http://site{site}.example/{n}", html, "clash"))
            expected[key] = text.replace("{n}", str(n))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, path string").withColumn("host", F.lit(1))
    found = {r["page_id"]: r["text"] for r in html_extraction.extract_main_text(pages).collect()}
    names = list(LAYOUTS)
    assert {names[k // pages_alike]: v for k, v in found.items() if v != expected[k]} == {}


def test_long_and_repeated_pages_and_empty_tables(spark):
    schema = "page_id long, url string, html string"
    line = "One more paragraph of the long page."
    long = "<main>" + f"<p>{line}</p>" * 20_000 + "</main>"
    n = 20_000 * (len(line) + 1) - 1
    found = html_extraction.extract_main_text(spark.createDataFrame([(1, "http://a.b/", long), (1, "http://a.b/", long), (2, None, None)], schema))
    assert sorted((r["page_id"], r["n_chars"]) for r in found.collect()) == [(1, n), (1, n), (2, 0)]
    assert html_extraction.extract_main_text(spark.createDataFrame([], schema)).collect() == []
