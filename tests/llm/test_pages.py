"""Main text of pages that the tests write themselves, and of the given pages."""

from __future__ import annotations

import os
import re
from html import unescape

from ledgerframe.llm.pages import extract_main_text, main_text

SENTENCE = "The river rose in the night and by morning the lower fields were under water. "


def _page(article, around=""):
    return (f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header>"
            f"<nav><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></nav>{article}{around}"
            f"<footer>&copy; 2024</footer></body></html>")


def test_article_and_short_paragraphs_are_whole():
    body = f"<h1>High&nbsp;water</h1><p>{SENTENCE * 3}</p><p>Short.</p><ul><li>One<li>Two</ul><p>a<b>b</b> &lt;c&gt;<br>d</p>"
    want = f"High water\n{(SENTENCE * 3).strip()}\nShort.\nOne\nTwo\nab <c> d"
    rest = ("<aside>More</aside><div class='cookie-notice'>We use cookies on this site to serve you better.</div>"
            f"<form>Name <input></form><div id=comments><p>{SENTENCE}</p></div><script>var a='<p>';</script>")
    for tag in ("article", "main", "div", "section", 'div class="post-content has-sidebar"'):
        assert main_text(_page(f"<{tag}>{body}</{tag.split()[0]}>", rest)) == want
    inner = f'<article>{body}<div class="ad">Buy now. {SENTENCE}</div></article>'
    assert main_text(_page(inner)) == want


def test_parts_beside_the_largest_one_are_kept():
    long, short = (SENTENCE * 6).strip(), (SENTENCE * 4).strip()
    menu = "<div><a href=/a>One</a> <a href=/b>Two</a> <a href=/c>Three</a></div>"
    for tag in ("article", "main", "div"):
        page = lambda inner: main_text(_page(f"<{tag}>{inner}</{tag}>", menu))
        assert page(f"<h1>Title</h1><div><p>{long}</p></div>") == f"Title\n{long}"
        assert page(f"<section><p>{long}</p></section><section><h2>More</h2><p>{short}</p></section>") == f"{long}\nMore\n{short}"
    nested = f"<h1>Title</h1><p>By A.</p><div><section><div><p>{long}</p></div></section><div><ul><li>One<li>Two</ul></div></div>"
    assert main_text(_page(f"<article>{nested}</article>", f"{menu}<div>{SENTENCE}</div>")) == f"Title\nBy A.\n{long}\nOne\nTwo"


def test_short_article_beside_a_longer_box():
    box = f'<div class="gdpr-box"><p>{SENTENCE * 5}</p></div>'
    for tag in ("article", "main"):
        for around in ("", f"<div><p>{SENTENCE}</p></div>", box, box * 4):
            assert main_text(_page(f"<{tag}><h1>Flood</h1><p>It rained.</p></{tag}>", around)) == "Flood\nIt rained."


def test_paragraphs_named_after_their_subject():
    for word in ("share", "social", "search", "notice", "related", "alert", "promotion", "menu", "comment"):
        body = f'<h2 id="{word}">Part</h2><p id="{word}-figures">{SENTENCE}</p><p>{SENTENCE * 2}</p>'
        want = f"Part\n{SENTENCE.strip()}\n{(SENTENCE * 2).strip()}"
        assert main_text(_page(f'<article>{body}<div id="{word}">Other</div></article>')) == want


def test_clashing_column(spark):
    pages = spark.createDataFrame([(1, "<p>one</p>", 5), (2, None, None)], "text long, html string, html2 int")
    assert sorted(map(tuple, extract_main_text(pages, "html").collect()), key=str) == [(5, "one"), (None, "")]
    assert extract_main_text(pages.where("false"), "html").count() == 0


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<nav>Home</nav>") == ""
    assert main_text("plain words") == "plain words"
    assert main_text("<p>one<p>two &amp; three") == "one\ntwo & three"
    assert main_text("<article><p><b>bold<p>next</article>tail" + "<div" * 3).startswith("bold\nnext")
    assert len(main_text("<article>" + f"<p>{SENTENCE}</p>" * 20_000)) == 20_000 * len(SENTENCE) - 1


def test_given_pages(spark, sf_small):
    pages = spark.read.parquet(os.path.join(sf_small, "pages.parquet"))
    got = {r.page_id: r.text for r in extract_main_text(pages, "html").collect()}
    for row in pages.collect():
        article = re.search("<article>(.*)</article>", row.html, re.S)[1]
        blocks = [" ".join(unescape(re.sub("<[^>]*>", "", b.replace("<br>", " "))).split()) for b in re.split("</?(?:p|h1)>", article)]
        assert got[row.page_id] == "\n".join(b for b in blocks if b)
