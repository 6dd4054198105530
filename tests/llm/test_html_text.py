"""Main text of small pages, and of odd ones."""

from __future__ import annotations

from time import perf_counter

import pytest

from storefront.llm.html_text import extract_text, main_text

ARTICLE = "<h1>A &amp; B</h1><p>First  part,\n with <b>bold</b> and <a href=x>a link</a>.<p>Second&nbsp;part.<br>"
BESIDE = "<div class='cookie notice'>We use cookies to make this page better for everyone who visits it.</div>"

# Made-up pages for the test, with the text that a reader would call the article.
PAGES = [
    ("", ""),
    ("plain &lt;text&gt;", "plain <text>"),
    (f"<html><head><title>t</title><script>'</p>'</script></head><body><nav><a>Menu</a></nav>{BESIDE}<article>{ARTICLE}</article>"
     "<section id=comments><p>What a long and thoughtful comment by some reader this is.</p></section><footer>f</footer></body></html>",
     "A & B\nFirst part, with bold and a link.\nSecond part."),
    (f"<body><header>Site</header><div><h2>Title</h2><div>{ARTICLE}</div></div><aside>More</aside>",
     "Title\nA & B\nFirst part, with bold and a link.\nSecond part."),
    (f"<body class=x><div class='wrap no-sidebar'>{BESIDE}<p>{'Some long text. ' * 20}</p></div></body>", ("Some long text. " * 20).strip()),
    (f"<body><p>Hello</p><div id=social-science>{'<p>Some long text.</p>' * 20}</div>{BESIDE}</body>", "\n".join(["Some long text."] * 20)),
    (f"<body><form action=x><article>{'<p>Some long text.</p>' * 20}<form><p>Your address</p></form></article></form>", "\n".join(["Some long text."] * 20)),
    (f"<main><header><h1>Title</h1></header><article>{'<p>First part of the text.</p>' * 9}</article><article><p>Short part.</p></article>"
     "<article><a>More to read</a></article></main>", "\n".join(["Title"] + ["First part of the text."] * 9 + ["Short part."])),
    (f"<article><p>Before.</p><article>{'<p>A long quoted text.</p>' * 9}</article><p>After.</p></article>",
     "\n".join(["Before."] + ["A long quoted text."] * 9 + ["After."])),
    (f"<article>{'<p>First part of the text.</p>' * 9}<section class='social-impact'><p>What it means for people.</p></section>"
     "<div class='social-links'><p>Tell your friends about it.</p></div></article>",
     "\n".join(["First part of the text."] * 9 + ["What it means for people."])),
    (f"<body><div><div class=text>{'<p>First part of the text.</p>' * 9}</div><div><p>The end.</p></div>"
     "<h3>You may also like</h3><ul><li><a>Another text</a><li><a>One more</a></ul></div></body>",
     "\n".join(["First part of the text."] * 9 + ["The end."])),
    ("<ul><li>one<li>two</ul>", "one\ntwo"),
    ("<nav>only a menu</nav>", ""),
    ("<!-- open comment <p>x</p>", ""),
    ("</div></p>text<p", "text<p"),
]


@pytest.mark.parametrize("html, text", PAGES)
def test_main_text(html, text):
    assert main_text(html) == text


def test_whole_texts_of_any_length_and_depth():
    long = "word " * 200_000
    assert main_text(f"<article><p>{long}</p></article>") == long.strip()
    assert main_text("<div>" * 3000 + "deep") == "deep"


@pytest.mark.parametrize("page", ["<i>x</b>", '<a "', "<div><header>x", "<p><table><i><div>x", "<a ", "</"])
def test_bad_pages_take_linear_time(page):
    started = perf_counter()
    main_text(page * 60_000)
    assert perf_counter() - started < 10


def test_every_row_has_a_text(spark):
    rows = [(1, "u", None, 1), (1, "u", None, 1), (None, None, "x", 2), (3, "v", "<p>é</p>", 3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text long")
    assert sorted(extract_text(pages).collect(), key=repr) == sorted([(1, "u", ""), (1, "u", ""), (None, None, "x"), (3, "v", "é")], key=repr)
    assert extract_text(pages.limit(0)).collect() == []
