"""Main text of web pages.  All pages are made up for the tests."""

import time

from paneflow.llm.extraction import main_text, main_text_of

LONG = "This is a paragraph of the text that a reader came for, and it is longer than the notes around it."


def test_article_without_its_surroundings():
    page = f"""<body class="has-sidebar"><header><a href="/">Home</a> {LONG}</header><div id="cookieNotice">{LONG}</div>
    <div class="sidebar">{LONG}</div><article><header><h1>A t&icirc;tle</h1></header><p>Short.<p>two&nbsp; spaces<br>&lt;b&gt;
    <div class="ad">{LONG}</div><script>var x = "</p><p>no";</script><!-- <p>no --><p>{LONG}
    <form>{LONG}</form><section id="comments"><article>{LONG}</article></section></article><footer>{LONG}</footer>"""
    assert main_text_of(page) == f"A tîtle\n\nShort.\n\ntwo spaces <b>\n\n{LONG}"


def test_page_without_an_article_follows_its_long_blocks():
    menu = "<ul>" + "<li><a href=/x>Some page</a>" * 5 + "</ul>"
    page = f"<div>Welcome</div>{menu}<div>Near the text</div><p>{LONG}</p><p>Also near</p>{menu}<p>All rights reserved"
    assert main_text_of(page) == f"Near the text\n\n{LONG}\n\nAlso near"


def test_links_within_an_article():
    page = f'<main><p>See <a href="/a">this</a> and that in here.</p><p>{LONG}</p><p><a href="/b">{LONG}</a></p></main>'
    assert main_text_of(page) == f"See this and that in here.\n\n{LONG}"


def test_broken_and_empty_pages(spark):
    pages = [None, "", "<", "<p", "<!--", f"<article>{LONG}", f"<article><p>{LONG}<!-- open", f'<article><p title="open>{LONG}']
    rows = spark.createDataFrame(list(enumerate(pages)), "n int, html string")
    found = [r[0] for r in rows.orderBy("n").select(main_text("html")).collect()]
    assert found == ["", "", "", "", "", LONG, LONG, ""]


def test_time_grows_with_the_page():
    for part in ("<a ", "<!--", "<div>", "</div>", '<p a="', "&", "<script>", "<title>", "<p>a"):
        start = time.time()
        main_text_of(part * 100_000)
        assert time.time() - start < 10, part
