"""Extract the main text of web pages.

A page is cut into blocks at the elements that start a new line.  Two passes label them:

1. Each block is judged alone.  Many links, or little text with any link, mark boilerplate;
   long text with many stop words marks content.  All others, mostly short ones, stay open.
2. An open block takes the label of the nearest decided block.  The edges of an ``article``
   or ``main`` element count as content, so an article of short lines only is kept, too.

Elements made for menus, notices, comments and the like are left out before, whatever they
say, and if a page marks its article, nothing outside it is content.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paneflow.sources.tables import read_table

#: Frequent words of German, English, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset("""
aber als auch auf aus bei das dem den der die ein eine es für ist mit nicht sich sie und von wie zu
a and are as at be but by for from have he in is it not of on or that the they this to was with you
au avec ce dans des du elle en est et il la le les mais ne par pas pour que qui sur un une
como con del el ella esta hay las lo los más muy no para pero por se sin son su una y
alla anche che di gli hanno i ma nel non per più sono
ao com da das do e mas não o os um uma
dat een het niet van voor zijn
""".split())

#: Characters from which a block can be content by itself, and least share of stop words.
LONG = 70
STOP_SHARE = 0.2
#: Share of characters in links from which a block is boilerplate.
LINK_SHARE = 0.35

#: Elements that begin and end a block.
BLOCKS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre search section summary table tbody td tfoot th thead
tr ul
""".split())
#: Elements whose content holds no tags.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text isn't shown as text, or belongs to a control.
UNREAD = frozenset("""
audio button canvas datalist iframe math noscript object option script select style svg template textarea title video
""".split())
#: Elements made for anything but the main text.
ASIDE = frozenset("aside dialog footer form menu nav search".split())
#: Words in a class, id or role that tell the same.
ASIDE_WORDS = frozenset("""
ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
cookie cookies disclaimer disqus footer masthead menu modal nav navbar navigation newsletter notice pager pagination
popup promo promoted related respond share sharing sidebar social sponsor sponsored subscribe toolbar widget
""".split())

TEXT, ASIDE_TEXT, NO_TEXT, ARTICLE = "text", "aside", "none", "article"
# A comment, a declaration or a tag.  Every part may also end with the page, so each
# character is read once, however broken the page is.
_MARKUP = re.compile(r"""
    <!--(?:-?>|.*?(?:--!?>|\Z))
    |<[!?][^>]*+(?:>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+(?:"|\Z)|=\s*+'[^']*+(?:'|\Z)|[^>])*+)(?:>|\Z)
""", re.IGNORECASE | re.DOTALL | re.VERBOSE)
_RAW_END = {tag: re.compile(f"</{tag}(?![a-z])", re.IGNORECASE) for tag in RAW}
_ATTRIBUTE = re.compile(r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S++)))?""")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
_WORD = re.compile(r"[^\W\d_]+")


class _Blocks:
    """Collects (text, characters in links, number of the article or 0) of every block."""

    def __init__(self, html: str) -> None:
        self.found: list[tuple[str, int, int]] = []
        # Elements with the place their text belongs to and the article they are in.
        self.open: list[tuple[str, str, int]] = [("", TEXT, 0)]
        self.counts: dict[str, int] = {}
        self.parts: list[str] = []
        self.linked = self.articles = 0
        at = 0
        while markup := _MARKUP.search(html, at):
            self.read_text(html[at : markup.start()])
            at, tag = markup.end(), (markup["tag"] or "").lower()
            if markup["end"]:
                self.read_end(tag)
            elif tag:
                self.read_start(tag, markup["attributes"])
                if tag in RAW:
                    end = _RAW_END[tag].search(html, at)
                    at = end.start() if end else len(html)
        self.read_text(html[at:])
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        _, place, article = self.open[-1]
        if text and place != ASIDE_TEXT:
            self.found.append((text, self.linked, article))
        self.parts, self.linked = [], 0

    def place_of(self, tag: str, attributes: str) -> str:
        outer = self.open[-1][1]
        if outer == NO_TEXT or tag in UNREAD:
            return NO_TEXT
        values = {name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)}
        names = _NAME_PARTS.findall(" ".join(values.get(name, "") for name in ("class", "id", "role")))
        aside = "hidden" in values or not ASIDE_WORDS.isdisjoint(part.lower() for part in names)
        if tag in ("article", "main"):
            # The whole page often has a class about its side bar, so only a name of the article's own counts.
            inside = outer == ARTICLE or any(self.counts.get(t) for t in ("article", *ASIDE))
            return outer if inside and not aside else ASIDE_TEXT if aside and tag == "article" else ARTICLE
        if tag in ("html", "body"):
            return TEXT
        if tag == "header":
            return outer if outer == ARTICLE else ASIDE_TEXT
        return ASIDE_TEXT if aside or tag in ASIDE else outer

    def read_start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag in ("p", "li") and self.open[-1][0] == tag:
            self.close_last()  # its end tag may be left out
        place, article = self.place_of(tag, attributes), self.open[-1][2]
        if place == ARTICLE and not article:
            self.articles += 1
            article = self.articles
        self.open.append((tag, place, article))
        self.counts[tag] = self.counts.get(tag, 0) + 1

    def close_last(self) -> str:
        tag = self.open.pop()[0]
        self.counts[tag] -= 1
        return tag

    def read_end(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        if self.counts.get(tag):
            while self.close_last() != tag:
                pass

    def read_text(self, text: str) -> None:
        if text and self.open[-1][1] != NO_TEXT:
            self.parts.append(unescape(text))
            if self.counts.get("a"):
                self.linked += len(self.parts[-1].strip())


def _judge(text: str, linked: int, article: int) -> bool | None:
    """Whether a block is content by itself; None if that is open."""
    if linked > LINK_SHARE * len(text) or (linked and len(text) < LONG and not article):
        return False
    if len(text) < LONG:
        return None
    words = _WORD.findall(text.lower())
    return True if sum(w in STOP_WORDS for w in words) >= STOP_SHARE * len(words) > 0 else None


def _inherit(labels: list[bool | None], edge: bool) -> list[bool]:
    """Open labels become that of the nearest decided one, of two equally near ones the better."""
    before, distance, last = [], 0, edge
    for label in labels:
        distance, last = (0, label) if label is not None else (distance + 1, last)
        before.append((distance, last))
    result, distance, last = [], 0, edge
    for label, (other, earlier) in zip(reversed(labels), reversed(before), strict=True):
        distance, last = (0, label) if label is not None else (distance + 1, last)
        result.append(last if distance < other else earlier if other < distance else last or earlier)
    return result[::-1]


def main_text_of(html: str | None) -> str:
    """The main text of one page, its blocks parted by empty lines."""
    page = _Blocks(html or "")
    blocks = page.found
    labels = [_judge(*block) for block in blocks]
    kept: list[str] = []
    for article in range(1, page.articles + 1):
        inside = [i for i, block in enumerate(blocks) if block[2] == article]
        fits = _inherit([labels[i] for i in inside], True)
        kept += [blocks[i][0] for i, fit in zip(inside, fits, strict=True) if fit]
    if not kept:
        kept = [block[0] for block, fit in zip(blocks, _inherit(labels, False), strict=True) if fit]
    return "\n\n".join(kept)


@F.pandas_udf(StringType())
def _main_texts(html: pd.Series) -> pd.Series:
    return html.map(main_text_of)


def main_text(html: Column | str) -> Column:
    """The main text of a column of pages.

    Character references are decoded and white space inside a block becomes one space;
    blocks are joined in page order by two line feeds.  A null or empty page, or one without
    main text, gives an empty string.  Equal pages give equal texts.
    """
    return _main_texts(html)


def extracted_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", main_text("html").alias("text"))
    return pages.select("*", F.length("text").cast("long").alias("n_chars"))
