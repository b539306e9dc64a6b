"""Main text of web pages by text-to-tag ratio.

A page is read as a stream of parser events and split into lines, one for
each block of text.  Article text has many characters for each tag; menus and link lists
have few.  The ratios are smoothed with a Gaussian, so short paragraphs share
their neighbours' level, and split by a threshold into content and the rest.
Every part of the page that has content lines of its own is main text as a
whole, and so is the article around them, except for blocks whose markup says
that they are not.  Where article or main elements hold text, only they are searched.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Elements that end a line of text where they begin and end.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr"
    " ul".split())
#: Elements that can hold a whole article.
PARTS = frozenset("article main section div body td form aside".split())
#: Elements that hold an article and nothing else; what stands in them is whole.
ARTICLES = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold text of their own. In an article their id is a place to link to, named after what the text is about.
PASSAGES = HEADINGS | frozenset("blockquote dd dt figcaption li p pre table td th".split())
#: Elements whose text is never part of an article.
OUTSIDE = frozenset(
    "head title nav header footer aside menu form script style noscript template iframe object svg button select textarea"
    " dialog".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class, id or role that mark a block as no article text.
OUTSIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner menu nav navbar"
    " navigation breadcrumb breadcrumbs sidebar aside header masthead footer cookie cookies consent notice notices popup"
    " modal comment comments respond discussion disqus related recommended share sharing social newsletter subscribe"
    " signup login search widget complementary contentinfo alert".split())
#: Elements that an opening tag closes, besides itself.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
SMOOTHING = 1.0
_WORD = re.compile(r"[a-z]+")
#: Names such as has-sidebar speak of another part of the page.
_OTHER_PART = re.compile(r"\b(?:has|with|without|no|hide|show)[-_]\S+")


class _Lines(HTMLParser):
    """Collects lines of text with their tags and the parts of the page around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = []  # tag, number of the part, outside the article
        self.parents = [0]
        self.articles = [0]  # for each part the nearest article or main element around it, or 0
        self.lines: list[tuple[str, int, int, bool, bool]] = []  # text, tags, part, outside the article, heading
        self._text: list[str] = []
        self._tags = 0

    def end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        _, part, outside = self.open[-1] if self.open else ("", 0, False)
        if text:
            heading = any(tag in HEADINGS for tag, _, _ in self.open[-3:])
            self.lines.append((text, self._tags, part, outside, heading))
            self._tags = 0
        self._text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag in EMPTY:
            if tag == "hr":
                self.end_line()
            elif tag == "br":
                self._text.append(" ")
            return
        if tag in BLOCKS or tag in OUTSIDE:
            self.end_line()
            self._close_implied(tag)
        _, part, outside = self.open[-1] if self.open else ("", 0, False)
        if tag not in ("html", "body", "article", "main"):
            named_by = ("class", "role") if tag in PASSAGES and self.articles[part] else ("class", "id", "role")
            said = " ".join(v for k, v in attrs if k in named_by and v)
            outside = outside or tag in OUTSIDE or not OUTSIDE_WORDS.isdisjoint(_WORD.findall(_OTHER_PART.sub("", said.lower())))
        elif tag in ("article", "main") and any(k in ("class", "id") and v and "comment" in v.lower() for k, v in attrs):
            outside = True
        if tag in PARTS:
            self.parents.append(part)
            self.articles.append(len(self.parents) - 1 if tag in ARTICLES else self.articles[part])
            part = len(self.parents) - 1
        self.open.append((tag, part, outside))

    def _close_implied(self, tag: str) -> None:
        """A block ends an open paragraph; list items, cells and rows end the one before."""
        closes = CLOSED_BY.get(tag, set()) | {"p"}
        for at in range(len(self.open) - 1, -1, -1):
            name = self.open[at][0]
            if name in closes:
                del self.open[at:]
                return
            if name in BLOCKS or name in OUTSIDE:
                return

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in BLOCKS or tag in OUTSIDE:
            self.end_line()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return
            if tag not in BLOCKS and tag not in OUTSIDE and self.open[at][0] in BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        self._text.append(data)


def smoothed(ratios: np.ndarray, sigma: float = SMOOTHING) -> np.ndarray:
    """Gaussian average of each line with its neighbours; ends are not padded."""
    reach = int(np.ceil(3 * sigma))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    total = np.convolve(ratios, weights)[reach:reach + len(ratios)]
    return total / np.convolve(np.ones(len(ratios)), weights)[reach:reach + len(ratios)]


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one a line; empty if the page has no such text."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = [line for line in parser.lines if not line[3]]
    if not lines:
        return ""
    ratios = np.array([len(text) / max(1, tags) for text, tags, *_ in lines])
    smooth = smoothed(ratios)
    least = smooth.std() if len(lines) > 1 else 0.0
    chosen = smooth >= least
    named = np.array([parser.articles[part] > 0 for _, _, part, *_ in lines])
    if named.any():
        # The page says where its articles are, however short they are.
        chosen = chosen & named if (chosen & named).any() else named
    content = chosen & (ratios >= least)
    if not content.any():
        content = chosen
    whole = {p for (_, _, part, *_), good in zip(lines, content) if good for p in (part, parser.articles[part] or part)}
    # Parts are numbered from outside in, so the one around a part is known before it.
    inside = [0 in whole]
    for part in range(1, len(parser.parents)):
        inside.append(part in whole or inside[parser.parents[part]])

    kept, around = [], set()  # around: the parts that hold the next content line
    for (text, _, part, _, heading), good in zip(reversed(lines), content[::-1]):
        if good:
            around = {part}
            while part:
                part = parser.parents[part]
                around.add(part)
            kept.append(text)
        elif inside[part] or heading and part in around:
            kept.append(text)
    return "\n".join(reversed(kept))


def extract_main_text(pages: DataFrame, html_col: str, text_as: str = "text") -> DataFrame:
    """``pages`` with the main text of each page instead of its html.

    Null and empty pages have an empty text.  An existing column of the
    result's name is replaced.
    """
    kept = [f for f in pages.schema if f.name not in (html_col, text_as)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column(0)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], texts], [*batch.schema.names[1:], text_as])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"`{text_as}` string"])
    return pages.select(F.col(html_col).alias("_html"), *[f"`{f.name}`" for f in kept]).mapInArrow(run, schema)


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages, "html").withColumn("n_chars", F.length("text").cast("long"))
