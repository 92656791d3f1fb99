"""The main text of web pages: the article without what surrounds it.

Pages are cut into blocks. A first pass decides the clear ones by the element
they lie in, their share of links, their length and their share of stop words;
a second pass gives each short or unclear block the verdict of the nearest
decided block of the same section.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierscope.llm.tables import read_table

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that run on within a block; all others end it.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meta q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
#: Elements that never hold main text, and those that do not outside an article.
OUTSIDE = frozenset(
    "aside button dialog footer head iframe menu nav noscript object script select style svg template textarea title".split()
)
OUTSIDE_ARTICLE = frozenset(["header"])
#: What a head may hold; anything else begins the body, also where no tag says so.
HEAD_PARTS = frozenset("base link meta noscript script style template title".split())
#: A form with one of these is wrapped around a page; any other asks for input.
PAGE_PARTS = frozenset("article footer h1 header main nav".split())
LISTS = frozenset("dl li ol table ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE = frozenset(["article", "main"])
#: Names in an element's class, id or role that mark it as no main text.
OUTSIDE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs consent cookie cookies footer menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Names of what others wrote, which may be articles of their own.
OTHERS_NAMES = frozenset("comment comments disqus related replies reply".split())
#: Words that such names are combined with, as in "comment-list"; any other word gives a name another meaning.
NAME_PARTS = frozenset(
    "area articles bar block body bottom box buttons container form global header inner item items left link links list main message "
    "mobile overlay panel posts primary right secondary section site slot thread top unit wrap wrapper".split()
)

# How an element lies to the main text; the larger one counts for what it holds.
INSIDE, FREED, NAMED, OTHERS, OTHERS_ARTICLE, NEVER = range(6)

#: Frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from he in is it not of on or she that the they this to was were which with you "
    "auf das dem den der des die ein eine einer er es für im ist mit nicht sich sie sind und von war zu "
    "au aux avec dans de du elle est et il la le les mais ne par pas pour que qui sur un une "
    "como con del el ella en las lo los más no para pero por se su sus una y".split()
)

MAX_LINK_SHARE = 0.5
MIN_WORDS, MIN_STOP_SHARE = 10, 0.1
#: As long as ``MIN_WORDS`` words, for scripts that write no spaces.
MIN_LETTERS = 40
_UNFINISHED = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")
_LETTERS = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    text: str
    section: int  # the article it lies in, 0 for none
    link_chars: int
    good: bool | None  # None: undecided
    place: int = INSIDE
    listed: bool = False  # lies in a list or table
    heading: bool = False
    form: int = 0  # the form it lies in, 0 for none


class Element(NamedTuple):
    """An open element, with what it passes on to those in it."""

    tag: str
    place: int = INSIDE
    section: int = 0
    link: bool = False
    listed: bool = False
    heading: bool = False
    form: int = 0


def place_by_name(names: str) -> int:
    """What an element's class, id and role say; a name counts as a whole, not for a single word in it."""
    place = INSIDE
    for name in names.lower().split():
        words = set(re.findall(r"[^\W\d_]+", name))
        if words <= OUTSIDE_NAMES | OTHERS_NAMES | NAME_PARTS:
            place = max(place, OTHERS if words & OTHERS_NAMES else NAMED if words & OUTSIDE_NAMES else INSIDE)
    return place


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[Element] = []
        self.parts: list[str] = []
        self.link_chars = self.sections = 0
        self.wraps_page = [True]  # for each form; the first stands for no form

    def outer(self) -> Element:
        return self.open[-1] if self.open else Element("")

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            at = self.outer()
            good = None if at.place <= FREED else False
            self.blocks.append(Block(text, at.section, self.link_chars, good, at.place, at.listed, at.heading, at.form))
        self.parts, self.link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.end_block()
        if tag in VOID:
            return
        if self.outer().tag == "head" and tag not in HEAD_PARTS:
            self.open.pop()
        _, outer, section, link, listed, heading, form = self.outer()
        if tag == "form":
            self.wraps_page.append(False)
            form = len(self.wraps_page) - 1
        elif tag in PAGE_PARTS:
            self.wraps_page[form] = True
        if tag in ARTICLE and not section:
            self.sections += 1
            section = self.sections
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        place = outer
        if tag in OUTSIDE or (tag in OUTSIDE_ARTICLE and not section) or any(name == "hidden" for name, _ in attrs):
            place = NEVER
        elif tag not in ("html", "body"):
            place = max(outer, place_by_name(names))
        if tag in ARTICLE and place < NEVER:
            # Names around or on an article don't exclude it, unless they say that others wrote it.
            place = OTHERS_ARTICLE if place >= OTHERS else FREED if outer in (FREED, NAMED) else INSIDE
        if place != outer and tag in INLINE:
            self.end_block()
        link = link or (tag == "a" and any(name == "href" for name, _ in attrs))
        if tag in ARTICLE:
            listed = False
        self.open.append(Element(tag, place, section, link, listed or tag in LISTS, heading or tag in HEADINGS, form))

    def handle_endtag(self, tag: str) -> None:
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i].tag == tag), None)
        if tag not in INLINE or (at is not None and self.open[at].place != (self.open[at - 1].place if at else INSIDE)):
            self.end_block()
        if at is not None:
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        if self.outer().tag == "head" and not data.isspace():
            self.open.pop()
        self.parts.append(data)
        if self.outer().link:
            self.link_chars += len("".join(data.split()))


def judge(blocks: list[Block]) -> None:
    """Decide every block that is not decided yet.

    Blocks that their element excludes say nothing about their neighbours, and
    text without known stop words may be in any language, so neither of them
    takes a page's text away. An article inside an element with an excluded
    name is kept, but does not outweigh text around it. Within an article only
    lists of links go; a headline or paragraph may well be a link.
    """
    blocks = [b for b in blocks if b.good is None]
    has_article, long = any(b.section and b.place == INSIDE for b in blocks), set()
    for i, b in enumerate(blocks):
        words, letters = _LETTERS.findall(b.text.lower()), len(b.text.replace(" ", ""))
        is_links = b.link_chars > MAX_LINK_SHARE * letters and (b.listed or not b.section)
        if (has_article and not b.section) or is_links:
            b.good = False
        elif len(words) >= MIN_WORDS and sum(w in STOP_WORDS for w in words) >= MIN_STOP_SHARE * len(words):
            b.good = True
        elif len(words) >= MIN_WORDS or letters >= MIN_LETTERS:
            long.add(i)
    some_text = bool(long) or any(b.good for b in blocks)
    runs = [(good, list(run)) for good, run in groupby(enumerate(blocks), key=lambda x: x[1].good)]
    for at, (good, run) in enumerate(runs):
        if good is None:
            # Short blocks go only where lists of links, or the page's ends, enclose them.
            beside = any(near for near, _ in runs[max(0, at - 1) : at + 2]) or any(i in long for i, _ in run)
            for _, b in run:
                b.good = beside or b.section > 0 or not some_text


def main_text(html: str | None) -> str:
    """The page's main text, one line a block; empty for null and empty pages."""
    parser = _Blocks()
    parser.feed(_UNFINISHED.sub("", html or ""))
    parser.close()
    parser.end_block()
    for b in parser.blocks:
        if not parser.wraps_page[b.form]:
            b.good, b.place = False, NEVER
    judge(parser.blocks)
    if all(b.heading and not b.section for b in parser.blocks if b.good):
        # What others wrote is the main text of a page that has no other, such as a thread of replies under its title.
        for b in parser.blocks:
            b.good = b.good or b.place == OTHERS_ARTICLE
    return "\n".join(b.text for b in parser.blocks if b.good)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page with its length in characters.

    Rows are read and returned each, with null ids and urls as they are. Only
    ``page_id``, ``url`` and ``html`` are read, so other columns cannot clash.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                texts = [main_text((x.as_py() or b"").decode("utf-8", "replace")) for x in part.column("html")]
                columns = [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", F.col("html").cast("binary").alias("html"))
    found = rows.mapInArrow(extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    return extract_main_text(read_table(spark, folder, "pages"))
