"""The main text of web pages, by rules on blocks in two passes.

A page is read into blocks: paragraphs, headings, list items, cells.  The first pass decides
the clear ones.  What stands in menus, footers, adverts, forms or reader comments is out, and
so is a block that is mostly links.  A long block with the share of stop words that running
text has is in.  Short blocks say little about themselves; in the second pass they take the
label of the nearest decided neighbour, and headings that of what follows them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property, lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise.llm.tables import read
from reachwise.llm.words import slices

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from has have he his in is it its not of on or she that the their they this to was we were which will with you
    aber als am auch auf aus bei das dem den der des die ein eine einem einen einer er es für hat ich im ist mit nach nicht noch nur oder sich sie sind so
    über um und von vor war wie wird wir zu zum zur
    au aux avec ce ces cette dans de du elle en est et il ils je la le les leur mais ne nous par pas plus pour qu que qui sa se ses son sont sur un une vous
    al como con del el ella ellos era esta este fue ha la las lo los más muy no o para pero por se ser sin su sus también una y ya""".split()
)
#: Elements that never hold running text, and those whose content isn't text at all.
ASIDE = frozenset("aside dialog footer form header menu nav".split())
HIDDEN = frozenset("audio button canvas datalist iframe math noscript object script select style svg template textarea title video".split())
BLOCKS = ASIDE | frozenset(
    """address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 head hr html legend li main ol
    option p pre section summary table tbody td tfoot th thead tr ul""".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words that name such places in ids, classes and roles.
PLACES = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notification popup promo respond search sidebar signup sponsor
    sponsored subscribe""".split()
)
#: A name like ``with-sidebar`` belongs to what stands beside such a place.
BESIDE = frozenset("has no with without".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class BlockRules:
    """Blocks of ``long`` characters are decided by their share of stop words: ``prose`` and more is in, below ``lists`` is out.

    A block with more than ``links`` of its characters in links is out.
    """

    long: int = 120
    prose: float = 0.2
    lists: float = 0.08
    links: float = 0.5


@dataclass
class Block:
    """``article`` numbers the article or main element that the block stands in (0: none)."""

    text: str
    linked: int
    heading: bool
    aside: bool
    article: int

    @cached_property
    def stop_words(self) -> float:
        """The share of stop words among the block's words."""
        words = _WORD.findall(self.text.lower())
        return sum(map(STOP_WORDS.__contains__, words)) / max(len(words), 1)


class _Reader(HTMLParser):
    """Collects the blocks of a page; elements may be left open, overlap or end early."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, bool, int]] = []  # tag; hidden, aside and article of its content
        self.count: dict[str, int] = {}
        self.parts: list[str] = []
        self.linked = self.articles = 0
        self.heading = False

    def updatepos(self, i, j):
        """Line numbers aren't needed."""
        return j

    def handle_starttag(self, tag, attributes):
        if tag in BLOCKS:
            self.end_block()
            self.close_element("p")  # a paragraph ends where another block starts
            self.heading = tag in HEADINGS
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.close_element("a")  # links don't nest
        if tag in EMPTY:
            return
        hidden, aside, article = self.open[-1][1:] if self.open else (False, False, 0)
        if tag in ("article", "main") and not article:
            self.articles += 1
            article = self.articles
            aside = aside and not self.count.get("form")  # some pages are one large form
        if not aside:
            aside = tag in ASIDE and not (tag == "header" and article)
            for key, value in attributes:
                if key in ("class", "id", "role") and value and tag not in ("html", "body", "main"):
                    aside = aside or _names_place(value)
        self.open.append((tag, hidden or tag in HIDDEN, aside, article))
        self.count[tag] = self.count.get(tag, 0) + 1

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_block()
            self.heading = False
        self.close_element(tag)

    def close_element(self, tag):
        while self.count.get(tag):
            last = self.open.pop()[0]
            self.count[last] -= 1
            if last == tag:
                return

    def handle_data(self, data):
        if not (self.open and self.open[-1][1]):
            self.parts.append(data)
            if self.count.get("a"):
                self.linked += len(data.strip())

    def end_block(self):
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                _, _, aside, article = self.open[-1] if self.open else ("", False, False, 0)
                self.blocks.append(Block(text, self.linked, self.heading, aside, article))
            self.parts, self.linked = [], 0


@lru_cache(10_000)
def _names_place(value: str) -> bool:
    for name in value.split():
        words = re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", name).lower())
        if words and words[0] not in BESIDE and (words[0] in PLACES or words[-1] in PLACES):
            return True
    return False


def blocks_of(html: str) -> list[Block]:
    """The blocks of a page in their order; white space in a block is one space."""
    reader = _Reader()
    reader.feed(html)
    if re.match("<[a-zA-Z/!?]", reader.rawdata):  # a tag or comment that the page ends in
        reader.rawdata = ""
    reader.close()
    reader.end_block()
    return reader.blocks


def _first_pass(blocks: list[Block], rules: BlockRules) -> list[bool | None]:
    running = [b for b in blocks if not b.aside and b.linked <= rules.links * len(b.text)]
    length = sum(len(b.text) for b in running)
    # Where articles hold most of the text, the rest of the page is not part of it.
    in_articles = 2 * sum(len(b.text) for b in running if b.article) > length
    long = [b for b in running if len(b.text) >= rules.long]
    # Long blocks without any are in a language that has no stop words here.
    known = any(b.stop_words >= rules.lists for b in long)
    labels: list[bool | None] = []
    for b in blocks:
        if b.aside or b.linked > rules.links * len(b.text) or (in_articles and not b.article):
            labels.append(False)
        elif len(b.text) >= rules.long and (b.stop_words >= rules.prose or not known):
            labels.append(True)
        elif not b.article and (b.text.startswith("©") or len(b.text) >= rules.long and b.stop_words < rules.lists):
            labels.append(False)
        else:
            labels.append(None)
    return labels


def _second_pass(blocks: list[Block], labels: list[bool | None]) -> list[bool]:
    """Gives undecided blocks a label; an article's blocks only look at each other and stay in when in doubt."""
    before, after = _nearest(blocks, labels, range(len(blocks))), _nearest(blocks, labels, range(len(blocks) - 1, -1, -1))
    out = []
    for i, (block, label) in enumerate(zip(blocks, labels)):
        if label is None:
            left, right = before[i], after[i]
            if left is None or right is None or labels[left] == labels[right]:
                near = right if left is None else left
                label = near is None or labels[near]
            elif block.article:
                label = True
            else:
                label = labels[right] if block.heading else labels[left] if i - left < right - i else labels[right] if right - i < i - left else True
        out.append(label)
    return out


def _nearest(blocks: list[Block], labels: list[bool | None], order: range) -> list[int | None]:
    """For each block the last decided one before it in ``order``, within the same article."""
    out: list[int | None] = [None] * len(blocks)
    last: dict[int, int] = {}
    for i in order:
        out[i] = last.get(blocks[i].article)
        if labels[i] is not None:
            last[blocks[i].article] = i
    return out


def main_text(html: str | None, rules: BlockRules = BlockRules()) -> str:
    """The main text of a page, its blocks joined by an empty line; null and pages without text give an empty one."""
    blocks = blocks_of(html or "")
    return "\n\n".join(block.text for block, kept in zip(blocks, _second_pass(blocks, _first_pass(blocks, rules))) if kept)


def extracted_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Repeated rows get the same answer, null ids and URLs stay null, and other columns are ignored.
    """

    @F.arrow_udf("string")
    def text(html: pa.Array) -> pa.Array:
        out = [pa.array([], pa.string())]
        for at, to in slices(html):
            out.append(pa.array([main_text(page, rules) for page in html.slice(at, to - at).to_pylist()], pa.string()))
        return pa.concat_arrays(out)

    rows = pages.select("page_id", "url", text(F.col("html").cast("string")).alias("text"))
    return rows.withColumn("n_chars", F.char_length("text").cast("bigint"))


def pages_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extracted_text(read(spark, data_dir, "pages"))
