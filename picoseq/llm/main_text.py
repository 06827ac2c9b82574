"""Main text of web pages by two-pass block rules.

A page is cut into blocks of text. Elements that never hold main text (menus, footers,
scripts, reader comments and the like) are left out while the page is read. Forms, and
elements with a telling name in their class, id or role, are left out afterwards, unless
nearly all of the page's running text is in them: whole pages are wrapped in forms and
widgets. For a name that only contains a telling word, most of the text is enough. A
first pass then decides blocks by their share of stop words, length and share of linked text. An article element
that holds most of the running text speaks for its unclear blocks and against those
outside. In the second pass short blocks that are still undecided take the label of
the nearest decided one.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from picoseq.llm.tables import read

SHORT_CHARS = 70
LONG_CHARS = 200
STOP_WORD_SHARE = 0.2
LINK_SHARE = 0.5
# Share of the running text that an element with a telling name must hold to be kept (and at
# least LONG_CHARS of it), and that of one whose name only contains a telling word.
NAMED_SHARE = 0.8
PARTLY_NAMED_SHARE = 0.5

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    "a and are as at be but by for from had has have he her his i in is it not of on or she that the they this to "
    "was we were which with you au aux avec ce dans de des du elle en est et il la le les mais ne nous par pas pour "
    "que qui se sur un une vous aber als auch auf aus bei das dem den der die ein eine er es für ich im ist mit nach "
    "nicht sich sie sind und von war wie wir zu con del el ella las lo los más no o para pero por si sin su una y yo".split()
)
# Elements without main text.
SKIPPED = frozenset(
    "nav footer aside script style noscript template iframe object svg math button select textarea dialog title "
    "menu canvas audio video".split()
)
# Names in the class, id or role of containers without main text.
SKIPPED_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo "
    "cookie cookies copyright disqus footer gdpr menu modal nav navbar navigation newsletter notice notification "
    "pagination popup promo promotion related recommended replies search share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget widgets".split()
)
# Names of what readers wrote, which is no main text however long it is.
COMMENT_NAMES = frozenset("comment comments disqus replies".split())
# Before a listed word these tell what an element has beside its text, or lacks.
MODIFIERS = frozenset("with without has have no hide show is".split())
# Page headers; in an article they hold its headline.
HEADERS = frozenset("header masthead".split())
ARTICLES = frozenset("article main".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


class Block(NamedTuple):
    text: str
    linked: int
    in_article: bool
    suspects: tuple[int, ...] = ()


class Blocks(HTMLParser):
    """Collects the text blocks of a page outside skipped elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, bool]] = []
        # Numbers of the open elements that something counts against.
        self.suspects: list[int] = []
        # The share of the running text that each such element needs.
        self.needed: list[float] = []
        self.count: Counter[str] = Counter()
        self.skipping = self.articles = 0
        self.parts: list[str] = []
        self.linked = self.breaks = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.breaks += 1
            if self.breaks > 1:
                self.end_block()
            self.parts.append(" ")
            return
        if tag not in INLINE:
            self.end_block()
            # A new block ends an open paragraph, and an item ends the one before it.
            if self.open and self.open[-1][0] in ("p", tag) and self.open[-1][0] in ("p", "li", "td", "tr", "dt", "dd"):
                self.pop()
        if tag not in VOID:
            skipped, needed = self.judged(tag, dict(attrs))
            self.open.append((tag, skipped, needed > 0))
            if needed:
                self.suspects.append(len(self.needed))
                self.needed.append(needed)
            self.count[tag] += 1
            self.skipping += skipped
            self.articles += tag in ARTICLES

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.count[tag]:
            while self.pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.parts.append(data)
            if not data.isspace():
                self.breaks = 0
            if self.count["a"]:
                self.linked += len(data.strip())

    def judged(self, tag: str, attrs: dict[str, str | None]) -> tuple[bool, float]:
        """Whether an element is left out, and else the share of the running text it must hold to be kept."""
        if tag in ("html", "body", *ARTICLES) and not self.articles:
            return False, 0
        names = set(" ".join(attrs.get(x) or "" for x in ("class", "id", "role")).lower().split())
        hidden = "hidden" in attrs or "display:none" in (attrs.get("style") or "").replace(" ", "")
        listed = SKIPPED_NAMES if self.articles else SKIPPED_NAMES | HEADERS
        header = not self.articles and tag == "header"
        named = not names.isdisjoint(listed)
        # Inside a line a named element is a button or a label, never the page's text.
        if tag in SKIPPED or hidden or header or names & COMMENT_NAMES or named and tag in INLINE:
            return True, 0
        if named or tag == "form":
            return False, NAMED_SHARE
        parts = (re.findall("[a-z]+", name) for name in names)
        suspect = any(own and own[0] not in MODIFIERS and not listed.isdisjoint(own) for own in parts)
        return suspect and tag in INLINE, PARTLY_NAMED_SHARE * (suspect and tag not in INLINE)

    def pop(self) -> str:
        tag, skipped, suspect = self.open.pop()
        if suspect:
            self.suspects.pop()
        self.count[tag] -= 1
        self.skipping -= skipped
        self.articles -= tag in ARTICLES
        return tag

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.linked, self.articles > 0, tuple(self.suspects)))
        self.parts, self.linked, self.breaks = [], 0, 0


def is_linked(block: Block) -> bool:
    return block.linked > LINK_SHARE * len(block.text)


def is_running(block: Block) -> bool:
    """Whether the block reads like running text by its stop words and length."""
    if is_linked(block) or len(block.text) < SHORT_CHARS:
        return False
    words = block.text.lower().split()
    stops = sum(word.strip(".,;:!?()\"'") in STOP_WORDS for word in words)
    return stops >= STOP_WORD_SHARE * len(words) or len(block.text) >= LONG_CHARS


def first_labels(blocks: list[Block]) -> list[bool | None]:
    """Whether each block is main text; None if it is too short or too unclear to tell."""
    running = [is_running(block) for block in blocks]
    inside = sum(len(block.text) for block in blocks if block.in_article)
    outside = sum(len(block.text) for block, runs in zip(blocks, running) if runs and not block.in_article)
    # A teaser in an article element says nothing about the story beside it.
    telling = inside > outside

    def label(block: Block, runs: bool) -> bool | None:
        if runs:
            return True
        if is_linked(block):
            # A short link in an article can be its headline.
            return None if telling and block.in_article and len(block.text) < SHORT_CHARS else False
        return block.in_article if telling else None

    return [label(block, runs) for block, runs in zip(blocks, running)]


def without_suspects(blocks: list[Block], needed: list[float]) -> list[Block]:
    """Blocks outside suspect elements, and in those that hold more than the ``needed`` share of the running text."""
    if not any(block.suspects for block in blocks):
        return blocks
    held: Counter[int] = Counter()
    total = 0
    for block in blocks:
        if is_running(block):
            total += len(block.text)
            held.update(dict.fromkeys(block.suspects, len(block.text)))
    kept = [held[x] > share * total and (share < NAMED_SHARE or held[x] >= LONG_CHARS) for x, share in enumerate(needed)]
    return [block for block in blocks if all(kept[x] for x in block.suspects)]


def settled(labels: list[bool | None]) -> list[bool]:
    """Give undecided blocks the label of the nearest decided one; of two equally near, main text wins.

    A page on which nothing is decided is main text as a whole.
    """
    far = len(labels) + 1
    nearest = [(far, True)] * len(labels)
    for order in (range(len(labels)), reversed(range(len(labels)))):
        distance, label = far, True
        for i in order:
            distance, label = (0, labels[i]) if labels[i] is not None else (distance + 1, label)
            if distance < nearest[i][0] or distance == nearest[i][0] and label:
                nearest[i] = (distance, label)
    return [label for _, label in nearest]


def page_text(html: str | None) -> str:
    """Main text of one page, a line for each block; empty if there is none."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks = without_suspects(parser.blocks, parser.needed)
    keep = settled(first_labels(blocks))
    return "\n".join(block.text for block, kept in zip(blocks, keep) if kept)


def main_text(html: Column) -> Column:
    """Column with the main text of each page; null and empty pages have an empty text."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array((page_text(page.as_py()) for page in pages), pa.string())

    return extract(html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page of the corpus: ``page_id``, ``url``, ``text`` and ``n_chars``.

    A null or empty page has an empty text. Repeated rows are answered as often as they
    occur, and other columns are ignored.
    """
    pages = read(spark, folder, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
