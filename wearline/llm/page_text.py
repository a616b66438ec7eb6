"""Main text of web pages by two passes of block rules.

A page is cut into blocks at its block-level tags.  The first pass decides the clear
ones.  Page furniture goes: menus, headers, footers, sidebars, forms, notices, adverts
and comments, as their tags, roles and class names say, and blocks that are mostly
links.  Long blocks of prose stay.  Prose has the stop words of a few common languages, or
in any language ends like a sentence.

Names can mislead when they stand on what wraps the page.  Prose disproves names such as
``sidebar`` or ``widget`` on the elements around it; its short blocks are then unclear.
Forms, and names such as ``comments`` or ``notice``, hold against prose, unless the
element is also named as content, holds all main headings of the page, or stands
directly in the body of a page that has no other text.

The second pass settles the short and unclear blocks: each inherits from the nearest
decided neighbour.  The borders of an article count as decided neighbours, so a page
of short lines keeps them all.  At equal distance the block stays.  If a page marks
its article, nothing outside it stays, unless there is more prose there than text in the article.

A null page counts as empty, and a page without text gives an empty text.  Markup that is
never closed ends with its container, and a head with the first thing that cannot
stand in it.  Repeated rows are treated alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm.tables import read, rows_of

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from has have he her his i in is it its not of on or she that the their they this to was we were which will with you "
    "aber als am auch auf aus bei das dem den der des die ein eine einen einer es für hat ich im ist mit nicht sich sie sind und von war wie wird zu zum "
    "au aux avec ce ces dans du elle en est et il ils je la le les leur mais ne nous ou par pas plus pour que qui sa se ses son sont sur un une vous "
    "al como con de del el ella era esta este lo los las más muy no nos o para pero por se ser si sin su sus y ya".split()
)

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html "
    "legend li main menu nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
_UNSEEN_TAGS = frozenset("head script style noscript template iframe object svg canvas math audio video select textarea button".split())
_HEAD_TAGS = frozenset("base link meta title style script noscript template".split())
_FURNITURE_TAGS = frozenset("nav aside footer menu dialog".split())
_FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar".split())
#: Names of parts that are text themselves, but not the page's own.
_FOREIGN_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|comments?|consent|cookies?|copyright|disqus|footer|gdpr|modal|newsletter|notice|popup|privacy|promo\w*|related|replies|reply|responses|"
    r"sponsor\w*|subscribe)(?:$|[\s_-])"
)
#: Names of parts that hold no prose, if they are what they say.
_LAYOUT_NAMES = re.compile(r"(?:^|[\s_-])(?:banner|breadcrumbs?|login|masthead|menu|nav|navbar|navigation|share|sharing|sidebar|signup|social|toolbar|widget)(?:$|[\s_-])")
#: Names that tell what a page has or lacks, not what the element is.
_STATE_NAMES = re.compile(r"(?<!\S)(?:(?:no|has|with|without)-\S+|\S+-(?:open|closed|enabled|disabled))(?!\S)")
_CONTENT_NAMES = frozenset("article content entry main post story".split())
_VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Blocks of fewer words are never decided by their words alone.
LONG_BLOCK = 15
#: The same for scripts that are written without spaces.
LONG_TEXT = 80
PROSE_DENSITY = 0.15
LINK_DENSITY = 0.5

KEEP, DROP, UNCLEAR = 1, -1, 0
_SENTENCE_END = re.compile(r"[.!?…。！？।؟][\"'”»)\]]*$")
_WHITE = re.compile(r"\s+")


@dataclass
class Part:
    """An element that is page furniture by its name, until ``content`` proves otherwise.

    Prose in it is proof enough, unless it is a form or ``foreign`` text."""

    above: Part | None
    foreign: bool = False
    outermost: bool = False
    content: bool = False

    def dropped(self) -> bool:
        return not self.content or bool(self.above and self.above.in_foreign())

    def in_foreign(self) -> bool:
        return (self.foreign and not self.content) or bool(self.above and self.above.in_foreign())


@dataclass
class Element:
    tag: str
    furniture: bool
    unseen: bool
    article: bool
    part: Part | None = None


@dataclass
class Block:
    text: str
    verdict: int
    article: bool
    part: Part | None


class Blocks(HTMLParser):
    """The blocks of a page in order, with the first pass's verdicts."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = [Element("", False, False, False)]
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked, self.links = 0, 0
        #: What the main headings stand in.
        self.headed: list[Part | None] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or (self.open[-1].tag == "head" and tag not in _HEAD_TAGS):
            self._close({"head"}, set())
        if tag in _BLOCK_TAGS:
            self.finish()
        elif tag == "br":
            self.parts.append(" ")
        if tag in _VOID_TAGS:
            return
        if tag in ("p", "li", "td", "th", "tr", "dt", "dd", "option"):
            self._close({tag}, {"ul", "ol", "table", "dl", "div", "article", "section", "main", "body", "aside", "nav", "form", "footer", "header", "blockquote"})
        above, given = self.open[-1], {name: (value or "").lower() for name, value in attrs}
        article = tag in ("article", "main") or given.get("role") in ("article", "main")
        names = _STATE_NAMES.sub("", f"{given.get('class', '')} {given.get('id', '')}")
        hidden = "hidden" in given or given.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", given.get("style", "")) is not None
        furniture = tag in _FURNITURE_TAGS or (tag == "header" and not above.article) or given.get("role") in _FURNITURE_ROLES
        part = above.part
        if tag not in ("html", "body", "main"):
            foreign = _FOREIGN_NAMES.search(names) is not None
            content = foreign and not _CONTENT_NAMES.isdisjoint(names.split())
            if tag == "form" or given.get("role") == "form" or (foreign and not content):
                part = Part(above.part, foreign=True, outermost=above.tag in ("", "html", "body"))
            elif not article and (content or _LAYOUT_NAMES.search(names)):
                part = Part(above.part)
        if tag in ("h1", "main"):
            self.headed.append(part)
        self.open.append(Element(tag, above.furniture or furniture, above.unseen or hidden or tag in _UNSEEN_TAGS, (above.article or article) and not furniture, part))
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.finish()
        self._close({tag}, set() if tag in _BLOCK_TAGS else _BLOCK_TAGS)

    def _close(self, tags: set[str], borders: set[str] | frozenset[str]) -> None:
        """Closes the innermost of ``tags``, if no border stands between."""
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in tags:
                self.links -= sum(element.tag == "a" for element in self.open[k:])
                del self.open[k:]
                return
            if self.open[k].tag in borders:
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self._close({"head"}, set())
        if not self.open[-1].unseen:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)

    def finish(self) -> None:
        """Ends the current block."""
        if self.parts:
            raw = "".join(self.parts)
            if text := _WHITE.sub(" ", raw).strip():
                place = self.open[-1]
                self.blocks.append(Block(text, self._first_verdict(text, self.linked / len(raw), place), place.article, place.part))
        self.parts, self.linked = [], 0

    @staticmethod
    def _first_verdict(text: str, link_density: float, place: Element) -> int:
        if place.furniture or (link_density > LINK_DENSITY and not place.article):
            return DROP
        words = text.lower().split()
        long = len(words) >= LONG_BLOCK or sum(map(str.isalpha, text)) >= LONG_TEXT
        if not long or link_density > LINK_DENSITY:
            return UNCLEAR
        if _SENTENCE_END.search(text):
            return KEEP
        common = sum(word.strip(".,;:!?()\"'") in STOP_WORDS for word in words)
        return KEEP if common >= PROSE_DENSITY * len(words) else UNCLEAR


def settle(verdicts: list[int]) -> list[int]:
    """The second pass: unclear blocks take the nearest decided verdict."""
    distance, nearest = [len(verdicts) + 1] * len(verdicts), [UNCLEAR] * len(verdicts)
    for places in (range(len(verdicts)), range(len(verdicts) - 1, -1, -1)):
        last, steps = UNCLEAR, 0
        for k in places:
            steps += 1
            if verdicts[k]:
                last, steps = verdicts[k], 0
            if last and (steps < distance[k] or (steps == distance[k] and last == KEEP)):
                distance[k], nearest[k] = steps, last
    return nearest


def judge_parts(blocks: list[Block], headed: list[Part | None]) -> None:
    """Drops the blocks of all parts that nothing proves to be content."""
    if headed and all(part and part.in_foreign() for part in headed):
        for part in headed:
            while part:
                part.content, part = part.content or part.foreign, part.above
    if all(block.verdict == DROP or (block.part and block.part.in_foreign()) for block in blocks):
        for block in blocks:
            if block.verdict == KEEP and block.part and block.part.outermost:
                block.part.content = True
    for block in blocks:
        part = block.part
        while block.verdict == KEEP and part and not part.foreign:
            part.content, part = True, part.above
    for block in blocks:
        if block.part and block.part.dropped():
            block.verdict = DROP


def main_text(page: str) -> str:
    """The kept blocks, parted by an empty line."""
    parser = Blocks()
    parser.feed(page)
    parser.close()
    parser.finish()
    judge_parts(parser.blocks, parser.headed)
    blocks = parser.blocks
    article = sum(len(block.text) for block in blocks if block.article and block.verdict != DROP)
    if article and article >= sum(len(block.text) for block in blocks if not block.article and block.verdict == KEEP):
        blocks = [block for block in blocks if block.article and block.verdict != DROP]
        # the article's borders are decided neighbours
        verdicts = settle([KEEP, *(block.verdict for block in blocks), KEEP])[1:-1]
    else:
        verdicts = settle([block.verdict for block in blocks])
        if not any(verdicts):
            verdicts = [KEEP] * len(blocks)
    return "\n\n".join(block.text for block, verdict in zip(blocks, verdicts, strict=True) if verdict == KEEP)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page) for (page,) in rows_of(batch, "html")]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row's ``html``."""
    key = pages.schema["page_id"].dataType.simpleString()
    whole = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    return whole.mapInArrow(_extract, f"page_id {key}, url string, text string")


def page_text_report(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract(read(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
