"""The main text of web pages, found by scoring the tree of a page's elements.

Every block with text of its own gives points for its length and its commas to
its parent and, halved each time, to the elements above.  An element's points are
discounted by the share of its text that stands in links.  The best element and
those of its siblings that read like text as well are kept, in page order.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qaflow.llm.text import strings
from qaflow.sources.tables import spread, table_path

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|</(?P<end>[a-zA-Z][^\s/>]*)[^>]*(?:>|\Z)"
    r"""|<(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*(?:>|\Z))""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript template iframe xmp noembed noframes".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s "
                    "samp small span strike strong sub sup time tt u var wbr".split())
_BLOCKS_ENDING_P = frozenset("address article aside blockquote center details dialog dir div dl fieldset figcaption figure "
                             "footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul".split())
# An opening tag of these ends an open element of the listed kinds.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
         "option": ("option",), "tbody": ("tr", "td", "th", "thead", "tbody")}
_LISTS = frozenset("ul ol dl table select body html article div section".split())

_NEVER_TEXT = _RAW | frozenset("nav footer aside form button select option input svg canvas object video audio map menu dialog head".split())
_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
_NOT_CONTENT = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|adbox|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|gdpr|notices?|alert|"
    r"modal|popup|overlay|newsletter|subscribe|signup|login|menu|nav|navbar|navigation|breadcrumbs?|sidebar|side-bar|widget|"
    r"footer|masthead|site-header|page-header|comments?|respond|replies|disqus|share|sharing|social|related|recommended|"
    r"pagination|pager|skip-link|toolbar|toc)(?:$|[\s_-])", re.IGNORECASE)
_CONTENT = re.compile(r"(?:^|[\s_-])(?:article|story|post|entry|content|main|body|text)(?:$|[\s_-])", re.IGNORECASE)
_SPACE = re.compile(r"\s+")


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    parent: Element | None
    skipped: bool = False
    bonus: float = 0.0
    points: float = 0.0
    chars: int = 0
    link_chars: int = 0

    def above(self) -> Iterator[Element]:
        at = self.parent
        while at is not None:
            yield at
            at = at.parent

    def score(self) -> float:
        return (self.points + self.bonus * (self.points > 0)) * (1 - self.link_chars / max(1, self.chars))


@dataclass(eq=False, slots=True)
class Block:
    """Text between two block boundaries."""

    element: Element
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    text: str = ""


def _opened(tag: str, attributes: str, parent: Element) -> Element:
    skipped, bonus = parent.skipped or tag in _NEVER_TEXT, 5.0 * (tag in ("article", "main"))
    in_article = tag in ("article", "main", "body", "html")
    if tag == "header":
        skipped = skipped or not any(a.tag in ("article", "main") for a in (parent, *parent.above()))
    if "=" in attributes or "hidden" in attributes:
        values = {k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(attributes)}
        names = f"{values.get('class', '')} {values.get('id', '')}"
        hidden = (re.search(r"(?:^|\s)hidden(?:$|[\s=/>])", attributes) or values.get("aria-hidden", "").lower() == "true"
                  or re.search(r"display\s*:\s*none", values.get("style", ""), re.IGNORECASE))
        skipped = bool(skipped or hidden or values.get("role", "").lower() in _ROLES
                       or not in_article and _NOT_CONTENT.search(names))
        bonus += 2.0 * bool(_CONTENT.search(names))
    return Element(tag, parent, skipped, bonus)


def parse_blocks(page: str) -> list[Block]:
    """The page's blocks of text in page order, each with its element.

    Unclosed elements end where HTML lets them end; a cut-off page is read as far as it goes.
    """
    root = Element("html", None)
    at, links, position, blocks = root, 0, 0, []
    block = Block(root)

    def close(to: Element) -> None:
        nonlocal at, links
        while at is not to:
            links -= at.tag == "a"
            at = at.parent

    def boundary() -> None:
        nonlocal block
        if block.parts:
            blocks.append(block)
        block = Block(at)

    def text(piece: str) -> None:
        if piece and not at.skipped:
            piece = html.unescape(piece)
            if not block.parts:
                block.element = at
            block.parts.append(piece)
            block.link_chars += len(piece.strip()) * (links > 0)

    while markup := _MARKUP.search(page, position):
        start, after = markup.span()
        if start > position:
            text(page[position:start])
        position = after
        ended, tag, attributes = markup.groups("")
        tag, ended = tag.lower(), ended.lower()
        if ended:
            if target := next((e for e in (at, *at.above()) if e.tag == ended and e is not root), None):
                if not (ended in _INLINE and any(e.tag not in _INLINE for e in _up_to(at, target))):
                    if ended not in _INLINE:
                        boundary()
                    close(target.parent)
                    if ended not in _INLINE:
                        block = Block(at)
        elif tag == "br" or tag in _VOID:
            if tag in ("br", "wbr", "img"):
                text(" " * (tag == "br"))
            elif tag == "hr":
                boundary()
        elif tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}[^>]*>", re.IGNORECASE).search(page, position)
            position = end.end() if end else len(page)
        elif tag:
            ends = ("p",) if tag in _BLOCKS_ENDING_P else _ENDS.get(tag, ())
            for e in (at, *at.above()):
                if e.tag in ends and e is not root:
                    boundary()
                    close(e.parent)
                    break
                if e.tag in _LISTS:
                    break
            if tag not in _INLINE:
                boundary()
            at, links = _opened(tag, attributes, at), links + (tag == "a")
            if tag not in _INLINE:
                block = Block(at)
    text(page[position:])
    boundary()
    for b in blocks:
        b.text = _SPACE.sub(" ", "".join(b.parts)).strip()
        while b.element.tag in _INLINE and b.element.parent is not None:
            b.element = b.element.parent
    return [b for b in blocks if b.text]


def _up_to(at: Element, target: Element) -> Iterator[Element]:
    while at is not target:
        yield at
        at = at.parent


def main_text(page: str) -> str:
    """The text of the best-scored element and its text-like siblings, a line for each block."""
    blocks = parse_blocks(page)
    if not blocks:
        return ""
    elements: dict[int, Element] = {}
    for b in blocks:
        for e in (b.element, *b.element.above()):
            e.chars += len(b.text)
            e.link_chars += b.link_chars
            elements[id(e)] = e
        heading = re.fullmatch(r"h[1-6]", b.element.tag) is not None
        points = 0.0 if heading else (1 + b.text.count(",") + min(len(b.text) / 100, 3)) * (1 - min(1, b.link_chars / len(b.text)))
        own = b.element.tag in ("p", "pre", "blockquote", "li", "dd", "dt", "td", "th", "h1", "h2", "h3", "h4", "h5", "h6")
        for depth, e in enumerate(b.element.above() if own and b.element.parent else (b.element, *b.element.above())):
            e.points += points * 0.5 ** depth
    best = max(elements.values(), key=Element.score)
    # Sections of one article share its points: the article is then the container.
    best = next((e for e in best.above() if e.tag in ("article", "main") and e.score() > 0), best)
    kept = {id(best)}
    if best.parent is not None and best.tag not in ("body", "html"):
        for e in (e for e in elements.values() if e.parent is best.parent):
            density = e.link_chars / max(1, e.chars)
            if (e.score() >= max(10, 0.2 * best.score()) or e.tag in ("p", "h1", "h2") and density < 0.25
                    or e.tag in ("ul", "ol", "pre", "blockquote", "table") and e.chars > 80 and density < 0.25):
                kept.add(id(e))
    return "\n".join(b.text for b in blocks if any(id(e) in kept for e in (b.element, *b.element.above())))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``pages`` with its id column, its url and ``text``: the main text, empty if the page has none.

    A null page counts as empty.  Only the id, ``url`` and HTML columns are read;
    rows with a null or repeated id are read like any other.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in strings(batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             [id_col, "url", "text"])

    rows = pages.select(F.col(id_col).cast("bigint").alias(id_col), F.col("url").cast("string"), F.col(html_col).cast("string"))
    return rows.mapInArrow(extract, f"{id_col} bigint, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the ``pages`` table, with its length in code points."""
    pages = spread(spark.read.parquet(table_path(folder, "pages")))
    return extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("bigint"))
