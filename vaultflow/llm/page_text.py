"""The main text of web pages, by the ratios of text to tag paths.

A page is read as a list of text blocks, each with the path of tags from the
root to it. What surrounds an article (menus, footers, adverts) is known by its
element or class and left out first. Text length and punctuation are then added
up per path: article text has long, punctuated blocks under few paths. Each
path's ratio is smoothed with its neighbours'. The paths above a threshold
relative to the page's best one show which element holds the main text, and all
that is left in this element is kept, also short list items and table cells.
Article elements beside a longer text are teasers of other pages.

Pages are independent of one another, so this is one pass without a shuffle.
Defined results: a NULL or empty page, or one with nothing but menus, has an
empty text; unclosed and unknown tags are read as browsers do; a text without
tags is one block; an empty table gives an empty result.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A comment or declaration, or a tag with its slash, name and attributes. Their number is limited, so that
# quotes without an end don't make every tag a search through the whole page.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">]+){0,500}+)>""", re.S)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
NAME_PARTS = re.compile(r"[a-z]+")
PUNCTUATION = re.compile(r"[.,;:!?…。，、؟]")

# Elements whose content is not text of the page.
RAW = frozenset("script style template noscript svg math iframe object canvas textarea title".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements inside a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# Start tags that end an open element of the same kind.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}}
SELF_CLOSING |= dict.fromkeys(("td", "th"), {"td", "th"}) | {"option": {"option"}}
# Blocks that end an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre "
    "section table ul".split()
)

CONTENT_TAGS = frozenset(("article", "main"))
OTHER_TAGS = frozenset("nav footer aside button select dialog menu".split())
# Class, id and role names of what surrounds an article.
OTHER_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer form login masthead menu modal nav navbar navigation newsletter "
    "notice notification pager pagination popup promo promoted related replies reply search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget "
    "ad-banner ad-container ad-slot comment-list comments-area cookie-banner cookie-consent cookie-notice main-menu "
    "main-nav page-footer related-articles related-posts share-buttons site-footer site-header site-nav".split()
)
# Names that show that an element holds the main text, even if it has others, too.
CONTENT_NAMES = frozenset("article content main story".split())
# Name parts of an element that holds the whole page rather than what the name begins with.
WHOLE_PAGE = frozenset("layout page enabled open".split())
# Elements below this depth are put beside each other, as browsers do, so unclosed tags don't nest without end.
MAX_DEPTH = 64
# Elements that divide a page; others hold text of the element around them.
SECTIONS = frozenset("html body div section article main form center".split()) | {""}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
THRESHOLD = 0.5
# What an article or main element adds to the ratio of its text.
BONUS = 1.2
# What the only article or main element adds to its sum of ratios: about two lines of text.
ONLY_BONUS = 200


@dataclass(eq=False)
class Element:
    name: str
    label: str = ""
    names: frozenset[str] = frozenset()
    parent: Element | None = None

    def line(self) -> Iterator[Element]:
        """The element and all around it, from the inside out."""
        at = self
        while at:
            yield at
            at = at.parent


@dataclass
class Block:
    path: tuple[str, ...]
    element: Element
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    text: str = ""


def _element(name: str, attributes: str, parent: Element) -> Element:
    names = " ".join(filter(None, (v for m in NAMES.finditer(attributes) for v in m.groups()[1:]))).lower()
    words = sorted(set(NAME_PARTS.findall(names)))
    return Element(name, f"{name}.{'.'.join(words)}" if words else name, frozenset(names.split()), parent)


def blocks_of(page: str) -> list[Block]:
    """The blocks of a page, in order, also those without text."""
    stack = [Element("")]
    blocks = [Block((), stack[0])]
    at = 0
    while True:
        tag = MARKUP.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        if text:
            blocks[-1].parts.append(text)
            if any(e.name == "a" for e in stack):
                blocks[-1].link_chars += len(text)
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if not tag[1] and name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name == "br":
            blocks[-1].parts.append(" ")
        if tag[1]:
            _close(stack, {name})
        else:
            _close(stack, SELF_CLOSING.get(name, set()) | ({"p"} if name in ENDS_PARAGRAPH else set()))
            if name not in VOID:
                if len(stack) >= MAX_DEPTH:
                    stack.pop()
                stack.append(_element(name, tag[3], stack[-1]))
        if name not in INLINE:
            path = tuple(e.label for e in stack[1:] if e.name not in INLINE)
            blocks.append(Block(path, stack[-1]))
    for block in blocks:
        block.text = " ".join(html.unescape("".join(block.parts)).split())
    return blocks


def _close(stack: list[Element], names: set[str]) -> None:
    """Close the innermost open element with one of the names, and what is open inside it."""
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].name in names:
            del stack[i:]
            return
        if stack[i].name in ("table", "ul", "ol", "dl") and names & {"li", "td", "tr", "dd", "p"}:
            return


def _sizes(blocks: list[Block]) -> Counter[Element]:
    """The characters of text in each element."""
    sizes = Counter()
    for block in blocks:
        for element in block.element.line():
            sizes[element] += len(block.text)
    return sizes


def _has_other_name(element: Element) -> bool:
    """Whether a class, id or role says that the element surrounds an article, as in "comments" or "sidebar-left"."""
    if element.name in ("html", "body") or element.names & CONTENT_NAMES:
        return False
    for name in element.names:
        first, *rest = re.split(r"[-_]+", name)
        if name in OTHER_NAMES or first in OTHER_NAMES and WHOLE_PAGE.isdisjoint(rest):
            return True
    return False


def _longest(sizes: Counter[Element]) -> list[Element]:
    """The article and the main element with the most text; those in comments and the like only count if there are no others."""
    found = []
    for name in CONTENT_TAGS:
        own = [e for e in sizes if e.name == name]
        apart = [e for e in own if not any(map(_has_other_name, e.line()))]
        found += [max(apart or own, key=sizes.get)] if own else []
    return found


def _outside(blocks: list[Block], dropped: set[Element]) -> list[Block]:
    return [b for b in blocks if dropped.isdisjoint(b.element.line())] if dropped else blocks


def _without_surroundings(blocks: list[Block]) -> list[Block]:
    """The blocks outside menus, footers, adverts and the like.

    An element around the page's article is none of these, whatever its name,
    nor is a form with most of the text if no article stands beside it.
    """
    sizes = _sizes(blocks)
    longest = _longest(sizes)
    # Only a missing end tag puts most of a page, with its article, into a menu or footer.
    unclosed = {e for c in longest if 2 * sizes[c] > sizes[blocks[0].element] for e in c.parent.line()}
    dropped = set()
    for element in sizes:
        if element.name in OTHER_TAGS and element not in unclosed:
            dropped.add(element)
        elif element.name == "header" and not any(e.name in CONTENT_TAGS for e in element.line()):
            dropped.add(element)
    blocks = _outside(blocks, dropped)
    sizes = _sizes(blocks)
    around = {e for c in _longest(sizes) for e in c.parent.line()}
    content = [e for e in sizes if e.name in CONTENT_TAGS]
    inside = Counter(e for c in content for e in c.parent.line())

    def surrounds(element: Element) -> bool:
        if element.name in ("", "html", "body") or element in around:
            return False
        if element.name != "form" or _has_other_name(element):
            return _has_other_name(element)
        beside = len(content) - inside[element] - sum(e.name in CONTENT_TAGS for e in element.line())
        return beside > 0 or 2 * sizes[element] <= sizes[blocks[0].element]

    return _outside(blocks, {e for e in sizes if surrounds(e)})


def _ratios(blocks: list[Block]) -> dict[tuple[str, ...], float]:
    """The text per block of each path, more with punctuation and less with links; zero for menus."""
    paths = defaultdict(list)
    for block in blocks:
        paths[block.path].append(block)
    ratio = {}
    for path, own in paths.items():
        chars = sum(len(b.text) for b in own)
        marks = sum(len(PUNCTUATION.findall(b.text)) for b in own)
        links = min(sum(b.link_chars for b in own) / chars, 1.0)
        inside = any(e.name in CONTENT_TAGS for e in own[0].element.line())
        is_text = inside or own[0].element.name in HEADINGS
        if links > 0.9 and not marks and not is_text:
            ratio[path] = 0.0
            continue
        ratio[path] = chars / len(own) * (1 + math.log1p(marks / len(own))) * max(1 - links, 0.1) * (BONUS if inside else 1)
    return ratio


def _without_teasers(blocks: list[Block], ratio: dict[tuple[str, ...], float]) -> list[Block]:
    """The blocks outside articles that stand in or beside a text with a larger sum of ratios."""
    own, nested = Counter(), Counter()
    inside = defaultdict(set)
    for block in blocks:
        scopes = [e for e in block.element.line() if e.name in CONTENT_TAGS or not e.parent]
        own[scopes[0]] += ratio[block.path]
        for inner, outer in zip(scopes, scopes[1:]):
            nested[outer] += ratio[block.path]
            inside[outer].add(inner)
    bonus = {scope: ONLY_BONUS * (len(inner) == 1) for scope, inner in inside.items()}
    return _outside(blocks, {e for scope in inside if own[scope] > nested[scope] + bonus[scope] for e in inside[scope]})


def _container(blocks: list[Block], ratio: dict[tuple[str, ...], float], layout: set[Element]) -> Element:
    """The element that holds the main text; ``layout`` has the elements around menus and footers."""
    scores = defaultdict(list)
    for i, block in enumerate(blocks):
        near = [b for b in blocks[max(i - 1, 0) : i + 2] if b.path[:-1] == block.path[:-1]]
        scores[block.path].append(sum(ratio[b.path] for b in near) / len(near))
    smooth = {path: sum(values) / len(values) for path, values in scores.items()}
    least = THRESHOLD * max(smooth.values())
    lines = [list(b.element.line()) for b in blocks if smooth[b.path] >= least]
    common = set(lines[0]).intersection(*lines[1:])
    at = next(e for e in lines[0] if e in common)
    while at.name not in SECTIONS:
        at = at.parent
    parts = defaultdict(set)
    for block in blocks:
        line = list(block.element.line())
        parts[line[0]].add(Element("text"))
        for inner, outer in zip(line, line[1:]):
            parts[outer].add(inner)
    while at.parent and at.name not in CONTENT_TAGS:
        # Lists, tables and headings beside a part of a text, and parts like it, belong to the same text.
        beside = parts[at.parent] - {at}
        if at.parent in layout and not any(e.name not in SECTIONS or e.label == at.label for e in beside):
            break
        at = at.parent
    return next((e for e in at.line() if e.name == "main"), at)


def main_text(page: str) -> str:
    """The blocks of the element that holds the page's main text, one per line."""
    read = blocks_of(page)
    blocks = [b for b in _without_surroundings(read) if b.text]
    ratio = _ratios(blocks)
    blocks = _without_teasers([b for b in blocks if ratio[b.path]], ratio)
    if not blocks:
        return ""
    kept = set(map(id, blocks))
    layout = {e for b in read if b.text and id(b) not in kept for e in b.element.line()}
    content = [b for b in blocks if any(e.name in CONTENT_TAGS for e in b.element.line())]
    container = _container(content or blocks, ratio, layout)
    return "\n".join(b.text for b in blocks if container in b.element.line())


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the main text of the column html in the column text (which replaces one of that name)."""

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page or "") for page in batch], dtype=object)

    return pages.withColumn("text", F.pandas_udf(extract, "string")(F.col("html").cast("string")))


def text_of_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
