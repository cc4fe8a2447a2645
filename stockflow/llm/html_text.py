"""Main text of web pages by scoring the tree of elements.

Every paragraph passes points for its length and its commas to the elements around it,
all to the parent and fewer to each one further up.  An element's points are discounted
by the share of its text that stands in links.  The best element may be only a part of the
article, such as a long quote, so the text of what holds the whole article is kept, with
neighbours that score well enough or read as text themselves; menus, forms, notices and
the like are left out wherever they stand, unless the article itself stands in them.

What an element is called does not count against it where it is plainly a part of the text: an
inline element within a sentence or a code sample, a heading that text follows, or a section of
an article that is named after its subject.

A null or empty page has no text, nor has a page of menus only.  Pages of any length and depth
are read as a whole.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
DROPPED = frozenset(
    "head title script style noscript template iframe object svg canvas button select textarea input label audio video".split()
)
# Elements that surround an article, unless a page wraps its whole text in one.
SURROUNDING = frozenset("nav footer aside form dialog menu".split())
# Class names, ids and roles of what surrounds an article: listed words, alone or with words for places and boxes.
# Names such as no-sidebar or has-comments say something else about an element.
_WORDS = (
    "ads?|advert[a-z]*|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|disqus|gdpr|footer|masthead|menu|nav|navbar|navigation|"
    "newsletter|notices?|pagination|popup|promo[a-z]*|related|replies|respond|search|share|sharing|sidebar|side[-_]bar|site[-_]?header|social|"
    "sponsor[a-z]*|subscribe|toolbar|complementary|contentinfo"
)
_PLACES = (
    "site|page|main|primary|secondary|left|right|top|bottom|global|mobile|sticky|post|posts|entry|article|articles|blog|wp|js|td|jp|"
    "area|bar|block|body|box|buttons?|container|form|icons?|inner|items?|links?|list|media|message|modal|overlay|panel|"
    "section|signup|slot|stories|text|thread|unit|widgets?|wrap|wrapper|title|heading|count|author|meta|previous|next|reply"
)
BOILERPLATE = re.compile(
    rf"(?:^|\s)(?:(?:{_PLACES})[-_]+)*(?:{_WORDS})(?:[-_]+(?:{_WORDS}|{_PLACES}|\d+))*\d*(?:$|\s)|^header$", re.I
)
# Ids that also name a section after its subject, as the target of a link.
SUBJECTS = re.compile(r"ads|advertising|banners?|menus?|nav|navigation|promotions?|related|search|share|sharing|social|sponsors?", re.I)
DISCUSSION = re.compile(r"comment|disqus|replies|respond", re.I)
# Elements that an opening tag of the same kind closes, up to one of their containers.
CLOSED_BY_OPENING = {
    "li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"),
    "option": ("select",),
}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ALWAYS_KEPT = frozenset(("html", "body", "article", "main"))
# Elements that are a part of a longer text, and those that are a part of a table or the table itself.
TEXT_PARTS = frozenset("blockquote dd details dl dt figure li ol p pre section ul".split())
TABLE_PARTS = frozenset("table tbody tfoot thead tr".split())
SIBLING_SHARE = 0.2
# A paragraph of so many letters reads as text if few of them stand in links.
PROSE_CHARS = 80
PROSE_LINK_SHARE = 0.25
_SPACE = re.compile(r"\s+")
_SENTENCE_END = re.compile(r"[.!?:…。！？][\"'”’»)\]]*\s*$")


class Element:
    __slots__ = ("tag", "parent", "children", "dropped", "surrounding", "discussion", "subject", "points", "text_chars", "link_chars")

    def __init__(self, tag: str, parent: Element | None, dropped: bool):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.surrounding = self.discussion = self.subject = False
        self.children: list[Element | str] = []
        self.points, self.text_chars, self.link_chars = 0.0, 0, 0

    def score(self) -> float:
        return self.points * (1 - self.link_chars / self.text_chars) if self.text_chars else 0.0


class TreeBuilder(HTMLParser):
    """Builds the tree of a page; tags that were left open are closed as browsers do."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None, False)

    def handle_starttag(self, tag, attrs):
        if tag == "html":
            return
        if tag in BLOCKS and tag != "br":
            self._close("p", ("article", "section", "div", "td", "th", "li", "blockquote", "body", "html"))
        if tag in CLOSED_BY_OPENING:
            for open_tag in ("dt", "dd") if tag in ("dt", "dd") else ("td", "th") if tag in ("td", "th") else (tag,):
                self._close(open_tag, CLOSED_BY_OPENING[tag])
        element = Element(tag, self.at, self.at.dropped or tag in DROPPED)
        element.surrounding = tag in SURROUNDING or (tag == "header" and self._outside_article())
        if not element.dropped and tag not in ALWAYS_KEPT:
            named = {name for name, value in attrs if value and name in ("class", "id", "role") and BOILERPLATE.search(value)}
            element.subject = not element.surrounding and named == {"id"} and bool(SUBJECTS.fullmatch(dict(attrs)["id"].strip()))
            for name, value in attrs:
                if name == "hidden":
                    element.dropped = True
                elif name in named:
                    element.surrounding = True
                    element.discussion |= bool(DISCUSSION.search(value))
        self.at.children.append(element)
        if tag not in VOID:
            self.at = element

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.at.tag == tag:
            self.at = self.at.parent

    def handle_endtag(self, tag):
        if tag == "p" or tag not in BLOCKS:
            self._close(tag, BLOCKS - {"p", "br", tag} if tag != "a" else ())
        else:
            self._close(tag, ())

    def handle_data(self, data):
        self.at.children.append(data)

    def _close(self, tag: str, within: tuple | frozenset):
        element = self.at
        while element.parent is not None and element.tag != tag:
            if element.tag in within:
                return
            element = element.parent
        if element.tag == tag and element.parent is not None:
            self.at = element.parent

    def _outside_article(self) -> bool:
        element = self.at
        while element is not None:
            if element.tag in ("article", "main"):
                return False
            element = element.parent
        return True


def _elements(root: Element) -> list[Element]:
    """All kept elements, parents before their children."""
    found = [root]
    for element in found:
        found.extend(c for c in element.children if isinstance(c, Element) and not c.dropped)
    return found


def _running_text(element: Element) -> int:
    """Characters of paragraphs inside an element that stand in no link."""
    found, stack = 0, [(element, False)]
    while stack:
        at, paragraph = stack.pop()
        for child in at.children:
            if isinstance(child, str):
                found += len(child.strip()) if paragraph else 0
            elif not child.dropped and child.tag != "a":
                stack.append((child, paragraph or child.tag == "p"))
    return found


def _keep_parts_of_text(elements: list[Element]) -> None:
    """Take back the mark of surroundings where an element is a part of the text in spite of its name."""
    in_code, in_article, in_sentence = set(), set(), set()
    for parent in elements:
        if parent.tag in ("pre", "code") or parent.parent in in_code:
            in_code.add(parent)
        if parent.tag in ("article", "main") or parent.parent in in_article:
            in_article.add(parent)
        if any(isinstance(c, str) and not c.isspace() for c in parent.children) or parent.tag not in BLOCKS and parent.parent in in_sentence:
            in_sentence.add(parent)
        following = None
        for child in reversed(parent.children):
            if isinstance(child, str):
                following = following if child.isspace() else child
                continue
            if child.surrounding and child.tag not in SURROUNDING:
                if child.tag in HEADINGS:
                    kept = isinstance(following, str) or following is not None and not following.surrounding
                elif child.tag not in BLOCKS:
                    kept = parent in in_code or parent in in_sentence
                else:
                    kept = child.subject and parent in in_article and _running_text(child) >= PROSE_CHARS
                if kept:
                    child.surrounding = child.discussion = False
            following = child


def _drop_surroundings(root: Element) -> None:
    """Drop what surrounds the article, but nothing that holds the article itself.

    An element with a main element in it stays.  So does one, inside of main if the page
    has it, that holds more running text than stands free of all surroundings, if it also
    holds the longest article or, where there is none, most of the page's running text.
    """
    elements = _elements(root)
    if not any(element.surrounding for element in elements):
        return
    _keep_parts_of_text(elements)
    prose: dict[Element, int] = {}
    inside: dict[Element | None, tuple[bool, ...]] = {None: (False,) * 5}
    for element in elements:
        paragraph, link, surrounded, discussion, main = inside[element.parent]
        paragraph, link = paragraph or element.tag == "p", link or element.tag == "a"
        surrounded, discussion = surrounded or element.surrounding, discussion or element.discussion
        inside[element] = paragraph, link, surrounded, discussion, main or element.tag == "main"
        own = sum(len(c.strip()) for c in element.children if isinstance(c, str))
        prose[element] = own if not link and (paragraph or own >= PROSE_CHARS) else 0

    def around(held: list[Element]) -> set[Element]:
        found = set()
        for element in held:
            while element is not None and element not in found:
                found.add(element)
                element = element.parent
        return found

    mains = around([e for e in elements if e.tag == "main"])
    eligible = [e for e in elements if inside[e][4] or not mains]
    free, most = sum(prose[e] for e in eligible if not inside[e][2]), sum(prose[e] for e in eligible) / 2
    for element in reversed(elements):
        if element.parent is not None:
            prose[element.parent] += prose[element]
    longest = max((e for e in eligible if e.tag == "article" and not inside[e][3]), key=prose.__getitem__, default=None)
    holders = around([longest]) if longest else {e for e in eligible if prose[e] > most and not (free and e.discussion)}
    holders = {e for e in holders.intersection(eligible) if prose[e] > free or not free}
    for element in elements:
        dropped = element.parent is not None and element.parent.dropped
        if element.surrounding and not dropped:
            dropped = element not in mains and element not in holders
        element.dropped = dropped


def _score(root: Element) -> list[Element]:
    elements = _elements(root)
    for element in reversed(elements):
        own = "".join(c for c in element.children if isinstance(c, str))
        size = len(own) - own.count(" ") if own else 0
        element.text_chars += size
        if element.tag == "a":
            element.link_chars = element.text_chars
        if element.parent is not None:
            element.parent.text_chars += element.text_chars
            element.parent.link_chars += element.link_chars
        if own and not own.isspace():
            # Inline elements speak for the paragraph that they stand in.
            holder = element
            while holder.parent is not None and holder.tag not in BLOCKS:
                holder = holder.parent
            if holder.tag in HEADINGS:
                continue
            points, share, up = len(own) / 100 + own.count(",") + 0.1, 1.0, holder.parent or holder
            while up is not None and share > 0.01:
                up.points += points * share
                share, up = share / 2, up.parent
    return elements


def _reads_as_text(child: Element | str) -> bool:
    """Whether a paragraph, or text outside of any, is part of an article by itself."""
    if isinstance(child, str):
        return len(child) - child.count(" ") >= PROSE_CHARS
    if child.dropped or child.tag not in TEXT_PARTS | {"article"}:
        return False
    if child.text_chars >= PROSE_CHARS:
        return child.link_chars < PROSE_LINK_SHARE * child.text_chars
    if child.tag != "p" or child.link_chars:
        return False
    blocks: list[list[str]] = []
    _write(child, blocks)
    return bool(_SENTENCE_END.search("".join(part for parts in blocks for part in parts)))


def _whole_article(best: Element) -> Element:
    """The element that holds the whole article of which ``best`` is the best part."""
    line = [best]
    while line[-1].parent is not None:
        line.append(line[-1].parent)
    for tag, place in (("article", -1), ("main", 0)):
        if around := [element for element in line if element.tag == tag]:
            return around[place]
    whole = best
    for inner, outer in zip(line, line[1:]):
        part = inner.tag in TEXT_PARTS or inner is whole and inner.tag in TABLE_PARTS
        beside = outer.tag not in ("body", "html") and any(
            _reads_as_text(c) for c in outer.children if c is not inner and (isinstance(c, str) or c.tag == "p")
        )
        if part or beside:
            whole = outer
    return whole


def _write(element: Element, blocks: list[list[str]]) -> None:
    """Collect the text of an element, a list of parts for each block."""
    stack: list[tuple[Element, int]] = [(element, 0)]
    blocks.append([])
    while stack:
        element, place = stack.pop()
        if place == len(element.children):
            if element.tag in BLOCKS:
                blocks.append([])
            continue
        stack.append((element, place + 1))
        child = element.children[place]
        if isinstance(child, str):
            blocks[-1].append(child)
        elif not child.dropped:
            if child.tag in BLOCKS:
                blocks.append([])
            stack.append((child, 0))


def main_text(html: str | None) -> str:
    """The main text of a page, one line for each block; empty if there is none."""
    if not html:
        return ""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    _drop_surroundings(builder.root)
    elements = _score(builder.root)
    best = _whole_article(max(elements, key=Element.score))
    kept = [best]
    if best.parent is not None:
        enough = SIBLING_SHARE * best.score()
        kept = [
            c
            for c in best.parent.children
            if c is best
            or isinstance(c, Element)
            and not c.dropped
            and (c.score() >= enough > 0 or c.tag in HEADINGS or _reads_as_text(c))
        ]
    blocks: list[list[str]] = []
    for element in kept:
        _write(element, blocks)
    lines = (_SPACE.sub(" ", "".join(parts)).strip() for parts in blocks)
    return "\n".join(line for line in lines if line)


def main_text_column(html: Column) -> Column:
    """Main text of a column of pages; a null page counts as empty."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in pages], dtype=object)

    return extract(html)
