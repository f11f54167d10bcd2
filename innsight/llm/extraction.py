"""Main text of web pages by two passes over their blocks.

A page is cut into blocks at block-level tags. The first pass decides blocks on their own: by the part of the
page that they stand in, by the share of their text inside links, and by length and density of stop words. On a
page in a language without stop words here, length and links alone decide. The second pass gives short, undecided
blocks the label of their nearest decided neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish, in this order.
STOP_WORDS = frozenset(
    """the of and to a in is it that was for on are as with he be at by this had not but from or have an they
    which one you were all her she there would their we him been has when who will no if out so what
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er
    hat dass sie nach wird bei einer um am sind noch wie einem über einen so zum war haben nur oder aber vor zur
    de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec son aux
    d l cette ont ses mais comme on tout nous sa fait été aussi leur bien peut ces y
    de la que el en y a los se del las un por con no una su para es al lo como más o pero sus le ha me si sin
    sobre este ya entre cuando todo esta ser son dos también fue había era muy hasta desde""".split()
)
#: A block with at least this share of stop words reads like prose.
STOP_DENSITY = 0.25
#: Stop words are no measure for a page whose long blocks have a smaller share of them than this.
KNOWN_LANGUAGE = 0.12
#: A block with at least this many letters and enough stop words is text without regard to its neighbours.
LONG = 70
#: Characters that say about as much as three letters: those of Chinese, Japanese and Korean.
DENSE_SCRIPT = re.compile("[\u2e80-\u9fff\uac00-\ud7af\uf900-\ufaff]")
#: A block with more than this share of its characters in links is navigation.
LINK_DENSITY = 0.5

#: Tags that end a block.
BLOCKS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
#: Elements whose content is never main text, and those without an end tag.
ASIDE = frozenset("nav footer header aside form button select menu dialog fieldset figcaption head iframe object canvas svg noscript template".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold the main text where a page has them.
MAIN = frozenset(("article", "main"))
#: Words in class, id or role that mark a part of the page as no main text.
ASIDE_NAME = re.compile(
    r"""(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promo(?:tion)?|banner|menu|nav(?:bar|igation)?
    |breadcrumbs?|side-?bar|footer|header|masthead|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|signup
    |comments?|replies|respond|disqus|share|sharing|social|related|recommended|widget|toolbar|pagination|pager
    |complementary|contentinfo|search)(?:$|[\s_\d-])""",
    re.IGNORECASE | re.VERBOSE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
QUOTED = re.compile(r""""[^"]*+"|'[^']*+'""")
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
#: The rest of a tag after its name. Quoted values may have any length and hold "<" and ">". A value with these must
#: end where a value can end; else its quote was never closed, and counts as any other character.
ATTRIBUTES = (
    r"""(?:[^<>"'=]++|=\s*+(?:"[^"<>]*+"|'[^'<>]*+'|"[^"]*+"(?=[\s/>])|'[^']*+'(?=[\s/>]))?+|["'])*+"""
)
#: Markup: comments, elements whose content is no markup, declarations, and tags. The last group is empty for a tag
#: that never ends.
MARKUP, UNQUOTED = (
    re.compile(
        rf"""<!--.*?(?:-->|\Z)|<(script|style|textarea|title|xmp)\b{rest}>.*?(?:</\1\s*>|\Z)|<[!?][^>]*+>?"""
        rf"""|<(/?)([a-zA-Z][^\s<>/]*+)({rest})(>?)""",
        re.IGNORECASE | re.DOTALL,
    )
    for rest in (ATTRIBUTES, "[^<>]*+")
)


@dataclass
class Block:
    """Text between two block-level tags, where it stands, and whether it is main text (None: undecided).

    `marks` are the numbers of the forms and of the elements with a telling name around it, from the outside in; the
    first `outer` of them are also around its main element.
    """

    region: int
    main: bool
    aside: bool
    heading: bool
    marks: tuple[int, ...]
    outer: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""
    good: bool | None = None


def markup(html: str) -> Iterator[re.Match[str]]:
    """The markup of a page, in order. Where a tag never ends, its part of the page is read without regard to quotes."""
    at = broken = 0
    while True:
        tag = UNQUOTED.search(html, at, broken) if at < broken else MARKUP.search(html, at)
        if tag is None:
            if at >= broken:
                return
            at = broken
        elif tag[3] and not tag[5]:
            # Only a ">" that quotes hid can make a tag of it.
            if at >= broken and ">" in tag[0]:
                at, broken = tag.start(), tag.end()
            else:
                at = tag.end()
        else:
            yield tag
            at = tag.end()


def blocks(html: str) -> list[Block]:
    """The blocks with text of a page, in page order."""
    found: list[Block] = []
    # Open elements: tag, whether inside an aside, whether inside a main element, number of the main element, marks.
    stack: list[tuple[str, bool, bool, int, tuple[int, ...], int]] = [("", False, False, 0, (), 0)]
    opened = Counter([""])
    regions, links, at, current = 0, 0, 0, None

    def add(text: str) -> None:
        nonlocal current
        if not text:
            return
        if current is None:
            tag, aside, main, region, marks, outer = stack[-1]
            heading = any(re.fullmatch("h[1-6]", s[0]) for s in stack[-3:])
            current = Block(region, main, aside, heading, marks, outer)
            found.append(current)
        current.parts.append(text)
        if links:
            current.linked += len("".join(text.split()))

    for tag in markup(html):
        add(html[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name == "a":
            links = 0 if tag[2] else 1
        elif name == "br":
            add(" ")
        if name in BLOCKS or name in ASIDE:
            current, links = None, 0
        if tag[2]:
            while opened[name]:
                closed = stack.pop()[0]
                opened[closed] -= 1
                if closed == name:
                    break
        elif name not in VOID and (name in BLOCKS or name in ASIDE) and not tag[4].endswith("/"):
            if name in ("p", "li", "option", "td", "tr", "dt", "dd") and stack[-1][0] == name:
                opened[stack.pop()[0]] -= 1
            _, aside, main, region, marks, outer = stack[-1]
            attributes = tag[4]
            if "<" in attributes or ">" in attributes:
                # Markup inside a value says nothing about this element.
                attributes = QUOTED.sub(lambda m: '""' if "<" in m[0] or ">" in m[0] else m[0], attributes)
            names = " ".join(filter(None, (x for m in NAMES.findall(attributes) for x in m)))
            if name in MAIN and not aside:
                regions += 1
                main, region, outer = True, regions, len(marks)
            whole = name in ("body", "html")
            if name == "form" or not whole and ASIDE_NAME.search(names):
                marks = (*marks, tag.start())
            # A header inside an article holds its headline.
            apart = name in ASIDE and name != "form" and not (main and name in ("header", "figcaption"))
            aside = aside or apart or not whole and bool(HIDDEN.search(attributes))
            stack.append((name, aside, main, region, marks, outer))
            opened[name] += 1
    add(html[at:])
    for block in found:
        block.text = " ".join(unescape("".join(block.parts)).split())
    return [b for b in found if b.text]


def length(text: str) -> int:
    return len(text) + 2 * len(DENSE_SCRIPT.findall(text))


def stop_words(text: str) -> tuple[int, int]:
    """Number of stop words and of all words."""
    words = [w.strip(".,;:!?()\"'").lower() for w in text.split()]
    return sum(w in STOP_WORDS for w in words), len(words)


def decide(page: list[Block]) -> None:
    """First pass: True for main text, False for the rest, None where the block alone does not tell.

    A list of links inside a main element may belong to the text, so its neighbours decide.
    """
    long = []
    for block in page:
        linked = block.linked > LINK_DENSITY * len(block.text.replace(" ", ""))
        if block.aside or linked and not block.main:
            block.good = False
        elif not linked and length(block.text) >= LONG:
            long.append((block, *stop_words(block.text)))
    known = sum(stops for _, stops, _ in long) >= KNOWN_LANGUAGE * sum(words for *_, words in long)
    for block, stops, words in long:
        block.good = True if not known or stops >= STOP_DENSITY * words else None


def set_aside(page: list[Block]) -> None:
    """Take marked blocks out of the main text, unless the mark is on a wrapper around the main text itself.

    A form or named element is such a wrapper if it holds most of the page's text and hardly any stands free of
    marks. A main element is judged by the marks inside it alone where more text is in such elements than stands free.
    Text that the first pass left undecided counts, so that a notice does not outweigh an article of odd words.
    """
    prose = [b for b in page if b.good is not False]
    inside = Counter()
    for block in prose:
        for mark in block.marks:
            inside[mark] += len(block.text)
    total, wrappers = sum(len(b.text) for b in prose), set()

    def free() -> list[Block]:
        return [b for b in prose if wrappers.issuperset(b.marks)]

    if not any(b.main for b in free()):
        for mark in sorted(m for m, size in inside.items() if 2 * size > total):
            if inside[mark] > 4 * sum(len(b.text) for b in free()):
                wrappers.add(mark)
    standing = free()
    enclosed = [b for b in prose if b.main and not wrappers.issuperset(b.marks) and wrappers.issuperset(b.marks[b.outer :])]
    reset = sum(len(b.text) for b in enclosed) > sum(len(b.text) for b in standing)
    for block in page:
        if not wrappers.issuperset(block.marks[block.outer if reset and block.main else 0 :]):
            block.aside, block.good = True, False
            block.main = block.main and wrappers.issuperset(block.marks[: block.outer])


def main_text(html: str | None) -> str:
    """The main text of a page, one line per block; empty for a NULL page or one without main text.

    In the second pass an undecided block takes the label of its nearest decided neighbours in the same main
    element or outside all of them; where they differ or are missing, it is text inside a main element. On a
    page without any main element and without a block of text found in the first pass, undecided blocks count.
    """
    page = blocks(html or "")
    decide(page)
    set_aside(page)
    settled = [b.good for b in page]
    whole = not any(settled) and not any(b.main for b in page)
    after: dict[int, bool] = {}
    following: list[bool | None] = []
    for block, good in zip(reversed(page), reversed(settled), strict=True):
        following.append(after.get(block.region))
        if good is not None and not block.aside:
            after[block.region] = good
    before: dict[int, bool] = {}
    for block, good, later in zip(page, settled, reversed(following), strict=True):
        if good is None:
            near = {before.get(block.region), later} - {None}
            block.good = whole or (near.pop() if len(near) == 1 else block.main or (bool(near) and block.heading))
        elif not block.aside:
            before[block.region] = good
    return "\n".join(b.text for b in page if b.good)


def extract_text(html: Column) -> Column:
    """Main text of each page; every page is read whole."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    return extracted(html)
