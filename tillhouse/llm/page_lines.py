"""Parse HTML into visible text lines, each classified by its enclosing markup."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Page zones: boilerplate (menus, ads, etc.), unmarked text, inside <main>, inside <article>.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)

# HTML tag categories, and the keywords in class, id and role attributes that indicate boilerplate.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = frozenset(
    "blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form iframe menu nav noscript select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter notice popup promo related "
    "share sidebar social sponsor sponsored subscribe".split()
)

# Unterminated markup matches to the end of the input, so no text is scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea)(?![\w-]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""")


class Line(NamedTuple):
    text: str
    zone: int
    is_prose: bool


def parse_page_lines(html: str) -> list[Line]:
    """Return one line per non-empty text block, with HTML entities decoded and whitespace collapsed."""
    lines, fragments, position = [], [], 0
    stack = [("", UNMARKED, False)]
    open_counts = Counter()

    def flush_line(element: tuple[str, int, bool]) -> None:
        if text := " ".join("".join(fragments).split()):
            lines.append(Line(text, *element[1:]))
        fragments.clear()

    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            fragments.append(unescape(html[position : match.start()]))
        position, current = match.end(), stack[-1]
        if not (tag := (match["tag"] or "").lower()):
            continue
        if open_counts[tag] and (
            match["closing"] or tag == "p" or (tag == current[0] and tag in _PROSE_TAGS)
        ):
            closed_tag = None
            while closed_tag != tag:
                closed_tag = stack.pop()[0]
                open_counts[closed_tag] -= 1
        if (
            not match["closing"]
            and tag not in _VOID_TAGS
            and not (tag == "svg" and match["attributes"].endswith("/"))
        ):
            _, zone, is_prose = stack[-1]
            stack.append(
                (
                    tag,
                    _classify_zone(tag, match["attributes"], zone),
                    is_prose or tag in _PROSE_TAGS,
                )
            )
            open_counts[tag] += 1
        if fragments and (tag not in _INLINE_TAGS or stack[-1][1] != current[1]):
            flush_line(current)
    fragments.append(unescape(html[position:]))
    flush_line(stack[-1])
    return lines


def _classify_zone(tag: str, attributes: str, parent_zone: int) -> int:
    if tag == "main":
        return max(parent_zone, MAIN)
    if parent_zone == FURNITURE or tag in _BOILERPLATE_TAGS:
        return FURNITURE
    if tag in ("html", "body"):
        return parent_zone
    keywords = (
        set(
            re.findall(
                "[a-z]+", " ".join(_ATTRIBUTE_PATTERN.findall(attributes.lower()))
            )
        )
        if attributes
        else set()
    )
    # A class such as "has-sidebar" describes the layout around the content, not a sidebar.
    if not keywords.isdisjoint(_BOILERPLATE_KEYWORDS) and keywords.isdisjoint(
        ("has", "no", "with")
    ):
        return FURNITURE
    if parent_zone == UNMARKED and (tag == "header" or "header" in keywords):
        return FURNITURE
    return ARTICLE if tag == "article" else parent_zone
