"""A forgiving parser from HTML to a small tree of elements and text."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

_ATTRIBUTES = r"""(?:"[^"]*+"|'[^']*+'|[^<>])*+"""
#: Whatever a token scans it also takes, so that broken pages are read in linear time too: a tag
#: without an end stops at the next one.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg)\b{_ATTRIBUTES}>.*?(?:</(?P=raw)\s*+>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/<>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|(?=<)|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""([^\s"'=<>/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++)))?+""")
_NAMING = frozenset(["class", "id", "role"])
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var".split()
)
_CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
_LISTS = frozenset("ul ol dl table select".split())
#: Elements nested deeper than this lie beside, not within, the last one.
DEEPEST = 150


@dataclass(slots=True)
class Element:
    """``parts`` holds child elements and strings in page order; ``names`` the class, id and role."""

    tag: str
    names: str = ""
    parts: list = field(default_factory=list)

    @property
    def label(self) -> str:
        first = self.names.split()
        return f"{self.tag}.{re.sub('[0-9]+', '', first[0])}" if first else self.tag

    def children(self) -> list[Element]:
        return [p for p in self.parts if isinstance(p, Element)]


def parse(page: str) -> Element:
    """The tree of a page. Inline elements leave only their text, and a line break a space.

    Comments, scripts, styles and other elements without readable text are left out. Missing
    end tags are implied as browsers do for paragraphs, list items and table cells.
    """
    root = Element("")
    stack = [root]
    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            stack[-1].parts.append(page[at : token.start()])
        at = token.end()
        tag = token["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _INLINE:
            continue
        if tag in _VOID:
            stack[-1].parts.append(" ")
        elif token["end"]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == tag:
                    del stack[k:]
                    break
        else:
            if stack[-1].tag == "p":
                stack.pop()
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag in _LISTS:
                    break
                if stack[k].tag in _CLOSES.get(tag, ()):
                    del stack[k:]
                    break
            attributes = token["attributes"]
            names = ""
            if "=" in attributes:
                names = " ".join(a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes) if name.lower() in _NAMING)
            element = Element(tag, names)
            stack[-1].parts.append(element)
            if len(stack) < DEEPEST:
                stack.append(element)
    if at < len(page):
        stack[-1].parts.append(page[at:])
    return root
