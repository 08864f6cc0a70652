"""HTML as flat arrays: elements in page order, the text they hold, and where blocks begin and end."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

# A quote opens a value only right after "="; anywhere else it is a character like others. A tag whose value never ends is taken to end at the next ">".
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^=>]++|=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+))*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>""", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>][^\s>]*+))""", re.I)
_TOKEN = re.compile(r"[a-z]+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("noscript template svg object select".split())  # elements whose text is left out
# Elements that hold no others, and whose text is left out, with their end tags.
_RAW_ENDS = {name: re.compile(rf"</{name}(?=[\s/>]|\Z)", re.I | re.A) for name in "script style textarea title iframe".split()}
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# An element of the first kind ends open ones of the second, up to the given border.
_ENDS = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)), "tr": (("tr",), ("table",)),
         "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")), "option": (("option",), ("select",)), "body": (("head",), ())}


@dataclass
class Page:
    """Elements by number, parents before children. Number 0 is the page itself."""

    tags: list[str] = field(default_factory=lambda: ["#page"])
    parents: list[int] = field(default_factory=lambda: [0])
    marks: list[tuple[str, ...]] = field(default_factory=lambda: [()])  # words in class, id and role
    texts: list[tuple[int, str]] = field(default_factory=list)  # (element, text) in page order; (-1, " ") between blocks


def parse(source: str) -> Page:
    """Read a page, however broken: missing end tags are supplied, stray ones ignored, a cut-off page ends where it ends."""
    page, at = Page(), 0
    tags, texts = page.tags, page.texts
    stack, names = [0], ["#page"]  # the open elements' numbers, -1 for hidden ones and those in them, and tags
    places: dict[str, list[int]] = {}  # where each tag stands in the stack

    def nearest(wanted: tuple[str, ...]) -> int:
        return max([places[name][-1] for name in wanted if places.get(name)], default=0)

    def close(wanted: tuple[str, ...], borders: tuple[str, ...]) -> None:
        k = nearest(wanted)
        if k > nearest(borders):
            for name in names[k:]:
                places[name].pop()
            del stack[k:], names[k:]

    closed = source.rfind(">") + 1  # no tag ends behind it, so none is looked for there
    while match := _TAG.search(source, at, closed):
        if match.start() > at and stack[-1] >= 0:
            texts.append((stack[-1], html.unescape(source[at: match.start()])))
        at = match.end()
        name = match[2] or match[5]
        if not name:
            if source.startswith("<!--", match.start()) and not match[0].endswith("-->"):
                at = len(source)
            continue
        name = name.lower()
        if name not in INLINE:
            texts.append((-1, " "))
        if match[1] or match[4]:
            close((name,), () if name not in INLINE else ("article", "section", "div", "table"))
            continue
        if name not in VOID:
            attributes = match[3] or match[6] or ""
            if attributes.endswith("/") and (name == "svg" or places.get("svg")):
                continue
            if name in _RAW_ENDS:
                end = _RAW_ENDS[name].search(source, at)
                at = end.start() if end else len(source)
                continue
            if name not in INLINE and name not in HIDDEN and stack[-1] >= 0:
                close(("p",), ("div", "article", "section", "td", "li", "blockquote", "button", "body"))
            if name in _ENDS:
                close(*_ENDS[name])
            places.setdefault(name, []).append(len(names))
            names.append(name)
            if name in HIDDEN or stack[-1] < 0:
                stack.append(-1)
                continue
            marks = [t for a in _ATTRIBUTE.finditer(attributes) for t in _TOKEN.findall((a[2] or a[3] or a[4] or "").lower())] if attributes else ()
            page.parents.append(stack[-1])
            stack.append(len(tags))
            tags.append(name)
            page.marks.append(tuple(marks))
    if at < len(source) and stack[-1] >= 0:
        texts.append((stack[-1], html.unescape(source[at:])))
    return page
