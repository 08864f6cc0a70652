"""Made-up web pages whose main text is known, to learn from.

No labelled pages are needed for training: a page is put together from the parts that sites
have, in many layouts and under the names that sites give them, and each part is known to be main text or not.
"""

from __future__ import annotations

import random
import re

# Names of page parts in class and id attributes, and the elements that hold them.
PARTS = {
    "menu": (("nav", "div", "ul"), "nav menu navbar navigation breadcrumbs breadcrumb topnav toc links".split()),
    "header": (("header", "div"), "header masthead topbar site-header logo branding".split()),
    "footer": (("footer", "div"), "footer site-footer copyright bottom colophon legal".split()),
    "advert": (("div", "aside", "section", "p"), "ad ads advert advertisement sponsored promo banner adsbox sponsor".split()),
    "sidebar": (("aside", "div", "section"), "sidebar widget related recommended side rail trending popular".split()),
    "notice": (("div", "section", "p"), "notice cookie consent cookie-banner gdpr alert subscribe paywall newsletter popup modal".split()),
    "form": (("form", "div"), "form login search signup contact-form".split()),
    "comments": (("section", "div", "ol"), "comments comment-list responses discussion comment replies reader-comments".split()),
    "share": (("div", "ul"), "share social sharing follow tags author-box pagination".split()),
}
BARE = 0.2  # share of pages whose main text has no element around it
MAIN = (("article", "main", "div", "section"), "article content post entry entry-content article-body story main post-content text page-content body".split())


class Sampler:
    """Makes pages; a part's attribute ``role`` starts with "in" or "out" where it begins or ends the main text."""

    def __init__(self, seed: int = 7):
        self.random = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        pick = self.random
        out = ["".join(pick.choice(("an", "er", "th", "on", "le", "qu", "é", "sch", "ra", "o")) for _ in range(pick.randint(1, 4)))
               for _ in range(pick.randint(low, high))]
        return " ".join(w + pick.choice((".", ",", "", "", "", "", "")) for w in out)

    def open(self, elements: tuple[str, ...], names: list[str], side: str) -> tuple[str, str]:
        """A start tag and its end; elements that tell their purpose by themselves often have no name."""
        element = self.random.choice(elements)
        bare = element not in ("div", "section", "ul", "ol", "p") and self.random.random() < 0.6
        name = "" if bare else f' {self.random.choice(("class", "id"))}="{self.random.choice(names)}"'
        return f'<{element}{name} role="{side}">', f"</{element}>"

    def extra(self, kind: str) -> str:
        start, end = self.open(*PARTS[kind], "out")
        if kind in ("menu", "share"):
            items = "".join(f'<li><a href="#">{self.words(1, 3)}</a></li>' for _ in range(self.random.randint(1, 9)))
            return start + (items if start.startswith("<ul") else f"<ul>{items}</ul>") + end
        if kind == "form":
            return start + "".join(f"<label>{self.words(1, 4)}</label><input><button>{self.words(1, 2)}</button>" for _ in range(self.random.randint(1, 3))) + end
        if kind in ("comments", "sidebar"):
            entry = self.random.choice(("<div><p>{}</p></div>", "<p>{}</p>", "<div>{}</div>"))
            return start + f"<h3>{self.words(1, 3)}</h3>" + "".join(entry.format(self.words(3, 60)) for _ in range(self.random.randint(1, 5))) + end
        inner = self.random.choice(("{}", "<p>{}</p>", "<span>{}</span>", "{} <a href='#'>more</a>"))
        if start.startswith("<p "):  # a paragraph would end this one and stand beside it
            inner = inner.replace("<p>{}</p>", "{}")
        return start + inner.format(self.words(1, 40)) + end

    def block(self) -> str:
        text, kind = self.words(1, self.random.choice((5, 40, 120))), self.random.random()
        if kind < 0.7:
            return self.random.choice(("<p>{}</p>", "<p>{}", "<p><b>{}<br>", "<p>{} <a href='#'>here</a></p>", "<div>{}</div>")).format(text)
        return self.random.choice(("<h2>{}</h2>", "<ul><li>{}</li><li>more</li></ul>", "<blockquote><p>{}</p></blockquote>", "<pre>{}</pre>",
                                   "<table><tr><td>{}</td><td>1</td></tr></table>", "<figure><figcaption>{}</figcaption></figure>")).format(text)

    def page(self) -> str:
        pick, kinds = self.random, list(PARTS)
        start, end = self.open(*MAIN, "in")
        inner = [self.block() for _ in range(pick.randint(1, 9))]
        for _ in range(pick.choice((0, 0, 1, 2))):
            inner.insert(pick.randint(0, len(inner)), self.extra(pick.choice([k for k in kinds if k not in ("header", "footer", "menu")])))
        title = f"<h1>{self.words(1, 9)}</h1>" if pick.random() < 0.8 else ""
        if title and pick.random() < 0.3:
            title = f"<header>{title}</header>"
        main = start + title + "".join(inner) + end
        if pick.random() < BARE:
            main = "".join(part if ' role="out"' in part[: part.find(">")] else re.sub(r"^<(\w+)", r'<\1 role="in"', part) for part in (title, *inner))
        before = "".join(self.extra(k) for k in pick.sample(kinds, pick.randint(0, 4)))
        after = "".join(self.extra(k) for k in pick.sample(kinds, pick.randint(0, 4)))
        wrap = pick.choice((("", ""), ("", ""), ('<div id="page">', "</div>"), ('<div class="container">', "</div>"), ("<div><div>", "</div></div>")))
        return f"<html><head><title>{self.words(1, 5)}</title></head><body>{wrap[0]}{before}{main}{after}{wrap[1]}</body></html>"
