"""Find e-mail and IP addresses, card and phone numbers in text.

Fixed patterns find what is written as usual, and always count. A character tagger, trained on spans in many spellings, adds
numbers and addresses written in other ways: phone numbers without a country code, cards grouped by dots, addresses with
spaces round the @. It reads overlapping windows, and one choice over the whole text reconciles what they found.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachlens.llm import tagger
from reachlens.llm.batches import map_texts, pieces

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 96, 48
EXAMPLES = 3_000

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TELLING = re.compile(r"[0-9@]")
_DIGITS = re.compile(r"[0-9]")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    """Each @ with the longest address around it: the same as matching from every position, in linear time."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text, max(free, start - 64), start):
            start = max(free, start - 64)
        if start > free:  # the border lies within the 64 characters before
            local = _LOCAL.search(text, max(free, start - 64), start)
            start = local.start() if local else start
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield "email", start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    return sum(d if i % 2 == 0 else (2 * d) // 10 + (2 * d) % 10 for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    digits = "".join(_DIGITS.findall(found))
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))
    return 16 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 8 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, (kind, start, end) in code points, by kind and then start; matches that fail their check are dropped."""
    out = list(_emails(text))
    if _DIGITS.search(text):
        for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
            out += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return out


class Examples:
    """Made-up windows of text with labelled personal data, and with numbers that are none."""

    def __init__(self, seed: int = 5):
        self.random = random.Random(seed)

    def digits(self, *sizes: int) -> list[str]:
        return ["".join(self.random.choice("0123456789") for _ in range(n)) for n in sizes]

    def word(self) -> str:
        return "".join(self.random.choice(("an", "er", "th", "on", "le", "é", "sch", "a")) for _ in range(self.random.randint(1, 4)))

    def span(self, kind: str) -> str:
        pick = self.random.choice
        if kind == "email":
            at = pick(("@", "@", "@", " @ ", "@ ", "(@)", "[@]"))
            return f"{self.word()}{pick(('', '.', '_', '-'))}{pick((self.word(), *self.digits(2)))}{at}{self.word()}{pick(('', *self.digits(1)))}.{pick(('com', 'org', 'example.com', 'co.uk', 'de'))}"
        if kind == "ip":
            return ".".join(str(self.random.randint(0, 255)) for _ in range(4))
        if kind == "card":
            return pick(("", " ", "-", ".", "  ")).join(self.digits(4, 4, 4, 4))
        a, b, c = self.digits(3, 3, 4)
        return pick((f"+1 ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"+{a[:2]} {b} {c}", f"0{a} {b} {c}", f"0{a}/{b}{c}", f"00{a[:2]} {b} {c}"))

    def other(self) -> str:
        """Numbers and signs that are not personal data."""
        a, b, c = self.digits(2, 4, 6)
        code = "".join(self.random.choice("0123456789abcdef") for _ in range(self.random.randint(12, 40)))
        return self.random.choice((
            b, a, f"{a[0]}.{b[0]}.", f"version {a[0]}.{a[1]}.{b[0]}", f"{b}-{a}-{a}", f"{a}/{a}/{b}", f"{a}:{a}", f"{a},{b[:3]}.{a}", f"${b}.{a}", f"{a}%", code, f'"{code}"',
            f"key={code}", code.upper(), f"{self.word()}{b}", f"({b})", f"#{c}", f"@{self.word()}", f"{self.word()} @ {a}", f"{c}{c}{c}{c}", f"{b} {b}", f"{a}.{a}.{b}", f"ISBN 978-{a[0]}-{b}-{b}-{a[0]}", f"[{a}]"))

    def window(self) -> tuple[str, np.ndarray]:
        text, tags = "", []
        while len(text) < WINDOW + 40:
            draw = self.random.random()
            kind = self.random.randrange(4) if draw < 0.22 else -1
            part = self.span(KINDS[kind]) if kind >= 0 else self.other() if draw < 0.4 else self.word()
            after = self.random.choice((" ", " ", " ", " ", ", ", ". ", "\n", "; "))
            text += part + after
            tags += [kind + 1] * len(part) + [0] * len(after)
        start = self.random.randrange(40)
        return text[start: start + WINDOW], np.array(tags[start: start + WINDOW])


@lru_cache(1)
def trained_tagger(examples: int = EXAMPLES, seed: int = 5) -> tagger.Tagger:
    """Learn from ``examples`` made-up windows; takes about half a minute, once a process."""
    source = Examples(seed)
    texts, tags = zip(*[source.window() for _ in range(examples)])
    return tagger.train(np.stack([tagger.classes(t) for t in texts]), np.stack(tags), len(KINDS) + 1)


def _reconcile(found: list[tuple[int, int, str, float]]) -> list[Span]:
    """Of overlapping spans (start, end, kind, weight), the set without overlaps that weighs most."""
    found = sorted(set(found), key=lambda s: s[1])
    ends, best = [s[1] for s in found], [(0.0, -1, -1)]
    for i, (start, _, _, weight) in enumerate(found):
        free = int(np.searchsorted(ends[:i], start, "right"))
        best.append(max((best[i][0], i, -1), (best[free][0] + weight, free, i), key=lambda b: b[0]))
    out, k = [], len(found)
    while k > 0:
        _, k, i = best[k]
        if i >= 0:
            start, end, kind, _ = found[i]
            out.append((kind, start, end))
    return out[::-1]


def _trim(text: str, start: int, end: int) -> tuple[int, int]:
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while end > start and not text[end - 1].isalnum():
        end -= 1
    return start, end


def _plausible(kind: str, found: str) -> bool:
    """What the tagger says has to hold the parts that make its kind."""
    digits = len(_DIGITS.findall(found))
    if kind == "email":
        name, at, host = found.partition("@")
        return bool(at) and "." in host and any(c.isalnum() for c in name)
    if kind == "ip":
        return re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", found) is not None and _valid(kind, found)
    return _valid(kind, found) if kind == "card" else 9 <= digits <= 15 and re.search(r"[A-Za-z]", found) is None


def tagged_spans(texts: list[str], model: tagger.Tagger) -> list[list[Span]]:
    """What the tagger finds in each text. Windows without a digit or @ can't hold any kind and aren't read."""
    read, where = [], []
    for i, text in enumerate(texts):
        last = -1
        for m in _TELLING.finditer(text):
            for k in range(max(last + 1, (m.start() - WINDOW) // STRIDE + 1, 0), m.start() // STRIDE + 1):
                read.append(text[k * STRIDE: k * STRIDE + WINDOW].ljust(WINDOW))
                where.append((i, k * STRIDE))
                last = k
    found: list[list] = [[] for _ in texts]
    for a in range(0, len(read), 2048):
        own = read[a: a + 2048]
        tags, better = model.decode(tagger.classes("".join(own)).reshape(len(own), WINDOW))
        padded = np.zeros((len(own), WINDOW + 2), np.int64)
        padded[:, 1:-1] = tags
        rows, edges = np.nonzero(np.diff(padded))
        total = np.concatenate((np.zeros((len(own), 1)), np.cumsum(better, axis=1)), axis=1)
        for row, start, stop in zip(rows[:-1].tolist(), edges[:-1].tolist(), edges[1:].tolist()):
            if stop > start and tags[row, start]:
                i, offset = where[a + row]
                weight = float(total[row, stop] - total[row, start])
                if weight > 0:
                    found[i].append((offset + start, offset + stop, KINDS[tags[row, start] - 1], weight))
    out = []
    for text, own in zip(texts, found):
        spans = [(kind, *_trim(text, start, min(end, len(text)))) for kind, start, end in _reconcile(own)]
        out.append([(kind, a, b) for kind, a, b in spans if _plausible(kind, text[a:b])])
    return out


def find_spans(texts: list[str], model: tagger.Tagger) -> list[tuple[list[Span], list[Span]]]:
    """For each text the pattern's spans and those that the tagger adds, which overlap none of them."""
    out = []
    for text, tagged in zip(texts, tagged_spans(texts, model)):
        base = pattern_spans(text)
        out.append((base, [s for s in tagged if all(s[2] <= a or s[1] >= b for _, a, b in base)]))
    return out


def find_personal_data(docs: DataFrame, model: tagger.Tagger | None = None) -> DataFrame:
    """doc_id and spans of every whole text: kind, start, end (code points, end exclusive) and tagged (found by the tagger alone).

    Spans are sorted by kind, as in KINDS, and start. Within a kind, those found by patterns never overlap. A null text has none.
    """
    model = model or trained_tagger()
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("tagged", T.BooleanType())])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("tagged", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            rows = []
            for a, b in pieces(texts):
                for base, added in find_spans(texts[a:b], model):
                    own = [(*s, False) for s in base] + [(*s, True) for s in added]
                    own.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
                    rows.append([dict(zip(("kind", "start", "end", "tagged"), s)) for s in own])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["doc_id", "spans"])

    source = docs.select("doc_id", "text")
    return map_texts(source, find, T.StructType([source.schema["doc_id"], T.StructField("spans", T.ArrayType(span))]))


def joined_spans(spans: str, base_only: bool = False) -> F.Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    own = F.filter(spans, lambda s: ~s["tagged"]) if base_only else F.col(spans)
    return F.array_join(F.transform(own, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
