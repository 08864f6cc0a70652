"""The main text of web pages, by boosted trees over their elements.

The trees tell for each element how likely it belongs to the main text, from its tag, its names, text and link
density, depth and siblings. One choice for the whole page is then made at once: on the way from the page down to a word, the main text
begins at most once and ends at most once, so an element is never kept inside one that was cut from the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachlens.llm.batches import map_texts, pieces
from reachlens.llm.dom import INLINE, Page, parse
from reachlens.llm.page_samples import Sampler

TRAINING_PAGES = 2_000
TREES, DEPTH, BINS, RATE = 80, 5, 32, 0.25


@dataclass
class Trees:
    """Boosted trees that ask one question a level, so a leaf's number is the answers' bits."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of each row."""
        total = np.full(len(x), self.start)
        columns = np.ascontiguousarray(x.T)
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            leaf = np.zeros(len(x), np.int64)
            for k, (f, limit) in enumerate(zip(features, limits)):
                leaf |= (columns[f] > limit).astype(np.int64) << k
            total += leaves[leaf]
        return total


def boost(x: np.ndarray, y: np.ndarray) -> Trees:
    """Fit the trees to labels 0 and 1 by second-order steps on the logistic loss."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    bins = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)])  # bin > i exactly if x > edges[i]
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    score, features, limits, leaves = np.full(len(y), start), [], [], []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-score))
        pull, weight = y - p, p * (1 - p)
        leaf, asked, at = np.zeros(len(y), np.int64), [], []
        for level in range(DEPTH):
            best = (-1.0, 0, 0)
            for f, own in enumerate(bins):
                if not len(edges[f]):
                    continue
                key, size = leaf * BINS + own, (1 << level) * BINS
                g = np.bincount(key, pull, size).reshape(-1, BINS).cumsum(1)
                h = np.bincount(key, weight, size).reshape(-1, BINS).cumsum(1)
                gain = (g ** 2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1)).sum(0)[: len(edges[f])]
                k = int(gain.argmax())
                best = max(best, (float(gain[k]), f, k))
            _, f, k = best
            asked.append(f), at.append(edges[f][k])
            leaf |= (bins[f] > k).astype(np.int64) << level
        value = RATE * np.bincount(leaf, pull, 1 << DEPTH) / (np.bincount(leaf, weight, 1 << DEPTH) + 1)
        score += value[leaf]
        features.append(asked), limits.append(at), leaves.append(value)
    return Trees(np.array(features), np.array(limits), np.array(leaves), start)


def _marks(page: Page) -> list[list[str]]:
    """An element's tag and names, as they are looked up."""
    return [["<" + tag, *marks] for tag, marks in zip(page.tags, page.marks)]


def element_features(page: Page, odds: dict[str, float]) -> np.ndarray:
    """One row of features for each element. ``odds`` has the log-odds of tags and names for main text."""
    count, parents = len(page.tags), page.parents
    size, links, stops = [0] * count, [0] * count, [0] * count
    for element, text in page.texts:
        if element >= 0:
            size[element] += len(text)
            stops[element] += text.count(".") + text.count(",")
    own = size[:]
    for i in range(count - 1, 0, -1):
        p = parents[i]
        if page.tags[i] == "a":
            links[i] = size[i]
        size[p] += size[i]
        links[p] += links[i]
        stops[p] += stops[i]
    depth, nth, children = [0] * count, [0] * count, [0] * count
    tag, low, high, above_low, above_high, part = ([0.0] * count for _ in range(6))
    get = odds.get
    for i, (name, marks) in enumerate(zip(page.tags, page.marks)):
        p = parents[i]
        tag[i] = get("<" + name, 0.0)
        if marks:
            known = [get(m, 0.0) for m in marks]
            low[i], high[i] = min(known), max(known)
        # what the nearest part with a telling name or tag is
        part[i] = low[i] + high[i] if marks else 2 * tag[i] if abs(tag[i]) > 1.5 else part[p]
        if i:
            depth[i], nth[i] = depth[p] + 1, children[p]
            children[p] += 1
            above_low[i] = min(above_low[p], low[p], tag[p])
            above_high[i] = max(above_high[p], high[p], tag[p])
    columns = np.array([size, own, links, stops, depth, nth, children, tag, low, high, above_low, above_high, part], np.float64)
    parent = np.array(parents)
    total, beside = columns[0], columns[:, parent]
    return np.vstack([columns, columns[2] / (total + 1), columns[3] / (total + 1), total / (beside[0] + 1), beside[6], beside[2] / (beside[0] + 1)]).T


def choose(page: Page, scores: np.ndarray) -> list[bool]:
    """Whether each element's own text is main text: the likeliest choice in which the main text begins and ends at most once on each way down.

    States from the page down: 0 before the main text, 1 within it, 2 cut from it. An element's score weighs more, the more text is its own.
    Unnamed inline elements, such as a link within a sentence, go with what holds them.
    """
    count, parents = len(page.tags), page.parents
    weight = [1.0] * count
    for element, text in page.texts:
        if element >= 0:
            weight[element] += min(len(text), 400) / 100
    gain = (scores * np.array(weight)).tolist()  # of state 1 over the others
    follows = [tag in INLINE and not marks for tag, marks in zip(page.tags, page.marks)]
    before, within, cut = [0.0] * count, gain[:], [0.0] * count
    for i in range(count - 1, 0, -1):
        p = parents[i]
        if follows[i]:
            before[p], within[p], cut[p] = before[p] + before[i], within[p] + within[i], cut[p] + cut[i]
            continue
        before[p] += max(before[i], within[i])
        within[p] += max(within[i], cut[i])
    state = [0] * count
    state[0] = int(within[0] > before[0])
    for i in range(1, count):
        above = state[parents[i]]
        state[i] = above if follows[i] else int(within[i] > before[i]) if above == 0 else 2 - int(within[i] >= cut[i]) if above == 1 else 2
    return [s == 1 for s in state]


@dataclass
class Extractor:
    odds: dict[str, float]
    trees: Trees

    def extract(self, sources: list[str]) -> list[str]:
        """Main text of each page: white space becomes one space, also between blocks; '' if there is none. A source without elements is all text."""
        pages = [parse(s) for s in sources]
        if not pages:
            return []
        features = [element_features(p, self.odds) for p in pages]
        scores = np.split(self.trees.score(np.vstack(features)), np.cumsum([len(f) for f in features])[:-1])
        out = []
        for page, score in zip(pages, scores):
            kept = choose(page, score) if len(page.tags) > 1 else [True]
            out.append(" ".join("".join([text for element, text in page.texts if element < 0 or kept[element]]).split()))
        return out


def _labels(page: Page) -> np.ndarray:
    inside = [False] * len(page.tags)
    for i in range(1, len(inside)):
        inside[i] = "in" in page.marks[i] or inside[page.parents[i]] and "out" not in page.marks[i]
    return np.array(inside)


@lru_cache(1)
def trained_extractor(pages: int = TRAINING_PAGES, seed: int = 7) -> Extractor:
    """Learn from ``pages`` made-up pages; takes some seconds, once a process."""
    sampler = Sampler(seed)
    samples = [parse(sampler.page()) for _ in range(pages)]
    labels = [_labels(p) for p in samples]
    for page in samples:  # the sides that the sampler notes down are answers, not names
        page.marks = [tuple(m for m in marks if m not in ("in", "out")) for marks in page.marks]
    seen: dict[str, list[int]] = {}
    for page, own in zip(samples, labels):
        for i, marks in enumerate(_marks(page)):
            # what stands in a part tells about the part, so a name counts where the side changes or for the tag of an unnamed element
            if own[i] != own[page.parents[i]] or len(marks) == 1 or not own[i]:
                for mark in marks:
                    seen.setdefault(mark, [1, 1])[int(own[i])] += 1
    odds = {mark: float(np.log(yes / no)) for mark, (no, yes) in seen.items()}
    x = np.vstack([element_features(p, odds) for p in samples])
    return Extractor(odds, boost(x, np.concatenate(labels).astype(np.float64)))


def extract_main_text(pages: DataFrame, extractor: Extractor | None = None, source: str = "html") -> DataFrame:
    """page_id, url and text of every page, read from its whole source. A null source counts as empty and has an empty text."""
    model = extractor or trained_extractor()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources = [s or "" for s in batch.column(2).to_pylist()]
            texts = [t for a, b in pieces(sources) for t in model.extract(sources[a:b])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    wanted = pages.select("page_id", "url", F.col(source).alias("source"))
    return map_texts(wanted, extract, T.StructType([wanted.schema["page_id"], wanted.schema["url"], T.StructField("text", T.StringType())]))
