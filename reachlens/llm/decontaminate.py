"""Find training documents that hold benchmark items, copied, edited or paraphrased.

An item that scores high enough keeps a known number of its neighbouring word pairs intact, wherever the changes
fall. Its pairs are counted over the whole corpus; the commonest are left out as seeds, but never so many that a passage to be found
could hold too few of the others. Where a document holds enough seeds close together, the item is aligned with the words
around them by the Smith-Waterman algorithm, which forgives words that were changed, dropped or put in.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from reachlens.llm.batches import map_texts, pieces, text_bytes
from reachlens.llm.words import PLAIN_WORD_BYTES, Words

EDITED = 5  # words of the shortest item that may be edited; shorter ones must be intact
PENALTY = 0.5  # for a word changed, dropped or put in; a matching word counts 1
SIMILARITY = 0.8  # share of an item's words that must be intact
ROUNDING = 1e-4  # by which scores may be off
# Items are searched for in blocks, each of which goes to every task: at most about so many characters of items, in 40 MB.
BLOCK_CHARS = 4_000_000


# Scripts written without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, Tai, Balinese, Chinese, Japanese, Yi, Javanese.
_SPACELESS = re.compile("[\u0e00-\u109f\u1780-\u17ff\u1950-\u19ff\u1a20-\u1aaf\u1b00-\u1b7f\u2e80-\ua4cf\ua980-\ua9ff\uaa60-\uaadf"
                        "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")


def _plain_words(texts: list[bytes]) -> Words:
    """Words without regard to case and ASCII punctuation; each character of a script without spaces is one."""
    return Words([t.lower() if t.isascii() else _SPACELESS.sub(r" \g<0> ", t.lower().decode()).encode() for t in texts], PLAIN_WORD_BYTES)


@dataclass
class Block:
    """Some benchmark items: their ids, and the words and seeds of all, each with the number of its item."""

    ids: list
    words: np.ndarray
    first: np.ndarray
    least: np.ndarray  # score from which on an item counts as found
    slack: np.ndarray  # words that may be put in or dropped with this score
    wanted: np.ndarray  # seeds that a passage with this score holds at least
    kinds: list[int]  # how many words the seeds have
    rows: np.ndarray  # sorted hashes of the seeds
    item: np.ndarray
    place: np.ndarray

    @staticmethod
    def of(ids: list, texts: list[bytes], similarity: float) -> Block:
        """All word pairs are seeds, or all words of an item of which no pair need be intact."""
        words = _plain_words(texts)
        sizes = np.diff(words.first)
        least = np.where(sizes < EDITED, 1, 1 - (1 + PENALTY) * (1 - similarity)) * sizes
        # Every gap between intact words costs PENALTY, and so many gaps leave the fewest pairs.
        gaps = np.floor((sizes - least) / PENALTY + ROUNDING).astype(np.int64)
        wanted = np.ceil(least + PENALTY * gaps - ROUNDING) - gaps - 1
        kind = np.where(wanted >= 1, 2, 1)
        wanted = np.where(kind == 2, wanted, np.maximum(np.ceil(least - ROUNDING), 1)).astype(np.int64)
        block = Block(ids, words.hashes, words.first, least, gaps, wanted, np.unique(kind[sizes > 0]).tolist(), *[np.zeros(0, np.uint64)] * 3)
        at, hashes, kinds = block.rows_of(words)
        own = np.flatnonzero(kinds == kind[words.text[at]])
        own = own[np.argsort(hashes[own], kind="stable")]
        at = at[own]
        return replace(block, rows=hashes[own], item=words.text[at], place=at - words.first[words.text[at]])

    def rows_of(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What may be a seed in a text: position, hash and number of words."""
        found = [(np.flatnonzero(whole), hashes[whole], np.full(whole.sum(), n)) for n in self.kinds for hashes, whole in [words.rows(n)]]
        at, hashes, kinds = zip(*found) if found else [[np.zeros(0, np.int64)]] * 3
        return np.concatenate(at), np.concatenate(hashes), np.concatenate(kinds)

    def known(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``rows`` whose hash a seed has, and the first such seed of each."""
        if not len(self.rows):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        low = np.searchsorted(self.rows, rows)
        found = np.flatnonzero(self.rows[np.minimum(low, len(self.rows) - 1)] == rows)
        return found, low[found]

    def hits(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (position in ``rows``, seed) with equal hashes."""
        found, low = self.known(rows)
        many = np.searchsorted(self.rows, rows[found], "right") - low
        ahead = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        return np.repeat(found, many), np.repeat(low, many) + ahead

    def without_common(self, counts: np.ndarray) -> Block:
        """Leave out each item's commonest seeds, half as many as a passage to be found holds; ``counts`` has each seed's number in the corpus.

        Such a passage still holds the other half.
        """
        order = np.lexsort((-counts, self.item))
        item = self.item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        left_out = self.wanted // 2
        kept = np.sort(order[rank >= left_out[item]])
        return replace(self, wanted=self.wanted - left_out, rows=self.rows[kept], item=self.item[kept], place=self.place[kept])


def align(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each item with its passage: score and position behind its last word in the passage.

    Both are padded word hashes, items with 0 and passages with 1. One row of all tables is filled at a time.
    """
    steps = PENALTY * np.arange(passages.shape[1] + 1, dtype=np.float32)
    table = np.zeros((len(items), passages.shape[1] + 1), np.float32)
    best, stop = np.zeros(len(items), np.float32), np.zeros(len(items), np.int64)
    for word in items.T:
        row = np.zeros_like(table)
        row[:, 1:] = table[:, :-1] + np.where(passages == word[:, None], np.float32(1), np.float32(-PENALTY))
        np.maximum(row, table - np.float32(PENALTY), out=row)
        np.maximum(row, 0, out=row)
        table = np.maximum.accumulate(row + steps, axis=1) - steps
        at = table.argmax(1)
        top = table[np.arange(len(items)), at]
        better = top > best
        best[better], stop[better] = top[better], at[better]
    return best, stop


def find_in(texts: list[bytes], block: Block) -> list[tuple[int, int, float, int, int]]:
    """Items found in the texts: (text, item, score, first word, word behind the last), the best place of each pair.

    The score is the alignment's, over the item's number of words.
    """
    words = _plain_words(texts)
    at, rows, _ = block.rows_of(words)
    hit, seed = block.hits(rows)
    if not len(hit):
        return []
    text, item = words.text[at[hit]], block.item[seed]
    begin = at[hit] - words.first[text] - block.place[seed]  # where the item would begin if nothing was put in or dropped
    sizes = np.diff(block.first)
    order = np.lexsort((begin, item, text))
    text, item, begin = text[order], item[order], begin[order]
    slack = block.slack[item]
    new = np.ones(len(text), np.bool_)
    new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (begin[1:] - begin[:-1] > slack[1:])
    new = np.flatnonzero(new)
    last = np.append(new[1:], len(text)) - 1
    enough = last - new + 1 >= block.wanted[item[new]]
    new, last = new[enough], last[enough]
    text, item, slack, low, high = text[new], item[new], slack[new], begin[new], begin[last]
    low = words.first[text] + np.maximum(low - slack, 0)
    high = np.minimum(words.first[text] + high + sizes[item] + slack, words.first[text + 1])
    found: dict[tuple[int, int], tuple[float, int, int]] = {}
    order = np.argsort(high - low, kind="stable")
    k = 0
    while k < len(order):
        width = max(int((high - low)[order[min(k + 255, len(order) - 1)]]), 1)
        own = order[k: k + max(1, min(256, 400_000 // width))]
        k += len(own)
        length, width = int(sizes[item[own]].max()), int((high - low)[own].max())
        items, passages = np.zeros((len(own), length), np.uint64), np.ones((len(own), width), np.uint64)
        for r, c in enumerate(own):
            items[r, : sizes[item[c]]] = block.words[block.first[item[c]]: block.first[item[c] + 1]]
            passages[r, : high[c] - low[c]] = words.hashes[low[c]: high[c]]
        best, stop = align(items, passages)
        good = np.flatnonzero(best >= block.least[item[own]] - ROUNDING)
        if len(good):
            back = align(items[good, ::-1], passages[good, ::-1])[1]
            for g, b in zip(good, back):
                c, score = own[g], float(best[g]) / int(sizes[item[own[g]]])
                place = int(low[c] - words.first[text[c]])
                key = int(text[c]), int(item[c])
                found[key] = max(found.get(key, (0.0, 0, 0)), (score, place + width - int(b), place + int(stop[g])))
    return [(*key, *value) for key, value in sorted(found.items())]


def _corpus_counts(docs: DataFrame, block: Block) -> np.ndarray:
    """How often each of the block's seeds occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(block.rows), np.int64)
        for batch in batches:
            texts = text_bytes(batch.column(0))
            for a, b in pieces(texts):
                _, rows, _ = block.rows_of(_plain_words(texts[a:b]))
                total += np.bincount(block.known(rows)[1], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["row", "n"])

    counts = np.zeros(len(block.rows), np.int64)
    for row in map_texts(docs.select("text"), count, "row long, n long").groupBy("row").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row["row"]] = row["n"]
    return counts[np.searchsorted(block.rows, block.rows)]  # equal seeds were counted at the first of them


def _blocks(docs: DataFrame, items: DataFrame, similarity: float) -> Iterator[Block]:
    """The items in blocks of bounded size, without their commonest seeds."""
    items = items.select("item_id", "text").where("text IS NOT NULL").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = 1 + total // BLOCK_CHARS
    for k in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k).collect()
        block = Block.of([r["item_id"] for r in rows], [r["text"].encode() for r in rows], similarity)
        if len(block.rows):
            yield block.without_common(_corpus_counts(docs, block))


def find_leaks(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds.

    A document holds an item if its score reaches that of an item of which all words but the share ``similarity`` were changed.
    Returns doc_id, item_id, score (of the alignment, 1: word for word), first_word and last_word (exclusive) of the
    passage. Case and ASCII punctuation don't count. Each character of a script without
    spaces counts as a word. Items of fewer than EDITED words are found only word for word, a one-word item wherever the word stands.
    Null texts hold nothing. Items of any number are taken in blocks of
    BLOCK_CHARS, each searched for in all documents, so neither side is ever shuffled.
    """
    schema = T.StructType([docs.schema["doc_id"], items.schema["item_id"], T.StructField("score", T.DoubleType()),
                           T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType())])
    kind = to_arrow_type(schema["item_id"].dataType)
    out = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(docs, items, similarity):

        def find(batches: Iterator[pa.RecordBatch], block: Block = block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = text_bytes(batch.column(1))
                found = [(a + t, *rest) for a, b in pieces(texts) for t, *rest in find_in(texts[a:b], block)]
                text, item, score, start, stop = zip(*found) if found else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text, pa.int64())), pa.array([block.ids[i] for i in item], kind), pa.array(score, pa.float64()),
                     pa.array(start, pa.int64()), pa.array(stop, pa.int64())], schema.names)

        out = out.unionByName(map_texts(docs.select("doc_id", "text"), find, schema))
    return out


def drop_leaked(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY, shortest: int = EDITED) -> DataFrame:
    """``docs``, whatever its columns, without the rows whose text holds a benchmark item of ``shortest`` words or more.

    Shorter items, such as an answer that only names a city, stand in many clean documents; ``find_leaks`` lists where.
    """
    at, out = docs.columns.index("text"), docs
    for block in _blocks(docs, items, similarity):

        def keep(batches: Iterator[pa.RecordBatch], block: Block = block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = text_bytes(batch.column(at))
                clean = np.ones(len(texts), np.bool_)
                for a, b in pieces(texts):
                    clean[[a + text for text, item, *_ in find_in(texts[a:b], block) if block.first[item + 1] - block.first[item] >= shortest]] = False
                yield batch.filter(pa.array(clean))

        out = map_texts(out, keep, docs.schema)
    return out
