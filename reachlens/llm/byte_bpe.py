"""Byte-level BPE: whole texts to token ids and back.

Texts are cut into pre-tokens without a regular expression. Every code point gets a
class; a finite automaton over the classes tells where a pre-token begins. Reading a
block of classes maps each entry state to an exit state, and such maps compose
associatively, so blocks are read side by side and joined by a prefix scan. Each
pre-token is then merged by ranks, with a cache, since most of them recur.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reachlens.llm.batches import map_texts, pieces

# White space as Unicode defines it (str.isspace also counts the separators 1C to 1F).
_SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Classes of code points. Those after SPACE also depend on the next code point.
LETTER, NUMBER, OTHER, APOSTROPHE, SPACE, ENDING, OPENING, BLANK, BREAK, END = range(10)
# ENDING: a letter that completes 's 't 'm 'd; OPENING: the first letter of 're 've 'll.
# SPACE: inner white space; BLANK, BREAK: the last of a run before a word, a blank or another one.

# States: what the current pre-token is so far.
IN_SPACES, AFTER_BLANK, CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AT_APOSTROPHE, IN_ENDING = range(8)
_STATES, _CLASSES = 8, 10
CACHE_ENTRIES = 100_000  # about 35 MB; twice as many at most: the last generation stays until the next is full
SHORT_WORD = 100  # bytes up to which a scan of all neighbours beats a heap


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a pre-token begins, by state and class."""
    step = np.empty((_STATES, _CLASSES), np.uint8)
    begins = np.ones((_STATES, _CLASSES), np.bool_)
    step[:, [LETTER, ENDING, OPENING]] = IN_LETTERS
    step[:, NUMBER], step[:, OTHER], step[:, APOSTROPHE] = IN_NUMBERS, IN_OTHERS, AT_APOSTROPHE
    step[:, SPACE], step[:, BLANK], step[:, [BREAK, END]] = IN_SPACES, AFTER_BLANK, CLOSED
    begins[IN_SPACES, SPACE] = False
    for state, classes in ((IN_LETTERS, (LETTER, ENDING, OPENING)), (IN_NUMBERS, (NUMBER,)),
                           (IN_OTHERS, (OTHER, APOSTROPHE)), (AT_APOSTROPHE, (OTHER, APOSTROPHE, ENDING, OPENING)),
                           (IN_ENDING, (LETTER, ENDING, OPENING)),
                           (AFTER_BLANK, (LETTER, ENDING, OPENING, NUMBER, OTHER, APOSTROPHE))):
        begins[state, list(classes)] = False
    step[[IN_OTHERS, AT_APOSTROPHE, AFTER_BLANK], APOSTROPHE] = IN_OTHERS
    step[AT_APOSTROPHE, ENDING], step[AT_APOSTROPHE, OPENING] = CLOSED, IN_ENDING
    step[IN_ENDING, [LETTER, ENDING, OPENING]] = CLOSED
    return step.ravel(), begins.ravel()


_STEP, _BEGINS = _automaton()


@lru_cache(1)
def _code_point_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[_SPACES] = SPACE
    table[ord("'")] = APOSTROPHE
    return table


def _classes(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Class of each code point; ``ends`` are the positions that only separate texts."""
    classes = _code_point_classes()[codes]
    classes[ends] = END
    after = np.append(codes[1:], 0)
    after_class = np.append(classes[1:], END)
    last = (classes == SPACE) & (after_class != SPACE) & (after_class != END)
    for letter in "stmd":
        classes[codes == ord(letter)] = ENDING
    for first, second in ("re", "ve", "ll"):
        classes[(codes == ord(first)) & (after == ord(second))] = OPENING
    classes[last] = np.where(codes[last] == 0x20, BLANK, BREAK)
    return classes


def _starts(classes: np.ndarray, block: int = 128) -> np.ndarray:
    """Positions at which a pre-token begins."""
    n = len(classes)
    count = -(-n // block)
    grid = np.full(count * block, END, np.intp)
    grid[:n] = classes
    grid = np.ascontiguousarray(grid.reshape(count, block).T)
    maps = np.repeat(np.arange(_STATES, dtype=np.intp)[:, None], count, axis=1)
    for column in grid:
        maps = _STEP[maps * _CLASSES + column].astype(np.intp)
    shift = 1
    while shift < count:  # maps[:, i] becomes the map of all blocks up to i
        maps[:, shift:] = maps[maps[:, :-shift], np.arange(shift, count)]
        shift *= 2
    state = np.append(CLOSED, maps[CLOSED, :-1])
    begins = np.empty((block, count), np.bool_)
    for k, column in enumerate(grid):
        at = state * _CLASSES + column
        begins[k] = _BEGINS[at]
        state = _STEP[at].astype(np.intp)
    return np.flatnonzero(begins.T.ravel()[:n])


def pre_tokens(texts: list[str]) -> list[list[str]]:
    """The pre-tokens of each text, in order; joined they are the text."""
    joined = "\n".join(texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    starts = _starts(_classes(codes, ends))
    where = np.searchsorted(starts, ends).tolist()
    cuts, out, first = starts.tolist(), [], 0
    for i in where:  # cuts[i] is the separator after the text
        own = cuts[first: i + 1]
        out.append([joined[a:b] for a, b in zip(own, own[1:])])
        first = i + 1
    return out


class Vocabulary:
    """Ranks of byte strings, read from the lines of a rank file (base64 and rank)."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
        self.tokens = [b""] * (1 + max(self.ranks.values(), default=-1))
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.lengths = np.fromiter(map(len, self.tokens), np.int64, len(self.tokens))
        self._cache: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """Merge neighbours of the lowest rank, the leftmost first, until none has a rank."""
        ranks = self.ranks
        if word in ranks:
            return [ranks[word]]
        return self._merge_short(word) if len(word) <= SHORT_WORD else self._merge_long(word)

    def _merge_short(self, word: bytes) -> list[int]:
        get, none = self.ranks.get, len(self.tokens)
        parts = [word[i: i + 1] for i in range(len(word))]
        pairs = [get(a + b, none) for a, b in zip(parts, parts[1:])]
        while pairs and (low := min(pairs)) < none:
            i = pairs.index(low)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i < len(pairs):
                pairs[i] = get(parts[i] + parts[i + 1], none)
            if i:
                pairs[i - 1] = get(parts[i - 1] + parts[i], none)
        return [self.ranks[part] for part in parts]

    def _merge_long(self, word: bytes) -> list[int]:
        ranks, n = self.ranks, len(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))  # after[i]: where the part at i ends
        heap = [(ranks[word[i: i + 2]], i, i + 2) for i in range(n - 1) if word[i: i + 2] in ranks]
        heapq.heapify(heap)
        alive = bytearray(b"\1") * n
        while heap:
            _, i, end = heapq.heappop(heap)
            middle = after[i]
            if not alive[i] or middle >= n or after[middle] != end:
                continue
            alive[middle], after[i] = 0, end
            if end < n:
                before[end] = i
                if (pair := word[i: after[end]]) in ranks:
                    heapq.heappush(heap, (ranks[pair], i, after[end]))
            if i and (pair := word[before[i]: end]) in ranks:
                heapq.heappush(heap, (ranks[pair], before[i], end))
        out, i = [], 0
        while i < n:
            out.append(ranks[word[i: after[i]]])
            i = after[i]
        return out

    def _ids_of(self, word: str) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            merged = self.merge(word.encode())
            ids = pack(f"<{len(merged)}I", *merged)
        if len(self._cache) >= CACHE_ENTRIES:
            self._older, self._cache = self._cache, {}
        self._cache[word] = ids
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        out, new = [], self._ids_of
        for words in pre_tokens(texts):
            get = self._cache.get  # of the current generation
            out.append(b"".join([get(word) or new(word) for word in words]))
        return out

    def offsets(self, ids: bytes) -> np.ndarray:
        """Byte position in the text at which each token ends."""
        return np.cumsum(self.lengths[np.frombuffer(ids, "<u4")])

    def decode(self, ids: bytes) -> bytes:
        """The text, as UTF-8, that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(2)
def vocabulary(rank_file: bytes) -> Vocabulary:
    """One vocabulary, and so one cache, for all tasks of a worker process."""
    return Vocabulary(rank_file)


def encode_column(docs: DataFrame, rank_file: bytes, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Encode the whole text of every row.

    Returns the columns ``keep`` (default: all) and token_ids (ids as little-endian
    unsigned 32-bit integers), token_ends (the byte position at which each token ends,
    packed in the same way) and n_tokens. Columns of these names are replaced. A null text counts
    as empty and has no tokens. The work of a row depends on that row alone, so nothing is shuffled.
    """
    new = {"token_ids": T.BinaryType(), "token_ends": T.BinaryType(), "n_tokens": T.LongType()}
    kept = [f for f in docs.schema.fields if (keep is None or f.name in keep) and f.name.lower() not in new]
    source = docs.select(*[docs[f"`{f.name}`"] for f in kept], docs[text].alias("__text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(rank_file)
        for batch in batches:
            texts = [t or "" for t in batch.column(len(kept)).to_pylist()]
            for a, b in pieces(texts):
                ids = vocab.encode(texts[a:b])
                ends = [vocab.offsets(x).astype("<u4").tobytes() for x in ids]
                columns = batch.slice(a, b - a).columns[:-1]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(ids, pa.binary()), pa.array(ends, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64())],
                    [*[f.name for f in kept], *new])

    return map_texts(source, encode, T.StructType([*kept, *[T.StructField(k, t) for k, t in new.items()]]))


def decode_column(encoded: DataFrame, rank_file: bytes, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that the token ids stand for; it replaces a column of that name."""
    kept = [f for f in encoded.schema.fields if f.name.lower() != "decoded"]
    at = [f.name for f in kept].index(ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(rank_file)
        for batch in batches:
            texts = [vocab.decode(x or b"") for x in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*[f.name for f in kept], "decoded"])

    return map_texts(
        encoded.select(*[encoded[f"`{f.name}`"] for f in kept]), decode, T.StructType([*kept, T.StructField("decoded", T.BinaryType())]))
