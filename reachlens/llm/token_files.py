"""Token ids of a corpus in files, in the order of the documents, each id in as few bits as the vocabulary needs.

A file folder holds two Parquet tables. A row of ``blocks`` has the packed ids of some consecutive documents, and where each document ends; the
documents of one part follow each other, and so do the parts. ``parts`` has the number of ids before each part. As all ids take the same
number of bits, any range of ids can be read from a block without reading what stands before it. Parquet is the container because
Spark can write it to every storage, and because a lost task's file is then written again or not at all.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from reachlens.llm.batches import map_texts

# Ids in a block, unless one document has more.
BLOCK_IDS = 1 << 16
_STEP = 1 << 16  # ids packed at once, a multiple of 8
# Text cut into words at once, in characters.
_STRETCH = 1 << 20
# Words whose ids are remembered, and the longest of them.
_KNOWN_WORDS, _KNOWN_LENGTH = 500_000, 40
_MARK = re.compile("([a-zA-Z])([,.])[ \n]")


def bits_needed(vocabulary_size: int) -> int:
    """Bits for the largest id of a vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Each id in ``width`` bits (32 at most), lowest bit first, without gaps."""
    out = []
    for a in range(0, len(ids), _STEP):
        step = np.ascontiguousarray(ids[a: a + _STEP], "<u4").view(np.uint8).reshape(-1, 4)
        out.append(np.packbits(np.unpackbits(step, axis=1, count=width, bitorder="little").ravel(), bitorder="little").tobytes())
    return b"".join(out)


def unpack(packed: bytes, width: int, first: int, count: int) -> np.ndarray:
    """``count`` ids from number ``first`` on. Only their own bytes are looked at."""
    at = np.arange(first, first + count, dtype=np.int64) * width
    begin = first * width // 8
    own = packed[begin: -(-(first + count) * width // 8)] + bytes(8)
    windows = np.ndarray(len(own) - 7, "<u8", own, strides=(1,))  # the eight bytes from each byte on
    return ((windows[at // 8 - begin] >> (at % 8).astype(np.uint64)) & np.uint64((1 << width) - 1)).astype("<u4")


class WordEncoder:
    """Encodes text word by word with a tokenizer that drops white space, and remembers the words.

    Such a tokenizer never joins what a space divides, so a word has the same ids wherever it stands. If it also ignores case, or divides words from a comma or full stop behind them, that is
    done to the whole text first, which leaves fewer different words. Special tokens' strings are ordinary text.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {"": b""}
        self.before: dict[str, bytes] = {}  # what was known when the words became too many; those met again are taken over
        normalizer, cutter = (json.dumps(json.loads(tokenizer)[part]) for part in ("normalizer", "pre_tokenizer"))
        self.ignores_case = '"type": "Lowercase"' in normalizer
        self.cuts_marks = r"[^\\s\\p{L}\\p{N}]+" in cutter  # other characters than letters and digits are words of their own

    def _learn(self, words: set[str]) -> None:
        again = {w: self.before[w] for w in words if w in self.before}
        self.known.update(again)
        new = words.difference(again)
        # nothing is left to normalise or to cut in small ASCII letters
        plain = {w for w in new if w.isascii() and w.isalpha() and w.islower()} if self.cuts_marks else set()
        merge = self.tokenizer.model.tokenize
        self.known.update((w, array("I", [token.id for token in merge(w)]).tobytes()) for w in plain)
        if others := list(new - plain):
            found = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
            self.known.update(zip(others, [array("I", e.ids).tobytes() for e in found]))

    def _words(self, text: str) -> list[str]:
        if self.ignores_case and "Σ" not in text:  # its lower case depends on its place
            text = text.lower()
        if self.cuts_marks:
            text = _MARK.sub(r"\1 \2 ", text)
        return text.replace("\n", " ").split(" ")

    def encode(self, text: str) -> np.ndarray:
        out, at = [], 0
        while at < len(text):
            end = text.find(" ", at + _STRETCH)
            end = end if end >= 0 else len(text)
            words = self._words(text[at:end])
            self._learn(set(words).difference(self.known))
            out.append(b"".join(map(self.known.__getitem__, words)))
            if len(self.known) > _KNOWN_WORDS:
                self.before, self.known = {w: ids for w, ids in self.known.items() if len(w) <= _KNOWN_LENGTH}, {"": b""}
            at = end + 1
        return np.frombuffer(b"".join(out), np.uint32)


@lru_cache(2)
def word_encoder(tokenizer: str) -> WordEncoder:
    """One encoder for all tasks of a worker process. A task has one core, so the tokenizer gets no threads of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer)


def _to_blocks(tokenizer: str, end_id: int, width: int, limit: int, doc_type: pa.DataType):
    """Encodes a part's documents, which come in order, and joins them to blocks of ``limit`` ids or a little more."""

    def block(part: int, first: int, docs: list, ids: list[np.ndarray]) -> pa.RecordBatch:
        ends = np.cumsum([len(x) for x in ids])
        values = [pa.array([part], pa.int32()), pa.array([first], pa.int64()), pa.array([int(ends[-1])], pa.int64()), pa.array([docs], pa.list_(doc_type)),
                  pa.array([ends.tolist()], pa.list_(pa.int64())), pa.array([pack(np.concatenate(ids), width)], pa.binary())]
        return pa.RecordBatch.from_arrays(values, ["part", "first_id", "n_ids", "doc_ids", "ends", "ids"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        part = first = waiting = 0
        docs, ids = [], []
        for batch in batches:
            part = batch.column(2)[0].as_py() if batch.num_rows else part
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs.append(doc_id)
                ids.append(np.append(encoder.encode(text.as_py() or ""), np.uint32(end_id)))
                waiting += len(ids[-1])
                if waiting >= limit:
                    yield block(part, first, docs, ids)
                    first, waiting, docs, ids = first + waiting, 0, [], []
        if docs:
            yield block(part, first, docs, ids)

    return encode


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int, block_ids: int = BLOCK_IDS) -> None:
    """Encode ``docs`` (doc_id, text) and write the ids to the new folder ``path``, in ascending order of doc_id.

    ``tokenizer`` is the text of a tokenizer file that drops white space. ``end_id`` follows each document. A null text is empty, a row without a doc_id comes first, and
    rows with the same doc_id follow each other in the order of their texts. An empty table gives files without rows.
    """
    width = bits_needed(max(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id + 1))
    doc_type = docs.schema["doc_id"].dataType
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").withColumn("part", F.spark_partition_id())
    schema = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("first_id", T.LongType()), T.StructField("n_ids", T.LongType()),
                           T.StructField("doc_ids", T.ArrayType(doc_type)), T.StructField("ends", T.ArrayType(T.LongType())), T.StructField("ids", T.BinaryType())])
    encode = _to_blocks(tokenizer, end_id, width, block_ids, to_arrow_type(doc_type))
    map_texts(ordered, encode, schema).withColumn("width", F.lit(width)).write.parquet(f"{path}/blocks")
    parts = docs.sparkSession.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("long"))  # one row a part
    parts.select("part", before.alias("before")).write.parquet(f"{path}/parts")


def _stored_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with ``start``, the number of ids before each in all files."""
    parts = F.broadcast(spark.read.parquet(f"{path}/parts"))  # one row for each file
    return spark.read.parquet(f"{path}/blocks").join(parts, "part").withColumn("start", F.col("before") + F.col("first_id")).drop("before", "first_id", "part")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (little-endian unsigned 32-bit integers) of each stored document."""
    blocks = _stored_blocks(spark, path).select("start", "width", "ids", "ends", "doc_ids")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                start, width, packed, ends = (batch.column(k)[i].as_py() for k in range(4))
                ends = np.array([0, *ends])
                docs = batch.column(4)[i].values
                for a in range(0, len(docs), 500):
                    own = ends[a: a + 501]
                    ids = unpack(packed, width, int(own[0]), int(own[-1] - own[0]))
                    borders = pa.py_buffer((4 * (own - own[0])).astype(np.int64))
                    each = pa.Array.from_buffers(pa.large_binary(), len(own) - 1, [None, borders, pa.py_buffer(ids)]).cast(pa.binary())
                    yield pa.RecordBatch.from_arrays([docs.slice(a, 500), pa.array(start + own[:-1]), pa.array(np.diff(own)), each], ["doc_id", "start", "n_tokens", "ids"])

    doc_type = blocks.schema["doc_ids"].dataType.elementType
    return map_texts(blocks, split, T.StructType([T.StructField("doc_id", doc_type), T.StructField("start", T.LongType()),
                                                  T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())]))


def read_ids(spark: SparkSession, path: str, start: int, count: int) -> np.ndarray:
    """``count`` ids from number ``start`` of the whole corpus on; fewer at its end. Only the blocks that hold them are read, and of these only their part."""
    end = start + count
    blocks = _stored_blocks(spark, path).where((F.col("start") < end) & (F.col("start") + F.col("n_ids") > start)).select("start", "n_ids", "width", "ids")
    found = [np.zeros(0, "<u4")]
    for b in blocks.orderBy("start").toLocalIterator():
        first = max(start - b.start, 0)
        found.append(unpack(b.ids, b.width, first, min(end - b.start, b.n_ids) - first))
    return np.concatenate(found)
