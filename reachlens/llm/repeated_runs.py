"""Delete passages that an earlier document, or an earlier part of the same one, already holds.

Line breaks fall differently in copies of a passage, so the lines compared here are rolling ones: the row of SHORTEST
words from each word on. A word is cut if it lies in such a row that occurs earlier.
Winnowing spares listing every row: the least hash among the WINDOW shorter rows within a row is its fingerprint, so rows can
only be equal if their fingerprints are. Neighbouring rows with the same fingerprint form a stretch. Equal stretches are compared as a whole,
and single rows only where a fingerprint has different stretches, so that an earlier text with a part of a passage can't hide one with more of it.
Each is joined to its first occurrence only, never to one another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachlens.llm.batches import map_texts, pieces, text_bytes
from reachlens.llm.words import Words, mix
from reachlens.session import materialize

ROW_WORDS = 26
WINDOW = 25
SHORTEST = ROW_WORDS + WINDOW - 1


def stretch_keys(hashes: np.ndarray, start: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hash of all words of ``rows`` rows of SHORTEST words, at most WINDOW, from each start on; ``hashes`` are those of rows of ROW_WORDS words."""
    key, last = mix(hashes[start] + rows.astype(np.uint64)), start + rows - 1
    for at in (start + WINDOW - 1, last, last + WINDOW - 1):  # with the first, these rows touch or overlap
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + hashes[at])
    return key


def winnow(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Stretches of all texts: fingerprint, key, number of the text, first word, and number of rows."""
    words = Words(texts)
    hashes, _ = words.rows(ROW_WORDS)
    count = len(hashes) - SHORTEST + 1
    whole = np.flatnonzero(words.text[:count] == words.text[SHORTEST - 1:]) if count > 0 else np.zeros(0, np.int64)
    if not len(whole):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    windows = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)
    least = np.concatenate([own + windows[own].argmin(1) for own in np.split(whole, range(100_000, len(whole), 100_000))])
    new = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    start, rows = whole[new], np.diff(np.append(new, len(whole)))
    text = words.text[start]
    return hashes[least[new]], stretch_keys(hashes, start, rows), text, start - words.first[text], rows


def stretches(docs: DataFrame) -> DataFrame:
    """hash (the fingerprint), key, doc_id, start and rows of every stretch of every whole text."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column(1))
            for a, b in pieces(texts):
                hashes, keys, text, start, rows = winnow(texts[a:b])
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(keys.view(np.int64)), batch.column(0).take(pa.array(text + a)),
                                                  pa.array(start.astype(np.int32)), pa.array(rows.astype(np.int8))], ["hash", "key", "doc_id", "start", "rows"])

    source = docs.select("doc_id", "text")
    return map_texts(source, of, T.StructType([T.StructField("hash", T.LongType()), T.StructField("key", T.LongType()), source.schema["doc_id"],
                                               T.StructField("start", T.IntegerType()), T.StructField("rows", T.ByteType())]))


def _with_first(found: DataFrame) -> DataFrame:
    """``found`` where a key occurs more than once or ``mixed`` is set, and whether the row is the key's first occurrence."""
    first = found.groupBy("key").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"), F.max("mixed").alias("any")).where("n > 1 OR any")
    # written, so that both sides of the join are dealt anew and Spark can split the partition of a passage that very many texts hold
    first = materialize(first.select("key", "first"), "first")
    return found.join(first, "key").withColumn("is_first", F.expr("doc_id = first.doc_id AND start = first.start")).drop("first")


def _single_rows(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of the stretches wanted, each as a stretch of its own."""
    asked = wanted.groupBy(F.col("doc_id").alias("__source")).agg(F.collect_list(F.struct("start", "rows", "key")).alias("__wanted"))
    joined = docs.select("doc_id", "text").join(asked, F.col("doc_id") == F.col("__source")).select("doc_id", "text", "__wanted")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lists = text_bytes(batch.column(1)), batch.column(2)
            for a, b in pieces(texts):
                words, own = Words(texts[a:b]), lists.slice(a, b - a)
                text, start, rows = _places(words, own)
                at = np.repeat(start, rows) + np.arange(rows.sum()) - np.repeat(np.cumsum(rows) - rows, rows)
                text = np.repeat(text, rows)
                keys = stretch_keys(words.rows(ROW_WORDS)[0], at, np.ones(len(at), np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column(0).take(pa.array(text + a)),
                                                  pa.array((at - words.first[text]).astype(np.int32))], ["key", "doc_id", "start"])

    return map_texts(joined, cut, T.StructType([T.StructField("key", T.LongType()), docs.schema["doc_id"], T.StructField("start", T.IntegerType())]))


def _places(words: Words, lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and number of rows of the stretches listed for each text, without those of another text with the same doc_id."""
    flat = lists.flatten()
    start, rows, keys = (flat.field(name).to_numpy(zero_copy_only=False) for name in ("start", "rows", "key"))
    text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    start, rows = start + words.first[text], rows.astype(np.int64)
    fits = np.flatnonzero(start + rows + SHORTEST - 1 <= words.first[text + 1])
    own = fits[stretch_keys(words.rows(ROW_WORDS)[0], start[fits], rows[fits]) == keys[fits].view(np.uint64)]
    return text[own], start[own], rows[own]


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """doc_id, start, rows and key of stretches and single rows that occur earlier, in order of doc_id and start."""
    found = materialize(stretches(docs), "stretches")
    many = found.groupBy("hash").agg(F.count("*").alias("n"), (F.min("key") != F.max("key")).alias("mixed")).where("n > 1")
    again = materialize(found.join(materialize(many.select("hash", "mixed"), "fingerprints"), "hash").drop("hash"), "again")
    marked = materialize(_with_first(again), "marked")
    single = materialize(_single_rows(docs, marked.where("is_first AND mixed")).withColumn("mixed", F.lit(False)), "rows")
    columns = ["doc_id", "start", "rows", "key"]
    return (marked.where("NOT is_first").select(columns)
            .union(_with_first(single).where("NOT is_first").withColumn("rows", F.lit(1).cast("byte")).select(columns)))


def without_runs(texts: list[bytes], repeated: pa.Array) -> list[bytes]:
    """The texts without the words of their repeated stretches. The white space after a run of them stays, unless the text begins with the run."""
    words = Words(texts)
    text, start, rows = _places(words, repeated)
    covered = np.bincount(start, minlength=len(words.text) + 1) - np.bincount(start + rows + SHORTEST - 1, minlength=len(words.text) + 1)
    inside = np.cumsum(covered) > 0
    out, firsts = [], words.first.tolist()
    for text, first, last in zip(texts, firsts, firsts[1:]):
        edges = (np.flatnonzero(np.diff(np.concatenate(([0], inside[first:last], [0])).astype(np.int8))) + first).tolist()
        left, kept = [], 0
        for a, b in zip(edges[::2], edges[1::2]):
            left.append(text[kept: words.ends[a - 1] if a > first else 0])
            kept = int(words.ends[b - 1]) if a > first else int(words.starts[b]) if b < last else len(text)
        out.append(b"".join(left) + text[kept:])
    return out


def drop_repeated_runs(docs: DataFrame) -> DataFrame:
    """``docs``, whatever its columns, with later repeats of passages of SHORTEST words or more cut from the text.

    The first occurrence, by doc_id and then by place, stays. A document that only repeats others ends up with
    an empty text, and its row stays. Rows without a doc_id, and null texts, stay as they are. Rows that share a doc_id count as
    one document, so a repeated row is not a repeat of itself.
    """
    known = docs.where(F.col("doc_id").isNotNull())
    found = repeated_stretches(known).groupBy(F.col("doc_id").alias("__doc_id")).agg(F.collect_list(F.struct("start", "rows", "key")).alias("__repeated"))
    at, last = docs.columns.index("text"), len(docs.columns) + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeated, texts = batch.column(last), batch.column(at)
            rows = np.flatnonzero(repeated.is_valid().to_numpy(zero_copy_only=False))
            if len(rows):
                own, found = text_bytes(texts.take(pa.array(rows))), repeated.take(pa.array(rows))
                cleaned = texts.to_pylist()
                for a, b in pieces(own):
                    for i, text in zip(rows[a:b].tolist(), without_runs(own[a:b], found.slice(a, b - a))):
                        cleaned[i] = text.decode()
                texts = pa.array(cleaned, texts.type)
            columns = batch.columns[:last - 1]
            columns[at] = texts
            yield pa.RecordBatch.from_arrays(columns, schema=pa.schema(list(batch.schema)[:last - 1]))

    cleaned = map_texts(known.join(found, known["doc_id"] == found["__doc_id"], "left"), cut, docs.schema)
    return cleaned.unionByName(docs.where(F.col("doc_id").isNull()))
