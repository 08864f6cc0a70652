"""Near-duplicate documents by SimHash, with a search that misses no pair.

A document's fingerprint has 64 bits, each the majority over its word shingles'
hashes. Bits are dealt to the nonzero vectors of GF(2)^(r + 1), and each of the
2^(r + 1) - 1 tables keeps the bits whose vector has an odd product with the table's own.
At most r differing bits never span the space, so some table masks them all: every pair
within the radius r meets in a table. Fingerprints that meet are compared; where very many meet, they
are compared through the values between them, which never lists all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachlens.llm.batches import map_texts, text_bytes
from reachlens.llm.groups import connected_groups
from reachlens.session import materialize

BITS = 64
SEED = 42
# Fingerprints of a bucket that are compared pair by pair.
BUCKET_VALUES = 64
_SHINGLES_AT_ONCE = 100_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    ones, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for k in range(0, len(ends), _SHINGLES_AT_ONCE):
        own = ends[k: k + _SHINGLES_AT_ONCE]
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[k:], own)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and fingerprint (long) of every whole text; a null text counts as empty, and has fingerprint 0."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = pa.array([fingerprint(t, shingle_words) for t in text_bytes(batch.column(1))], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), own], ["doc_id", "fingerprint"])

    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return map_texts(source, of, T.StructType([source.schema["doc_id"], T.StructField("fingerprint", T.LongType())]))


def covering_masks(radius: int) -> list[int]:
    """Signed 64-bit masks such that any ``radius`` bits are all masked out by one of them at least."""
    size = 1 << (radius + 1)
    vectors = [1 + i % (size - 1) for i in range(BITS)]
    masks = (sum(1 << i for i, v in enumerate(vectors) if (v & table).bit_count() % 2) for table in range(1, size))
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _flipped(value: Column, distance: int) -> Column:
    """The values that differ from ``value`` in up to ``distance`` bits (0 or 1)."""
    masks = [0] + ([1 << i for i in range(BITS - 1)] + [-(1 << (BITS - 1))]) * distance
    return F.transform(F.array(*[F.lit(m).cast("long") for m in masks]), lambda m: value.bitwiseXOR(m))


def near_links(values: DataFrame, radius: int = 2, bucket_limit: int = BUCKET_VALUES) -> DataFrame:
    """Links (a, b) that connect all distinct ``values`` (column fingerprint) within ``radius`` bits, 0 to 2.

    Values that share a bucket of a covering table are compared. In a bucket with more than ``bucket_limit`` values not every pair is: two values
    within two bits share a value at most one bit away from either, at most 65 values lie around such a middle, and linking each to the
    smallest keeps them connected.
    """
    if not 0 <= radius <= 2:
        raise ValueError("a radius of 0, 1 or 2 bits is supported")
    distinct = values.select("fingerprint").where("fingerprint IS NOT NULL").distinct()
    if radius == 0:
        return distinct.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).where("a != b")
    keys = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(covering_masks(radius))])
    tables = distinct.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.table", "key.bits")
    shared = materialize(tables.groupBy("table", "bits").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    few = tables.join(shared.where(F.col("n") <= bucket_limit), ["table", "bits"]).groupBy("table", "bits").agg(F.sort_array(F.collect_list("fingerprint")).alias("values"))
    one = few.select(F.posexplode("values").alias("at", "a"), "values")
    pairs = one.select("a", F.explode(F.slice("values", F.col("at") + 2, F.size("values"))).alias("b")).where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)
    crowded = tables.join(shared.where(F.col("n") > bucket_limit), ["table", "bits"], "left_semi").select("fingerprint").distinct()
    around = crowded.select("fingerprint", F.explode(_flipped(F.col("fingerprint"), 1)).alias("middle"))
    if radius == 1:  # one of the two lies one bit from the other: the smaller meets it as its own middle
        rest = around.join(crowded.select(F.col("fingerprint").alias("b")), F.col("middle") == F.col("b")).select(F.col("fingerprint").alias("a"), "b").where("a < b")
    else:
        rest = (around.groupBy("middle").agg(F.collect_set("fingerprint").alias("near")).where("size(near) > 1")
                .select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a != b"))
    return pairs.union(rest).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Group every document with all that it reaches over fingerprints at most ``radius`` bits apart.

    Returns doc_id, fingerprint (long) and component_id, the smallest doc_id of the group,
    one row per input row. Texts without words have fingerprint 0 and are grouped like any
    other. A null doc_id stays null and never names a group, unless the group has no other.
    Copies are counted as one fingerprint before anything is joined, so a group of copies,
    however large, adds one node.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_groups(near_links(prints, radius))
    grouped = smallest.join(roots, smallest.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    named = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = materialize(grouped.join(named, "root").select("fingerprint", "component_id"), "groups")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Keep one document of every near-duplicate group: the one with the smallest doc_id.

    Rows without a doc_id can't be told apart and stay. Of repeated rows with one doc_id, one stays.
    """
    groups = near_duplicate_groups(docs, shingle_words, radius)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("__first")).distinct()
    known = docs.where(F.col("doc_id").isNotNull())
    kept = known.join(first, known["doc_id"] == first["__first"], "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where(F.col("doc_id").isNull()))
