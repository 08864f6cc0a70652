"""What each text filter removes, alone and behind others, in every order in which the filters can run.

Each document gets the set of filters that it fails, as bits of one number. There are few such sets, so the documents are
counted by set, and every order is worked out from these counts, without another look at the texts.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlens.operators.sizing import checked_broadcast
from reachlens.session import materialize

_WHITE = r"[\x20\x09-\x0D]+"
REPEATED = "E"
# Copies of one text that are compared in one task; more are spread over several.
COPIES_IN_A_TASK = 200


def text_filters(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter that looks at it alone: A too short, B too few different words, C too many capitals, D symbols."""
    words = F.array_remove(F.split(text, _WHITE), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {"A": F.size(words) < 50, "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            "C": 100 * capitals > 5 * F.length(text), "D": text.rlike(r"[#$%&*|]")}


def repeated_texts(docs: DataFrame, hashes: DataFrame, hashed: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """doc_id and hash of the rows whose text also stands under a smaller doc_id.

    ``docs`` has doc_id and text, ``hashes`` the same rows' doc_id and hash. Only texts whose hash occurs more than once are compared, word for word.
    Each of these texts is looked up under its smallest doc_id alone, since that one settles the question for all its copies; the
    copies of a common text are dealt to several tasks, each with a copy of that one row.
    """
    often = hashes.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    often = checked_broadcast(often.select("hash", F.ceil(F.col("n") / COPIES_IN_A_TASK).cast("int").alias("tasks")))
    alike = docs.select("doc_id", hashed(F.col("text")).alias("hash"), "text").join(often, "hash")
    first = alike.groupBy("hash", "text", "tasks").agg(F.min("doc_id").alias("first")).withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)))
    copies = alike.withColumn("task", F.pmod(F.xxhash64("doc_id"), F.col("tasks")).cast("int")).alias("copy")
    same = [F.col(f"copy.{c}") == F.col(f"first.{c}") for c in ("hash", "task", "text")]
    return copies.join(first.alias("first"), [*same, F.col("copy.doc_id") > F.col("first.first")], "left_semi").select("doc_id", "hash")


def failed_filters(docs: DataFrame, part: str, hashed: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """doc_id, part and failed (a bit for each of the filters A to E, A lowest) of every document; ``n`` counts rows that repeat one entirely.

    E fails texts that a smaller doc_id has too. A null text is empty, a null part an empty string, and a row without a doc_id fails no E.
    Rows that repeat both doc_id and text count as one document each; if their parts differ, the least one holds for all.
    """
    text = F.coalesce("text", F.lit(""))
    source = docs.select("doc_id", text.alias("text"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"))
    checks = text_filters(F.col("text"))
    bits = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(checks.values())), F.lit(0))
    alone = materialize(source.select("doc_id", hashed(F.col("text")).alias("hash"), "part", bits.alias("failed")), "failed-filters")
    again = repeated_texts(source, alone.select("doc_id", "hash"), hashed)
    both = alone.withColumn("n", F.lit(1)).unionByName(
        again.select("doc_id", "hash", F.lit(None).cast("string").alias("part"), F.lit(1 << len(checks)).alias("failed"), F.lit(0).alias("n")))
    return both.groupBy("doc_id", "hash").agg(F.min("part").alias("part"), F.bit_or("failed").alias("failed"), F.sum("n").alias("n")).drop("hash")


def filter_orders(counts: DataFrame, letters: str = "ABCDE") -> DataFrame:
    """For each part, order of the filters and step: what the step's filter removes, and what it would have removed.

    ``counts`` has one row for each part and set of failed filters: part, failed, documents, good, toxic. The result has a row for each of them, zeros included: kept
    (after the step), removed (by it), redundant (it fails them, but they are gone), unique_fails (only it fails them), good_lost and toxic_lost
    (labelled ones removed) and shapley (what the filter removes, summed over all orders).
    """
    orders = [[1 << i for i in order] for order in permutations(range(len(letters)))]
    of_part = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "documents", "good", "toxic")).alias("sets"))  # at most 2^5 of them
    steps = of_part.select("part", "sets", F.explode(F.lit(orders)).alias("order")).select("part", "sets", "order", F.posexplode("order").alias("at", "own"))
    before = F.aggregate(F.slice("order", F.lit(1), F.col("at")), F.lit(0), lambda all_bits, bit: all_bits.bitwiseOR(bit))
    steps = steps.withColumn("before", before)

    def total(column: str, holds: Callable[[Column], Column]) -> Column:
        return F.aggregate("sets", F.lit(0).cast("long"), lambda sum_, s: sum_ + F.when(holds(s["failed"]), s[column]).otherwise(0))

    own, gone = F.col("own"), F.col("before")
    fails, still = lambda failed: failed.bitwiseAND(own) != 0, lambda failed: failed.bitwiseAND(gone) == 0
    removed = lambda failed: fails(failed) & still(failed)
    # Of the filters that fail a document, each comes first in an equal share of the orders.
    shares = F.aggregate("sets", F.lit(0).cast("long"), lambda sum_, s: sum_ + F.when(
        fails(s["failed"]), s["documents"] * F.floor(len(orders) / F.bit_count(s["failed"]))).otherwise(0))
    return steps.select(
        "part", F.array_join(F.transform("order", lambda bit: F.substring(F.lit(letters), (F.log2(bit) + 1).cast("int"), F.lit(1))), "").alias("filter_order"),
        (F.col("at") + 1).alias("step"), total("documents", lambda failed: failed.bitwiseAND(gone.bitwiseOR(own)) == 0).alias("kept"),
        total("documents", removed).alias("removed"), total("documents", lambda failed: fails(failed) & ~still(failed)).alias("redundant"),
        total("documents", lambda failed: failed == own).alias("unique_fails"), total("good", removed).alias("good_lost"),
        total("toxic", removed).alias("toxic_lost"), shares.alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Audit the filters over ``docs`` (doc_id, text and the column ``part``), by part and order; see filter_orders.

    ``labels`` has doc_id, quality and toxic, 1 for yes; if a document has several rows, one of them is enough. An empty table gives no rows.
    """
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    judged = failed_filters(docs, part).join(known, "doc_id", "left")
    counts = judged.groupBy("part", "failed").agg(
        F.sum("n").alias("documents"), *[F.coalesce(F.sum(F.col("n") * F.col(c)), F.lit(0).cast("long")).alias(c) for c in ("good", "toxic")])
    return filter_orders(counts)
