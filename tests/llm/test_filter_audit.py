"""The filter audit against running the filters one after another, in every order, on made-up texts."""

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from reachlens.llm import filter_audit


def fails(letter, rows, row):
    doc_id, text = row[0], row[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": doc_id is not None and any(r[0] is not None and r[0] < doc_id and (r[1] or "") == text for r in rows)}[letter]


def plainly(rows, quality, toxic):
    out = {}
    for part in {r[2] or "" for r in rows}:
        own = [r for r in rows if (r[2] or "") == part]
        failed = [{x for x in "ABCDE" if fails(x, rows, r)} for r in own]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(range(len(own)))
            for step, letter in enumerate(order, 1):
                hit = {i for i in range(len(own)) if letter in failed[i]}
                gone = hit & left
                removed_by[letter] += len(gone)
                out[part, "".join(order), step] = [len(left - hit), len(gone), len(hit - left), sum(f == {letter} for f in failed),
                                                   sum(own[i][0] in quality for i in gone), sum(own[i][0] in toxic for i in gone)]
                left -= hit
        for (p, order, step), numbers in out.items():
            if p == part:
                numbers.append(removed_by[order[step - 1]])
    return out


def made_up_rows():
    pick = random.Random(3)
    texts = [None, "", " \n", "A B", "#", "same " * 60, " ".join(f"w{i}" for i in range(60)), "LOUD " + " ".join(f"w{i}" for i in range(55)), " ".join(f"w{i}|" for i in range(70)),
             "x　y\x1cz " * 30]
    return [(i, pick.choice(texts), pick.choice(["web", "books", None])) for i in range(300)] + [(None, "A B", "web"), (None, None, None), (7, "A B", "web"), (7, "A B", "web")]


def test_every_order(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "COPIES_IN_A_TASK", 4)
    rows, quality, toxic = made_up_rows(), set(range(0, 300, 3)), set(range(0, 300, 5))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({c: F.lit("x") for c in ("hash", "n", "failed", "part", "first", "task", "good")})
    labels = spark.createDataFrame([(i, int(i in quality), int(i in toxic)) for i in range(300)] + [(0, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.audit_filters(docs, labels).collect()}
    assert got == plainly(rows, quality, toxic)


def test_equal_hashes_of_different_texts(spark):
    rows = [(1, "aa", "s"), (2, "bb", "s"), (3, "aa", "s"), (4, "cc", "s"), (5, "bb", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    failed = filter_audit.failed_filters(docs, "source", hashed=F.length).where("failed >= 16").select("doc_id").collect()
    assert sorted(r.doc_id for r in failed) == [3, 5]


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit.audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
