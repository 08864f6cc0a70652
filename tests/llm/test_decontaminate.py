"""Benchmark items are found whole, edited and inside long texts; clean texts are left alone."""

import random

from reachlens.llm import decontaminate

PICK = random.Random(8)


def words(n):
    return ["".join(PICK.choice("abcdefghij") for _ in range(PICK.randint(2, 6))) for _ in range(n)]


def test_copies_edits_and_clean_texts(spark):
    items = [words(PICK.randint(25, 90)) for _ in range(30)]
    rows, planted = [], set()
    for i in range(120):
        text = words(PICK.randint(0, 300))
        if i % 2:
            k = PICK.randrange(30)
            copy = [w for w in items[k]]
            for at in PICK.sample(range(len(copy)), len(copy) // 8) if i % 4 == 1 else ():  # one word in eight changed, dropped or doubled
                copy[at] = PICK.choice(("other", "", copy[at] + " more"))
            at = PICK.randint(0, len(text))
            text[at:at] = [w.upper() + "," if i % 8 == 3 else w for w in copy if w]
            planted.add((i, k))
        rows.append((i, " ".join(text)))
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontaminate.find_leaks(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted
    assert all(r.score > 0.69 and r.last_word > r.first_word for r in found)
    assert {r.doc_id for r in decontaminate.drop_leaked(docs, bench).collect()} == {i for i in range(0, 120, 2)}


def test_place_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 40)
    items = [words(12) for _ in range(9)]
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    docs = spark.createDataFrame([(k, " ".join(["zz"] * k + w + ["yy"])) for k, w in enumerate(items)], "doc_id long, text string")
    assert {(r.doc_id, r.item_id, r.score, r.first_word, r.last_word) for r in decontaminate.find_leaks(docs, bench).collect()} == {(k, k, 1.0, k, k + 12) for k in range(9)}


def test_short_items_with_changes_spread_evenly(spark):
    """One word in five may be changed, even if no five neighbouring ones stay."""
    items = [words(n) for n in range(10, 21) for _ in range(3)]
    rows = []
    for k, item in enumerate(items):
        copy, changes = list(item), len(item) // 5
        for j in range(changes):
            copy[(j + 1) * len(item) // (changes + 1)] = "changed"
        rows.append((k, " ".join(words(40) + copy + words(40))))
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    found = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k) for k in range(len(items))}


def test_text_put_into_an_item(spark):
    """An item may be interrupted by up to 0.6 of its length."""
    items = [words(n) for n in (20, 40, 100, 100, 300)]
    rows = [(k, " ".join(words(50) + w[: len(w) // 2] + words(put_in) + w[len(w) // 2:] + words(50)))
            for k, (w, put_in) in enumerate(zip(items, (12, 24, 43, 60, 180)))]
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    found = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k) for k in range(len(items))}


def test_short_items_and_scripts_without_spaces(spark):
    items = ["Kbqz", "red vgh", "four little words here", "今天天气很好我们一起去公园散步吧", "วันนี้อากาศดีมาก", "東京"]
    texts = ["a kbqz, b", "the red vgh", "red or vgh", "So: four little words here.", "four little other words here", "他说今天天气很好我们一起去花园散步吧然后走了",
             "เขาบอกว่าวันนี้อากาศดีมากครับ", "私は東京に住む", "東の京"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (3, 2), (5, 3), (6, 4), (7, 5)}


def test_short_items_drop_no_document(spark):
    """An answer of a few words stands in clean documents too; from five words on, a copy goes."""
    bench = spark.createDataFrame([(1, "Paris"), (2, "in the north"), (3, "the river runs to the sea"), (4, "東京都港区")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "We met in Paris, in the north."), (2, "Here the river runs to the sea."), (3, "住所は東京都港区です"), (4, None)], "doc_id long, text string")
    assert {r.doc_id for r in decontaminate.drop_leaked(docs, bench).collect()} == {1, 4}
    assert {r.doc_id for r in decontaminate.drop_leaked(docs, bench, shortest=1).collect()} == {4}
