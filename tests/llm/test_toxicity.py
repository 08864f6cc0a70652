"""Held-out accuracy on made-up texts, of which only some toxic ones are confirmed."""

import random

from reachlens.llm import toxicity

INSULTS = ("idiot", "idiots", "scum", "loser")  # made-up toxic texts hold one of these


def make(pick, toxic):
    text = ["".join(pick.choice(("an", "er", "th", "on", "le")) for _ in range(pick.randint(1, 4))) for _ in range(pick.randint(5, 200))]
    if toxic:
        text.insert(pick.randint(0, len(text)), pick.choice(INSULTS).title() + "!")
    return " ".join(text).encode()


def test_learns_from_positive_and_unlabelled_texts():
    pick = random.Random(4)
    model = toxicity.train([make(pick, True) for _ in range(400)], [make(pick, pick.random() < 0.1) for _ in range(3_000)], 0.1)
    toxic, clean = (model.score([make(pick, kind) for _ in range(500)]) for kind in (True, False))
    assert (toxic >= 0.5).mean() > 0.95 and (clean >= 0.5).mean() < 0.02


def test_without_examples_the_score_is_the_prior():
    assert abs(toxicity.train([], [b"a"], 0.2).score([b"", b"any text"]) - 0.2).max() < 1e-6


def test_sample_is_full_at_every_size(spark):
    for rows, limit in ((10, 50), (3_000, 50), (60_000, 50)):
        docs = spark.range(rows).selectExpr("id AS doc_id", "concat('text ', id) AS text")
        sample = toxicity._sample(docs, limit, 100)
        assert len(set(sample)) == min(rows, limit) and sample == toxicity._sample(docs.repartition(5), limit, 100)
    assert toxicity._sample(spark.createDataFrame([(1, None), (2, "long" * 50), (None, "x")], "doc_id long, text string"), 9, 100) in ([b"", b"x"], [b"x", b""])
