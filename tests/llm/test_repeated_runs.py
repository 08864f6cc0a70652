"""Passages of 50 words or more stay once, wherever they begin; shorter ones stay everywhere."""

import random

from reachlens.llm.repeated_runs import SHORTEST, drop_repeated_runs

PICK = random.Random(5)


def words(n):
    return ["".join(PICK.choice("abcdefgh") for _ in range(6)) for _ in range(n)]


def test_planted_passages(spark):
    passages = [words(SHORTEST), words(SHORTEST - 1), words(300), []]
    texts, expected = [], []
    for i in range(40):
        before, after, passage = words(PICK.randint(0, 80)), words(PICK.randint(0, 80)), passages[i % 4]
        texts.append(" ".join(before) + PICK.choice(" \n") + " ".join(passage) + PICK.choice((" ", "\n\n")) + " ".join(after))
        expected.append(before + ([] if i % 4 in (0, 2) and i > 3 else passage) + after)
    rows = [(i, t, "keep") for i, t in enumerate(texts)] + [(100, texts[3] + " " + texts[7], "keep"), (None, texts[0], "keep"), (101, None, "keep")]
    out = {r.doc_id: r for r in drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string, note string")).collect()}
    for i, want in enumerate(expected):
        assert out[i].text.split() == want
    assert len(out) == 43 and out[None].text == texts[0] and out[101].text is None and {r.note for r in out.values()} == {"keep"}


def test_white_space_and_repeats_within_a_text(spark):
    passage, middle = " ".join(words(60)), " ".join(words(9))
    rows = [(1, f"{passage}\n{middle}\n{passage}\nend"), (2, f"{passage} tail"), (3, passage)]
    out = {r.doc_id: r.text for r in drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {1: f"{passage}\n{middle}\nend", 2: "tail", 3: ""}


def test_a_shorter_earlier_match_hides_nothing(spark):
    """Document 1 of three holds a part of a passage, 2 and 3 all of it."""
    rows, expected = [], {}
    for k in range(60):
        passage, part = words(PICK.choice((50, 60, 90))), PICK.choice((30, 40, 45))
        at = PICK.randint(0, len(passage) - part)
        for i, copy in enumerate((passage[at: at + part], passage, passage)):
            before, after = words(30), words(30)
            rows.append((1000 * i + k, " ".join(before + copy + after)))
            expected[1000 * i + k] = before + (copy if i < 2 else []) + after
    out = {r.doc_id: r.text.split() for r in drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == expected
