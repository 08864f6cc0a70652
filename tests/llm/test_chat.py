"""What was formatted reads back exactly; made-up turns try to break the template."""

import hashlib
import random

from pyspark.sql import functions as F

from reachlens.llm import chat

SAID = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|end|>", "<\\\\|x", "a\nb", None, "", "<", "|end|>", "é<s>[INST]", "\\", "<|say|>x", "<|turn|>"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_read_back(spark):
    pick = random.Random(1)
    rows = [(c, t, pick.choice(("user", "assistant", "<|end|>", None)), pick.choice(SAID)) for c in range(150) for t in range(pick.randint(1, 9))]
    pick.shuffle(rows)
    got = {r.conv_id: r for r in chat.chat_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    for c in range(150):
        turns = sorted((r for r in rows if r[0] == c), key=lambda r: r[1])
        loss = "".join(x or "" for _, _, role, x in turns if role == "assistant")
        want = len(turns), sha("".join(f"{r or ''}\n{x or ''}\n" for _, _, r, x in turns)), len(loss), sha(loss)
        assert (got[c].n_turns, got[c].turns_sha256, got[c].loss_chars, got[c].loss_sha256) == want


def test_parts_become_placeholders_in_order(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 2.0), ("audio", None, "b.wav", 1.5), ("unknown", "x", None, None), ("document", None, None, None), ("text", " <|image|>", None, None)]
    row = chat.format_conversations(spark.createDataFrame([(1, 4, "user", parts), (1, 5, "assistant", None)], "conv_id long, turn int, role string, parts " + chat.PARTS_TYPE)).first()
    assert row.formatted == "<|turn|>user<|say|>see <|image|><|audio|><|document|> <\\|image|><|end|><|turn|>assistant<|say|><|end|>"
    assert [tuple(a) for a in row.attachments] == [(4, "image", "a.png", 512), (4, "audio", "b.wav", 38), (4, "document", None, 600)]
    assert row.attachment_tokens == 1150 and row.turns[1].loss_start == row.turns[1].loss_end


def test_neighbouring_parts_make_no_control_string(spark):
    pick, rows = random.Random(6), []
    for i in range(200):
        text, parts = "".join(pick.choice(SAID) or "" for _ in range(4)), []
        cuts = sorted({0, len(text), *(pick.randint(0, len(text)) for _ in range(6))})
        for a, b in zip(cuts, cuts[1:]):
            parts += [("text", text[a:b], None, None), *([("unknown", "x", None, None)] if pick.random() < 0.3 else [])]
        rows.append((i, 0, "user", text, parts))
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, said string, parts " + chat.PARTS_TYPE)
    read = chat.format_conversations(frame.drop("said")).select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"))
    for row in read.join(frame.select("conv_id", "said"), "conv_id").collect():
        assert [(t.role, t.text) for t in row.turns] == [("user", row.said)]


def test_no_rows(spark):
    assert chat.chat_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
