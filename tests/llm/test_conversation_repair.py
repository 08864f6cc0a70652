"""Repairs against a plain search over all edits, on made-up conversations that are damaged on purpose."""

import random
from functools import cache

from pyspark.sql import functions as F

from reachlens.llm import conversation_repair as repair

AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(turns: bytes) -> tuple[int, str]:
    """The least (cost, letters), found by trying every edit at every turn."""

    @cache
    def rest(at: int, state: str, put_in: int) -> tuple[int, str]:
        ways = [(0, "")] if at == len(turns) and state in ("", "a") else []
        if put_in < 3:
            cost, letters = rest(at, AFTER[state], put_in + 1)
            ways.append((cost + 5, "I" + letters))
        if at < len(turns):
            initial, fault = "sua-"[turns[at] % 4], turns[at] // 4
            cost, letters = rest(at + 1, state, 0)
            ways.append((cost + 2, "D" + letters))
            if fault in (repair.SOUND, repair.TRUNCATED):
                more = 5 * (fault == repair.TRUNCATED)
                if initial == AFTER[state] or (state, initial) == ("", "s"):
                    cost, letters = rest(at + 1, initial, 0)
                    ways.append((cost + more, "K" + letters))
                cost, letters = rest(at + 1, AFTER[state], 0)
                ways.append((cost + more + 1, "R" + letters))
        return min(ways, default=(1 << 40, ""))

    return rest(0, "", 0)


def made_up_turns(pick):
    return bytes(pick.choice((0, 1, 1, 2, 2, 3)) + 4 * pick.choice((0, 0, 0, 1, 2, 3)) for _ in range(pick.randint(1, 14)))


def test_cheapest_edits_with_the_least_letters():
    pick = random.Random(2)
    for _ in range(3_000):
        turns = made_up_turns(pick)
        letters, _, cost = repair.walk(turns, repair.START, repair.crossing(*repair.forward(turns, repair.START), repair.ENDS), True)
        assert (cost, "".join(letters)) == cheapest(turns)


def test_stretches_give_the_same_as_the_whole():
    pick = random.Random(5)
    for _ in range(1_000):
        turns = made_up_turns(pick)
        cuts = sorted({0, len(turns), *(pick.randint(0, len(turns)) for _ in range(3))})
        pieces = [turns[a:b] for a, b in zip(cuts, cuts[1:])]
        states = repair.settle_borders([[x for s in repair.STATES for half in repair.forward(p, s) for x in half] for p in pieces])
        solved = [repair.walk(p, *at, last=i == len(pieces) - 1) for i, (p, at) in enumerate(zip(pieces, states))]
        assert (sum(s[2] for s in solved), "".join(x for s in solved for x in s[0])) == cheapest(turns)


# Made-up chat turns.
CHAT = [(1, 1, "system", "Be brief."), (1, 2, "user", "Hi."), (1, 3, "assistant", "Hello!"), (1, 5, "user", "Bye."), (2, 1, "user", "One."), (2, 2, "user", "One."), (2, 3, "assistant", "cut off in the"),
        (3, None, None, None), (4, 1, "assistant", "Me first."), (None, 1, "user", "Whose?"), (None, 2, "assistant", "Nobody's.")]


def test_reports_and_turns(spark):
    messages = spark.createDataFrame(CHAT, "conv_id long, turn int, role string, text string").withColumns({c: F.lit("x") for c in ("place", "part", "number", "said", "new", "edits")})
    turns, reports = repair.repair_conversations(messages)
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in reports.collect()}
    assert got == {1: (1, 0, 0, 0, 0, 2, "KKKD"), 2: (0, 0, 1, 1, 1, 6, "DDD"), 3: (0, 1, 0, 0, 0, 2, "D"), 4: (0, 0, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 0, 0, "KK")}
    said = sorted((tuple(r.place), r.role, r.text) for r in turns.where("conv_id = 1").collect())
    assert [x[1:] for x in said] == [("system", "Be brief."), ("user", "Hi."), ("assistant", "Hello!")]


def test_one_conversation_over_many_partitions(spark):
    pick = random.Random(8)
    rows = [(c, t, pick.choice(("user", "assistant", "system", "tool")), pick.choice(("Yes.", "No.", "Well", f"Number {t}.", ""))) for c, n in ((1, 700), (2, 3), (3, 90)) for t in range(n)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    spread, reports = repair.repair_conversations(frame)
    for report in reports.collect():
        seen, turns = set(), []
        for _, _, role, text in (r for r in rows if r[0] == report.conv_id):
            fault = repair.BLANK if not text else repair.DUPLICATE if (role, text) in seen else repair.SOUND if text.endswith(".") else repair.TRUNCATED
            seen.add((role, text))
            turns.append({"s": 0, "u": 1, "a": 2}.get(role[0], 3) + 4 * fault)
        letters, _, cost = repair.walk(bytes(turns), repair.START, repair.crossing(*repair.forward(bytes(turns), repair.START), repair.ENDS), True)
        assert (report.cost, report.audit) == (cost, "".join(letters))
    roles = {c: "".join(r.role[0] for r in sorted(spread.where(F.col("conv_id") == c).collect(), key=lambda r: tuple(r.place))) for c in (1, 2, 3)}
    assert all(r.removeprefix("s") == "ua" * (len(r) // 2) for r in roles.values())
    assert repair.text_digests(spread).count() == sum(bool(r) for r in roles.values())


def test_no_rows(spark):
    turns, reports = repair.repair_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert turns.count() == reports.count() == repair.text_digests(turns).count() == 0
