"""Repair conversations whose turns don't follow each other: the cheapest edits that make them proper, found in linear space.

A proper conversation is empty, or an optional system turn and then one or more pairs of a user's and an assistant's turn. What may follow depends only on the last
role, so a conversation is a walk through four states (nothing yet, system, user, assistant). The costs to reach each state from
the front and to end from it, taken at a turn in the middle, show through which state the cheapest walk goes; both
halves are then solved alone. No table of all turns and states is kept.

The same division spreads a long conversation over many tasks: turns are sorted into partitions, each partition sums up its stretch of a
conversation for every state at its begin and end, and the states at the borders are settled from these sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlens.llm.batches import map_texts
from reachlens.session import materialize

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
NAMES = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 60
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5  # costs; the last is for each cut-off turn that stays

# A turn as one number: its role's initial, and four times its fault.
INITIALS = "sua"  # anything else is 3
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
_FOLLOWS = {(0, 1), (1, 2), (2, 1)}  # initials that may stand beside each other

# Turns to put in, from one state to another, before a turn of the given state.
_INTO = {USER: {START: 0, SYSTEM: 0, ASSISTANT: 0, USER: 1}, ASSISTANT: {USER: 0, START: 1, SYSTEM: 1, ASSISTANT: 1}}
# Turns to put in at the end.
_CLOSING = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}


@cache
def moves(turn: int) -> tuple[tuple[int, int, int, str], ...]:
    """What can be done with a turn: (state before, state after, cost, letters). I puts a turn in before it; D, K and R delete, keep and rerole it.

    A turn put in before a deleted one could as well come after it, which is the lesser text, so there is no such move.
    """
    initial, fault = turn % 4, turn // 4
    out = [(s, s, DELETE, "D") for s in STATES]
    if fault in (BLANK, DUPLICATE):
        return tuple(out)
    stays = CUT_OFF if fault == TRUNCATED else 0
    if initial == 0:
        out.append((START, SYSTEM, stays, "K"))
    for to, inserts in _INTO.items():
        own = initial == to - 1
        out += [(s, to, INSERT * n + stays + (0 if own else REROLE), "I" * n + ("K" if own else "R")) for s, n in inserts.items()]
    return tuple(out)


def forward(turns: bytes, entry: int) -> tuple[list[int], list[int]]:
    """From the state ``entry`` over all ``turns``: the least cost of each state, and the place of its letters among those of the four states.

    Of equally cheap ways to a state the one with the least letters counts. Ways to different states always differ in a letter, for each ends
    with what is done to the last turn, so their order never depends on what follows.
    """
    costs, places = [NEVER] * 4, [0] * 4
    costs[entry] = 0
    for turn in turns:
        best = [(NEVER, 0, "")] * 4
        for s, t, cost, letters in moves(turn):
            if costs[s] < NEVER and (way := (costs[s] + cost, places[s], letters)) < best[t]:
                best[t] = way
        order = sorted(way[1:] for way in best)
        costs, places = [way[0] for way in best], [order.index(way[1:]) for way in best]
    return costs, places


def backward(turns: bytes, exits: list[int]) -> list[int]:
    """The least cost from each state over all ``turns``, with the given cost after each state at the end."""
    for turn in reversed(turns):
        costs = [NEVER] * 4
        for s, t, cost, _ in moves(turn):
            costs[s] = min(costs[s], cost + exits[t])
        exits = costs
    return exits


def crossing(costs: list[int], places: list[int], after: list[int]) -> int:
    """The state in which the cheapest way crosses a border; of several, the one with the least letters before it."""
    return min(STATES, key=lambda s: (min(costs[s] + after[s], NEVER), places[s]))


def repair(turns: bytes, entry: int, leaves: int) -> list[str]:
    """The letters for each turn on the cheapest way between two states, the least ones where ways tie."""
    if len(turns) <= 1:
        return [min((cost, letters) for s, t, cost, letters in moves(turn) if (s, t) == (entry, leaves))[1] for turn in turns]
    middle = len(turns) // 2
    after = backward(turns[middle:], [0 if s == leaves else NEVER for s in STATES])
    through = crossing(*forward(turns[:middle], entry), after)
    return repair(turns[:middle], entry, through) + repair(turns[middle:], through, leaves)


ENDS = [INSERT * _CLOSING[s] for s in STATES]


def settle_borders(stretches: list[list[int]]) -> list[tuple[int, int]]:
    """The states in which the cheapest way enters and leaves each stretch of one conversation.

    A stretch is summed up as 32 numbers: for each state at its begin, the costs and places that ``forward`` gives.
    """
    after = [ENDS]
    for sums in reversed(stretches[1:]):
        after.append([min(min(sums[8 * s + t] + after[-1][t] for t in STATES), NEVER) for s in STATES])
    out, state = [], START
    for sums, rest in zip(stretches, reversed(after)):
        leaves = crossing(sums[8 * state: 8 * state + 4], sums[8 * state + 4: 8 * state + 8], rest)
        out.append((state, leaves))
        state = leaves
    return out


def walk(turns: bytes, entry: int, leaves: int, last: bool) -> tuple[list[str], list[list[str]], int]:
    """For each turn of a stretch: its letters, and the roles of the turns that come of it (those put in first); and the cost of all.

    In the last stretch, what is put in behind the last turn counts as a further turn.
    """
    letters = repair(turns, entry, leaves) + (["I" * _CLOSING[leaves]] if last and _CLOSING[leaves] else [])
    roles, cost, state = [], 0, entry
    for at, each in enumerate(letters):
        made = []
        for letter in each:
            if letter == "D":
                cost += DELETE
                continue
            if letter == "K" and turns[at] % 4 == 0:
                state = SYSTEM
            else:
                state = ASSISTANT if state == USER else USER
            cost += {"I": INSERT, "R": REROLE, "K": 0}[letter] + (CUT_OFF if letter != "I" and turns[at] // 4 == TRUNCATED else 0)
            made.append("system" if state == SYSTEM else NAMES[state])
        roles.append(made)
    return letters, roles, cost


# Spark ---------------------------------------------------------------------------------

_WHITE = r"\x20\x09-\x0D"
SORTED = ["conv_id", "turn", "role", "text"]


def _fault(text: Column) -> Column:
    return F.when(~text.rlike(rf"[^{_WHITE}]"), BLANK).when(~text.rlike(rf"[.!?][{_WHITE}]*\z"), TRUNCATED).otherwise(SOUND)


def sorted_turns(messages: DataFrame) -> DataFrame:
    """The messages in order, each with its place, the partition that holds it, and its number (see ``moves``); written to the shared checkpoint folder.

    A conversation's turns are ordered by turn, nulls first, then by role and text. A message that repeats an earlier role and text is a duplicate
    unless it is blank. Null roles and texts are empty. Long conversations are spread over partitions like any others.
    """
    rows = messages.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    ranges = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 40)).sortWithinPartitions(*SORTED)
    placed = materialize(ranges.withColumns({"place": F.monotonically_increasing_id(), "said": F.sha2(F.concat(F.length("role"), F.lit(" "), "role", "text").cast("binary"), 256)}), "turns")
    first = placed.groupBy("conv_id", "said").agg(F.min("place").alias("place"), F.lit(True).alias("new")).drop("conv_id", "said")
    marked = placed.drop("said").join(first, "place", "left")
    fault = _fault(F.col("text"))
    fault = F.when((fault != BLANK) & F.col("new").isNull(), DUPLICATE).otherwise(fault)
    at = F.instr(F.lit(INITIALS), F.substring("role", 1, 1))
    initial = F.when((at == 0) | (F.col("role") == ""), 3).otherwise(at - 1)
    return materialize(marked.select("conv_id", "turn", "role", "text", "place", F.shiftright("place", 33).alias("part"), (initial + 4 * fault).cast("int").alias("number")), "turns")


def _codes(turns: pa.Scalar) -> bytes:
    return bytes(turns.values.field("number").to_pylist())


def _borders(stretches: DataFrame) -> DataFrame:
    """Where conversations that lie in several partitions cross from one to the next: conv_id, part, entry, leaves, last.

    A partition holds the end of one such conversation and the begin of another at most, so there are no more than two rows for each partition.
    """
    several = stretches.groupBy("conv_id").agg(F.count("*").alias("n")).where("n > 1").select(F.col("conv_id").alias("several"))
    own = stretches.join(F.broadcast(several), F.col("conv_id").eqNullSafe(F.col("several"))).select("conv_id", "part", "turns")

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [[x for entry in STATES for half in forward(_codes(turns), entry) for x in half] for turns in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sums, pa.list_(pa.int64()))], ["conv_id", "part", "sums"])

    id_type = stretches.schema["conv_id"].dataType.simpleString()
    summed = own.mapInArrow(sum_up, f"conv_id {id_type}, part long, sums array<long>")
    listed = summed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "sums"))).alias("stretches"))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                parts = [x["part"] for x in row["stretches"]]
                states = settle_borders([x["sums"] for x in row["stretches"]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["conv_id"]] * len(parts), batch.schema.field(0).type), pa.array(parts, pa.int64()), pa.array([s for s, _ in states], pa.int32()),
                     pa.array([t for _, t in states], pa.int32()), pa.array([p == parts[-1] for p in parts])], ["conv_id", "part", "entry", "leaves", "last"])

    return listed.mapInArrow(settle, f"conv_id {id_type}, part long, entry int, leaves int, last boolean")


def solve(turns: DataFrame) -> DataFrame:
    """The edits of every stretch of a conversation that lies in one partition of ``sorted_turns``.

    Columns: conv_id, part, audit and cost (of the stretch), edits (place, letters, roles for each turn, and for what is put in at the very end), first, last (the initials at its
    ends) and illegal (neighbours in it that may not stand beside each other).
    """
    stretches = materialize(turns.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("place", "number"))).alias("turns")), "stretches")
    borders = F.broadcast(_borders(stretches).withColumnsRenamed({"conv_id": "of", "part": "in"}))
    joined = stretches.join(borders, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")), "left").select("conv_id", "part", "turns", "entry", "leaves", "last")
    edit = pa.struct([("place", pa.int64()), ("letters", pa.string()), ("roles", pa.list_(pa.string()))])

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {name: [] for name in ("audit", "cost", "edits", "first", "last", "illegal")}
            for row in range(batch.num_rows):
                codes, place = _codes(batch.column(2)[row]), batch.column(2)[row].values.field("place").to_pylist()
                entry, leaves, last = (batch.column(k)[row].as_py() for k in (3, 4, 5))
                if entry is None:
                    entry, last = START, True
                    leaves = crossing(*forward(codes, START), ENDS)
                letters, roles, cost = walk(codes, entry, leaves, last)
                place.append(place[-1])  # what is put in behind the last turn
                out["audit"].append("".join(letters))
                out["cost"].append(cost)
                out["edits"].append([{"place": p, "letters": x, "roles": r} for p, x, r in zip(place, letters, roles)])
                initials = [c % 4 for c in codes]
                out["first"].append(initials[0])
                out["last"].append(initials[-1])
                out["illegal"].append(sum(pair not in _FOLLOWS for pair in zip(initials, initials[1:])))
            types = [pa.string(), pa.int64(), pa.list_(edit), pa.int32(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *[pa.array(x, t) for x, t in zip(out.values(), types)]], ["conv_id", "part", *out])

    id_type = stretches.schema["conv_id"].dataType.simpleString()
    return materialize(joined.mapInArrow(edits, f"conv_id {id_type}, part long, audit string, cost long, edits array<struct<place: long, letters: string, roles: array<string>>>, "
                                                "first int, last int, illegal long"), "edits")


def repaired_turns(turns: DataFrame, solved: DataFrame) -> DataFrame:
    """The repaired conversations' turns: conv_id, place (their order), role and text; what was put in has an empty text."""
    edit = F.col("edit")
    edits = solved.select("conv_id", F.posexplode("edits").alias("at", "edit")).select(
        edit["place"].alias("place"), edit["letters"].alias("letters"), edit["roles"].alias("roles")).where(F.size("roles") > 0)
    made = turns.select("conv_id", "place", "role", "text").join(edits, "place").select("conv_id", "place", "role", "text", "letters", F.posexplode("roles").alias("at", "made"))
    letter = F.substring("letters", F.col("at") + 1, F.lit(1))
    # turns put in behind the last one share its place; their letters are all I
    behind = ~F.col("letters").rlike("[DKR]")
    return made.select("conv_id", F.struct("place", behind.alias("behind"), "at").alias("place"), F.when(letter == "K", F.col("role")).otherwise(F.col("made")).alias("role"),
                       F.when(letter == "I", "").otherwise(F.col("text")).alias("text"))


def text_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and sha256 (lower-case hex) of each repaired conversation, written as lines role:text.

    The turns are hashed one after another, so a long conversation takes its time but no memory.
    """
    lines = repaired.select("conv_id", "place", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "line")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = running = None
        for batch in batches:
            ids, digests = [], []
            for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1)):
                if running is not None and conv_id == current:
                    running.update(b"\n")
                else:
                    if running is not None:
                        ids.append(current)
                        digests.append(running.hexdigest())
                    current, running = conv_id, hashlib.sha256()
                running.update(line.as_py())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field(0).type), pa.array(digests, pa.string())], ["conv_id", "sha256"])
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.field(0).type), pa.array([running.hexdigest()])], ["conv_id", "sha256"])

    return map_texts(ordered, digest, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string")


def conversation_reports(turns: DataFrame, solved: DataFrame) -> DataFrame:
    """What was wrong with each conversation, and how it was repaired: one row for each conv_id.

    gaps counts turn numbers missing between the least and the greatest; blank, duplicate and truncated count turns by their first fault; illegal counts neighbours whose roles
    may not follow each other. cost is that of all edits, audit has a letter for each: Delete, Insert, Keep, Rerole.
    """
    fault = F.shiftright("number", 2)
    by_turn = turns.groupBy("conv_id", "turn").agg(*[F.count_if(fault == code).alias(name) for name, code in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))])
    numbers = by_turn.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"),
                                             *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")])
    stretches = solved.groupBy(F.col("conv_id").alias("of")).agg(F.sort_array(F.collect_list(F.struct("part", "first", "last", "audit"))).alias("s"), F.sum("cost").alias("cost"), F.sum("illegal").alias("illegal"))
    allowed = [f"{a}{b}" for a, b in _FOLLOWS]
    pairs = F.zip_with(F.slice("s", F.lit(1), F.size("s") - 1), F.slice("s", F.lit(2), F.size("s")), lambda a, b: F.concat(a["last"].cast("string"), b["first"].cast("string")))
    across = F.size(F.filter(pairs, lambda pair: ~pair.isin(allowed)))
    return numbers.join(stretches, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", (F.col("illegal") + across).alias("illegal"), "cost", F.array_join("s.audit", "").alias("audit"))


def repair_conversations(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair ``messages`` (conv_id, turn, role, text); returns the repaired turns (``repaired_turns``) and the reports (``conversation_reports``).

    Messages without a conv_id form one conversation. Other columns are ignored, and a conversation without messages is in neither table.
    """
    turns = sorted_turns(messages)
    solved = solve(turns)
    return repaired_turns(turns, solved), conversation_reports(turns, solved)
