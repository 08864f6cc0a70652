"""Conversations as training text: one template, attachments as placeholders, a mask for the loss.

A message is a list of typed parts. Text is escaped, so that no message can end its turn or begin another; an image,
audio clip or document becomes a placeholder in its place, with a reference to the attachment and
the number of tokens that a model will put there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAY, END = "<|turn|>", "<|say|>", "<|end|>"
# Beginnings of control strings, of this template and of common ones: "<|", "<s>", "</s>", "[INST]", "[/INST]". A backslash goes after the first character.
_CONTROL = r"\||/?s>|/?INST\]"
PARTS_TYPE = "array<struct<kind: string, text: string, ref: string, units: double>>"

# Tokens by unit: an image's tile of 512 x 512 points, a second of audio, a document's page.
TOKENS_PER_UNIT = {"image": 256.0, "audio": 25.0, "document": 600.0}


def escape(text: Column) -> Column:
    """``text`` without control strings; ``unescape`` gives it back exactly."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_CONTROL})", r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)\\({_CONTROL})", "$1$2$3")


def text_parts(text: Column) -> Column:
    """A plain text as a message of one part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("double").alias("units"))).cast(PARTS_TYPE)


def visit_parts(parts: Column) -> tuple[Column, Column]:
    """The content that the parts make in order, and an array of what is attached: kind, ref, tokens.

    A part of no known kind is left out; a null text is empty. An attachment of unknown size counts one unit.
    Texts without an attachment between them are escaped as one, or a control string could be made of several.
    """
    def cost(part: Column) -> Column:
        each = F.coalesce(*[F.when(part["kind"] == kind, F.lit(value)) for kind, value in TOKENS_PER_UNIT.items()])
        return F.ceil(each * F.coalesce(part["units"], F.lit(1.0)))

    known = F.filter(parts, lambda part: part["kind"].isin("text", *TOKENS_PER_UNIT))
    cuts = F.filter(F.transform(known, lambda part, at: F.when(part["kind"] != "text", at)), lambda at: at.isNotNull())
    texts = F.transform(known, lambda part: F.coalesce(part["text"], F.lit("")))
    runs = F.zip_with(F.concat(F.array(F.lit(0)), F.transform(cuts, lambda at: at + 1)), F.concat(cuts, F.array(F.size(known))),
                      lambda first, end: escape(F.array_join(F.slice(texts, first + 1, end - first), "")))
    marks = F.transform(F.filter(known, lambda part: part["kind"] != "text"), lambda part: F.concat(F.lit("<|"), part["kind"], F.lit("|>")))
    shown = F.zip_with(runs, F.concat(marks, F.array(F.lit(""))), lambda run, mark: F.concat(run, mark))
    attached = F.transform(F.filter(parts, lambda part: part["kind"].isin(*TOKENS_PER_UNIT)),
                           lambda part: F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"), cost(part).alias("tokens")))
    return F.coalesce(F.array_join(shown, ""), F.lit("")), F.coalesce(attached, F.array())


def format_conversations(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One formatted text per conversation, from messages with conv_id, turn, role and parts.

    Returns conv_id, formatted, turns (where each turn begins and, if its role is ``learned_role``, where its content lies:
    start, loss_start, loss_end in code points, null outside the loss), attachments (turn, kind, ref, tokens) and
    attachment_tokens. Turns are ordered by turn, then by role and content where turns tie, a null first; a null role is empty, and messages without a conv_id form one conversation.
    Offsets are running sums over a conversation's sorted rows, so a long conversation costs no more a turn than a short one.
    """
    content, attached = visit_parts(F.col("parts"))
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(TURN), escape(role), F.lit(SAY))
    rows = messages.select("conv_id", "turn", role.alias("role"), head.alias("head"), content.alias("content"), attached.alias("attached"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    size = F.length("head") + F.length("content") + len(END)
    rows = rows.withColumns({"place": F.row_number().over(order), "stop": F.sum(size.cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0))})
    start = F.col("stop") - size
    learned = F.col("role") == learned_role
    turn = F.struct("place", F.concat("head", "content", F.lit(END)).alias("text"), start.alias("start"),
                    F.when(learned, start + F.length("head")).alias("loss_start"), F.when(learned, F.col("stop") - len(END)).alias("loss_end"),
                    F.transform("attached", lambda a: F.struct(F.col("turn").alias("turn"), a["kind"].alias("kind"), a["ref"].alias("ref"), a["tokens"].alias("tokens"))).alias("attached"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("t"))
    return whole.select(
        "conv_id", F.array_join("t.text", "").alias("formatted"),
        F.transform("t", lambda x: F.struct(x["start"].alias("start"), x["loss_start"].alias("loss_start"), x["loss_end"].alias("loss_end"))).alias("turns"),
        F.flatten("t.attached").alias("attachments"),
        F.aggregate(F.flatten("t.attached"), F.lit(0).cast("long"), lambda total, a: total + a["tokens"]).alias("attachment_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of role, text (both unescaped) and body, the text as it stands there with its head."""
    # what follows the last end mark is empty
    pieces = F.split(formatted, r"<\|end\|>")
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)
    return F.transform(pieces, lambda body: F.struct(
        unescape(F.substring_index(F.substring(body, F.lit(len(TURN) + 1), F.length(body)), SAY, 1)).alias("role"),
        unescape(F.regexp_replace(body, r"(?s)^.*?<\|say\|>", "")).alias("text"), body.alias("body")))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and read back what the formatted texts say.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed for each turn), loss_chars and loss_sha256
    (of the text under the loss mask), and formatted_chars.
    """
    formatted = format_conversations(conversations.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    read = formatted.select("conv_id", "turns", F.length("formatted").cast("long").alias("formatted_chars"), read_turns(F.col("formatted")).alias("read"))
    said = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    under = F.zip_with("turns", "read", lambda at, t: F.coalesce(unescape(F.substring(
        t["body"], (at["loss_start"] - at["start"] + 1).cast("int"), (at["loss_end"] - at["loss_start"]).cast("int"))), F.lit("")))
    loss = read.select("conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
                       F.array_join(under, "").alias("loss"), "formatted_chars")
    return loss.select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
