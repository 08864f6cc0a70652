"""CSV records out of files that are read line by line, in pieces.

A quoted value may hold line breaks, so whether a line begins a record depends on the quotes in all lines before it. Each line
is therefore summed up by two answers: is a quoted value open behind it if none was open before it, and if one was? Answers of
neighbouring lines combine, so each piece of a file is worked through alone, and its begin is settled afterwards from the pieces before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachlens.operators.sizing import checked_broadcast

# Where a line's reader stands: a quote would open a value, would be a character like others, is inside a quoted value, or has just met a quote there.
_FRESH, _PLAIN, _QUOTED, _QUOTE = range(4)


def open_after(line: Column, open_before: bool) -> Column:
    """1 if a quoted value is open at the end of ``line``, else 0. As usual, '""' in a quoted value is a quote, and a quote opens a value only at its begin."""
    pieces = F.split(line, '"', -1)

    def text(state: Column, piece: Column) -> Column:
        outside = F.when(piece.endswith(","), _FRESH).otherwise(_PLAIN)
        return F.when((piece == "") | (state == _QUOTED), state).otherwise(outside)

    def quote(state: Column) -> Column:
        return F.when(state == _FRESH, _QUOTED).when(state == _PLAIN, _PLAIN).when(state == _QUOTED, _QUOTE).otherwise(_QUOTED)

    begin = text(F.lit(_QUOTED if open_before else _FRESH), pieces[0])
    states = F.aggregate(F.slice(pieces, F.lit(2), F.size(pieces)), begin, lambda state, piece: text(quote(state), piece))
    return F.when(line.contains('"'), (states == _QUOTED).cast("int")).otherwise(int(open_before))


def _with_open_before(rows: DataFrame, piece: list[str], order: list[str], entry: Column) -> DataFrame:
    """Add ``open``, whether a value is open before each row, given ``entry``, the answer for each piece's begin.

    A row either gives the same answer whatever came before it (``closed`` equals ``opened``), keeps what it finds, or turns it round. So the state
    is that of the last row of the first kind, turned round as often as rows since then do so.
    """
    before = Window.partitionBy(*piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    turns = (F.col("closed") > F.col("opened")).cast("int")
    fixed = F.col("closed") == F.col("opened")
    rows = rows.withColumn("turned", F.coalesce(F.sum(turns).over(before), F.lit(0)))
    base = F.when(fixed, (F.col("closed") + F.col("turned")) % 2)
    return rows.withColumn("open", (F.coalesce(F.last(base, ignorenulls=True).over(before), entry) + F.col("turned")) % 2)


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """The records of CSV files: file_path, first (whether it is the file's first one) and line, with the line breaks that quoted values hold.

    ``lines`` has file_path, piece (where a part of the file begins), place (ascending within a piece) and line. Files without a quoted line break stay where they are; only the
    lines of others are shuffled, piece by piece. A value whose quote never closes takes in the rest of its file.
    """
    lines = lines.withColumn("closed", open_after(F.col("line"), False))  # what follows when no value is open
    files = lines.groupBy("file_path").agg(F.min(F.struct("piece", "place")).alias("begin"), F.max("closed").alias("breaks"))
    told = lines.join(checked_broadcast(files), "file_path").withColumn("first", F.struct("piece", "place") == F.col("begin")).drop("begin")
    whole = told.where("breaks = 0").select("file_path", "first", "line")

    broken = told.where("breaks = 1").withColumn("opened", open_after(F.col("line"), True))
    piece = ["file_path", "piece"]
    either = [_with_open_before(broken, piece, ["place"], F.lit(entry)) for entry in (0, 1)]
    # what a whole piece makes of either answer at its begin
    after = F.when(F.col("open") == 0, F.col("closed")).otherwise(F.col("opened"))
    ends = [rows.groupBy(*piece).agg(F.max_by(after, "place").alias(name)) for rows, name in zip(either, ("closed", "opened"))]
    pieces = _with_open_before(ends[0].join(ends[1], piece), ["file_path"], ["piece"], F.lit(0)).select(*piece, F.col("open").alias("entry"))
    known = _with_open_before(broken.join(checked_broadcast(pieces), piece), piece, ["place"], F.col("entry"))

    start = F.when(F.col("open") == 0, F.struct("piece", "place"))
    known = known.withColumn("start", F.last(start, ignorenulls=True).over(Window.partitionBy(*piece).orderBy("place")))
    last = known.groupBy(*piece).agg(F.max("start").alias("last"))
    carried = last.select(*piece, F.last("last", ignorenulls=True).over(Window.partitionBy("file_path").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    known = known.join(checked_broadcast(carried), piece).withColumn("start", F.coalesce("start", "carried"))
    joined = known.groupBy("file_path", "start").agg(F.bool_or("first").alias("first"), F.sort_array(F.collect_list(F.struct("piece", "place", "line"))).alias("lines"))
    return whole.unionByName(joined.select("file_path", "first", F.array_join("lines.line", "\n").alias("line")))
