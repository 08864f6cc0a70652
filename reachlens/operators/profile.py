"""Per-debtor contact profile of each month: count, latest and most frequent status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens import functions as R

PROFILE_KEYS = ("month_id", "tax_id")


def last_contact_key(order: str = "date", sequence: str | None = None):
    """Total order of a debtor's lines: by date (undated lowest), time, ``sequence`` if given, then code.

    ``sequence`` names a column with the place of each line in the log, for lines of the same minute; a null comes first.
    With the order 'text', date and time are compared as they were delivered, as older reports did: 30/06 comes after 01/07.
    """
    if order == "text":
        moment = [F.concat_ws(" ", R.clean_text("date_text"), R.clean_text("time_text"))]
    elif order == "date":
        moment = [F.col("contact_date"), R.time_key("time_text")]
    else:
        raise ValueError(f"order is 'date' or 'text', not {order!r}")
    return F.struct(*moment, *([F.col(sequence)] if sequence else []), F.col("status_code"))


def contact_profile(contacts: DataFrame, order: str = "date", sequence: str | None = None) -> DataFrame:
    """contact_count, last_status and modal_status per (month_id, tax_id).

    One aggregation with map-side partial results: a debtor holding a large
    share of all lines is combined inside each scan task before the shuffle,
    so the hot key never reaches one task as raw rows. No sort of the log is
    needed for the latest line. Ties of the mode go to the smallest code.
    ``order`` and ``sequence`` are as in last_contact_key.
    """
    return contacts.groupBy(*PROFILE_KEYS).agg(
        F.count(F.lit(1)).alias("contact_count"),
        F.max_by("status_code", last_contact_key(order, sequence)).alias("last_status"),
        F.mode("status_code", deterministic=True).alias("modal_status"),
    )


def contact_counts(contacts: DataFrame) -> DataFrame:
    """Contact lines per month and normalized debtor id, any channel or agency."""
    return contacts.groupBy(*PROFILE_KEYS).agg(F.count(F.lit(1)).alias("contacts"))


def last_status(contacts: DataFrame, order: str = "date", sequence: str | None = None) -> DataFrame:
    """Status code of each debtor's latest line in each month; see last_contact_key for the options."""
    return contacts.groupBy(*PROFILE_KEYS).agg(F.max_by("status_code", last_contact_key(order, sequence)).alias("last_status"))


def modal_status(contacts: DataFrame) -> DataFrame:
    """Most frequent status code per debtor and month, with its number of lines.

    Counted per code first (map-side combined), then the code with the most
    lines wins, the smallest code on a tie.
    """
    per_code = contacts.groupBy(*PROFILE_KEYS, "status_code").agg(F.count(F.lit(1)).alias("n"))
    best = per_code.groupBy(*PROFILE_KEYS).agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("status_code"))).alias("b"))
    return best.select(*PROFILE_KEYS, F.col("b.status_code").alias("modal_status"),
                       (-F.col("b.neg_n")).alias("occurrences"))
