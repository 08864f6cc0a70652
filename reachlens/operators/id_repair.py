"""Debtor ids in the contact log that match no account because one character is wrong or two neighbours are swapped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlens.operators.journeys import identified
from reachlens.operators.profile import PROFILE_KEYS


def shortened(text: Column) -> Column:
    """The distinct texts that are left when one character of ``text`` is taken out."""
    places = F.sequence(F.lit(1), F.length(text))
    return F.array_distinct(F.transform(places, lambda at: F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text)))))


def one_slip_apart(a: Column, b: Column) -> Column:
    """Whether two texts of one length differ in one character, or by a swap of two neighbouring ones."""
    wrong = F.filter(F.sequence(F.lit(1), F.length(a)), lambda at: F.substring(a, at, F.lit(1)) != F.substring(b, at, F.lit(1)))
    first, second = F.try_element_at(wrong, F.lit(1)), F.try_element_at(wrong, F.lit(2))
    swapped = (second == first + 1) & (F.substring(a, first, F.lit(2)) == F.reverse(F.substring(b, first, F.lit(2))))
    return (F.length(a) == F.length(b)) & ((F.size(wrong) == 1) | ((F.size(wrong) == 2) & swapped))


def propose_accounts(contacts: DataFrame, portfolio: DataFrame) -> DataFrame:
    """For each id in ``contacts`` that no account of its month has: the account that is one slip away, if there is only one.

    Both have month_id and the cleaned tax_id. Two ids that are one slip apart have a shortened text in common, so only ids that share one are
    compared; as an id has few neighbours, no such text is common. Returns month_id, tax_id, proposed_id and contact_lines.
    """
    accounts = identified(portfolio).select(*PROFILE_KEYS).distinct()
    unknown = identified(contacts).groupBy(*PROFILE_KEYS).agg(F.count("*").alias("contact_lines")).join(accounts, list(PROFILE_KEYS), "left_anti")
    known = accounts.select("month_id", F.col("tax_id").alias("proposed_id"), F.explode(shortened(F.col("tax_id"))).alias("shortened"))
    near = (unknown.withColumn("shortened", F.explode(shortened(F.col("tax_id")))).join(known, ["month_id", "shortened"])
            .where(one_slip_apart(F.col("tax_id"), F.col("proposed_id"))))
    found = near.groupBy(*PROFILE_KEYS).agg(F.first("contact_lines").alias("contact_lines"), F.min("proposed_id").alias("proposed_id"), F.max("proposed_id").alias("last"))
    return found.where("proposed_id = last").select(*PROFILE_KEYS, "proposed_id", "contact_lines")
