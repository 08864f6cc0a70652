"""Account facts, dimension dictionaries and the per-account detail export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachlens import config
from reachlens import functions as R
from reachlens.operators.profile import PROFILE_KEYS, contact_profile
from reachlens.operators.sizing import checked_broadcast

FACT_COLUMNS = ("month_id", "tax_id", "name", "person_type", "product_group", "days_overdue", "aging_band",
                "balance", "balance_band", "state", "city", "agency", "contact_count", "last_status",
                "modal_status")

DETAIL_COLUMNS = ("tax_id", "name", "person_type", "days_overdue", "aging_band", "balance", "balance_band",
                  "group_idx", "state_idx", "city", "contact_count", "last_status", "modal_status", "agency_idx")


def account_facts(portfolio: DataFrame, contacts: DataFrame, profile: DataFrame | None = None,
                  aging_bounds=config.AGING_BOUNDS, balance_bounds=config.BALANCE_BOUNDS, keep=()) -> DataFrame:
    """Every cleaned portfolio line with its month's contact profile and bands.

    The log is aggregated to one row per debtor before the join, so the join
    sees one profile row per key whatever the skew of the log; the profile
    side keeps the hash partitioning of its aggregation and only the
    portfolio is shuffled. Lines without contacts get 0, '-', '-'; repeated
    portfolio ids each get the full profile. ``keep`` names further portfolio
    columns to carry through.
    """
    profile = contact_profile(contacts) if profile is None else profile
    joined = portfolio.join(profile, list(PROFILE_KEYS), "left")
    return joined.select(
        *keep, "month_id", "tax_id", "name", "person_type", "product_group", "days_overdue",
        R.aging_band("days_overdue", aging_bounds).alias("aging_band"),
        "balance",
        R.balance_band("balance", balance_bounds).alias("balance_band"),
        "state", "city", "agency",
        F.coalesce("contact_count", F.lit(0).cast("long")).alias("contact_count"),
        F.coalesce("last_status", F.lit(config.NO_STATUS)).alias("last_status"),
        F.coalesce("modal_status", F.lit(config.NO_STATUS)).alias("modal_status"),
    )


def dimension_dictionary(portfolio: DataFrame, dimensions=config.DIMENSIONS) -> DataFrame:
    """Sorted distinct values of each dimension per month, with 0-based indexes.

    Only portfolio values count ('' included). The order is code-point order,
    Spark's binary string order. The window runs over distinct values only.
    """
    stacked = portfolio.select(
        "month_id",
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions]))
        .alias("d"))
    distinct = stacked.select("month_id", F.col("d.dimension").alias("dimension"),
                              F.col("d.value").alias("value")).distinct()
    order = Window.partitionBy("month_id", "dimension").orderBy("value")
    return distinct.withColumn("idx", (F.row_number().over(order) - 1).cast("int"))


def with_dimension_indexes(facts: DataFrame, dictionary: DataFrame | None = None,
                           dimensions=(("product_group", "group_idx"), ("state", "state_idx"),
                                       ("agency", "agency_idx"))) -> DataFrame:
    """Attach the dictionary index of each encoded dimension to every fact line."""
    if dictionary is None:
        dictionary = dimension_dictionary(facts, [d for d, _ in dimensions])
    dictionary = checked_broadcast(dictionary)
    out = facts
    for dim, idx_name in dimensions:
        lookup = dictionary.where(F.col("dimension") == dim).select(
            "month_id", F.col("value").alias(dim), F.col("idx").alias(idx_name))
        out = out.join(lookup, ["month_id", dim], "left")
    return out


def detail_records(facts: DataFrame, dictionary: DataFrame | None = None) -> DataFrame:
    """The 14-field detail record of every portfolio line, with the month.

    The balance is rounded half away from zero to 2 places; its band was
    taken on the unrounded value.
    """
    indexed = with_dimension_indexes(facts, dictionary)
    return indexed.select(
        "month_id", "tax_id", "name", "person_type", "days_overdue", "aging_band",
        F.round("balance", 2).cast("decimal(24,2)").alias("balance"),
        "balance_band", "group_idx", "state_idx", "city", "contact_count", "last_status", "modal_status",
        "agency_idx",
    )


def filter_detail(facts: DataFrame, aging_bands=None, balance_bands=None, person_types=None, states=None,
                  product_groups=None, contact_range=None, dictionary: DataFrame | None = None) -> DataFrame:
    """Detail lines passing every given filter; values of one filter are alternatives.

    ``states`` and ``product_groups`` are values as shown (cleaned text);
    ``contact_range`` is an inclusive (low, high) pair. An omitted filter
    passes everything.
    """
    cond = F.lit(True)
    if aging_bands is not None:
        cond = cond & F.col("aging_band").isin(*aging_bands)
    if balance_bands is not None:
        cond = cond & F.col("balance_band").isin(*balance_bands)
    if person_types is not None:
        cond = cond & F.col("person_type").isin(*person_types)
    if states is not None:
        cond = cond & F.col("state").isin(*states)
    if product_groups is not None:
        cond = cond & F.col("product_group").isin(*product_groups)
    if contact_range is not None:
        cond = cond & F.col("contact_count").between(*contact_range)
    # Indexes come from the whole month, so they are attached before filtering.
    indexed = with_dimension_indexes(facts, dictionary)
    return indexed.where(cond).select("month_id", "tax_id", "aging_band", "balance_band", "person_type",
                                      "state_idx", "group_idx", "contact_count")


def detail_json(detail: DataFrame) -> DataFrame:
    """Each detail record as a positional JSON array, for the month's detail export.

    Every slot is cast to variant first: a plain array would coerce the id
    '012' and the day count to one type and lose the leading zeros.
    """
    slots = [F.col(c).cast("variant") for c in DETAIL_COLUMNS]
    return detail.select("month_id", F.to_json(F.array(*slots)).alias("record"))
