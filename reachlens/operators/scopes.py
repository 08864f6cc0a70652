"""Report scopes: the whole month, and each portfolio agency when there are several.

Metrics are computed once per (month, agency) on pre-aggregated rows and then
rolled up to the scopes, so raw lines are never repartitioned by agency or
day (one agency can hold nearly every account, one day half the contacts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens import config
from reachlens.operators.facts import dimension_dictionary


def report_scopes(portfolio: DataFrame, dictionary: DataFrame | None = None) -> DataFrame:
    """One row per month and scope: (month_id, scope, agency, is_all).

    Scope 'all' exists for every portfolio month; agency scopes exist only in
    months whose portfolio has two or more distinct agency values ('' counts)
    and are named by the agency's dictionary index as text. Agencies seen
    only in the contact log get no scope.
    """
    if dictionary is None:
        dictionary = dimension_dictionary(portfolio, ["agency"])
    agencies = dictionary.where(F.col("dimension") == "agency").select("month_id", "value", "idx")
    per_month = agencies.groupBy("month_id").agg(F.count(F.lit(1)).alias("n_agencies"))
    whole = per_month.select("month_id", F.lit(config.ALL_SCOPE).alias("scope"),
                             F.lit(None).cast("string").alias("agency"), F.lit(True).alias("is_all"))
    split = (agencies.join(per_month.where(F.col("n_agencies") >= 2), "month_id")
             .select("month_id", F.col("idx").cast("string").alias("scope"), F.col("value").alias("agency"),
                     F.lit(False).alias("is_all")))
    return whole.unionByName(split)


def roll_up_to_scopes(by_agency: DataFrame, scopes: DataFrame, keys, measures) -> DataFrame:
    """Roll rows aggregated per (month_id, agency, *keys) up to report scopes.

    ``measures`` are additive columns (counts, sums). A row counts in its
    agency's scope when that agency has one, and always in 'all'. Months
    without portfolio lines have no scope and drop out. Each row is read once
    and given to both of its scopes, so ``by_agency`` isn't computed twice.
    """
    keys = list(keys)
    agency_scopes = scopes.where(~F.col("is_all")).select("month_id", "agency", F.col("scope").alias("agency_scope"))
    whole_scopes = scopes.where(F.col("is_all")).select("month_id", F.col("scope").alias("whole_scope"))
    placed = by_agency.join(whole_scopes, "month_id", "left").join(agency_scopes, ["month_id", "agency"], "left")
    scoped = placed.select("month_id", F.explode(F.array("whole_scope", "agency_scope")).alias("scope"), *keys, *measures)
    return scoped.where(F.col("scope").isNotNull()).groupBy("month_id", "scope", *keys).agg(*[F.sum(m).alias(m) for m in measures])


def scope_grid(scopes: DataFrame, **axes) -> DataFrame:
    """Every scope crossed with fixed small axes (for example aging bands 0..8).

    Built with ``explode(sequence(...))`` on the scope rows, so no join is
    needed to lay out the dense grid that empty cells are filled into.
    """
    grid = scopes.select("month_id", "scope")
    for name, size in axes.items():
        grid = grid.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(size - 1))))
    return grid


def scope_agency_name(scopes: DataFrame) -> DataFrame:
    """Scope names with their agency text ('' for the whole month)."""
    return scopes.select("month_id", "scope", F.coalesce("agency", F.lit("")).alias("agency"))
