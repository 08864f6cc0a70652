"""Approximate aggregates with mergeable sketches, for dashboards over very large logs.

Distinct debtors per day use HyperLogLog sketches built per (month, agency,
day) and merged up to the report scopes, so the whole-month scope is a
union of agency sketches rather than a second pass over the lines. Balance
quantiles use Spark's approximate percentile with a rank error far below
1% of the band's lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachlens.operators.scopes import report_scopes

# HLL sketch size (log2 of buckets): relative standard error about 1.04 / 2**(K/2) = 0.4%.
HLL_LG_K = 16
# Approximate percentile accuracy: rank error at most 1/ACCURACY of the band's lines.
PERCENTILE_ACCURACY = 10_000
QUANTILES = (0.25, 0.5, 0.75, 0.9)


def contacted_ids_per_day(contacts: DataFrame, scopes: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct debtors per month, scope and contact day."""
    dated = contacts.where(F.col("contact_date").isNotNull())
    sketches = dated.groupBy("month_id", "agency", "contact_date").agg(
        F.hll_sketch_agg("tax_id", lg_k).alias("sketch"))
    agency_scopes = scopes.where(~F.col("is_all")).select("month_id", "agency", "scope")
    whole_scopes = scopes.where(F.col("is_all")).select("month_id", "scope")
    cols = ["month_id", "scope", "contact_date", "sketch"]
    both = (sketches.join(agency_scopes, ["month_id", "agency"]).select(*cols)
            .unionByName(sketches.join(whole_scopes, "month_id").select(*cols)))
    merged = both.groupBy("month_id", "scope", "contact_date").agg(
        F.hll_union_agg("sketch", True).alias("sketch"))
    return merged.select("month_id", "scope", "contact_date",
                         F.hll_sketch_estimate("sketch").alias("distinct_ids"))


def balance_quantiles(facts: DataFrame, quantiles=QUANTILES, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate balance quartiles and 90th percentile per month and aging band, exact line counts."""
    q = F.percentile_approx(F.col("balance").cast("double"), list(quantiles), accuracy)
    out = facts.groupBy("month_id", "aging_band").agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return out.select("month_id", "aging_band", "lines", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def top_reasons(contacts: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent cleaned reasons per month ('' included), ranked.

    Counts are combined map-side per (month, reason), so the shuffle carries
    one row per distinct reason and task; the counts are exact, well inside
    any tolerance an estimate would need.
    """
    counts = contacts.groupBy("month_id", F.col("reason").alias("name")).agg(F.count(F.lit(1)).alias("value"))
    order = Window.partitionBy("month_id").orderBy(F.desc("value"), F.asc("name"))
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("month_id", "rank", "name", "value")
