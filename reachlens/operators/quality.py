"""Publishing gate and data-quality checks of the monthly inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens import functions as R


def gate_verdict(accounts, contacted):
    """'error' on an empty portfolio, 'warning' under half contacted, else 'pass'."""
    a, c = F.col(accounts) if isinstance(accounts, str) else accounts, F.col(contacted) if isinstance(contacted, str) else contacted
    return (F.when(F.coalesce(a, F.lit(0)) == 0, F.lit("error"))
            .when(c * 2 < a, F.lit("warning"))
            .otherwise(F.lit("pass")))


def quality_gate(facts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per month of either input: accounts, contacted, coverage and the publishing verdict.

    A month seen only in the contact log has 0 accounts and is an error.
    """
    cov = facts.groupBy("month_id").agg(F.count(F.lit(1)).alias("accounts"),
                                        F.count_if(F.col("contact_count") > 0).alias("contacted"))
    months = facts.select("month_id").unionByName(contacts.select("month_id")).distinct()
    out = months.join(cov, "month_id", "left").select(
        "month_id",
        F.coalesce("accounts", F.lit(0).cast("long")).alias("accounts"),
        F.coalesce("contacted", F.lit(0).cast("long")).alias("contacted"))
    return out.select("month_id", "accounts", "contacted",
                      R.coverage_pct("contacted", "accounts", empty=None).alias("coverage_pct"),
                      gate_verdict("accounts", "contacted").alias("verdict"))
