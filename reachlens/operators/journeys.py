"""Debtors followed over attempts and months: promises, silence, ageing, and the hours at which calls succeed.

The log is always reduced to one row per debtor and month before it meets another table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachlens import config
from reachlens import functions as R
from reachlens.operators.cleaning import clean_portfolio
from reachlens.operators.profile import PROFILE_KEYS, contact_profile
from reachlens.operators.scopes import roll_up_to_scopes
from reachlens.session import materialize

MONEY_TOTAL = "decimal(38,6)"
PROMISE = "PP"
LEFT_PORTFOLIO = -1  # stands for a band where a debtor has no portfolio line any more


def identified(rows: DataFrame) -> DataFrame:
    """Rows whose debtor id isn't missing."""
    return rows.where(F.col("tax_id") != config.MISSING_TAX_ID)


def debtor_months(portfolio_raw: DataFrame) -> DataFrame:
    """One row per debtor and portfolio month: total balance, greatest days overdue, and the month's place among all months.

    Exactly repeated raw lines count once.
    """
    lines = identified(clean_portfolio(portfolio_raw.distinct()))
    debtors = lines.groupBy(*PROFILE_KEYS).agg(F.sum("balance").cast(MONEY_TOTAL).alias("balance"), F.max("days_overdue").alias("days_overdue"))
    months = portfolio_raw.select("month_id").distinct()  # a handful of rows
    places = months.select("month_id", F.row_number().over(Window.orderBy("month_id")).alias("place"), F.lead("month_id").over(Window.orderBy("month_id")).alias("next_month_id"))
    return debtors.join(F.broadcast(places), "month_id")


def _with_next(debtors: DataFrame) -> DataFrame:
    """Debtors of every month but the last, beside the same debtor's next month if it is still there."""
    after = debtors.select("tax_id", (F.col("place") - 1).alias("place"), F.col("balance").alias("next_balance"), F.col("days_overdue").alias("next_days"))
    return debtors.where("next_month_id IS NOT NULL").join(after, ["tax_id", "place"], "left")


def promise_follow_up(portfolio_raw: DataFrame, contacts: DataFrame) -> DataFrame:
    """Debtors whose latest or most frequent status was a promise, and where they stand in the next month."""
    promised = contact_profile(contacts).where((F.col("last_status") == PROMISE) | (F.col("modal_status") == PROMISE)).drop("contact_count")
    return _with_next(debtor_months(portfolio_raw)).join(promised, list(PROFILE_KEYS)).select(
        "month_id", "next_month_id", "tax_id", "last_status", "modal_status", "balance", F.col("next_balance").isNotNull().alias("still_present"),
        "next_balance", (F.col("next_balance") - F.col("balance")).cast(MONEY_TOTAL).alias("balance_change"))


def uncontacted_streak(portfolio_raw: DataFrame, contacts: DataFrame, shortest: int = 2) -> DataFrame:
    """Runs of ``shortest`` or more consecutive portfolio months in which a debtor got no contact, with the latest balance."""
    debtors = debtor_months(portfolio_raw)
    own = Window.partitionBy("tax_id")
    missed = (debtors.withColumn("current_balance", F.max_by("balance", "place").over(own))
              .join(contacts.select(*PROFILE_KEYS).distinct().withColumn("contacted", F.lit(True)), list(PROFILE_KEYS), "left").where("contacted IS NULL"))
    runs = missed.withColumn("run", F.col("place") - F.row_number().over(own.orderBy("place")))  # equal for consecutive places
    return (runs.groupBy("tax_id", "run").agg(
        F.min("month_id").alias("first_month"), F.max("month_id").alias("last_month"), F.count("*").cast("int").alias("months_missed"),
        F.bool_or(F.col("next_month_id").isNull()).alias("ongoing"), F.first("current_balance").alias("current_balance"))
        .where(F.col("months_missed") >= shortest).drop("run"))


def attempts_to_first_promise(contacts: DataFrame) -> DataFrame:
    """How many dated attempts debtors got before their first promise of the month, by the agency that got the promise.

    Attempts are counted by moment first, so a debtor with a large share of the log is reduced before it is sorted.
    """
    moment = F.struct("contact_date", R.time_key("time_text").alias("time"))
    promise = F.when(F.col("status_code") == PROMISE, F.col("agency"))
    moments = (identified(contacts).where("contact_date IS NOT NULL").groupBy(*PROFILE_KEYS, moment.alias("moment"))
               .agg(F.count("*").alias("lines"), F.min(promise).alias("agency")))
    ordered = Window.partitionBy(*PROFILE_KEYS).orderBy("moment").rowsBetween(Window.unboundedPreceding, -1)
    before = moments.withColumn("attempts", F.coalesce(F.sum("lines").over(ordered), F.lit(0).cast("long"))).where("agency IS NOT NULL")
    first = before.groupBy(*PROFILE_KEYS).agg(F.min_by(F.struct("agency", "attempts"), "moment").alias("first"))
    return first.groupBy("month_id", "first.agency", "first.attempts").agg(F.count("*").alias("debtors"))


def contact_hours(contacts: DataFrame, scopes: DataFrame) -> DataFrame:
    """Contacts by weekday, hour and phone outcome per month and scope; digital and other contacts have the outcome 'other'."""
    time = R.time_key("time_text")
    timed = contacts.where(R.contact_moment("contact_date", time).isNotNull())
    counts = timed.groupBy("month_id", "agency", F.weekday("contact_date").alias("weekday"), F.substring(time, 1, 2).cast("int").alias("hour"),
                           "is_phone", F.when(F.col("is_phone"), F.col("status_code")).otherwise("other").alias("outcome")).agg(F.count("*").alias("lines"))
    rolled = roll_up_to_scopes(counts, scopes, ["weekday", "hour", "is_phone", "outcome"], ["lines"])
    calls = F.sum(F.when(F.col("is_phone"), F.col("lines"))).over(Window.partitionBy("month_id", "scope", "weekday", "hour"))
    return rolled.select("month_id", "scope", "weekday", "hour", "outcome", "lines", F.when(F.col("is_phone"), F.col("lines") / calls).alias("phone_share"))


def aging_roll_rates(portfolio_raw: DataFrame, contacts: DataFrame) -> DataFrame:
    """Share of debtors that move from one aging band to another by the next month, contacted and uncontacted ones apart."""
    contacted = contacts.select(*PROFILE_KEYS).distinct().withColumn("seen", F.lit(True))
    moves = _with_next(debtor_months(portfolio_raw)).join(contacted, list(PROFILE_KEYS), "left").select(
        "month_id", F.col("seen").isNotNull().alias("contacted"), R.aging_band("days_overdue").alias("from_band"),
        F.when(F.col("next_days").isNull(), LEFT_PORTFOLIO).otherwise(R.aging_band("next_days")).cast("int").alias("to_band"), "balance")
    counts = moves.groupBy("month_id", "contacted", "from_band", "to_band").agg(F.count("*").alias("debtors"), F.sum("balance").cast(MONEY_TOTAL).alias("balance"))
    return counts.withColumn("rate", F.col("debtors") / F.sum("debtors").over(Window.partitionBy("month_id", "contacted", "from_band")))


def anonymous_detail(facts: DataFrame, secret: str) -> DataFrame:
    """Account facts for sharing: no id, name, city or exact balance, and a keyed surrogate for each debtor.

    The surrogate is an HMAC-SHA256 of the id. Whoever knows all ids but not the secret can't tell whose it is, and it stays the same from run to run.
    """
    if not secret:
        raise ValueError("a secret is needed, or the surrogates could be traced back by trying all ids")
    key = secret.encode()
    if len(key) > 64:  # a longer one is hashed first, as HMAC has it
        key = hashlib.sha256(key).digest()
    padded = [bytearray(b ^ pad for b in key.ljust(64, b"\0")) for pad in (0x36, 0x5C)]
    # a table's rows don't appear in query plans and event logs, as literals would
    keys = facts.sparkSession.createDataFrame([padded], "inner_key binary, outer_key binary")
    inner, outer = (keys.select(name).scalar() for name in keys.columns)
    digest = F.unhex(F.sha2(F.concat(inner, F.col("tax_id").cast("binary")), 256))
    return facts.select("month_id", F.sha2(F.concat(outer, digest), 256).alias("debtor_key"), "person_type", "product_group", "aging_band",
                        "balance_band", "state", "contact_count", "last_status", "modal_status")


def promise_propensity(portfolio_raw: DataFrame, contacts: DataFrame, weight: int = 50) -> DataFrame:
    """Chance that a debtor of the latest month promises to pay in it, learned from the months before.

    Debtors are grouped by habit: how many contacts they got a month so far, and whether they ever promised. A group's chance is
    its share of promises in earlier months, drawn to the overall share as if ``weight`` more debtors had behaved like
    all others. The latest month's contacts only tell, in ``promised``, what came true. Without earlier months every score is 0.
    """
    monthly = contacts.groupBy(*PROFILE_KEYS).agg(F.count("*").alias("lines"), F.bool_or(F.col("status_code") == PROMISE).alias("promised"))
    rows = debtor_months(portfolio_raw).join(monthly, list(PROFILE_KEYS), "left").select(
        "month_id", "tax_id", "place", "next_month_id", F.coalesce("lines", F.lit(0)).alias("lines"), F.coalesce("promised", F.lit(False)).alias("promised"))
    before = Window.partitionBy("tax_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    level = F.least(F.round(2 * F.log2(1 + F.avg("lines").over(before))), F.lit(12)).cast("int")
    rows = rows.withColumn("habit", F.coalesce(level + F.when(F.bool_or("promised").over(before), 100).otherwise(0), F.lit(-1)))
    habits = materialize(rows.where("next_month_id IS NOT NULL").groupBy("habit").agg(F.count("*").alias("n"), F.count_if("promised").alias("kept")), "habits")
    n, kept = habits.agg(F.sum("n"), F.sum("kept")).first()
    overall = kept / n if n else 0.0
    chances = habits.select("habit", ((F.col("kept") + weight * overall) / (F.col("n") + weight)).alias("chance"))
    latest = rows.where("next_month_id IS NULL").join(F.broadcast(chances), "habit", "left")  # a few dozen habits
    return latest.select("month_id", "tax_id", F.coalesce("chance", F.lit(overall)).alias("score"), "promised")
