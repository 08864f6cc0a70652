"""Debtor journeys against a plain-Python reading of the same cleaned lines."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from reachlens import functions as R
from reachlens.operators import cleaning, facts, journeys
from reachlens.plans import report
from tests.small_rows import contacts_df, portfolio_df

MISSING = "00000000000"


@pytest.fixture(scope="module")
def plain(spark, sf0001):
    """Cleaned rows of the smallest folder as Python objects."""
    m = report.MonthInputs.load(spark, sf0001)
    contacts = m.contacts.withColumn("time", R.time_key("time_text")).collect()
    status = {(r.month_id, r.tax_id): (r.last_status, r.modal_status) for r in m.facts.collect()}
    balance, days = defaultdict(Decimal), {}
    for r in cleaning.clean_portfolio(m.portfolio_raw.distinct()).collect():
        if r.tax_id != MISSING:
            balance[r.month_id, r.tax_id] += r.balance
            days[r.month_id, r.tax_id] = max(days.get((r.month_id, r.tax_id), -10**9), r.days_overdue)
    return contacts, status, balance, days, sorted({r.month_id for r in m.portfolio.select("month_id").distinct().collect()})


def test_promise_follow_up(spark, sf0001, plain):
    _, status, balance, _, months = plain
    want = set()
    for (month, debtor), owed in balance.items():
        if "PP" in status[month, debtor] and month != months[-1]:
            after = balance.get((months[months.index(month) + 1], debtor))
            want.add((month, months[months.index(month) + 1], debtor, *status[month, debtor], owed, after is not None, after, None if after is None else after - owed))
    assert want and {tuple(r) for r in report.promise_follow_up(spark, sf0001).collect()} == want


def test_uncontacted_streak(spark, sf0001, plain):
    contacts, _, balance, _, months = plain
    seen, want = {(r.month_id, r.tax_id) for r in contacts}, set()
    for debtor in {d for _, d in balance}:
        run = []
        for month in [*months, None]:
            if (month, debtor) in balance and (month, debtor) not in seen:
                run.append(month)
                continue
            if len(run) >= 2:
                latest = max(m for m, d in balance if d == debtor)
                want.add((debtor, run[0], run[-1], len(run), run[-1] == months[-1], balance[latest, debtor]))
            run = []
    got = report.uncontacted_streak(spark, sf0001).select("tax_id", "first_month", "last_month", "months_missed", "ongoing", "current_balance")
    assert want and {tuple(r) for r in got.collect()} == want


def test_attempts_to_first_promise(spark, sf0001, plain):
    lines = defaultdict(list)
    for r in plain[0]:
        if r.contact_date and r.tax_id != MISSING:
            lines[r.month_id, r.tax_id].append(((r.contact_date, r.time), r))
    want = Counter()
    for (month, _), own in lines.items():
        promises = [(moment, r.agency) for moment, r in own if r.status_code == "PP"]
        if promises:
            moment, agency = min(promises)
            want[month, agency, sum(other < moment for other, _ in own)] += 1
    assert want and {tuple(r)[:3]: r.debtors for r in report.attempts_to_first_promise(spark, sf0001).collect()} == want


def test_aging_roll_rates(spark, sf0001, plain):
    contacts, _, balance, days, months = plain
    band = {r.d: r.b for r in spark.createDataFrame([(d,) for d in set(days.values())], "d int").select("d", R.aging_band("d").alias("b")).collect()}
    seen, want, owed = {(r.month_id, r.tax_id) for r in contacts}, Counter(), Counter()
    for month, debtor in balance:
        if month != months[-1]:
            after = days.get((months[months.index(month) + 1], debtor))
            key = month, (month, debtor) in seen, band[days[month, debtor]], -1 if after is None else band[after]
            want[key] += 1
            owed[key] += balance[month, debtor]
    got = report.aging_roll_rates(spark, sf0001).collect()
    assert {tuple(r)[:4]: r.debtors for r in got} == want and {tuple(r)[:4]: r.balance for r in got} == owed
    assert all(abs(r.rate - r.debtors / sum(n for k, n in want.items() if k[:3] == tuple(r)[:3])) < 1e-9 for r in got)


def test_contact_hours_add_up(spark, sf0001):
    m = report.MonthInputs.load(spark, sf0001)
    rows = report.contact_hours(spark, sf0001).collect()
    timed = m.contacts.withColumn("t", R.time_key("time_text")).where("contact_date IS NOT NULL").where("t RLIKE '^[0-2][0-9]:[0-5][0-9]'").count()
    assert sum(r.lines for r in rows if r.scope == "all") == timed
    shares = defaultdict(float)
    for r in rows:
        assert 0 <= r.weekday <= 6 and 0 <= r.hour <= 23 and (r.phone_share is None) == (r.outcome == "other")
        shares[r.month_id, r.scope, r.weekday, r.hour] += r.phone_share or 0
    assert all(abs(s - 1) < 1e-9 or s == 0 for s in shares.values())


def test_anonymous_detail(spark):
    import hashlib
    import hmac
    own = facts.account_facts(cleaning.clean_portfolio(portfolio_df(spark)), cleaning.clean_contacts(contacts_df(spark)))
    ids = [r.tax_id for r in own.collect()]
    for secret in ("made up", "long " * 30):
        keys = [r.debtor_key for r in journeys.anonymous_detail(own, secret).collect()]
        assert keys == [hmac.new(secret.encode(), i.encode(), hashlib.sha256).hexdigest() for i in ids]
    with pytest.raises(ValueError):
        journeys.anonymous_detail(own, "")


def test_secret_is_in_no_plan(spark):
    own = facts.account_facts(cleaning.clean_portfolio(portfolio_df(spark)), cleaning.clean_contacts(contacts_df(spark)))
    secret = b"made up and easy to find"
    rows = journeys.anonymous_detail(own, secret.decode())
    assert rows.collect()
    plans = rows._jdf.queryExecution().toString() + rows._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen"))
    for pad in (0, 0x36, 0x5C):
        padded = bytes(b ^ pad for b in secret)
        assert padded.hex() not in plans.lower() and padded.hex(" ") not in plans.lower() and padded.decode("latin-1") not in plans


def test_promise_propensity(spark, sf001):
    """Promised debtors rank higher, scores beat the constant share, and the latest month's contacts don't matter."""
    m = report.MonthInputs.load(spark, sf001)
    rows = journeys.promise_propensity(m.portfolio_raw, m.contacts).collect()
    month = rows[0].month_id
    yes, no = ([r.score for r in rows if r.promised == kind] for kind in (True, False))
    assert sum((a > b) + (a == b) / 2 for a in yes for b in no) >= 0.6 * len(yes) * len(no)
    seen = m.contacts.where(f"month_id < '{month}' AND status_code = 'PP'").join(m.portfolio, ["month_id", "tax_id"]).where(f"tax_id != '{MISSING}'")
    share = seen.select("month_id", "tax_id").distinct().count() / m.portfolio.where(f"month_id < '{month}' AND tax_id != '{MISSING}'").select("month_id", "tax_id").distinct().count()
    assert sum((r.score - r.promised) ** 2 for r in rows) < sum((share - r.promised) ** 2 for r in rows)
    without = journeys.promise_propensity(m.portfolio_raw, m.contacts.where(f"month_id != '{month}'")).collect()
    assert {r.tax_id: round(r.score, 12) for r in without} == {r.tax_id: round(r.score, 12) for r in rows} and not any(r.promised for r in without)
