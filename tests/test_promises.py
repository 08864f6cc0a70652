"""Promise and id repair jobs against a plain-Python reading of the same cleaned lines."""

import calendar
import math
from collections import Counter, defaultdict
from datetime import date
from statistics import mean

import pytest
from pyspark.sql import functions as F

from reachlens import functions as R
from reachlens.operators import cleaning, id_repair
from reachlens.plans import report
from reachlens.sources import tables

MISSING = "00000000000"


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, sf0001, odd_dir):
    return sf0001 if request.param == "small" else odd_dir


@pytest.fixture(scope="module")
def lines(spark, folder):
    """Portfolio and contact lines of the first creditor, cleaned."""
    m = report.MonthInputs.load(spark, folder)
    contacts = m.contacts.withColumn("time", R.time_key("time_text")).collect()
    return [r for r in m.portfolio.collect() if r.tax_id != MISSING], [r for r in contacts if r.tax_id != MISSING]


def test_promise_attribution(spark, folder, lines):
    moments = defaultdict(lambda: defaultdict(list))
    for r in lines[1]:
        if r.contact_date:
            channel = {(True, True): "both", (True, False): "digital", (False, True): "phone", (False, False): "other"}[r.is_digital, r.is_phone]
            moments[r.tax_id][r.contact_date, r.time].append((channel, r.status_code == "PP"))
    want = set()
    for debtor, own in moments.items():
        before = None
        for moment in sorted(own):
            if any(promised for _, promised in own[moment]):
                want.add((debtor, *moment, min(own[before])[0] if before else "none", (moment[0] - before[0]).days if before else None))
            before = moment
    got = [tuple(r) for r in report.promise_attribution(spark, folder).collect()]
    assert want and len(got) == len(set(got)) and set(got) == want


def test_time_to_promise(spark, folder, lines):
    months, promised = defaultdict(dict), defaultdict(list)
    for r in lines[0]:
        year, month = map(int, r.month_id.split("-"))
        months[r.tax_id][year * 12 + month - 1] = max(r.days_overdue, months[r.tax_id].get(year * 12 + month - 1, -math.inf))
    for r in lines[1]:
        if r.contact_date and r.status_code == "PP":
            promised[r.tax_id].append(r.contact_date)
    leaves = defaultdict(list)
    for debtor, own in months.items():
        last = min(own)
        while last + 1 in own:
            last += 1
        begin, end = date(min(own) // 12, min(own) % 12 + 1, 1), date(last // 12, last % 12 + 1, calendar.monthrange(last // 12, last % 12 + 1)[1])
        kept = [d for d in promised[debtor] if begin <= d <= end]
        band = sum(own[min(own)] > bound for bound in (30, 60, 90, 120, 150, 180, 360, 720))
        leaves[band].append(((min(kept, default=end) - begin).days, bool(kept)))
    want = {}
    for band, own in leaves.items():
        left = 1.0
        for day, n in sorted(Counter(d for d, kept in own if kept).items()):
            at_risk = sum(d >= day for d, _ in own)
            left *= 1 - n / at_risk
            want[band, day] = (at_risk, n, pytest.approx(1 - left))
    assert want and {(r.aging_band, r.day): tuple(r)[2:] for r in report.time_to_promise(spark, folder).collect()} == want


def test_call_list(spark, folder, lines):
    rows = report.call_list(spark, folder).collect()
    latest, before = sorted({r.month_id for r in lines[0]})[:-3:-1]
    score = {r.tax_id: r.score for r in report.promise_propensity(spark, folder).collect()}
    held, days = defaultdict(set), defaultdict(list)
    for r in lines[0]:
        if r.month_id == latest:
            held[r.agency].add(r.tax_id)
    for r in cleaning.clean_contacts(tables.read_contacts(spark, folder)).where((F.col("month_id") == before) & F.col("is_phone") & F.col("contact_date").isNotNull()).collect():
        days[r.agency].append(r.contact_date)
    want = set()
    for agency, debtors in held.items():
        calls = len(days[agency]) // len(set(days[agency])) if days[agency] else 0
        want |= {(latest, agency, d, score[d], calls, i < calls) for i, d in enumerate(sorted(debtors, key=lambda d: (-score[d], d)))}
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want and any(r.on_list for r in rows)


def test_agency_handover(spark, folder):
    raw = tables.read_table(spark, folder, "transfer_portfolio")
    debtors, months = defaultdict(lambda: (set(), [])), sorted({r.month_id for r in raw.select("month_id").distinct().collect()})
    for r in cleaning.clean_portfolio(raw.withColumn("given", F.col("agency").isNotNull()), keep=("given",)).collect():
        if r.tax_id != MISSING:
            names, overdue = debtors[r.month_id, r.tax_id]
            overdue.append(r.days_overdue)
            if r.given and r.agency:
                names.add(r.agency)
    seen, kept = set(), set()
    for r in cleaning.clean_contacts(tables.read_table(spark, folder, "transfer_contacts")).collect():
        seen.add((r.month_id, r.tax_id))
        if r.status_code == "PP":
            kept.add((r.month_id, r.tax_id))
    moved, peers = defaultdict(list), defaultdict(list)
    for (month, debtor), (names, overdue) in debtors.items():
        if month == months[-1]:
            continue
        after = months[months.index(month) + 1]
        others = debtors[after, debtor][0] if (after, debtor) in debtors else set()
        if len(names) == len(others) == 1:
            stratum = month, *names, sum(max(overdue) > bound for bound in (30, 60, 90, 120, 150, 180, 360, 720))
            rates = [(m, debtor) in table for table in (seen, kept) for m in (month, after)]
            if names == others:
                peers[stratum].append((rates[1], rates[3]))
            else:
                moved[month, after, *names, *others].append((stratum, rates))
    want = {}
    for key, own in moved.items():
        like = [peers[s] for s, _ in own if s in peers]
        expected = [pytest.approx(mean(mean(p[i] for p in group) for group in like)) if like else None for i in (0, 1)]
        want[key] = (len(own), *[pytest.approx(mean(rates[i] for _, rates in own)) for i in range(4)], len(like), *expected)
    assert want and {tuple(r)[:4]: tuple(r)[4:] for r in report.agency_handover(spark, folder).collect()} == want


def one_slip(a, b):
    wrong = [i for i in range(len(a)) if a[i] != b[i]]
    return len(wrong) == 1 or len(wrong) == 2 and wrong[1] == wrong[0] + 1 and a[wrong[0]] == b[wrong[1]] and a[wrong[1]] == b[wrong[0]]


def all_pairs(contacts, accounts):
    out, known = set(), defaultdict(set)
    for month, account in accounts:
        known[month].add(account)
    for (month, debtor), n in Counter(contacts).items():
        near = [a for a in known[month] if len(a) == len(debtor) and one_slip(a, debtor)]
        if debtor not in known[month] and debtor != MISSING and len(near) == 1:
            out.add((month, debtor, near[0], n))
    return out


def test_repaired_ids_equal_a_comparison_of_all_pairs(spark, folder):
    ids = [[(r.month_id, r.tax_id) for r in tables.read_table(spark, folder, f"transfer_{name}").select("month_id", R.normalize_tax_id("tax_id").alias("tax_id")).collect()]
           for name in ("contacts", "portfolio")]
    want = all_pairs(ids[0], [x for x in ids[1] if x[1] != MISSING])
    assert want and {tuple(r) for r in report.repaired_contact_ids(spark, folder).collect()} == want


def test_ids_with_repeated_digits_and_several_candidates(spark):
    # made-up ids
    accounts = [("m", x) for x in ("11111111112", "12121212121", "90000000000", "00000000009", "55555555555", "55555555555555", "123456789012")]
    contacts = [("m", x) for x in ("11111111121", "21121212121", "12121212120", "12121212120", "00000000090", "55555555554", "5555555555555", "123456789021", "11111111122", "99999999999")] + [("n", "11111111121")]
    frames = [spark.createDataFrame(x, "month_id string, tax_id string") for x in (contacts, accounts)]
    assert {tuple(r) for r in id_repair.propose_accounts(*frames).collect()} == all_pairs(contacts, accounts)
