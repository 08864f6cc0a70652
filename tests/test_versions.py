"""Versions compared, and bursts in a stream, against plain Python; all rows are made up for the test."""

import random
import tempfile
from collections import defaultdict
from datetime import datetime, timedelta

from reachlens.operators import cleaning
from reachlens.streaming import bursts
from reachlens.streaming import contacts as streams
from tests.small_rows import CONTACT_COLUMNS, contacts_df


def plain_bursts(lines):
    own, out = defaultdict(list), set()
    for debtor, moment, agency in lines:
        own[debtor].append((moment, agency))
    for debtor, contacts in own.items():
        contacts.sort()
        start = 0
        for i in range(1, len(contacts) + 1):
            if i == len(contacts) or contacts[i][0] - contacts[i - 1][0] > timedelta(hours=2):
                if i - start >= 3:
                    out.add((debtor, contacts[start][0], contacts[i - 1][0], i - start, len({a for _, a in contacts[start:i]})))
                start = i
    return out


def test_bursts_do_not_depend_on_arrival(spark):
    pick, lines, rows = random.Random(3), [], []
    for i in range(400):
        moment = datetime(2026, 7, 1) + timedelta(minutes=15 * pick.randint(0, 400))
        debtor, agency, date = f"{pick.randint(1, 9):011d}", pick.choice(("Alfa", "Beta")), moment.strftime("%d/%m/%Y")
        time = pick.choice((moment.strftime("%H:%M"), moment.strftime("%H:%M:%S"), f"{moment.hour}:{moment:%M}", "25:00", None))
        if time not in ("25:00", None):
            lines.append((debtor, moment, agency))
        rows.append(tuple({"month_id": "2026-07", "tax_id": debtor, "date_text": date, "time_text": time, "agency": agency}.get(c) for c in CONTACT_COLUMNS))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for at in range(0, 400, 150):  # the stream is stopped and started again for each delivery
        contacts_df(spark, rows[at: at + 150]).coalesce(1).write.parquet(f"{work}/inbox/{at}")
        for _ in range(2):
            streams.run_to_end(bursts.start_contact_moments(streams.contact_stream(spark, f"{work}/inbox/*", 1), f"{work}/log", f"{work}/checkpoint", snapshot_every=2))
    counts = streams.latest(streams.read_changelog(spark, f"{work}/log", bursts.MOMENT_LOG), bursts.MOMENT_KEYS)
    got = [tuple(r) for r in bursts.contact_bursts(counts).select("tax_id", "first_contact", "last_contact", "contacts", "agencies").collect()]
    batch = bursts.contact_bursts(bursts.contact_moments(cleaning.clean_contacts(contacts_df(spark, rows)))).collect()
    assert len(got) == len(batch) == len(set(got)) and set(got) == plain_bursts(lines)
