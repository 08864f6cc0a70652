"""Ranks over ranges against a window, and the orders in which a contact can be the latest."""

import pytest
from pyspark.sql import functions as F

from reachlens.operators import cleaning, profile


# Made-up lines of one debtor each: dates over the turn of a month, and several outcomes of one minute.
LINES = [("1", "30/06/2026", "10:00", "recado", 1), ("1", "01/07/2026", "09:00", "promessa de pgto", 2), ("2", "01/07/2026", "9:30", "recado", 3), ("2", "01/07/2026", "10:00", "sms", 4),
         ("3", "02/07/2026", None, "recado", 6), ("3", "02/07/2026", "", "sms", 5), ("3", "02/07/2026", "", "alega pagamento", None), ("4", "2026-07-03", "08:00", "recado", 7), ("4", "sem data", "08:00", "sms", 8)]


@pytest.mark.parametrize("options, latest", [
    ({}, {"1": "PP", "2": "SM", "3": "SM", "4": "RC"}), ({"order": "text"}, {"1": "RC", "2": "RC", "3": "SM", "4": "SM"}),
    ({"sequence": "contact_seq"}, {"1": "PP", "2": "SM", "3": "RC", "4": "RC"}), ({"order": "text", "sequence": "contact_seq"}, {"1": "RC", "2": "RC", "3": "RC", "4": "SM"})])
def test_latest_contact(spark, options, latest):
    raw = spark.createDataFrame(LINES, "tax_id string, date_text string, time_text string, reason string, contact_seq int").withColumns(
        {"month_id": F.lit("2026-07"), **{c: F.lit(None).cast("string") for c in ("action", "reason_type", "situation", "agency")}})
    contacts = cleaning.clean_contacts(raw, keep=("contact_seq",))
    for job in (profile.last_status, profile.contact_profile):
        assert {r.tax_id.lstrip("0"): r.last_status for r in job(contacts, **options).collect()} == latest


def test_unknown_order(spark):
    with pytest.raises(ValueError):
        profile.last_contact_key("time")
