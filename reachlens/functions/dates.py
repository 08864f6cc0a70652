"""Contact dates and times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reachlens.functions.text import as_col, strip

# Accepted date layouts, tried in this order: (shape, separator, places of year, month and day, first digits of the year).
# Day and month take one or two digits; a year of two digits means 20yy.
DATE_LAYOUTS = (
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "/", (3, 2, 1), ""),
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "-", (1, 2, 3), ""),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "-", (3, 2, 1), ""),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$", "/", (3, 2, 1), "20"),
)


def parse_contact_date(c: Column | str, stripped: bool = False) -> Column:
    """Calendar date of a raw date text, or null when undated.

    The whole stripped text must have one of the accepted layouts and name a
    real day; a time suffix, '31/02/2026', '' and null give null. The parts are
    put in the order of a date literal and cast, which takes less time than a
    date pattern and doesn't depend on the session's time parser policy.
    ``stripped`` tells that the text was stripped before.
    """
    s = as_col(c) if stripped else strip(c)
    out = None
    for shape, separator, places, century in DATE_LAYOUTS:
        parts = [F.substring_index(F.substring_index(s, separator, place), separator, -1) for place in places]
        parsed = F.concat(F.lit(century), F.concat_ws("-", *parts)).try_cast("date")
        out = F.when(s.rlike(shape), parsed) if out is None else out.when(s.rlike(shape), parsed)
    return out


def time_key(c: Column | str) -> Column:
    """Sortable time text: stripped, with a leading zero on a one-digit hour."""
    s = strip(F.coalesce(as_col(c), F.lit("")))
    return F.when(s.rlike(r"^[0-9]:"), F.concat(F.lit("0"), s)).otherwise(s)


def contact_moment(date: Column | str, time: Column | str) -> Column:
    """Date and time of a contact as written, without a time zone; null unless the time key reads HH:MM or HH:MM:SS."""
    key = as_col(time)
    readable = key.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z")
    return F.when(readable, F.to_timestamp_ntz(F.concat(as_col(date).cast("string"), F.lit(" "), F.rpad(key, 8, ":00")), F.lit("yyyy-MM-dd HH:mm:ss")))


def day_label(d: Column | str) -> Column:
    """dd/MM label of a date."""
    return F.date_format(as_col(d), "dd/MM")


def is_weekend(d: Column | str) -> Column:
    """Saturday or Sunday (weekday counts Monday as 0)."""
    return F.weekday(as_col(d)) >= 5
