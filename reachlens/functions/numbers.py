"""Money, day counts, bands and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reachlens import config
from reachlens.functions.text import as_col, strip

MONEY = "decimal(24,6)"

# An optionally signed decimal numeral: digits with at most one '.'.
_NUMERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# The same, with an optional exponent ('45e0', '1e3').
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _money_text(c: Column | str) -> Column:
    """Balance text with 'R$' and spaces dropped and a comma made the decimal point."""
    s = F.replace(F.replace(as_col(c), F.lit("R$"), F.lit("")), F.lit(" "), F.lit(""))
    # translate maps ',' to '.' and deletes '.' in one pass.
    return strip(F.when(s.contains(","), F.translate(s, ",.", ".")).otherwise(s))


def clean_balance(c: Column | str) -> Column:
    """Brazilian-first money text to decimal(24,6); unreadable or null is 0.

    Drop 'R$' and spaces; when a comma is present the dots are thousands
    separators and the comma is the decimal point. '1,234.56' therefore
    reads as 1.23456 and '1.234.567' as 0, as the report always did.
    """
    s = _money_text(c)
    value = F.when(s.rlike(_NUMERAL), s.try_cast(MONEY))
    return F.coalesce(value, F.lit(0).cast(MONEY))


def is_money_numeral(c: Column | str) -> Column:
    """True when the balance text reads as a number under the money rule (not a fallback 0)."""
    return F.coalesce(_money_text(c).rlike(_NUMERAL), F.lit(False))


def is_day_number(c: Column | str) -> Column:
    """True when the days text reads as a number (not a fallback 0)."""
    return F.coalesce(strip(as_col(c)).rlike(_NUMBER), F.lit(False))


def clean_days(c: Column | str) -> Column:
    """Days-overdue text to int: a decimal number truncated toward zero, else 0."""
    s = strip(as_col(c))
    value = F.when(s.rlike(_NUMBER), s.try_cast("double").try_cast("int"))
    return F.coalesce(value, F.lit(0))


def band_upper_inclusive(c: Column | str, bounds) -> Column:
    """Index of the first bound with value <= bound; len(bounds) past the last."""
    v = as_col(c)
    expr = F.lit(len(bounds))
    for i in range(len(bounds) - 1, -1, -1):
        expr = F.when(v <= bounds[i], F.lit(i)).otherwise(expr)
    return expr


def band_upper_exclusive(c: Column | str, bounds) -> Column:
    """Index of the first bound with value < bound; len(bounds) past the last."""
    v = as_col(c)
    expr = F.lit(len(bounds))
    for i in range(len(bounds) - 1, -1, -1):
        expr = F.when(v < bounds[i], F.lit(i)).otherwise(expr)
    return expr


def aging_band(days: Column | str, bounds=config.AGING_BOUNDS) -> Column:
    """Aging band 0..8 with inclusive upper bounds; zero and negatives are band 0."""
    return band_upper_inclusive(days, bounds)


def balance_band(balance: Column | str, bounds=config.BALANCE_BOUNDS) -> Column:
    """Balance band 0..7 with exclusive upper bounds on the unrounded balance."""
    return band_upper_exclusive(balance, bounds)


def coverage_pct(part: Column | str, whole: Column | str, empty=0.0) -> Column:
    """Percent with one decimal, rounded half up exactly in integers.

    floor((2000*part + whole) / (2*whole)) / 10, so 1 of 16 gives 6.3; no
    binary rounding is involved. ``empty`` is returned when whole is 0.
    """
    p, w = as_col(part).cast("long"), as_col(whole).cast("long")
    pct = F.floor((p * 2000 + w) / (w * 2)).cast("double") / 10.0
    return F.when(w > 0, pct).otherwise(F.lit(empty).cast("double"))


def label_of(index: Column | str, labels) -> Column:
    """Label at a 0-based index of a fixed list."""
    return F.element_at(F.array(*[F.lit(x) for x in labels]), as_col(index) + 1)
