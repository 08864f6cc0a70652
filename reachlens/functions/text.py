"""Text cleaning expressions shared by every job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reachlens import config


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs and no-break spaces too).

    Spark's ``trim`` only removes ASCII spaces, so the character set is given
    explicitly; ``btrim`` with a set stays a cheap code-generated scan.
    """
    return F.btrim(as_col(c), F.lit(config.STRIP_CHARS))


def clean_text(c: Column | str, default: str = "", upper: bool = False) -> Column:
    """Null becomes ``default``, then strip; optionally upper-case."""
    out = strip(F.coalesce(as_col(c), F.lit(default)))
    return F.upper(out) if upper else out


def fold_header(c: Column | str) -> Column:
    """Fold a CSV header cell to its canonical form.

    Strip, lower-case, turn spaces and '/' into '_', then replace a fixed set
    of accented letters; other characters stay.
    """
    out = F.lower(strip(c))
    out = F.translate(out, " /", "__")
    return F.translate(out, config.FOLD_FROM, config.FOLD_TO)


def normalize_tax_id(c: Column | str) -> Column:
    """Debtor id: delete '.', '-' and '/', strip, left-pad with zeros to 11.

    Longer ids (14-digit company ids) stay whole: ``lpad`` would cut them.
    Each mark is deleted by ``replace``, which takes half the time of ``translate``.
    """
    s = F.coalesce(as_col(c), F.lit(""))
    for mark in config.TAX_ID_DELETE:
        s = F.replace(s, F.lit(mark), F.lit(""))
    s = strip(s)
    return F.when(F.length(s) < config.TAX_ID_WIDTH, F.lpad(s, config.TAX_ID_WIDTH, "0")).otherwise(s)


def classify_person_type(c: Column | str) -> Column:
    """'J' (company) when the cleaned, upper-cased text starts with J, else 'F'."""
    return F.when(clean_text(c, upper=True).startswith("J"), F.lit("J")).otherwise(F.lit("F"))


def _contains_any(text: Column, markers) -> Column:
    cond = F.lit(False)
    for m in markers:
        cond = cond | text.contains(m)
    return cond


def is_digital(action: Column | str) -> Column:
    """Digital channel: the lower-cased action contains 'digital'."""
    return _contains_any(F.lower(F.coalesce(as_col(action), F.lit(""))), config.DIGITAL_MARKERS)


def is_phone(action: Column | str) -> Column:
    """Phone channel: the lower-cased action contains 'tel' or 'contato'."""
    return _contains_any(F.lower(F.coalesce(as_col(action), F.lit(""))), config.PHONE_MARKERS)
