"""Outcome text and status codes of contact lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reachlens import config
from reachlens.functions.text import as_col, clean_text, strip


def _usable(c: Column) -> Column:
    return c.isNotNull() & ~c.isin(*config.EMPTY_STATUS_TEXTS)


def pick_status_text(reason: Column | str, reason_type: Column | str, situation: Column | str, cleaned: bool = False) -> Column:
    """First usable text of reason, reason type and situation, else '-'.

    Each is stripped; null reason and reason type read as ''; a null
    situation is skipped. '', '-' and 'nan' are not usable (exact match).
    ``cleaned`` tells that all this was done to the texts before.
    """
    r, t, s = (as_col(reason), as_col(reason_type), as_col(situation)) if cleaned else (clean_text(reason), clean_text(reason_type), strip(situation))
    return (F.when(_usable(r), r)
            .when(_usable(t), t)
            .when(_usable(s), s)
            .otherwise(F.lit(config.NO_STATUS)))


def phrase_map(phrases=None) -> Column:
    phrases = config.STATUS_PHRASES if phrases is None else phrases
    return F.create_map(*[F.lit(x) for kv in phrases.items() for x in kv])


def encode_status(text: Column | str, phrases=None, codes=config.STATUS_CODES) -> Column:
    """Two-letter status code of an outcome text.

    In order: '' or '-' is '-'; a known code in any case is that code; an
    exact lower-case phrase maps to its code; otherwise the first two
    upper-cased characters, and a single character is '-'.
    """
    t = as_col(text)
    up = F.upper(t)
    phrase_code = F.try_element_at(phrase_map(phrases), F.lower(t))
    return (F.when(t.isNull() | t.isin("", config.NO_STATUS), F.lit(config.NO_STATUS))
            .when(up.isin(*codes), up)
            .otherwise(F.coalesce(phrase_code, F.when(F.length(up) < 2, F.lit(config.NO_STATUS)).otherwise(F.substring(up, 1, 2)))))


def is_known_status_text(text: Column | str, phrases=None, codes=config.STATUS_CODES) -> Column:
    """True when the text is empty, '-', a code in any case or a known phrase."""
    t = as_col(text)
    return (t.isin("", config.NO_STATUS) | F.upper(t).isin(*codes)
            | F.try_element_at(phrase_map(phrases), F.lower(t)).isNotNull())


def contact_status(status_text: Column | str, digital: Column | str) -> Column:
    """Status code of a line; a digital line without a status counts as 'SM'."""
    return with_digital_default(encode_status(status_text), digital)


def with_digital_default(code: Column | str, digital: Column | str) -> Column:
    """The status code of a line, 'SM' for a digital line whose code is '-'."""
    code = as_col(code)
    return F.when(as_col(digital) & (code == config.NO_STATUS),
                  F.lit(config.DIGITAL_DEFAULT_STATUS)).otherwise(code)
