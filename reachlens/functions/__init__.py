"""Column expressions: the per-value rules of the report, as built-in Spark functions."""

from reachlens.functions.dates import contact_moment, day_label, is_weekend, parse_contact_date, time_key
from reachlens.functions.numbers import (
    MONEY,
    aging_band,
    balance_band,
    band_upper_exclusive,
    band_upper_inclusive,
    clean_balance,
    clean_days,
    coverage_pct,
    is_day_number,
    is_money_numeral,
    label_of,
)
from reachlens.functions.status import (
    contact_status,
    encode_status,
    is_known_status_text,
    pick_status_text,
    with_digital_default,
)
from reachlens.functions.text import (
    classify_person_type,
    clean_text,
    fold_header,
    is_digital,
    is_phone,
    normalize_tax_id,
    strip,
)

__all__ = [
    "MONEY", "aging_band", "balance_band", "band_upper_exclusive", "band_upper_inclusive",
    "classify_person_type", "clean_balance", "clean_days", "clean_text", "contact_status",
    "contact_moment", "coverage_pct", "day_label", "encode_status", "fold_header", "is_digital", "is_known_status_text",
    "is_day_number", "is_money_numeral", "is_phone", "is_weekend", "label_of", "normalize_tax_id", "parse_contact_date",
    "pick_status_text", "strip", "time_key", "with_digital_default",
]
