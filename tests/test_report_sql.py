"""Each report job against its reference SQL in DuckDB, on two data folders."""

import pytest

from reachlens.plans import report, report_sql
from tests.compare import assert_same_rows, duck

PAIRS = [
    ("clean_portfolio", "CLEAN_PORTFOLIO_SQL"),
    ("clean_contacts", "CLEAN_CONTACTS_SQL"),
    ("normalize_tax_ids", "NORMALIZE_TAX_IDS_SQL"),
    ("clean_balances", "CLEAN_BALANCES_SQL"),
    ("clean_days_overdue", "CLEAN_DAYS_OVERDUE_SQL"),
    ("classify_person_type", "CLASSIFY_PERSON_TYPE_SQL"),
    ("classify_channel", "CLASSIFY_CHANNEL_SQL"),
    ("dated_contacts", "DATED_CONTACTS_SQL"),
    ("pick_status_text", "PICK_STATUS_TEXT_SQL"),
    ("encode_status", "ENCODE_STATUS_SQL"),
    ("unknown_status_phrases", "UNKNOWN_STATUS_PHRASES_SQL"),
    ("band_aging", "BAND_AGING_SQL"),
    ("band_balance", "BAND_BALANCE_SQL"),
    ("contact_counts", "CONTACT_COUNTS_SQL"),
    ("last_status", "LAST_STATUS_SQL"),
    ("modal_status", "MODAL_STATUS_SQL"),
    ("account_facts", "ACCOUNT_FACTS_SQL"),
    ("dimension_dictionary", "DIMENSION_DICTIONARY_SQL"),
    ("account_detail", "ACCOUNT_DETAIL_SQL"),
    ("filter_detail", "FILTER_DETAIL_SQL"),
    ("metrics_by_agency", "METRICS_BY_AGENCY_SQL"),
    ("coverage_kpis", "COVERAGE_KPIS_SQL"),
    ("promise_count", "PROMISE_COUNT_SQL"),
    ("coverage_by_aging", "COVERAGE_BY_AGING_SQL"),
    ("coverage_by_balance", "COVERAGE_BY_BALANCE_SQL"),
    ("gap_matrix", "GAP_MATRIX_SQL"),
    ("custom_balance_bands", "CUSTOM_BALANCE_BANDS_SQL"),
    ("contact_frequency", "CONTACT_FREQUENCY_SQL"),
    ("capped_frequency", "CAPPED_FREQUENCY_SQL"),
    ("largest_gap", "LARGEST_GAP_SQL"),
    ("largest_cell_gap", "LARGEST_CELL_GAP_SQL"),
    ("exposure_by_band", "EXPOSURE_BY_BAND_SQL"),
    ("daily_volume", "DAILY_VOLUME_SQL"),
    ("contact_totals", "CONTACT_TOTALS_SQL"),
    ("phone_reasons", "PHONE_REASONS_SQL"),
    ("all_channel_reasons", "ALL_CHANNEL_REASONS_SQL"),
    ("filter_agency", "FILTER_AGENCY_SQL"),
    ("own_agency_coverage", "OWN_AGENCY_COVERAGE_SQL"),
    ("catalog_coverage", "CATALOG_COVERAGE_SQL"),
    ("quality_gate", "QUALITY_GATE_SQL"),
    ("orphan_contacts", "ORPHAN_CONTACTS_SQL"),
    ("repeated_portfolio_ids", "REPEATED_PORTFOLIO_IDS_SQL"),
    ("duplicate_contact_rows", "DUPLICATE_CONTACT_ROWS_SQL"),
    ("late_contacts", "LATE_CONTACTS_SQL"),
    ("portfolio_movement", "PORTFOLIO_MOVEMENT_SQL"),
    ("account_contact_history", "ACCOUNT_CONTACT_HISTORY_SQL"),
    ("cross_agency_contacts", "CROSS_AGENCY_CONTACTS_SQL"),
    ("validate_portfolio", "VALIDATE_PORTFOLIO_SQL"),
    ("validate_contacts", "VALIDATE_CONTACTS_SQL"),
    ("approx_top_reasons", "APPROX_TOP_REASONS_SQL"),
]


@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_sql_sf001(spark, sf001, job, sql):
    assert_same_rows(getattr(report, job)(spark, sf001), duck(sf001), getattr(report_sql, sql))


@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_sql_odd(spark, odd_dir, job, sql):
    assert_same_rows(getattr(report, job)(spark, odd_dir), duck(odd_dir), getattr(report_sql, sql))
