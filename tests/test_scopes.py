"""Rolling counts up to the report scopes: odd rows, and how often the rows are read. The rows are made up."""

import pytest

from reachlens.operators import cleaning, metrics
from reachlens.operators.scopes import report_scopes, roll_up_to_scopes
from reachlens.session import materialize
from tests.compare import reads
from tests.small_rows import contacts_df, portfolio_df


@pytest.fixture(scope="module")
def log_and_scopes(spark):
    scopes = materialize(report_scopes(cleaning.clean_portfolio(portfolio_df(spark))), "scopes")
    return materialize(cleaning.clean_contacts(contacts_df(spark)), "log"), scopes


def test_rows_without_agency_scope_count_in_the_whole_month_only(spark):
    scopes = spark.createDataFrame([("2026-05", "all", None, True), ("2026-05", "0", "Alfa", False), ("2026-05", "1", "Beta", False), ("2026-06", "all", None, True)],
                                   "month_id string, scope string, agency string, is_all boolean")
    rows = spark.createDataFrame([("2026-05", "Alfa", "x", 1), ("2026-05", "Alfa", "x", 1), ("2026-05", "Gama", "x", 10), ("2026-05", None, "x", 100), ("2026-05", "Beta", None, 1000),
                                  ("2026-06", "Alfa", "x", 5), ("2026-07", "Alfa", "x", 7), (None, "Alfa", "x", 9)], "month_id string, agency string, name string, lines long")
    got = {tuple(r) for r in roll_up_to_scopes(rows, scopes, ["name"], ["lines"]).collect()}
    assert got == {("2026-05", "all", "x", 112), ("2026-05", "all", None, 1000), ("2026-05", "0", "x", 2), ("2026-05", "1", None, 1000), ("2026-06", "all", "x", 5)}
    assert roll_up_to_scopes(rows.limit(0), scopes, ["name"], ["lines"]).collect() == []


def test_daily_volume_reads_the_log_once(log_and_scopes):
    assert reads(metrics.daily_volume(*log_and_scopes), "contact_date") == 1


def test_phone_reasons_read_the_log_once(log_and_scopes, monkeypatch):
    computed, write, rank = [], metrics.materialize, metrics.ranked
    monkeypatch.setattr(metrics, "materialize", lambda df, purpose: computed.append(df) or write(df, purpose))
    monkeypatch.setattr(metrics, "ranked", lambda df, *order: computed.append(df) or rank(df, *order))
    assert metrics.phone_reasons(*log_and_scopes).count() > 0
    assert sum(reads(df, "is_phone") for df in computed) == 1
