"""Jobs on a folder without a catalog and without faults, and what plain reads cost. The rows are made up."""

import json

import pytest

from reachlens.functions import numbers
from reachlens.functions.dates import parse_contact_date
from reachlens.operators import cleaning
from reachlens.plans import publish, report
from reachlens.sources import tables
from tests.small_rows import CONTACT_COLUMNS, PORTFOLIO_COLUMNS, contacts_df


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("clean"))
    spark.createDataFrame([("2026-07", "12345678901", "Ana", "F", "Azul", "10", "100,00", "SP", "Santos", "Alfa")], ", ".join(f"{c} string" for c in PORTFOLIO_COLUMNS)).write.parquet(f"{out}/portfolio_rows.parquet")
    spark.createDataFrame([("2026-07", "12345678901", "Telefone", "01/07/2026", "09:00", "recado", "Útil", None, "Alfa", "op")], ", ".join(f"{c} string" for c in CONTACT_COLUMNS)).write.parquet(f"{out}/contact_rows.parquet")
    spark.createDataFrame([], "line_id long, file_id long, file_path string, line_no int, line string").write.parquet(f"{out}/csv_lines.parquet")
    spark.sql("SELECT 1L request_id, '2026-07' month_id, 'Julho 2026' mes_label, '01–31 jul/2026' mes_periodo, timestamp'2026-08-01 12:00:00' as_of, false local_only").write.parquet(f"{out}/run_requests.parquet")
    return out


def test_no_issue_gives_no_row(spark, folder):
    assert report.validate_portfolio(spark, folder).collect() == [] == report.validate_contacts(spark, folder).collect()


def test_plain_reads_add_no_exchange(spark, folder):
    for read in (tables.read_portfolio, tables.read_contacts, tables.read_csv_lines):
        assert "Exchange" not in read(spark, folder)._jdf.queryExecution().toString()


def test_detail_json_and_approximations(spark, folder):
    assert [json.loads(r.record)[0] for r in publish.account_detail_json(spark, folder).collect()] == ["12345678901"]
    assert {tuple(r)[-1] for r in report.approx_contacted_accounts(spark, folder).collect()} == {1}
    assert report.approx_balance_quantiles(spark, folder).count() == 1


@pytest.mark.parametrize("rule, values", [
    (numbers.clean_balance, {"R$ 1.234,56": 1234.56, "1234.56": 1234.56, "-5,5": -5.5, "1,234.56": 1.23456, "1.234": 1.234, "1.234.567": 0, "abc": 0}),
    (numbers.clean_days, {"45.9": 45, "-3.7": -3, "1e3": 1000, "abc": 0}),
])
def test_edge_values(spark, rule, values):
    rows = spark.createDataFrame([(v,) for v in values], "raw string")
    assert {r.raw: float(r.got) for r in rows.select("raw", rule("raw").alias("got")).collect()} == values


def test_each_contact_line_is_coded_once(spark):
    """The status of a digital line depends on its code, which must not be looked up again for that."""
    plan = cleaning.clean_contacts(contacts_df(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("element_at(") == 1


def test_contact_dates_do_not_depend_on_the_time_parser_policy(spark):
    texts = ["01/02/99", "1/2/2026", "2026-2-1", "31/02/2026", "01/02/2026 10:00"]
    before = spark.conf.get("spark.sql.legacy.timeParserPolicy")
    spark.conf.set("spark.sql.legacy.timeParserPolicy", "LEGACY")
    try:
        dates = spark.createDataFrame([(t,) for t in texts], "text string").select(parse_contact_date("text").cast("string").alias("day")).collect()
    finally:
        spark.conf.set("spark.sql.legacy.timeParserPolicy", before)
    assert [r["day"] for r in dates] == ["2099-02-01", "2026-02-01", "2026-02-01", None, None]
