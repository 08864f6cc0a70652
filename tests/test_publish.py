"""Publishing runs against brute-force expectations built from the small control tables."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reachlens.plans import publish, report
from tests.compare import reads


@pytest.fixture(scope="module")
def smallest():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def outcome(spark, smallest):
    return {r["request_id"]: r for r in publish.monthly_refresh(spark, smallest).collect()}


def _months_with_inputs(folder):
    """Months with both inputs: exported lines of both tables, or both delivered files."""
    def months(table):
        return {r["month_id"] for r in pq.read_table(f"{folder}/{table}.parquet", columns=["month_id"]).to_pylist()}
    paths = {r["file_path"] for r in pq.read_table(f"{folder}/csv_lines.parquet", columns=["file_path"]).to_pylist()}
    portfolio = months("portfolio_rows") | {p.split("/")[1] for p in paths if p.endswith("/Carteira.csv")}
    contacts = months("contact_rows") | {p.split("/")[1] for p in paths if p.endswith("/Acionamentos.csv")}
    return portfolio & contacts


def _requests(folder):
    return sorted(pq.read_table(f"{folder}/run_requests.parquet").to_pylist(), key=lambda r: r["request_id"])


def test_verdicts_follow_the_month_facts(spark, smallest, outcome):
    per_month = {r["month_id"]: r for r in report.quality_gate(spark, smallest).collect()}
    data_months = _months_with_inputs(smallest)
    for req in _requests(smallest):
        got = outcome[req["request_id"]]
        blank = "" in (req["month_id"], req["mes_label"], req["mes_periodo"])
        if blank or req["month_id"] not in data_months:
            assert (got["verdict"], got["accounts"], got["published"]) == ("error", None, False)
            continue
        assert got["published"] == (got["verdict"] != "error")
        expected = ("error" if got["accounts"] == 0 else
                    "warning" if 2 * got["contacted"] < got["accounts"] else "pass")
        assert got["verdict"] == expected
        if req["month_id"] in per_month:
            gate = per_month[req["month_id"]]
            assert (got["accounts"], got["contacted"]) == (gate["accounts"], gate["contacted"])


def test_catalog_gets_new_months_in_front_once(spark, smallest, outcome):
    start = sorted(pq.read_table(f"{smallest}/catalog_months.parquet").to_pylist(), key=lambda r: r["position"])
    expected = [(r["month_id"], r["label"], r["periodo"], r["total"]) for r in start]
    for req in _requests(smallest):
        if outcome[req["request_id"]]["published"] and req["month_id"] not in [e[0] for e in expected]:
            expected.insert(0, (req["month_id"], req["mes_label"], req["mes_periodo"], None))
    got = sorted(publish.register_month(spark, smallest).collect(), key=lambda r: r["position"])
    assert [(r["month_id"], r["label"], r["periodo"], r["total"]) for r in got] == expected
    assert [r["position"] for r in got] == list(range(len(expected)))


def test_detail_store_holds_each_requested_month_once(spark, smallest):
    published = {r["month_id"] for r in publish.refresh(spark, smallest, publish.fresh_store(spark),
                                                         use_delivered_files=False).collect()
                 if r["published"]}
    cols = ["month_id", "tax_id", "contact_count", "last_status", "modal_status", "aging_band", "balance_band"]
    want = report.account_detail(spark, smallest).select(*cols).where(F.col("month_id").isin(*published))
    got = publish.replace_month(spark, smallest)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.fixture(scope="module")
def one_run_state(spark, smallest):
    uninterrupted = publish.Store(publish.fresh_store(spark))
    publish.Refresh(spark, smallest, uninterrupted.root).run()
    initial = publish.tables.read_catalog_table(spark, smallest)
    return sorted(publish.published_state(spark, uninterrupted, initial).collect())


# Stops inside a month (1), after its journal entry but before the catalog lists it (4),
# and inside a later month (11).
@pytest.mark.parametrize("stop_after", [1, 4, 11])
def test_restart_after_any_stop_equals_one_run(spark, smallest, one_run_state, stop_after):
    store = publish.Store(publish.fresh_store(spark))
    with pytest.raises(publish.RunStopped):
        publish.Refresh(spark, smallest, store.root, stop_after_writes=stop_after).run()
    visible = publish.read_published(spark, store, store.detail)
    assert (visible is None) == (stop_after < 4)  # what the stop cut short isn't seen
    publish.Refresh(spark, smallest, store.root).run()
    initial = publish.tables.read_catalog_table(spark, smallest)
    want = one_run_state
    assert sorted(publish.published_state(spark, store, initial).collect()) == want
    publish.Refresh(spark, smallest, store.root).run()
    assert sorted(publish.published_state(spark, store, initial).collect()) == want


def test_a_restart_takes_the_months_computed_before_the_stop(spark, smallest, one_run_state, monkeypatch):
    computed, stage = [], publish.Refresh._stage
    monkeypatch.setattr(publish.Refresh, "_stage", lambda run, months: computed.extend(months) or stage(run, months))
    assert sorted(publish.resume_after_stop(spark, smallest).collect()) == one_run_state
    assert computed and len(computed) == len(set(computed))


def test_only_reported_contact_columns_are_staged(spark, smallest, monkeypatch):
    staged, facts = [], publish.facts_ops.account_facts
    monkeypatch.setattr(publish.facts_ops, "account_facts", lambda portfolio, contacts: staged.append(contacts.columns) or facts(portfolio, contacts))
    publish.register_month(spark, smallest)
    assert staged == [list(publish.REPORTED_CONTACT_COLUMNS)]


def test_line_counts_prefer_the_tables_and_read_each_once(spark, tmp_path):
    """July has lines in tables and files, August takes its portfolio from a file, September has a contact file only, October a header only. All are made up."""
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    write("portfolio_rows", [("2026-07", "1"), ("2026-07", "1")], "month_id string, balance string")
    write("contact_rows", [("2026-07", "1"), ("2026-08", None)], "month_id string, reason string")
    files = {"2026-07/Carteira.csv": ["CPF", "1", "2", "3"], "2026-08/Carteira.csv": ["CPF", "1", ""], "2026-09/Acionamentos.csv": ["CPF", "1"], "2026-10/Carteira.csv": ["CPF"], "2026-11/notes.csv": ["a", "b"]}
    write("csv_lines", [(i, f"source/{path}", n, line) for i, (path, lines) in enumerate(files.items()) for n, line in enumerate(lines, 1)], "file_id long, file_path string, line_no int, line string")
    counts = publish.input_line_counts(spark, str(tmp_path))
    assert sorted(tuple(r) for r in counts.collect()) == [("2026-07", 2, 1), ("2026-08", 1, 1), ("2026-09", 0, 1)]
    assert [tuple(r) for r in publish.input_line_counts(spark, str(tmp_path), months=["2026-08"]).collect()] == [("2026-08", 1, 1)]
    assert sorted(tuple(r) for r in publish.input_line_counts(spark, str(tmp_path), use_delivered_files=False).collect()) == [("2026-07", 2, 1), ("2026-08", 0, 1)]
    assert (reads(counts, "balance"), reads(counts, "reason"), reads(counts, "line_no")) == (1, 1, 2)
