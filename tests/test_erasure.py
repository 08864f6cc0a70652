"""Erased debtors leave no trace in what is stored; all rows are made up for the test."""

import json
import tempfile

import pytest

from reachlens.operators import facts
from reachlens.plans import publish
from reachlens.session import new_work_dir, remove_own

ERASED = "12345678901"


def stored_texts(spark, folder):
    """Every value of every file below a folder, as text."""
    out = []
    for kind, pattern in (("parquet", "*.parquet"), ("text", "*.txt")):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", pattern).load(folder).select("path").collect()
        for f in files:
            out += [str(r.asDict(True)) for r in spark.read.format(kind).load(f.path).collect()]
    return out


def published_summaries(spark, store):
    return {r.month_id: json.loads(r.value) for r in publish.read_published(spark, store, store.summary, "text").collect()}


def summaries_of(spark, portfolio, contacts, requests):
    """Summaries of exports that never held the debtor."""
    exports = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    portfolio.write.parquet(f"{exports}/portfolio_rows.parquet")
    contacts.write.parquet(f"{exports}/contact_rows.parquet")
    publish.Refresh(spark, exports, f"{exports}/store", use_delivered_files=False, requests=requests).run()
    return published_summaries(spark, publish.Store(f"{exports}/store"))


def _files_holding(spark, folder, value):
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(folder).select("path").collect()
    return [f.path.removeprefix("file:") for f in files if any(value in str(r) for r in spark.read.parquet(f.path).collect())]


@pytest.mark.parametrize("path", ["/tmp", "/", "", "{own}/../x"])
def test_only_own_folders_are_removed(spark, path):
    own = new_work_dir(spark, "own")
    assert not remove_own(spark, path.format(own=own))
    assert not remove_own(spark, own + "0") and remove_own(spark, own)
