"""Streamed daily volume and contact profile against the batch jobs, across a restart."""

import tempfile

import pytest

from reachlens.operators import cleaning, metrics, profile
from reachlens.operators.scopes import report_scopes
from reachlens.streaming import contacts as streams
from tests.small_rows import CONTACTS, contacts_df, portfolio_df

VOLUME_COLUMNS = ["month_id", "scope", "contact_date", "day_label", "digital", "phone", "weekend"]


def _drop_files(spark, folder, rows, name):
    contacts_df(spark, rows).coalesce(1).write.parquet(f"{folder}/{name}")


def _run_in_two_arrivals(spark, start, schema, **settings):
    """Stream the first lines, restart on the same checkpoint after more arrive, then once more; returns the changelog."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox, changelog, checkpoint = f"{work}/inbox", f"{work}/changelog", f"{work}/checkpoint"
    # Late arrival on purpose: the second drop holds lines dated before the first's.
    late_first = list(reversed(CONTACTS))
    _drop_files(spark, inbox, late_first[:6], "a")
    streams.run_to_end(start(streams.contact_stream(spark, f"{inbox}/*", max_files_per_trigger=1),
                             changelog, checkpoint, **settings))
    _drop_files(spark, inbox, late_first[6:], "b")
    for _ in range(2):
        streams.run_to_end(start(streams.contact_stream(spark, f"{inbox}/*", max_files_per_trigger=1),
                                 changelog, checkpoint, **settings))
    return streams.read_changelog(spark, changelog, schema)


def test_streamed_volume_equals_batch_volume(spark):
    scopes = report_scopes(cleaning.clean_portfolio(portfolio_df(spark)))
    got = streams.volume_from_changelog(_run_in_two_arrivals(spark, streams.start_daily_volume, streams.VOLUME_LOG), scopes)
    want = metrics.daily_volume(cleaning.clean_contacts(contacts_df(spark)), scopes)
    assert sorted(got.select(*VOLUME_COLUMNS).collect()) == sorted(want.select(*VOLUME_COLUMNS).collect())


@pytest.mark.parametrize("snapshot_every", [1, 2, 50])
def test_streamed_profile_equals_batch_profile(spark, snapshot_every):
    changelog = _run_in_two_arrivals(spark, streams.start_contact_profile, streams.PROFILE_LOG, snapshot_every=snapshot_every)
    assert snapshot_every == 50 or changelog.count() == changelog.select(*streams.PROFILE_KEYS).distinct().count()
    got = streams.profile_from_changelog(changelog)
    batch = profile.contact_profile(cleaning.clean_contacts(contacts_df(spark)))
    want = batch.selectExpr("month_id", "tax_id", "contact_count as contacts", "last_status", "modal_status")
    cols = ["month_id", "tax_id", "contacts", "last_status", "modal_status"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_changelog_without_batches_has_no_rows(spark, tmp_path):
    assert streams.profile_from_changelog(streams.read_changelog(spark, str(tmp_path), streams.PROFILE_LOG)).count() == 0


def test_replayed_batch_counts_once(spark, tmp_path):
    counts = spark.createDataFrame([("2026-05", "Alfa", None, 3, 1)], streams.VOLUME_LOG.rsplit(",", 1)[0])
    write = streams.changelog_writer(str(tmp_path), streams.VOLUME_KEYS, streams.VOLUME_LOG, 1)
    write(counts, 0)
    write(counts, 0)
    newest = streams.latest(streams.read_changelog(spark, str(tmp_path), streams.VOLUME_LOG), streams.VOLUME_KEYS)
    assert [(r.digital, r.phone) for r in newest.collect()] == [(3, 1)]
