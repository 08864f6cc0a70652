"""Debtors contacted too often within a few hours, found while contact lines arrive as a stream.

A late line can start, lengthen or join bursts that were found before, so none may be forgotten and there is no watermark. The stream keeps how many
lines each debtor has at each moment, in its state and in a changelog (see ``contacts``), and bursts are read from these counts. They don't depend on the order
of arrival, and a restarted stream goes on where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reachlens import functions as R
from reachlens.operators import cleaning
from reachlens.operators.journeys import identified
from reachlens.session import new_work_dir
from reachlens.sources import tables
from reachlens.streaming.contacts import SNAPSHOT_EVERY, changelog_writer, contact_stream, latest, read_changelog, run_to_end

MOMENT_KEYS = ["tax_id", "moment", "agency"]
MOMENT_LOG = "tax_id string, moment timestamp_ntz, agency string, n long, batch_id long"


def contact_moments(contacts: DataFrame) -> DataFrame:
    """Lines of each debtor, moment and agency; lines without a date, a readable time or an id are left out."""
    timed = identified(contacts).select("tax_id", R.contact_moment("contact_date", R.time_key("time_text")).alias("moment"), "agency").where("moment IS NOT NULL")
    return timed.groupBy(*MOMENT_KEYS).agg(F.count("*").alias("n"))


def contact_bursts(moments: DataFrame, pause: str = "2 hours", least: int = 3) -> DataFrame:
    """Series of ``least`` or more contacts of one debtor, each at most ``pause`` after the one before."""
    session = F.session_window("moment", f"{pause} 1 microsecond")  # a window ends before its last instant
    bursts = moments.groupBy("tax_id", session).agg(F.min("moment").alias("first_contact"), F.max("moment").alias("last_contact"), F.sum("n").alias("contacts"),
                                                    F.size(F.collect_set("agency")).cast("long").alias("agencies"))
    return bursts.where(F.col("contacts") >= least).drop("session_window")


def start_contact_moments(raw_stream: DataFrame, changelog: str, checkpoint: str, snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Start counting the lines of each debtor's moments until the input is drained."""
    return (contact_moments(cleaning.clean_contacts(raw_stream)).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(changelog_writer(changelog, MOMENT_KEYS, MOMENT_LOG, snapshot_every)).trigger(availableNow=True).start())


def streaming_contact_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of contacts after a stream over all contact lines."""
    work = new_work_dir(spark, "stream-bursts")
    run_to_end(start_contact_moments(contact_stream(spark, tables.table_path(tables_dir, "contact_rows")), f"{work}/changelog", f"{work}/checkpoint"))
    return contact_bursts(latest(read_changelog(spark, f"{work}/changelog", MOMENT_LOG), MOMENT_KEYS))
