"""Structured Streaming of contact lines: daily channel volume and per-debtor profiles.

Contact lines arrive as files in any order and batching. Both streams clean
each line with the batch rules, aggregate with Spark's state store and no
watermark, so a late line (dated before its month or arriving after later
dates) is always counted; the state is bounded by months x agencies x days
for the volume and by debtors x status codes for the profile.

Each micro-batch's updated aggregates are added by ``foreachBatch`` to a changelog, under
``batches/batch_id=N``. They are totals, and a replayed batch writes the same ones again, so a
restarted query (same checkpoint folder) neither loses nor double-counts lines. Every
SNAPSHOT_EVERY batches the newest row of each key goes to a snapshot; readers take the
latest snapshot and the batches after it, so what they read doesn't grow with the age of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reachlens import functions as R
from reachlens.operators import cleaning
from reachlens.operators.scopes import report_scopes, roll_up_to_scopes
from reachlens.session import new_work_dir
from reachlens.sources import catalog, tables

VOLUME_KEYS = ["month_id", "agency", "contact_date"]
PROFILE_KEYS = ["month_id", "tax_id", "status_code"]
# Columns of the changelogs.
VOLUME_LOG = "month_id string, agency string, contact_date date, digital long, phone long, batch_id long"
PROFILE_LOG = ("month_id string, tax_id string, status_code string, n long, "
               "last_key struct<contact_date: date, time_key: string, status_code: string>, batch_id long")
SNAPSHOT_EVERY = 50


def _is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names one existing file (not a folder or a glob)."""
    if any(ch in path for ch in "*?[{"):
        return False
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def contact_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw contact lines read as a stream of Parquet files under ``path`` (a folder or a file).

    New files dropped into the folder are picked up by later micro-batches;
    ``max_files_per_trigger`` bounds the size of one batch.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if _is_file(spark, path):
        # The file source lists a folder or a glob; a one-character class
        # turns a single file into a glob that matches exactly that file.
        folder, name = path.rstrip("/").rsplit("/", 1)
        path = f"{folder}/[{name[0]}]{name[1:]}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_changelog(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The latest snapshot of a changelog and the batches after it; no rows before the first batch."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/batches")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    snapshot = catalog.newest_version(spark, f"{path}/snapshots")
    upto = int(snapshot.rsplit("=", 1)[1]) if snapshot else -1
    batches = [f.getPath() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    parts = [b.toString() for b in batches if int(b.getName().split("=", 1)[1]) > upto] + ([snapshot] if snapshot else [])
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)


def changelog_writer(path: str, keys: list[str], schema: str, snapshot_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("long").alias("batch_id")
        batch.select("*", number).write.mode("append").parquet(f"{path}/batches/batch_id={batch_id}")
        if (batch_id + 1) % snapshot_every == 0:
            newest = latest(read_changelog(batch.sparkSession, path, schema), keys)
            newest.select("*", number).write.mode("append").parquet(f"{path}/snapshots/version={batch_id}")
    return write


def start_daily_volume(raw_stream: DataFrame, changelog: str, checkpoint: str,
                       snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Start the daily-volume aggregation per (month, agency, day) until the input is drained."""
    contacts = cleaning.clean_contacts(raw_stream).where(F.col("contact_date").isNotNull())
    counts = contacts.groupBy(*VOLUME_KEYS).agg(F.count_if("is_digital").alias("digital"),
                                               F.count_if("is_phone").alias("phone"))
    return (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(changelog_writer(changelog, VOLUME_KEYS, VOLUME_LOG, snapshot_every)).trigger(availableNow=True).start())


def start_contact_profile(raw_stream: DataFrame, changelog: str, checkpoint: str,
                          snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Start the per-(month, debtor, status) counts and latest-line keys until the input is drained."""
    contacts = cleaning.clean_contacts(raw_stream)
    order_key = F.struct(F.col("contact_date"), R.time_key("time_text").alias("time_key"), F.col("status_code"))
    counts = contacts.groupBy(*PROFILE_KEYS).agg(F.count(F.lit(1)).alias("n"), F.max(order_key).alias("last_key"))
    return (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(changelog_writer(changelog, PROFILE_KEYS, PROFILE_LOG, snapshot_every)).trigger(availableNow=True).start())


def latest(changelog: DataFrame, keys) -> DataFrame:
    """The newest row of every key in a changelog written by micro-batches.

    A grouped ``max_by`` on the batch id, combined map-side, so no sort of the
    changelog is needed.
    """
    values = [c for c in changelog.columns if c not in keys and c != "batch_id"]
    newest = changelog.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def volume_from_changelog(changelog: DataFrame, scopes: DataFrame) -> DataFrame:
    """Daily volume per month, scope and day from the streamed per-agency counts."""
    per_agency = latest(changelog, VOLUME_KEYS)
    scoped = roll_up_to_scopes(per_agency, scopes, ["contact_date"], ["digital", "phone"])
    return scoped.select("month_id", "scope", "contact_date", R.day_label("contact_date").alias("day_label"),
                         "digital", "phone", R.is_weekend("contact_date").alias("weekend"))


def profile_from_changelog(changelog: DataFrame) -> DataFrame:
    """Contacts, last status and modal status per (month, debtor) from streamed per-code counts."""
    per_code = latest(changelog, PROFILE_KEYS)
    best = per_code.groupBy("month_id", "tax_id").agg(
        F.sum("n").alias("contacts"), F.max("last_key").alias("last_key"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("status_code"))).alias("modal"))
    return best.select("month_id", "tax_id", "contacts", F.col("last_key.status_code").alias("last_status"),
                       F.col("modal.status_code").alias("modal_status"))


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily digital and phone counts maintained by a stream over the contact lines."""
    work = new_work_dir(spark, "stream-volume")
    stream = contact_stream(spark, tables.table_path(tables_dir, "contact_rows"))
    run_to_end(start_daily_volume(stream, f"{work}/changelog", f"{work}/checkpoint"))
    scopes = report_scopes(cleaning.clean_portfolio(tables.read_portfolio(spark, tables_dir)))
    return volume_from_changelog(read_changelog(spark, f"{work}/changelog", VOLUME_LOG), scopes)


def streaming_contact_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-debtor monthly contact count, last and modal status maintained by a stream."""
    work = new_work_dir(spark, "stream-profile")
    stream = contact_stream(spark, tables.table_path(tables_dir, "contact_rows"))
    run_to_end(start_contact_profile(stream, f"{work}/changelog", f"{work}/checkpoint"))
    return profile_from_changelog(read_changelog(spark, f"{work}/changelog", PROFILE_LOG))
