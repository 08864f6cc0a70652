"""Monthly publishing: gate each requested month, write its outputs, then register it.

A run takes the requested months in arrival order. For every request it
checks the parameters and inputs, gates on the month's coverage before any
write, and writes the month's detail, detail JSON and summary as a new version. One
entry in the journal then puts all three in force at once, and the month is
added to the catalog if it isn't listed yet.

Nothing is ever overwritten. Readers go by the journal (``read_published``), so they see a
month's outputs from one version, also while the month is published again, and what a
stopped run left behind stays invisible. A restarted run neither computes nor writes finished
requests again, redoes any other one whole, and adds to the catalog and the index document what the stop kept out.
Versions no longer in force can be removed when no reader uses them.

Debtors can be left out of a run. ``Refresh.republish`` writes published months anew
without them, and puts all of these in force at once by a new journal.

The month's work is computed once per run for all requested months and
staged under the shared checkpoint folder; each request then copies its
month's part, so the expensive plan never runs once per request.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachlens.operators import cleaning, facts as facts_ops, metrics
from reachlens.operators.debtors import lines_of, lines_without
from reachlens.operators.scopes import report_scopes
from reachlens.plans import summary as summary_ops
from reachlens.session import new_work_dir, scratch
from reachlens.sources import catalog as catalog_io
from reachlens.sources import delivered_csv, tables
from reachlens.sources.tables import CONTACT_COLUMNS, PORTFOLIO_COLUMNS

RESULT_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("month_id", T.StringType()),
    T.StructField("verdict", T.StringType()), T.StructField("accounts", T.LongType()),
    T.StructField("contacted", T.LongType()), T.StructField("published", T.BooleanType()),
])
# What the detail and the summary read of a cleaned contact line.
REPORTED_CONTACT_COLUMNS = ("month_id", "tax_id", "time_text", "reason", "reason_type", "agency", "is_digital", "is_phone", "contact_date", "status_code")
# A finished request's result, and the version that it put in force.
JOURNAL_SCHEMA = T.StructType([*RESULT_SCHEMA, T.StructField("version", T.StringType())])


class RunStopped(RuntimeError):
    """Raised when a run is stopped on purpose after a given number of writes."""


def raw_month_inputs(spark: SparkSession, tables_dir: str, use_delivered_files: bool = True):
    """Raw portfolio and contact lines of every month, from the exported tables or files.

    A month absent from an exported table takes that input from the
    delivered CSV files of ``source/<month>/``, conformed per file.
    """
    portfolio = tables.read_portfolio(spark, tables_dir).select(*PORTFOLIO_COLUMNS)
    contacts = tables.read_contacts(spark, tables_dir).select(*CONTACT_COLUMNS[:-1])
    if not use_delivered_files:
        return portfolio, contacts
    lines = tables.read_csv_lines(spark, tables_dir)
    p_files = delivered_csv.conform_files(lines, "portfolio").rows.select(*PORTFOLIO_COLUMNS)
    c_files = delivered_csv.conform_files(lines, "contacts").rows.select(*CONTACT_COLUMNS[:-1])
    p_files = p_files.join(portfolio.select("month_id").distinct(), "month_id", "left_anti")
    c_files = c_files.join(contacts.select("month_id").distinct(), "month_id", "left_anti")
    return portfolio.unionByName(p_files), contacts.unionByName(c_files)


def input_line_counts(spark: SparkSession, tables_dir: str, use_delivered_files: bool = True, months: list[str] | None = None) -> DataFrame:
    """Raw lines of each month's portfolio and contact inputs (tables first, else delivered files); of ``months`` only, if given."""
    wanted = F.lit(True) if months is None else F.col("month_id").isin(*months)
    p = tables.read_portfolio(spark, tables_dir).where(wanted).groupBy("month_id").agg(F.count(F.lit(1)).alias("portfolio_lines"))
    c = tables.read_contacts(spark, tables_dir).where(wanted).groupBy("month_id").agg(F.count(F.lit(1)).alias("contact_lines"))
    counts = p.join(c, "month_id", "full")
    if use_delivered_files:
        lines = tables.read_csv_lines(spark, tables_dir)
        files = delivered_csv.delivered_files(lines).where(wanted)
        data = (lines.where((F.col("line_no") > 1) & (F.col("line") != "")).join(files, ["file_id", "file_path"])
                .groupBy("month_id").agg(F.count_if(F.col("kind") == "portfolio").alias("p_file_lines"),
                                         F.count_if(F.col("kind") == "contacts").alias("c_file_lines")))
        counts = counts.join(data, "month_id", "full").withColumns({
            "portfolio_lines": F.coalesce("portfolio_lines", "p_file_lines"), "contact_lines": F.coalesce("contact_lines", "c_file_lines")})
    return counts.select("month_id", F.coalesce("portfolio_lines", F.lit(0).cast("long")).alias("portfolio_lines"),
                         F.coalesce("contact_lines", F.lit(0).cast("long")).alias("contact_lines"))


def scan_month(spark: SparkSession, tables_dir: str, use_delivered_files: bool = True) -> DataFrame:
    """Per request: raw lines of the month's two inputs and whether the month can run."""
    requests = tables.read_requests(spark, tables_dir)
    counts = input_line_counts(spark, tables_dir, use_delivered_files)
    out = requests.join(counts, "month_id", "left").select(
        "request_id", "month_id",
        F.coalesce("portfolio_lines", F.lit(0).cast("long")).alias("portfolio_lines"),
        F.coalesce("contact_lines", F.lit(0).cast("long")).alias("contact_lines"))
    return out.withColumn("ready", (F.col("month_id") != "") & (F.col("portfolio_lines") > 0)
                          & (F.col("contact_lines") > 0))


def new_months(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Requested months not yet in the catalog, with the first request asking for each."""
    asked = requests.where(F.col("month_id") != "").groupBy("month_id").agg(
        F.min("request_id").alias("first_request_id"))
    return asked.join(catalog.select("month_id"), "month_id", "left_anti")


@dataclass
class Store:
    """Folder layout of the published outputs."""

    root: str

    @property
    def detail(self) -> str:
        return f"{self.root}/detail"

    @property
    def detail_json(self) -> str:
        return f"{self.root}/detail_json"

    @property
    def summary(self) -> str:
        return f"{self.root}/summary"

    @property
    def catalog(self) -> str:
        return f"{self.root}/catalog"

    @property
    def index(self) -> str:
        return f"{self.root}/index"

    @property
    def rejected_files(self) -> str:
        return f"{self.root}/rejected_files"

    @property
    def journal(self) -> str:
        return f"{self.root}/journal"

    @property
    def later_journals(self) -> str:
        """Journals that replaced the first one, as numbered versions."""
        return f"{self.root}/later_journals"

    @property
    def month_outputs(self) -> tuple[str, str, str]:
        return self.detail, self.detail_json, self.summary


def current_journal(spark: SparkSession, store: Store) -> str:
    """Folder of the journal in force."""
    return catalog_io.newest_version(spark, store.later_journals) or store.journal


def read_journal(spark: SparkSession, store: Store) -> dict:
    """The journal's entries by request id: one for each request whose data were all written."""
    journal = current_journal(spark, store)
    if not tables.path_exists(spark, journal):
        return {}
    return {r["request_id"]: r for r in spark.read.schema(JOURNAL_SCHEMA).parquet(journal).collect()}


def superseded_folders(spark: SparkSession, store: Store) -> list[str]:
    """Versions that the journal in force doesn't name, stopped writes included, and earlier journals."""
    named = {f"version={entry['version']}" for entry in read_journal(spark, store).values()}
    found = [f"{output}/{name}" for output in store.month_outputs for name in tables.folder_names(spark, output) if name not in named]
    journals = [store.journal, *(f"{store.later_journals}/{name}" for name in tables.folder_names(spark, store.later_journals))]
    current = current_journal(spark, store)
    return found + [j for j in journals if j != current and tables.path_exists(spark, j)]


def read_published(spark: SparkSession, store: Store, output: str, fmt: str = "parquet") -> DataFrame | None:
    """One output of all published months, each in the version of its latest request; None before the first one.

    ``output`` is one of the store's folders: ``store.detail`` (parquet), ``store.detail_json`` or ``store.summary`` (text).
    """
    journal = read_journal(spark, store)
    in_force = {journal[k]["month_id"]: journal[k]["version"] for k in sorted(journal)}
    folders = [f"{output}/version={version}" for version in in_force.values() if version is not None]
    if not folders:
        return None
    return spark.read.format(fmt).option("basePath", output).load(folders).drop("version")


def read_index(spark: SparkSession, store: Store) -> str | None:
    """The text of the index document, if one was written."""
    newest = catalog_io.newest_version(spark, store.index)
    return spark.read.text(newest, wholetext=True).first()["value"].strip() if newest else None


def gate_verdict(accounts: int, contacted: int) -> str:
    return "error" if accounts == 0 else "warning" if 2 * contacted < accounts else "pass"


class Refresh:
    """One publishing run over the requests of a data folder into a store.

    ``requests`` replaces the data folder's own. ``without`` holds normalized ids (tax_id) of debtors whose lines are left out.
    Runs over the same folder can share work: ``cleaned`` holds its cleaned portfolio and contact lines, written before, and ``staged`` the months
    computed by ``stage``.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, store_root: str, use_delivered_files: bool = True,
                 stop_after_writes: int | None = None, requests: DataFrame | None = None, without: DataFrame | None = None,
                 cleaned: tuple[DataFrame, DataFrame] | None = None, staged: dict | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.store = Store(store_root)
        self.use_delivered_files = use_delivered_files
        self.stop_after_writes = stop_after_writes
        self.requests = requests
        self.without = without
        self.cleaned = cleaned
        self.staged = staged
        self.writes = 0

    def _write(self, action) -> None:
        action()
        self.writes += 1
        if self.stop_after_writes is not None and self.writes >= self.stop_after_writes:
            raise RunStopped(f"stopped after {self.writes} writes")

    def _requests(self) -> list:
        """The run's control table: one row per requested run, in order."""
        requests = tables.read_requests(self.spark, self.tables_dir) if self.requests is None else self.requests
        return sorted(requests.collect(), key=lambda r: r["request_id"])

    def run(self) -> DataFrame:
        """Run all requests that aren't finished; one result row per request. Staged data are removed at the end."""
        with scratch(self.spark):
            return self._run()

    def _valid_requests(self, pending: list) -> set:
        """Ids of those requests that name a label, a period and a month with both inputs."""
        named = [r for r in pending if r["month_id"] and r["mes_label"] and r["mes_periodo"]]
        asked = sorted({r["month_id"] for r in named})
        counts = input_line_counts(self.spark, self.tables_dir, self.use_delivered_files, asked).collect() if asked else []
        ready = {c["month_id"] for c in counts if c["portfolio_lines"] > 0 and c["contact_lines"] > 0}
        return {r["request_id"] for r in named if r["month_id"] in ready}

    def stage(self) -> dict:
        """Compute the months of all unfinished requests, for several runs to take them from (``staged``), such as a run and its restart.

        Call it within ``session.scratch``, which removes the staged data when the last run is over.
        """
        done = read_journal(self.spark, self.store)
        pending = [r for r in self._requests() if r["request_id"] not in done]
        valid = self._valid_requests(pending)
        months = sorted({r["month_id"] for r in pending if r["request_id"] in valid})
        return {"valid": valid} | (self._stage(months) if months else {})

    def _run(self) -> DataFrame:
        spark = self.spark
        request_rows = self._requests()
        done = read_journal(spark, self.store)
        pending = [r for r in request_rows if r["request_id"] not in done]
        valid = self._valid_requests(pending) if self.staged is None else self.staged["valid"]
        # Only months with unfinished requests are computed.
        months = sorted({r["month_id"] for r in pending if r["request_id"] in valid})
        results = []
        listed = {r["month_id"] for r in self._catalog().select("month_id").collect()}
        if months:
            staged = self._stage(months) if self.staged is None else self.staged
            gate = {r["month_id"]: r for r in staged["gate"].collect()}
        for r in request_rows:
            if r["request_id"] in done:
                results.append(tuple(done[r["request_id"]])[:-1])
                self._list_month(r, listed)
                continue
            if r["request_id"] not in valid:
                results.append((r["request_id"], r["month_id"], "error", None, None, False))
                continue
            g = gate.get(r["month_id"])
            accounts, contacted = (g["accounts"], g["contacted"]) if g else (0, 0)
            verdict = gate_verdict(accounts, contacted)
            published = verdict != "error"
            results.append((r["request_id"], r["month_id"], verdict, accounts, contacted, published))
            if published:
                self._publish(r, staged, results[-1])
                self._list_month(r, listed)
        index = catalog_io.index_document(self._catalog())
        if index.first()["document"] != read_index(spark, self.store):
            self._write(lambda: index.coalesce(1).write.text(catalog_io.next_version(spark, self.store.index)))
        return spark.createDataFrame(results, RESULT_SCHEMA)

    def months_with(self, debtors: DataFrame) -> list[str]:
        """Published months whose inputs or stored records hold lines of ``debtors``."""
        journal = read_journal(self.spark, self.store)
        inputs = self.cleaned or raw_month_inputs(self.spark, self.tables_dir, self.use_delivered_files)
        held = [*inputs, read_published(self.spark, self.store, self.store.detail)]
        months = {r["month_id"] for lines in held if lines is not None
                  for r in lines_of(lines.select("month_id", "tax_id"), debtors, self.cleaned is not None).select("month_id").distinct().collect()}
        return sorted(months & {entry["month_id"] for entry in journal.values()})

    def republish(self, months: list[str]) -> None:
        """Write published months anew from their inputs, each as its latest request asked, and put all in force at once.

        The new journal counts what is left in them. A month without accounts has no version in force. Other months' entries stay as they are.
        """
        if not months:
            return
        with scratch(self.spark):
            journal, requests = read_journal(self.spark, self.store), {r["request_id"]: r for r in self._requests()}
            entries = {k: tuple(entry) for k, entry in journal.items()}
            staged = self._stage(months)
            gate = {r["month_id"]: (r["accounts"], r["contacted"]) for r in staged["gate"].collect()}
            for month in months:
                own = [k for k, entry in journal.items() if entry["month_id"] == month]
                accounts, contacted = gate.get(month, (0, 0))
                version = self._write_version(requests[max(own)], staged) if accounts else None
                entries |= {k: (k, month, gate_verdict(accounts, contacted), accounts, contacted, accounts > 0, version) for k in own}
            new_journal = self.spark.createDataFrame(list(entries.values()), JOURNAL_SCHEMA)
            self._write(lambda: new_journal.coalesce(1).write.parquet(catalog_io.next_version(self.spark, self.store.later_journals)))

    def _stage(self, months) -> dict:
        """Compute every requested month once and stage it under the checkpoint folder.

        Each intermediate is written and read back, which cuts the lineage: a
        lost executor recomputes from the staged files, not from the raw scan.
        """
        spark = self.spark
        stage = new_work_dir(spark, "refresh-stage")

        def staged(df: DataFrame, name: str, by_month: bool = True) -> DataFrame:
            writer = df.write.partitionBy("month_id") if by_month else df.write
            writer.parquet(f"{stage}/{name}")
            return spark.read.schema(df.schema).parquet(f"{stage}/{name}")

        if self.use_delivered_files:
            lines = tables.read_csv_lines(spark, self.tables_dir)
            heads = delivered_csv.file_heads(lines)
            delivered_csv.write_rejected_files([delivered_csv.conform_files(lines, kind, heads) for kind in delivered_csv.KINDS],
                                               catalog_io.next_version(spark, self.store.rejected_files))
        inputs = self.cleaned or raw_month_inputs(spark, self.tables_dir, self.use_delivered_files)
        portfolio, contacts = [lines.where(F.col("month_id").isin(*months)) for lines in inputs]
        if self.without is not None:
            portfolio, contacts = [lines_without(lines, self.without, self.cleaned is not None) for lines in (portfolio, contacts)]
        # Contacts and facts are only aggregated later, never read by month, so
        # they are staged unpartitioned (no per-task sort by month on write).
        if self.cleaned is None:
            portfolio = cleaning.clean_portfolio(portfolio)
            contacts = cleaning.clean_contacts(contacts)
        if self.cleaned is None or self.without is not None:
            contacts = staged(contacts.select(*REPORTED_CONTACT_COLUMNS), "contacts", by_month=False)
        facts = staged(facts_ops.account_facts(portfolio, contacts), "facts", by_month=False)
        dictionary = staged(facts_ops.dimension_dictionary(facts), "dictionary", by_month=False)
        scopes = staged(report_scopes(facts, dictionary), "scopes", by_month=False)
        detail = staged(facts_ops.detail_records(facts, dictionary), "detail")
        cube = staged(metrics.scoped_cube(facts, scopes), "cube", by_month=False)
        volume = staged(metrics.daily_volume(contacts, scopes), "volume", by_month=False)
        reasons = staged(metrics.phone_reasons(contacts, scopes), "reasons", by_month=False)
        blocks = summary_ops.metrics_blocks(cube, scopes, volume, reasons)
        documents = staged(summary_ops.month_documents(blocks, dictionary), "documents", by_month=False)
        gate = facts.groupBy("month_id").agg(F.count(F.lit(1)).alias("accounts"),
                                             F.count_if(F.col("contact_count") > 0).alias("contacted"))
        return {"detail": detail, "documents": documents, "gate": gate}

    def _publish(self, r, staged, result) -> None:
        entry = self.spark.createDataFrame([(*result, self._write_version(r, staged))], JOURNAL_SCHEMA)
        self._write(lambda: entry.coalesce(1).write.mode("append").parquet(current_journal(self.spark, self.store)))

    def _write_version(self, r, staged) -> str:
        """Write a month's outputs as a new version, not yet in force, and return its name."""
        spark, store, month = self.spark, self.store, r["month_id"]
        version = uuid.uuid4().hex

        def write(df: DataFrame, output: str, fmt: str) -> None:
            self._write(lambda: df.write.partitionBy("month_id").format(fmt).save(f"{output}/version={version}"))

        detail = staged["detail"].where(F.col("month_id") == month)
        write(detail, store.detail, "parquet")
        write(facts_ops.detail_json(detail), store.detail_json, "text")
        request = spark.createDataFrame(
            [(r["request_id"], month, r["mes_label"], r["mes_periodo"], r["as_of"])],
            "request_id long, month_id string, mes_label string, mes_periodo string, as_of timestamp")
        doc = summary_ops.summary_json(staged["documents"], request).select("month_id", "summary")
        write(doc, store.summary, "text")
        return version

    def _list_month(self, r, listed: set) -> None:
        """Add a published request's month to the catalog unless it is among those ``listed``."""
        if r["month_id"] not in listed:
            self._write(lambda: catalog_io.register(self.spark, self.store.catalog, self._initial_catalog(),
                                                    r["month_id"], r["mes_label"], r["mes_periodo"]))
            listed.add(r["month_id"])

    def _initial_catalog(self) -> DataFrame:
        return tables.read_catalog_table(self.spark, self.tables_dir)

    def _catalog(self) -> DataFrame:
        return catalog_io.read_current(self.spark, self.store.catalog, self._initial_catalog())


def refresh(spark: SparkSession, tables_dir: str, store_root: str, use_delivered_files: bool = True,
            stop_after_writes: int | None = None) -> DataFrame:
    """Run every request of a data folder into a store; returns one result row per request."""
    return Refresh(spark, tables_dir, store_root, use_delivered_files, stop_after_writes).run()


def fresh_store(spark: SparkSession) -> str:
    return new_work_dir(spark, f"store-{uuid.uuid4().hex[:6]}")


# Jobs over a data folder ------------------------------------------------------------

def monthly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every requested month end to end into a fresh store; one result row per request."""
    return refresh(spark, tables_dir, fresh_store(spark))


def register_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog after publishing every request in order."""
    store = Store(fresh_store(spark))
    Refresh(spark, tables_dir, store.root).run()
    final = catalog_io.read_current(spark, store.catalog, tables.read_catalog_table(spark, tables_dir))
    return final.select(*catalog_io.CATALOG_SCHEMA.fieldNames())


def publish_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index document that lists the published months, as written after all requests."""
    store = Store(fresh_store(spark))
    Refresh(spark, tables_dir, store.root).run()
    return spark.read.text(catalog_io.newest_version(spark, store.index)).select(F.col("value").alias("document"))


def replace_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail store after applying every valid request, reruns included, to an empty store.

    Only the exported tables are inputs here, so a month known only from
    delivered files is not written.
    """
    store = Store(fresh_store(spark))
    Refresh(spark, tables_dir, store.root, use_delivered_files=False).run()
    detail = read_published(spark, store, store.detail)
    cols = ["month_id", "tax_id", "contact_count", "last_status", "modal_status", "aging_band", "balance_band"]
    if detail is None:
        return spark.createDataFrame([], "month_id string, tax_id string, contact_count long, last_status string, "
                                         "modal_status string, aging_band int, balance_band int")
    return detail.select(*cols)


def published_state(spark: SparkSession, store: Store, initial_catalog: DataFrame) -> DataFrame:
    """Per month in the detail store: stored detail records and its catalog position."""
    detail = read_published(spark, store, store.detail)
    if detail is None:
        return spark.createDataFrame([], "month_id string, detail_rows long, catalog_position int")
    counts = detail.groupBy("month_id").agg(F.count(F.lit(1)).alias("detail_rows"))
    cat = catalog_io.read_current(spark, store.catalog, initial_catalog).select(
        "month_id", F.col("position").alias("catalog_position"))
    return counts.join(cat, "month_id", "left")


def resume_after_stop(spark: SparkSession, tables_dir: str, stop_after_writes: int = 7) -> DataFrame:
    """Stop a run after a write, restart it, and report the published months.

    The first attempt stops after ``stop_after_writes`` writes (inside a
    month's publication); the restart skips finished requests and rewrites
    the interrupted month whole. The result equals that of one uninterrupted
    run. Both take their months from the same staged data, so no month is computed twice.
    """
    store = Store(fresh_store(spark))
    with scratch(spark):
        staged = Refresh(spark, tables_dir, store.root).stage()
        try:
            Refresh(spark, tables_dir, store.root, stop_after_writes=stop_after_writes, staged=staged).run()
        except RunStopped:
            pass
        Refresh(spark, tables_dir, store.root, staged=staged).run()
    return published_state(spark, store, tables.read_catalog_table(spark, tables_dir))


def account_detail_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail records written as JSON array lines under each month's partition, read back."""
    from reachlens.plans.report import MonthInputs
    out = new_work_dir(spark, "detail-json")
    m = MonthInputs.load(spark, tables_dir)
    facts_ops.detail_json(facts_ops.detail_records(m.facts, m.dictionary)).write.partitionBy("month_id").text(out)
    return spark.read.schema("value string, month_id string").text(out).select("month_id", F.col("value").alias("record"))


def scan_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog of published months as a flat table, front first."""
    return (tables.read_catalog_table(spark, tables_dir)
            .select("month_id", "label", "periodo", "position").orderBy("position"))


def scan_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: whether both inputs of its month exist, with their raw line counts."""
    return scan_month(spark, tables_dir)


def new_months_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested months that are not yet in the catalog."""
    return new_months(tables.read_requests(spark, tables_dir), tables.read_catalog_table(spark, tables_dir))
