"""Report jobs over a data folder: each takes (spark, tables_dir) and returns a DataFrame.

These are the entry points a scheduler calls. The returned plan is lazy; small
tables that it refers to many times are written to the checkpoint folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens import config
from reachlens import functions as R
from reachlens.operators import approx, cleaning, diagnostics, facts as facts_ops, id_repair, journeys, metrics, profile, promises, quality
from reachlens.operators import scopes as scope_ops
from reachlens.operators.sizing import checked_broadcast
from reachlens.session import materialize, new_work_dir
from reachlens.sources import delivered_csv, tables


class MonthInputs:
    """Cleaned portfolio and contact lines of a data folder, with derived tables.

    Derived tables are built lazily and shared by one job's plan.
    """

    def __init__(self, portfolio_raw: DataFrame, contacts_raw: DataFrame):
        self.portfolio_raw = portfolio_raw
        self.contacts_raw = contacts_raw
        self.portfolio = cleaning.clean_portfolio(portfolio_raw)
        self.contacts = cleaning.clean_contacts(contacts_raw)
        self._facts = None
        self._dictionary = None
        self._scopes = None
        self._cubes = {}

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "MonthInputs":
        return cls(tables.read_portfolio(spark, tables_dir), tables.read_contacts(spark, tables_dir))

    @property
    def facts(self) -> DataFrame:
        if self._facts is None:
            self._facts = facts_ops.account_facts(self.portfolio, self.contacts)
        return self._facts

    @property
    def dictionary(self) -> DataFrame:
        """Dimension dictionaries of the portfolio, written once to the checkpoint folder.

        Months x distinct product groups, states and agencies: small, and
        needed by the detail export, the scopes and the summary, so the
        portfolio is scanned for it once per job.
        """
        if self._dictionary is None:
            self._dictionary = materialize(facts_ops.dimension_dictionary(self.portfolio), "dictionary")
        return self._dictionary

    @property
    def scopes(self) -> DataFrame:
        """Report scopes, written once to the checkpoint folder.

        A job refers to the scopes many times (roll-ups, dense grids, final
        joins); the table is tiny (months x agencies) and derived from the
        dictionary, so the portfolio is not rescanned at every reference.
        """
        if self._scopes is None:
            self._scopes = materialize(scope_ops.report_scopes(self.portfolio, self.dictionary), "scopes")
        return self._scopes

    def cube(self, cap: int = config.FREQUENCY_CAP) -> DataFrame:
        """The scoped account cube, written once per cap to the checkpoint folder.

        Bounded by months x scopes x 9 x 8 x (cap + 1) x 2 rows whatever the
        number of accounts; every account chart of a job reads it.
        """
        if cap not in self._cubes:
            self._cubes[cap] = materialize(metrics.scoped_cube(self.facts, self.scopes, cap), "cube")
        return self._cubes[cap]


def _inputs(spark, tables_dir) -> MonthInputs:
    return MonthInputs.load(spark, tables_dir)


# Cleaning jobs -------------------------------------------------------------

def clean_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every portfolio line cleaned to the fixed typed schema."""
    return _inputs(spark, tables_dir).portfolio


def clean_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contact line cleaned, with channel flags, contact date and status code."""
    return _inputs(spark, tables_dir).contacts


def normalize_tax_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw debtor id texts of both tables with their normalized ids."""
    return cleaning.tax_id_mapping(tables.read_portfolio(spark, tables_dir), tables.read_contacts(spark, tables_dir))


def clean_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw balance texts with their decimal values."""
    return cleaning.balance_mapping(tables.read_portfolio(spark, tables_dir))


def clean_days_overdue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw days-overdue texts with their day counts."""
    return cleaning.days_mapping(tables.read_portfolio(spark, tables_dir))


def classify_person_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw person-type texts with their F/J class."""
    return cleaning.person_type_mapping(tables.read_portfolio(spark, tables_dir))


def classify_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw action texts with their channel flags."""
    return cleaning.channel_mapping(tables.read_contacts(spark, tables_dir))


def dated_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw date texts with their calendar dates (null when undated)."""
    return cleaning.date_mapping(tables.read_contacts(spark, tables_dir))


def pick_status_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw outcome triples with the chosen outcome text."""
    return cleaning.status_text_mapping(tables.read_contacts(spark, tables_dir))


def encode_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct chosen outcome texts with their status codes."""
    return cleaning.status_code_mapping(tables.read_contacts(spark, tables_dir))


def unknown_status_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome texts that fall through to the two-letter fallback."""
    return cleaning.unknown_status_phrases(tables.read_contacts(spark, tables_dir))


# Bands, profile and account facts ------------------------------------------

def band_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portfolio lines per month and aging band."""
    p = _inputs(spark, tables_dir).portfolio
    return p.groupBy("month_id", R.aging_band("days_overdue").alias("aging_band")).agg(
        F.count(F.lit(1)).alias("lines"))


def band_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portfolio lines per month and balance band."""
    p = _inputs(spark, tables_dir).portfolio
    return p.groupBy("month_id", R.balance_band("balance").alias("balance_band")).agg(
        F.count(F.lit(1)).alias("lines"))


def contact_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact lines per month and normalized debtor id."""
    return profile.contact_counts(_inputs(spark, tables_dir).contacts)


def last_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of each debtor's latest contact per month."""
    return profile.last_status(_inputs(spark, tables_dir).contacts)


def modal_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent status of each debtor's contacts per month."""
    return profile.modal_status(_inputs(spark, tables_dir).contacts)


def account_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned portfolio line with its contact profile and bands."""
    return _inputs(spark, tables_dir).facts


def dimension_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, sorted distinct product groups, states and agencies with indexes."""
    return facts_ops.dimension_dictionary(_inputs(spark, tables_dir).portfolio)


def account_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 14-field detail record of every portfolio line."""
    m = _inputs(spark, tables_dir)
    return facts_ops.detail_records(m.facts, m.dictionary)


# Detail filters used by the report page: old, large, uncontacted personal debts.
DETAIL_FILTER = dict(aging_bands=[6, 7, 8], balance_bands=[4, 5, 6, 7], person_types=["F"], contact_range=(0, 0))


def filter_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail records of old, large, uncontacted personal debts."""
    m = _inputs(spark, tables_dir)
    return facts_ops.filter_detail(m.facts, dictionary=m.dictionary, **DETAIL_FILTER)


# Scoped metrics ---------------------------------------------------------------

def metrics_by_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's scopes with account and contact-line counts."""
    m = _inputs(spark, tables_dir)
    return metrics.metrics_by_agency(m.cube(), m.contacts, m.scopes)


def coverage_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts, contacted and uncontacted per month and scope."""
    m = _inputs(spark, tables_dir)
    return metrics.coverage_kpis(m.cube(), m.scopes)


def promise_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose latest or modal status is a promise to pay."""
    m = _inputs(spark, tables_dir)
    return metrics.promise_count(m.cube(), m.scopes)


def coverage_by_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage for all nine aging bands per month and scope."""
    m = _inputs(spark, tables_dir)
    return metrics.coverage_by_aging(m.cube(), m.scopes)


def coverage_by_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage per non-empty balance band per month and scope."""
    m = _inputs(spark, tables_dir)
    return metrics.coverage_by_balance(m.cube())


def gap_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense aging-by-balance grid of uncontacted and total accounts."""
    m = _inputs(spark, tables_dir)
    return metrics.gap_matrix(m.cube(), m.scopes)


def contact_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts by number of contacts, 0 to 6 or more."""
    m = _inputs(spark, tables_dir)
    return metrics.contact_frequency(m.cube(), m.scopes)


def capped_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts by number of contacts, 0 to 5 or more."""
    m = _inputs(spark, tables_dir)
    return metrics.contact_frequency(m.cube(cap=5), m.scopes, cap=5)


def largest_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest uncontacted aging band count per scope, at least 1."""
    m = _inputs(spark, tables_dir)
    return metrics.largest_gap(metrics.coverage_by_aging(m.cube(), m.scopes))


def largest_cell_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest uncontacted gap-matrix cell per scope, at least 1."""
    m = _inputs(spark, tables_dir)
    return metrics.largest_cell_gap(metrics.gap_matrix(m.cube(), m.scopes))


def exposure_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance sums per aging band and per balance band."""
    m = _inputs(spark, tables_dir)
    return metrics.exposure_by_band(m.cube(), m.scopes)


def custom_balance_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap matrix under the four-band balance split (cuts at 500, 1000 and 5000)."""
    m = _inputs(spark, tables_dir)
    bounds = config.FOUR_BALANCE_BOUNDS
    facts = facts_ops.account_facts(m.portfolio, m.contacts, balance_bounds=bounds)
    cube = metrics.scoped_cube(facts, m.scopes)
    return metrics.gap_matrix(cube, m.scopes, n_balance=len(bounds) + 1)


def daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digital and phone contacts per day, per month and scope, in date order."""
    m = _inputs(spark, tables_dir)
    return metrics.daily_volume(m.contacts, m.scopes)


def contact_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and phone contact counts per month and scope as the report shows them."""
    m = _inputs(spark, tables_dir)
    return metrics.contact_totals(metrics.daily_volume(m.contacts, m.scopes), m.scopes)


def phone_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone contacts by outcome reason per scope, ranked, with colours."""
    m = _inputs(spark, tables_dir)
    return metrics.phone_reasons(m.contacts, m.scopes)


def all_channel_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts of every channel by detailed reason per scope, ranked, colours cycling."""
    m = _inputs(spark, tables_dir)
    return metrics.all_channel_reasons(m.contacts, m.scopes)


def filter_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (month, portfolio agency) slice with its accounts, contacted and contact lines."""
    m = _inputs(spark, tables_dir)
    return metrics.agency_slices(m.facts, m.contacts)


def own_agency_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agency, coverage from its own contacts to its own accounts only."""
    m = _inputs(spark, tables_dir)
    return metrics.own_agency_coverage(m.portfolio, m.contacts)


def catalog_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage per data month joined to its catalog entry."""
    m = _inputs(spark, tables_dir)
    return metrics.catalog_coverage(m.facts, tables.read_catalog_table(spark, tables_dir))


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, whether its results may be published."""
    m = _inputs(spark, tables_dir)
    return quality.quality_gate(m.facts, m.contacts)


# Delivered CSV files ------------------------------------------------------------

def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every header cell of every delivered file, folded to its canonical form."""
    return delivered_csv.header_fields(tables.read_csv_lines(spark, tables_dir))


def resolve_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file and canonical column: the header position it is read from."""
    mapping = delivered_csv.resolve_aliases(tables.read_csv_lines(spark, tables_dir))
    return mapping.select("file_id", "column_name", "source_position", "missing_required")


def delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every delivered file, whether it can be used and what it lacks."""
    return delivered_csv.delivery_report(tables.read_csv_lines(spark, tables_dir))


def _conform(spark: SparkSession, tables_dir: str, kind: str) -> delivered_csv.IngestResult:
    """Conform the delivered files of one kind; those set aside are written beside the run's other outputs."""
    result = delivered_csv.conform_files(tables.read_csv_lines(spark, tables_dir), kind)
    delivered_csv.write_rejected_files([result], new_work_dir(spark, f"{kind}-rejected-files"))
    return result


def import_source_folders(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """Account facts of every month folder ``root``/source/<YYYY-MM> of delivered CSV files, with each line's file.

    Files without a required column are written to ``report_dir``/rejected_files with what they lack, and months without a usable
    file of either kind to ``report_dir``/incomplete_months; these months give no rows. An earlier run's report is never
    overwritten: each run needs a new ``report_dir``. The files' records are written once under the checkpoint folder, since headers,
    reports and rows are all taken from them.
    """
    report_dir = report_dir or new_work_dir(spark, "import-report")
    lines = materialize(delivered_csv.read_source_folders(spark, root), "delivered-records")
    heads = delivered_csv.file_heads(lines)
    portfolio, contacts = (delivered_csv.conform_files(lines, kind, heads) for kind in ("portfolio", "contacts"))
    delivered_csv.write_rejected_files([portfolio, contacts], f"{report_dir}/rejected_files")
    usable = delivered_csv.delivery_report(lines, heads).where("accepted").groupBy("month_id").agg(F.count_distinct("kind").alias("kinds"))
    months = materialize(delivered_csv.delivered_files(heads).select("month_id").distinct().join(usable, "month_id", "left"), "months")
    months.where("kinds IS NULL OR kinds < 2").select("month_id").write.parquet(f"{report_dir}/incomplete_months")
    complete = F.broadcast(months.where("kinds = 2").select("month_id"))
    files = delivered_csv.delivered_files(heads, "portfolio").select("file_id", "file_path")
    accounts = cleaning.clean_portfolio(portfolio.rows.join(complete, "month_id", "left_semi"), keep=("file_id",)).join(checked_broadcast(files), "file_id")
    return facts_ops.account_facts(accounts, cleaning.clean_contacts(contacts.rows), keep=("file_path",))


def ingest_portfolio_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered portfolio files with varying headers, parsed and cleaned."""
    result = _conform(spark, tables_dir, "portfolio")
    return cleaning.clean_portfolio(result.rows, keep=("file_id", "line_no"))


def ingest_contact_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered contact-log files with varying headers, parsed and cleaned."""
    result = _conform(spark, tables_dir, "contacts")
    return cleaning.clean_contacts(result.rows, keep=("file_id", "line_no"))


# Data-quality diagnostics -------------------------------------------------------

def validate_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portfolio lines per month and cleaning fallback; affected lines go to a quarantine table."""
    flagged = diagnostics.portfolio_issue_flags(tables.read_portfolio(spark, tables_dir))
    quarantine = diagnostics.write_quarantine(flagged, new_work_dir(spark, "portfolio-quarantine"))
    return diagnostics.issue_counts(quarantine)


def validate_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact lines per month and issue; affected lines go to a quarantine table."""
    m = _inputs(spark, tables_dir)
    flagged = diagnostics.contact_issue_flags(m.contacts_raw, m.portfolio)
    quarantine = diagnostics.write_quarantine(flagged, new_work_dir(spark, "contact-quarantine"))
    return diagnostics.issue_counts(quarantine)


def orphan_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debtors contacted in a month without a portfolio line that month."""
    m = _inputs(spark, tables_dir)
    return diagnostics.orphan_contacts(m.contacts, m.portfolio)


def repeated_portfolio_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debtor ids with more than one portfolio line in a month."""
    return diagnostics.repeated_portfolio_ids(tables.read_portfolio(spark, tables_dir))


def duplicate_contact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly repeated raw contact lines per month."""
    return diagnostics.duplicate_contact_rows(tables.read_contacts(spark, tables_dir))


def late_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact lines dated outside their export month."""
    return diagnostics.late_contacts(_inputs(spark, tables_dir).contacts)


def portfolio_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debtor ids entering, staying in and leaving the portfolio month over month."""
    return diagnostics.portfolio_movement(_inputs(spark, tables_dir).portfolio)


def account_contact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per debtor id: months in the portfolio, months contacted and contacts over the history."""
    m = _inputs(spark, tables_dir)
    return diagnostics.account_contact_history(m.portfolio, m.contacts)


def cross_agency_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact lines made by an agency other than the account's holder."""
    m = _inputs(spark, tables_dir)
    return diagnostics.cross_agency_contacts(m.portfolio, m.contacts)


# Debtors over time -----------------------------------------------------------------

def promise_follow_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debtors who promised to pay in one month, and their presence and balance in the next."""
    m = _inputs(spark, tables_dir)
    return journeys.promise_follow_up(m.portfolio_raw, m.contacts)


def uncontacted_streak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debtors left without any contact for two or more consecutive portfolio months."""
    m = _inputs(spark, tables_dir)
    return journeys.uncontacted_streak(m.portfolio_raw, m.contacts)


def attempts_to_first_promise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact attempts before a debtor's first promise of the month, by agency."""
    return journeys.attempts_to_first_promise(_inputs(spark, tables_dir).contacts)


def contact_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts and phone outcomes per weekday and hour."""
    m = _inputs(spark, tables_dir)
    return journeys.contact_hours(m.contacts, m.scopes)


def aging_roll_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How debtors move between aging bands from month to month, contacted or not."""
    m = _inputs(spark, tables_dir)
    return journeys.aging_roll_rates(m.portfolio_raw, m.contacts)


def promise_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each debtor's chance of promising to pay in the latest month, judged by the months before."""
    m = _inputs(spark, tables_dir)
    return journeys.promise_propensity(m.portfolio_raw, m.contacts)


def promise_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The channel of the latest contact before each promise to pay."""
    return promises.promise_attribution(_inputs(spark, tables_dir).contacts)


def time_to_promise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of debtors that have promised to pay by each day after entering the portfolio."""
    m = _inputs(spark, tables_dir)
    return promises.time_to_promise(m.portfolio, m.contacts)


def call_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The debtors whom each agency should call first, as many as it can call in a day."""
    m = _inputs(spark, tables_dir)
    return promises.call_list(m.portfolio_raw, m.contacts)


# The second creditor's contracts, which change agencies --------------------------------

def agency_handover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact and promise rates of debtors before and after their agency changed, beside those of similar debtors who stayed."""
    contacts = cleaning.clean_contacts(tables.read_table(spark, tables_dir, "transfer_contacts"))
    return promises.agency_handover(tables.read_table(spark, tables_dir, "transfer_portfolio"), contacts)


def repaired_contact_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account that each mistyped id in the contact log means, where only one can be meant."""
    contacts, portfolio = (tables.read_table(spark, tables_dir, f"transfer_{name}").select("month_id", R.normalize_tax_id("tax_id").alias("tax_id")) for name in ("contacts", "portfolio"))
    return id_repair.propose_accounts(contacts, portfolio)


# Approximate aggregates -------------------------------------------------------------

def approx_contacted_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct contacted debtors per month, scope and day."""
    m = _inputs(spark, tables_dir)
    return approx.contacted_ids_per_day(m.contacts, m.scopes)


def approx_balance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate balance quartiles and 90th percentile per month and aging band."""
    p = _inputs(spark, tables_dir).portfolio
    return approx.balance_quantiles(p.withColumn("aging_band", R.aging_band("days_overdue")))


def approx_top_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent cleaned reasons per month."""
    return approx.top_reasons(_inputs(spark, tables_dir).contacts)


# Summary document ------------------------------------------------------------------

def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary JSON document of every valid run request whose month has data.

    A request is valid when its month id, label and period are filled. The
    month's inputs are its exported lines, or its delivered CSV files when it
    has no exported lines; the document is the one the publishing run writes.
    """
    from reachlens.plans import publish, summary as summary_ops
    p_raw, c_raw = publish.raw_month_inputs(spark, tables_dir)
    m = MonthInputs(p_raw, c_raw)
    blocks = summary_ops.metrics_blocks(m.cube(), m.scopes, metrics.daily_volume(m.contacts, m.scopes),
                                        metrics.phone_reasons(m.contacts, m.scopes))
    documents = summary_ops.month_documents(blocks, m.dictionary)
    requests = tables.read_requests(spark, tables_dir).where(
        (F.col("month_id") != "") & (F.col("mes_label") != "") & (F.col("mes_periodo") != ""))
    out = summary_ops.summary_json(documents, requests.select("request_id", "month_id", "mes_label",
                                                               "mes_periodo", "as_of"))
    return out.select("request_id", "month_id", "summary")

