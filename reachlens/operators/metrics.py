"""Coverage, frequency, volume and reason metrics per month and report scope.

Account metrics come from a small "cube": account facts aggregated once per
(month, agency, aging band, balance band, capped contact count, promise).
Its size is bounded by months x agencies x 9 x 8 x 7 x 2 whatever the number
of accounts, so every chart below is computed from it without touching the
account lines again. Contact metrics likewise aggregate the log per
(month, agency, ...) before rolling up to scopes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachlens import config
from reachlens import functions as R
from reachlens.operators.ranking import ranked
from reachlens.operators.scopes import roll_up_to_scopes, scope_agency_name, scope_grid
from reachlens.session import materialize

N_AGING = len(config.AGING_BOUNDS) + 1
N_BALANCE = len(config.BALANCE_BOUNDS) + 1
CUBE_KEYS = ("aging_band", "balance_band", "freq", "promised")


def facts_cube(facts: DataFrame, cap: int = config.FREQUENCY_CAP) -> DataFrame:
    """Account lines and balance per (month, agency, bands, min(contacts, cap), promised)."""
    promised = ((F.col("last_status") == config.PROMISE_STATUS)
                | (F.col("modal_status") == config.PROMISE_STATUS))
    return facts.groupBy(
        "month_id", "agency", "aging_band", "balance_band",
        F.least(F.col("contact_count"), F.lit(cap)).cast("int").alias("freq"),
        promised.alias("promised"),
    ).agg(F.count(F.lit(1)).alias("accounts"), F.sum("balance").alias("balance_sum"))


def scoped_cube(facts: DataFrame, scopes: DataFrame, cap: int = config.FREQUENCY_CAP) -> DataFrame:
    """The facts cube rolled up to report scopes."""
    return roll_up_to_scopes(facts_cube(facts, cap), scopes, CUBE_KEYS, ["accounts", "balance_sum"])


def _coverage_measures(accounts="accounts", contacted="contacted"):
    return [
        F.col(accounts).alias("accounts"),
        F.col(contacted).alias("contacted"),
        (F.col(accounts) - F.col(contacted)).alias("uncontacted"),
        R.coverage_pct(contacted, accounts).alias("pct"),
    ]


def _sum_accounts(cube: DataFrame, keys) -> DataFrame:
    return cube.groupBy("month_id", "scope", *keys).agg(
        F.sum("accounts").alias("accounts"),
        F.sum(F.when(F.col("freq") > 0, F.col("accounts")).otherwise(0)).alias("contacted"),
        F.sum(F.when(F.col("freq") == 0, F.col("accounts")).otherwise(0)).alias("uncontacted"),
        F.sum(F.when(F.col("promised"), F.col("accounts")).otherwise(0)).alias("promised"),
        F.sum("balance_sum").alias("balance_sum"),
    )


def _zero(c):
    return F.coalesce(F.col(c), F.lit(0).cast("long"))


def coverage_kpis(cube: DataFrame, scopes: DataFrame) -> DataFrame:
    """Accounts, contacted and uncontacted per month and scope (every scope listed)."""
    totals = _sum_accounts(cube, [])
    out = scopes.select("month_id", "scope").join(totals, ["month_id", "scope"], "left")
    return out.select("month_id", "scope", _zero("accounts").alias("accounts"),
                      _zero("contacted").alias("contacted"), _zero("uncontacted").alias("uncontacted"))


def promise_count(cube: DataFrame, scopes: DataFrame) -> DataFrame:
    """Accounts whose latest or most frequent status is a promise to pay."""
    totals = _sum_accounts(cube, [])
    out = scopes.select("month_id", "scope").join(totals, ["month_id", "scope"], "left")
    return out.select("month_id", "scope", _zero("promised").alias("promised"))


def coverage_by_aging(cube: DataFrame, scopes: DataFrame, labels=config.AGING_LABELS) -> DataFrame:
    """All aging bands per scope, empty ones with zeros, with coverage percent."""
    per_band = _sum_accounts(cube, ["aging_band"])
    grid = scope_grid(scopes, aging_band=len(labels))
    out = grid.join(per_band, ["month_id", "scope", "aging_band"], "left")
    out = out.select("month_id", "scope", "aging_band", _zero("accounts").alias("accounts"),
                     _zero("contacted").alias("contacted"))
    return out.select("month_id", "scope", "aging_band", R.label_of("aging_band", labels).alias("label"),
                      *_coverage_measures())


def coverage_by_balance(cube: DataFrame, labels=config.BALANCE_LABELS) -> DataFrame:
    """Balance bands that hold accounts, per scope, with coverage percent."""
    per_band = _sum_accounts(cube, ["balance_band"]).where(F.col("accounts") > 0)
    return per_band.select("month_id", "scope", "balance_band",
                           R.label_of("balance_band", labels).alias("label"), *_coverage_measures())


def gap_matrix(cube: DataFrame, scopes: DataFrame, n_aging: int = N_AGING, n_balance: int = N_BALANCE) -> DataFrame:
    """Dense aging x balance grid of uncontacted and total accounts per scope."""
    cells = _sum_accounts(cube, ["aging_band", "balance_band"])
    grid = scope_grid(scopes, aging_band=n_aging, balance_band=n_balance)
    out = grid.join(cells, ["month_id", "scope", "aging_band", "balance_band"], "left")
    return out.select("month_id", "scope", "aging_band", "balance_band",
                      _zero("uncontacted").alias("uncontacted"), _zero("accounts").alias("total"))


def contact_frequency(cube: DataFrame, scopes: DataFrame, cap: int = config.FREQUENCY_CAP) -> DataFrame:
    """Accounts with 0, 1, ... contacts; the last bucket holds ``cap`` or more."""
    capped = cube.withColumn("n", F.least(F.col("freq"), F.lit(cap)))
    per_n = capped.groupBy("month_id", "scope", "n").agg(F.sum("accounts").alias("accounts"))
    grid = scope_grid(scopes, n=cap + 1)
    out = grid.join(per_n, ["month_id", "scope", "n"], "left")
    label = F.when(F.col("n") == cap, F.concat(F.col("n").cast("string"), F.lit("x+"))).otherwise(
        F.concat(F.col("n").cast("string"), F.lit("x")))
    return out.select("month_id", "scope", F.col("n").cast("int").alias("n"), label.alias("label"),
                      _zero("accounts").alias("accounts"))


def largest_gap(coverage_aging: DataFrame) -> DataFrame:
    """Highest uncontacted count among aging bands, at least 1 (chart scale)."""
    return coverage_aging.groupBy("month_id", "scope").agg(
        F.greatest(F.max("uncontacted"), F.lit(1).cast("long")).alias("max_uncontacted"))


def largest_cell_gap(matrix: DataFrame) -> DataFrame:
    """Highest uncontacted count over the gap-matrix cells, at least 1."""
    return matrix.groupBy("month_id", "scope").agg(
        F.greatest(F.max("uncontacted"), F.lit(1).cast("long")).alias("max_cell_uncontacted"))


def exposure_by_band(cube: DataFrame, scopes: DataFrame, n_aging: int = N_AGING) -> DataFrame:
    """Exact balance sums per aging band (all bands) and per non-empty balance band."""
    money = "decimal(38,6)"
    aging = _sum_accounts(cube, ["aging_band"])
    grid = scope_grid(scopes, aging_band=n_aging)
    aging = grid.join(aging, ["month_id", "scope", "aging_band"], "left").select(
        "month_id", "scope", F.lit("aging").alias("band_kind"), F.col("aging_band").alias("band"),
        F.coalesce(F.col("balance_sum").cast(money), F.lit(0).cast(money)).alias("balance_sum"))
    balance = _sum_accounts(cube, ["balance_band"]).where(F.col("accounts") > 0).select(
        "month_id", "scope", F.lit("balance").alias("band_kind"), F.col("balance_band").alias("band"),
        F.col("balance_sum").cast(money).alias("balance_sum"))
    return aging.unionByName(balance)


def metrics_by_agency(cube: DataFrame, contacts: DataFrame, scopes: DataFrame) -> DataFrame:
    """Each month's scopes with their account and contact-line counts."""
    accounts = _sum_accounts(cube, []).select("month_id", "scope", "accounts")
    per_agency = contacts.groupBy("month_id", "agency").agg(F.count(F.lit(1)).alias("contact_lines"))
    lines = roll_up_to_scopes(per_agency, scopes, [], ["contact_lines"])
    out = scope_agency_name(scopes).join(accounts, ["month_id", "scope"], "left").join(
        lines, ["month_id", "scope"], "left")
    return out.select("month_id", "scope", "agency", _zero("accounts").alias("accounts"),
                      _zero("contact_lines").alias("contact_lines"))


def daily_volume(contacts: DataFrame, scopes: DataFrame) -> DataFrame:
    """Digital and phone lines per dated day and scope, with the date order as ``seq``.

    Lines of ids without an account count too, and lines dated outside their
    export month stay in that month. Undated lines are left out.
    """
    per_day = (contacts.where(F.col("contact_date").isNotNull())
               .groupBy("month_id", "agency", "contact_date")
               .agg(F.count_if("is_digital").alias("digital"), F.count_if("is_phone").alias("phone")))
    scoped = roll_up_to_scopes(per_day, scopes, ["contact_date"], ["digital", "phone"])
    order = Window.partitionBy("month_id", "scope").orderBy("contact_date")
    return scoped.select(
        "month_id", "scope", "contact_date", F.row_number().over(order).cast("int").alias("seq"),
        R.day_label("contact_date").alias("day_label"), "digital", "phone",
        R.is_weekend("contact_date").alias("weekend"))


def contact_totals(volume: DataFrame, scopes: DataFrame) -> DataFrame:
    """Digital plus phone and phone totals over the scope's days, 0 without dated lines.

    This is what the report prints as its contact total: a line with both
    flags counts twice and a line with neither does not count.
    """
    sums = volume.groupBy("month_id", "scope").agg(
        (F.sum("digital") + F.sum("phone")).alias("total_contacts"), F.sum("phone").alias("phone_contacts"))
    out = scopes.select("month_id", "scope").join(sums, ["month_id", "scope"], "left")
    return out.select("month_id", "scope", _zero("total_contacts").alias("total_contacts"),
                      _zero("phone_contacts").alias("phone_contacts"))


def _ranked(counts: DataFrame) -> DataFrame:
    return ranked(counts, ["month_id", "scope"], [F.desc("value"), F.asc("name")])


def phone_reasons(contacts: DataFrame, scopes: DataFrame, colors=None,
                  default_color=config.DEFAULT_REASON_COLOR) -> DataFrame:
    """Phone lines counted by outcome reason per scope, ranked, with chart colours.

    The counted field is chosen once per scope: the reason type when any of
    the scope's phone lines has one, else the reason. Names '' and 'nan' are
    left out after the choice, so a scope can lose rows blank in that field.
    The counts by either field are written once, as both the choice and the
    ranking read them.
    """
    colors = config.REASON_COLORS if colors is None else colors
    per_agency = (contacts.where(F.col("is_phone"))
                  .groupBy("month_id", "agency", "reason_type", "reason")
                  .agg(F.count(F.lit(1)).alias("value")))
    scoped = roll_up_to_scopes(per_agency, scopes, ["reason_type", "reason"], ["value"])
    fields = F.array(F.struct(F.lit(True).alias("by_type"), F.col("reason_type").alias("name")),
                     F.struct(F.lit(False).alias("by_type"), F.col("reason").alias("name")))
    named = (scoped.select("month_id", "scope", "value", F.inline(fields))
             .groupBy("month_id", "scope", "by_type", "name").agg(F.sum("value").alias("value")))
    named = materialize(named, "named-reasons")
    choice = named.groupBy("month_id", "scope").agg(F.max(F.col("by_type") & (F.col("name") != "")).alias("by_type"))
    counts = (named.join(choice, ["month_id", "scope", "by_type"])
              .where(~F.col("name").isin(*config.SKIPPED_REASON_NAMES)).select("month_id", "scope", "name", "value"))
    palette = F.create_map(*[F.lit(x) for kv in colors.items() for x in kv])
    return _ranked(counts).select(
        "month_id", "scope", "name", "value", "rank",
        F.coalesce(F.try_element_at(palette, F.col("name")), F.lit(default_color)).alias("color"))


def all_channel_reasons(contacts: DataFrame, scopes: DataFrame, palette=config.REASON_PALETTE) -> DataFrame:
    """Every line of every channel counted by cleaned reason ('' kept), ranked, colours cycling."""
    per_agency = contacts.groupBy("month_id", "agency", F.col("reason").alias("name")).agg(
        F.count(F.lit(1)).alias("value"))
    counts = roll_up_to_scopes(per_agency, scopes, ["name"], ["value"])
    colors = F.array(*[F.lit(c) for c in palette])
    return _ranked(counts).select(
        "month_id", "scope", "name", "value", "rank",
        F.element_at(colors, ((F.col("rank") - 1) % len(palette)) + 1).alias("color"))


def agency_slices(facts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Accounts, contacted and contact lines of every (month, portfolio agency) slice.

    Accounts and contact lines are each filtered on their own agency column;
    contacted uses the profile built from every agency's contacts.
    """
    accounts = facts.groupBy("month_id", "agency").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if(F.col("contact_count") > 0).alias("contacted"))
    lines = contacts.groupBy("month_id", "agency").agg(F.count(F.lit(1)).alias("contact_lines"))
    out = accounts.join(lines, ["month_id", "agency"], "left")
    return out.select("month_id", "agency", "accounts", "contacted", _zero("contact_lines").alias("contact_lines"))


def own_agency_coverage(portfolio: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per agency, coverage crediting only its own contacts to its own accounts.

    Contacts are counted per (month, tax_id, agency) first; the portfolio is
    then joined on the full key, so a contact made by another agency does not
    count. Each contact line is credited at most once even when its account
    has repeated portfolio lines.
    """
    keys = ["month_id", "tax_id", "agency"]
    per_key = contacts.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"))
    lines = portfolio.select(*keys)
    credited = lines.join(per_key, keys, "left")
    accounts = credited.groupBy("month_id", "agency").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if(F.col("lines").isNotNull()).alias("own_contacted"))
    own_lines = (per_key.join(lines, keys, "left_semi")
                 .groupBy("month_id", "agency").agg(F.sum("lines").alias("own_contact_lines")))
    out = accounts.join(own_lines, ["month_id", "agency"], "left")
    return out.select("month_id", "agency", "accounts", "own_contacted",
                      _zero("own_contact_lines").alias("own_contact_lines"),
                      R.coverage_pct("own_contacted", "accounts").alias("pct"))


def monthly_coverage(facts: DataFrame) -> DataFrame:
    """Accounts and contacted accounts per month (the whole-month scope)."""
    return facts.groupBy("month_id").agg(F.count(F.lit(1)).alias("total"),
                                         F.count_if(F.col("contact_count") > 0).alias("acionados"))


def catalog_coverage(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per data month: accounts, contacted and coverage, with the catalog label if listed."""
    cov = monthly_coverage(facts)
    out = cov.join(catalog.select("month_id", "label", "periodo"), "month_id", "left")
    return out.select("month_id", "label", "periodo", "total", "acionados",
                      R.coverage_pct("acionados", "total").alias("cobertura_pct"))
