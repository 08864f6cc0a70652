"""Reference SQL of the report jobs, for DuckDB over the exported tables.

Each constant states, in plain SQL over views named like the tables
(``portfolio_rows``, ``contact_rows``, ``catalog_months``), what one job of
``reachlens.plans.report`` returns. The tests run both and compare. The
cleaning rules are spelled out once as common table expressions and reused.
"""

from __future__ import annotations

from reachlens import config


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_WS = _lit(config.STRIP_CHARS)
_CODES = ", ".join(_lit(c) for c in config.STATUS_CODES)
_PHRASE_CASE = " ".join(f"WHEN {_lit(k)} THEN {_lit(v)}" for k, v in config.STATUS_PHRASES.items())
_COLOR_CASE = " ".join(f"WHEN {_lit(k)} THEN {_lit(v)}" for k, v in config.REASON_COLORS.items())
_AGING_LABELS = "[" + ", ".join(_lit(x) for x in config.AGING_LABELS) + "]"
_BALANCE_LABELS = "[" + ", ".join(_lit(x) for x in config.BALANCE_LABELS) + "]"
_PALETTE = "[" + ", ".join(_lit(x) for x in config.REASON_PALETTE) + "]"


def strip_sql(x: str) -> str:
    return f"trim({x}, {_WS})"


def tax_id_sql(x: str) -> str:
    s = strip_sql(f"translate(coalesce({x}, ''), '.-/', '')")
    return f"lpad({s}, CAST(greatest(length({s}), 11) AS INTEGER), '0')"


def balance_sql(x: str) -> str:
    s1 = f"replace(replace({x}, 'R$', ''), ' ', '')"
    s2 = f"(CASE WHEN contains({s1}, ',') THEN replace(replace({s1}, '.', ''), ',', '.') ELSE {s1} END)"
    s3 = strip_sql(s2)
    return (f"coalesce(CASE WHEN regexp_full_match({s3}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({s3} AS DECIMAL(24,6)) END, 0::DECIMAL(24,6))")


def days_sql(x: str) -> str:
    s = strip_sql(x)
    return (f"coalesce(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST(trunc(TRY_CAST({s} AS DOUBLE)) AS INTEGER) END, 0)")


def date_sql(x: str) -> str:
    s = strip_sql(x)
    return (f"(CASE WHEN regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN try_strptime({s}, '%d/%m/%Y')::DATE "
            f"WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime({s}, '%Y-%m-%d')::DATE "
            f"WHEN regexp_full_match({s}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') THEN try_strptime({s}, '%d-%m-%Y')::DATE "
            f"WHEN regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}') THEN try_strptime({s}, '%d/%m/%y')::DATE "
            f"END)")


def status_text_sql(r: str, t: str, s: str) -> str:
    rr, tt, ss = strip_sql(f"coalesce({r}, '')"), strip_sql(f"coalesce({t}, '')"), strip_sql(s)
    return (f"(CASE WHEN {rr} NOT IN ('', '-', 'nan') THEN {rr} WHEN {tt} NOT IN ('', '-', 'nan') THEN {tt} "
            f"WHEN {ss} IS NOT NULL AND {ss} NOT IN ('', '-', 'nan') THEN {ss} ELSE '-' END)")


def encode_sql(x: str) -> str:
    return (f"(CASE WHEN {x} IN ('', '-') THEN '-' WHEN upper({x}) IN ({_CODES}) THEN upper({x}) "
            f"WHEN (CASE lower({x}) {_PHRASE_CASE} END) IS NOT NULL THEN (CASE lower({x}) {_PHRASE_CASE} END) "
            f"WHEN length(upper({x})) < 2 THEN '-' ELSE substr(upper({x}), 1, 2) END)")


def _aging(x: str) -> str:
    b = config.AGING_BOUNDS
    return "(CASE " + " ".join(f"WHEN {x} <= {v} THEN {i}" for i, v in enumerate(b)) + f" ELSE {len(b)} END)"


def _balance(x: str, bounds=config.BALANCE_BOUNDS) -> str:
    return "(CASE " + " ".join(f"WHEN {x} < {v} THEN {i}" for i, v in enumerate(bounds)) + f" ELSE {len(bounds)} END)"


def _pct(part: str, whole: str, empty: str = "0.0") -> str:
    return (f"(CASE WHEN {whole} > 0 THEN CAST(floor((2000 * {part} + {whole}) / (2 * {whole})) AS DOUBLE) / 10 "
            f"ELSE {empty} END)")


CLEAN_PORTFOLIO_CTE = f"""
cp AS (
  SELECT month_id, {tax_id_sql('tax_id')} AS tax_id,
    upper({strip_sql("coalesce(name, '')")}) AS name,
    CASE WHEN starts_with(upper({strip_sql("coalesce(person_type, '')")}), 'J') THEN 'J' ELSE 'F' END AS person_type,
    {strip_sql("coalesce(product_group, '')")} AS product_group,
    {days_sql('days_overdue')} AS days_overdue,
    {balance_sql('balance')} AS balance,
    upper({strip_sql("coalesce(state, '')")}) AS state,
    upper({strip_sql("coalesce(city, '')")}) AS city,
    {strip_sql("coalesce(agency, 'Geral')")} AS agency
  FROM portfolio_rows)"""

CLEAN_CONTACTS_CTE = f"""
cc0 AS (
  SELECT month_id, {tax_id_sql('tax_id')} AS tax_id,
    {strip_sql("coalesce(action, '')")} AS action,
    {strip_sql("coalesce(date_text, '')")} AS date_text,
    {strip_sql("coalesce(time_text, '')")} AS time_text,
    {strip_sql("coalesce(reason, '')")} AS reason,
    {strip_sql("coalesce(reason_type, '')")} AS reason_type,
    {strip_sql('situation')} AS situation,
    {strip_sql("coalesce(agency, 'Geral')")} AS agency,
    contains(lower(coalesce(action, '')), 'digital') AS is_digital,
    contains(lower(coalesce(action, '')), 'tel') OR contains(lower(coalesce(action, '')), 'contato') AS is_phone,
    {date_sql('date_text')} AS contact_date,
    {encode_sql(status_text_sql('reason', 'reason_type', 'situation'))} AS code0,
    tax_id IS NULL OR {strip_sql('tax_id')} = '' AS raw_missing
  FROM contact_rows),
cc AS (
  SELECT * EXCLUDE (code0, raw_missing), raw_missing, CASE WHEN is_digital AND code0 = '-' THEN 'SM' ELSE code0 END AS status_code,
    CASE WHEN regexp_matches(time_text, '^[0-9]:') THEN '0' || time_text ELSE time_text END AS time_key
  FROM cc0)"""

PROFILE_CTE = """
per_code AS (SELECT month_id, tax_id, status_code, count(*) AS n FROM cc GROUP BY ALL),
modal AS (SELECT month_id, tax_id, status_code AS modal_status, n AS occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY month_id, tax_id ORDER BY n DESC, status_code) AS rn FROM per_code)
  WHERE rn = 1),
last AS (SELECT month_id, tax_id, status_code AS last_status FROM (
  SELECT month_id, tax_id, status_code, row_number() OVER (PARTITION BY month_id, tax_id
    ORDER BY contact_date DESC NULLS LAST, time_key DESC, status_code DESC) AS rn FROM cc) WHERE rn = 1),
counts AS (SELECT month_id, tax_id, count(*) AS contacts FROM cc GROUP BY ALL),
profile AS (SELECT c.month_id, c.tax_id, c.contacts, l.last_status, m.modal_status, m.occurrences
  FROM counts c JOIN last l USING (month_id, tax_id) JOIN modal m USING (month_id, tax_id))"""

FACTS_CTE = f"""
facts AS (
  SELECT cp.month_id, cp.tax_id, name, person_type, product_group, days_overdue, {_aging('days_overdue')} AS aging_band,
    balance, {_balance('balance')} AS balance_band, state, city, agency,
    coalesce(p.contacts, 0) AS contact_count, coalesce(p.last_status, '-') AS last_status,
    coalesce(p.modal_status, '-') AS modal_status
  FROM cp LEFT JOIN profile p ON cp.month_id = p.month_id AND cp.tax_id = p.tax_id)"""

SCOPES_CTE = """
agencies AS (SELECT month_id, agency AS value, CAST(row_number() OVER (PARTITION BY month_id ORDER BY agency) - 1 AS INTEGER) AS idx
  FROM (SELECT DISTINCT month_id, agency FROM cp)),
n_agencies AS (SELECT month_id, count(*) AS n FROM agencies GROUP BY ALL),
scopes AS (
  SELECT month_id, 'all' AS scope, NULL::VARCHAR AS agency FROM n_agencies
  UNION ALL
  SELECT a.month_id, CAST(a.idx AS VARCHAR), a.value FROM agencies a JOIN n_agencies n USING (month_id) WHERE n.n >= 2),
sfacts AS (SELECT s.scope, f.* FROM facts f JOIN scopes s ON f.month_id = s.month_id
  AND (s.agency IS NULL OR s.agency = f.agency)),
scc AS (SELECT s.scope, c.* FROM cc c JOIN scopes s ON c.month_id = s.month_id
  AND (s.agency IS NULL OR s.agency = c.agency))"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_ALL = (CLEAN_PORTFOLIO_CTE, CLEAN_CONTACTS_CTE, PROFILE_CTE, FACTS_CTE, SCOPES_CTE)

CLEAN_PORTFOLIO_SQL = _with(CLEAN_PORTFOLIO_CTE) + "SELECT * FROM cp"

CLEAN_CONTACTS_SQL = _with(CLEAN_CONTACTS_CTE) + "SELECT * EXCLUDE (time_key, raw_missing) FROM cc"

NORMALIZE_TAX_IDS_SQL = f"""
SELECT raw, {tax_id_sql('raw')} AS tax_id, count(*) AS lines FROM (
  SELECT tax_id AS raw FROM portfolio_rows UNION ALL SELECT tax_id FROM contact_rows) GROUP BY raw"""

CLEAN_BALANCES_SQL = f"SELECT balance AS raw, {balance_sql('balance')} AS balance, count(*) AS lines FROM portfolio_rows GROUP BY balance"

CLEAN_DAYS_OVERDUE_SQL = (f"SELECT days_overdue AS raw, {days_sql('days_overdue')} AS days_overdue, count(*) AS lines "
                          "FROM portfolio_rows GROUP BY days_overdue")

CLASSIFY_PERSON_TYPE_SQL = (
    "SELECT person_type AS raw, CASE WHEN starts_with(upper(" + strip_sql("coalesce(person_type, '')")
    + "), 'J') THEN 'J' ELSE 'F' END AS person_type, count(*) AS lines FROM portfolio_rows GROUP BY person_type")

CLASSIFY_CHANNEL_SQL = """
SELECT action AS raw, contains(lower(coalesce(action, '')), 'digital') AS is_digital,
  contains(lower(coalesce(action, '')), 'tel') OR contains(lower(coalesce(action, '')), 'contato') AS is_phone, count(*) AS lines
FROM contact_rows GROUP BY action"""

DATED_CONTACTS_SQL = f"SELECT date_text AS raw, {date_sql('date_text')} AS contact_date, count(*) AS lines FROM contact_rows GROUP BY date_text"

PICK_STATUS_TEXT_SQL = f"""
SELECT reason, reason_type, situation, {status_text_sql('reason', 'reason_type', 'situation')} AS status_text,
  count(*) AS lines FROM contact_rows GROUP BY reason, reason_type, situation"""

ENCODE_STATUS_SQL = f"""
SELECT status_text, {encode_sql('status_text')} AS status_code, count(*) AS lines FROM (
  SELECT {status_text_sql('reason', 'reason_type', 'situation')} AS status_text FROM contact_rows) GROUP BY status_text"""

UNKNOWN_STATUS_PHRASES_SQL = f"""
SELECT status_text, {encode_sql('status_text')} AS status_code, count(*) AS lines,
  {encode_sql('status_text')} IN ({_CODES}) AS collides
FROM (SELECT {status_text_sql('reason', 'reason_type', 'situation')} AS status_text FROM contact_rows)
WHERE status_text NOT IN ('', '-') AND upper(status_text) NOT IN ({_CODES})
  AND (CASE lower(status_text) {_PHRASE_CASE} END) IS NULL
GROUP BY status_text"""

BAND_AGING_SQL = _with(CLEAN_PORTFOLIO_CTE) + (
    f"SELECT month_id, {_aging('days_overdue')} AS aging_band, count(*) AS lines FROM cp GROUP BY ALL")

BAND_BALANCE_SQL = _with(CLEAN_PORTFOLIO_CTE) + (
    f"SELECT month_id, {_balance('balance')} AS balance_band, count(*) AS lines FROM cp GROUP BY ALL")

CONTACT_COUNTS_SQL = _with(CLEAN_CONTACTS_CTE) + "SELECT month_id, tax_id, count(*) AS contacts FROM cc GROUP BY ALL"

LAST_STATUS_SQL = _with(CLEAN_CONTACTS_CTE, PROFILE_CTE) + "SELECT month_id, tax_id, last_status FROM profile"

MODAL_STATUS_SQL = _with(CLEAN_CONTACTS_CTE, PROFILE_CTE) + "SELECT month_id, tax_id, modal_status, occurrences FROM profile"

ACCOUNT_FACTS_SQL = _with(CLEAN_PORTFOLIO_CTE, CLEAN_CONTACTS_CTE, PROFILE_CTE, FACTS_CTE) + "SELECT * FROM facts"

_DICTIONARY = """
dict AS (SELECT month_id, dimension, value,
    CAST(row_number() OVER (PARTITION BY month_id, dimension ORDER BY value) - 1 AS INTEGER) AS idx
  FROM (SELECT DISTINCT month_id, 'product_group' AS dimension, product_group AS value FROM cp
        UNION SELECT DISTINCT month_id, 'state', state FROM cp
        UNION SELECT DISTINCT month_id, 'agency', agency FROM cp))"""

DIMENSION_DICTIONARY_SQL = _with(CLEAN_PORTFOLIO_CTE, _DICTIONARY) + "SELECT * FROM dict"

_DETAIL = """
detail AS (SELECT f.month_id, f.tax_id, f.name, f.person_type, f.days_overdue, f.aging_band,
    CAST(round(f.balance, 2) AS DECIMAL(24,2)) AS balance, f.balance_band, g.idx AS group_idx, s.idx AS state_idx,
    f.city, f.contact_count, f.last_status, f.modal_status, a.idx AS agency_idx
  FROM facts f
  JOIN dict g ON g.month_id = f.month_id AND g.dimension = 'product_group' AND g.value = f.product_group
  JOIN dict s ON s.month_id = f.month_id AND s.dimension = 'state' AND s.value = f.state
  JOIN dict a ON a.month_id = f.month_id AND a.dimension = 'agency' AND a.value = f.agency)"""

ACCOUNT_DETAIL_SQL = _with(CLEAN_PORTFOLIO_CTE, CLEAN_CONTACTS_CTE, PROFILE_CTE, FACTS_CTE, _DICTIONARY, _DETAIL) + (
    "SELECT * FROM detail")

FILTER_DETAIL_SQL = _with(CLEAN_PORTFOLIO_CTE, CLEAN_CONTACTS_CTE, PROFILE_CTE, FACTS_CTE, _DICTIONARY, _DETAIL) + """
SELECT month_id, tax_id, aging_band, balance_band, person_type, state_idx, group_idx, contact_count FROM detail
WHERE aging_band IN (6, 7, 8) AND balance_band IN (4, 5, 6, 7) AND person_type = 'F' AND contact_count BETWEEN 0 AND 0"""

METRICS_BY_AGENCY_SQL = _with(*_ALL) + """
SELECT s.month_id, s.scope, coalesce(s.agency, '') AS agency,
  (SELECT count(*) FROM sfacts f WHERE f.month_id = s.month_id AND f.scope = s.scope) AS accounts,
  (SELECT count(*) FROM scc c WHERE c.month_id = s.month_id AND c.scope = s.scope) AS contact_lines
FROM scopes s"""

COVERAGE_KPIS_SQL = _with(*_ALL) + """
SELECT s.month_id, s.scope, count(f.tax_id) AS accounts, count(f.tax_id) FILTER (WHERE f.contact_count > 0) AS contacted,
  count(f.tax_id) FILTER (WHERE f.contact_count = 0) AS uncontacted
FROM scopes s LEFT JOIN sfacts f ON f.month_id = s.month_id AND f.scope = s.scope GROUP BY ALL"""

PROMISE_COUNT_SQL = _with(*_ALL) + """
SELECT s.month_id, s.scope, count(f.tax_id) FILTER (WHERE f.last_status = 'PP' OR f.modal_status = 'PP') AS promised
FROM scopes s LEFT JOIN sfacts f ON f.month_id = s.month_id AND f.scope = s.scope GROUP BY ALL"""

COVERAGE_BY_AGING_SQL = _with(*_ALL) + f"""
, grid AS (SELECT month_id, scope, CAST(b AS INTEGER) AS aging_band FROM scopes, range(9) t(b)),
agg AS (SELECT g.month_id, g.scope, g.aging_band, count(f.tax_id) AS accounts,
    count(f.tax_id) FILTER (WHERE f.contact_count > 0) AS contacted
  FROM grid g LEFT JOIN sfacts f ON f.month_id = g.month_id AND f.scope = g.scope AND f.aging_band = g.aging_band
  GROUP BY ALL)
SELECT month_id, scope, aging_band, {_AGING_LABELS}[aging_band + 1] AS label, accounts, contacted,
  accounts - contacted AS uncontacted, {_pct('contacted', 'accounts')} AS pct FROM agg"""

COVERAGE_BY_BALANCE_SQL = _with(*_ALL) + f"""
SELECT month_id, scope, balance_band, {_BALANCE_LABELS}[balance_band + 1] AS label, count(*) AS accounts,
  count(*) FILTER (WHERE contact_count > 0) AS contacted, count(*) FILTER (WHERE contact_count = 0) AS uncontacted,
  {_pct('count(*) FILTER (WHERE contact_count > 0)', 'count(*)')} AS pct
FROM sfacts GROUP BY month_id, scope, balance_band"""


def _matrix_sql(n_balance: int, band_expr: str) -> str:
    return _with(*_ALL) + f"""
, grid AS (SELECT month_id, scope, CAST(a AS INTEGER) AS aging_band, CAST(b AS INTEGER) AS balance_band
  FROM scopes, range(9) t(a), range({n_balance}) u(b)),
cells AS (SELECT month_id, scope, aging_band, {band_expr} AS balance_band, contact_count FROM sfacts)
SELECT g.month_id, g.scope, g.aging_band, g.balance_band,
  count(c.contact_count) FILTER (WHERE c.contact_count = 0) AS uncontacted, count(c.contact_count) AS total
FROM grid g LEFT JOIN cells c ON c.month_id = g.month_id AND c.scope = g.scope AND c.aging_band = g.aging_band
  AND c.balance_band = g.balance_band GROUP BY ALL"""


GAP_MATRIX_SQL = _matrix_sql(8, "balance_band")

CUSTOM_BALANCE_BANDS_SQL = _matrix_sql(4, _balance("balance", config.FOUR_BALANCE_BOUNDS))


def _frequency_sql(cap: int) -> str:
    return _with(*_ALL) + f"""
, grid AS (SELECT month_id, scope, CAST(n AS INTEGER) AS n FROM scopes, range({cap + 1}) t(n))
SELECT g.month_id, g.scope, g.n, CASE WHEN g.n = {cap} THEN g.n || 'x+' ELSE g.n || 'x' END AS label,
  count(f.tax_id) AS accounts
FROM grid g LEFT JOIN sfacts f ON f.month_id = g.month_id AND f.scope = g.scope AND least(f.contact_count, {cap}) = g.n
GROUP BY ALL"""


CONTACT_FREQUENCY_SQL = _frequency_sql(6)

CAPPED_FREQUENCY_SQL = _frequency_sql(5)

LARGEST_GAP_SQL = _with(*_ALL) + """
, agg AS (SELECT s.month_id, s.scope, f.aging_band, count(f.tax_id) FILTER (WHERE f.contact_count = 0) AS u
  FROM scopes s LEFT JOIN sfacts f ON f.month_id = s.month_id AND f.scope = s.scope GROUP BY ALL)
SELECT month_id, scope, greatest(max(u), 1) AS max_uncontacted FROM agg GROUP BY ALL"""

LARGEST_CELL_GAP_SQL = _with(*_ALL) + """
, agg AS (SELECT s.month_id, s.scope, f.aging_band, f.balance_band,
    count(f.tax_id) FILTER (WHERE f.contact_count = 0) AS u
  FROM scopes s LEFT JOIN sfacts f ON f.month_id = s.month_id AND f.scope = s.scope GROUP BY ALL)
SELECT month_id, scope, greatest(max(u), 1) AS max_cell_uncontacted FROM agg GROUP BY ALL"""

EXPOSURE_BY_BAND_SQL = _with(*_ALL) + """
, grid AS (SELECT month_id, scope, CAST(b AS INTEGER) AS band FROM scopes, range(9) t(b))
SELECT g.month_id, g.scope, 'aging' AS band_kind, g.band,
  CAST(coalesce(sum(f.balance), 0) AS DECIMAL(38,6)) AS balance_sum
FROM grid g LEFT JOIN sfacts f ON f.month_id = g.month_id AND f.scope = g.scope AND f.aging_band = g.band GROUP BY ALL
UNION ALL
SELECT month_id, scope, 'balance', balance_band, CAST(sum(balance) AS DECIMAL(38,6)) FROM sfacts GROUP BY ALL"""

DAILY_VOLUME_SQL = _with(*_ALL) + """
SELECT month_id, scope, contact_date,
  CAST(row_number() OVER (PARTITION BY month_id, scope ORDER BY contact_date) AS INTEGER) AS seq,
  strftime(contact_date, '%d/%m') AS day_label,
  count(*) FILTER (WHERE is_digital) AS digital, count(*) FILTER (WHERE is_phone) AS phone,
  isodow(contact_date) >= 6 AS weekend
FROM scc WHERE contact_date IS NOT NULL GROUP BY month_id, scope, contact_date"""

CONTACT_TOTALS_SQL = _with(*_ALL) + """
SELECT s.month_id, s.scope,
  count(c.tax_id) FILTER (WHERE c.is_digital) + count(c.tax_id) FILTER (WHERE c.is_phone) AS total_contacts,
  count(c.tax_id) FILTER (WHERE c.is_phone) AS phone_contacts
FROM scopes s LEFT JOIN scc c ON c.month_id = s.month_id AND c.scope = s.scope AND c.contact_date IS NOT NULL
GROUP BY ALL"""

PHONE_REASONS_SQL = _with(*_ALL) + f"""
, phone AS (SELECT * FROM scc WHERE is_phone),
choice AS (SELECT month_id, scope, bool_or(reason_type <> '') AS by_type FROM phone GROUP BY ALL),
named AS (SELECT p.month_id, p.scope, CASE WHEN ch.by_type THEN p.reason_type ELSE p.reason END AS name
  FROM phone p JOIN choice ch USING (month_id, scope)),
reason_counts AS (SELECT month_id, scope, name, count(*) AS value FROM named WHERE name NOT IN ('', 'nan') GROUP BY ALL)
SELECT month_id, scope, name, value,
  CAST(row_number() OVER (PARTITION BY month_id, scope ORDER BY value DESC, name) AS INTEGER) AS rank,
  coalesce(CASE name {_COLOR_CASE} END, {_lit(config.DEFAULT_REASON_COLOR)}) AS color
FROM reason_counts"""

ALL_CHANNEL_REASONS_SQL = _with(*_ALL) + f"""
, reason_counts AS (SELECT month_id, scope, reason AS name, count(*) AS value FROM scc GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY month_id, scope ORDER BY value DESC, name) AS INTEGER) AS rank
  FROM reason_counts)
SELECT month_id, scope, name, value, rank, {_PALETTE}[((rank - 1) % 12) + 1] AS color FROM ranked"""

FILTER_AGENCY_SQL = _with(CLEAN_PORTFOLIO_CTE, CLEAN_CONTACTS_CTE, PROFILE_CTE, FACTS_CTE) + """
, a AS (SELECT month_id, agency, count(*) AS accounts, count(*) FILTER (WHERE contact_count > 0) AS contacted
  FROM facts GROUP BY ALL),
l AS (SELECT month_id, agency, count(*) AS contact_lines FROM cc GROUP BY ALL)
SELECT a.month_id, a.agency, a.accounts, a.contacted, coalesce(l.contact_lines, 0) AS contact_lines
FROM a LEFT JOIN l USING (month_id, agency)"""

OWN_AGENCY_COVERAGE_SQL = _with(CLEAN_PORTFOLIO_CTE, CLEAN_CONTACTS_CTE) + f"""
, per_key AS (SELECT month_id, tax_id, agency, count(*) AS n FROM cc GROUP BY ALL),
a AS (SELECT p.month_id, p.agency, count(*) AS accounts, count(k.n) AS own_contacted
  FROM cp p LEFT JOIN per_key k USING (month_id, tax_id, agency) GROUP BY ALL),
o AS (SELECT month_id, agency, sum(n) AS own_contact_lines FROM per_key k
  WHERE EXISTS (SELECT 1 FROM cp p WHERE p.month_id = k.month_id AND p.tax_id = k.tax_id AND p.agency = k.agency)
  GROUP BY ALL)
SELECT a.month_id, a.agency, a.accounts, a.own_contacted, CAST(coalesce(o.own_contact_lines, 0) AS BIGINT) AS own_contact_lines,
  {_pct('a.own_contacted', 'a.accounts')} AS pct
FROM a LEFT JOIN o USING (month_id, agency)"""

CATALOG_COVERAGE_SQL = _with(CLEAN_PORTFOLIO_CTE, CLEAN_CONTACTS_CTE, PROFILE_CTE, FACTS_CTE) + f"""
, m AS (SELECT month_id, count(*) AS total, count(*) FILTER (WHERE contact_count > 0) AS acionados FROM facts GROUP BY ALL)
SELECT m.month_id, c.label, c.periodo, m.total, m.acionados, {_pct('m.acionados', 'm.total')} AS cobertura_pct
FROM m LEFT JOIN catalog_months c USING (month_id)"""

QUALITY_GATE_SQL = _with(CLEAN_PORTFOLIO_CTE, CLEAN_CONTACTS_CTE, PROFILE_CTE, FACTS_CTE) + f"""
, months AS (SELECT month_id FROM portfolio_rows UNION SELECT month_id FROM contact_rows),
m AS (SELECT month_id, count(*) AS accounts, count(*) FILTER (WHERE contact_count > 0) AS contacted FROM facts GROUP BY ALL),
j AS (SELECT months.month_id, coalesce(m.accounts, 0) AS accounts, coalesce(m.contacted, 0) AS contacted
  FROM months LEFT JOIN m USING (month_id))
SELECT month_id, accounts, contacted, {_pct('contacted', 'accounts', 'NULL')} AS coverage_pct,
  CASE WHEN accounts = 0 THEN 'error' WHEN 2 * contacted < accounts THEN 'warning' ELSE 'pass' END AS verdict
FROM j"""

ORPHAN_CONTACTS_SQL = _with(CLEAN_PORTFOLIO_CTE, CLEAN_CONTACTS_CTE) + """
SELECT month_id, tax_id, count(*) AS contact_lines, count(contact_date) AS dated_lines FROM cc
WHERE NOT EXISTS (SELECT 1 FROM cp WHERE cp.month_id = cc.month_id AND cp.tax_id = cc.tax_id)
GROUP BY ALL"""

REPEATED_PORTFOLIO_IDS_SQL = f"""
WITH r AS (SELECT *, {tax_id_sql('tax_id')} AS norm_id FROM portfolio_rows)
SELECT month_id, norm_id AS tax_id, count(*) AS lines,
  count(DISTINCT (tax_id, name, person_type, product_group, days_overdue, balance, state, city, agency)) AS distinct_lines
FROM r GROUP BY month_id, norm_id HAVING count(*) >= 2"""

DUPLICATE_CONTACT_ROWS_SQL = """
WITH d AS (SELECT month_id, count(*) AS n FROM contact_rows GROUP BY ALL)
SELECT month_id, CAST(sum(n) AS BIGINT) AS lines, count(*) AS distinct_lines, CAST(sum(n) - count(*) AS BIGINT) AS repeated_lines
FROM (SELECT month_id, count(*) AS n FROM contact_rows
      GROUP BY month_id, tax_id, action, date_text, time_text, reason, reason_type, situation, agency, operator)
GROUP BY month_id"""

LATE_CONTACTS_SQL = _with(CLEAN_CONTACTS_CTE) + """
SELECT month_id, strftime(contact_date, '%Y-%m') AS date_month, count(*) AS lines, min(contact_date) AS earliest,
  max(contact_date) AS latest
FROM cc WHERE contact_date IS NOT NULL AND strftime(contact_date, '%Y-%m') <> month_id GROUP BY ALL"""

PORTFOLIO_MOVEMENT_SQL = _with(CLEAN_PORTFOLIO_CTE) + """
, ids AS (SELECT DISTINCT month_id, tax_id FROM cp),
months AS (SELECT month_id, row_number() OVER (ORDER BY month_id) AS rk FROM (SELECT DISTINCT month_id FROM ids)),
r AS (SELECT ids.*, rk FROM ids JOIN months USING (month_id)),
acc AS (SELECT month_id, rk, count(*) AS accounts FROM r GROUP BY ALL),
st AS (SELECT a.rk, count(*) AS stayed FROM r a JOIN r b ON a.tax_id = b.tax_id AND b.rk = a.rk - 1 GROUP BY ALL)
SELECT acc.month_id, acc.accounts, acc.accounts - coalesce(st.stayed, 0) AS entered, coalesce(st.stayed, 0) AS stayed,
  coalesce(p.accounts, 0) - coalesce(st.stayed, 0) AS left_count
FROM acc LEFT JOIN st USING (rk) LEFT JOIN acc p ON p.rk = acc.rk - 1"""

ACCOUNT_CONTACT_HISTORY_SQL = _with(CLEAN_PORTFOLIO_CTE, CLEAN_CONTACTS_CTE) + """
, present AS (SELECT DISTINCT month_id, tax_id FROM cp),
per_month AS (SELECT month_id, tax_id, count(*) AS lines FROM cc GROUP BY ALL)
SELECT p.tax_id, CAST(count(*) AS INTEGER) AS months_present, CAST(count(m.lines) AS INTEGER) AS months_contacted,
  CAST(coalesce(sum(m.lines), 0) AS BIGINT) AS total_contacts, min(p.month_id) AS first_month, max(p.month_id) AS last_month
FROM present p LEFT JOIN per_month m USING (month_id, tax_id) GROUP BY p.tax_id"""

CROSS_AGENCY_CONTACTS_SQL = _with(CLEAN_PORTFOLIO_CTE, CLEAN_CONTACTS_CTE) + """
, holders AS (SELECT DISTINCT month_id, tax_id, agency AS holder_agency FROM cp)
SELECT c.month_id, h.holder_agency, c.agency AS contact_agency, count(*) AS lines
FROM cc c JOIN holders h USING (month_id, tax_id) WHERE h.holder_agency <> c.agency GROUP BY ALL"""

_PORTFOLIO_ISSUES = f"""
flags AS (
  SELECT month_id, [
    CASE WHEN tax_id IS NULL OR {strip_sql('tax_id')} = '' THEN 'missing_tax_id' END,
    CASE WHEN coalesce(balance, '') <> '' AND NOT coalesce(regexp_full_match(
      {strip_sql("(CASE WHEN contains(replace(replace(balance, 'R$', ''), ' ', ''), ',') THEN replace(replace(replace(replace(balance, 'R$', ''), ' ', ''), '.', ''), ',', '.') ELSE replace(replace(balance, 'R$', ''), ' ', '') END)")},
      '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'), false) THEN 'bad_balance' END,
    CASE WHEN coalesce(balance, '') = '' THEN 'null_balance' END,
    CASE WHEN coalesce(days_overdue, '') <> '' AND NOT coalesce(regexp_full_match({strip_sql('days_overdue')},
      '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN 'bad_days' END,
    CASE WHEN coalesce(days_overdue, '') = '' THEN 'null_days' END,
    CASE WHEN agency IS NOT NULL AND {strip_sql('agency')} = '' THEN 'blank_agency' END,
    CASE WHEN agency IS NULL THEN 'default_agency' END] AS issues
  FROM portfolio_rows)"""

VALIDATE_PORTFOLIO_SQL = _with(_PORTFOLIO_ISSUES) + """
SELECT month_id, issue, count(*) AS lines FROM (SELECT month_id, unnest(issues) AS issue FROM flags)
WHERE issue IS NOT NULL GROUP BY ALL"""

VALIDATE_CONTACTS_SQL = _with(CLEAN_PORTFOLIO_CTE, CLEAN_CONTACTS_CTE) + """
,
ids AS (SELECT DISTINCT month_id, tax_id FROM cp),
joined AS (SELECT c.*, i.tax_id IS NOT NULL AS has_account FROM cc c LEFT JOIN ids i USING (month_id, tax_id)),
flags AS (SELECT month_id, [
    CASE WHEN contact_date IS NULL THEN 'undated' END,
    CASE WHEN NOT is_digital AND NOT is_phone THEN 'no_channel' END,
    CASE WHEN raw_missing THEN 'missing_tax_id' END,
    CASE WHEN NOT has_account THEN 'no_account' END,
    CASE WHEN status_code = '-' THEN 'no_status' END] AS issues FROM joined)
SELECT month_id, issue, count(*) AS lines FROM (SELECT month_id, unnest(issues) AS issue FROM flags)
WHERE issue IS NOT NULL GROUP BY ALL"""

APPROX_TOP_REASONS_SQL = _with(CLEAN_CONTACTS_CTE) + """
, counts AS (SELECT month_id, reason AS name, count(*) AS value FROM cc GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY month_id ORDER BY value DESC, name) AS INTEGER) AS rank
  FROM counts)
SELECT month_id, rank, name, value FROM ranked WHERE rank <= 10"""

SCAN_CATALOG_SQL = "SELECT month_id, label, periodo, position FROM catalog_months"

NEW_MONTHS_SQL = """
SELECT month_id, min(request_id) AS first_request_id FROM run_requests
WHERE month_id <> '' AND month_id NOT IN (SELECT month_id FROM catalog_months) GROUP BY month_id"""
