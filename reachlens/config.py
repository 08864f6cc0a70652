"""Report rules: bands, labels, header aliases, status vocabulary and colours.

Every value here is part of the report's published format, so a change here
changes the report. The jobs read these as defaults and accept overrides.
"""

from __future__ import annotations

# Characters removed by "strip": the Unicode white space that Python's
# str.strip() removes, spelled out so that Spark and DuckDB agree.
STRIP_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Tax id: characters deleted before padding, and the minimum width.
TAX_ID_DELETE = ".-/"
TAX_ID_WIDTH = 11
MISSING_TAX_ID = "0" * TAX_ID_WIDTH

DEFAULT_AGENCY = "Geral"

# Aging bands: inclusive upper bounds in days; the last band is open.
AGING_BOUNDS = (30, 60, 90, 120, 150, 180, 360, 720)
AGING_LABELS = (
    "1–30 dias", "31–60 dias", "61–90 dias", "91–120 dias",
    "121–150 dias", "151–180 dias", "181–360 dias", "361–720 dias", ">720 dias",
)

# Balance bands: exclusive upper bounds in reais; the last band is open.
BALANCE_BOUNDS = (100, 300, 500, 1000, 5000, 10000, 50000)
BALANCE_LABELS = (
    "R$0–100", "R$100–300", "R$300–500", "R$500–1k",
    "R$1k–5k", "R$5k–10k", "R$10k–50k", "Acima R$50k",
)

# The four-band balance split offered as an alternative layout.
FOUR_BALANCE_BOUNDS = (500, 1000, 5000)

# Contact-frequency histogram: buckets 0..cap, the last one is "cap or more".
FREQUENCY_CAP = 6
# Labels of the summary document, from no contact to FREQUENCY_CAP or more.
FREQUENCY_LABELS = ("Sem contato", "1 contato", "2 contatos", "3 contatos", "4 contatos", "5 contatos", "6+ contatos")

# Header folding: letters replaced after lower-casing (others stay as they are).
FOLD_FROM = "çãâáàéêíóôú"
FOLD_TO = "caaaaeeioou"

# Accepted folded headers per canonical column, highest priority first.
PORTFOLIO_ALIASES = (
    ("tax_id", ("cpf", "cpf_cnpj", "cnpj")),
    ("name", ("nome",)),
    ("person_type", ("tipo", "tipo_pessoa")),
    ("product_group", ("agrupador",)),
    ("days_overdue", ("dias", "dias_atraso", "maior_atraso")),
    ("balance", ("saldo", "saldo_atual", "saldo_contabil", "saldo_em_atraso", "saldo_total_em_atraso")),
    ("state", ("uf",)),
    ("city", ("cidade",)),
    ("agency", ("assessoria",)),
)
PORTFOLIO_REQUIRED = ("tax_id", "name")

CONTACT_ALIASES = (
    ("tax_id", ("cpf", "cpf_cnpj", "cnpj")),
    ("action", ("acao", "tipo_acao")),
    ("date_text", ("data",)),
    ("time_text", ("horario",)),
    ("reason", ("motivo_contato",)),
    ("reason_type", ("tipo_motivo",)),
    ("situation", ("situacao",)),
    ("agency", ("assessoria",)),
)
CONTACT_REQUIRED = ("tax_id",)

# Channel detection on the lower-cased action text.
DIGITAL_MARKERS = ("digital",)
PHONE_MARKERS = ("tel", "contato")

# Status texts that count as empty when choosing a line's outcome text.
EMPTY_STATUS_TEXTS = ("", "-", "nan")
NO_STATUS = "-"
DIGITAL_DEFAULT_STATUS = "SM"

# The known two-letter status codes.
STATUS_CODES = ("NL", "NA", "AD", "PP", "RC", "SF", "RE", "SI", "AP", "DE", "DD", "FA", "SM")

# Lower-case outcome phrases and their status codes.
STATUS_PHRASES = {
    "não localizado": "NL",
    "nao localizado": "NL",
    "não atendeu": "NA",
    "nao atendeu": "NA",
    "atendeu/desligou": "AD",
    "atendeu e desligou": "AD",
    "cliente atendeu e desligou": "AD",
    "promessa de pagamento": "PP",
    "promessa de pgto": "PP",
    "recado": "RC",
    "sem condições financeiras": "SF",
    "sem cond. fin.": "SF",
    "sem condicoes financeiras": "SF",
    "reagendado": "RE",
    "sem interesse em pagar": "SI",
    "sem int. pagar": "SI",
    "alega pagamento": "AP",
    "desempregado": "DE",
    "desconhece dívida": "DD",
    "desconhece divida": "DD",
    "falecido": "FA",
    "sms": "SM",
    "whatsapp": "SM",
    "envio de sms": "SM",
    "envio de sms/whatsapp": "SM",
    "ação digital": "SM",
    "acao digital": "SM",
    "digital": "SM",
}

# Display label of each status code, shipped with the monthly summary.
STATUS_LABELS = {
    "NL": "Não Localizado",
    "NA": "Nao atendeu",
    "AD": "Cliente atendeu e desligou",
    "PP": "Promessa de Pagamento",
    "RC": "Recado",
    "SF": "Sem Condições Financeiras",
    "RE": "Reagendado",
    "SI": "Sem interesse em Pagar",
    "AP": "Alega Pagamento",
    "DE": "Desempregado",
    "DD": "Desconhece Dívida",
    "FA": "Falecido",
    "SM": "Envio de SMS/Whatsapp",
    "-": "—",
}

PROMISE_STATUS = "PP"

# Chart colour of each phone outcome reason (exact, case-sensitive names).
REASON_COLORS = {
    "Não Localizado": "#DC2626",
    "Nao Localizado": "#DC2626",
    "Não localizado": "#DC2626",
    "Atendeu/desligou": "#EA580C",
    "Atendeu e desligou": "#EA580C",
    "Não atendeu": "#D97706",
    "Nao atendeu": "#D97706",
    "Promessa de pgto": "#059669",
    "Promessa de Pagamento": "#059669",
    "Recado": "#7C3AED",
    "Sem cond. fin.": "#64748B",
    "Sem Condições Financeiras": "#64748B",
    "Reagendado": "#1D4ED8",
    "Sem int. pagar": "#991B1B",
    "Sem Interesse em Pagar": "#991B1B",
    "Desempregado": "#D97706",
    "Alega Pagamento": "#059669",
    "Desconhece Dívida": "#9A3412",
    "Desconhece Divida": "#9A3412",
    "Falecido": "#94A3B8",
    "Ação Digital": "#1D4ED8",
    "Acao Digital": "#1D4ED8",
}
DEFAULT_REASON_COLOR = "#94A3B8"

# Phone reasons: texts never counted as a reason name.
SKIPPED_REASON_NAMES = ("", "nan")

# Palette cycled by rank for the all-channel reason chart.
REASON_PALETTE = (
    "#1D4ED8", "#3B82F6", "#60A5FA", "#7C3AED", "#059669", "#10B981",
    "#F59E0B", "#EF4444", "#6B7280", "#EC4899", "#F97316", "#14B8A6",
)

# Scope id of the whole month; agency scopes are named by agency index.
ALL_SCOPE = "all"

# Dimensions encoded as dictionary indexes in the detail export.
DIMENSIONS = ("product_group", "state", "agency")

# Run stamp of the summary: printed at UTC-3.
RUN_STAMP_OFFSET = "-03:00"
RUN_STAMP_FORMAT = "dd/MM/yyyy HH:mm"
