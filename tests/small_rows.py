"""Small raw portfolio and contact lines built for tests, odd cases included.

The ids, names and agencies are made up for the tests.
"""

PORTFOLIO_COLUMNS = ("month_id", "tax_id", "name", "person_type", "product_group", "days_overdue",
                     "balance", "state", "city", "agency")
CONTACT_COLUMNS = ("month_id", "tax_id", "action", "date_text", "time_text", "reason", "reason_type",
                   "situation", "agency", "operator")

PORTFOLIO = [
    ("2026-05", "123.456.789-01", "Ana", "F", "Cartao", "45", "1.234,56", "sp", "Campinas", "Alfa"),
    ("2026-05", "12345678901", "Ana", "F", "Veiculo", "200", "99", "SP", "Campinas", "Alfa"),
    ("2026-05", "98765432100", "Bruno", "FISICA", "Cartao", "10", "R$ 50,00", "RJ", "Niteroi", "Beta "),
    ("2026-05", "12.345.678/0001-90", "ACME LTDA", "J", "Cartao", "800", "60000", "MG", "BH", "Alfa"),
    ("2026-05", None, None, None, None, None, None, None, None, None),
    ("2026-05", "55555555555", "Sem Contato", "F", "", "N/D", "n/d", "BA", "Salvador", "Beta"),
    ("2026-06", "12345678901", "Ana", "F", "Cartao", "75", "1.300,00", "SP", "Campinas", "Alfa"),
    ("2026-06", "12345678901", "Ana", "F", "Cartao", "75", "1.300,00", "SP", "Campinas", "Alfa"),
]

CONTACTS = [
    ("2026-05", "123.456.789-01", "CONTATO TELEFÔNICO", "03/05/2026", "9:15", "Promessa de pagamento", None,
     None, "Alfa", "op1"),
    ("2026-05", "12345678901", "Ação Digital", "03/05/2026", None, "", None, None, "Alfa", None),
    ("2026-05", "12345678901", "Ação Digital", "03/05/2026", None, "", None, None, "Alfa", None),
    ("2026-05", "12345678901", "Telefone", "2026-05-04", "10:00", "nao atendeu", "Não Útil", None, "Beta ", "op2"),
    ("2026-05", "12345678901", "Telefone", "04/05/2026 10:00", "10:00", "recado", None, "pp", "Alfa", "op2"),
    ("2026-05", "98765432100", "Contato Digital", "30/04/2026", None, "SMS", None, None, "Beta", None),
    ("2026-05", "98765432100", "Telefone", "sem data", None, "-", "nan", "NA", "Beta", "op3"),
    ("2026-05", "12345678000190", "Telefone", "09/05/26", "14:00", "Falou com terceiro", None, None, "Alfa", "op1"),
    ("2026-05", "12345678000190", "Carta", "10-05-2026", None, None, None, None, None, None),
    ("2026-05", None, "Telefone", "11/05/2026", "08:00", "reagendado", None, None, "Alfa", "op1"),
    ("2026-05", "99999999999", "Telefone", "12/05/2026", "08:00", "reagendado", None, None, "Gama", "op4"),
    ("2026-05", "98765432100", "Visita", "31/02/2026", None, "sem interesse em pagar", None, None, "Beta", None),
    ("2026-06", "12345678901", "Telefone", "01/06/2026", "09:00", "promessa de pgto", None, None, "Alfa", "op1"),
    ("2026-06", "12345678901", "Telefone", "01/06/2026", "09:00", "alega pagamento", None, None, "Alfa", "op1"),
    ("2026-06", "12345678901", "", "", "", "", "", None, "", None),
]


def portfolio_df(spark):
    return spark.createDataFrame(PORTFOLIO, ", ".join(f"{c} string" for c in PORTFOLIO_COLUMNS))


def contacts_df(spark, rows=CONTACTS):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CONTACT_COLUMNS))
