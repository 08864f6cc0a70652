"""One small month, worked out by hand, from real CSV files to the summary document. All names and ids are made up."""

import json

import pytest
from pyspark.sql import functions as F
from reachlens.plans import report

PORTFOLIO = """CPF/CNPJ,Nome,Tipo Pessoa,Agrupador,Dias,Saldo Atual,UF,Cidade,Assessoria
000.000.001-01, ana lima ,FÍSICA,Azul,30,"99,99",pr,Curitiba,Alfa
202,Bruno Reis,F,Azul,31,100,SP,Santos,Alfa
11.222.333/0001-03,Casa Verde,jurídica,Verde,720,"R$ 50.000,00",SP,Santos,Beta
404,Davi Melo,,Azul,721,"1,234.56",BA,,Beta
505,Eva Dias,F,,abc,n/d,PR,Londrina,Alfa
"""
SECOND_PORTFOLIO = """﻿assessoria,dias,nome,saldo atual,cpf/cnpj,agrupador,uf,cidade,tipo pessoa,extra
Alfa,45.9,Bruno Reis,"1.234,56",202,Verde,SP,Santos,F,x
"""
CONTACTS = """Ação,CPF/CNPJ,Data,Horário,Motivo Contato,Tipo Motivo,Situação,Assessoria
CONTATO TELEFÔNICO,101,01/07/2026,09:00,Promessa de Pagamento,Útil,,Alfa
Ação Digital,101,04/07/2026,10:00,,,,Alfa
CONTATO TELEFÔNICO,202,30/06/2026,09:00,Recado,Não Útil,,Alfa
CONTATO TELEFÔNICO,202,01/07/2026,11:00,nao localizado,Não Útil,,Alfa
Contato Digital,11222333000103,04/07/2026,12:00,Envio de EMAIL,,,Beta
Carta,404,31/02/2026,,-,,pp,Alfa
Ação Digital,999,2026-07-06,08:00,,SMS,,Gama
Carta,999,06/07/2026,,,,,Gama
"""


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    root = tmp_path_factory.mktemp("delivered files")
    for path, text in {"2026-07/Carteira.csv": PORTFOLIO, "2026-07/second+lot/Carteira.csv": SECOND_PORTFOLIO, "2026-07/Acionamentos.csv": CONTACTS,
                       "2026-07/bad/Carteira.csv": "Nome,UF\nNobody,SP\n", "2026-08/Carteira.csv": PORTFOLIO, "2026-07/notes.csv": "a,b\n"}.items():
        file = root / "source" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(text, encoding="utf-8")
    return str(root)


def test_account_facts(spark, root, tmp_path):
    rows = report.import_source_folders(spark, root, str(tmp_path)).collect()
    got = sorted((r.tax_id, r.person_type, r.days_overdue, r.aging_band, float(r.balance), r.balance_band, r.contact_count, r.last_status, r.modal_status) for r in rows)
    assert got == [
        ("00000000101", "F", 30, 0, 99.99, 0, 2, "SM", "PP"), ("00000000202", "F", 31, 1, 100.0, 1, 2, "NL", "NL"), ("00000000202", "F", 45, 1, 1234.56, 4, 2, "NL", "NL"),
        ("00000000404", "F", 721, 8, 1.23456, 0, 1, "PP", "PP"), ("00000000505", "F", 0, 0, 0.0, 0, 0, "-", "-"), ("11222333000103", "J", 720, 7, 50000.0, 7, 1, "EN", "EN")]
    assert {r.month_id for r in rows} == {"2026-07"} and {r.file_path for r in rows} == {"source/2026-07/Carteira.csv", "source/2026-07/second+lot/Carteira.csv"}
    assert [r.missing_columns for r in spark.read.parquet(f"{tmp_path}/rejected_files").collect()] == [["tax_id"]]
    assert [r.month_id for r in spark.read.parquet(f"{tmp_path}/incomplete_months").collect()] == ["2026-08"]


def test_files_are_read_once(spark, root, monkeypatch):
    """Finding the lines with quoted line breaks takes one pass, writing the records another; nothing else reads the files."""
    written, read = [], report.materialize
    monkeypatch.setattr(report, "materialize", lambda df, purpose: written.append(df) or read(df, purpose))
    rows = report.import_source_folders(spark, root)
    texts = [df for df in (*written, rows) if "FileScan text" in df._jdf.queryExecution().toString()]
    assert len(texts) == 1 and texts[0].columns == ["file_id", "file_path", "line_no", "line"]


def test_odd_files(spark, tmp_path):
    """An empty file, a file with nothing but a header, blank and repeated lines, a line without an id and a quoted line break."""
    for path, text in {"a/Carteira.csv": 'CPF,Nome\n101,Ana\n\n101,Ana\n,\n202,"Bruno\nReis"\n', "b/Carteira.csv": "", "c/Carteira.csv": "CPF,Nome\n", "a/Acionamentos.csv": "CPF\n101\n101\n\n"}.items():
        file = tmp_path / "source/2026-07" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(text, encoding="utf-8")
    rows = report.import_source_folders(spark, str(tmp_path)).collect()
    assert sorted((r.tax_id, r.name, r.contact_count) for r in rows) == [("00000000000", "", 0), ("00000000101", "ANA", 2), ("00000000101", "ANA", 2), ("00000000202", "BRUNO\nREIS", 0)]
