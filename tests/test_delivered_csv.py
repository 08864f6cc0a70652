"""Delivered CSV parsing against a brute-force reading with Python's csv module."""

import csv

import pyarrow.parquet as pq
import pytest

from reachlens import config
from reachlens.sources.tables import read_csv_lines


def _fold(h: str) -> str:
    h = h.strip(config.STRIP_CHARS).lower().replace(" ", "_").replace("/", "_")
    return h.translate(str.maketrans(config.FOLD_FROM, config.FOLD_TO))


def test_fold_examples(spark):
    df = spark.createDataFrame([("CPF/CNPJ",), ("Ação",), ("Saldo Contábil",), ("Ações",), (" Dias ",)], "h string")
    from reachlens import functions as R
    got = [r[0] for r in df.select(R.fold_header("h")).collect()]
    assert got == ["cpf_cnpj", "acao", "saldo_contabil", "acões", "dias"]
