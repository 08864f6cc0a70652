"""Records of CSV files read in pieces, against Python's csv module. All files are made up for the test."""

import csv
import io
import random

import pytest

from reachlens.plans import report
from reachlens.sources.csv_records import join_quoted_lines


def values(pick):
    return pick.choice(("", "a", "Maria", "two\nlines", "\n", 'say ""hi""', "a,b", "1.234,56", 'quote""\n""', "\n\n,", "x" * 30))


def made_up_file(pick):
    """Mostly quoted where needed, sometimes without need, and with quotes inside unquoted values."""
    out = []
    for _ in range(pick.randint(1, 40)):
        row = []
        for _ in range(4):
            value = values(pick)
            plain = value.replace('"', "").replace("\n", " ").replace(",", ".")
            row.append(f'"{value}"' if pick.random() < 0.4 else f'{plain}"{plain}' if plain and pick.random() < 0.2 else plain)
        out.append(",".join(row))
    return "\n".join(out)


def test_records_equal_the_csv_module(spark):
    pick, rows, want = random.Random(11), [], []
    for file in range(60):
        text = made_up_file(pick)
        want += [(f"f{file}", i == 0, tuple(row)) for i, row in enumerate(csv.reader(io.StringIO(text, newline=""))) if row]
        piece = 0
        for place, line in enumerate(text.split("\n")):
            piece = place if pick.random() < 0.2 else piece
            rows.append((f"f{file}", piece, 1000 - piece + place, line))
    pick.shuffle(rows)
    lines = spark.createDataFrame(rows, "file_path string, piece long, place long, line string")
    records = join_quoted_lines(lines).where("line != ''")
    got = [(r.file_path, r.first, tuple(next(csv.reader(io.StringIO(r.line, newline=""))))) for r in records.collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("piece_size", ["400b", "128m"])
def test_imported_accounts(spark, tmp_path, piece_size):
    header = "CPF,Nome,Cidade,Saldo,Assessoria"
    accounts = [f'{i},"Maria {i}\nda ""Silva""","Rua A,\r\nSantos","{i},50",Alfa' for i in range(1, 60)]
    portfolio = [header, *accounts[:30], header, *accounts[30:]]  # a line that repeats the header is an account like others
    folder = tmp_path / "in/source/2026-07"
    folder.mkdir(parents=True)
    (folder / "Carteira.csv").write_bytes("\r\n".join(portfolio).encode() + b"\r\n")
    (folder / "Acionamentos.csv").write_text("CPF,Data\n7,01/07/2026\n")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", piece_size)
        spark.conf.set("spark.sql.files.openCostInBytes", "1b")
        rows = report.import_source_folders(spark, str(tmp_path / "in"), str(tmp_path / "report")).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    plain = list(csv.reader(io.StringIO((folder / "Carteira.csv").read_bytes().decode(), newline="")))[1:]
    assert len(rows) == len(plain) == 60
    got = {r.tax_id: (r.name, r.city, float(r.balance)) for r in rows}
    for tax_id, name, city, balance, _ in plain:
        if tax_id != "CPF":
            assert got[tax_id.rjust(11, "0")] == (name.upper(), city.upper(), float(balance.replace(",", ".")))
