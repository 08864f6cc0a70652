"""Readers for the exported tables of a collections data folder.

A data folder holds one Parquet table per export: ``portfolio_rows``,
``contact_rows``, ``csv_lines``, ``catalog_months`` and ``run_requests``.
Every value of the two row tables is text exactly as delivered; the cleaning
jobs own the rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PORTFOLIO_COLUMNS = ("month_id", "tax_id", "name", "person_type", "product_group",
                     "days_overdue", "balance", "state", "city", "agency")
CONTACT_COLUMNS = ("month_id", "tax_id", "action", "date_text", "time_text", "reason",
                   "reason_type", "situation", "agency", "operator")

CATALOG_COLUMNS = "month_id string, label string, periodo string, position int, total long, acionados long, cobertura_pct double"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One exported table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage that Spark can read."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    entries = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(location)
    return [e.getPath().getName() for e in entries if e.isDirectory()]


def read_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "portfolio_rows")


def read_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "contact_rows")


def read_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "csv_lines")


def read_catalog_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog published before; no rows before the first publication."""
    if not path_exists(spark, table_path(tables_dir, "catalog_months")):
        return spark.createDataFrame([], CATALOG_COLUMNS)
    return read_table(spark, tables_dir, "catalog_months")


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_requests")
