"""Cleaning jobs: raw exported text to the report's fixed typed schema.

All rules are built-in column expressions, so cleaning stays inside
whole-stage code generation and runs where the data is scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens import config
from reachlens import functions as R

PORTFOLIO_SCHEMA = ("month_id", "tax_id", "name", "person_type", "product_group", "days_overdue",
                    "balance", "state", "city", "agency")
CONTACT_SCHEMA = ("month_id", "tax_id", "action", "date_text", "time_text", "reason", "reason_type",
                  "situation", "agency", "is_digital", "is_phone", "contact_date", "status_code")


def clean_portfolio(raw: DataFrame, keep=()) -> DataFrame:
    """One cleaned row per portfolio line, repeats kept.

    ``keep`` names extra raw columns to carry through (for example source
    line ids); they are not cleaned.
    """
    return raw.select(
        *[F.col(k) for k in keep],
        F.col("month_id"),
        R.normalize_tax_id("tax_id").alias("tax_id"),
        R.clean_text("name", upper=True).alias("name"),
        R.classify_person_type("person_type").alias("person_type"),
        R.clean_text("product_group").alias("product_group"),
        R.clean_days("days_overdue").alias("days_overdue"),
        R.clean_balance("balance").alias("balance"),
        R.clean_text("state", upper=True).alias("state"),
        R.clean_text("city", upper=True).alias("city"),
        R.clean_text("agency", default=config.DEFAULT_AGENCY).alias("agency"),
    )


def clean_contacts(raw: DataFrame, keep=()) -> DataFrame:
    """One cleaned row per contact line, with channel flags, contact date and status code.

    The operator column is dropped: the report never uses it. The outcome
    text is chosen in one projection, coded in the next and given the digital
    default in the last, so that text and code are computed once per line
    rather than inlined into every branch that reads them.
    """
    texts = raw.select(
        *[F.col(k) for k in keep],
        F.col("month_id"),
        R.normalize_tax_id("tax_id").alias("tax_id"),
        R.clean_text("action").alias("action"),
        R.clean_text("date_text").alias("date_text"),
        R.clean_text("time_text").alias("time_text"),
        R.clean_text("reason").alias("reason"),
        R.clean_text("reason_type").alias("reason_type"),
        R.strip("situation").alias("situation"),
        R.clean_text("agency", default=config.DEFAULT_AGENCY).alias("agency"),
    )
    chosen = texts.withColumn("status_text", R.pick_status_text("reason", "reason_type", "situation", cleaned=True))
    kept = [*keep, "month_id", "tax_id", "action", "date_text", "time_text", "reason", "reason_type", "situation", "agency"]
    coded = chosen.select(
        *[F.col(k) for k in kept],
        R.is_digital("action").alias("is_digital"),
        R.is_phone("action").alias("is_phone"),
        R.parse_contact_date("date_text", stripped=True).alias("contact_date"),
        R.encode_status("status_text").alias("status_code"),
    )
    return coded.withColumn("status_code", R.with_digital_default("status_code", "is_digital"))


def _by_raw_value(raw: DataFrame, column: str, out: dict) -> DataFrame:
    """Distinct raw values of one column (null as one value) with their mapping."""
    counted = raw.groupBy(F.col(column).alias("raw")).agg(F.count(F.lit(1)).alias("lines"))
    return counted.select("raw", *[expr.alias(name) for name, expr in out.items()], "lines")


def tax_id_mapping(portfolio_raw: DataFrame, contacts_raw: DataFrame) -> DataFrame:
    """Every raw debtor id text of both tables with its normalized id and line count."""
    ids = portfolio_raw.select("tax_id").unionAll(contacts_raw.select("tax_id"))
    return _by_raw_value(ids, "tax_id", {"tax_id": R.normalize_tax_id("raw")})


def balance_mapping(portfolio_raw: DataFrame) -> DataFrame:
    """Every raw balance text with its decimal value."""
    return _by_raw_value(portfolio_raw, "balance", {"balance": R.clean_balance("raw")})


def days_mapping(portfolio_raw: DataFrame) -> DataFrame:
    """Every raw days-overdue text with its integer day count."""
    return _by_raw_value(portfolio_raw, "days_overdue", {"days_overdue": R.clean_days("raw")})


def person_type_mapping(portfolio_raw: DataFrame) -> DataFrame:
    """Every raw person-type text with its F/J class."""
    return _by_raw_value(portfolio_raw, "person_type", {"person_type": R.classify_person_type("raw")})


def channel_mapping(contacts_raw: DataFrame) -> DataFrame:
    """Every raw action text, null as one of them, with its channel flags; null has those of an empty text."""
    text = F.coalesce("raw", F.lit(""))
    return _by_raw_value(contacts_raw, "action", {"is_digital": R.is_digital(text), "is_phone": R.is_phone(text)})


def date_mapping(contacts_raw: DataFrame) -> DataFrame:
    """Every raw date text with its calendar date, null when undated."""
    return _by_raw_value(contacts_raw, "date_text", {"contact_date": R.parse_contact_date("raw")})


def status_text_mapping(contacts_raw: DataFrame) -> DataFrame:
    """Every raw (reason, reason_type, situation) triple with its chosen outcome text."""
    counted = contacts_raw.groupBy("reason", "reason_type", "situation").agg(F.count(F.lit(1)).alias("lines"))
    return counted.select(
        "reason", "reason_type", "situation",
        R.pick_status_text("reason", "reason_type", "situation").alias("status_text"),
        "lines")


def status_code_mapping(contacts_raw: DataFrame) -> DataFrame:
    """Every chosen outcome text with its status code and line count."""
    texts = contacts_raw.select(R.pick_status_text("reason", "reason_type", "situation").alias("status_text"))
    counted = texts.groupBy("status_text").agg(F.count(F.lit(1)).alias("lines"))
    return counted.select("status_text", R.encode_status("status_text").alias("status_code"), "lines")


def unknown_status_phrases(contacts_raw: DataFrame) -> DataFrame:
    """Outcome texts that fall through to the two-letter fallback.

    ``collides`` marks fallbacks that coincide with a real code, such as
    'Falou com terceiro' read as FA (deceased); these are the first
    candidates for the phrase table.
    """
    codes = status_code_mapping(contacts_raw)
    unknown = codes.where(~R.is_known_status_text("status_text"))
    return unknown.select("status_text", "status_code", "lines",
                          F.col("status_code").isin(*config.STATUS_CODES).alias("collides"))
