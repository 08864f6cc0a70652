"""Documents to training tokens, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the last return the columns of ``docs``.
Stages that need labels or benchmark items read them from the data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm import byte_bpe, decontaminate, jobs, repeated_runs, simhash, toxicity
from reachlens.session import materialize
from reachlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that are likelier toxic than not."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(docs, read_table(spark, tables_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; n_chars follows the text."""
    cleaned = repeated_runs.drop_repeated_runs(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs, jobs.SHINGLE_WORDS, jobs.SIMHASH_BITS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return decontaminate.drop_leaked(docs, read_table(spark, tables_dir, "benchmark"))


def to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode each text, and tell whether decoding gives it back."""
    ranks = jobs.rank_file()
    decoded = byte_bpe.decode_column(byte_bpe.encode_column(docs, ranks), ranks)
    return decoded.withColumn("exact", F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level bpe", to_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; what each but the last returns is written to the shared checkpoint folder first."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
