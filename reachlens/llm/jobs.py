"""Text-preparation jobs over a data folder; each takes (spark, tables_dir) and covers its whole table.

Tables: documents (doc_id, text, lang), labels (doc_id, quality, toxic), benchmark (item_id, text) and pages (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm import byte_bpe, decontaminate, filter_audit, main_text, quality, repeated_runs, simhash, token_files, toxicity, url_rules
from reachlens.llm import personal_data as personal
from reachlens.session import materialize, new_work_dir
from reachlens.sources.tables import read_table

# Host, path and verdict of the rules for page urls.
PAGE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 2
SHINGLE_WORDS, SIMHASH_BITS = 3, 2


def rank_file(folder: str | None = None) -> bytes:
    """The byte-level BPE ranks in ``folder`` (default: the environment's TOKENIZER_DIR); about 1 MB."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers of each document: how many, and where.

    The numbers and base_sha256 cover what fixed patterns find; spans also has what the tagger adds.
    """
    found = personal.find_personal_data(read_table(spark, tables_dir, "documents"))
    base = F.transform(F.filter("spans", lambda s: ~s["tagged"]), lambda s: s["kind"])
    counts = [(F.size(base) - F.size(F.array_remove(base, kind))).cast("long").alias(f"n_{kind}") for kind in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal.joined_spans("spans", base_only=True).cast("binary"), 256).alias("base_sha256"),
                        personal.joined_spans("spans").alias("spans"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the item, the alignment's score and the place."""
    return decontaminate.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of each document, and whether it is kept by cutoffs that were tested on the labelled ones, language by language."""
    counts = materialize(quality.count_documents(read_table(spark, tables_dir, "documents"), ("doc_id", "lang")), "counts")
    labels = read_table(spark, tables_dir, "labels").where("quality IS NOT NULL").select("doc_id", (F.col("quality") == 1).alias("good"))
    cutoffs = quality.choose_cutoffs(counts.join(labels, "doc_id"), "lang")
    failed = quality.base_failed()
    return counts.select("doc_id", *quality.COUNTS, failed.alias("base_failed"), (~failed & quality.passes(cutoffs, "lang")).alias("kept"))


def unrepeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that an earlier one holds."""
    return repeated_runs.drop_repeated_runs(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of each document."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"), SHINGLE_WORDS, SIMHASH_BITS)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """One document in five, by its id, from whose labels nothing is learned."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Classifier:
    """Learn from the toxic labels and the texts of documents that are not held out."""
    known = labels.where(~held_out()).where("toxic IS NOT NULL")
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    return toxicity.train_on_sample(docs.where(~held_out()), known.where("toxic = 1"), prior)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = read_table(spark, tables_dir, "documents")
    scores = toxicity.score_documents(docs, toxicity_model(docs, read_table(spark, tables_dir, "labels")))
    return scores.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each document to byte-level BPE tokens and back; digests of both."""
    ranks = rank_file()
    encoded = byte_bpe.encode_column(read_table(spark, tables_dir, "documents"), ranks, keep=["doc_id"]).drop("token_ends")
    return byte_bpe.decode_column(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page."""
    return main_text.extract_main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def filter_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from the documents of each source, in every order in which they can run."""
    return filter_audit.audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def stored_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' token ids to files, and read back where each document lies in them and the checksum of its ids."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), encoding="utf-8") as file:
        tokenizer = file.read()
    path = new_work_dir(spark, "token-files")
    token_files.write_tokens(read_table(spark, tables_dir, "documents"), tokenizer, path, END_ID)
    return token_files.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
