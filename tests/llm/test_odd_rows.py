"""Every operator on odd rows and on an empty table."""

import os

import pytest

from reachlens.llm import byte_bpe, decontaminate, jobs, personal_data, quality, repeated_runs, simhash, toxicity

MODEL = toxicity.train([b"bad"] * 9, [b"good day", b"fine"] * 20, 0.1)


def items(docs):
    return docs.sparkSession.createDataFrame([(1, "word7 word8 word9 word10 word11 word12"), (2, None), (3, ""), (None, "short one")], "item_id long, text string")


def whole(docs):
    return docs.count()


OPERATORS = {
    "personal data": (personal_data.find_personal_data, whole),
    "quality": (quality.count_documents, whole),
    "near duplicates": (simhash.near_duplicate_groups, whole),
    "repeated runs": (repeated_runs.drop_repeated_runs, whole),
    "toxicity": (lambda d: toxicity.score_documents(d, MODEL), whole),
    "toxicity filter": (lambda d: toxicity.drop_toxic(d, MODEL), whole),
    "bpe": (lambda d: byte_bpe.decode_column(byte_bpe.encode_column(d, jobs.rank_file()), jobs.rank_file()), whole),
    "leaks": (lambda d: decontaminate.find_leaks(d, items(d)), lambda d: 2 if d.count() else 0),
    "leak filter": (lambda d: decontaminate.drop_leaked(d, items(d)), lambda d: max(0, d.count() - 2)),
    "one of each": (simhash.keep_one_of_each, lambda d: 8 if d.count() else 0),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_no_rows(spark, odd_docs, name):
    operator, expected = OPERATORS[name]
    assert len(operator(odd_docs).collect()) == expected(odd_docs)
    assert operator(odd_docs.limit(0)).count() == 0


def test_filters_keep_all_columns(odd_docs):
    for out in (toxicity.drop_toxic(odd_docs, MODEL), repeated_runs.drop_repeated_runs(odd_docs), simhash.keep_one_of_each(odd_docs), decontaminate.drop_leaked(odd_docs, items(odd_docs))):
        assert out.columns == odd_docs.columns


def test_one_of_each_keeps_the_right_rows(odd_docs):
    """1, 2 and 3 have no words; 5 and 6 differ by a word; 4 and 10 are copies; 8 is there twice; rows without an id stay."""
    kept = sorted((r.doc_id for r in simhash.keep_one_of_each(odd_docs).select("doc_id").collect()), key=lambda i: (i is None, i or 0))
    assert kept == [1, 4, 5, 7, 8, 9, None, None]


def test_whole_table_jobs_on_the_small_tables(spark, sf0001):
    assert os.environ["TOKENIZER_DIR"]
    for job in (jobs.benchmark_leaks, jobs.url_verdicts, jobs.quality_verdicts, jobs.unrepeated_texts, jobs.near_duplicates, jobs.toxicity_scores, jobs.token_digests):
        assert job(spark, sf0001).count() > 0
