"""The columns of the whole-table jobs equal plain versions, document by document."""

import re
import zlib
from hashlib import sha256

import numpy as np
import pytest

from reachlens.llm import jobs, quality
from reachlens.sources.tables import read_table
from tests.llm.test_byte_bpe import LIBRARY
from tests.llm.test_personal_data import PLAIN, plain as plain_spans
from tests.llm.test_quality import plain as plain_repeats
from tests.llm.test_simhash import bits_set


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    return {r.doc_id: r.text or "" for r in read_table(spark, sf0001, "documents").select("doc_id", "text").collect()}


def by_id(rows, texts):
    found = {r[0]: r for r in rows}
    assert len(found) == len(rows) and found.keys() == texts.keys()
    return found


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_personal_data(spark, sf0001, texts):
    for doc_id, row in by_id(jobs.personal_data(spark, sf0001).collect(), texts).items():
        spans = plain_spans(texts[doc_id])
        assert [row[f"n_{kind}"] for kind in PLAIN] == [sum(s[0] == kind for s in spans) for kind in PLAIN]
        listed = ["{}:{}:{}".format(*s) for s in spans]
        assert row.base_sha256 == sha256(",".join(listed).encode()).hexdigest() and set(listed) <= set(row.spans.split(",")) | {""}


def test_quality(spark, sf0001, texts):
    for doc_id, row in by_id(jobs.quality_verdicts(spark, sf0001).collect(), texts).items():
        words, lines = words_of(texts[doc_id]), texts[doc_id].split("\n")
        repeated = sum(bool(words_of(line)) and line in lines[:i] for i, line in enumerate(lines))
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", texts[doc_id])), repeated, plain_repeats(words))
        assert tuple(row[c] for c in quality.COUNTS) == counts
        assert row.base_failed == (len(words) < 50 or 100 * counts[-1] > 50 * len(words)) and not (row.base_failed and row.kept)


def test_near_duplicates(spark, sf0001, texts):
    rows = by_id(jobs.near_duplicates(spark, sf0001).collect(), texts)
    values = {i: bits_set(" ".join(words)) if (words := words_of(text)) else 0 for i, text in texts.items()}
    assert {i: int(row.fingerprint, 16) for i, row in rows.items()} == values and all(len(row.fingerprint) == 16 for row in rows.values())
    groups = {i: i for i in values}
    for i in sorted(values):  # every group takes its smallest id
        near = {groups[j] for j in values if (values[i] ^ values[j]).bit_count() <= 2}
        groups = {j: min(near) if g in near else g for j, g in groups.items()}
    assert {i: row.component_id for i, row in rows.items()} == groups


def test_toxicity(spark, sf0001, texts):
    for doc_id, row in by_id(jobs.toxicity_scores(spark, sf0001).collect(), texts).items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)


def test_tokens(spark, sf0001, texts):
    for doc_id, row in by_id(jobs.token_digests(spark, sf0001).collect(), texts).items():
        ids = LIBRARY.encode_ordinary(texts[doc_id])
        assert (row.n_tokens, row.ids_sha256) == (len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert row.decoded_sha256 == sha256(texts[doc_id].encode()).hexdigest()


def test_page_texts(spark, sf0001):
    pages = {r.page_id: r for r in read_table(spark, sf0001, "pages").collect()}
    for page_id, row in by_id(jobs.page_texts(spark, sf0001).collect(), pages).items():
        assert row.url == pages[page_id].url and row.n_chars == len(row.text) and row.text == " ".join(row.text.split())
