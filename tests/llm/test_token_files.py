"""Ids read back exactly from the files, and equal those of whole texts encoded at once."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from reachlens.llm import token_files
from reachlens.session import new_work_dir


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("width", [1, 3, 8, 13, 16, 17, 31, 32])
def test_packed_ids_read_back_from_anywhere(width):
    random = np.random.default_rng(width)
    ids = random.integers(0, 1 << width, 70_000, dtype=np.uint64).astype("<u4")
    packed = token_files.pack(ids, width)
    assert len(packed) == -(-len(ids) * width // 8)
    for first, count in ((0, len(ids)), (len(ids), 0), (0, 1), (12_345, 77), (65_535, 3), (len(ids) - 1, 1)):
        assert (token_files.unpack(packed, width, first, count) == ids[first: first + count]).all()


def test_bits():
    assert [token_files.bits_needed(n) for n in (1, 2, 3, 256, 257, 49_408, 65_537)] == [1, 1, 2, 8, 9, 16, 17]


def plain_ids(tokenizer, text):
    whole = Tokenizer.from_str(tokenizer)
    whole.encode_special_tokens = True
    return whole.encode(text or "", add_special_tokens=False).ids


def test_words_encode_as_in_their_text(tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "_KNOWN_WORDS", 20)
    monkeypatch.setattr(token_files, "_STRETCH", 64)
    encoder = token_files.WordEncoder(tokenizer)
    for text in ("don't stop, it's 12.5% o'clock...  ok\n\n(yes)\tno", "ΑΣ ΑΣΑ ΟΔΟΣ. İstanbul ŞİŞ", "é ́x <|endoftext|> a<|startoftext|>b", "x\x1cy\xa0z　w\x85v\x00", "日本語 と 한국어 \U0001F600‍\U0001F600",
                 " ".join(f"word{i % 50} {'long' * (i % 30)}" for i in range(300)), "", " ", "\n"):
        assert encoder.encode(text).tolist() == plain_ids(tokenizer, text)


def test_every_character(tokenizer):
    encoder = token_files.WordEncoder(tokenizer)
    assert encoder.ignores_case and encoder.cuts_marks
    characters = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    for a in range(0, len(characters), 2_000):
        text = " ".join(f"{c}a E{c}. {c}, " for c in characters[a: a + 2_000])
        assert encoder.encode(text).tolist() == plain_ids(tokenizer, text)


def test_files_read_back(spark, odd_docs, tokenizer):
    path = new_work_dir(spark, "token-files-test")
    token_files.write_tokens(odd_docs, tokenizer, path, 2, block_ids=1_000)
    rows = sorted(token_files.read_documents(spark, path).collect(), key=lambda r: r.start)
    texts = sorted(((r.doc_id, r.text) for r in odd_docs.select("doc_id", "text").collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None))
    assert [r.doc_id for r in rows] == [i for i, _ in texts]
    corpus = []
    for row, (doc_id, text) in zip(rows, texts):
        assert row.start == len(corpus)
        own = np.frombuffer(row.ids, "<u4").tolist()
        assert len(own) == row.n_tokens and own[-1] == 2
        if doc_id is not None:
            assert own[:-1] == plain_ids(tokenizer, text)
        corpus += own
    for start, count in ((0, 10), (len(corpus) - 5, 50), (990, 30_000), (len(corpus), 3)):
        assert token_files.read_ids(spark, path, start, count).tolist() == corpus[start: start + count]


def test_no_rows(spark, odd_docs, tokenizer):
    path = new_work_dir(spark, "token-files-test")
    token_files.write_tokens(odd_docs.limit(0), tokenizer, path, 2)
    assert token_files.read_documents(spark, path).count() == 0
