"""Tokens equal the reference library's, and decoding gives the text back."""

import random

import numpy as np
import tiktoken

from reachlens.llm import byte_bpe, jobs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = byte_bpe.Vocabulary(jobs.rank_file())
LIBRARY = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=VOCABULARY.ranks, special_tokens={})


def same(texts):
    for text, ids in zip(texts, VOCABULARY.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == LIBRARY.encode_ordinary(text), repr(text[:80])
        assert VOCABULARY.decode(ids) == text.encode()
        if ids:
            assert VOCABULARY.offsets(ids)[-1] == len(text.encode())


def test_random_texts():
    pick = random.Random(1)
    signs = "''''srtmdvel  \n\t \u00a0\u3000xé1٣中.,!\U0001F600\x1c"
    same(["".join(pick.choice(signs) for _ in range(pick.randint(0, 40))) for _ in range(5_000)])


def test_long_runs():
    same(["a" * 5_000, "'" * 300, " " * 1_000, "ab " * 2_000, "don't've'll 'sun", "", "x" * 101 + "yz" * 60])


def test_every_code_point():
    same([f"a{chr(c)}b" for c in range(0x110000) if not 0xD800 <= c < 0xE000 and (c < 0x3100 or c % 97 == 0)])


def test_table(spark):
    rows = spark.createDataFrame([(1, "Hello world", 5), (2, None, 6)], "id int, text string, n_tokens int")
    out = byte_bpe.decode_column(byte_bpe.encode_column(rows, jobs.rank_file()), jobs.rank_file()).orderBy("id").collect()
    assert [(r.id, bytes(r.decoded), r.n_tokens) for r in out] == [(1, b"Hello world", len(LIBRARY.encode_ordinary("Hello world"))), (2, b"", 0)]
