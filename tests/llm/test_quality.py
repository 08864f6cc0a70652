"""Counts equal a plain count; cutoffs keep their promise."""

import math
import random
from collections import Counter

from reachlens.llm import quality


def plain(words):
    rows = [tuple(words[i: i + 3]) for i in range(len(words) - 2)]
    often, inside = Counter(rows), set()
    for i, row in enumerate(rows):
        if often[row] > 1:
            inside |= {i, i + 1, i + 2}
    return len(inside)


def test_repeated_words():
    pick = random.Random(2)
    for _ in range(500):
        words = [pick.choice((b"a", b"b", b"c", b"d")) for _ in range(pick.randint(0, 14))]
        assert quality.repeated_words(words) == plain(words)


def test_counts_of_a_text():
    assert quality.text_counts("Ünder <b> #1\x0b\n\nno\u00a0break\n no\u00a0break\nno\u00a0break\n \n".encode()) == (6, 34, 3, 1, 0)
    assert quality.text_counts(b"") == (0, 0, 0, 0, 0)


def test_binomial_tail_is_exact():
    for n, k, share in ((10, 3, 0.3), (50, 0, 0.02), (200, 9, 0.05), (7, 7, 0.5)):
        want = sum(math.comb(n, i) * share ** i * (1 - share) ** (n - i) for i in range(k + 1))
        assert math.isclose(quality.chance_of_so_few(k, n, share), want, rel_tol=1e-9)
    assert quality.chance_of_so_few(10_000, 1_000_000, 0.02) < 1e-9 and quality.chance_of_so_few(500_000, 1_000_000, 0.02) == 1.0


def test_cutoffs_reject_bad_text_and_spare_good(spark):
    """Two strata: in b, good texts have as many symbols as bad ones, so no cutoff may use them."""
    rows = [(s, good, 100, 500, 100 if not good or s == "b" else 0, 0, 0) for s in "ab" for good in [True] * 900 + [False] * 100]
    rows.append((None, True, 0, 0, 0, 0, 0))
    table = spark.createDataFrame(rows, "stratum string, good boolean, " + ", ".join(f"{c} long" for c in quality.COUNTS))
    cutoffs = quality.choose_cutoffs(table)
    assert cutoffs["a"].keys() == {"symbols_per_word"} and cutoffs["b"] == {} == cutoffs[None]
    kept = {(r.stratum, r.good): r.kept for r in table.select("stratum", "good", quality.passes(cutoffs).alias("kept")).distinct().collect()}
    assert kept == {("a", True): True, ("a", False): False, ("b", True): True, ("b", False): True, (None, True): True}
