"""Quality rules whose cutoffs come with a guarantee on good text wrongly rejected.

Each rule compares a ratio of a text's counts with a cutoff. On labelled texts, an exact binomial test
tells for each cutoff of a fixed ladder whether it would reject more than the tolerated share of good
text. Ladders are climbed from the loosest cutoff until a test fails, which keeps the error of a whole ladder
at that of one test; the tests of all strata and rules share the overall error evenly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachlens.llm.batches import map_texts, text_bytes

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(0x80, 0xC0))

# Ratios, higher for worse text, and their cutoffs from the loosest on.
RULES = {
    "symbols_per_word": ("n_symbols / n_words", (3.0, 2.0, 1.5, 1.0, 0.75, 0.5, 0.3, 0.2, 0.1)),
    "long_words": ("word_chars / n_words", (20.0, 16.0, 14.0, 12.0, 10.0, 9.0)),
    "short_words": ("-word_chars / n_words", (-2.0, -2.5, -3.0, -3.5, -4.0)),
    "repeated_words": ("n_repeat_words / n_words", (0.5, 0.4, 0.3, 0.2, 0.15, 0.1)),
    "repeated_lines": ("n_dup_lines / n_words", (0.1, 0.05, 0.03, 0.02, 0.01)),
}


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a row of ``window`` words which the text holds twice or more."""
    count = len(words) - window + 1
    if count < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    rows = ids[:count]
    for k in range(1, window):  # numbered anew at each step, so the product can't overflow
        rows = np.unique(rows * len(number) + ids[k: k + count], return_inverse=True)[1]
    again = np.flatnonzero(np.bincount(rows)[rows] > 1)
    inside = np.zeros(len(words) + 1, np.int64)
    np.add.at(inside, again, 1)
    np.add.at(inside, again + window, -1)
    return int(np.count_nonzero(np.cumsum(inside[:-1])))


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """The COUNTS of a text: words, code points in them, symbols, repeated lines, words in repeated rows of three."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    letters = sum(map(len, words)) - (len(text) - len(text.translate(None, _CONTINUATION)))
    return (len(words), letters, len(text) - len(text.translate(None, _SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words))


def count_documents(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and the COUNTS (long) of every whole text. A null text has no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_counts(t) for t in text_bytes(batch.column(len(keep)))], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *[pa.array(c) for c in rows.T]], [*keep, *COUNTS])

    source = docs.select(*keep, "text")
    return map_texts(source, count, T.StructType([*[source.schema[k] for k in keep], *[T.StructField(c, T.LongType()) for c in COUNTS]]))


def chance_of_so_few(rejected: int, n: int, share: float) -> float:
    """P(X <= rejected) for X binomial with ``n`` trials of chance ``share``: exact, without underflow."""
    if rejected >= n:
        return 1.0
    log = (math.lgamma(n + 1) - math.lgamma(rejected + 1) - math.lgamma(n - rejected + 1)
           + rejected * math.log(share) + (n - rejected) * math.log1p(-share))
    term = total = 1.0
    for k in range(rejected, 0, -1):
        term *= k / (n - k + 1) * (1 - share) / share
        total += term
        if rejected < n * share and term < 1e-12 * total:
            break
        if not math.isfinite(total):
            return 1.0
    return min(1.0, math.exp(min(0.0, log + math.log(total))))


def _ratio(rule: str) -> Column:
    return F.when(F.col("n_words") > 0, F.expr(RULES[rule][0]))


def choose_cutoffs(labelled: DataFrame, stratum: str = "stratum", good: str = "good", false_rejection: float = 0.05,
                   error: float = 0.05) -> dict[str, dict[str, float]]:
    """Cutoffs by stratum and rule.

    ``labelled`` has the COUNTS, a stratum and whether the text is good. With probability 1 - ``error``, no
    stratum loses more than the share ``false_rejection`` of its good texts, all rules taken together. Of the cutoffs
    that pass, the one is taken that rejects most bad texts beyond the good ones; a rule that rejects no more bad than good texts gets none.
    The sums are one row per stratum; there must be few of them, such as languages.
    """
    sums = [F.count(F.when(F.col(good), 1)).alias("n")]
    for rule, (_, ladder) in RULES.items():
        for i, cutoff in enumerate(ladder):
            over = _ratio(rule) > cutoff
            sums += [F.count(F.when(over & F.col(good), 1)).alias(f"{rule}_{i}_good"), F.count(F.when(over & ~F.col(good), 1)).alias(f"{rule}_{i}_bad")]
    rows = labelled.groupBy(stratum).agg(*sums).collect()
    out: dict[str, dict[str, float]] = {}
    for row in rows:
        chosen = out.setdefault(row[stratum], {})
        for rule, (_, ladder) in RULES.items():
            best = 0
            for i, cutoff in enumerate(ladder):
                lost, caught = row[f"{rule}_{i}_good"], row[f"{rule}_{i}_bad"]
                if chance_of_so_few(lost, row["n"], false_rejection / len(RULES)) > error / len(RULES) / len(rows):
                    break
                if caught - lost > best:
                    best, chosen[rule] = caught - lost, cutoff
    return out


def passes(cutoffs: dict[str, dict[str, float]], stratum: str = "stratum") -> Column:
    """Whether a row with the COUNTS stays within its stratum's cutoffs; a stratum without labels has none."""
    rejected = F.lit(False)
    for name, chosen in cutoffs.items():
        for rule, cutoff in chosen.items():
            rejected |= F.col(stratum).eqNullSafe(F.lit(name)) & F.coalesce(_ratio(rule) > cutoff, F.lit(False))
    return ~rejected


def base_failed() -> Column:
    """The fixed floor: under 50 words, or more than half of the words in repeated rows of three."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
