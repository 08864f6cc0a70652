"""Toxic text, learned from confirmed toxic examples and unlabelled text.

Nobody has confirmed that the unlabelled texts are clean, so they are not used as clean examples. The
classifier minimises the non-negative positive-unlabelled risk: the unlabelled texts' loss
as clean ones, less the part that the toxic share of them must contribute, which the
confirmed examples estimate. Where the difference falls below zero, the model is fitting the
unlabelled texts by heart, and the step is taken the other way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachlens.llm.batches import map_texts, pieces, text_bytes
from reachlens.llm.words import PLAIN_WORD_BYTES, Words

FEATURE_BITS = 20
# Beginnings of a word that count beside the word, in bytes: inflected and compound insults share them.
BEGINNINGS = (4, 6)
_FOLD = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def word_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words and word beginnings of each text as hashed numbers, and where each text's begin.

    Case and ASCII punctuation don't count.
    """
    words = Words([t.translate(_FOLD) for t in texts], PLAIN_WORD_BYTES)
    hashes = np.concatenate([words.hashes, *[words.beginnings(n) * np.uint64(2 * n + 1) for n in BEGINNINGS]])
    text = np.tile(words.text.astype(np.int64) << FEATURE_BITS, 1 + len(BEGINNINGS))
    keys = np.unique(text | (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
    return keys & ((1 << FEATURE_BITS) - 1), np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` from each position in ``first`` to the next."""
    total = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return total[first[1:]] - total[first[:-1]]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class Classifier:
    """Weights of the words, and the bias; a text's score is the sigmoid of the sum over its distinct words."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Scores from 0 to 1, one for each text; a text without words is scored by the bias."""
        if not texts:
            return np.zeros(0)
        features, first = word_features(texts)
        return _sigmoid(_sums(self.weights[features], first) + self.bias)


def _features_by_piece(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """As word_features, in the memory that a piece of the texts needs."""
    found = [word_features(texts[a:b]) for a, b in pieces(texts)]
    counts = np.concatenate([np.diff(first) for _, first in found])
    return np.concatenate([features.astype(np.int32) for features, _ in found]), np.concatenate(([0], np.cumsum(counts)))


def _standard_errors_apart(features: np.ndarray, split: int, toxic: int, others: int) -> np.ndarray:
    """How far each feature's share of the toxic texts (those before ``split``) lies from its share of the others."""
    ours = np.bincount(features[:split], minlength=1 << FEATURE_BITS)
    theirs = np.bincount(features[split:], minlength=1 << FEATURE_BITS)
    share = (ours + theirs + 1) / (toxic + others + 2)
    return np.abs(ours / toxic - theirs / others) / np.sqrt(share * (1 - share) * (1 / toxic + 1 / others))


def train(toxic: list[bytes], unlabelled: list[bytes], prior: float, rounds: int = 200, rate: float = 0.05,
          shrink: float = 2e-3, apart: float = 4.0) -> Classifier:
    """Fit the classifier by Adam on the non-negative positive-unlabelled logistic risk.

    ``prior`` is the toxic share of unlabelled text. ``shrink`` pulls each weight towards zero by a fixed amount,
    so that words which tell nothing end at exactly zero, however long a text is. Features whose share of the
    toxic texts is less than ``apart`` standard errors from their share of the others are left out. Without toxic
    examples every text gets the prior as its score.
    """
    prior = min(max(prior, 1e-4), 0.9)
    weights = np.zeros(1 << FEATURE_BITS)
    bias = float(np.log(prior / (1 - prior)))
    if not toxic or not unlabelled:
        return Classifier(weights.astype(np.float32), bias)
    features, first = _features_by_piece(toxic + unlabelled)
    telling = _standard_errors_apart(features, int(first[len(toxic)]), len(toxic), len(unlabelled)) >= apart
    first = np.concatenate(([0], np.cumsum(telling[features])))[first]
    used, features = np.unique(features[telling[features]], return_inverse=True)
    w, n, lengths = np.zeros(len(used)), len(toxic), np.diff(first)
    mean, square, steps = np.zeros(len(used) + 1), np.zeros(len(used) + 1), 0
    for steps in range(1, rounds + 1):
        p = _sigmoid(_sums(w[features], first) + bias)
        as_clean = -np.log1p(-np.minimum(p, 1 - 1e-12))
        clean_risk = as_clean[n:].mean() - prior * as_clean[:n].mean()
        clean_pull = np.concatenate((-prior * p[:n] / n, p[n:] / len(unlabelled)))
        if clean_risk >= 0:
            pull = clean_pull
            pull[:n] -= prior * (1 - p[:n]) / n
        else:
            pull = -clean_pull
        gradient = np.append(np.bincount(features, np.repeat(pull, lengths), len(used)), pull.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        step = rate * mean / (1 - 0.9 ** steps) / (np.sqrt(square / (1 - 0.999 ** steps)) + 1e-4)
        w = w - step[:-1]
        w = np.sign(w) * np.maximum(np.abs(w) - shrink, 0)
        bias -= step[-1]
    weights[used] = w
    return Classifier(weights.astype(np.float32), float(bias))


def _sample(rows: DataFrame, limit: int, longest: int, purpose: str = "") -> list[bytes]:
    """Texts of up to ``limit`` rows, those whose doc_id has the smallest hash, so that a rerun gets the same ones. Texts of more than ``longest`` bytes are left out.

    ``purpose`` goes into the hash, so that samples for different purposes are independent.

    How many rows have a hash with so many leading zeros is counted first: 65 numbers, whatever the size of the table. About twice ``limit`` rows are sorted then.
    """
    place = F.xxhash64(F.lit(purpose), "doc_id")
    zeros = F.lit(64) - F.length(F.bin(place))  # a negative number has 64 digits
    short = rows.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= longest).select("text", place.alias("place"), zeros.alias("zeros"))
    found, level = 0, 0
    for row in sorted(short.groupBy("zeros").count().collect(), reverse=True):
        found, level = found + row["count"], row.zeros
        if found >= limit:
            break
    return [(r.text or "").encode() for r in short.where(F.col("zeros") >= level).orderBy(F.desc("zeros"), "place").limit(limit).select("text").collect()]


def train_on_sample(docs: DataFrame, toxic_ids: DataFrame, prior: float, toxic_limit: int = 2_000,
                    unlabelled_limit: int = 6_000, longest: int = 60_000) -> Classifier:
    """Train on at most ``toxic_limit`` confirmed toxic texts and ``unlabelled_limit`` others of ``docs``, none of them longer than ``longest`` bytes.

    ``toxic_ids`` has the doc_id of each confirmed toxic text.
    """
    keyed = docs.select("doc_id", "text")
    toxic = _sample(keyed.join(toxic_ids.select("doc_id").distinct(), "doc_id", "left_semi"), toxic_limit, longest, "toxic")
    return train(toxic, _sample(keyed, unlabelled_limit, longest, "unlabelled"), prior)


def score_documents(docs: DataFrame, model: Classifier) -> DataFrame:
    """doc_id and score (0 to 1, higher is likelier toxic) of every whole text, one row per input row.

    Nothing but the text counts. A null text scores as an empty one.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column(1))
            scores = [model.score(texts[a:b]) for a, b in pieces(texts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.zeros(0), *scores]))], ["doc_id", "score"])

    source = docs.select("doc_id", "text")
    return map_texts(source, score, T.StructType([source.schema["doc_id"], T.StructField("score", T.DoubleType())]))


def drop_toxic(docs: DataFrame, model: Classifier, limit: float = 0.5) -> DataFrame:
    """``docs``, whatever its columns, without the rows whose text scores ``limit`` or more."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column(at))
            scores = np.concatenate([np.zeros(0), *[model.score(texts[a:b]) for a, b in pieces(texts)]])
            yield batch.filter(pa.array(scores < limit))

    return map_texts(docs, keep, docs.schema)
