"""Text quality by a factorisation machine.

A text's features are its hashed words, statistics of its structure (letters, digits, symbols,
capitals, white space, line and word lengths, repetition) and its length. Besides a weight, each
feature has a short vector, and each pair of features adds the product of their values and of
their vectors. All pairs together cost as little as the single features:

    sum over i < j of <v_i, v_j> x_i x_j  =  (|sum of v_i x_i|^2 - sum of |v_i x_i|^2) / 2

The machine is fitted to a bounded sample of labelled documents. Null text counts as empty, and
an empty text is scored by its structure alone. Without labels of both kinds every score is the
share of good labels, or 0.5 if there are none. Equal texts get equal scores; of several labels for one
document the lower one counts.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.words import mix, word_hashes

SAMPLE_ROWS = 4000
WORD_BITS = 16
FACTORS = 8
STATISTICS = 10
ACCEPTED = 0.7  # texts that score less are of low quality
_CLASS = np.zeros(256, np.uint8)
for _i, _characters in enumerate((string.ascii_lowercase, string.ascii_uppercase, string.digits, string.punctuation, " \t", "\n"), 1):
    _CLASS[list(_characters.encode())] = _i


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a text's features."""
    hashes = word_hashes(text)
    found, counts = np.unique(mix(hashes) >> np.uint64(64 - WORD_BITS), return_counts=True)
    kinds = np.bincount(_CLASS[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)], minlength=7)
    size, n_words = max(1, kinds.sum()), max(1, len(hashes))
    shares = kinds / size
    statistics = [
        1.0, shares[2], shares[3], min(1.0, 4 * shares[4]), shares[5] + shares[6], shares[0],
        min(1.0, kinds[6] * 10 / n_words), min(1.0, size / n_words / 20), len(found) / n_words, np.log1p(size) / 20,
    ]
    values = np.concatenate([counts / np.sqrt(np.square(counts).sum() or 1), statistics])
    return np.concatenate([found.astype(np.int64), 2**WORD_BITS + np.arange(STATISTICS)]), values


@dataclass
class QualityModel:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def logit(self, at: np.ndarray, x: np.ndarray) -> float:
        each = self.vectors[at] * x[:, None]
        pairs = np.square(each.sum(axis=0)).sum() - np.square(each).sum()
        return float(self.bias + self.weights[at] @ x + pairs / 2)

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.logit(*features(text)), -30, 30))))


def fit_machine(
    rows: list[tuple[np.ndarray, np.ndarray, int]], rate: float = 0.1, l2: float = 1e-5, epochs: int = 6
) -> QualityModel:
    """Fit by stochastic gradient steps that shrink with each parameter's past gradients."""
    order = np.random.default_rng(0)
    size = 2**WORD_BITS + STATISTICS
    share = (sum(label for *_, label in rows) + 1) / (len(rows) + 2)
    model = QualityModel(float(np.log(share / (1 - share))), np.zeros(size), order.normal(0, 0.01, (size, FACTORS)))
    if len({label for *_, label in rows}) < 2:
        model.vectors[:] = 0
        return model
    seen_w, seen_v = np.full(size, 1e-3), np.full((size, FACTORS), 1e-3)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x, label = rows[i]
            error = 1 / (1 + np.exp(-np.clip(model.logit(at, x), -30, 30))) - label
            vectors = model.vectors[at]
            step = error * x + l2 * model.weights[at]
            seen_w[at] += step**2
            model.weights[at] -= rate * step / np.sqrt(seen_w[at])
            whole = (vectors * x[:, None]).sum(axis=0)
            step = error * x[:, None] * (whole - vectors * x[:, None]) + l2 * vectors
            seen_v[at] += step**2
            model.vectors[at] -= rate * step / np.sqrt(seen_v[at])
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from the texts of docs(doc_id, text) that labels(doc_id, quality 0 or 1) mark.

    `sample_rows` bounds how many labelled documents are used; they are chosen by a hash.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )

    def sparse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [
                (at.astype("<i4").tobytes(), x.astype("<f8").tobytes(), label)
                for text, label in frame.itertuples(index=False)
                for at, x in [features(text)]
            ]
            yield pd.DataFrame(rows, columns=["features", "x", "label"])

    # At most sample_rows ids are broadcast, so the texts need no shuffle.
    labelled = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    drawn = labelled.select("text", "quality").limit(2 * sample_rows)
    rows = drawn.mapInPandas(sparse, "features binary, x binary, label int").collect()
    return fit_machine([(np.frombuffer(r.features, "<i4"), np.frombuffer(r.x, "<f8"), r.label) for r in rows])


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability (0 to 1) that a text is of good quality."""

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return F.pandas_udf(score, "double")(F.coalesce(text, F.lit("")))
