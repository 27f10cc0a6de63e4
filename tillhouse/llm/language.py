"""Language identification: multinomial logistic regression on TF-IDF character n-grams.

Runs of one to three characters, in lower case, are hashed into 2**15 features. How many
documents hold a feature is counted over all training texts. The weights are fitted to a bounded
sample, drawn evenly over the languages, by follow-the-regularised-leader steps with L1 and L2
penalties, which leave most weights zero. A fifth of the sample is kept apart to set the
temperature at which the probabilities fit best.

Null texts and texts without any letter are `und` with score 0. So is every text if there was
nothing to learn from. Equal texts get equal predictions; of two equally likely languages the first by
name is taken. Repeated rows count each time in what is learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 4000
FEATURE_BITS = 15
FEATURES = 2**FEATURE_BITS
LONGEST = 3
_BLOCK = 2**20
_FACTOR = np.uint32(0x9E3779B1)


def ngram_counts(text: str) -> np.ndarray:
    """How often each feature occurs in the whole text."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    counts = np.zeros(FEATURES, np.int64)
    for start in range(0, len(codes), _BLOCK):
        block = codes[start : start + _BLOCK + LONGEST - 1]
        hashes = np.zeros(len(block), np.uint32)
        for n in range(LONGEST):
            hashes = (hashes[: len(block) - n] + block[n:] + np.uint32(n)) * _FACTOR
            hashes ^= hashes >> np.uint32(15)
            features = hashes[:_BLOCK] * _FACTOR >> np.uint32(32 - FEATURE_BITS)
            counts += np.bincount(features, minlength=FEATURES)
    return counts


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        x = counts * self.idf
        return softmax(x / np.sqrt(x @ x) @ self.weights / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int,
    rate: float = 2.0, l1: float = 0.02, l2: float = 0.001, epochs: int = 5,
) -> np.ndarray:
    """Weights by feature and class, from (features, values, class) rows."""
    z = np.zeros((FEATURES, classes))
    n = np.zeros((FEATURES, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            features, values, label = rows[i]
            w, squares = weights(z[features], n[features]), n[features]
            error = softmax(values @ w)
            error[label] -= 1
            step = values[:, None] * error
            more = squares + step**2
            z[features] += step - (np.sqrt(more) - np.sqrt(squares)) / rate * w
            n[features] = more
    return weights(z, n)


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all documents each feature occurs, and the number of documents."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(FEATURES + 1, np.int64)
        for frame in frames:
            for text in frame["text"]:
                held[:-1] += ngram_counts(text) > 0
                held[-1] += 1
        at = np.flatnonzero(held)
        yield pd.DataFrame({"feature": at.astype("int32"), "n": held[at]})

    parts = docs.select("text").mapInPandas(count, "feature int, n long")
    total = np.zeros(FEATURES + 1, np.int64)
    for r in parts.groupBy("feature").agg(F.sum("n").alias("n")).collect():
        total[r.feature] = r.n
    return total[:-1], int(total[-1])


def fit_languages(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from `text` and `lang`; rows without either are left out.

    `sample_rows` bounds how many rows the weights are fitted to. They are drawn by a hash of the text
    and, where there is one, the doc_id, so the same rows give the same model however they are
    partitioned. The counts cover all rows.
    """
    drawn_by = F.xxhash64(*[c for c in ("doc_id", "text") if c in docs.columns]).alias("mark")
    docs = docs.where("text is not null and lang is not null").select("text", "lang", drawn_by)
    held, n_docs = document_frequencies(docs)
    idf = np.log((1 + n_docs) / (1 + held)) + 1
    sizes = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], idf, np.zeros((FEATURES, 0)))
    share = F.create_map(*[
        F.lit(v) for lang in languages for v in (lang, sample_rows / len(languages) / sizes[lang])
    ])

    def sparse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, lang, mark in frame.itertuples(index=False):
                counts = ngram_counts(text)
                at = np.flatnonzero(counts)
                rows.append((mark, lang, at.astype("<i4").tobytes(), counts[at].astype("<i4").tobytes()))
            yield pd.DataFrame(rows, columns=["mark", "lang", "features", "counts"])

    part = F.shiftrightunsigned("mark", 11) / 2.0**53  # evenly spread from 0 to 1
    drawn = docs.where(part < share[F.col("lang")]).limit(2 * sample_rows)
    rows = []
    for r in sorted(drawn.mapInPandas(sparse, "mark long, lang string, features binary, counts binary").collect()):
        features = np.frombuffer(r.features, "<i4")
        values = np.frombuffer(r.counts, "<i4") * idf[features]
        rows.append((features, values / np.sqrt(values @ values), languages.index(r.lang)))
    apart = rows[::5] if len(rows) >= 50 else []
    fitted = [r for i, r in enumerate(rows) if i % 5] if apart else rows
    model = LanguageModel(languages, idf, fit_ftrl(fitted, len(languages)))
    if apart:
        logits = [(values @ model.weights[features], label) for features, values, label in apart]
        model.temperature = min(
            np.logspace(-1.5, 1, 51),
            key=lambda t: -sum(np.log(softmax(x / t)[label] + 1e-12) for x, label in logits),
        )
    return model


def detect_language(text: Column, model: LanguageModel) -> Column:
    """struct<lang string, score double> for a text column; the score is the language's probability."""

    def detect(texts: pd.Series) -> pd.DataFrame:
        out = []
        for t in texts:
            p = model.probabilities(ngram_counts(t))
            out.append((model.languages[int(p.argmax())], float(p.max())))
        return pd.DataFrame(out, columns=["lang", "score"])

    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    found = F.pandas_udf(detect, "lang string, score double")(F.coalesce(text, F.lit("")))
    return F.when(text.rlike(r"\p{L}"), found).otherwise(unknown)
