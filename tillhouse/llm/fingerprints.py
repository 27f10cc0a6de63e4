"""Document fingerprints: one-permutation MinHash over five-word shingles.

Each shingle is hashed once. The top bits of the hash choose one of 512 bins, and a bin keeps
its smallest hash. An empty bin borrows from the first occupied bin in its own fixed random
order (optimal densification), so two texts borrow alike exactly where their sets agree. Only
the lowest four bits of each bin are stored. Two different hashes agree in these by chance once
in 16 times; `likeness` corrects for that.

Null text counts as empty. Texts without words have an empty fingerprint: like one another (1)
and unlike all others (0). Equal texts have equal fingerprints at any place and time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.words import shingle_hashes, word_hashes

BINS = 512
BITS = 4
SHINGLE_WORDS = 5
_VALUE_BITS = np.uint64(64 - 9)  # 2 ** 9 bins
_CHANCE = 2.0**-BITS

# _ORDER[i, b]: the place of bin b in the order in which bin i looks for a value to borrow.
_ORDER = np.random.default_rng(7).permuted(
    np.tile(np.arange(BINS, dtype=np.int16), (BINS, 1)), axis=1
)


def signature(text: str | None) -> bytes:
    """The packed fingerprint of one text."""
    hashes = np.sort(shingle_hashes(word_hashes(text or ""), SHINGLE_WORDS))
    if not len(hashes):
        return b""
    bins = (hashes >> _VALUE_BITS).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    occupied = bins[first]
    values = np.zeros(BINS, np.uint8)
    values[occupied] = (hashes[first] & np.uint64(2**BITS - 1)).astype(np.uint8)
    if len(occupied) < BINS:
        empty = np.ones(BINS, bool)
        empty[occupied] = False
        lender = _ORDER[empty][:, occupied].argmin(axis=1)
        values[empty] = values[occupied[lender]]
    return (values[::2] << 4 | values[1::2]).tobytes()


def signature_likeness(a: bytes, b: bytes) -> float:
    """Estimated share of common shingles among all shingles of two texts."""
    if not a or not b:
        return float(len(a) == len(b))
    differing = np.frombuffer(a, np.uint8) ^ np.frombuffer(b, np.uint8)
    equal = np.count_nonzero(differing < 16) + np.count_nonzero(differing & 15 == 0)
    return max(0.0, (equal / BINS - _CHANCE) / (1 - _CHANCE))


def _signatures(texts: pd.Series) -> pd.Series:
    return texts.map(signature)


def _likenesses(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([signature_likeness(x or b"", y or b"") for x, y in zip(a, b)], dtype=float)


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column, as binary of 256 bytes (none for a text without words)."""
    return F.pandas_udf(_signatures, "binary")(F.coalesce(text, F.lit("")))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the texts behind two fingerprints."""
    return F.pandas_udf(_likenesses, "double")(a, b)
