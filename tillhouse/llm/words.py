"""Words and word shingles of a text as 64-bit hashes, for use inside Spark tasks.

A word is a run of characters other than ASCII white space, with A-Z in lower case. Everything
works on the UTF-8 bytes, where an ASCII byte never is part of another character.
"""

from __future__ import annotations

import string

import numpy as np
from xxhash import xxh64_intdigest

LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
# The same, and ASCII punctuation separates words.
LOWER_PLAIN = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def words(text: str, table: bytes | None = LOWER) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(table).split()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _FACTOR
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str, table: bytes | None = LOWER) -> np.ndarray:
    found = words(text, table)
    return np.fromiter(map(xxh64_intdigest, found), np.uint64, len(found))


def shingle_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of `length` words; a shorter text is one shingle, an empty one has none."""
    length = min(length, len(hashes))
    if not length:
        return hashes
    last = len(hashes) - length + 1
    out = hashes[:last].copy()
    for i in range(1, length):
        out *= _FACTOR
        out += hashes[i : i + last]
    return mix(out)
