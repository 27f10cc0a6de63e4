"""Finding secrets in texts: keywords first, regular expressions only where they occur.

An Aho-Corasick automaton finds all keywords in one pass over the text. The expression of a
keyword is then tried at that place alone. Some tokens end in a checksum of what is before it,
which tells real ones from look-alikes. Runs of hexadecimal digits have no keyword, so these are
looked for everywhere.

Kinds: `assign` (a value given to a name like password), `access` (cloud access key ids), `hex`
(long hexadecimal runs) and `checked` (tokens whose checksum is right). Spans count code points,
with the end exclusive. Null text counts as empty.
"""

from __future__ import annotations

import re
import zlib
from functools import cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "checked")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Published prefixes of access tokens that end in six base-62 digits of the CRC-32 of their body.
CHECKED = re.compile(r"(?:ghp|gho|ghu|ghs|ghr|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
CHECKED_WORDS = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum_digits(body: str) -> str:
    """CRC-32 of the body as six base-62 digits."""
    value = zlib.crc32(body.encode())
    digits = ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


@cache
def _keywords():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for kind, keywords in (("assign", ASSIGN_WORDS), ("access", ("akia",)), ("checked", CHECKED_WORDS)):
        for word in keywords:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each secret, ordered by start and then by kind as in KINDS."""
    lower = text.lower()
    if len(lower) != len(text):  # a few letters become two in lower case, which would move the rest
        lower = "".join(c if len(c.lower()) > 1 else c.lower() for c in text)
    starts = sorted((end - length + 1, kind) for end, (kind, length) in _keywords().iter(lower))
    spans = [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    free = dict.fromkeys(KINDS, 0)  # matches of a kind do not overlap
    for start, kind in starts:
        if start < free[kind]:
            continue
        match = {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED}[kind].match(text, start)
        if not match:
            continue
        free[kind] = match.end()
        if (
            (kind == "assign" and len(match[2]) >= 6)
            or (kind == "access" and len(match[0]) >= 20)
            or (kind == "checked" and checksum_digits(match[1]) == match[2])
        ):
            spans.append((start, match.end(), kind))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def secrets(text: Column) -> Column:
    """Secrets of a text column as array<struct<start int, end int, kind string>>."""

    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"start": s, "end": e, "kind": k} for s, e, k in find_secrets(t)])

    found = F.pandas_udf(scan, "array<struct<start: int, end: int, kind: string>>")
    return found(F.coalesce(text, F.lit("")))
