"""Splitting a full name into the first name and the rest, as the loader stores them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of characters that are neither Unicode white space nor the ASCII separators
# FS, GS, RS and US, which the loader's string split also treats as white space.
TOKEN_PATTERN = r"(?U)[^\s\x1c-\x1f]+"


def name_tokens(full_name: Column) -> Column:
    return F.regexp_extract_all(full_name, F.lit(TOKEN_PATTERN), 0)


def first_name(full_name: Column) -> Column:
    """First token, even a title such as 'Dr.'; null when there is none."""
    return F.get(name_tokens(full_name), 0)


def last_name(full_name: Column) -> Column:
    """Remaining tokens joined by one space; '' for one token or none; null for null."""
    t = name_tokens(full_name)
    return F.array_join(F.slice(t, 2, F.greatest(F.size(t), F.lit(1))), " ")
