"""How codes compare.

The source system compares codes ignoring case and accents but not trailing or leading
spaces. Spark's UNICODE_CI_AI collation does exactly that, and joins, groups and windows on a
collated column use a collation-aware hash, so equal codes meet in one partition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COLLATION = "UNICODE_CI_AI"


def collated(c: Column | str) -> Column:
    """The code as a UNICODE_CI_AI string: equal when equal ignoring case and accents."""
    return F.collate(F.col(c) if isinstance(c, str) else c, COLLATION)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs and the like, not only spaces)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def norm_code(c: Column | str) -> Column:
    """Trimmed, upper-cased code, used where reports group codes loosely."""
    return F.upper(strip_ws(c))
