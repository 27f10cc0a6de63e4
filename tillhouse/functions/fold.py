"""Case-folded, accent-free text: the value two collated-equal codes share.

Spark compares under the UNICODE_CI_AI collation without exposing the folded text itself; where
a job must output that text, accents are stripped on the JVM (decomposition, then removal of
combining marks, by the commons-lang3 library that Spark ships) and the result lower-cased.
It stays inside the query plan, with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_text(c: Column) -> Column:
    stripped = F.call_function(
        "reflect", F.lit("org.apache.commons.lang3.StringUtils"), F.lit("stripAccents"), c
    )
    return F.lower(F.upper(stripped))  # upper case first, so that ß equals ss
