"""Enumerated columns: mapping text onto declared members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _key(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r" +$", ""))


def enum_member(c: Column, members: Sequence[str]) -> Column:
    """The member equal to the value ignoring case and trailing spaces, else null."""
    expr = None
    k = _key(c)
    for m in members:
        cond = k == F.lit(m.lower())
        expr = F.when(cond, F.lit(m)) if expr is None else expr.when(cond, F.lit(m))
    return expr


def conform_enum(c: Column, members: Sequence[str], lenient: bool) -> Column:
    """Member spelling for a member; null for null.

    Lenient (facts): any other value becomes ''. Strict (dimensions): it becomes null and the
    caller must reject the row (see enum_member).
    """
    m = enum_member(c, members)
    if lenient:
        return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(m, F.lit("")))
    return m
