"""Codes of several tables under one key, for joins and groups of codes that compare equal."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import collated


def match_keys(*tables: tuple[DataFrame, str], key: str = "_k") -> list[DataFrame]:
    """Each table with a text that its code shares with the codes it compares equal to; null for null.

    tables: pairs of a table and its code column. Comparing codes by collation is slow, and sorts and
    joins would do it many times a row. Codes of printable ASCII need only be in lower case. Others may
    equal any code, as é compares as e: those, and the codes equal to them, are found once.
    """
    codes = reduce(DataFrame.union, [df.select(F.col(code).alias("_code")) for df, code in tables])
    unusual = F.col("_code").rlike(r"[^\x20-\x7E]")
    if not codes.agg(F.bool_or(unusual)).first()[0]:
        return [df.withColumn(key, F.lower(code)) for df, code in tables]
    shared = codes.where(unusual).groupBy(collated("_code").alias("_c")).agg(F.min("_code").alias("_shared"))
    equal = codes.distinct().join(shared, collated("_code") == F.col("_c")).select("_code", "_shared").checkpoint()
    return [
        df.join(equal, F.col(code) == F.col("_code"), "left")
        .withColumn(key, F.coalesce("_shared", F.lower(code))).drop("_code", "_shared")
        for df, code in tables
    ]
