"""Merging rows stored twice because their codes differ only in the spaces around them.

The source system takes such codes for different ones, so a store, customer, product or
transaction can have several rows. The first of them stays, with its code trimmed, and the facts
of the others are given to it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import schema as S
from tillhouse.functions import strip_ws
from tillhouse.operators.codes import match_keys
from tillhouse.plans.load import Tables

# The fact table whose rows refer to each table.
REFERRING = {
    "stores": "transactions", "customers": "transactions", "products": "transaction_items", "transactions": "transaction_items",
}


def padded_sets(keyed: DataFrame, key: str) -> DataFrame:
    """(_k, kept, code, merged_rows): sets of rows with one code but for spaces, case and accents."""
    return (
        keyed.groupBy("_k")
        .agg(F.min(key).alias("kept"), F.min("trimmed").alias("code"), F.count(F.lit(1)).alias("merged_rows"))
        .where("merged_rows > 1")
    )


def _moved(facts: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Facts that refer to the kept row of each set."""
    moves = members.where(F.col("kept") != F.col(key))
    return facts.join(moves, key, "left").withColumn(key, F.coalesce("kept", key)).select(*facts.columns)


def merge_padded(tables: Tables) -> tuple[Tables, DataFrame]:
    """(merged tables, report): per set its table, code, rows merged and rows that refer to it now.

    Of items that come to share a transaction and product the first stays; quantities are not
    summed. Items without either stay as they are.
    """
    merged, sets = tables.as_dict(), {}
    for name in REFERRING:
        key, code = S.SURROGATE_KEY[name], S.NATURAL_KEY[name]
        coded = merged[name].where(F.col(code).isNotNull()).select(key, strip_ws(code).alias("trimmed"))
        keyed, = match_keys((coded, "trimmed"))
        sets[name] = padded_sets(keyed, key).checkpoint()
        members = keyed.join(sets[name].select("_k", "kept"), "_k").select(key, "kept").checkpoint()
        rows = merged[name].join(members, key, "left").where(F.col("kept").isNull() | (F.col("kept") == F.col(key)))
        trimmed = F.when(F.col("kept").isNotNull(), strip_ws(code)).otherwise(F.col(code))
        merged[name] = rows.withColumn(code, trimmed).select(*merged[name].columns)
        merged[REFERRING[name]] = _moved(merged[REFERRING[name]], members, key)
    items, pair = merged["transaction_items"], ["transaction_id", "product_id"]
    firsts = items.dropna(subset=pair).groupBy(*pair).agg(F.min(F.struct("item_id", "quantity")).alias("first"))
    merged["transaction_items"] = firsts.select(*pair, "first.*").select(*items.columns).unionByName(
        items.where("transaction_id is null or product_id is null")
    )
    reports = []
    for name, facts in REFERRING.items():
        key = S.SURROGATE_KEY[name]
        counts = merged[facts].groupBy(F.col(key).alias("kept")).agg(F.count(F.lit(1)).alias("referring_rows"))
        reports.append(sets[name].join(counts, "kept", "left").select(
            F.lit(name).alias("table_name"), "code", "merged_rows", F.coalesce("referring_rows", F.lit(0)).alias("referring_rows")
        ))
    return Tables(**merged), reduce(DataFrame.unionByName, reports)
