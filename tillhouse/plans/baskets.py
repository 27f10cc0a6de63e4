"""Baskets that look unlike their store's history, to catch entry errors before a load.

A basket has three measures: its size (distinct products), its price (mean price per unit) and its
quantity (the largest of one product). Each is compared on a logarithmic scale with the median of
the store's stored baskets. The distance counts in units of that from the median to the outermost
hundredth on the same side, so 1 is as far out as one basket in a hundred, however skewed the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import collated
from tillhouse.operators.reshape import DOC_KEY, distinct_documents

MEASURES = ("size", "price", "quantity")
ENOUGH_BASKETS = 100  # stores with fewer are compared with the baskets of all stores
UNUSUAL = 1.5
_LEAST_UNIT = 0.7  # about a factor of two, for measures that hardly ever vary


def _log(x: Column) -> Column:
    """Logarithm of 1 + x, continued to negative values with their sign."""
    return F.signum(x) * F.log1p(F.abs(x))


def stored_baskets(transactions: DataFrame, items: DataFrame, stores: DataFrame) -> DataFrame:
    """(store, size, price, quantity) of each stored transaction of a known store that has items."""
    per_basket = items.groupBy("transaction_id").agg(
        F.count("*").alias("size"), F.sum("quantity").alias("units"), F.max("quantity").alias("quantity")
    )
    codes = stores.where("store_code is not null").select("store_id", collated("store_code").alias("store"))
    price = F.col("total_amount").cast("double") / F.nullif("units", F.lit(0))
    return (
        per_basket.join(transactions.select("transaction_id", "store_id", "total_amount"), "transaction_id")
        .join(codes, "store_id")
        .select("store", "size", price.alias("price"), "quantity")
    )


def _ranges(*by: str, baskets: DataFrame) -> DataFrame:
    """The first hundredth, median and last hundredth of every measure, and the number of baskets."""
    cuts = [F.percentile_approx(_log(F.col(m).cast("double")), [0.01, 0.5, 0.99]).alias(m) for m in MEASURES]
    return baskets.groupBy(*by).agg(F.count("*").alias("baskets"), *cuts)


def _score(value: Column, cuts: Column) -> Column:
    away = _log(value) - cuts[1]
    unit = F.when(away > 0, cuts[2] - cuts[1]).otherwise(cuts[1] - cuts[0])
    return F.abs(away) / F.greatest(unit, F.lit(_LEAST_UNIT))


def basket_anomaly_scores(docs: DataFrame, transactions: DataFrame, items: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per landed document with a score for each measure, and the names of the unusual ones.

    `compared_with` counts the baskets behind the scores. A score is null where the document does
    not tell the measure (no items, or a null price or quantity) or nothing is stored yet.
    """
    history = stored_baskets(transactions, items, stores)
    own = _ranges("store", baskets=history).where(F.col("baskets") >= ENOUGH_BASKETS)
    own = own.select("store", F.struct("baskets", *MEASURES).alias("own"))
    everywhere = _ranges(baskets=history).select(F.struct("baskets", *MEASURES)).scalar()

    lines = F.col("line_items")
    units = F.aggregate(lines, F.lit(0.0), lambda total, i: total + i["quantity"])
    value = F.aggregate(lines, F.lit(0.0), lambda total, i: total + i["quantity"] * i["unit_price"])
    filled = F.size(lines) > 0
    measured = distinct_documents(docs).select(
        *DOC_KEY, "transaction_code", F.col("store.store_code").alias("store_code"),
        F.when(filled, F.size(F.array_distinct(F.transform(lines, lambda i: i["product_code"])))).alias("size"),
        F.when(filled, value / F.nullif(units, F.lit(0.0))).alias("price"),
        F.when(filled, F.array_max(F.transform(lines, lambda i: i["quantity"]))).alias("quantity"),
    )
    compared = measured.join(own, collated("store_code") == F.col("store"), "left").withColumn(
        "usual", F.coalesce("own", everywhere)
    )
    scored = compared.select(
        *DOC_KEY, "transaction_code", "store_code", F.col("usual.baskets").alias("compared_with"),
        *[_score(F.col(m), F.col(f"usual.{m}")).alias(f"{m}_score") for m in MEASURES],
    )
    unusual = F.array_compact(F.array(*[F.when(F.col(f"{m}_score") >= UNUSUAL, F.lit(m)) for m in MEASURES]))
    return scored.withColumn("unusual", unusual)
