"""Prices paid and prices over time, from landed documents: the warehouse keeps only the last price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import exact_total, fit_price, shortest_decimal
from tillhouse.operators.codes import match_keys
from tillhouse.operators.reports import event_time, first_per_code
from tillhouse.operators.reshape import DOC_KEY, ITEM_KEY


def _first_products(keyed: DataFrame) -> DataFrame:
    """One stored product per key of a code, that of the smallest id."""
    return (
        keyed.where("_k is not null").groupBy("_k")
        .agg(F.min(F.struct("product_id", "product_code", "category", "price")).alias("p"))
        .select("_k", "p.product_code", "p.category", "p.price")
    )


def discounts_by_category_day(batch: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue at the prices paid, and discount against list price, per category and day.

    Each transaction code counts once, by its first arrival. Items without a known product are
    in the group of null category and give no discount.
    """
    first = first_per_code(batch.withColumn("sales_date", event_time().cast("date")), ["sales_date", "line_items"])
    sold = first.select("sales_date", F.inline("line_items")).where("unit_price is not null and quantity is not null")
    paid = shortest_decimal(F.col("unit_price"))
    # Equal items are added up first, so a product that everybody buys is a few rows in the join.
    sold, keyed = match_keys((sold, "product_code"), (products, "product_code"))
    lines = sold.groupBy("_k", "sales_date", paid.alias("paid")).agg(
        F.sum("quantity").alias("quantity")
    )
    off = (F.col("price").cast("decimal(37,22)") - F.col("paid").cast("decimal(37,22)")).cast("decimal(38,22)")
    return (
        lines.join(_first_products(keyed), "_k", "left")
        .groupBy("category", "sales_date")
        .agg(
            F.sum("quantity").alias("units"),
            exact_total(F.col("paid"), F.col("quantity")).alias("revenue"),
            exact_total(off, F.when(F.col("price").isNotNull(), F.col("quantity"))).alias("discount"),
        )
    )


def _changes(prices: DataFrame, *group: str) -> DataFrame:
    """The rows whose price differs from the one before it in the group, and each group's first."""
    before = F.lag("price").over(Window.partitionBy(*group).orderBy("valid_from"))
    return prices.withColumn("_before", before).where("_before is null or _before != price").drop("_before")


def product_price_history(batch: DataFrame, products: DataFrame) -> DataFrame:
    """Versions of each product's price in time order, each valid until the next one.

    The stored price comes first, with no start. Of several prices at one time the last to arrive
    counts. A frequent product's prices are reduced day by day before its history is put together.
    """
    items = (
        batch.select(*DOC_KEY, event_time().alias("valid_from"), F.posexplode("line_items").alias("item_pos", "item"))
        .select(*ITEM_KEY, "valid_from", "item.product_code", "item.unit_price")
        .where("product_code is not null")
    )
    items, keyed = match_keys((items, "product_code"), (products, "product_code"))
    stored = _first_products(keyed)
    seen = (
        items.where("unit_price is not null and valid_from is not null")
        .withColumn("price", fit_price(F.col("unit_price")))
        .groupBy("_k", "valid_from").agg(F.max(F.struct(*ITEM_KEY, "price")).alias("last"))
        .select("_k", "valid_from", "last.price")
    )
    known = stored.where("price is not null").select("_k", F.lit(None).cast("timestamp_ntz").alias("valid_from"), "price")
    dated = seen.unionByName(known).withColumn("_day", F.col("valid_from").cast("date"))
    versions = _changes(_changes(dated, "_k", "_day"), "_k")
    in_time = Window.partitionBy("_k").orderBy("valid_from")
    spelled = items.groupBy("_k").agg(F.min(F.struct(*ITEM_KEY, "product_code")).alias("first"))
    return (
        versions.withColumn("version", F.row_number().over(in_time))
        .withColumn("valid_to", F.lead("valid_from").over(in_time))
        .join(stored.select("_k", F.col("product_code").alias("_stored")), "_k", "left")
        .join(spelled, "_k", "left")
        .select(
            F.coalesce("_stored", "first.product_code").alias("product_code"),
            "version", "price", "valid_from", "valid_to",
        )
    )
