"""Nested transaction documents assembled from the flat warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.load import Tables


def full_name() -> F.Column:
    parts = F.filter(
        F.array(F.col("first_name"), F.col("last_name")), lambda x: x.isNotNull() & (x != "")
    )
    return F.when(F.size(parts) > 0, F.array_join(parts, " "))


def nest_transactions(t: Tables, currency: str = "USD") -> DataFrame:
    """One document per stored transaction, shaped like the landed documents.

    Line items are gathered per transaction (one basket is one document, so a group is small)
    and ordered by item id; dimensions join on their ids.
    """
    items = (
        t.transaction_items.where("transaction_id is not null")
        .select("item_id", "transaction_id", "product_id", "quantity")
        .join(t.products.select("product_id", "product_code", "sku", "category", "price"), "product_id", "left")
        .groupBy("transaction_id")
        .agg(F.array_sort(F.collect_list(F.struct(
            "item_id", "product_code", "sku", "category",
            F.col("price").cast("double").alias("unit_price"),
            F.col("quantity").cast("bigint").alias("quantity"),
        ))).alias("_items"))
        .select("transaction_id", F.transform("_items", lambda x: x.dropFields("item_id")).alias("line_items"))
    )
    stores = t.stores.select(
        "store_id", F.struct("store_code", "location", "region").alias("store")
    )
    customers = t.customers.select(
        "customer_id",
        F.struct(
            "customer_code",
            F.struct(full_name().alias("full_name"), "email").alias("personal_info"),
            "loyalty_member",
        ).alias("customer"),
    )
    empty = F.array().cast(
        "array<struct<product_code:string,sku:string,category:string,unit_price:double,quantity:bigint>>"
    )
    return (
        t.transactions.join(stores, "store_id", "left")
        .join(customers, "customer_id", "left")
        .join(items, "transaction_id", "left")
        .select(
            "transaction_id", "transaction_code",
            F.substring(F.replace(F.col("created_at").cast("timestamp_ntz").cast("string"), F.lit(" "), F.lit("T")), 1, 19)
            .alias("timestamp"),
            "store", "customer",
            F.coalesce(F.col("line_items"), empty).alias("line_items"),
            F.struct(
                F.col("payment_method").alias("method"), F.lit(currency).alias("currency"),
                F.col("total_amount").cast("double").alias("total_amount"),
                F.col("tax").cast("double").alias("tax"),
            ).alias("payment"),
        )
    )
