"""From nested documents to flat staging rows.

Arrival order decides every conflict: file path, then position in the file, then position in
the basket. Rows keep those columns (src_file, rec_pos, item_pos) instead of relying on the
physical order of a DataFrame, which Spark does not preserve.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import first_name, last_name, parse_timestamp

DOC_KEY = ["src_file", "rec_pos"]
ITEM_KEY = ["src_file", "rec_pos", "item_pos"]


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One row per (src_file, rec_pos): copies of a redelivered file count once.

    Rows sharing a file position are identical, so any copy may be kept. The shuffle is on
    the file path alone, which spreads evenly (a file holds about a hundred documents) and
    leaves the rows clustered by file for per-file checks downstream.
    """
    return docs.repartition("src_file").dropDuplicates(DOC_KEY)


def redelivery_counts(docs: DataFrame) -> DataFrame:
    """Per file position: transaction code and number of delivered copies."""
    return docs.groupBy(*DOC_KEY).agg(
        F.first("transaction_code").alias("transaction_code"), F.count(F.lit(1)).alias("copies")
    )


def explode_line_items(docs: DataFrame) -> DataFrame:
    """One row per basket element, with its 0-based position and its document's keys."""
    return docs.select(
        "src_file", "rec_pos", "transaction_code",
        F.posexplode("line_items").alias("item_pos", "item"),
    ).select(
        "src_file", "rec_pos", "item_pos", "transaction_code",
        "item.product_code", "item.sku", "item.category", "item.unit_price", "item.quantity",
    )


def stage_products(docs: DataFrame) -> DataFrame:
    """Distinct (product_code, sku, category, unit_price) rows with their first arrival.

    Aggregated with a partial (map-side) step, so a hot product such as a carrier bag is
    reduced to one row per input partition before the shuffle.
    """
    first = F.min(F.struct(*ITEM_KEY)).alias("first")
    return (
        explode_line_items(docs)
        .groupBy("product_code", "sku", "category", "unit_price")
        .agg(first)
        .select("product_code", "sku", "category", "unit_price", "first.*")
    )


def stage_transactions(docs: DataFrame) -> DataFrame:
    """One header per document, payment fields renamed, timestamp parsed; currency dropped."""
    return docs.select(
        "src_file", "rec_pos", "transaction_code",
        parse_timestamp(F.col("timestamp")).alias("created_at"),
        F.col("store.store_code").alias("store_code"),
        F.col("customer.customer_code").alias("customer_code"),
        F.col("payment.method").alias("payment_method"),
        F.col("payment.total_amount").alias("total_amount"),
        F.col("payment.tax").alias("tax"),
    )


def stage_stores(docs: DataFrame) -> DataFrame:
    """The store object of every document, repeats kept."""
    return docs.select(
        "src_file", "rec_pos",
        F.col("store.store_code").alias("store_code"),
        F.col("store.location").alias("location"),
        F.col("store.region").alias("region"),
    )


def split_customer_names(docs: DataFrame) -> DataFrame:
    full = F.col("customer.personal_info.full_name")
    return docs.select(
        "src_file", "rec_pos", full.alias("full_name"),
        first_name(full).alias("first_name"), last_name(full).alias("last_name"),
    )


def stage_customers(docs: DataFrame) -> DataFrame:
    """The customer object of every document with the full name split; repeats kept."""
    full = F.col("customer.personal_info.full_name")
    return docs.select(
        "src_file", "rec_pos",
        F.col("customer.customer_code").alias("customer_code"),
        first_name(full).alias("first_name"),
        last_name(full).alias("last_name"),
        F.col("customer.personal_info.email").alias("email"),
        F.col("customer.loyalty_member").alias("loyalty_member"),
    )


def stage_transaction_items(docs: DataFrame) -> DataFrame:
    """Basket elements with their document's transaction code; no price."""
    return explode_line_items(docs).select(
        "src_file", "rec_pos", "item_pos", "product_code", "transaction_code", "quantity"
    )


STAGING = {
    "stg_products": stage_products,
    "stg_transactions": stage_transactions,
    "stg_stores": stage_stores,
    "stg_customers": stage_customers,
    "stg_transaction_items": stage_transaction_items,
}
