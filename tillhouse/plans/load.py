"""One batch load: validate, upsert the three dimensions, then append unseen facts.

Order matters and follows the source system: customers, products and stores are upserted
from every document of the batch; headers are resolved against the updated dimensions and
added only for unseen codes; line items attach to any stored header with their code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import schema as S
from tillhouse.functions import (
    clamp_int,
    conform_datetime,
    conform_enum,
    enum_member,
    fit_money,
    fit_price,
)
from tillhouse.operators.codes import match_keys
from tillhouse.operators.merge import insert_absent, max_id, upsert_dimension
from tillhouse.operators.reshape import (
    DOC_KEY,
    ITEM_KEY,
    distinct_documents,
    stage_customers,
    stage_products,
    stage_stores,
    stage_transaction_items,
    stage_transactions,
)
from tillhouse.operators.validate import with_verdicts


@dataclass
class Tables:
    stores: DataFrame
    customers: DataFrame
    products: DataFrame
    transactions: DataFrame
    transaction_items: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in S.TABLE_NAMES}


def split_batch(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable documents, quarantined documents with their reason) of checked_batch()."""
    batch = checked.where(~F.col("quarantined")).drop("fatal_reason", "quarantined")
    return batch, checked.where(F.col("quarantined")).drop("quarantined")


def checked_batch(docs: DataFrame) -> DataFrame:
    """Documents with their verdicts: copies count once, a file with a fatal one is set aside whole."""
    return with_verdicts(distinct_documents(docs))


def batch_documents(docs: DataFrame) -> DataFrame:
    """Distinct documents outside quarantined files."""
    return split_batch(checked_batch(docs))[0]


def upsert_stores(stores: DataFrame, batch: DataFrame, start: int | None = None) -> tuple[DataFrame, DataFrame]:
    staged = stage_stores(batch).withColumn("region", enum_member(F.col("region"), S.REGIONS))
    return upsert_dimension(
        stores.select(*S.STORES.fieldNames()), staged,
        id_col="store_id", code_col="store_code", attr_cols=["location", "region"], seq_cols=DOC_KEY,
        start=start,
    )


def upsert_customers(customers: DataFrame, batch: DataFrame, start: int | None = None) -> tuple[DataFrame, DataFrame]:
    return upsert_dimension(
        customers.select(*S.CUSTOMERS.fieldNames()), stage_customers(batch),
        id_col="customer_id", code_col="customer_code",
        attr_cols=["first_name", "last_name", "email", "loyalty_member"], seq_cols=DOC_KEY,
        start=start,
    )


def upsert_products(products: DataFrame, batch: DataFrame, start: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Per code the last distinct staged row wins, ordered by each row's first arrival."""
    staged = stage_products(batch).withColumn("price", fit_price(F.col("unit_price"))).drop("unit_price")
    return upsert_dimension(
        products.select(*S.PRODUCTS.fieldNames()), staged,
        id_col="product_id", code_col="product_code", attr_cols=["sku", "category", "price"],
        seq_cols=ITEM_KEY, start=start,
    )


def _resolve(df: DataFrame, *parents: tuple[DataFrame, str, str]) -> DataFrame:
    """Add the id of each (table, code, id) whose code equals the row's; null or unmatched codes drop out."""
    found = []
    for parent, code, id_col in parents:
        df, keyed = match_keys((df, code), (parent.select(code, id_col), code), key=f"_{code}")
        found.append(keyed.drop(code))
    for (_, code, _), ids in zip(parents, found):
        df = df.join(ids, f"_{code}").drop(f"_{code}")
    return df


def conformed_headers(batch: DataFrame) -> DataFrame:
    """Staged headers with values fitted to the transaction table's types."""
    return stage_transactions(batch).select(
        *DOC_KEY,
        F.substring("transaction_code", 1, S.CODE_LENGTH).alias("transaction_code"),
        conform_datetime(F.col("created_at")).alias("created_at"),
        "store_code", "customer_code",
        conform_enum(F.col("payment_method"), S.PAYMENT_METHODS, lenient=True).alias("payment_method"),
        fit_money(F.col("total_amount"), S.TOTAL_MAX, "decimal(10,2)").alias("total_amount"),
        fit_money(F.col("tax"), S.TAX_MAX, "decimal(6,2)").alias("tax"),
    )


def resolve_transaction_keys(headers: DataFrame, stores: DataFrame, customers: DataFrame) -> DataFrame:
    return _resolve(headers, (stores, "store_code", "store_id"), (customers, "customer_code", "customer_id"))


def insert_new_transactions(
    transactions: DataFrame, batch: DataFrame, stores: DataFrame, customers: DataFrame, start: int | None = None
) -> DataFrame:
    """New header rows: first arrival per unseen collated code; null codes always insert.

    transactions: the stored ones, or at least those with a code of the batch; then `start` is the
    largest stored id. Besides the table's columns they have src_file and rec_pos, which tell where they came from.
    """
    headers, stored = match_keys(
        (conformed_headers(batch), "transaction_code"),
        (transactions.where("transaction_code is not null").select("transaction_code"), "transaction_code"),
    )
    resolved = resolve_transaction_keys(headers, stores, customers)
    values = [c for c in S.TRANSACTIONS.fieldNames() if c != "transaction_id"]
    new = insert_absent(
        stored.select("_k"), resolved, id_col="transaction_id", key_cols=["_k"], value_cols=values,
        seq_cols=DOC_KEY, start=max_id(transactions, "transaction_id") if start is None else start, null_key_col="transaction_code",
    )
    return new.select(*S.TRANSACTIONS.fieldNames(), *DOC_KEY)


def resolve_item_keys(items: DataFrame, transactions: DataFrame, products: DataFrame) -> DataFrame:
    return _resolve(items, (transactions, "transaction_code", "transaction_id"), (products, "product_code", "product_id"))


def insert_new_items(
    items: DataFrame, batch: DataFrame, transactions: DataFrame, products: DataFrame, start: int | None = None
) -> DataFrame:
    """New item rows: first arrival per unseen (transaction_id, product_id); no summing.

    items: the stored ones, or at least those of the batch's transactions; then `start` is the
    largest stored id. Besides the table's columns they have src_file and rec_pos, which tell where they came from.
    """
    staged = stage_transaction_items(batch).withColumn("quantity", clamp_int(F.col("quantity")))
    resolved = resolve_item_keys(staged, transactions, products)
    new = insert_absent(
        items.select("transaction_id", "product_id"), resolved, id_col="item_id",
        key_cols=["transaction_id", "product_id"],
        value_cols=["transaction_id", "product_id", "quantity"], seq_cols=ITEM_KEY,
        start=max_id(items, "item_id") if start is None else start,
    )
    return new.select(*S.TRANSACTION_ITEMS.fieldNames(), *DOC_KEY)
