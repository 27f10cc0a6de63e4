"""Accounting for every landed document after a load: where it went, file by file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import schema as S
from tillhouse.operators.codes import match_keys
from tillhouse.operators.reshape import DOC_KEY
from tillhouse.plans.warehouse import Warehouse

FATES = ["quarantined", "unresolved", "already_stored", "repeated", "inserted"]


def document_fates(checked: DataFrame, stored: DataFrame, added: DataFrame) -> DataFrame:
    """Documents with `fate`, one of FATES, and for inserted ones the total_amount as stored.

    checked: documents with the verdict on their file; stored: transactions before the load;
    added: those that the load added, with their src_file and rec_pos.
    """
    cut = checked.withColumn("_cut", F.substring("transaction_code", 1, S.CODE_LENGTH))
    docs, stored = match_keys((cut, "_cut"), (stored.select("transaction_code"), "transaction_code"))
    codes = docs.select("_k").where("_k is not null").distinct()
    # Stored codes are first cut to those of the batch, which may be few enough to broadcast.
    known = stored.select("_k").join(codes, "_k", "left_semi").distinct()
    added = added.select(*DOC_KEY, F.col("total_amount").alias("amount_stored"), F.lit(True).alias("_added"))
    fate = (
        F.when(F.col("quarantined"), "quarantined")
        .when(F.col("store.store_code").isNull() | F.col("customer.customer_code").isNull(), "unresolved")
        .when(F.col("_known"), "already_stored")
        .when(F.col("_added"), "inserted")
        .otherwise("repeated")
    )
    return (
        docs.join(known.withColumn("_known", F.lit(True)), "_k", "left")
        .join(added, DOC_KEY, "left")
        .withColumn("fate", fate)
        .drop("_cut", "_k", "_known", "_added")
    )


def reconcile_load_by_file(wh: Warehouse, checked: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Load documents, write those not inserted with their fate to `folder`, and count by file.

    checked: documents that checked_batch() has judged, stored, as they are read several times;
    files: the ledger rows of the landing files that the documents came from.
    """
    stored = wh.table("transactions")
    wh.load_checked(checked, files)
    batch = wh.last_batch()
    fates = document_fates(checked, stored, wh.added_facts("transactions", batch))
    fates.where("fate != 'inserted'").select(*DOC_KEY, "transaction_code", "fate", "fatal_reason").write.parquet(folder)
    items = wh.added_facts("transaction_items", batch).groupBy("src_file").agg(F.count(F.lit(1)).alias("items_inserted"))
    zero = F.lit(0).cast("decimal(38,2)")
    return (
        fates.groupBy("src_file")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            *[F.count(F.when(F.col("fate") == f, True)).alias(f) for f in FATES],
            F.sum(F.greatest(F.size("line_items"), F.lit(0))).cast("long").alias("items_landed"),
            F.coalesce(F.sum("payment.total_amount"), F.lit(0.0)).alias("amount_landed"),
            F.coalesce(F.sum("amount_stored"), zero).cast("decimal(38,2)").alias("amount_inserted"),
        )
        .join(items, "src_file", "left")
        .select(
            "src_file", "documents", *FATES, "items_landed",
            F.coalesce("items_inserted", F.lit(0)).cast("long").alias("items_inserted"), "amount_landed", "amount_inserted",
        )
    )
