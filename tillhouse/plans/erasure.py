"""Erasing the names and e-mails of customers who ask for it, while their sales stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import collated, strip_ws
from tillhouse.operators.reshape import distinct_documents
from tillhouse.plans.analytics import requests
from tillhouse.plans.nest import full_name


def _marked(rows: DataFrame, code: str, asked: DataFrame) -> DataFrame:
    """The rows with _erase, true for customers who asked."""
    keyed = rows.withColumn("_rk", collated(strip_ws(code)))
    return keyed.join(asked, "_rk", "left").withColumn("_erase", F.coalesce("_erase", F.lit(False))).drop("_rk")


def _unless_erased(column: str) -> F.Column:
    return F.when(~F.col("_erase"), F.col(column))


def erase_customers(lookups: DataFrame, customers: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """Write customers and documents anew below `folder` without the erased names and e-mails.

    Both must be redacted: a later load of the documents would bring the names back. Returns what
    the new tables say of each customer, and of the customer of each document.
    """
    spark = customers.sparkSession
    asked = requests(lookups, "customer").select("_rk").distinct().withColumn("_erase", F.lit(True))
    personal = ["first_name", "last_name", "email"]
    _marked(customers, "customer_code", asked).select(
        *[_unless_erased(c).alias(c) if c in personal else F.col(c) for c in customers.columns]
    ).write.parquet(f"{folder}/customers")

    info = "customer.personal_info"
    redacted = F.col("customer").withField("personal_info.full_name", _unless_erased(f"{info}.full_name")).withField(
        "personal_info.email", _unless_erased(f"{info}.email")
    )
    _marked(distinct_documents(docs), "customer.customer_code", asked).withColumn("customer", redacted).select(
        *docs.columns
    ).write.parquet(f"{folder}/documents")

    no_text, no_number = F.lit(None).cast("string"), F.lit(None)
    stored = spark.read.parquet(f"{folder}/customers").select(
        F.lit("wh_customers").alias("table_name"), "customer_id", no_text.alias("src_file"),
        no_number.cast("int").alias("rec_pos"), "customer_code", full_name().alias("full_name"), "email",
    )
    landed = spark.read.parquet(f"{folder}/documents").select(
        F.lit("txn_docs").alias("table_name"), no_number.cast("long").alias("customer_id"), "src_file", "rec_pos",
        "customer.customer_code", f"{info}.full_name", f"{info}.email",
    )
    return stored.unionByName(landed)
