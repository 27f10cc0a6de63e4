"""Hard limits of the warehouse, checked per document before a load.

Dimensions are strict: a value that does not fit fails the document, and a file holding such a
document is set aside whole (quarantined). Facts are lenient and are conformed instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import schema as S
from tillhouse.functions import (
    conform_datetime,
    conform_enum,
    enum_member,
    first_name,
    last_name,
    parse_timestamp,
    price_fits,
    timestamp_valid,
)


def _any_item(pred) -> Column:
    return F.coalesce(F.exists("line_items", pred), F.lit(False))


def _longer(c: Column, n: int) -> Column:
    return F.coalesce(F.length(c) > n, F.lit(False))


def fatal_checks() -> list[tuple[str, Column]]:
    """(reason, condition) pairs in the order reasons are reported."""
    full = F.col("customer.personal_info.full_name")
    region = F.col("store.region")
    return [
        ("bad_timestamp", ~timestamp_valid(F.col("timestamp"))),
        ("missing_line_items", F.col("line_items").isNull()),
        ("bad_region", region.isNotNull() & enum_member(region, S.REGIONS).isNull()),
        ("long_code",
         _longer(F.col("store.store_code"), S.CODE_LENGTH)
         | _longer(F.col("customer.customer_code"), S.CODE_LENGTH)
         | _any_item(lambda x: _longer(x["product_code"], S.CODE_LENGTH))),
        ("long_location", _longer(F.col("store.location"), S.LOCATION_LENGTH)),
        ("long_name",  # only a long full name has a long part
         _longer(full, S.NAME_LENGTH)
         & (_longer(first_name(full), S.NAME_LENGTH) | _longer(last_name(full), S.NAME_LENGTH))),
        ("long_email", _longer(F.col("customer.personal_info.email"), S.EMAIL_LENGTH)),
        ("long_sku", _any_item(lambda x: _longer(x["sku"], S.SKU_LENGTH))),
        ("long_category", _any_item(lambda x: _longer(x["category"], S.CATEGORY_LENGTH))),
        ("price_overflow", _any_item(lambda x: ~price_fits(x["unit_price"]))),
    ]


def fatal_reason() -> Column:
    """First limit a document breaks, or null when it can be loaded."""
    expr = None
    for reason, cond in fatal_checks():
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def with_verdicts(docs: DataFrame) -> DataFrame:
    """Add fatal_reason per document and quarantined per file.

    The file-level flag is a window over src_file; on input clustered by file (as
    distinct_documents leaves it) this needs no further shuffle.
    """
    from pyspark.sql import Window

    by_file = Window.partitionBy("src_file")
    return docs.withColumn("fatal_reason", fatal_reason()).withColumn(
        "quarantined", F.max(F.col("fatal_reason").isNotNull()).over(by_file)
    )


def validate_landing_batch(docs: DataFrame) -> DataFrame:
    """Per landed file: documents, fatal documents, status and the first fatal reason.

    Documents that with_verdicts() has judged are not judged again.
    """
    checked = docs if "fatal_reason" in docs.columns else docs.withColumn("fatal_reason", fatal_reason())
    return checked.groupBy("src_file").agg(
        F.count_distinct("rec_pos").alias("doc_count"),
        F.count("fatal_reason").alias("fatal_count"),
        F.min(F.when(F.col("fatal_reason").isNotNull(), F.struct("rec_pos", "fatal_reason"))).alias("_first"),
    ).select(
        "src_file", "doc_count", "fatal_count",
        F.when(F.col("fatal_count") > 0, F.lit("quarantined")).otherwise(F.lit("ok")).alias("status"),
        F.col("_first.fatal_reason").alias("first_reason"),
    )


def conform_enums(docs: DataFrame) -> DataFrame:
    region = F.col("store.region")
    member = enum_member(region, S.REGIONS)
    return docs.select(
        "src_file", "rec_pos",
        conform_enum(F.col("payment.method"), S.PAYMENT_METHODS, lenient=True).alias("payment_method"),
        member.alias("region"),
        (region.isNull() | member.isNotNull()).alias("region_valid"),
    )


def parse_timestamps(docs: DataFrame) -> DataFrame:
    raw = F.col("timestamp")
    return docs.select(
        "src_file", "rec_pos", raw.alias("raw"),
        parse_timestamp(raw).alias("parsed"), timestamp_valid(raw).alias("valid"),
    )


def conform_datetimes(docs: DataFrame) -> DataFrame:
    return docs.select(
        "src_file", "rec_pos", conform_datetime(parse_timestamp(F.col("timestamp"))).alias("created_at")
    )


def conform_string_lengths(docs: DataFrame) -> DataFrame:
    """Cut transaction codes to the column length and list dimension fields over their limit."""
    full = F.col("customer.personal_info.full_name")
    code = F.col("transaction_code")
    checks = [
        ("store_code", _longer(F.col("store.store_code"), S.CODE_LENGTH)),
        ("location", _longer(F.col("store.location"), S.LOCATION_LENGTH)),
        ("customer_code", _longer(F.col("customer.customer_code"), S.CODE_LENGTH)),
        ("first_name", _longer(first_name(full), S.NAME_LENGTH)),
        ("last_name", _longer(last_name(full), S.NAME_LENGTH)),
        ("email", _longer(F.col("customer.personal_info.email"), S.EMAIL_LENGTH)),
        ("product_code", _any_item(lambda x: _longer(x["product_code"], S.CODE_LENGTH))),
        ("sku", _any_item(lambda x: _longer(x["sku"], S.SKU_LENGTH))),
        ("category", _any_item(lambda x: _longer(x["category"], S.CATEGORY_LENGTH))),
    ]
    over = F.filter(
        F.array(*[F.when(c, F.lit(name)) for name, c in checks]), lambda x: x.isNotNull()
    )
    return docs.select(
        "src_file", "rec_pos",
        F.substring(code, 1, S.CODE_LENGTH).alias("transaction_code"),
        F.coalesce(F.length(code) > S.CODE_LENGTH, F.lit(False)).alias("code_cut"),
        over.alias("over_limit"),
    )
