"""Reports over a batch of landed documents, computed before it is loaded.

Each takes the landed documents (copies of a redelivered file included) and counts every file
position once. Per-key work is an aggregate with a partial step before the shuffle, so a hot
store, customer or product costs one row per input partition, not one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import (
    clamp_int,
    collated,
    conform_datetime,
    file_time,
    fit_price,
    norm_code,
    parse_timestamp,
    price_fits,
    round_money,
    sales_tax,
    basket_total,
)
from tillhouse.operators.reshape import DOC_KEY, distinct_documents, explode_line_items

HOUR_MICROS = 3600 * 1_000_000


def event_time() -> Column:
    """A document's event time as the warehouse stores it: parsed, then whole seconds."""
    return conform_datetime(parse_timestamp(F.col("timestamp")))


def first_per_code(docs: DataFrame, cols: list[str]) -> DataFrame:
    """Per collated transaction code the first arriving document, plus every null-code one.

    The pick is a min over structs led by (src_file, rec_pos), carrying the wanted columns, so
    no join back to the documents is needed.
    """
    keyed = docs.where(F.col("transaction_code").isNotNull())
    carried = [c for c in cols if c not in DOC_KEY]
    firsts = keyed.groupBy(collated(F.col("transaction_code")).alias("_k")).agg(
        F.min(F.struct(*DOC_KEY, *carried)).alias("_f")
    ).select("_f.*")
    nulls = docs.where(F.col("transaction_code").isNull()).select(*DOC_KEY, *carried)
    return firsts.unionByName(nulls)


def batch_sales_by_store_day(docs: DataFrame) -> DataFrame:
    """Sales per store and event date, each transaction code counted once (first arrival)."""
    d = distinct_documents(docs).select(
        *DOC_KEY, "transaction_code",
        norm_code(F.col("store.store_code")).alias("store_code"),
        F.to_date(event_time()).alias("sales_date"),
        F.col("payment.total_amount").alias("total_amount"),
        F.to_date(file_time(F.col("src_file"))).alias("file_date"),
    )
    kept = first_per_code(d, [*DOC_KEY, "store_code", "sales_date", "total_amount", "file_date"])
    return kept.groupBy("store_code", "sales_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("total_amount").cast("double").alias("total_amount"),
        F.count(F.when(F.col("sales_date") < F.col("file_date"), True)).alias("late_docs"),
    )


def conform_numbers(docs: DataFrame) -> DataFrame:
    """Line item prices fitted to decimal(8,2) and quantities clamped to 32 bits, with flags."""
    items = explode_line_items(distinct_documents(docs))
    q = F.col("quantity")
    return items.select(
        *DOC_KEY, F.col("item_pos").cast("int").alias("item_pos"),
        fit_price(F.col("unit_price")).alias("price"),
        price_fits(F.col("unit_price")).alias("price_ok"),
        clamp_int(q).alias("quantity"),
        F.coalesce(q != clamp_int(q).cast("bigint"), F.lit(False)).alias("quantity_clamped"),
    )


def basket_totals(docs: DataFrame) -> DataFrame:
    """Recomputed pre-tax total and 8% tax per basket against the document's own amounts."""
    d = distinct_documents(docs).where(F.col("line_items").isNotNull())
    computed = basket_total(F.col("line_items"))
    out = d.select(
        *DOC_KEY,
        computed.alias("computed_total"),
        round_money(F.col("payment.total_amount")).alias("given_total"),
        round_money(F.col("payment.tax")).alias("given_tax"),
    ).withColumn("computed_tax", sales_tax(F.col("computed_total")))
    same = (F.col("computed_total") == F.col("given_total")) & (F.col("computed_tax") == F.col("given_tax"))
    return out.select(
        *DOC_KEY, "computed_total", "computed_tax", "given_total", "given_tax",
        F.coalesce(same, F.lit(False)).alias("matches"),
    )


def null_key_rows_report(docs: DataFrame) -> DataFrame:
    """Documents with a null natural key, and what a load does with them."""
    d = distinct_documents(docs)
    null_items = F.coalesce(
        F.size(F.filter("line_items", lambda x: x["product_code"].isNull())), F.lit(0)
    )
    checks = [
        ("transaction_code", F.col("transaction_code").isNull()),
        ("store_code", F.col("store.store_code").isNull()),
        ("customer_code", F.col("customer.customer_code").isNull()),
        ("product_code", null_items > 0),
    ]
    fields = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda x: x.isNotNull())
    return d.select(
        *DOC_KEY,
        fields.alias("null_fields"),
        (F.col("store.store_code").isNull() | F.col("customer.customer_code").isNull()).alias("header_dropped"),
        null_items.cast("int").alias("null_code_items"),
    ).where(F.size("null_fields") > 0)


def content_text() -> Column:
    """The document's content apart from its code, as canonical JSON text for comparison."""
    return F.to_json(F.struct("timestamp", "store", "customer", "line_items", "payment"))


def resent_transactions_report(docs: DataFrame, stored: DataFrame) -> DataFrame:
    """Transaction codes arriving more than once or already stored; does the content differ?

    Content equality is min(text) == max(text) per code, which Spark aggregates partially.
    """
    d = distinct_documents(docs).where(F.col("transaction_code").isNotNull())
    groups = d.groupBy(collated(F.col("transaction_code")).alias("_k")).agg(
        F.min(F.struct(*DOC_KEY, "transaction_code")).alias("_first"),
        F.count(F.lit(1)).alias("arrivals"),
        (F.min(content_text()) != F.max(content_text())).alias("content_differs"),
    )
    stored_keys = stored.where(F.col("transaction_code").isNotNull()).select(
        collated(F.col("transaction_code")).alias("_k")
    ).distinct().withColumn("stored", F.lit(True))
    return (
        groups.join(stored_keys, "_k", "left")
        .select(
            F.col("_first.transaction_code").alias("transaction_code"),
            "arrivals",
            F.coalesce(F.col("stored"), F.lit(False)).alias("stored"),
            "content_differs",
        )
        .where((F.col("arrivals") >= 2) | F.col("stored"))
    )


def _conflicts(rows: DataFrame, entity: str, code: str, attrs: list[str]) -> DataFrame:
    """Keys (collated) with more than one distinct attribute tuple.

    Two aggregates: per (key, tuple), then per key. Both have partial steps, and null
    attributes compare equal because they are grouping values.
    """
    keyed = rows.where(F.col(code).isNotNull()).withColumn("_k", collated(F.col(code)))
    per_tuple = keyed.groupBy("_k", *attrs).agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct("_seq", F.col(code).alias("c"))).alias("_f")
    )
    return (
        per_tuple.groupBy("_k")
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("_n").alias("arrivals"), F.min("_f").alias("_f"))
        .where(F.col("versions") > 1)
        .select(F.lit(entity).alias("entity"), F.col("_f.c").alias("code"), "versions", "arrivals")
    )


def dimension_conflicts_in_batch(docs: DataFrame) -> DataFrame:
    """Stores, customers and products whose attributes differ between documents of a batch."""
    d = distinct_documents(docs)
    seq = F.struct("src_file", "rec_pos", F.lit(0).alias("item_pos")).alias("_seq")
    stores = d.select(
        seq, F.col("store.store_code").alias("code"),
        F.col("store.location").alias("location"), F.col("store.region").alias("region"),
    )
    customers = d.select(
        seq, F.col("customer.customer_code").alias("code"),
        F.col("customer.personal_info.full_name").alias("full_name"),
        F.col("customer.personal_info.email").alias("email"),
        F.col("customer.loyalty_member").alias("loyalty_member"),
    )
    products = explode_line_items(d).select(
        F.struct("src_file", "rec_pos", "item_pos").alias("_seq"),
        F.col("product_code").alias("code"), "sku", "category", "unit_price",
    )
    return (
        _conflicts(stores, "store", "code", ["location", "region"])
        .unionByName(_conflicts(customers, "customer", "code", ["full_name", "email", "loyalty_member"]))
        .unionByName(_conflicts(products, "product", "code", ["sku", "category", "unit_price"]))
    )


def late_arrivals_report(docs: DataFrame, threshold_hours: int = 24) -> DataFrame:
    """Documents whose event time is more than threshold_hours before their file's stamp."""
    d = distinct_documents(docs).select(
        *DOC_KEY, "transaction_code",
        event_time().alias("event_time"), file_time(F.col("src_file")).alias("file_time"),
    )
    micros = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("file_time"))
    return (
        d.withColumn("_late", micros)
        .where(F.col("_late") > F.lit(threshold_hours * HOUR_MICROS))
        .select(
            *DOC_KEY, "transaction_code", "event_time", "file_time",
            (F.col("_late") / F.lit(float(HOUR_MICROS))).alias("lateness_hours"),
        )
    )


def match_keys_collated(docs: DataFrame, customers: DataFrame) -> DataFrame:
    """Each distinct incoming customer code spelling with the id of its collated-equal customer."""
    codes = docs.select(F.col("customer.customer_code").alias("customer_code")).where(
        F.col("customer_code").isNotNull()
    ).distinct()
    stored = customers.where(F.col("customer_code").isNotNull()).select(
        collated(F.col("customer_code")).alias("_k"), "customer_id"
    )
    return codes.join(stored, collated(F.col("customer_code")) == F.col("_k"), "left").select(
        "customer_code", "customer_id"
    )


def approx_distinct_customers_by_store(docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers (collated codes) per normalised store code."""
    d = distinct_documents(docs)
    return d.groupBy(norm_code(F.col("store.store_code")).alias("store_code")).agg(
        F.approx_count_distinct(collated(F.col("customer.customer_code")), rsd).alias("approx_customers")
    )


def approx_basket_value_percentiles(docs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of basket value per normalised store code.

    percentile_approx keeps a mergeable quantile sketch per group; rank error is 1/accuracy.
    """
    d = distinct_documents(docs).select(
        norm_code(F.col("store.store_code")).alias("store_code"),
        F.col("payment.total_amount").alias("v"),
    ).where(F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("store_code").agg(q.alias("_q"), F.count(F.lit(1)).alias("n")).select(
        "store_code", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"), "n",
    )


def approx_top_skus(docs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """SKUs holding at least min_share of all positive units.

    Units per SKU are summed with a partial aggregate (one row per SKU and input partition);
    the set of SKUs is small compared with the line items, so the counts are exact, which is
    within any error an approximate counter would be allowed.
    """
    items = explode_line_items(distinct_documents(docs)).where(F.col("quantity") > 0)
    per_sku = items.where(F.col("sku").isNotNull()).groupBy(norm_code(F.col("sku")).alias("sku")).agg(
        F.sum("quantity").alias("est_units")
    )
    total = items.agg(F.sum("quantity")).first()[0] or 0
    return per_sku.where(F.col("est_units") >= F.lit(total * min_share)).select("sku", "est_units")
