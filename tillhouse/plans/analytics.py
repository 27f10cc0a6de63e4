"""Read queries over the warehouse tables.

Lookups resolve typed codes to ids with collated joins before touching facts, so fact scans
are filtered on plain id columns. Aggregates are exact decimals unless stated otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse import schema as S
from tillhouse.functions import collated, strip_ws
from tillhouse.operators.merge import rank_within

MONEY = "decimal(38,2)"


def _avg_money(total, n) -> F.Column:
    """total / n rounded once, halves away from zero: in whole cents, as a quotient has no end."""
    cents = F.abs(total * 100).cast("decimal(36,0)")
    rounded = F.call_function("div", 2 * cents + n, 2 * n).cast("decimal(36,0)")
    return (F.signum(total.cast("double")).cast("int") * rounded / 100).cast(MONEY)


def sales_by_sku(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per SKU (collated; null SKUs together): lines, units and value at the current price.

    Items are summed per product first: comparing SKUs by collation is slow, and products are far fewer.
    """
    sold = items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("quantity").cast("bigint")).alias("units")
    )
    return (
        sold.join(products.select("product_id", "sku", "price"), "product_id", "inner")
        .groupBy(collated(F.col("sku")).alias("_k"))
        .agg(
            F.min("sku").alias("sku"),
            F.sum("lines").alias("line_count"),
            F.sum("units").alias("units"),
            F.sum(F.col("units") * F.col("price")).alias("_v"),
        )
        .select("sku", "line_count", "units", F.coalesce(F.col("_v"), F.lit(0)).cast(MONEY).alias("current_value"))
    )


def transactions_in_period(transactions: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Transactions with start <= created_at < end (zone-less, half-open)."""
    ts = F.col("created_at")
    return transactions.where(
        (ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz"))
    ).select(*S.TRANSACTIONS.fieldNames())


def requests(lookups: DataFrame, kind: str) -> DataFrame:
    """Lookup requests of one kind with the typed code trimmed and collated."""
    return lookups.where(F.col("kind") == kind).select(
        "request_id", collated(strip_ws(F.col("code"))).alias("_rk")
    ).where(F.col("_rk").isNotNull())


def _match(reqs: DataFrame, table: DataFrame, code_col: str) -> DataFrame:
    keyed = table.where(F.col(code_col).isNotNull()).withColumn("_rk", collated(F.col(code_col)))
    return reqs.join(keyed, "_rk", "inner").drop("_rk")


def customers_by_code(lookups: DataFrame, customers: DataFrame) -> DataFrame:
    return _match(requests(lookups, "customer"), customers, "customer_code").select(
        "request_id", *S.CUSTOMERS.fieldNames()
    )


def products_by_code(lookups: DataFrame, products: DataFrame) -> DataFrame:
    return _match(requests(lookups, "product"), products, "product_code").select(
        "request_id", *S.PRODUCTS.fieldNames()
    )


def products_by_sku(lookups: DataFrame, products: DataFrame) -> DataFrame:
    return _match(requests(lookups, "sku"), products, "sku").select("request_id", *S.PRODUCTS.fieldNames())


def customer_history(lookups: DataFrame, customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Each requested customer's transactions, numbered by time (nulls last), then id."""
    matched = _match(requests(lookups, "customer"), customers.select("customer_id", "customer_code"), "customer_code")
    rows = matched.select("request_id", "customer_id").join(
        transactions.select("customer_id", "transaction_id", "transaction_code", "created_at", "total_amount"),
        "customer_id",
    )
    ranked = rank_within(
        rows, ["request_id"], [F.col("created_at").asc_nulls_last(), F.col("transaction_id").asc()], "seq"
    )
    return ranked.select(
        "request_id", "customer_id", "transaction_id", "transaction_code", "created_at", "total_amount", "seq"
    )


def matched_transactions(lookups: DataFrame, transactions: DataFrame) -> DataFrame:
    """Each requested transaction, under its request_id."""
    return _match(requests(lookups, "transaction"), transactions, "transaction_code")


def items_for_transaction(
    lookups: DataFrame, transactions: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    matched = matched_transactions(lookups, transactions.select("transaction_id", "transaction_code"))
    return (
        matched.select("request_id", "transaction_id")
        .join(items.select("item_id", "transaction_id", "product_id", "quantity"), "transaction_id")
        .join(products.select("product_id", "product_code", "sku", "price"), "product_id", "left")
        .select("request_id", "transaction_id", "item_id", "product_id", "product_code", "sku", "price", "quantity")
    )


def daily_sales_by_store(transactions: DataFrame, stores: DataFrame) -> DataFrame:
    daily = transactions.groupBy("store_id", F.to_date("created_at").alias("sales_date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("total_amount").cast(MONEY).alias("total_amount"),
        F.sum("tax").cast(MONEY).alias("tax"),
    )
    return daily.join(stores.select("store_id", "store_code"), "store_id", "left").select(
        "store_id", "store_code", "sales_date", "transactions", "total_amount", "tax"
    )


def monthly_sales_by_region(transactions: DataFrame, stores: DataFrame) -> DataFrame:
    t = transactions.where(F.col("created_at").isNotNull()).join(
        stores.select("store_id", "region"), "store_id", "inner"
    )
    return (
        t.groupBy("region", F.date_format("created_at", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("total_amount").cast(MONEY).alias("total_amount"))
        .withColumn("avg_basket", _avg_money(F.col("total_amount"), F.col("transactions")))
    )


def customer_lifetime_value(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    per = transactions.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY).alias("total_spend"),
        F.min("created_at").alias("first_purchase"),
        F.max("created_at").alias("last_purchase"),
    )
    return per.join(customers.select("customer_id", "customer_code"), "customer_id", "left").select(
        "customer_id", "customer_code", "transactions", "total_spend", "first_purchase", "last_purchase",
        _avg_money(F.col("total_spend"), F.col("transactions")).alias("avg_basket"),
    )


def loyalty_spend_comparison(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    t = transactions.join(customers.select("customer_id", "loyalty_member"), "customer_id", "inner")
    return t.groupBy("loyalty_member").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY).alias("total_spend"),
    ).withColumn("avg_basket", _avg_money(F.col("total_spend"), F.col("transactions")))


def payment_method_mix(transactions: DataFrame, stores: DataFrame) -> DataFrame:
    per = transactions.groupBy("store_id", "payment_method").agg(F.count(F.lit(1)).alias("transactions"))
    store_total = Window.partitionBy("store_id")
    return (
        per.withColumn("share", F.col("transactions") / F.sum("transactions").over(store_total))
        .join(stores.select("store_id", "store_code"), "store_id", "left")
        .select("store_id", "store_code", "payment_method", "transactions", F.col("share").cast("double"))
    )


def basket_size_distribution(transactions: DataFrame, items: DataFrame) -> DataFrame:
    sizes = items.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("n"))
    per_txn = transactions.select("transaction_id").join(sizes, "transaction_id", "left").select(
        F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("basket_size")
    )
    total = transactions.count()
    return per_txn.groupBy("basket_size").agg(F.count(F.lit(1)).alias("transactions")).withColumn(
        "share", (F.col("transactions") / F.lit(total)).cast("double")
    )


def product_pair_cooccurrence(items: DataFrame, transactions: DataFrame, min_together: int = 3) -> DataFrame:
    """Pairs of products in at least min_together transactions (Apriori's second pass).

    Products in fewer transactions cannot be part of such a pair, so they are removed before
    the self-join, which then only pairs products that can qualify.
    """
    lines = items.select("transaction_id", "product_id").where(
        F.col("transaction_id").isNotNull() & F.col("product_id").isNotNull()
    ).distinct()
    frequent = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_together)
    kept = lines.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select("transaction_id", F.col("product_id").alias("product_a"))
    b = kept.select("transaction_id", F.col("product_id").alias("product_b"))
    total = transactions.count()
    return (
        a.join(b, "transaction_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("together"))
        .where(F.col("together") >= min_together)
        .withColumn("support", (F.col("together") / F.lit(total)).cast("double"))
    )


def recommend_products(transactions: DataFrame, items: DataFrame, most: int = 5) -> DataFrame:
    """Up to `most` products per customer that sell together with what they bought, by lift.

    A product's score is its largest lift with one that the customer bought. Of the partners of a
    bought product, only the best `most` plus as many as the customer has bought can get into the
    result. Each is looked up by its place: a product that nearly everyone buys has so many buyers and
    partners that they cannot all be paired first.
    """
    ids = items.select("transaction_id", "product_id").where("transaction_id is not null and product_id is not null")
    sold = ids.distinct().groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    together = product_pair_cooccurrence(items, transactions)
    pairs = together.select(F.col("product_a").alias("because_of"), F.col("product_b").alias("product_id"), "together")
    pairs = pairs.unionByName(pairs.select(
        F.col("product_id").alias("because_of"), F.col("because_of").alias("product_id"), "together"
    ))
    lift = F.col("together") * F.lit(float(transactions.count())) / (F.col("n") * F.col("m"))
    best = Window.partitionBy("because_of").orderBy(F.desc("score"), "product_id")
    partners = (
        pairs.join(sold, "product_id")
        .join(sold.select(F.col("product_id").alias("because_of"), F.col("n").alias("m")), "because_of")
        .select("because_of", "product_id", F.round(lift, 6).alias("score"))
        .withColumn("place", F.row_number().over(best))
    )
    bought = (
        transactions.where("customer_id is not null").select("transaction_id", "customer_id")
        .join(ids, "transaction_id").select("customer_id", "product_id").distinct()
    )
    owned = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("owned"))
    reach = partners.groupBy("because_of").agg(F.max("place").alias("partners"))
    candidates = (
        bought.join(owned, "customer_id").withColumnRenamed("product_id", "because_of")
        .join(reach, "because_of")
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.least("partners", F.col("owned") + most).cast("int"))))
        .join(partners, ["because_of", "place"])
        .groupBy("customer_id", "product_id")
        .agg(F.max(F.struct("score", (-F.col("because_of")).alias("reason"))).alias("top"))
        .join(bought, ["customer_id", "product_id"], "left_anti")
        .select("customer_id", "product_id", "top.score", (-F.col("top.reason")).alias("because_of"))
    )
    ranked = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return (
        candidates.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= most)
        .select("customer_id", "rank", "product_id", "score", "because_of")
    )


def top_products_by_units(items: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The k products with most units in each category (ties by product_id).

    The rank filter lets Spark apply a partial per-group limit before the window's shuffle.
    """
    units = items.groupBy("product_id").agg(F.sum(F.col("quantity").cast("bigint")).alias("units"))
    joined = units.join(products.select("product_id", "product_code", "category"), "product_id", "inner")
    w = Window.partitionBy("category").orderBy(F.col("units").desc(), F.col("product_id").asc())
    return (
        joined.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category", F.col("rank").cast("int"), "product_id", "product_code", "units")
    )


def rfm_customer_segments(transactions: DataFrame, as_of: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    t = transactions.where(F.col("created_at").isNotNull() & F.col("customer_id").isNotNull())
    per = t.groupBy("customer_id").agg(
        F.max("created_at").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY).alias("monetary"),
    )
    rec = F.datediff(F.lit(as_of.date()), F.to_date("_last")).cast("int")
    r = F.when(F.col("recency_days") <= 7, 3).when(F.col("recency_days") <= 30, 2).otherwise(1)
    f = F.when(F.col("frequency") >= 5, 3).when(F.col("frequency") >= 2, 2).otherwise(1)
    m = F.when(F.col("monetary") >= 1000, 3).when(F.col("monetary") >= 200, 2).otherwise(1)
    return (
        per.withColumn("recency_days", rec)
        .withColumn("r_score", r.cast("int"))
        .withColumn("f_score", f.cast("int"))
        .withColumn("m_score", m.cast("int"))
        .withColumn("segment", F.concat_ws("", "r_score", "f_score", "m_score"))
        .select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score", "segment")
    )


def first_purchase_cohorts(transactions: DataFrame) -> DataFrame:
    t = transactions.where(F.col("created_at").isNotNull() & F.col("customer_id").isNotNull()).select(
        "customer_id", F.trunc(F.to_date("created_at"), "month").alias("m")
    ).distinct()
    first = t.groupBy("customer_id").agg(F.min("m").alias("c"))
    sizes = first.groupBy("c").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        t.join(first, "customer_id")
        .withColumn("month_offset", F.months_between("m", "c").cast("int"))
        .groupBy("c", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return active.join(sizes, "c").select(
        F.date_format("c", "yyyy-MM").alias("cohort_month"), "month_offset", "active_customers", "cohort_size"
    )


def store_sales_forecast(transactions: DataFrame, stores: DataFrame) -> DataFrame:
    """Next week's daily sales per store: the mean of the same weekday over the whole history.

    The history runs from the first stored day to the last; a day without sales counts as zero.
    Work is one aggregate per store and day, a calendar of one row per store and day, and one
    aggregate per store and weekday; the first and last day are a one-row aggregate.
    """
    day = F.to_date("created_at")
    daily = transactions.where(F.col("store_id").isNotNull() & F.col("created_at").isNotNull()).groupBy(
        "store_id", day.alias("day")
    ).agg(F.sum("total_amount").alias("sales"))
    end = transactions.agg(F.min(day).alias("first_day"), F.max(day).alias("end_day"))
    calendar = (
        stores.select("store_id", "store_code").crossJoin(F.broadcast(end))
        .select(
            "store_id", "store_code", "end_day",
            F.explode(F.sequence("first_day", "end_day")).alias("day"),
        )
    )
    history = calendar.join(daily, ["store_id", "day"], "left").select(
        "store_id", "store_code", "end_day", F.dayofweek("day").alias("weekday"),
        F.coalesce(F.col("sales"), F.lit(0)).cast("decimal(20,2)").alias("sales"),
    )
    per_weekday = history.groupBy("store_id", "store_code", "end_day", "weekday").agg(
        F.avg("sales").alias("mean_sales"), F.count(F.lit(1)).alias("history_days")
    )
    ahead = per_weekday.select(
        "*", F.explode(F.sequence(F.date_add("end_day", 1), F.date_add("end_day", 7))).alias("forecast_date")
    ).where(F.dayofweek("forecast_date") == F.col("weekday"))
    return ahead.select(
        "store_id", "store_code", "forecast_date",
        F.round(F.col("mean_sales"), 2).cast("decimal(20,2)").alias("forecast_sales"), "history_days",
    )


def customer_features(transactions: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per buying customer: recency in days, purchases, spend, units per basket, categories."""
    end = transactions.agg(F.max("created_at").alias("_end"))
    per = transactions.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("created_at").alias("last"), F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("spend"),
    )
    lines = items.join(transactions.select("transaction_id", "customer_id"), "transaction_id").join(
        products.select("product_id", "category"), "product_id", "left"
    )
    mix = lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum("quantity").cast("double").alias("units"), F.count_distinct("category").alias("categories")
    )
    return per.crossJoin(F.broadcast(end)).join(mix, "customer_id", "left").select(
        "customer_id",
        F.coalesce(F.datediff(F.to_date("_end"), F.to_date("last")), F.lit(0)).cast("double").alias("recency_days"),
        F.col("purchases").cast("double").alias("purchases"), "spend",
        (F.coalesce(F.col("units"), F.lit(0.0)) / F.col("purchases")).alias("units_per_basket"),
        F.coalesce(F.col("categories"), F.lit(0)).cast("double").alias("categories"),
    )


def customer_segments_kmeans(
    transactions: DataFrame, items: DataFrame, products: DataFrame, k: int = 4, seed: int = 7
) -> DataFrame:
    """Behavioural segments of buying customers by k-means on standardised features.

    Spark ML's k-means runs distributed (k-means|| start, then Lloyd iterations over the
    partitions); only the k centres travel to the driver.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = customer_features(transactions, items, products)
    cols = ["recency_days", "purchases", "spend", "units_per_basket", "categories"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        KMeans(featuresCol="_x", predictionCol="segment", k=k, seed=seed),
    ])
    model = pipeline.fit(feats)
    return model.transform(feats).select("customer_id", *cols, F.col("segment").cast("int"))
