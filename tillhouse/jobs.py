"""Runnable jobs: each takes a SparkSession and a folder of Parquet tables and returns a DataFrame.

The folder holds one <name>.parquet per table: txn_docs (landed documents), landing_files,
file_ledger, code_lookups and the warehouse as it stood before the batch (wh_stores,
wh_customers, wh_products, wh_transactions, wh_transaction_items). Jobs that write (loads,
staging, exports) write under a new folder below the session's spark.checkpoint.dir.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schema as S
from tillhouse.operators import identity, reports, reshape, validate
from tillhouse.operators.merge import assign_ids, max_id
from tillhouse.plans import analytics as A
from tillhouse.plans import baskets, integrity, load, prices
from tillhouse.plans.load import Tables
from tillhouse.plans.nest import nest_transactions as _nest
from tillhouse.plans.warehouse import LoadInterrupted, Warehouse
from tillhouse.functions import collated
from tillhouse.functions.times import file_time
from tillhouse.session import checkpoint_root, kept, scratch_path
from tillhouse.sources import landing
from tillhouse.sources.fields import profile_fields

WAREHOUSE_TABLES = {n: f"wh_{n}" for n in S.TABLE_NAMES}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def warehouse_paths(tables_dir: str) -> dict[str, str]:
    return {n: f"{tables_dir.rstrip('/')}/{wh}.parquet" for n, wh in WAREHOUSE_TABLES.items()}


def given_tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(**{n: table(spark, tables_dir, wh) for n, wh in WAREHOUSE_TABLES.items()})


def docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "txn_docs")


def distinct_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.distinct_documents(docs(spark, tables_dir))


def new_warehouse(spark: SparkSession, tables_dir: str, name: str = "warehouse") -> Warehouse:
    """A warehouse in a new folder that starts from the given wh_ tables and file ledger."""
    return Warehouse.create(
        spark, scratch_path(spark, name), warehouse_paths(tables_dir),
        base_ledger=f"{tables_dir.rstrip('/')}/file_ledger.parquet",
    )


def landed_files(batch: DataFrame) -> DataFrame:
    """Ledger rows for the files that documents came from.

    The documents do not tell a file's size. Without one, the ledger takes every version of the
    file as loaded.
    """
    return validate.validate_landing_batch(batch).where("src_file is not null").select(
        F.col("src_file").alias("path"), F.lit(None).cast("long").alias("size_bytes"),
        file_time(F.col("src_file")).alias("modified_at"),
        F.when(F.col("status") == "ok", F.lit("loaded")).otherwise(F.col("status")).alias("status"),
        F.col("doc_count").alias("docs"),
    )


# ---- loads -------------------------------------------------------------------------------
def load_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load txn_docs into the warehouse; per table rows before, inserted and after."""
    wh = new_warehouse(spark, tables_dir)
    checked = kept(load.checked_batch(docs(spark, tables_dir)), "batch")
    return wh.load_checked(checked, landed_files(checked))


def load_then_sales_by_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load txn_docs, then report units and current value per SKU from the loaded tables."""
    wh = new_warehouse(spark, tables_dir)
    wh.load(docs(spark, tables_dir))
    return A.sales_by_sku(wh.table("transaction_items"), wh.table("products"))


def replay_load_idempotent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the batch twice; rows added by the second load and attributes it changed."""
    wh = new_warehouse(spark, tables_dir)
    batch = docs(spark, tables_dir)
    wh.load(batch)
    first = wh.last_batch()
    wh.load(batch)
    return wh.compare_batches(first, wh.last_batch())


def resume_interrupted_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop a load after the dimensions, run it again, and report as one clean load."""
    wh = new_warehouse(spark, tables_dir)
    batch = docs(spark, tables_dir)
    try:
        wh.load(batch, interrupt_after="dimensions")
    except LoadInterrupted:
        pass
    if not wh.unfinished_batches():
        raise RuntimeError("the stopped load left no unfinished batch to redo")
    # The stopped batch was never committed, so readers never saw its dimension files; the
    # next load takes the same batch id and redoes it from the committed state.
    return wh.load(batch)


def compact_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the warehouse into few files, facts by day; rows and files per table and day."""
    return new_warehouse(spark, tables_dir).compact()


def reconcile_load_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load txn_docs and tell, per landing file, what became of its documents and items."""
    from tillhouse.plans import reconcile

    wh = new_warehouse(spark, tables_dir)
    checked = kept(load.checked_batch(docs(spark, tables_dir)), "batch")
    return reconcile.reconcile_load_by_file(wh, checked, landed_files(checked), scratch_path(spark, "not_inserted"))


def warehouse_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load txn_docs and list every warehouse row that it adds or changes."""
    from tillhouse.plans.changes import change_feed

    wh = new_warehouse(spark, tables_dir)
    before = wh.last_batch()
    wh.load(docs(spark, tables_dir))
    return change_feed(wh, before, wh.last_batch(), scratch_path(spark, "changes"))


def merge_padded_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load txn_docs, then merge rows whose codes differ only in the spaces around them."""
    from tillhouse.plans.padding import merge_padded

    wh = new_warehouse(spark, tables_dir)
    wh.load(docs(spark, tables_dir))
    merged, report = merge_padded(wh.tables())
    wh.replace(merged)
    return report


def erase_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase names and e-mails of the customers that code_lookups asks for, also from the documents."""
    from tillhouse.plans import erasure

    return erasure.erase_customers(
        table(spark, tables_dir, "code_lookups"), table(spark, tables_dir, "wh_customers"),
        docs(spark, tables_dir), scratch_path(spark, "erased"),
    )


# ---- landing files -----------------------------------------------------------------------
def landing_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing folder's files as a listing: path, size_bytes, modified_at, content."""
    return table(spark, tables_dir, "landing_files").select(*landing.FILE_LISTING.fieldNames())


def validate_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: skipped, rejected with its reason, or accepted with its documents."""
    return landing.file_verdicts(landing_listing(spark, tables_dir))


def profile_landing_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and types that the eligible landing files hold, against those that a load reads."""
    return profile_fields(landing_listing(spark, tables_dir))


def ingest_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the accepted landing files; rejected files are written with their reason."""
    documents, rejected = landing.ingest(landing_listing(spark, tables_dir))
    rejected.write.parquet(scratch_path(spark, "rejected_files"))
    return documents


def skip_processed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible landing files that the file ledger does not list with the same size and time."""
    return landing.unprocessed(landing_listing(spark, tables_dir), table(spark, tables_dir, "file_ledger"))


def incremental_file_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One hourly run over the landing folder into a warehouse that starts from the given tables."""
    from tillhouse.plans.incremental import run_incremental_load

    return run_incremental_load(new_warehouse(spark, tables_dir), landing_listing(spark, tables_dir))


def export_json_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write txn_docs as one JSON-array file per source file, then read the folder back."""
    folder = scratch_path(spark, "export")
    landing.write_json_arrays(docs(spark, tables_dir), folder)
    documents, _ = landing.read_json_arrays(spark, folder)
    return documents.select("src_file", "rec_pos", "transaction_code", "timestamp")


def publish_tables_jdbc(spark: SparkSession, tables_dir: str, url: str | None = None) -> DataFrame:
    """Publish the five warehouse tables over JDBC and compare what reads back.

    Without a URL the tables go to an in-memory embedded Derby database inside this Spark
    process, which only a single-process (local) session can share between its tasks.
    """
    from tillhouse.sources.jdbc import publish_tables

    props = {}
    if url is None:
        url = f"jdbc:derby:memory:{scratch_path(spark, 'publish').rsplit('/', 1)[-1].replace('-', '_')};create=true"
        props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    tables = {n: table(spark, tables_dir, wh) for n, wh in WAREHOUSE_TABLES.items()}
    return publish_tables(spark, tables, S.SURROGATE_KEY, url, props)


# ---- merge steps -------------------------------------------------------------------------
def _batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loadable documents of txn_docs. Merges read them several times."""
    return kept(load.batch_documents(docs(spark, tables_dir)), "batch")


def upsert_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load.upsert_stores(table(spark, tables_dir, "wh_stores"), _batch(spark, tables_dir))[0]


def upsert_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load.upsert_customers(table(spark, tables_dir, "wh_customers"), _batch(spark, tables_dir))[0]


def upsert_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load.upsert_products(table(spark, tables_dir, "wh_products"), _batch(spark, tables_dir))[0]


def _after_transactions(spark: SparkSession, tables_dir: str):
    t = given_tables(spark, tables_dir)
    batch = _batch(spark, tables_dir)
    stores, _ = load.upsert_stores(t.stores, batch)
    customers, _ = load.upsert_customers(t.customers, batch)
    new_tx = load.insert_new_transactions(t.transactions, batch, stores, customers)
    columns = S.TRANSACTIONS.fieldNames()
    return t, batch, t.transactions.select(*columns).unionByName(new_tx.select(*columns))


def insert_new_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _after_transactions(spark, tables_dir)[2]


def insert_new_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole item table after the load, with the codes of each item's header and product."""
    t, batch, transactions = _after_transactions(spark, tables_dir)
    products, _ = load.upsert_products(t.products, batch)
    new_items = load.insert_new_items(t.transaction_items, batch, transactions, products)
    columns = S.TRANSACTION_ITEMS.fieldNames()
    items = t.transaction_items.select(*columns).unionByName(new_items.select(*columns))
    return (
        items.join(transactions.select("transaction_id", "transaction_code"), "transaction_id", "left")
        .join(products.select("product_id", "product_code"), "product_id", "left")
        .select("item_id", "transaction_code", "product_code", "quantity")
    )


def resolve_transaction_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    headers = reshape.stage_transactions(distinct_docs(spark, tables_dir))
    return load.resolve_transaction_keys(
        headers, table(spark, tables_dir, "wh_stores"), table(spark, tables_dir, "wh_customers")
    ).select("src_file", "rec_pos", "transaction_code", "store_id", "customer_id")


def resolve_item_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = reshape.stage_transaction_items(distinct_docs(spark, tables_dir))
    return load.resolve_item_keys(
        items, table(spark, tables_dir, "wh_transactions"), table(spark, tables_dir, "wh_products")
    ).select("src_file", "rec_pos", F.col("item_pos").cast("int").alias("item_pos"),
             "transaction_id", "product_id", "quantity")


def assign_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids for customer codes new to the warehouse, increasing in order of first arrival."""
    batch = _batch(spark, tables_dir)
    customers = table(spark, tables_dir, "wh_customers")
    staged = reshape.stage_customers(batch).where(F.col("customer_code").isNotNull())
    firsts = staged.groupBy(collated(F.col("customer_code")).alias("_k")).agg(
        F.min(F.struct("src_file", "rec_pos", "customer_code")).alias("_f")
    )
    stored = customers.where(F.col("customer_code").isNotNull()).select(collated(F.col("customer_code")).alias("_k"))
    new = firsts.join(stored, "_k", "left_anti").select(
        F.col("_f.customer_code").alias("customer_code"),
        F.col("_f.src_file").alias("first_file"), F.col("_f.rec_pos").alias("first_pos"),
    )
    return assign_ids(new, ["first_file", "first_pos"], max_id(customers, "customer_id"), "customer_id").select(
        "customer_code", "first_file", "first_pos", "customer_id"
    )


def match_keys_collated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.match_keys_collated(docs(spark, tables_dir), table(spark, tables_dir, "wh_customers"))


# ---- staging and conforming --------------------------------------------------------------
def validate_landing_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file verdicts; the quarantined files' documents are written with their reason."""
    d = distinct_docs(spark, tables_dir)
    checked = validate.with_verdicts(d)
    checked.where(F.col("quarantined")).drop("quarantined").write.parquet(scratch_path(spark, "quarantine"))
    return validate.validate_landing_batch(d)


def stage_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.stage_products(distinct_docs(spark, tables_dir)).select(
        "product_code", "sku", "category", "unit_price", "src_file", "rec_pos",
        F.col("item_pos").cast("int").alias("item_pos"),
    )


def stage_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.stage_transactions(distinct_docs(spark, tables_dir))


def stage_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.stage_stores(distinct_docs(spark, tables_dir))


def stage_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.stage_customers(distinct_docs(spark, tables_dir))


def stage_transaction_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.stage_transaction_items(distinct_docs(spark, tables_dir)).withColumn(
        "item_pos", F.col("item_pos").cast("int")
    )


def stage_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the five staging tables, replacing earlier ones, and count the rows read back."""
    from tillhouse.plans.staging import write_staging

    return write_staging(distinct_docs(spark, tables_dir), f"{checkpoint_root(spark).rstrip('/')}/staging")


def split_customer_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.split_customer_names(distinct_docs(spark, tables_dir))


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.parse_timestamps(distinct_docs(spark, tables_dir))


def conform_datetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.conform_datetimes(distinct_docs(spark, tables_dir))


def conform_enums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.conform_enums(distinct_docs(spark, tables_dir))


def conform_string_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.conform_string_lengths(distinct_docs(spark, tables_dir))


def conform_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.conform_numbers(docs(spark, tables_dir))


def basket_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.basket_totals(docs(spark, tables_dir))


def explode_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.explode_line_items(distinct_docs(spark, tables_dir)).withColumn(
        "item_pos", F.col("item_pos").cast("int")
    )


def dedupe_redelivered_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.redelivery_counts(docs(spark, tables_dir))


# ---- batch reports -----------------------------------------------------------------------
def batch_sales_by_store_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.batch_sales_by_store_day(docs(spark, tables_dir))


def null_key_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.null_key_rows_report(docs(spark, tables_dir))


def resent_transactions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.resent_transactions_report(docs(spark, tables_dir), table(spark, tables_dir, "wh_transactions"))


def dimension_conflicts_in_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dimension_conflicts_in_batch(docs(spark, tables_dir))


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_arrivals_report(docs(spark, tables_dir))


def price_changes_vs_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored products whose price the product upsert changes, with old and new price."""
    old = table(spark, tables_dir, "wh_products")
    after, _ = load.upsert_products(old, _batch(spark, tables_dir))
    new_price, old_price = F.col("new_price"), F.col("old_price")
    pct = F.when(
        new_price.isNotNull() & old_price.isNotNull() & (old_price != 0),
        (F.lit(100.0) * (new_price - old_price).cast("double") / old_price.cast("double")),
    )
    return (
        old.where(F.col("product_code").isNotNull())
        .select("product_id", "product_code", F.col("price").alias("old_price"))
        .join(after.select("product_id", F.col("price").alias("new_price")), "product_id")
        .where(~old_price.eqNullSafe(new_price))
        .select("product_id", "product_code", "old_price", "new_price", pct.alias("change_pct"))
    )


def discounts_by_category_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.discounts_by_category_day(_batch(spark, tables_dir), table(spark, tables_dir, "wh_products"))


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.product_price_history(_batch(spark, tables_dir), table(spark, tables_dir, "wh_products"))


def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.customer_identity_clusters(docs(spark, tables_dir), table(spark, tables_dir, "wh_customers"))


def basket_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed baskets of unusual size, price or quantity for their store."""
    t = given_tables(spark, tables_dir)
    return baskets.basket_anomaly_scores(docs(spark, tables_dir), t.transactions, t.transaction_items, t.stores)


def approx_distinct_customers_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_customers_by_store(docs(spark, tables_dir))


def approx_basket_value_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_basket_value_percentiles(docs(spark, tables_dir))


def approx_top_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_top_skus(docs(spark, tables_dir))


# ---- warehouse checks and read queries ------------------------------------------------------
def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.check_unique_keys(given_tables(spark, tables_dir).as_dict())


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.check_foreign_keys(given_tables(spark, tables_dir).as_dict())


def nest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _nest(given_tables(spark, tables_dir))


def sales_by_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = given_tables(spark, tables_dir)
    return A.sales_by_sku(t.transaction_items, t.products)


def transactions_in_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions created in the first week of November 2025."""
    return A.transactions_in_period(
        table(spark, tables_dir, "wh_transactions"), dt.datetime(2025, 11, 1), dt.datetime(2025, 11, 8)
    )


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = given_tables(spark, tables_dir)
    return A.customer_history(table(spark, tables_dir, "code_lookups"), t.customers, t.transactions)


def items_for_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = given_tables(spark, tables_dir)
    return A.items_for_transaction(
        table(spark, tables_dir, "code_lookups"), t.transactions, t.transaction_items, t.products
    )


def customers_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.customers_by_code(table(spark, tables_dir, "code_lookups"), table(spark, tables_dir, "wh_customers"))


def products_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.products_by_code(table(spark, tables_dir, "code_lookups"), table(spark, tables_dir, "wh_products"))


def products_by_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.products_by_sku(table(spark, tables_dir, "code_lookups"), table(spark, tables_dir, "wh_products"))


def daily_sales_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_sales_by_store(table(spark, tables_dir, "wh_transactions"), table(spark, tables_dir, "wh_stores"))


def monthly_sales_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.monthly_sales_by_region(table(spark, tables_dir, "wh_transactions"), table(spark, tables_dir, "wh_stores"))


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.customer_lifetime_value(
        table(spark, tables_dir, "wh_transactions"), table(spark, tables_dir, "wh_customers")
    )


def loyalty_spend_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.loyalty_spend_comparison(
        table(spark, tables_dir, "wh_transactions"), table(spark, tables_dir, "wh_customers")
    )


def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.payment_method_mix(table(spark, tables_dir, "wh_transactions"), table(spark, tables_dir, "wh_stores"))


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.basket_size_distribution(
        table(spark, tables_dir, "wh_transactions"), table(spark, tables_dir, "wh_transaction_items")
    )


def product_pair_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.product_pair_cooccurrence(
        table(spark, tables_dir, "wh_transaction_items"), table(spark, tables_dir, "wh_transactions")
    )


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.recommend_products(
        table(spark, tables_dir, "wh_transactions"), table(spark, tables_dir, "wh_transaction_items")
    )


def top_products_by_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_products_by_units(
        table(spark, tables_dir, "wh_transaction_items"), table(spark, tables_dir, "wh_products")
    )


def rfm_customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.rfm_customer_segments(table(spark, tables_dir, "wh_transactions"))


def first_purchase_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.first_purchase_cohorts(table(spark, tables_dir, "wh_transactions"))


def store_sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales per store for the week after the stored history, by weekday means."""
    return A.store_sales_forecast(table(spark, tables_dir, "wh_transactions"), table(spark, tables_dir, "wh_stores"))


def customer_segments_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buying customers in four k-means segments of recency, purchases, spend and basket mix."""
    t = given_tables(spark, tables_dir)
    return A.customer_segments_kmeans(t.transactions, t.transaction_items, t.products)
