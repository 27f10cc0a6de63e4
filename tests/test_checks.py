"""Key checks find planted violations; approximate reports stay within their error limits."""

import re
from collections import Counter, defaultdict

from tests.warehouse_model import documents, fold, get, items, trimmed_upper
from tillhouse import jobs
from tillhouse import schema as S
from tillhouse.plans.integrity import check_foreign_keys, check_unique_keys


def _broken_tables(spark):
    """A made-up warehouse that breaks every key once."""
    rows = {
        "stores": [(1, "STR-1"), (1, "str-1"), (2, None), (3, None)],
        "customers": [(1, "É"), (2, "e"), (None, "x")],
        "products": [(1, "P"), (2, "P ")],
        "transactions": [(1, "T", 1, 1), (2, "U", 9, None), (3, "t", 9, 8)],
        "transaction_items": [(1, 1, 1), (2, 1, 1), (3, 7, 1), (4, None, 1), (5, None, 1), (6, 2, 6)],
    }
    columns = {
        "stores": "store_id long, store_code string", "customers": "customer_id long, customer_code string",
        "products": "product_id long, product_code string",
        "transactions": "transaction_id long, transaction_code string, store_id long, customer_id long",
        "transaction_items": "item_id long, transaction_id long, product_id long",
    }
    return {n: spark.createDataFrame(rows[n], columns[n]) for n in S.TABLE_NAMES}


def test_unique_key_violations(spark):
    found = {tuple(r) for r in check_unique_keys(_broken_tables(spark)).collect()}
    assert found == {
        ("wh_stores", "store_id", "1", 2), ("wh_stores", "store_code", "STR-1", 2),
        ("wh_customers", "customer_id", "null", 1), ("wh_customers", "customer_code", "e", 2),
        ("wh_transactions", "transaction_code", "T", 2),
        ("wh_transaction_items", "transaction_id,product_id", "1,1", 2),
    }


def test_foreign_key_violations(spark):
    found = {tuple(r) for r in check_foreign_keys(_broken_tables(spark)).collect()}
    assert found == {
        ("wh_transactions.store_id", 9, 2), ("wh_transactions.customer_id", 8, 1),
        ("wh_transaction_items.transaction_id", 7, 1), ("wh_transaction_items.product_id", 6, 1),
    }


def test_distinct_customers_within_5_percent(spark, data_dir):
    exact = defaultdict(set)
    for d in documents(f"{data_dir}/odd"):
        exact[trimmed_upper(get(d, "store.store_code"))].add(fold(get(d, "customer.customer_code")))
    found = {r[0]: r[1] for r in jobs.approx_distinct_customers_by_store(spark, f"{data_dir}/odd").collect()}
    assert found.keys() == exact.keys()
    for store, codes in exact.items():
        n = len(codes - {None})
        assert abs(found[store] - n) <= 0.05 * n, store


def test_percentiles_within_1_percent_of_rank(spark, data_dir):
    values = defaultdict(list)
    for d in documents(f"{data_dir}/odd"):
        if get(d, "payment.total_amount") is not None:
            values[trimmed_upper(get(d, "store.store_code"))].append(get(d, "payment.total_amount"))
    rows = jobs.approx_basket_value_percentiles(spark, f"{data_dir}/odd").collect()
    assert {r.store_code: r.n for r in rows} == {s: len(v) for s, v in values.items()}
    for r in rows:
        ranked = sorted(values[r.store_code])
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, v in enumerate(ranked, 1) if v == value]
            assert any(abs(i - q * r.n) <= 0.01 * r.n + 1 for i in ranks)


def test_top_skus_are_those_with_1_percent_of_units(spark, data_dir):
    units = Counter()
    for i in (i for d in documents(f"{data_dir}/odd") for i in items(d)):
        if (i["quantity"] or 0) > 0:
            units[trimmed_upper(i["sku"])] += i["quantity"]
    total = sum(units.values())
    found = {r[0]: r[1] for r in jobs.approx_top_skus(spark, f"{data_dir}/odd").collect()}
    assert found == {s: n for s, n in units.items() if s is not None and n >= total / 100}


def test_small_batch_does_not_shuffle_the_stored_table(spark, data_dir, capsys):
    """The stored rows reach the written table without an exchange by key."""
    from tillhouse.operators.merge import _Arrivals

    stored = spark.range(1000).withColumnRenamed("id", "k")
    batch = _Arrivals(spark.range(990, 1010).withColumnRenamed("id", "k"), ["k"])
    assert sorted(r.k for r in batch.absent_from(stored).collect()) == list(range(1000, 1010))
    batch.beside(stored).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and not re.search("hashpartitioning|SortMergeJoin", plan)
