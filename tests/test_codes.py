"""Codes are matched by a plain key that agrees with how the source system compares them."""

import pytest

from tillhouse.functions import collated
from tillhouse.operators.codes import match_keys
from tillhouse.plans.load import resolve_item_keys


@pytest.mark.parametrize("more", [[], ["ÁBC", "æ", "A​bc", "я"]])
def test_equal_codes_share_a_key(spark, more):
    left = spark.createDataFrame([(c,) for c in ["abc", "Abc ", "ae", "", None, *more]], "a string")
    right = spark.createDataFrame([(c,) for c in ["ABC", "abç", "AE", "Я", "", "x", None][:: 1 if more else 2]], "b string")
    a, b = match_keys((left, "a"), (right, "b"))
    assert (a.count(), b.count()) == (left.count(), right.count())
    expected = left.join(right, collated("a") == collated("b")).collect()
    assert sorted(a.join(b, "_k").select("a", "b").collect()) == sorted(expected)
    assert len(expected) >= 2


def test_plain_codes_are_not_compared_by_collation(spark):
    items = spark.createDataFrame([(1, "t1", "p1"), (2, "T1", "p2"), (3, None, "p1")], "n int, transaction_code string, product_code string")
    transactions = spark.createDataFrame([(7, "T1"), (8, "t1"), (9, None)], "transaction_id long, transaction_code string")
    products = spark.createDataFrame([(5, "P1")], "product_id long, product_code string")
    found = resolve_item_keys(items, transactions, products)
    assert sorted(found.select("n", "transaction_id", "product_id").collect()) == [(1, 7, 5), (1, 8, 5)]
    assert "collat" not in found._jdf.queryExecution().toString().lower()
