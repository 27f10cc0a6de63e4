"""Recommendations from what sells together."""

import re

from tillhouse.plans.analytics import recommend_products


def test_partners_of_a_popular_product_are_looked_up_by_place(spark):
    """Its buyers times its partners are too many to pair first and filter then."""
    transactions = spark.createDataFrame([(t, t % 3) for t in range(9)], "transaction_id long, customer_id long")
    items = spark.createDataFrame(
        [(t, p) for t in range(9) for p in (1, 2 + t % 3)], "transaction_id long, product_id long"
    )
    found = recommend_products(transactions, items)
    # Everyone bought product 1 and one of its partners, so the other two are left, with equal lift.
    assert sorted((r.customer_id, r.rank, r.product_id, r.because_of) for r in found.collect()) == [
        (0, 1, 3, 1), (0, 2, 4, 1), (1, 1, 2, 1), (1, 2, 4, 1), (2, 1, 2, 1), (2, 2, 3, 1),
    ]
    conditions = re.findall(r"Join Inner, (.*)", found._jdf.queryExecution().optimizedPlan().toString())
    assert any("place#" in c for c in conditions)
    assert not any("owned#" in c for c in conditions if "place#" in c)
