"""Sales per SKU."""

from decimal import Decimal

from tillhouse.plans.analytics import sales_by_sku


def test_items_are_summed_per_product_before_skus_are_compared(spark):
    items = spark.createDataFrame(
        [(1, 2), (1, None), (2, 3), (3, -1), (4, 5), (5, None), (9, 7), (None, 1)], "product_id long, quantity int"
    )
    products = spark.createDataFrame(
        [(1, "a-1", Decimal("1.50")), (2, "A-1", Decimal("2.00")), (3, None, Decimal("4.25")), (4, None, None),
         (5, "B", Decimal("1.00")), (6, "C", Decimal("1.00"))],
        "product_id long, sku string, price decimal(8,2)",
    )
    found = sales_by_sku(items, products)
    assert {tuple(r) for r in found.collect()} == {
        ("A-1", 3, 5, Decimal("9.00")), (None, 2, 4, Decimal("-4.25")), ("B", 1, None, Decimal("0.00")),
    }
    assert "Aggregate [product_id" in found._jdf.queryExecution().optimizedPlan().toString()
