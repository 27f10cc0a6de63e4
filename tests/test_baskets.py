"""Scores of unusual baskets, on a made-up history and batch."""

import random

import pytest

from tillhouse import jobs
from tillhouse import schema as S
from tillhouse.plans.baskets import basket_anomaly_scores


@pytest.fixture(scope="module")
def history(spark):
    """Store 1 sells one to three cheap products at a time, store 2 is new, store 3 sells by the thousand."""
    pick = random.Random(1)
    transactions, items = [], []
    for t in range(600):
        store = 1 if t % 2 else 3
        units = 0
        for p in range(pick.randint(1, 3)):
            quantity = pick.randint(1, 4) * (1 if store == 1 else 1000)
            units += quantity
            items.append((len(items), t, p, quantity))
        transactions.append((t, store, units * pick.uniform(5, 20)))
    return (
        spark.createDataFrame(transactions, "transaction_id long, store_id long, total_amount double"),
        spark.createDataFrame(items, "item_id long, transaction_id long, product_id long, quantity int"),
        spark.createDataFrame([(1, "STR-1"), (2, "STR-2"), (3, "STR-3"), (4, None)], "store_id long, store_code string"),
    )


def _document(place: int, store: str | None, lines: list | None) -> tuple:
    items = None if lines is None else [(f"P{i}", "s", "c", price, q) for i, (price, q) in enumerate(lines)]
    return ("f", place, f"T{place}", None, (store, None, None), None, items, None)


def test_entry_errors_stand_out_from_the_stores_history(spark, history):
    usual = [(12.0, 2), (8.0, 3)]
    cases = [
        ("str-1", usual, []), ("STR-1", [(12.0, 2000)], ["quantity"]), ("STR-3", [(12.0, 2000)], []),
        ("STR-1", [(1200.0, 2)], ["price"]), ("STR-1", [(9.0, 1)] * 40, ["size"]), ("STR-1", [(9.0, -500)], ["quantity"]),
        ("STR-2", usual, []), (None, usual, []), ("STR-1", [], []), ("STR-1", None, []), ("STR-1", [(None, None)], []),
    ]
    rows = [_document(i, store, lines) for i, (store, lines, _) in enumerate(cases)]
    docs = spark.createDataFrame([*rows, rows[1]], S.LANDED_DOCUMENT)
    found = {r.rec_pos: r for r in basket_anomaly_scores(docs, *history).collect()}
    assert [found[i].unusual for i in range(len(cases))] == [expected for *_, expected in cases]
    assert [found[i].compared_with for i in (0, 2, 6, 7)] == [300, 300, 600, 600]
    assert found[8].size_score is found[9].price_score is found[10].quantity_score is None


def test_nothing_is_unusual_without_a_history(spark, history):
    docs = spark.createDataFrame([_document(0, "STR-1", [(1.0, 1)])], S.LANDED_DOCUMENT)
    row = basket_anomaly_scores(docs, *[t.limit(0) for t in history]).first()
    assert row.unusual == [] and row.size_score is None


def test_few_landed_baskets_are_unusual(spark, data_dir):
    rows = jobs.basket_anomaly_scores(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) == jobs.distinct_docs(spark, f"{data_dir}/sf0.01").count()
    assert 0 < sum(bool(r.unusual) for r in rows) < 0.02 * len(rows)
