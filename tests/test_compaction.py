"""Compacting keeps every row, stores facts by day, and lets later loads and period reads go on."""

import datetime as dt
from collections import Counter

import pytest

from tests.compare import spark_rows
from tests.warehouse_model import load_report, warehouse
from tillhouse import jobs
from tillhouse.plans.padding import merge_padded


@pytest.fixture(scope="module")
def compacted(spark, data_dir):
    wh = jobs.new_warehouse(spark, f"{data_dir}/odd")
    return wh, [tuple(r) for r in wh.compact().collect()]


def test_rows_are_counted_by_day(compacted, data_dir):
    tables = warehouse(f"{data_dir}/odd")
    days = {r["transaction_id"]: r["created_at"] and r["created_at"].date() for r in tables["transactions"]}
    expected = Counter()
    for name, rows in tables.items():
        for r in rows:
            expected[name, days.get(r["transaction_id"]) if "transaction" in name else None] += 1
    assert {(name, day): n for name, day, n, _ in compacted[1]} == dict(expected)
    assert all(files >= 1 for *_, files in compacted[1])


def test_tables_are_unchanged(spark, compacted, data_dir):
    given = jobs.given_tables(spark, f"{data_dir}/odd").as_dict()
    for name, before in given.items():
        assert spark_rows(compacted[0].table(name)) == spark_rows(before.select(compacted[0].table(name).columns))


def test_later_load_and_period(spark, compacted, data_dir):
    wh, first = compacted
    assert spark_rows(wh.load(jobs.docs(spark, f"{data_dir}/odd"))) == sorted(load_report(f"{data_dir}/odd"), key=repr)
    start, end = dt.datetime(2025, 11, 1), dt.datetime(2025, 11, 8)
    found = wh.transactions_in_period(start, end)
    every = [r for r in wh.table("transactions").collect() if r.created_at and start <= r.created_at < end]
    assert sorted(r.transaction_id for r in found.collect()) == sorted(r.transaction_id for r in every)
    plan = found._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(created_date" in plan
    again = [tuple(r)[:3] for r in wh.compact().collect()]
    assert len(again) >= len(first) and len({r[:2] for r in again}) == len(again)


def test_merged_codes_have_no_padded_twin_left(spark, compacted):
    wh, _ = compacted
    merged, report = merge_padded(wh.tables())
    assert not report.isEmpty()
    wh.replace(merged)
    assert merge_padded(wh.tables())[1].isEmpty()
    known = {r.transaction_id for r in wh.table("transactions").collect()}
    assert {r.transaction_id for r in wh.table("transaction_items").collect()} - {None} <= known
