"""Amounts, quantities and times on values that are easy to get wrong."""

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import reduce

import pytest
from pyspark.sql import functions as F

from tillhouse.functions.numbers import (
    basket_total,
    clamp_decimal,
    clamp_int,
    exact_total,
    fit_money,
    fit_price,
    price_fits,
    round_money,
    shortest_decimal,
)
from tillhouse.functions.times import conform_datetime, file_time, parse_timestamp
from tillhouse.operators.identity import connected_codes
from tillhouse.plans.analytics import _avg_money
from tillhouse.plans.load import conformed_headers
from tillhouse.schema import LANDED_DOCUMENT

WIDE = Context(prec=400)
PRICES = [None, 0.0, 4.995, 4.99499999999999, -4.995, 0.0049999999999999996, 0.005, 1e-7, 999999.994, 999999.995, 1e30, -1e30]


def cents(x: float) -> Decimal:
    return Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP, context=WIDE)


def test_prices_are_rounded_once_from_their_text(spark):
    rows = spark.createDataFrame([(p,) for p in PRICES], "p double").select(
        "p", round_money(F.col("p")).alias("r"), price_fits(F.col("p")).alias("ok"), fit_price(F.col("p")).alias("fit"),
        fit_money(F.col("p"), "9999.99", "decimal(6,2)").alias("held"),
    ).collect()
    for r in rows:
        exact = None if r.p is None else cents(r.p)
        assert r.ok is (r.p is None or abs(exact) < 1_000_000)
        assert (r.r, r.fit) == (exact, exact if r.ok else None)
        assert r.held == (None if r.p is None else max(min(exact, Decimal("9999.99")), Decimal("-9999.99")))


def test_clamping_keeps_nulls(spark):
    row = spark.sql("select cast(null as bigint) q, cast(null as decimal(38,2)) d, 3000000000L big, cast(-1e12 as decimal(38,2)) low").select(
        clamp_int(F.col("q")), clamp_decimal(F.col("d"), "99999999.99", "decimal(10,2)"),
        clamp_int(F.col("big")), clamp_decimal(F.col("low"), "99999999.99", "decimal(10,2)"),
    ).first()
    assert tuple(row) == (None, None, 2**31 - 1, Decimal("-99999999.99"))


def test_basket_totals_are_exact_before_rounding(spark):
    baskets = [
        [], [(4.99499999999999, 1)], [(0.333333333333333, 3), (1.115, 1)], [(1.005, 5_000_000_000)], [(2.5, None)],
        [(19.9949999, 1000), (-0.0000001, 3)], [(2.7849999999999997, 1), (16.15, 5)], [(0.28499999999999998, 1), (1e16, 3)],
        [(0.00000049, 300_000_000_000)], [(1.2345678, 100_000_000_000)], [(1e20, 7), (-0.995, 1)], [(-5.0, 1), (0.995, 1)],
        [(0.12345678901234567, 2**63 - 1), (-0.5, 2**62)], [(123456789.12345678, -(2**63)), (0.0049999999999999996, 1)],
    ]
    pick = random.Random(5)
    baskets += [[(float(f"{pick.uniform(-1, 1) * 10 ** pick.randint(-3, 20):.12g}"), pick.randint(-(2**63), 2**63 - 1) >> pick.randint(0, 60))
                 for _ in range(4)] for _ in range(200)]
    rows = spark.createDataFrame([(b,) for b in baskets], "l array<struct<unit_price: double, quantity: bigint>>")
    found = [r[0] for r in rows.select(basket_total(F.col("l"))).collect()]
    lines = rows.select(F.monotonically_increasing_id().alias("n"), F.inline("l")).where("abs(unit_price) < 1e16 and quantity is not null")
    summed = lines.groupBy("n").agg(
        exact_total(shortest_decimal(F.col("unit_price")), F.col("quantity")), basket_total(F.collect_list(F.struct("unit_price", "quantity")))
    ).collect()
    assert len(summed) > 100 and all(r[1] == r[2] for r in summed)
    for basket, total in zip(baskets, found):
        if any(q is None for _, q in basket):
            assert total is None
        else:
            exact = reduce(WIDE.add, (WIDE.multiply(Decimal(repr(p)), q) for p, q in basket), Decimal(0))
            assert total == (exact.quantize(Decimal("0.01"), ROUND_HALF_UP, context=WIDE) if abs(exact) < 10**35 else None)


def test_averages_are_rounded_once(spark):
    rows = spark.sql("select * from values (20099.99BD, 20000L), (-20100.00BD, 20000L), (10.00BD, 3L), (null, 0L) as t(total, n)")
    found = [r[0] for r in rows.select(_avg_money(F.col("total"), F.col("n"))).collect()]
    assert found == [Decimal("1.00"), Decimal("-1.01"), Decimal("3.33"), None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_file_times_do_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        names = ["incoming/transactions_20250309_023000_a_1.json", "incoming/other.json", None]
        rows = spark.createDataFrame([(n,) for n in names], "n string").select(file_time(F.col("n")).cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r[0] for r in rows] == [str(dt.datetime(2025, 3, 9, 2, 30)), None, None]


def test_times_are_rounded_to_seconds_in_any_zone(spark):
    texts = {
        "2026-03-29T02:30:00.5+02:00": "2026-03-29 02:30:01", " 1969-12-31 23:59:59.5\n": "1970-01-01 00:00:00",
        "1969-12-31T23:59:58.499999Z": "1969-12-31 23:59:58", "2026-02-28": "2026-02-28 00:00:00",
        "2026-02-30": None, "2026-01-01T10:11": None, "2026-01-01  10:11:12": None, "": None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", conform_datetime(parse_timestamp(F.col("t"))).cast("string"))
    assert dict(rows.collect()) == texts


def test_header_code_is_small_enough_to_be_compiled(spark, capsys, tmp_path):
    """The JVM interprets methods of more than 8000 bytes, which takes many times as long."""
    spark.createDataFrame([], LANDED_DOCUMENT).write.parquet(f"{tmp_path}/docs")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        conformed_headers(spark.read.parquet(f"{tmp_path}/docs")).explain(mode="codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_a_chain_of_2000_shared_addresses_is_one_cluster(spark):
    links = [(f"c{i:05}", f"m{i + k}") for i in range(2000) for k in (0, 1)] + [("alone", None), ("b1", "x"), ("b2", "x")]
    rows = connected_codes(spark.createDataFrame(links, "code_key string, email_key string")).collect()
    clusters = {r.code_key: r.cluster_id for r in rows}
    assert len(rows) == 2003 and clusters["alone"] == "alone" and clusters["b2"] == "b1"
    assert {clusters[f"c{i:05}"] for i in range(2000)} == {"c00000"}
