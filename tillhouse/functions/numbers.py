"""Money and quantities: exact decimal arithmetic and fitting values to warehouse types.

A double is read as the decimal its shortest text writes (4.995 stays 4.995), then rounded
half away from zero, which is what Spark's decimal rounding does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schema import PRICE_LIMIT, SALES_TAX_RATE

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
FINE = "decimal(38,22)"
HALF = 10**10  # quantities are multiplied in two halves of at most ten digits


def shortest_decimal(x: Column) -> Column:
    """The decimal written by the double's shortest text, with up to 22 places; null from 10**16."""
    return x.try_cast(FINE)


def _whole(x: Column) -> Column:
    """The decimal of a double from 10**16, which is whole. Java writes some with needless digits."""
    shorter = [F.format_string(f"%.{places}e", x) for places in (14, 15)]
    text = F.coalesce(*[F.when(t.try_cast("double") == x, t) for t in shorter], x.cast("string"))
    return text.try_cast("decimal(38,0)")


def round_money(x: Column) -> Column:
    """Shortest decimal of a double rounded to two places, as decimal(38,2); null from 10**36."""
    return F.when(F.abs(x) < 1e16, x.try_cast("decimal(38,2)")).otherwise(_whole(x).try_cast("decimal(38,2)"))


def price_fits(unit_price: Column) -> Column:
    """False when the rounded price cannot be held by decimal(8,2)."""
    return unit_price.isNull() | (F.abs(unit_price) < PRICE_LIMIT - 0.005)


def fit_price(unit_price: Column) -> Column:
    """Rounded price as decimal(8,2); null when it does not fit."""
    return F.when(price_fits(unit_price), unit_price.try_cast("decimal(8,2)"))


def clamp_int(q: Column) -> Column:
    """A 64-bit quantity clamped to the 32-bit signed range."""
    held = F.least(F.greatest(q, F.lit(INT_MIN).cast("bigint")), F.lit(INT_MAX).cast("bigint"))
    return F.when(q.isNotNull(), held).cast("int")


def clamp_decimal(x: Column, bound: str, target: str) -> Column:
    """A decimal clamped to [-bound, bound] and cast to the target decimal type."""
    b = F.lit(bound).cast("decimal(38,2)")
    return F.when(x.isNotNull(), F.least(F.greatest(x, -b), b)).cast(target)


def fit_money(x: Column, bound: str, target: str) -> Column:
    """A double rounded to two places and clamped to [-bound, bound], in the target decimal type.

    The bound has two places, so clamping first gives the same, and only small numbers are rounded.
    """
    held = F.greatest(F.least(x, F.lit(float(bound))), F.lit(-float(bound)))
    return F.when(x.isNotNull() & ~F.isnan(x), held).cast(target)


def _product(price: Column, quantity: Column, large: Column | None = None) -> tuple[Column, Column, Column]:
    """price x quantity in three exact parts: whole numbers, fractions, and fractions times HALF.

    Spark rounds a product whose digits exceed 38, and these never do. A price of type FINE is null
    from 10**16; then `large`, a whole number, takes its place.
    """
    fraction = F.coalesce(price % 1, F.lit(0)).cast("decimal(22,22)")
    whole = (price - price % 1).cast("decimal(38,0)")
    whole = whole if large is None else F.coalesce(whole, large)
    low, high = quantity % HALF, F.call_function("div", quantity, F.lit(HALF))
    return (
        F.try_multiply(whole, quantity.cast("decimal(19,0)")).cast("decimal(38,0)"),
        (fraction * low.cast("decimal(10,0)")).cast(FINE),
        (fraction * high.cast("decimal(10,0)")).cast(FINE),
    )


def _in_cents(whole: Column, low: Column, high: Column) -> Column:
    """The sum of three parts, rounded to two places, halves away from zero; null from 10**35."""
    rest = (low + ((high % 1).cast("decimal(22,22)") * F.lit(HALF).cast("decimal(11,0)"))).cast(FINE)
    carried = (high - high % 1).cast("decimal(16,0)") * F.lit(HALF).cast("decimal(11,0)")
    whole = (whole + carried + (rest - rest % 1).cast("decimal(16,0)")).try_cast("decimal(35,0)")
    part = (rest % 1).cast("decimal(23,22)")
    # Both halves of the number must have one sign, or the rest would be rounded the wrong way.
    turn = F.when((whole > 0) & (part < 0), 1).when((whole < 0) & (part > 0), -1).otherwise(0).cast("decimal(1,0)")
    part = F.round((part + turn).cast("decimal(23,22)"), 2).cast("decimal(3,2)")
    return ((whole - turn).try_cast("decimal(35,0)") + part).cast("decimal(38,2)")


def basket_total(line_items: Column) -> Column:
    """Exact sum of price x quantity over a basket, rounded to two places.

    Evaluated inside the row with a higher-order function, so no shuffle is needed. An empty
    basket gives 0; a null price or quantity anywhere gives null.
    """
    names = ("whole", "low", "high")

    def add(total: Column, line: Column) -> Column:
        parts = _product(shortest_decimal(line["unit_price"]), line["quantity"], _whole(line["unit_price"]))
        return F.struct(*[
            F.try_add(total[n], part).cast("decimal(38,0)" if n == "whole" else FINE).alias(n) for n, part in zip(names, parts)
        ])

    zero = F.struct(*[F.lit(0).cast("decimal(38,0)" if n == "whole" else FINE).alias(n) for n in names])
    return F.aggregate(line_items, zero, add, lambda total: _in_cents(*[total[n] for n in names]))


def sales_tax(total: Column, rate: str = SALES_TAX_RATE) -> Column:
    """Tax at the given rate, rounded to two places half away from zero."""
    return F.round(total * F.lit(rate).cast("decimal(4,3)"), 2).cast("decimal(38,2)")


def exact_total(price: Column, quantity: Column) -> Column:
    """Aggregate: the exact sum of price x quantity, rounded once to two places; 0 without rows.

    price: a decimal of type FINE.
    """
    whole, low, high = (F.coalesce(F.sum(part), F.lit(0)) for part in _product(price, quantity))
    return _in_cents(whole.cast("decimal(38,0)"), low.cast(FINE), high.cast(FINE))
