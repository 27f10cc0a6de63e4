"""Column expressions: key comparison, parsing and conforming values to warehouse types.

All are built from pyspark.sql.functions, so they run inside whole-stage code generation.
"""

from tillhouse.functions.keys import collated, strip_ws, norm_code
from tillhouse.functions.names import name_tokens, first_name, last_name
from tillhouse.functions.times import (
    TIMESTAMP_PATTERN,
    timestamp_valid,
    parse_timestamp,
    conform_datetime,
    file_time,
)
from tillhouse.functions.numbers import (
    shortest_decimal,
    round_money,
    fit_price,
    price_fits,
    clamp_int,
    clamp_decimal,
    fit_money,
    basket_total,
    exact_total,
    sales_tax,
)
from tillhouse.functions.enums import conform_enum, enum_member

__all__ = [
    "collated", "strip_ws", "norm_code",
    "name_tokens", "first_name", "last_name",
    "TIMESTAMP_PATTERN", "timestamp_valid", "parse_timestamp", "conform_datetime", "file_time",
    "shortest_decimal", "round_money", "fit_price", "price_fits", "clamp_int", "clamp_decimal", "fit_money",
    "basket_total", "exact_total", "sales_tax",
    "conform_enum", "enum_member",
]
