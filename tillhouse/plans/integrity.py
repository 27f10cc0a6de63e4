"""Key checks over warehouse tables: unique keys and foreign keys.

Each check is one aggregate over one column set (partial aggregation before the shuffle) or an
anti-join against the parent's distinct ids; the results of all checks are unioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import schema as S
from tillhouse.functions import collated


def _repeated_ids(df: DataFrame, table: str, col: str) -> DataFrame:
    return (
        df.groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col(col).isNull() | (F.col("occurrences") > 1))
        .select(
            F.lit(table).alias("table_name"), F.lit(col).alias("key_columns"),
            F.coalesce(F.col(col).cast("string"), F.lit("null")).alias("key_value"), "occurrences",
        )
    )


def _repeated_codes(df: DataFrame, table: str, col: str) -> DataFrame:
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(collated(F.col(col)).alias("_k"))
        .agg(F.min(col).alias("key_value"), F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(table).alias("table_name"), F.lit(col).alias("key_columns"), "key_value", "occurrences")
    )


def _repeated_pairs(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    return (
        df.where(F.col(cols[0]).isNotNull() & F.col(cols[1]).isNotNull())
        .groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"),
            F.concat_ws(",", *[F.col(c).cast("string") for c in cols]).alias("key_value"), "occurrences",
        )
    )


def check_unique_keys(tables: dict[str, DataFrame], prefix: str = "wh_") -> DataFrame:
    """Null or repeated surrogate ids, collated repeats of natural keys, repeated item pairs."""
    parts = []
    for name in S.TABLE_NAMES:
        df, label = tables[name], f"{prefix}{name}"
        parts.append(_repeated_ids(df, label, S.SURROGATE_KEY[name]))
        if name in S.NATURAL_KEY:
            parts.append(_repeated_codes(df, label, S.NATURAL_KEY[name]))
    parts.append(_repeated_pairs(tables["transaction_items"], f"{prefix}transaction_items",
                                 ["transaction_id", "product_id"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# (child table, column, parent table, parent column) for every reference in the warehouse.
RELATIONSHIPS = [
    ("transactions", "store_id", "stores", "store_id"),
    ("transactions", "customer_id", "customers", "customer_id"),
    ("transaction_items", "transaction_id", "transactions", "transaction_id"),
    ("transaction_items", "product_id", "products", "product_id"),
]


def check_foreign_keys(tables: dict[str, DataFrame], prefix: str = "wh_") -> DataFrame:
    """Non-null references with no parent row, counted per orphan value."""
    out = None
    for child, col, parent, pcol in RELATIONSHIPS:
        counts = tables[child].where(F.col(col).isNotNull()).groupBy(col).agg(
            F.count(F.lit(1)).alias("child_rows")
        )
        parents = tables[parent].select(F.col(pcol).alias(col)).where(F.col(col).isNotNull())
        orphans = counts.join(parents, col, "left_anti").select(
            F.lit(f"{prefix}{child}.{col}").alias("child"), F.col(col).cast("bigint").alias("orphan_id"),
            "child_rows",
        )
        out = orphans if out is None else out.unionByName(orphans)
    return out
