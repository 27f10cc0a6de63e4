"""Every row that loads added to or changed in a warehouse, for copies kept elsewhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import schema as S
from tillhouse.plans.warehouse import Warehouse


def changed_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """New and changed rows with their values, `change` (insert or update) and `changed_columns`.

    Values are compared exactly; nulls are equal. Rows are matched by their surrogate key.
    """
    others = [c for c in new.columns if c != key]
    before = old.select(key, F.struct(*others).alias("_old"))
    names = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_old.{c}")), F.lit(c)) for c in others])
    return (
        new.join(before, key, "left")
        .withColumn("change", F.when(F.col("_old").isNull(), "insert").otherwise("update"))
        .withColumn("changed_columns", F.when(F.col("_old").isNotNull(), F.array_compact(names)))
        .drop("_old")
        .where("change = 'insert' or size(changed_columns) > 0")
    )


def change_feed(wh: Warehouse, first: int, second: int, folder: str) -> DataFrame:
    """What changed between two batches: one row per new or changed row of each table.

    Reads only folders that the batches do not share. The rows themselves go to
    <folder>/<table>, with all their new values. Items are named by the codes of their
    transaction and product.
    """
    spark, feed = wh.spark, []
    for name in S.TABLE_NAMES:
        key = S.SURROGATE_KEY[name]
        path = f"{folder}/{name}"
        changed_rows(*wh.replaced(name, first, second), key).write.parquet(path)
        rows = spark.read.parquet(path)
        if name == "transaction_items":
            rows = rows.join(
                wh.table_as_of("transactions", second).select("transaction_id", F.col("transaction_code").alias("code")),
                "transaction_id", "left",
            ).join(wh.table_as_of("products", second).select("product_id", "product_code"), "product_id", "left")
        else:
            rows = rows.withColumns({"code": F.col(S.NATURAL_KEY[name]), "product_code": F.lit(None).cast("string")})
        feed.append(rows.select(
            F.lit(name).alias("table_name"), "change", F.col(key).alias("row_id"), "code", "product_code", "changed_columns"
        ))
    return reduce(DataFrame.unionByName, feed)
