"""Numbering rows from 0 without gaps inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICES = 1024


def number_within(rows: DataFrame, group: str, by: list[str], name: str, slices: int = SLICES) -> DataFrame:
    """Add `name`: 0, 1, 2 and so on within each value of the column `group`.

    A group is divided into slices by a hash of the columns `by`, so that no task gets a whole
    large group. Each slice is numbered on its own, after the rows of the slices before it. Read
    `rows` from a checkpoint or a table: they are passed over twice.
    """
    cut = rows.withColumn("_slice", F.pmod(F.xxhash64(*by), F.lit(slices)))
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy(group, "_slice").count().select(
        group, "_slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start")
    )
    place = F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*by)) - 1
    return (
        cut.withColumn("_place", place).join(starts, [group, "_slice"])
        .withColumn(name, F.col("_start") + F.col("_place"))
        .select(*rows.columns, name)
    )
